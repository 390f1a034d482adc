"""Analyses over the weekly marts and resolved town prices.

Windows here run only over already aggregated tables (one row per week and
product, or per week, state and product), whose size is bounded by the
calendar and the country's geography rather than by the raw data volume.
Row-level work (rollups, monthly means, ratios, trimming) is expressed with
group-bys that aggregate partially before any shuffle.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from pricelake.functions.stats import mean_from_moments, moment_aggs, unscaled
from pricelake.operators.quality import ACCEPTED_PRODUCTS
from pricelake.sources.lookups import MAX_BROADCAST_ROWS, bounded_broadcast

ETHANOL = "ETANOL HIDRATADO"
GASOLINE = "GASOLINA COMUM"
# Ethanol pays off when it costs less than this share of the gasoline price.
ETHANOL_BREAK_EVEN = 0.7


def week_over_week_change(series: DataFrame, series_keys: tuple[str, ...] = ("produto",),
                          value: str = "preco_medio_brasil") -> DataFrame:
    """Change of a weekly mean against the series' previous week present.

    A series is one value of ``series_keys`` (the product for the national
    series; state and product for the state mart). Gaps are allowed: the
    previous week is the latest earlier week present.
    """
    keys = list(series_keys)
    cond = F.col("data_inicial").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    rows = series.where(cond)
    w = Window.partitionBy(*keys).orderBy("data_inicial")
    prev_week = F.lag("data_inicial").over(w)
    prev_price = F.lag(value).over(w)
    out = rows.select(*keys, "data_inicial", value, prev_week.alias("previous_week"), prev_price.alias("_prev"))
    change = F.col(value) - F.col("_prev")
    return out.select(*keys, "data_inicial", value, "previous_week", change.alias("change"),
                      F.when(F.col("_prev") != 0, change / F.col("_prev")).alias("change_pct"))


def state_week_series(resolved: DataFrame) -> DataFrame:
    """Mean town price per state, product and week start (one row per key)."""
    rows = resolved.where(F.col("uf_sigla").isNotNull() & F.col("produto").isNotNull()
                          & F.col("data_inicial").isNotNull())
    return (rows.groupBy("uf_sigla", "produto", "data_inicial")
            .agg(*moment_aggs("preco_medio_revenda", "p"))
            .select("uf_sigla", "produto", "data_inicial", mean_from_moments("p").alias("preco_medio_uf")))


def weekly_coverage_report(geo: DataFrame, dim: DataFrame) -> DataFrame:
    """Survey coverage per week and state.

    ``official_towns`` counts distinct codes of the state in the dimension;
    ``surveyed_towns`` the distinct resolved codes priced that week;
    ``town_coverage`` their ratio; ``resolved_share`` the share of the week's
    rows whose town resolved. Rows need a week and a state code. The
    dimension side has one row per state and is broadcast after a size check.
    """
    towns = (dim.where(F.col("uf_sigla").isNotNull() & F.col("codigo_ibge").isNotNull())
             .groupBy("uf_sigla").agg(F.count_distinct("codigo_ibge").alias("official_towns")))
    rows = geo.where(F.col("data_inicial").isNotNull() & F.col("uf_sigla").isNotNull())
    weekly = rows.groupBy("data_inicial", "uf_sigla").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("municipio_nao_resolvido")).alias("resolved_rows"),
        F.count_distinct("codigo_ibge").alias("surveyed_towns"))
    joined = weekly.join(bounded_broadcast(towns), "uf_sigla", "left")
    return joined.select(
        "data_inicial", "uf_sigla", "rows", "resolved_rows", "surveyed_towns",
        F.coalesce("official_towns", F.lit(0)).cast("bigint").alias("official_towns"),
        F.when(F.col("official_towns") > 0,
               F.col("surveyed_towns") / F.col("official_towns")).alias("town_coverage"),
        (F.col("resolved_rows") / F.col("rows")).alias("resolved_share"))


def state_price_ranking(state_week: DataFrame) -> DataFrame:
    """Rank states cheapest first within each week and product (ties share a rank)."""
    rows = state_week.where(F.col("uf_sigla").isNotNull() & F.col("produto").isNotNull()
                            & F.col("data_inicial").isNotNull() & F.col("preco_medio_uf").isNotNull())
    group = Window.partitionBy("data_inicial", "produto")
    return rows.select("data_inicial", "produto", "uf_sigla", "preco_medio_uf",
                       F.rank().over(group.orderBy("preco_medio_uf")).cast("int").alias("rank_asc"),
                       F.count(F.lit(1)).over(group).alias("n_states"))


def rolling_four_week_mean(state_week: DataFrame, days: int = 28) -> DataFrame:
    """Mean of a state's weekly means over the ``days`` ending on each week."""
    rows = state_week.where(F.col("uf_sigla").isNotNull() & F.col("produto").isNotNull()
                            & F.col("data_inicial").isNotNull())
    day = F.unix_date("data_inicial")
    w = (Window.partitionBy("uf_sigla", "produto").orderBy(day)
         .rangeBetween(-(days - 1), 0))
    return rows.select("uf_sigla", "produto", "data_inicial",
                       F.avg("preco_medio_uf").over(w).alias("mean_4w"),
                       F.count(F.lit(1)).over(w).alias("weeks_present"))


def state_regions(landed_dimension: DataFrame,
                  paths: tuple[str, ...] = ("microrregiao.mesorregiao.uf",
                                            "regiao_imediata.regiao_intermediaria.uf")) -> DataFrame:
    """(uf_sigla, regiao) from the state records nested in the landed town list.

    One row per state code: the region named for it (the least name if the
    list is inconsistent). Bounded by the number of states.
    """
    pairs = None
    for path in paths:
        uf = F.col(path)
        part = landed_dimension.select(uf.getField("sigla").alias("uf_sigla"),
                                       uf.getField("regiao").getField("nome").alias("regiao"))
        pairs = part if pairs is None else pairs.unionByName(part)
    return (pairs.where(F.col("uf_sigla").isNotNull() & F.col("regiao").isNotNull())
            .groupBy("uf_sigla").agg(F.min("regiao").alias("regiao")))


def regional_price_rollup(resolved: DataFrame, regions: DataFrame) -> DataFrame:
    """Mean town price per week and product at state, region and national level.

    One grouping-sets aggregation: rows are expanded per level inside the
    map-side partial aggregate, so the shuffle carries only group partials.
    """
    rows = (resolved.where(F.col("data_inicial").isNotNull() & F.col("produto").isNotNull())
            .select("data_inicial", "produto", "uf_sigla", "preco_medio_revenda")
            .join(F.broadcast(regions.withColumnRenamed("uf_sigla", "_uf")),
                  F.col("uf_sigla") == F.col("_uf"), "left").drop("_uf"))
    grouped = rows.groupingSets(
        [["data_inicial", "produto", "regiao", "uf_sigla"],
         ["data_inicial", "produto", "regiao"],
         ["data_inicial", "produto"]],
        "data_inicial", "produto", "regiao", "uf_sigla",
    ).agg(*moment_aggs("preco_medio_revenda", "p"), F.count(F.lit(1)).alias("n"),
          (F.grouping("regiao") * 2 + F.grouping("uf_sigla")).alias("_gid"))
    level = (F.when(F.col("_gid") == 0, F.lit("state"))
             .when(F.col("_gid") == 1, F.lit("region")).otherwise(F.lit("national")))
    return grouped.select(level.alias("level"), "data_inicial", "produto", "regiao", "uf_sigla",
                          mean_from_moments("p").alias("mean_price"), "n")


def product_price_pivot(state_week: DataFrame, products: list[str] | None = None) -> DataFrame:
    """One row per week and state with each accepted product's mean price as a column."""
    labels = products or ACCEPTED_PRODUCTS
    rows = state_week.where(F.col("uf_sigla").isNotNull() & F.col("data_inicial").isNotNull())
    wide = (rows.groupBy("data_inicial", "uf_sigla").pivot("produto", labels)
            .agg(F.max("preco_medio_uf")))
    return wide.select("data_inicial", "uf_sigla",
                       *[F.col(f"`{p}`").alias(column_name(p)) for p in labels])


def column_name(label: str) -> str:
    ascii_label = unicodedata.normalize("NFKD", label).encode("ascii", "ignore").decode()
    return re.sub(r"[^a-z0-9]+", "_", ascii_label.lower()).strip("_")


def ethanol_gasoline_ratio(deduped: DataFrame, threshold: float = ETHANOL_BREAK_EVEN) -> DataFrame:
    """Ethanol / regular gasoline price per town and week, and whether ethanol pays."""
    price = F.col("preco_medio_revenda")
    rows = deduped.where(F.col("produto").isin(ETHANOL, GASOLINE) & price.isNotNull())
    pair = (rows.groupBy("data_inicial", "codigo_ibge")
            .agg(F.max(F.when(F.col("produto") == ETHANOL, price)).alias("etanol"),
                 F.max(F.when(F.col("produto") == GASOLINE, price)).alias("gasolina"),
                 F.max("uf_sigla").alias("uf_sigla"))
            .where(F.col("etanol").isNotNull() & F.col("gasolina").isNotNull()))
    ratio = F.when(F.col("gasolina") != 0,
                   F.round(F.col("etanol") / F.col("gasolina"), 4).cast("double"))
    return pair.select("data_inicial", "codigo_ibge", "uf_sigla", "etanol", "gasolina",
                       ratio.alias("ratio"), (ratio < F.lit(threshold)).alias("ethanol_pays"))


def monthly_state_prices(resolved: DataFrame) -> DataFrame:
    """Monthly mean price per state and product; a week counts in its start's month."""
    rows = resolved.where(F.col("data_inicial").isNotNull() & F.col("uf_sigla").isNotNull()
                          & F.col("produto").isNotNull())
    return (rows.groupBy(F.trunc("data_inicial", "month").alias("month"), "uf_sigla", "produto")
            .agg(*moment_aggs("preco_medio_revenda", "p"),
                 F.count_distinct("data_inicial").alias("weeks"), F.count(F.lit(1)).alias("n"))
            .select("month", "uf_sigla", "produto", mean_from_moments("p").alias("mean_price"),
                    "weeks", "n"))


def iterative_outlier_trim(resolved: DataFrame, k: int = 3, min_rows: int = 3) -> DataFrame:
    """Robust weekly product mean: drop rows beyond k sample deviations until stable.

    Per (product, week) group, each round takes the mean and sample deviation
    of the rows still kept and drops those with ``|x - mean| > k * sd``; a
    group stops when a round drops nothing or fewer than ``min_rows`` remain.

    The kept rows of a group always form an interval of its sorted prices
    (each round keeps a value interval), so the only state carried between
    rounds is one ``(lo, hi)`` pair per group. Prices are first reduced to a
    histogram ``(group, price, count)``, partially aggregated, and each round
    scans it once for moments and once for the exact test
    ``(n - 1) * (n x - S1)^2 > k^2 * n * (n S2 - S1^2)`` on integer moments.
    Only the per-group table (bounded by weeks x products) is checkpointed per
    round; no group's rows are ever gathered in one task.
    """
    keys = ["produto", "data_inicial"]
    wide = DecimalType(38, 0)
    hist = (resolved.where(F.col("produto").isNotNull() & F.col("data_inicial").isNotNull()
                           & F.col("preco_medio_revenda").isNotNull())
            .groupBy(*keys, unscaled("preco_medio_revenda").cast("long").alias("u"))
            .agg(F.count(F.lit(1)).alias("cnt"))).checkpoint()
    groups = (hist.groupBy(*keys).agg(F.min("u").alias("lo"), F.max("u").alias("hi"))
              .withColumn("active", F.lit(True)).withColumn("rounds", F.lit(0))).checkpoint()

    # Every later group table is a subset of this one (same groups, fewer
    # active), so one size check bounds them all.
    small_groups = groups.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS

    def within(state: DataFrame) -> DataFrame:
        side = F.broadcast(state) if small_groups else state
        return hist.join(side, keys, "inner").where(F.col("u").between(F.col("lo"), F.col("hi")))

    # Every round but the last drops a price from some group, so this ends.
    while True:
        active = groups.where("active").select(*keys, "lo", "hi")
        inside = within(active)
        stats = inside.groupBy(*keys).agg(
            F.sum("cnt").alias("n"),
            F.sum((F.col("u") * F.col("cnt")).cast(wide)).cast(wide).alias("s1"),
            F.sum((F.col("u").cast(wide) * F.col("u") * F.col("cnt")).cast(wide)).cast(wide).alias("s2"))
        n, s1, s2 = F.col("n").cast(wide), F.col("s1"), F.col("s2")
        dev = (n * F.col("u") - s1).cast(wide)
        beyond = (F.col("n") >= min_rows) & (
            ((n - 1) * dev * dev).cast(wide) > (F.lit(k * k).cast(wide) * n * (n * s2 - s1 * s1)).cast(wide))
        tested = inside.join(stats, keys, "inner").withColumn("_out", beyond)
        outcome = tested.groupBy(*keys).agg(
            F.sum(F.when(F.col("_out"), F.col("cnt")).otherwise(0)).alias("dropped"),
            F.sum(F.when(~F.col("_out"), F.col("cnt")).otherwise(0)).alias("left"),
            F.min(F.when(~F.col("_out"), F.col("u"))).alias("new_lo"),
            F.max(F.when(~F.col("_out"), F.col("u"))).alias("new_hi"))
        did_drop = F.coalesce(F.col("dropped"), F.lit(0)) > 0
        groups = (groups.join(outcome, keys, "left").select(
            *keys,
            F.when(did_drop, F.col("new_lo")).otherwise(F.col("lo")).alias("lo"),
            F.when(did_drop, F.col("new_hi")).otherwise(F.col("hi")).alias("hi"),
            (F.col("active") & did_drop & (F.col("left") >= min_rows)).alias("active"),
            (F.col("rounds") + did_drop.cast("int")).alias("rounds"))).checkpoint()
        if groups.where("active").limit(1).count() == 0:
            break
    final = within(groups.select(*keys, "lo", "hi")).groupBy(*keys).agg(
        F.sum("cnt").alias("p_n"), F.sum((F.col("u") * F.col("cnt")).cast(wide)).cast(wide).alias("p_s1"))
    return (groups.join(final, keys, "left")
            .select(*keys, mean_from_moments("p").alias("trimmed_mean"),
                    F.coalesce("p_n", F.lit(0)).cast("bigint").alias("rows_kept"),
                    F.col("rounds").cast("int").alias("rounds")))
