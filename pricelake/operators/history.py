"""Prices and towns along time: matched-town indices, revisions of published prices, changes of the town list.

Every step is a group-by on keys that include the town, or a window over the
few months of one town or product, so no group grows with the survey as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.stats import mean_from_moments, moment_aggs


def matched_town_price_index(weeks: DataFrame) -> DataFrame:
    """Monthly price index per product over the towns that have a price in both of two following months.

    ``weeks`` has one row per week, town and product. ``link`` is the geometric
    mean of the matched towns' price ratios to ``previous_month``, the latest
    earlier month with any price; the index starts at 100 and is multiplied by
    each link. Months without a match keep the index before them.
    """
    priced = weeks.where(F.col("preco_medio_revenda") > 0)
    towns = (priced.groupBy("produto", F.trunc("data_inicial", "month").alias("month"), "codigo_ibge")
             .agg(*moment_aggs("preco_medio_revenda", "p")).withColumn("price", mean_from_moments("p")))
    by_town = Window.partitionBy("produto", "codigo_ibge").orderBy("month")
    steps = towns.select("produto", "month", F.lag("month").over(by_town).alias("town_before"),
                         F.log(F.col("price") / F.lag("price").over(by_town)).alias("step"))
    # A town's step counts only if the town was priced in the product's month before, which is the latest of all towns'.
    months = (steps.groupBy("produto", "month", "town_before")
              .agg(F.count("step").alias("towns"), F.sum("step").alias("steps"))
              .groupBy("produto", "month")
              .agg(F.collect_list(F.struct("town_before", "towns", "steps")).alias("groups")))
    by_product = Window.partitionBy("produto").orderBy("month")
    matched = months.withColumn("previous_month", F.lag("month").over(by_product)) \
        .withColumn("match", F.filter("groups", lambda g: g["town_before"] == F.col("previous_month")))
    logs = F.get("match", F.lit(0))
    linked = matched.select("produto", "month", "previous_month",
                            F.coalesce(logs["towns"], F.lit(0)).cast("bigint").alias("matched_towns"),
                            (logs["steps"] / logs["towns"]).alias("log_link"))
    chained = F.sum(F.coalesce("log_link", F.lit(0.0))).over(by_product)
    return linked.select("produto", "month", "previous_month", "matched_towns", F.exp("log_link").alias("link"),
                         (F.exp(chained) * 100).alias("price_index"))


def price_revision_report(resolved: DataFrame) -> DataFrame:
    """First and last published price per week, town and product, where at least two publications give one.

    A publication is a load instant. Its price is the mean of the distinct
    values that it gives, so exact repeats change nothing.
    """
    keys = ["data_inicial", "codigo_ibge", "produto"]
    values = resolved.where(F.col("data_inicial").isNotNull() & F.col("produto").isNotNull()
                            & F.col("preco_medio_revenda").isNotNull() & F.col("ingested_at").isNotNull()) \
        .select(*keys, "ingested_at", "preco_medio_revenda").distinct()
    published = values.groupBy(*keys, "ingested_at").agg(*moment_aggs("preco_medio_revenda", "p")) \
        .select(*keys, "ingested_at", mean_from_moments("p").alias("price"))
    first, last = F.col("first_price"), F.col("last_price")
    return (published.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("publications"), F.min_by("price", "ingested_at").alias("first_price"),
                 F.max_by("price", "ingested_at").alias("last_price"))
            .where(F.col("publications") > 1)
            .select(*keys, "publications", "first_price", "last_price", (last - first).alias("revision"),
                    F.when(first != 0, (last - first) / first).alias("revision_pct")))


def municipality_changes(flat: DataFrame) -> DataFrame:
    """Towns added, removed, renamed or moved between each snapshot and the one before it.

    Each town row serves twice, as the later state of its own snapshot and as
    the earlier state of the next one, so one group-by on snapshot and code
    compares the two. The first snapshot gives no rows; names compare exactly.
    """
    order = Window.orderBy("snapshot_date")
    days = flat.select("snapshot_date").distinct().select(
        "snapshot_date", F.lag("snapshot_date").over(order).alias("before"), F.lead("snapshot_date").over(order).alias("next"))
    town = F.struct("nome_municipio", "uf_sigla")
    sides = F.array(
        F.struct(F.col("snapshot_date").alias("day"), F.col("before").alias("previous_snapshot"), town.alias("later"), F.lit(None).cast(
            "struct<nome_municipio:string,uf_sigla:string>").alias("earlier")),
        F.struct(F.col("next").alias("day"), F.col("snapshot_date").alias("previous_snapshot"), F.lit(None).cast(
            "struct<nome_municipio:string,uf_sigla:string>").alias("later"), town.alias("earlier")))
    compared = (flat.where(F.col("codigo_ibge").isNotNull()).join(F.broadcast(days), "snapshot_date")
                .select("codigo_ibge", F.inline(sides))
                .where(F.col("day").isNotNull() & F.col("previous_snapshot").isNotNull())
                .groupBy("day", "previous_snapshot", "codigo_ibge")
                .agg(F.max("later").alias("later"), F.max("earlier").alias("earlier")))

    def change(name: str, applies: F.Column, field: str) -> F.Column:
        return F.when(applies, F.struct(F.lit(name).alias("change"), F.col(f"earlier.{field}").alias("old_value"),
                                        F.col(f"later.{field}").alias("new_value")))

    both = F.col("earlier").isNotNull() & F.col("later").isNotNull()
    changes = F.array_compact(F.array(
        change("added", F.col("earlier").isNull(), "nome_municipio"),
        change("removed", F.col("later").isNull(), "nome_municipio"),
        change("renamed", both & ~F.col("earlier.nome_municipio").eqNullSafe(F.col("later.nome_municipio")), "nome_municipio"),
        change("moved", both & (F.col("earlier.uf_sigla") != F.col("later.uf_sigla")), "uf_sigla")))
    return compared.select(F.col("day").alias("snapshot_date"), "previous_snapshot", "codigo_ibge", F.inline(changes))


def mart_release_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Groups of the state mart that one release has and the other lacks, or whose price or number of towns differs."""
    keys = ["data_inicial", "data_final", "uf_sigla", "produto"]
    figures = F.struct(F.col("preco_medio_uf").alias("price"), F.col("n_municipios").alias("rows"))
    both = old.select(*keys, figures.alias("old"), F.lit(None).cast("struct<price:double,rows:bigint>").alias("new")).unionByName(
        new.select(*keys, F.lit(None).cast("struct<price:double,rows:bigint>").alias("old"), figures.alias("new")))
    price_differs = ~F.col("old.price").eqNullSafe(F.col("new.price")) & (F.coalesce(F.abs(F.col("old.price") - F.col("new.price")), F.lit(1.0)) > 1e-6)
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when((F.col("old.rows") != F.col("new.rows")) | price_differs, "revised"))
    return (both.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new")).withColumn("change", change)
            .where(F.col("change").isNotNull())
            .select(*keys, "change", F.col("old.price").alias("old_price"), F.col("old.rows").alias("old_rows"),
                    F.col("new.price").alias("new_price"), F.col("new.rows").alias("new_rows")))


def price_coordination_screen(weeks: DataFrame, distribution: DataFrame) -> DataFrame:
    """Per town and product, how the margin over wholesale moves with the spread of the stations' prices.

    A rank correlation near -1 says that margins grow when prices move closer together. Ratios are exact decimals
    before they are rounded, so equal weeks tie; a town has one row per week and product, so its windows stay small.
    """
    wholesale = (distribution.where(F.col("preco_medio_distribuicao") > 0).select("data_inicial", "uf_sigla", "produto", "preco_medio_distribuicao")
                 .distinct().groupBy("data_inicial", "uf_sigla", "produto")
                 .agg(F.count("*").alias("quotes"), F.sum("preco_medio_distribuicao").cast("decimal(12,3)").alias("paid")))
    price, deviation = F.col("preco_medio_revenda"), F.col("desvio_padrao_revenda")
    surveyed = weeks.where((price > 0) & deviation.isNotNull() & (F.col("numero_postos_pesquisados") > 1))
    paid = F.col("paid")
    ratios = surveyed.join(wholesale, ["data_inicial", "uf_sigla", "produto"]).select(
        "codigo_ibge", "produto",
        F.round((price * F.col("quotes").cast("decimal(5,0)") - paid) / paid, 4).cast("double").alias("margin"),
        F.round(deviation.cast("decimal(10,3)") / price, 4).cast("double").alias("dispersion"))

    group = Window.partitionBy("codigo_ibge", "produto")

    def mean_rank(name: str) -> F.Column:
        return F.rank().over(group.orderBy(name)) + (F.count("*").over(Window.partitionBy("codigo_ibge", "produto", name)) - 1) / 2

    def varies(name: str) -> F.Column:
        return F.min(name).over(group) < F.max(name).over(group)

    # Without ranks the correlation is null; over constant ones it would divide by zero.
    return (ratios.withColumn("varied", varies("margin") & varies("dispersion"))
            .withColumn("margin_rank", F.when(F.col("varied"), mean_rank("margin")))
            .withColumn("dispersion_rank", F.when(F.col("varied"), mean_rank("dispersion")))
            .groupBy("codigo_ibge", "produto")
            .agg(F.count("*").alias("weeks"), F.percentile("margin", F.lit(0.5)).alias("median_margin"),
                 F.percentile("dispersion", F.lit(0.5)).alias("median_dispersion"),
                 F.round(F.corr("margin_rank", "dispersion_rank"), 4).alias("rank_correlation")))
