"""Gold marts over resolved weekly town prices.

All aggregations are plain group-bys built from sums and counts of exact
integer moments (see ``functions.stats``), so Spark plans partial and final
hash aggregates and never gathers a group's rows in one task. Statistics are
joined back to rows (z-scores) instead of using a window, so only the small
per-group table crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, DoubleType, StringType, StructField, StructType

from pricelake.functions.stats import mean_from_moments, moment_aggs, stddev_from_moments
from pricelake.operators.resolve import RESOLVED_ONLY_SQL
from pricelake.sources.lookups import bounded_broadcast

PRICE = DecimalType(10, 3)


STATE_KEYS = ["data_inicial", "data_final", "uf_sigla", "produto"]


def state_week_sums(resolved: DataFrame) -> DataFrame:
    """What the state mart is made of, per week, state and product: counts, exact sums and extremes."""
    return resolved.groupBy(*STATE_KEYS).agg(
        *moment_aggs("preco_medio_revenda", "p"),
        F.min("preco_minimo_revenda").alias("preco_minimo_uf"),
        F.max("preco_maximo_revenda").alias("preco_maximo_uf"),
        F.count(F.lit(1)).alias("n_municipios"))


def merge_state_week_sums(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The sums of two sets of rows together, without either's rows."""
    return stored.unionByName(new).groupBy(*STATE_KEYS).agg(
        *[F.sum(c).cast(stored.schema[c].dataType).alias(c) for c in ("p_n", "p_s1", "p_s2")],
        F.min("preco_minimo_uf").alias("preco_minimo_uf"), F.max("preco_maximo_uf").alias("preco_maximo_uf"),
        F.sum("n_municipios").alias("n_municipios"))


def state_week_figures(sums: DataFrame) -> DataFrame:
    """The state mart's columns from its sums."""
    return sums.select(*STATE_KEYS, mean_from_moments("p").alias("preco_medio_uf"), "preco_minimo_uf", "preco_maximo_uf",
                       stddev_from_moments("p").alias("desvio_padrao_uf"), "n_municipios")


def weekly_state_prices(resolved: DataFrame) -> DataFrame:
    """Per week, state and product: mean of town means, extremes, spread, rows.

    The mean is unweighted over non-null town means; the deviation is the
    sample deviation of those means (null under two values); ``n_municipios``
    counts rows, not distinct towns. Null keys form their own group.
    """
    return state_week_figures(state_week_sums(resolved))


def national_price_series(resolved: DataFrame) -> DataFrame:
    """Per week and product: mean over all town rows (not of state means), extremes."""
    return (resolved.groupBy("data_inicial", "produto")
            .agg(*moment_aggs("preco_medio_revenda", "p"),
                 F.min("preco_minimo_revenda").alias("preco_minimo_brasil"),
                 F.max("preco_maximo_revenda").alias("preco_maximo_brasil"))
            .select("data_inicial", "produto",
                    mean_from_moments("p").alias("preco_medio_brasil"),
                    "preco_minimo_brasil", "preco_maximo_brasil")
            .orderBy(F.col("data_inicial").asc_nulls_first(), F.col("produto").asc_nulls_first()))


def product_week_stats(resolved: DataFrame) -> DataFrame:
    """Nationwide mean and sample deviation of town prices per product and week."""
    return (resolved.groupBy("produto", "data_inicial")
            .agg(*moment_aggs("preco_medio_revenda", "p"))
            .select("produto", "data_inicial",
                    mean_from_moments("p").alias("media_produto_semana"),
                    stddev_from_moments("p").alias("desvio_produto_semana")))


def price_zscores(resolved: DataFrame) -> DataFrame:
    """Each resolved price scored against its product's nationwide weekly stats.

    Rows with a null product or week drop out of the inner join. z is rounded
    half away from zero to 3 places, null unless the deviation is above 0.

    Two passes, no shuffle of the rows: the statistics (one row per product
    and week, from partial aggregates) are materialised by a checkpoint, then
    broadcast after a size check and joined back to every row. A window over
    (product, week) would instead shuffle every row and hold a whole
    nationwide group in one task.
    """
    stats = bounded_broadcast(product_week_stats(resolved).checkpoint())
    rows = resolved.select("codigo_ibge", "nome_municipio_ibge", "uf_sigla", "produto",
                           "data_inicial", "preco_medio_revenda")
    joined = rows.join(stats, ["produto", "data_inicial"], "inner")
    z = F.when((F.col("desvio_produto_semana") > 0) & F.col("preco_medio_revenda").isNotNull(),
               F.round((F.col("preco_medio_revenda").cast("double") - F.col("media_produto_semana"))
                       / F.col("desvio_produto_semana"), 3))
    return joined.select("codigo_ibge", "nome_municipio_ibge", "uf_sigla", "produto", "data_inicial",
                         "preco_medio_revenda", "media_produto_semana", "desvio_produto_semana",
                         z.alias("z_score"))


def top_anomalies(resolved: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Every z-scored row with |rounded z| >= threshold, largest first."""
    scored = price_zscores(resolved)
    return (scored.where(F.abs("z_score") >= F.lit(threshold))
            .orderBy(F.abs("z_score").desc()))


def price_dispersion(resolved: DataFrame) -> DataFrame:
    """Per resolved row: deviation / mean price, to 4 places, null unless price > 0.

    The division and rounding run on exact decimals (half away from zero),
    then the result is a double. The published coefficient is ignored.
    """
    ratio = F.round(F.col("desvio_padrao_revenda") / F.col("preco_medio_revenda"), 4)
    cv = F.when((F.col("preco_medio_revenda") > 0) & F.col("desvio_padrao_revenda").isNotNull(),
                ratio.cast("double"))
    return resolved.select("codigo_ibge", "nome_municipio_ibge", "uf_sigla", "produto", "data_inicial",
                           "preco_medio_revenda", "desvio_padrao_revenda",
                           cv.alias("coeficiente_variacao"))


MARGIN_SCHEMA = StructType([
    StructField("data_inicial", DateType()),
    StructField("uf_sigla", StringType()),
    StructField("produto", StringType()),
    StructField("preco_medio_revenda", PRICE),
    StructField("preco_medio_distribuicao", PRICE),
    StructField("margem_absoluta", PRICE),
    StructField("margem_relativa", DoubleType()),
])


def retail_distribution_margin(state_week: DataFrame, distribution: DataFrame | None) -> DataFrame:
    """Retail minus distribution price per state, product and week.

    Inner join of the state mart to distribution prices on week, state and
    product (a repeated distribution row repeats the output row). Without a
    distribution table the result is empty with the same columns.
    """
    if distribution is None:
        spark = state_week.sparkSession
        return spark.createDataFrame([], MARGIN_SCHEMA)
    retail = state_week.select(
        "data_inicial", "uf_sigla", "produto",
        F.col("preco_medio_uf").cast(PRICE).alias("preco_medio_revenda"))
    dist = distribution.select("data_inicial", "uf_sigla", "produto",
                               F.col("preco_medio_distribuicao").cast(PRICE))
    joined = retail.join(dist, ["data_inicial", "uf_sigla", "produto"], "inner")
    margin = (F.col("preco_medio_revenda") - F.col("preco_medio_distribuicao")).cast(PRICE)
    relative = F.when(F.col("preco_medio_distribuicao") != 0,
                      F.round(margin / F.col("preco_medio_distribuicao"), 4).cast("double"))
    return joined.select("data_inicial", "uf_sigla", "produto", "preco_medio_revenda",
                         "preco_medio_distribuicao", margin.alias("margem_absoluta"),
                         relative.alias("margem_relativa"))


# --- reference SQL (DuckDB dialect) ----------------------------------------
# Exact-moment statistics mirror ``functions.stats``: integer sums of
# thousandths, one division for the mean, integer moments for the variance.

def moments_sql(x: str) -> str:
    u = f"CAST({x} * 1000 AS DECIMAL(38,0))"
    return f"count({x}) AS p_n, sum({u}) AS p_s1, sum({u} * {u}) AS p_s2"


MEAN_SQL = "CASE WHEN p_n > 0 THEN CAST(p_s1 AS DOUBLE) / (CAST(p_n AS DOUBLE) * 1000.0) END"
STDDEV_SQL = ("CASE WHEN p_n > 1 THEN sqrt(CAST(CAST(p_n AS DECIMAL(38,0)) * p_s2 - p_s1 * p_s1 AS DOUBLE)"
               " / ((CAST(p_n AS DOUBLE) * CAST(p_n - 1 AS DOUBLE)) * 1000000.0)) END")


def round_ratio_sql(num: str, den: str, places: int) -> str:
    """num / den of two 3-place decimals, rounded half away from zero, exactly."""
    scale = 10 ** places
    n, d = f"CAST({num} * 1000 AS HUGEINT)", f"CAST({den} * 1000 AS HUGEINT)"
    return (f"(sign({n}) * sign({d}) * ((abs({n}) * {2 * scale} + abs({d})) // (2 * abs({d}))))"
            f" / {float(scale)}")


WEEKLY_STATE_PRICES_SQL = f"""
SELECT data_inicial, data_final, uf_sigla, produto, {MEAN_SQL} AS preco_medio_uf,
       preco_minimo_uf, preco_maximo_uf, {STDDEV_SQL} AS desvio_padrao_uf, n_municipios
FROM (SELECT data_inicial, data_final, uf_sigla, produto, {moments_sql('preco_medio_revenda')},
             min(preco_minimo_revenda) AS preco_minimo_uf, max(preco_maximo_revenda) AS preco_maximo_uf,
             count(*) AS n_municipios
      FROM ({RESOLVED_ONLY_SQL}) r GROUP BY ALL) g
"""

NATIONAL_PRICE_SERIES_SQL = f"""
SELECT data_inicial, produto, {MEAN_SQL} AS preco_medio_brasil, preco_minimo_brasil, preco_maximo_brasil
FROM (SELECT data_inicial, produto, {moments_sql('preco_medio_revenda')},
             min(preco_minimo_revenda) AS preco_minimo_brasil, max(preco_maximo_revenda) AS preco_maximo_brasil
      FROM ({RESOLVED_ONLY_SQL}) r GROUP BY ALL) g
ORDER BY data_inicial NULLS FIRST, produto NULLS FIRST
"""

PRODUCT_WEEK_STATS_SQL = f"""
SELECT produto, data_inicial, {MEAN_SQL} AS media_produto_semana, {STDDEV_SQL} AS desvio_produto_semana
FROM (SELECT produto, data_inicial, {moments_sql('preco_medio_revenda')}
      FROM ({RESOLVED_ONLY_SQL}) r GROUP BY ALL) g
"""

PRICE_ZSCORES_SQL = f"""
SELECT r.codigo_ibge, r.nome_municipio_ibge, r.uf_sigla, r.produto, r.data_inicial, r.preco_medio_revenda,
       s.media_produto_semana, s.desvio_produto_semana,
       CASE WHEN s.desvio_produto_semana > 0 AND r.preco_medio_revenda IS NOT NULL
            THEN round((CAST(r.preco_medio_revenda AS DOUBLE) - s.media_produto_semana)
                       / s.desvio_produto_semana, 3) END AS z_score
FROM ({RESOLVED_ONLY_SQL}) r
JOIN ({PRODUCT_WEEK_STATS_SQL}) s ON r.produto = s.produto AND r.data_inicial = s.data_inicial
"""

TOP_ANOMALIES_SQL = f"""
SELECT * FROM ({PRICE_ZSCORES_SQL}) z WHERE abs(z_score) >= 2 ORDER BY abs(z_score) DESC
"""

PRICE_DISPERSION_SQL = f"""
SELECT codigo_ibge, nome_municipio_ibge, uf_sigla, produto, data_inicial, preco_medio_revenda,
       desvio_padrao_revenda,
       CASE WHEN preco_medio_revenda > 0 AND desvio_padrao_revenda IS NOT NULL
            THEN {round_ratio_sql('desvio_padrao_revenda', 'preco_medio_revenda', 4)} END
         AS coeficiente_variacao
FROM ({RESOLVED_ONLY_SQL}) r
"""

RETAIL_DISTRIBUTION_MARGIN_SQL = f"""
WITH retail AS (
  SELECT data_inicial, uf_sigla, produto,
         CAST((CAST(2 * p_s1 + p_n AS HUGEINT) // CAST(2 * p_n AS HUGEINT)) / 1000 AS DECIMAL(10,3)) AS preco_medio_revenda
  FROM (SELECT data_inicial, data_final, uf_sigla, produto, {moments_sql('preco_medio_revenda')}
        FROM ({RESOLVED_ONLY_SQL}) r GROUP BY ALL) g
), joined AS (
  SELECT r.data_inicial, r.uf_sigla, r.produto, r.preco_medio_revenda,
         CAST(d.preco_medio_distribuicao AS DECIMAL(10,3)) AS preco_medio_distribuicao
  FROM retail r JOIN distribution_prices d
    ON r.data_inicial = d.data_inicial AND r.uf_sigla = d.uf_sigla AND r.produto = d.produto
)
SELECT data_inicial, uf_sigla, produto, preco_medio_revenda, preco_medio_distribuicao,
       CAST(preco_medio_revenda - preco_medio_distribuicao AS DECIMAL(10,3)) AS margem_absoluta,
       CASE WHEN preco_medio_distribuicao <> 0
            THEN {round_ratio_sql('(preco_medio_revenda - preco_medio_distribuicao)', 'preco_medio_distribuicao', 4)}
       END AS margem_relativa
FROM joined
"""
