"""Analysis jobs over the weekly marts, each with the SQL that states its result.

Jobs take ``(spark, tables_root)``. The reference SQL constants (DuckDB
dialect, over the stored tables registered as views under their names) are
independent statements of what each job returns; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators import analytics, audit, forecast, fuzzy, marts, resolve
from pricelake.operators.marts import (
    NATIONAL_PRICE_SERIES_SQL,
    WEEKLY_STATE_PRICES_SQL,
    MEAN_SQL,
    moments_sql,
    round_ratio_sql,
)
from pricelake.operators.quality import ACCEPTED_PRODUCTS
from pricelake.operators.resolve import DEDUPED_WEEKS_SQL, RESOLVED_ONLY_SQL, RESOLVED_SQL
from pricelake.operators.staging import STAGED_MUNICIPALITIES_SQL
from pricelake.plans.weekly import resolved_prices, resolved_rows, staged_dimension, weekly_inputs
from pricelake.sources.tables import read_table


def _state_week(spark: SparkSession, root: str) -> DataFrame:
    return marts.weekly_state_prices(resolved_prices(weekly_inputs(spark, root)))


def week_over_week_change(spark: SparkSession, root: str) -> DataFrame:
    series = marts.national_price_series(resolved_prices(weekly_inputs(spark, root)))
    return analytics.week_over_week_change(series)


WEEK_OVER_WEEK_CHANGE_SQL = f"""
SELECT produto, data_inicial, preco_medio_brasil, previous_week,
       preco_medio_brasil - prev AS change,
       CASE WHEN prev <> 0 THEN (preco_medio_brasil - prev) / prev END AS change_pct
FROM (SELECT produto, data_inicial, preco_medio_brasil,
             lag(data_inicial) OVER (PARTITION BY produto ORDER BY data_inicial) AS previous_week,
             lag(preco_medio_brasil) OVER (PARTITION BY produto ORDER BY data_inicial) AS prev
      FROM ({NATIONAL_PRICE_SERIES_SQL}) s
      WHERE produto IS NOT NULL AND data_inicial IS NOT NULL)
"""


def state_price_ranking(spark: SparkSession, root: str) -> DataFrame:
    return analytics.state_price_ranking(_state_week(spark, root))


STATE_PRICE_RANKING_SQL = f"""
SELECT data_inicial, produto, uf_sigla, preco_medio_uf,
       CAST(rank() OVER (PARTITION BY data_inicial, produto ORDER BY preco_medio_uf) AS INTEGER) AS rank_asc,
       count(*) OVER (PARTITION BY data_inicial, produto) AS n_states
FROM ({WEEKLY_STATE_PRICES_SQL}) w
WHERE uf_sigla IS NOT NULL AND produto IS NOT NULL AND data_inicial IS NOT NULL
  AND preco_medio_uf IS NOT NULL
"""


def rolling_four_week_mean(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rolling_four_week_mean(_state_week(spark, root))


ROLLING_FOUR_WEEK_MEAN_SQL = f"""
SELECT a.uf_sigla, a.produto, a.data_inicial, avg(b.preco_medio_uf) AS mean_4w, count(*) AS weeks_present
FROM ({WEEKLY_STATE_PRICES_SQL}) a
JOIN ({WEEKLY_STATE_PRICES_SQL}) b
  ON a.uf_sigla = b.uf_sigla AND a.produto = b.produto
 AND b.data_inicial BETWEEN a.data_inicial - INTERVAL 27 DAY AND a.data_inicial
WHERE a.data_inicial IS NOT NULL
GROUP BY a.uf_sigla, a.produto, a.data_inicial, a.data_final
"""


def regional_price_rollup(spark: SparkSession, root: str) -> DataFrame:
    inputs = weekly_inputs(spark, root)
    regions = analytics.state_regions(inputs.snapshots)
    return analytics.regional_price_rollup(resolved_prices(inputs), regions)


REGIONAL_PRICE_ROLLUP_SQL = f"""
WITH regions AS (
  SELECT uf_sigla, min(regiao) AS regiao FROM (
    SELECT microrregiao.mesorregiao.uf.sigla AS uf_sigla, microrregiao.mesorregiao.uf.regiao.nome AS regiao
    FROM municipality_snapshots
    UNION ALL
    SELECT regiao_imediata.regiao_intermediaria.uf.sigla, regiao_imediata.regiao_intermediaria.uf.regiao.nome
    FROM municipality_snapshots)
  WHERE uf_sigla IS NOT NULL AND regiao IS NOT NULL GROUP BY uf_sigla
), rows AS (
  SELECT r.data_inicial, r.produto, r.uf_sigla, r.preco_medio_revenda, g.regiao FROM ({RESOLVED_ONLY_SQL}) r LEFT JOIN regions g ON r.uf_sigla = g.uf_sigla
  WHERE r.data_inicial IS NOT NULL AND r.produto IS NOT NULL
)
SELECT CASE WHEN gid = 0 THEN 'state' WHEN gid = 1 THEN 'region' ELSE 'national' END AS level,
       data_inicial, produto, regiao, uf_sigla, {MEAN_SQL} AS mean_price, n
FROM (SELECT data_inicial, produto, regiao, uf_sigla, grouping(regiao, uf_sigla) AS gid,
             {moments_sql('preco_medio_revenda')}, count(*) AS n
      FROM rows
      GROUP BY GROUPING SETS ((data_inicial, produto, regiao, uf_sigla), (data_inicial, produto, regiao),
                              (data_inicial, produto)))
"""


def product_price_pivot(spark: SparkSession, root: str) -> DataFrame:
    return analytics.product_price_pivot(_state_week(spark, root))


PRODUCT_PRICE_PIVOT_SQL = f"""
SELECT data_inicial, uf_sigla,
       {", ".join(f"max(CASE WHEN produto = '{p}' THEN preco_medio_uf END) AS {analytics.column_name(p)}"
                  for p in ACCEPTED_PRODUCTS)}
FROM ({WEEKLY_STATE_PRICES_SQL}) w
WHERE uf_sigla IS NOT NULL AND data_inicial IS NOT NULL
GROUP BY data_inicial, uf_sigla
"""


def ethanol_gasoline_ratio(spark: SparkSession, root: str) -> DataFrame:
    deduped = resolve.dedupe_republished_weeks(resolved_rows(weekly_inputs(spark, root)))
    return analytics.ethanol_gasoline_ratio(deduped)


ETHANOL_GASOLINE_RATIO_SQL = f"""
SELECT data_inicial, codigo_ibge, uf_sigla, etanol, gasolina,
       CASE WHEN gasolina <> 0 THEN {round_ratio_sql('etanol', 'gasolina', 4)} END AS ratio,
       CASE WHEN gasolina <> 0 THEN {round_ratio_sql('etanol', 'gasolina', 4)} < 0.7 END AS ethanol_pays
FROM (SELECT data_inicial, codigo_ibge,
             max(CASE WHEN produto = 'ETANOL HIDRATADO' THEN preco_medio_revenda END) AS etanol,
             max(CASE WHEN produto = 'GASOLINA COMUM' THEN preco_medio_revenda END) AS gasolina,
             max(uf_sigla) AS uf_sigla
      FROM ({DEDUPED_WEEKS_SQL}) d
      WHERE produto IN ('ETANOL HIDRATADO', 'GASOLINA COMUM') AND preco_medio_revenda IS NOT NULL
      GROUP BY data_inicial, codigo_ibge)
WHERE etanol IS NOT NULL AND gasolina IS NOT NULL
"""


def monthly_state_prices(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_state_prices(resolved_prices(weekly_inputs(spark, root)))


MONTHLY_STATE_PRICES_SQL = f"""
SELECT month, uf_sigla, produto, {MEAN_SQL} AS mean_price, weeks, n
FROM (SELECT date_trunc('month', data_inicial)::DATE AS month, uf_sigla, produto,
             {moments_sql('preco_medio_revenda')}, count(DISTINCT data_inicial) AS weeks, count(*) AS n
      FROM ({RESOLVED_ONLY_SQL}) r
      WHERE data_inicial IS NOT NULL AND uf_sigla IS NOT NULL AND produto IS NOT NULL
      GROUP BY ALL)
"""


def iterative_outlier_trim(spark: SparkSession, root: str) -> DataFrame:
    return analytics.iterative_outlier_trim(resolved_prices(weekly_inputs(spark, root)))


def forecast_state_prices(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_last_weeks(_state_week(spark, root))


def fuzzy_town_match(spark: SparkSession, root: str) -> DataFrame:
    inputs = weekly_inputs(spark, root)
    report = resolve.unresolved_town_report(resolved_rows(inputs))
    return fuzzy.fuzzy_town_match(report, staged_dimension(inputs))


def ingestion_audit_summary(spark: SparkSession, root: str) -> DataFrame:
    return audit.ingestion_audit_summary(read_table(spark, root, "ingestion_log"))


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    return audit.schema_drift_report(read_table(spark, root, "ingestion_log"))


def state_week_over_week_change(spark: SparkSession, root: str) -> DataFrame:
    """Weekly change of each state's mean town price per product (gaps allowed).

    The series has one value per state, product and week start: the mean of
    that week's resolved town prices.
    """
    series = analytics.state_week_series(resolved_prices(weekly_inputs(spark, root)))
    return analytics.week_over_week_change(series, ("uf_sigla", "produto"), "preco_medio_uf")


STATE_WEEK_OVER_WEEK_CHANGE_SQL = f"""
SELECT uf_sigla, produto, data_inicial, preco_medio_uf, previous_week,
       preco_medio_uf - prev AS change,
       CASE WHEN prev <> 0 THEN (preco_medio_uf - prev) / prev END AS change_pct
FROM (SELECT uf_sigla, produto, data_inicial, preco_medio_uf,
             lag(data_inicial) OVER (PARTITION BY uf_sigla, produto ORDER BY data_inicial) AS previous_week,
             lag(preco_medio_uf) OVER (PARTITION BY uf_sigla, produto ORDER BY data_inicial) AS prev
      FROM (SELECT uf_sigla, produto, data_inicial, {MEAN_SQL} AS preco_medio_uf
            FROM (SELECT uf_sigla, produto, data_inicial, {moments_sql('preco_medio_revenda')}
                  FROM ({RESOLVED_ONLY_SQL}) r
                  WHERE uf_sigla IS NOT NULL AND produto IS NOT NULL AND data_inicial IS NOT NULL
                  GROUP BY ALL)) s)
"""


def weekly_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per week and state: share of official towns surveyed and share of rows resolved."""
    inputs = weekly_inputs(spark, root)
    return analytics.weekly_coverage_report(resolved_rows(inputs), staged_dimension(inputs))


WEEKLY_COVERAGE_REPORT_SQL = f"""
WITH towns AS (
  SELECT uf_sigla, count(DISTINCT codigo_ibge) AS official_towns
  FROM ({STAGED_MUNICIPALITIES_SQL}) d
  WHERE uf_sigla IS NOT NULL AND codigo_ibge IS NOT NULL GROUP BY uf_sigla
), weekly AS (
  SELECT data_inicial, uf_sigla, count(*) AS rows,
         count(*) FILTER (WHERE NOT municipio_nao_resolvido) AS resolved_rows,
         count(DISTINCT codigo_ibge) AS surveyed_towns
  FROM ({RESOLVED_SQL}) r
  WHERE data_inicial IS NOT NULL AND uf_sigla IS NOT NULL GROUP BY data_inicial, uf_sigla
)
SELECT w.data_inicial, w.uf_sigla, w.rows, w.resolved_rows, w.surveyed_towns,
       CAST(coalesce(t.official_towns, 0) AS BIGINT) AS official_towns,
       CASE WHEN t.official_towns > 0 THEN w.surveyed_towns / t.official_towns END AS town_coverage,
       w.resolved_rows / w.rows AS resolved_share
FROM weekly w LEFT JOIN towns t ON w.uf_sigla = t.uf_sigla
"""
