"""Jobs that follow prices, towns and town names along time, with the SQL that states their results."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions import parse
from pricelake.operators import aliases, fuzzy, history, marts, resolve, slips
from pricelake.operators.resolve import DEDUPED_WEEKS_SQL, RESOLVED_ONLY_SQL
from pricelake.operators.staging import FLATTENED_MUNICIPALITIES_SQL, STAGED_WEEKLY_PRICES_SQL
from pricelake.plans.weekly import flatten_municipalities, resolved_prices, resolved_rows, stage_weekly_prices, staged_dimension, weekly_inputs
from pricelake.session import work_dir
from pricelake.sources.tables import read_table

#: First moment that the earlier release of the marts no longer holds.
RELEASE = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def extend_town_aliases(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the next alias dictionary (``town_aliases``) and the entries it leaves out (``left_out``); returns the former."""
    out = out_root or work_dir(spark, "town-aliases")
    inputs = weekly_inputs(spark, root)
    dim = staged_dimension(inputs)
    judged = aliases.judge_aliases(inputs.aliases, dim)
    judged.where(F.col("reason").isNotNull()).drop("nome_municipio").write.mode("overwrite").parquet(f"{out}/left_out")
    suggestions = fuzzy.fuzzy_town_match(resolve.unresolved_town_report(resolved_rows(inputs)), dim)
    aliases.next_aliases(judged, suggestions).write.mode("overwrite").parquet(f"{out}/town_aliases")
    return spark.read.parquet(f"{out}/town_aliases")


def matched_town_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly price index per product over the towns surveyed in both months."""
    return history.matched_town_price_index(resolve.dedupe_republished_weeks(resolved_rows(weekly_inputs(spark, root))))


MATCHED_TOWN_PRICE_INDEX_SQL = f"""
WITH towns AS (
  SELECT produto, date_trunc('month', data_inicial)::DATE AS month, codigo_ibge, avg(preco_medio_revenda) AS price
  FROM ({DEDUPED_WEEKS_SQL}) d WHERE preco_medio_revenda > 0 GROUP BY ALL
), months AS (
  SELECT produto, month, lag(month) OVER (PARTITION BY produto ORDER BY month) AS previous_month
  FROM (SELECT DISTINCT produto, month FROM towns)
), links AS (
  SELECT m.produto, m.month, m.previous_month, count(b.price) AS matched_towns, avg(ln(a.price / b.price)) AS log_link
  FROM months m JOIN towns a ON a.produto = m.produto AND a.month = m.month
  LEFT JOIN towns b ON b.produto = a.produto AND b.codigo_ibge = a.codigo_ibge AND b.month = m.previous_month
  GROUP BY ALL
)
SELECT produto, month, previous_month, matched_towns, exp(log_link) AS link,
       100 * exp(sum(coalesce(log_link, 0)) OVER (PARTITION BY produto ORDER BY month)) AS price_index
FROM links
"""


def price_revision_report(spark: SparkSession, root: str) -> DataFrame:
    """How later publications changed each town price."""
    return history.price_revision_report(resolved_prices(weekly_inputs(spark, root)))


PRICE_REVISION_REPORT_SQL = f"""
SELECT *, last_price - first_price AS revision,
       CASE WHEN first_price <> 0 THEN (last_price - first_price) / first_price END AS revision_pct
FROM (SELECT data_inicial, codigo_ibge, produto, count(*) AS publications,
             arg_min(price, ingested_at) AS first_price, arg_max(price, ingested_at) AS last_price
      FROM (SELECT data_inicial, codigo_ibge, produto, ingested_at,
                   sum(DISTINCT preco_medio_revenda * 1000)::DOUBLE / (count(DISTINCT preco_medio_revenda) * 1000) AS price
            FROM ({RESOLVED_ONLY_SQL}) r
            WHERE data_inicial IS NOT NULL AND produto IS NOT NULL AND preco_medio_revenda IS NOT NULL GROUP BY ALL)
      GROUP BY ALL)
WHERE publications > 1
"""


def municipality_changes(spark: SparkSession, root: str) -> DataFrame:
    """Towns that differ between each official list and the one before it."""
    return history.municipality_changes(flatten_municipalities(spark, root))


MUNICIPALITY_CHANGES_SQL = f"""
WITH towns AS (SELECT DISTINCT codigo_ibge, nome_municipio, uf_sigla, snapshot_date FROM ({FLATTENED_MUNICIPALITIES_SQL}) f),
days AS (SELECT day, before FROM (SELECT day, lag(day) OVER (ORDER BY day) AS before
         FROM (SELECT DISTINCT snapshot_date AS day FROM towns)) WHERE before IS NOT NULL),
earlier AS (SELECT d.day, d.before, t.* FROM days d JOIN towns t ON t.snapshot_date = d.before),
later AS (SELECT d.day, d.before, t.* FROM days d JOIN towns t ON t.snapshot_date = d.day)
SELECT day AS snapshot_date, before AS previous_snapshot, codigo_ibge, 'added' AS change, NULL AS old_value, nome_municipio AS new_value
FROM later ANTI JOIN earlier USING (day, codigo_ibge)
UNION ALL
SELECT day, before, codigo_ibge, 'removed', nome_municipio, NULL FROM earlier ANTI JOIN later USING (day, codigo_ibge)
UNION ALL
SELECT l.day, l.before, codigo_ibge, 'renamed', e.nome_municipio, l.nome_municipio
FROM later l JOIN earlier e USING (day, codigo_ibge) WHERE l.nome_municipio IS DISTINCT FROM e.nome_municipio
UNION ALL
SELECT l.day, l.before, codigo_ibge, 'moved', e.uf_sigla, l.uf_sigla
FROM later l JOIN earlier e USING (day, codigo_ibge) WHERE l.uf_sigla <> e.uf_sigla
"""


def repair_decimal_slips(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write all staged price rows with misplaced decimal points undone; returns the list of corrections."""
    found = slips.find_slips(stage_weekly_prices(spark, root))
    slips.undo_slips(found).write.mode("overwrite").parquet(out or work_dir(spark, "repaired-prices"))
    return slips.slip_report(found)


DECIMAL_SLIPS_SQL = f"""
WITH staged AS (SELECT * FROM ({STAGED_WEEKLY_PRICES_SQL}) s WHERE produto IS NOT NULL AND data_inicial IS NOT NULL),
usual AS (SELECT produto, year(data_inicial) AS year, median(preco_medio_revenda::DOUBLE) AS typical_price
          FROM staged WHERE preco_medio_revenda > 0 GROUP BY ALL),
cells AS (
  SELECT s.*, typical_price, unnest([
    {{'name': 'preco_medio_revenda', 'value': preco_medio_revenda, 'judged': preco_medio_revenda}},
    {{'name': 'preco_minimo_revenda', 'value': preco_minimo_revenda, 'judged': preco_minimo_revenda}},
    {{'name': 'preco_maximo_revenda', 'value': preco_maximo_revenda, 'judged': preco_maximo_revenda}},
    {{'name': 'desvio_padrao_revenda', 'value': desvio_padrao_revenda, 'judged': preco_medio_revenda}}]) AS cell
  FROM staged s JOIN usual u ON u.produto = s.produto AND u.year = year(s.data_inicial)
)
SELECT _source_file, uf_sigla, nome_municipio_raw, data_inicial, produto, cell.name AS column_name, cell.value::DECIMAL(10,3) AS value,
       typical_price, k::INTEGER AS shift, cell.value::DOUBLE / pow(10.0, k) AS corrected
FROM cells, range(-8, 9) places(k)
WHERE k <> 0 AND cell.value IS NOT NULL AND cell.judged::DOUBLE / pow(10.0, k) BETWEEN typical_price * 2 / 3 AND typical_price * 3 / 2
"""


def mart_release_changes(spark: SparkSession, root: str, moment: dt.datetime = RELEASE) -> DataFrame:
    """What later loads and town lists changed in the state mart, against its release at `moment`."""
    inputs = weekly_inputs(spark, root)
    earlier = replace(inputs, bronze=inputs.bronze.where(parse.parse_instant("_ingested_at") < F.lit(moment)),
                      snapshots=inputs.snapshots.where(F.col("snapshot_date") < F.lit(moment.date())))
    return history.mart_release_changes(marts.weekly_state_prices(resolved_prices(earlier)), marts.weekly_state_prices(resolved_prices(inputs)))


MART_RELEASE_CHANGES_SQL = f"""
WITH old AS (
  WITH weekly_prices_raw AS (SELECT * FROM main.weekly_prices_raw WHERE CAST(_ingested_at AS TIMESTAMPTZ) < TIMESTAMPTZ '2026-07-01 00:00:00+00'),
       municipality_snapshots AS (SELECT * FROM main.municipality_snapshots WHERE snapshot_date < DATE '2026-07-01')
  SELECT * FROM ({marts.WEEKLY_STATE_PRICES_SQL}) m
), new AS (SELECT * FROM ({marts.WEEKLY_STATE_PRICES_SQL}) m)
SELECT coalesce(n.data_inicial, o.data_inicial) AS data_inicial, coalesce(n.data_final, o.data_final) AS data_final,
       coalesce(n.uf_sigla, o.uf_sigla) AS uf_sigla, coalesce(n.produto, o.produto) AS produto,
       CASE WHEN o.n_municipios IS NULL THEN 'added' WHEN n.n_municipios IS NULL THEN 'removed' ELSE 'revised' END AS change,
       o.preco_medio_uf AS old_price, o.n_municipios AS old_rows, n.preco_medio_uf AS new_price, n.n_municipios AS new_rows
FROM old o FULL JOIN new n ON hash(o.data_inicial, o.data_final, o.uf_sigla, o.produto) = hash(n.data_inicial, n.data_final, n.uf_sigla, n.produto)
WHERE o.n_municipios IS DISTINCT FROM n.n_municipios OR (o.preco_medio_uf IS NULL) <> (n.preco_medio_uf IS NULL)
   OR abs(o.preco_medio_uf - n.preco_medio_uf) > 0.000001
"""


def price_coordination_screen(spark: SparkSession, root: str) -> DataFrame:
    """Towns whose margins grow when their stations' prices move closer together."""
    weeks = resolve.dedupe_republished_weeks(resolved_rows(weekly_inputs(spark, root)))
    return history.price_coordination_screen(weeks, read_table(spark, root, "distribution_prices"))


def _rounded_ratio_sql(part: str, whole: str) -> str:
    """Quotient of two whole numbers to four places, half away from zero, in whole numbers throughout."""
    return f"sign({part}) * ((2 * abs({part}) * 10000 + {whole}) // (2 * {whole})) / 10000.0"


PRICE_COORDINATION_SQL = f"""
WITH wholesale AS (
  SELECT data_inicial, uf_sigla, produto, count(DISTINCT preco_medio_distribuicao) AS n,
         sum(DISTINCT preco_medio_distribuicao * 1000)::BIGINT AS paid
  FROM distribution_prices WHERE preco_medio_distribuicao > 0 GROUP BY ALL
), weeks AS (
  SELECT codigo_ibge, produto, (preco_medio_revenda * 1000)::BIGINT * n - paid AS gain, paid,
         (desvio_padrao_revenda * 1000)::BIGINT AS deviation, (preco_medio_revenda * 1000)::BIGINT AS price
  FROM ({DEDUPED_WEEKS_SQL}) d JOIN wholesale w USING (data_inicial, uf_sigla, produto)
  WHERE preco_medio_revenda > 0 AND desvio_padrao_revenda IS NOT NULL AND numero_postos_pesquisados > 1
), ratios AS (
  SELECT codigo_ibge, produto, {_rounded_ratio_sql('gain', 'paid')} AS margin, {_rounded_ratio_sql('deviation', 'price')} AS dispersion FROM weeks
), ranks AS (
  SELECT *, rank() OVER (PARTITION BY codigo_ibge, produto ORDER BY margin) + count(*) OVER (PARTITION BY codigo_ibge, produto, margin) / 2.0 AS a,
         rank() OVER (PARTITION BY codigo_ibge, produto ORDER BY dispersion) + count(*) OVER (PARTITION BY codigo_ibge, produto, dispersion) / 2.0 AS b
  FROM ratios
)
SELECT codigo_ibge, produto, count(*) AS weeks, median(margin)::DOUBLE AS median_margin, median(dispersion)::DOUBLE AS median_dispersion,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN round(corr(a, b), 4) END AS rank_correlation
FROM ranks GROUP BY ALL
"""
