"""Data-quality checks that return their failing rows.

Each check is a function ``DataFrame(s) -> DataFrame`` whose rows are the
failures: zero rows is a pass. Checks never stop a run; the report summarises
them with one overall verdict, where warnings never fail it.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from pricelake.operators.marts import PRICE_DISPERSION_SQL, WEEKLY_STATE_PRICES_SQL
from pricelake.operators.resolve import RESOLVED_SQL
from pricelake.operators.staging import STAGED_MUNICIPALITIES_SQL, STAGED_WEEKLY_PRICES_SQL

ACCEPTED_PRODUCTS = [
    # The seven product labels of the weekly survey, in the survey's order.
    "GASOLINA COMUM", "GASOLINA ADITIVADA", "ETANOL HIDRATADO",
    "OLEO DIESEL", "OLEO DIESEL S10", "GLP", "GNV",
]

# Plausible mean retail price bands (R$ per unit): cooking gas per 13 kg
# cylinder, everything else per litre or cubic metre. Bounds pass.
PRICE_BANDS = {"GLP": (40, 200)}
DEFAULT_PRICE_BAND = (0, 20)

REQUIRED_WEEKLY_COLUMNS = ["data_inicial", "produto", "preco_medio_revenda"]


def check_not_null(staged: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per staged row and required column that is null."""
    cols = columns or REQUIRED_WEEKLY_COLUMNS
    flags = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().alias("missing"))
                      for c in cols])
    return (staged.select("_source_file", "nome_municipio_raw", "data_inicial", "produto",
                          F.inline(flags))
            .where("missing")
            .select("column_name", "_source_file", "nome_municipio_raw", "data_inicial", "produto"))


def check_unique(df: DataFrame, cols: list[str]) -> DataFrame:
    """Non-null keys seen more than once, with their count ``n``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond).groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def check_accepted_values(df: DataFrame, col: str, values: list[str]) -> DataFrame:
    """Distinct non-null values outside ``values``, with their row count ``n``."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(values))
            .groupBy(col).agg(F.count(F.lit(1)).alias("n")))


def check_dimension_keys(dim: DataFrame, states: DataFrame) -> DataFrame:
    """Failures of the staged dimension: code unique and present, keys present and valid."""
    dupes = (check_unique(dim, ["codigo_ibge"])
             .select(F.lit("codigo_ibge_unique").alias("check_name"),
                     F.col("codigo_ibge").cast("string").alias("value"), F.col("n")))
    nulls = F.array(*[F.struct(F.lit(f"{c}_not_null").alias("check_name"), F.col(c).isNull().alias("bad"))
                      for c in ["codigo_ibge", "nome_municipio_normalizado", "uf_sigla"]])
    missing = (dim.select(F.inline(nulls)).where("bad")
               .select("check_name", F.lit(None).cast("string").alias("value"), F.lit(1).cast("bigint").alias("n")))
    codes = states.select(F.col("uf_sigla").alias("_code")).distinct()
    outside = (dim.where(F.col("uf_sigla").isNotNull())
               .join(F.broadcast(codes), F.col("uf_sigla") == F.col("_code"), "left_anti")
               .groupBy("uf_sigla").agg(F.count(F.lit(1)).alias("n"))
               .select(F.lit("uf_sigla_accepted").alias("check_name"),
                       F.col("uf_sigla").alias("value"), F.col("n")))
    return dupes.unionByName(missing).unionByName(outside)


def check_accepted_products(staged: DataFrame, accepted: list[str] | None = None) -> DataFrame:
    """Product labels outside the accepted list, with row counts (a warning)."""
    return check_accepted_values(staged, "produto", accepted or ACCEPTED_PRODUCTS).select("produto", "n")


def check_match_rate(geo: DataFrame, max_rate: float | str | Decimal = "0.02") -> DataFrame:
    """One row (total, unresolved) when more than ``max_rate`` of rows are unresolved.

    The comparison is exact decimal arithmetic: 2 of 100 passes, 3 of 100
    fails, and empty input passes.
    """
    rate = Decimal(str(max_rate))
    wide = DecimalType(38, 10)
    counts = geo.agg(F.count(F.lit(1)).alias("total"),
                     F.count_if(F.col("municipio_nao_resolvido")).alias("nao_resolvidos"))
    return counts.where(
        (F.col("total") > 0)
        & (F.col("nao_resolvidos").cast(wide) > F.col("total").cast(wide) * F.lit(rate).cast(wide)))


def check_price_range(staged: DataFrame, bands: dict[str, tuple[float, float]] | None = None,
                      default: tuple[float, float] = DEFAULT_PRICE_BAND) -> DataFrame:
    """Staged rows whose mean price is outside its product's band.

    Null price or null product passes; the bounds themselves pass.
    """
    bands = PRICE_BANDS if bands is None else bands
    lo, hi = F.lit(default[0]), F.lit(default[1])
    for product, (b_lo, b_hi) in bands.items():
        lo = F.when(F.col("produto") == product, F.lit(b_lo)).otherwise(lo)
        hi = F.when(F.col("produto") == product, F.lit(b_hi)).otherwise(hi)
    price = F.col("preco_medio_revenda")
    return (staged.where(F.col("produto").isNotNull() & price.isNotNull() & ~price.between(lo, hi))
            .select("_source_file", "nome_municipio_raw", "data_inicial", "produto", "preco_medio_revenda"))


def check_weekly_grain(geo: DataFrame) -> DataFrame:
    """Week/town/product keys seen more than once after resolution, with their files."""
    keys = ["data_inicial", "codigo_ibge", "produto"]
    return (geo.where(F.col("data_inicial").isNotNull() & F.col("codigo_ibge").isNotNull()
                      & F.col("produto").isNotNull())
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set("_source_file")).alias("files"))
            .where(F.col("n") > 1))


def check_alias_entries(aliases: DataFrame) -> DataFrame:
    """Alias rows missing their key or code (a row missing both gives two rows)."""
    flags = F.array(
        F.struct(F.lit("nome_anp_normalizado_not_null").alias("check_name"),
                 F.col("nome_anp_normalizado").isNull().alias("bad")),
        F.struct(F.lit("codigo_ibge_not_null").alias("check_name"),
                 F.col("codigo_ibge").isNull().alias("bad")))
    return (aliases.select("nome_anp_normalizado", "uf_sigla", F.col("codigo_ibge").cast("bigint"),
                           F.inline(flags))
            .where("bad").select("check_name", "nome_anp_normalizado", "uf_sigla", "codigo_ibge"))


# Unit each product is priced in: cooking gas per 13 kg cylinder, natural gas
# per cubic metre, liquid fuels per litre.
EXPECTED_UNITS = {"GLP": "R$/13kg", "GNV": "R$/m3"}
DEFAULT_UNIT = "R$/l"


def expected_unit(product: Column) -> Column:
    unit = F.lit(DEFAULT_UNIT)
    for label, u in EXPECTED_UNITS.items():
        unit = F.when(product.contains(label), F.lit(u)).otherwise(unit)
    return unit


def check_unit_consistency(staged: DataFrame) -> DataFrame:
    """Staged rows whose unit is not the one their product is priced in.

    A price in the wrong unit (a diesel row per 13 kg) is not comparable with
    its neighbours in any mart. Null product or unit passes.
    """
    expected = expected_unit(F.col("produto"))
    return (staged.where(F.col("produto").isNotNull() & F.col("unidade_medida").isNotNull()
                         & (F.col("unidade_medida") != expected))
            .select("_source_file", "nome_municipio_raw", "data_inicial", "produto", "unidade_medida",
                    expected.alias("expected_unit")))


def check_mart_keys(state_week: DataFrame, dispersion: DataFrame) -> DataFrame:
    """Gold rows with a missing key: state and product in the state mart, code in dispersion."""
    def missing(df: DataFrame, table: str, col: str) -> DataFrame:
        return df.where(F.col(col).isNull()).select(
            F.lit(table).alias("table_name"), F.lit(f"{col}_not_null").alias("check_name"),
            F.lit(1).cast("bigint").alias("n"))
    return (missing(state_week, "mart_preco_medio_uf_semanal", "uf_sigla")
            .unionByName(missing(state_week, "mart_preco_medio_uf_semanal", "produto"))
            .unionByName(missing(dispersion, "mart_dispersao_municipio", "codigo_ibge")))


@dataclass
class Check:
    """A named check: the table it inspects, its severity and its failing rows."""
    name: str
    table_name: str
    severity: str
    failures: DataFrame


def quality_report(checks: list[Check], checked_at=None) -> DataFrame:
    """One row per check with its failure count, status and the overall verdict.

    Built lazily as a union of one-row counts, so the only rows that meet are
    one per check. ``checked_at`` is one run instant (the query start when
    not given). Warnings never fail the overall verdict.
    """
    if not checks:
        raise ValueError("quality_report needs at least one check")
    at = F.lit(checked_at).cast("timestamp") if checked_at is not None else F.current_timestamp()
    parts = [c.failures.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(c.name).alias("check_name"), F.lit(c.table_name).alias("table_name"),
        F.lit(c.severity).alias("severity"), F.col("failures"))
        for c in checks]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    status = (F.when(F.col("failures") == 0, F.lit("pass"))
              .when(F.col("severity") == "warn", F.lit("warn")).otherwise(F.lit("fail")))
    failing_error = ((F.col("severity") == "error") & (F.col("failures") > 0)).cast("int")
    everything = Window.partitionBy(F.lit(0))
    overall = F.when(F.max(failing_error).over(everything) > 0, F.lit("fail")).otherwise(F.lit("pass"))
    return report.select("check_name", "table_name", "severity", F.col("failures").cast("bigint"),
                         status.alias("status"), overall.alias("overall"), at.alias("checked_at"))


def store_failures(checks: list[Check], root: str) -> dict[str, str]:
    """Write each check's failing rows as its own Parquet table, replacing the last run's.

    Returns the table path per check name.
    """
    paths = {}
    for c in checks:
        path = f"{root.rstrip('/')}/{c.name}"
        c.failures.write.mode("overwrite").parquet(path)
        paths[c.name] = path
    return paths


# --- reference SQL (DuckDB dialect) ----------------------------------------

_ACCEPTED_SQL = ", ".join(f"'{p}'" for p in ACCEPTED_PRODUCTS)

NOT_NULL_FAILURES_SQL = f"""
SELECT column_name, _source_file, nome_municipio_raw, data_inicial, produto FROM (
  SELECT 'data_inicial' AS column_name, * FROM ({STAGED_WEEKLY_PRICES_SQL}) s WHERE data_inicial IS NULL
  UNION ALL
  SELECT 'produto', * FROM ({STAGED_WEEKLY_PRICES_SQL}) s WHERE produto IS NULL
  UNION ALL
  SELECT 'preco_medio_revenda', * FROM ({STAGED_WEEKLY_PRICES_SQL}) s WHERE preco_medio_revenda IS NULL
)
"""

DIMENSION_KEY_FAILURES_SQL = f"""
WITH dim AS ({STAGED_MUNICIPALITIES_SQL})
SELECT 'codigo_ibge_unique' AS check_name, CAST(codigo_ibge AS VARCHAR) AS value, count(*) AS n
FROM dim WHERE codigo_ibge IS NOT NULL GROUP BY codigo_ibge HAVING count(*) > 1
UNION ALL SELECT 'codigo_ibge_not_null', NULL, 1 FROM dim WHERE codigo_ibge IS NULL
UNION ALL SELECT 'nome_municipio_normalizado_not_null', NULL, 1 FROM dim WHERE nome_municipio_normalizado IS NULL
UNION ALL SELECT 'uf_sigla_not_null', NULL, 1 FROM dim WHERE uf_sigla IS NULL
UNION ALL SELECT 'uf_sigla_accepted', uf_sigla, count(*) FROM dim
  WHERE uf_sigla IS NOT NULL AND uf_sigla NOT IN (SELECT uf_sigla FROM state_names WHERE uf_sigla IS NOT NULL)
  GROUP BY uf_sigla
"""

UNACCEPTED_PRODUCTS_SQL = f"""
SELECT produto, count(*) AS n FROM ({STAGED_WEEKLY_PRICES_SQL}) s
WHERE produto IS NOT NULL AND produto NOT IN ({_ACCEPTED_SQL}) GROUP BY produto
"""

MATCH_RATE_FAILURE_SQL = f"""
SELECT total, nao_resolvidos FROM (
  SELECT count(*) AS total, count(*) FILTER (WHERE municipio_nao_resolvido) AS nao_resolvidos
  FROM ({RESOLVED_SQL}) r)
WHERE total > 0 AND nao_resolvidos * 100 > total * 2
"""

PRICE_RANGE_FAILURES_SQL = f"""
SELECT _source_file, nome_municipio_raw, data_inicial, produto, preco_medio_revenda
FROM ({STAGED_WEEKLY_PRICES_SQL}) s
WHERE produto IS NOT NULL AND preco_medio_revenda IS NOT NULL
  AND ((produto = 'GLP' AND NOT preco_medio_revenda BETWEEN 40 AND 200)
    OR (produto <> 'GLP' AND NOT preco_medio_revenda BETWEEN 0 AND 20))
"""

WEEKLY_GRAIN_FAILURES_SQL = f"""
SELECT data_inicial, codigo_ibge, produto, count(*) AS n, list_sort(list_distinct(list(_source_file))) AS files
FROM ({RESOLVED_SQL}) r
WHERE data_inicial IS NOT NULL AND codigo_ibge IS NOT NULL AND produto IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

ALIAS_ENTRY_FAILURES_SQL = """
SELECT 'nome_anp_normalizado_not_null' AS check_name, nome_anp_normalizado, uf_sigla,
       CAST(codigo_ibge AS BIGINT) AS codigo_ibge
FROM town_aliases WHERE nome_anp_normalizado IS NULL
UNION ALL
SELECT 'codigo_ibge_not_null', nome_anp_normalizado, uf_sigla, CAST(codigo_ibge AS BIGINT)
FROM town_aliases WHERE codigo_ibge IS NULL
"""

MART_KEY_FAILURES_SQL = f"""
SELECT 'mart_preco_medio_uf_semanal' AS table_name, 'uf_sigla_not_null' AS check_name, CAST(1 AS BIGINT) AS n
FROM ({WEEKLY_STATE_PRICES_SQL}) w WHERE uf_sigla IS NULL
UNION ALL SELECT 'mart_preco_medio_uf_semanal', 'produto_not_null', 1
FROM ({WEEKLY_STATE_PRICES_SQL}) w WHERE produto IS NULL
UNION ALL SELECT 'mart_dispersao_municipio', 'codigo_ibge_not_null', 1
FROM ({PRICE_DISPERSION_SQL}) d WHERE codigo_ibge IS NULL
"""

UNIT_CONSISTENCY_FAILURES_SQL = f"""
SELECT _source_file, nome_municipio_raw, data_inicial, produto, unidade_medida,
       CASE WHEN contains(produto, 'GNV') THEN 'R$/m3' WHEN contains(produto, 'GLP') THEN 'R$/13kg'
            ELSE 'R$/l' END AS expected_unit
FROM ({STAGED_WEEKLY_PRICES_SQL}) s
WHERE produto IS NOT NULL AND unidade_medida IS NOT NULL
  AND unidade_medida <> CASE WHEN contains(produto, 'GNV') THEN 'R$/m3' WHEN contains(produto, 'GLP') THEN 'R$/13kg'
                             ELSE 'R$/l' END
"""
