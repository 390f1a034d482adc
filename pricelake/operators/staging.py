"""Silver staging: typing the bronze survey rows and the municipality dimension.

Bronze keeps every business value as landed text. Staging types it: strict
casts for the fields the marts depend on (a value that does not cast fails the
job, after it can be found with ``find_cast_failures``), lenient casts for the
margin and published coefficient, and the normalised name keys that the
resolution joins on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions import parse
from pricelake.functions.text import name_key, sql_trim
from pricelake.sources.dimension import flatten_municipalities, latest_snapshot
from pricelake.sources.lookups import bounded_broadcast, load_state_names

STAGED_WEEKLY_COLUMNS = [
    "data_inicial", "data_final", "regiao", "uf_nome_raw", "uf_sigla", "nome_municipio_raw",
    "nome_municipio_normalizado", "produto", "numero_postos_pesquisados", "unidade_medida",
    "preco_medio_revenda", "desvio_padrao_revenda", "preco_minimo_revenda",
    "preco_maximo_revenda", "margem_media_revenda", "coef_variacao_revenda",
    "_source_file", "ingested_at",
]

# Strictly typed bronze fields: (bronze column, parser, staged name).
STRICT_FIELDS = [
    ("data_inicial", parse.parse_iso_date, "data_inicial"),
    ("data_final", parse.parse_iso_date, "data_final"),
    ("numero_de_postos_pesquisados", parse.parse_integer, "numero_postos_pesquisados"),
    ("preco_medio_revenda", parse.parse_decimal, "preco_medio_revenda"),
    ("desvio_padrao_revenda", parse.parse_decimal, "desvio_padrao_revenda"),
    ("preco_minimo_revenda", parse.parse_decimal, "preco_minimo_revenda"),
    ("preco_maximo_revenda", parse.parse_decimal, "preco_maximo_revenda"),
    ("_ingested_at", parse.parse_instant, "ingested_at"),
]


def stage_municipalities(flat: DataFrame) -> DataFrame:
    """Latest snapshot of the flattened dimension, typed, with the name key.

    ``uf_sigla`` passes through uncleaned. Earlier snapshots are ignored.
    """
    latest = latest_snapshot(flat) if "snapshot_date" in flat.columns else flat
    return latest.select(
        F.col("codigo_ibge").cast("bigint"),
        F.col("nome_municipio"),
        name_key("nome_municipio").alias("nome_municipio_normalizado"),
        F.col("uf_sigla"),
        F.col("uf_nome"),
        F.col("regiao"),
    )


def stage_municipalities_from_landed(landed: DataFrame) -> DataFrame:
    """Flatten the landed nested list and stage its latest snapshot."""
    return stage_municipalities(flatten_municipalities(landed))


def lookup_state_code(df: DataFrame, states: DataFrame, state_col: str = "estado") -> DataFrame:
    """Left join adding ``uf_sigla``: key(state name) = key(uf_nome).

    Case, accents and surrounding white space do not matter; an unknown name
    keeps its row with a null code. The state map is broadcast after a size
    check (it has one row per state).
    """
    lookup = bounded_broadcast(load_state_names(states).select("uf_key", "uf_sigla"))
    keyed = df.withColumn("_state_key", name_key(state_col))
    return (keyed.join(lookup, keyed["_state_key"] == lookup["uf_key"], "left")
            .drop("_state_key", "uf_key"))


def state_codes(bronze: DataFrame, states: DataFrame) -> DataFrame:
    """One row per distinct raw state name (null included) with its code."""
    return lookup_state_code(bronze.select("estado").distinct(), states).select("estado", "uf_sigla")


def stage_weekly_prices(bronze: DataFrame, states: DataFrame) -> DataFrame:
    """Type and clean weekly bronze rows and attach the state code.

    One row per bronze row, no filter and no de-duplication. Strict fields
    fail the job when a non-null value does not cast; margin and coefficient
    are lenient. Labels are trimmed and upper-cased with accents kept; the
    unit is only trimmed.
    """
    strict = {staged: parse.strict(parser(F.col(raw)), F.col(raw), raw)
              for raw, parser, staged in STRICT_FIELDS}
    typed = bronze.select(
        strict["data_inicial"].alias("data_inicial"),
        strict["data_final"].alias("data_final"),
        F.upper(sql_trim("regiao")).alias("regiao"),
        F.upper(sql_trim("estado")).alias("uf_nome_raw"),
        F.col("estado"),
        F.upper(sql_trim("municipio")).alias("nome_municipio_raw"),
        name_key("municipio").alias("nome_municipio_normalizado"),
        F.upper(sql_trim("produto")).alias("produto"),
        strict["numero_postos_pesquisados"].alias("numero_postos_pesquisados"),
        sql_trim("unidade_de_medida").alias("unidade_medida"),
        strict["preco_medio_revenda"].alias("preco_medio_revenda"),
        strict["desvio_padrao_revenda"].alias("desvio_padrao_revenda"),
        strict["preco_minimo_revenda"].alias("preco_minimo_revenda"),
        strict["preco_maximo_revenda"].alias("preco_maximo_revenda"),
        parse.parse_optional_decimal("margem_media_revenda", 10, 3).alias("margem_media_revenda"),
        parse.parse_optional_decimal("coef_de_variacao_revenda", 10, 4).alias("coef_variacao_revenda"),
        F.col("_source_file"),
        strict["ingested_at"].alias("ingested_at"),
    )
    return lookup_state_code(typed, states).select(*STAGED_WEEKLY_COLUMNS)


def find_cast_failures(bronze: DataFrame) -> DataFrame:
    """One row per bronze row and strict field whose non-null value will not cast.

    Used to quarantine rows before staging. Repeated bronze rows give
    repeated output rows.
    """
    checks = F.array(*[
        F.struct(F.lit(raw).alias("field"), F.col(raw).cast("string").alias("value"),
                 parse.cast_failure(parser(F.col(raw)), F.col(raw)).alias("failed"))
        for raw, parser, _ in STRICT_FIELDS
    ])
    return (bronze.select("_source_file", "_ingested_at", F.inline(checks))
            .where("failed").drop("failed"))


def failed_fields() -> F.Column:
    """The strict fields of a bronze row whose values will not cast, an array that is empty for good rows."""
    fields = [F.when(parse.cast_failure(parser(F.col(raw)), F.col(raw)), F.lit(raw)) for raw, parser, _ in STRICT_FIELDS]
    return F.array_compact(F.array(*fields))


def normalize_town_names(bronze: DataFrame, town_col: str = "municipio") -> DataFrame:
    """Each distinct raw town spelling (byte for byte) with its join key."""
    return (bronze.select(F.col(town_col).alias("municipio")).where(F.col("municipio").isNotNull())
            .distinct().select("municipio", name_key("municipio").alias("name_key")))


def parse_optional_decimals(bronze: DataFrame, value_col: str = "margem_media_revenda") -> DataFrame:
    """Each distinct lenient margin value (null included) with its parsed decimal."""
    return (bronze.select(value_col).distinct()
            .select(F.col(value_col), parse.parse_optional_decimal(value_col, 10, 3).alias("margin")))


# --- reference SQL (DuckDB dialect) ----------------------------------------
# Independent statements of what the staging operators return, over the
# stored tables registered as views under their names. Tests compare the
# DataFrame results with them.

def key_sql(x: str) -> str:
    """name_key in SQL: fold accents, lower-case, collapse and trim white space."""
    return (f"regexp_replace(regexp_replace(lower(strip_accents({x})), "
            f"'[ \\t\\r\\n\\f]+', ' ', 'g'), '^ | $', '', 'g')")


def _plain_decimal_sql(x: str, p: int, s: int) -> str:
    return (f"CASE WHEN regexp_matches(trim({x}, ' '), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') "
            f"THEN try_cast(trim({x}, ' ') AS DECIMAL({p},{s})) END")


def _optional_decimal_sql(x: str, p: int, s: int) -> str:
    return f"CASE WHEN trim({x}, ' ') <> '-' THEN {_plain_decimal_sql(x, p, s)} END"


FLATTENED_MUNICIPALITIES_SQL = """
SELECT CAST(id AS BIGINT) AS codigo_ibge, nome AS nome_municipio,
       CASE WHEN microrregiao.mesorregiao.uf.sigla IS NOT NULL
             AND microrregiao.mesorregiao.uf.nome IS NOT NULL
             AND microrregiao.mesorregiao.uf.regiao.nome IS NOT NULL
            THEN microrregiao.mesorregiao.uf.sigla
            ELSE regiao_imediata.regiao_intermediaria.uf.sigla END AS uf_sigla,
       CASE WHEN microrregiao.mesorregiao.uf.sigla IS NOT NULL
             AND microrregiao.mesorregiao.uf.nome IS NOT NULL
             AND microrregiao.mesorregiao.uf.regiao.nome IS NOT NULL
            THEN microrregiao.mesorregiao.uf.nome END AS uf_nome,
       CASE WHEN microrregiao.mesorregiao.uf.sigla IS NOT NULL
             AND microrregiao.mesorregiao.uf.nome IS NOT NULL
             AND microrregiao.mesorregiao.uf.regiao.nome IS NOT NULL
            THEN microrregiao.mesorregiao.uf.regiao.nome END AS regiao,
       snapshot_date
FROM municipality_snapshots
"""

STAGED_MUNICIPALITIES_SQL = f"""
SELECT codigo_ibge, nome_municipio, {key_sql('nome_municipio')} AS nome_municipio_normalizado,
       uf_sigla, uf_nome, regiao
FROM ({FLATTENED_MUNICIPALITIES_SQL}) f
WHERE snapshot_date = (SELECT max(snapshot_date) FROM municipality_snapshots)
"""

STATE_NAMES_SQL = f"""
SELECT uf_nome, uf_sigla, {key_sql('uf_nome')} AS uf_key FROM state_names
"""

STATE_CODES_SQL = f"""
SELECT e.estado, s.uf_sigla
FROM (SELECT DISTINCT estado FROM weekly_prices_raw WHERE fonte = 'semanal_revenda') e
LEFT JOIN ({STATE_NAMES_SQL}) s ON {key_sql('e.estado')} = s.uf_key
"""

STAGED_WEEKLY_PRICES_SQL = f"""
SELECT CAST(b.data_inicial AS DATE) AS data_inicial,
       CAST(b.data_final AS DATE) AS data_final,
       upper(trim(b.regiao)) AS regiao,
       upper(trim(b.estado)) AS uf_nome_raw,
       s.uf_sigla,
       upper(trim(b.municipio)) AS nome_municipio_raw,
       {key_sql('b.municipio')} AS nome_municipio_normalizado,
       upper(trim(b.produto)) AS produto,
       CAST(b.numero_de_postos_pesquisados AS INTEGER) AS numero_postos_pesquisados,
       trim(b.unidade_de_medida) AS unidade_medida,
       CAST(b.preco_medio_revenda AS DECIMAL(10,3)) AS preco_medio_revenda,
       CAST(b.desvio_padrao_revenda AS DECIMAL(10,3)) AS desvio_padrao_revenda,
       CAST(b.preco_minimo_revenda AS DECIMAL(10,3)) AS preco_minimo_revenda,
       CAST(b.preco_maximo_revenda AS DECIMAL(10,3)) AS preco_maximo_revenda,
       {_optional_decimal_sql('b.margem_media_revenda', 10, 3)} AS margem_media_revenda,
       {_optional_decimal_sql('b.coef_de_variacao_revenda', 10, 4)} AS coef_variacao_revenda,
       b._source_file,
       CAST(b._ingested_at AS TIMESTAMP) AS ingested_at
FROM weekly_prices_raw b
LEFT JOIN ({STATE_NAMES_SQL}) s ON {key_sql('b.estado')} = s.uf_key
WHERE b.fonte = 'semanal_revenda'
"""

TOWN_NAME_KEYS_SQL = f"""
SELECT DISTINCT municipio, {key_sql('municipio')} AS name_key
FROM weekly_prices_raw WHERE municipio IS NOT NULL AND fonte = 'semanal_revenda'
"""

OPTIONAL_DECIMALS_SQL = f"""
SELECT margem_media_revenda, {_optional_decimal_sql('margem_media_revenda', 10, 3)} AS margin
FROM (SELECT DISTINCT margem_media_revenda FROM weekly_prices_raw WHERE fonte = 'semanal_revenda')
"""

TOWN_ALIASES_SQL = """
SELECT nome_anp_normalizado, uf_sigla, CAST(codigo_ibge AS BIGINT) AS codigo_ibge, nome_ibge_correto
FROM town_aliases
"""
