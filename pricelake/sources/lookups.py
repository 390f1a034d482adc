"""Small curated lookups: the state-name map and the town alias dictionary.

Both are bounded by the country's geography (27 states; a curated list of
known misspellings), so joins against them are broadcast hash joins after a
row-count check (``bounded_broadcast``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pricelake.functions.text import name_key

STATE_NAMES_SCHEMA = StructType([
    StructField("uf_nome", StringType()),
    StructField("uf_sigla", StringType()),
])

TOWN_ALIASES_SCHEMA = StructType([
    StructField("nome_anp_normalizado", StringType()),
    StructField("uf_sigla", StringType()),
    StructField("codigo_ibge", LongType()),
    StructField("nome_ibge_correto", StringType()),
])

# Largest lookup this package will ship to every executor. Above it, joins
# fall back to a shuffle join that adaptive execution may still convert.
MAX_BROADCAST_ROWS = 2_000_000


_SIZE_CHECKS: dict[tuple[str, int, int], bool] = {}


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows``.

    The count runs on the lookup alone (a small scan), once per lookup plan
    and application: the answer is remembered by the plan's semantic hash.
    Beyond the bound the frame is returned unmarked and Spark plans a shuffle
    join instead (which adaptive execution may still convert at run time).
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), max_rows)
    small = _SIZE_CHECKS.get(key)
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        _SIZE_CHECKS[key] = small
    return F.broadcast(df) if small else df


def load_state_names(states: DataFrame) -> DataFrame:
    """State lookup with its join key ``uf_key`` = name_key(uf_nome)."""
    return states.select(
        F.col("uf_nome").cast("string"),
        F.col("uf_sigla").cast("string"),
        name_key("uf_nome").alias("uf_key"),
    )


def load_town_aliases(aliases: DataFrame) -> DataFrame:
    """Alias dictionary typed as stored: keys are taken as already normalised."""
    return aliases.select(
        F.col("nome_anp_normalizado").cast("string"),
        F.col("uf_sigla").cast("string"),
        F.col("codigo_ibge").cast("bigint"),
        F.col("nome_ibge_correto").cast("string"),
    )


def read_lookup_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load a curated lookup kept as a CSV file with a header row."""
    return (spark.read.schema(schema).option("header", True)
            .option("encoding", "UTF-8").csv(path))
