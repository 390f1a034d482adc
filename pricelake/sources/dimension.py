"""The official municipality dimension: flattening, snapshots and CSV loads.

The landed list is nested (town -> micro-region -> meso-region -> state ->
region, and a second path through the immediate/intermediate regions). The
dimension keeps five flat columns. Snapshots are stored one folder per UTC
day, and readers take only the latest day so repeated refreshes never
multiply direct matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

DIMENSION_COLUMNS = ["codigo_ibge", "nome_municipio", "uf_sigla", "uf_nome", "regiao"]

MUNICIPALITIES_CSV_SCHEMA = StructType([StructField(c, StringType()) for c in DIMENSION_COLUMNS])


def flatten_municipalities(
    landed: DataFrame,
    state_path: str = "microrregiao.mesorregiao.uf",
    fallback_state_path: str = "regiao_imediata.regiao_intermediaria.uf",
    keep: tuple[str, ...] = ("snapshot_date",),
) -> DataFrame:
    """Five dimension columns per landed town record.

    State code, state name and region come from ``state_path``. When any of
    the three is null, or a step of the path is null, only the state code is
    taken from ``fallback_state_path`` and the other two are null. Never
    raises on nulls; one row per input row; names untouched.
    """
    state = F.col(state_path)
    sigla, nome, regiao = state.getField("sigla"), state.getField("nome"), \
        state.getField("regiao").getField("nome")
    complete = sigla.isNotNull() & nome.isNotNull() & regiao.isNotNull()
    fallback_sigla = F.col(fallback_state_path).getField("sigla")
    extra = [c for c in keep if c in landed.columns]
    return landed.select(
        F.col("id").cast("bigint").alias("codigo_ibge"),
        F.col("nome").cast("string").alias("nome_municipio"),
        F.when(complete, sigla).otherwise(fallback_sigla).cast("string").alias("uf_sigla"),
        F.when(complete, nome).cast("string").alias("uf_nome"),
        F.when(complete, regiao).cast("string").alias("regiao"),
        *extra,
    )


def _region_schema() -> StructType:
    return StructType([StructField("id", LongType()), StructField("sigla", StringType()),
                       StructField("nome", StringType())])


def _state_schema() -> StructType:
    return StructType([StructField("id", LongType()), StructField("sigla", StringType()),
                       StructField("nome", StringType()), StructField("regiao", _region_schema())])


# The landed municipality list as the official API publishes it (an array of
# town objects; note the upper-case ``UF`` and hyphenated region names).
MUNICIPALITIES_JSON_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("nome", StringType()),
    StructField("microrregiao", StructType([
        StructField("id", LongType()), StructField("nome", StringType()),
        StructField("mesorregiao", StructType([
            StructField("id", LongType()), StructField("nome", StringType()),
            StructField("UF", _state_schema())]))])),
    StructField("regiao-imediata", StructType([
        StructField("id", LongType()), StructField("nome", StringType()),
        StructField("regiao-intermediaria", StructType([
            StructField("id", LongType()), StructField("nome", StringType()),
            StructField("UF", _state_schema())]))])),
])


def read_municipalities_json(spark: SparkSession, path: str, snapshot_date=None) -> DataFrame:
    """Landed JSON town list (a multi-line array) with an explicit nested schema.

    Returns the stored shape that ``flatten_municipalities`` reads: the
    immediate-region branch renamed to ``regiao_imediata.regiao_intermediaria``
    and, when given, the ``snapshot_date`` of the landing day. Missing keys
    read as null, so the fallback rule applies to them.
    """
    raw = spark.read.schema(MUNICIPALITIES_JSON_SCHEMA).option("multiLine", True).json(path)
    immediate = F.col("`regiao-imediata`")
    intermediate = immediate.getField("regiao-intermediaria")
    out = raw.select(
        "id", "nome", "microrregiao",
        F.when(immediate.isNotNull(), F.struct(
            immediate.getField("id").alias("id"), immediate.getField("nome").alias("nome"),
            F.when(intermediate.isNotNull(), F.struct(
                intermediate.getField("id").alias("id"), intermediate.getField("nome").alias("nome"),
                intermediate.getField("UF").alias("uf"))).alias("regiao_intermediaria"))).alias("regiao_imediata"))
    if snapshot_date is not None:
        out = out.withColumn("snapshot_date", F.lit(snapshot_date).cast("date"))
    return out


def latest_snapshot(df: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Rows of the greatest snapshot day only.

    The greatest day is a one-row global aggregate joined back, so the filter
    stays a broadcast join of a single value (no shuffle of the dimension).
    When the snapshots are stored partitioned by day, the same predicate
    prunes partitions at the scan.
    """
    top = df.agg(F.max(date_col).alias("_latest"))
    return (df.join(F.broadcast(top), F.col(date_col) == F.col("_latest"), "left_semi"))


def read_municipalities_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Dimension from a delimited file with a header; every column a string.

    Empty fields are null. The explicit schema keeps the reader from
    inferring types or taking the width from a stray first line.
    """
    return (spark.read.schema(MUNICIPALITIES_CSV_SCHEMA)
            .option("header", True).option("sep", sep).option("encoding", "UTF-8")
            .option("multiLine", False).option("mode", "FAILFAST")
            .csv(path))


def write_municipalities_csv(dim: DataFrame, path: str) -> None:
    """Write the five dimension columns as a comma-separated file with a header."""
    (dim.select(*[F.col(c).cast("string") for c in DIMENSION_COLUMNS])
     .coalesce(1).write.mode("overwrite").option("header", True)
     .option("emptyValue", "").csv(path))


def write_dimension_snapshot(dim: DataFrame, root: str, date_col: str = "snapshot_date") -> None:
    """Store rows as the snapshot of their UTC day, replacing only that day.

    Dynamic partition overwrite replaces the day folders present in ``dim``
    and leaves every other day untouched, so a rerun on the same day never
    leaves two copies.
    """
    (dim.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(date_col).parquet(root))


def read_dimension_snapshots(spark: SparkSession, root: str, date_col: str = "snapshot_date") -> DataFrame:
    """All stored snapshots, with the day typed back to a date."""
    df = spark.read.parquet(root)
    return df.withColumn(date_col, F.col(date_col).cast("date"))
