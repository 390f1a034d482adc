"""The weekly state price mart maintained continuously from arriving bronze rows.

Bronze rows stream in (file source over a bronze folder); staging and town
resolution join static lookups; a stateful streaming aggregation keeps, per
(week, state, product), the mergeable partials of the mart: row count,
non-null count, exact sums of thousandths and of their squares, least and
greatest price. Nothing is dropped for lateness: a late file revising an old
week simply updates that group's state (the group count is bounded by
weeks x states x products, so no watermark is needed to bound state).

Each micro-batch writes the groups it changed, keyed by batch id, with a
dynamic partition overwrite, so a replayed batch rewrites the same files.
The mart is the latest written row of every group. The checkpoint keeps
source progress and aggregation state, so a restart neither loses nor
double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pricelake.functions.stats import mean_from_moments, moment_aggs, stddev_from_moments
from pricelake.operators import resolve, staging
from pricelake.plans.landing import read_optional_parquet

STATE_MART_KEYS = ["data_inicial", "data_final", "uf_sigla", "produto"]


def mart_partials(resolved: DataFrame) -> DataFrame:
    """Mergeable per-group partials of the state mart (works on streams)."""
    return (resolved.groupBy(*STATE_MART_KEYS)
            .agg(*moment_aggs("preco_medio_revenda", "p"),
                 F.min("preco_minimo_revenda").alias("preco_minimo_uf"),
                 F.max("preco_maximo_revenda").alias("preco_maximo_uf"),
                 F.count(F.lit(1)).alias("n_municipios")))


def finish_mart(partials: DataFrame) -> DataFrame:
    return partials.select(*STATE_MART_KEYS, mean_from_moments("p").alias("preco_medio_uf"),
                           "preco_minimo_uf", "preco_maximo_uf",
                           stddev_from_moments("p").alias("desvio_padrao_uf"),
                           F.col("n_municipios").cast("bigint"))


def start_state_mart_stream(spark: SparkSession, bronze_dir: str, bronze_schema: StructType,
                            states: DataFrame, dim: DataFrame, aliases: DataFrame,
                            out_root: str, checkpoint: str, available_now: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream; ``dim`` is the staged municipality dimension (static)."""
    reader = spark.readStream.schema(bronze_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    bronze = reader.parquet(bronze_dir)
    staged = staging.stage_weekly_prices(bronze, states)
    resolved = resolve.resolved_only(resolve.resolve_municipality(staged, dim, aliases))
    partials = mart_partials(resolved)
    updates_root = f"{out_root.rstrip('/')}/updates"

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(updates_root))

    writer = (partials.writeStream.outputMode("update").foreachBatch(write_updates)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _latest_partials(spark: SparkSession, out_root: str) -> tuple[DataFrame, int | None]:
    """Each group's latest partials: the newest base snapshot plus later batches.

    Batches are partition folders, so reading only those after the base is a
    partition filter pruned at listing time.
    """
    root = out_root.rstrip("/")
    # Batch ids are partition values; cast them so ordering is numeric
    # whatever partition type inference the session uses.
    updates = spark.read.parquet(f"{root}/updates").withColumn("batch_id", F.col("batch_id").cast("long"))
    base = read_optional_parquet(spark, f"{root}/base")
    upto = None
    if base is not None:
        base = base.withColumn("upto", F.col("upto").cast("long"))
        upto = base.agg(F.max("upto")).collect()[0][0]
        updates = updates.where(F.col("batch_id") > F.lit(upto)).unionByName(
            base.where(F.col("upto") == F.lit(upto)).withColumnRenamed("upto", "batch_id"))
    value_cols = [c for c in updates.columns if c not in STATE_MART_KEYS + ["batch_id"]]
    latest = (updates.groupBy(*STATE_MART_KEYS)
              .agg(F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v"),
                   F.max("batch_id").alias("_b"))
              .select(*STATE_MART_KEYS, *[F.col(f"_v.{c}").alias(c) for c in value_cols], "_b"))
    return latest, upto


def compact_state_mart(spark: SparkSession, out_root: str) -> int:
    """Write every group's latest partials as a base snapshot tagged with the last batch.

    Later reads scan that snapshot and only the batches after it. Older
    folders are left in place (readers skip them).
    """
    latest, _ = _latest_partials(spark, out_root)
    latest = latest.checkpoint()
    upto = latest.agg(F.max("_b")).collect()[0][0]
    (latest.drop("_b").withColumn("upto", F.lit(upto))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("upto").parquet(f"{out_root.rstrip('/')}/base"))
    return upto


def read_state_mart(spark: SparkSession, out_root: str) -> DataFrame:
    """The mart as of the last completed batch: each group's latest partials, finished."""
    latest, _ = _latest_partials(spark, out_root)
    return finish_mart(latest.drop("_b"))
