"""Incremental maintenance of the weekly state mart.

The mart is stored as counts, exact sums and extremes per group, so newly landed
rows are added without reading any earlier ones. It is kept as numbered versions
plus a small ``versions`` table recording each committed version: a new version
is written whole before it is recorded, so readers keep reading the previous
version while a merge runs and never see a half-written one. The record names the
load, so a load that is run again after a crash is not added twice.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from pricelake.operators import marts
from pricelake.sources.tables import read_optional_parquet

VERSIONS_SCHEMA = StructType([
    StructField("version", IntegerType()),
    StructField("path", StringType()),
    StructField("committed_at", TimestampType()),
    StructField("load_id", StringType()),
])


def _versions_path(root: str) -> str:
    return f"{root.rstrip('/')}/versions"


def latest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    versions = read_optional_parquet(spark, _versions_path(root), VERSIONS_SCHEMA)
    if versions is None:
        return None
    top = versions.orderBy(F.col("version").desc()).limit(1).collect()
    return (top[0].version, top[0].path) if top else None


def is_merged(spark: SparkSession, root: str, load_id: str) -> bool:
    """Whether a load is already part of the mart."""
    versions = read_optional_parquet(spark, _versions_path(root), VERSIONS_SCHEMA)
    return versions is not None and not versions.where(F.col("load_id") == load_id).isEmpty()


def _stored_sums(spark: SparkSession, root: str) -> DataFrame:
    latest = latest_version(spark, root)
    if latest is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(latest[1])


def read_state_mart(spark: SparkSession, root: str) -> DataFrame:
    """The latest committed version of the mart."""
    return marts.state_week_figures(_stored_sums(spark, root))


def commit_version(spark: SparkSession, root: str, df: DataFrame, load_id: str | None = None) -> int:
    """Write ``df`` as the next version, then record it (the commit point)."""
    latest = latest_version(spark, root)
    version = 1 if latest is None else latest[0] + 1
    # A crash may have left an unrecorded version of this number, so each attempt has a folder of its own.
    path = f"{root.rstrip('/')}/v{version:06d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    record = spark.createDataFrame([(version, path, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), load_id)],
                                   VERSIONS_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(_versions_path(root))
    return version


def merge_into_state_mart(spark: SparkSession, root: str, new_resolved: DataFrame, load_id: str | None = None) -> int | None:
    """Add the resolved rows of one load to the mart, creating it if there is none; returns the new version.

    Only the new rows and the stored sums are read. With a ``load_id`` that is
    already part of the mart nothing happens and None is returned.
    """
    if load_id is not None and is_merged(spark, root, load_id):
        return None
    sums = marts.state_week_sums(new_resolved)
    if latest_version(spark, root) is not None:
        sums = marts.merge_state_week_sums(_stored_sums(spark, root), sums)
    return commit_version(spark, root, sums, load_id)
