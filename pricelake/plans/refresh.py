"""Refresh entry points: dimension snapshot, the weekly build and the scheduled run.

* ``refresh_dimension`` flattens the landed town list of one day and stores
  it as that day's snapshot (a rerun the same day replaces it).
* ``build_layers`` stages and resolves the weekly feed once, exposes silver
  as temporary views and fully replaces the five gold tables.
* ``full_refresh`` runs dimension, build and every check, storing failing
  rows and the quality report; failed checks never block gold, which is
  published first.

The resolved silver table feeds four marts and three checks, so it is
persisted once per build instead of being recomputed for each.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import marts, quality, resolve, staging
from pricelake.plans.checks import all_checks
from pricelake.plans.weekly import WeeklyInputs, weekly_inputs
from pricelake.session import work_dir
from pricelake.sources import dimension
from pricelake.sources.tables import read_table

SILVER_VIEWS = ["stg_ibge_municipios", "stg_anp_precos_semanal", "int_anp_geo_resolvido"]
STATE_TABLE, DISPERSION_TABLE, MARGIN_TABLE = (
    "mart_preco_medio_uf_semanal", "mart_dispersao_municipio", "mart_margem_revenda_distribuicao")
GOLD_TABLES = [STATE_TABLE, "mart_evolucao_temporal_produto", DISPERSION_TABLE, "mart_top_anomalias", MARGIN_TABLE]


def refresh_dimension(landed: DataFrame, dim_root: str, loaded_at: dt.datetime | None = None,
                      day=None) -> DataFrame:
    """Store the landed list of day ``day`` (default: its latest day) as that day's snapshot.

    Every row is stamped with one UTC load instant. No de-duplication or
    filtering; a town missing its full state path keeps its fallback code.
    Returns the stored snapshot, read back.
    """
    at = (loaded_at or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).replace(tzinfo=None)
    rows = dimension.latest_snapshot(landed) if day is None else landed.where(F.col("snapshot_date") == F.lit(day))
    flat = dimension.flatten_municipalities(rows).withColumn("_ingested_at", F.lit(at).cast("timestamp"))
    flat = flat.select(*dimension.DIMENSION_COLUMNS, "_ingested_at", "snapshot_date")
    dimension.write_dimension_snapshot(flat, dim_root)
    stored = dimension.read_dimension_snapshots(landed.sparkSession, dim_root)
    written_days = rows.select("snapshot_date").distinct()
    return stored.join(F.broadcast(written_days), "snapshot_date", "left_semi") \
        .select(*dimension.DIMENSION_COLUMNS, "_ingested_at", "snapshot_date")


def refresh_municipality_dimension(spark: SparkSession, root: str) -> DataFrame:
    return refresh_dimension(read_table(spark, root, "municipality_snapshots"), work_dir(spark, "dimension"))


@dataclass
class Layers:
    dim: DataFrame
    staged: DataFrame
    geo: DataFrame
    distribution: DataFrame | None
    gold: dict[str, DataFrame]


def compute_layers(inputs: WeeklyInputs, distribution: DataFrame | None,
                   dim: DataFrame | None = None, silver_root: str | None = None) -> Layers:
    """Silver and gold frames of one build.

    With ``silver_root`` the resolved rows are written once as a Parquet
    table there and every mart reads only the columns it needs from it;
    nothing is recomputed if executors are lost. Without it they are cached
    for the build.
    """
    dim = dim if dim is not None else staging.stage_municipalities_from_landed(inputs.snapshots)
    staged = staging.stage_weekly_prices(inputs.bronze, inputs.states)
    resolved_rows = resolve.resolve_municipality(staged, dim, inputs.aliases)
    if silver_root is not None:
        path = f"{silver_root.rstrip('/')}/int_anp_geo_resolvido"
        resolved_rows.write.mode("overwrite").parquet(path)
        geo = inputs.bronze.sparkSession.read.parquet(path)
    else:
        geo = resolved_rows.persist(StorageLevel.MEMORY_AND_DISK)
    resolved = resolve.resolved_only(geo)
    state_week = marts.weekly_state_prices(resolved)
    gold = {
        "mart_preco_medio_uf_semanal": state_week,
        "mart_evolucao_temporal_produto": marts.national_price_series(resolved),
        "mart_dispersao_municipio": marts.price_dispersion(resolved),
        "mart_top_anomalias": marts.top_anomalies(resolved),
        "mart_margem_revenda_distribuicao": marts.retail_distribution_margin(state_week, distribution),
    }
    return Layers(dim=dim, staged=staged, geo=geo, distribution=distribution, gold=gold)


def release(layers: Layers) -> None:
    """Drop the cached silver (if it was cached) once every output is written."""
    if layers.geo.is_cached:
        layers.geo.unpersist()


def publish(layers: Layers, gold_root: str) -> dict[str, str]:
    """Register silver as temporary views and fully replace each gold table."""
    layers.dim.createOrReplaceTempView("stg_ibge_municipios")
    layers.staged.createOrReplaceTempView("stg_anp_precos_semanal")
    layers.geo.createOrReplaceTempView("int_anp_geo_resolvido")
    spark, paths = layers.geo.sparkSession, {}
    for name, df in layers.gold.items():
        path = f"{gold_root.rstrip('/')}/{name}"
        if name == MARGIN_TABLE:
            # From the state mart as stored, so it is not computed again.
            df = marts.retail_distribution_margin(spark.read.parquet(paths[STATE_TABLE]), layers.distribution)
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def _count(df: DataFrame, name: str, layer: str | None = None) -> DataFrame:
    cols = [F.lit(name).alias("object_name")]
    if layer is not None:
        cols.append(F.lit(layer).alias("layer"))
    return df.agg(F.count(F.lit(1)).alias("rows")).select(*cols, "rows")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_layers(spark: SparkSession, inputs: WeeklyInputs, distribution: DataFrame | None, gold_root: str,
                 dim: DataFrame | None = None, silver_root: str | None = None) -> tuple[Layers, dict[str, str]]:
    layers = compute_layers(inputs, distribution, dim, silver_root or f"{gold_root.rstrip('/')}_silver")
    return layers, publish(layers, gold_root)


def refresh_marts(spark: SparkSession, root: str, gold_root: str | None = None) -> DataFrame:
    """Full rebuild of silver and gold; one row per gold table with its row count."""
    inputs = weekly_inputs(spark, root)
    layers, paths = build_layers(spark, inputs, read_table(spark, root, "distribution_prices"),
                                 gold_root or work_dir(spark, "gold"))
    release(layers)
    return _union([_count(spark.read.parquet(p), n) for n, p in paths.items()]) \
        .withColumnRenamed("object_name", "table_name")


def publish_layers(spark: SparkSession, root: str, gold_root: str | None = None) -> DataFrame:
    """Build and publish; one row per published object (silver view or gold table)."""
    inputs = weekly_inputs(spark, root)
    layers, paths = build_layers(spark, inputs, read_table(spark, root, "distribution_prices"),
                                 gold_root or work_dir(spark, "gold"))
    # Three row counts, taken while the silver is still cached; the views stay
    # registered (and recompute on use) after the cache is released.
    view_rows = [(v, "silver", spark.table(v).count()) for v in SILVER_VIEWS]
    release(layers)
    views = spark.createDataFrame(view_rows, "object_name string, layer string, rows bigint")
    tables = [_count(spark.read.parquet(p), n, "gold") for n, p in paths.items()]
    return _union([views] + tables)


def build_and_check(spark: SparkSession, inputs: WeeklyInputs, distribution: DataFrame, out_root: str,
                    dim: DataFrame | None = None, checked_at: dt.datetime | None = None) -> dict[str, str]:
    """Build silver and gold under ``out_root``, then run every check on what was stored.

    Failing rows go to ``check_failures``, the report to ``quality_report``; a failed check stops nothing.
    Returns the paths of the gold tables.
    """
    layers, paths = build_layers(spark, inputs, distribution, f"{out_root}/gold", dim=dim, silver_root=f"{out_root}/silver")
    checks = all_checks(inputs, staged=layers.staged, geo=layers.geo, dim=layers.dim,
                        state_week=spark.read.parquet(paths[STATE_TABLE]),
                        dispersion=spark.read.parquet(paths[DISPERSION_TABLE]))
    failures = quality.store_failures(checks, f"{out_root}/check_failures")
    stored = [quality.Check(c.name, c.table_name, c.severity, spark.read.parquet(failures[c.name])) for c in checks]
    quality.quality_report(stored, checked_at=checked_at).write.mode("overwrite").parquet(f"{out_root}/quality_report")
    release(layers)
    return paths


def full_refresh(spark: SparkSession, root: str, out_root: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Scheduled refresh: dimension, lookups, build, checks with stored failures, report.

    Returns the quality report, also written to ``<out_root>/quality_report``.
    """
    at = (loaded_at or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).replace(tzinfo=None)
    dim_root = f"{out_root}/dimension"
    refresh_dimension(read_table(spark, root, "municipality_snapshots"), dim_root, at)
    stored_dim = staging.stage_municipalities(dimension.read_dimension_snapshots(spark, dim_root))
    build_and_check(spark, weekly_inputs(spark, root), read_table(spark, root, "distribution_prices"), out_root, stored_dim, at)
    return spark.read.parquet(f"{out_root}/quality_report")


def full_refresh_with_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return full_refresh(spark, root, work_dir(spark, "refresh"))
