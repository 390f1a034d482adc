"""Jobs running the data-quality checks over the stored tables.

Each ``check_*`` job returns the failing rows of one check. ``quality_report``
summarises all of them; ``store_failures`` keeps each check's failing rows as
its own table under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import marts, quality, resolve, staging
from pricelake.plans.weekly import WeeklyInputs, resolved_rows, staged_dimension, weekly_inputs
from pricelake.session import work_dir


def _staged(inputs: WeeklyInputs) -> DataFrame:
    return staging.stage_weekly_prices(inputs.bronze, inputs.states)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(_staged(weekly_inputs(spark, root)))


def check_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    inputs = weekly_inputs(spark, root)
    return quality.check_dimension_keys(staged_dimension(inputs), inputs.states)


def check_accepted_products(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_accepted_products(_staged(weekly_inputs(spark, root)))


def check_match_rate(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_match_rate(resolved_rows(weekly_inputs(spark, root)))


def check_price_range(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_price_range(_staged(weekly_inputs(spark, root)))


def check_weekly_grain(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_weekly_grain(resolved_rows(weekly_inputs(spark, root)))


def check_alias_entries(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_alias_entries(weekly_inputs(spark, root).aliases)


def check_mart_keys(spark: SparkSession, root: str) -> DataFrame:
    resolved = resolve.resolved_only(resolved_rows(weekly_inputs(spark, root)))
    return quality.check_mart_keys(marts.weekly_state_prices(resolved), marts.price_dispersion(resolved))


def all_checks(inputs: WeeklyInputs, staged: DataFrame | None = None, geo: DataFrame | None = None,
               state_week: DataFrame | None = None, dispersion: DataFrame | None = None,
               dim: DataFrame | None = None) -> list[quality.Check]:
    """The seven report checks, built from already computed layers when given."""
    staged = staged if staged is not None else _staged(inputs)
    dim = dim if dim is not None else staged_dimension(inputs)
    geo = geo if geo is not None else resolve.resolve_municipality(staged, dim, inputs.aliases)
    resolved = resolve.resolved_only(geo)
    state_week = state_week if state_week is not None else marts.weekly_state_prices(resolved)
    dispersion = dispersion if dispersion is not None else marts.price_dispersion(resolved)
    return [
        quality.Check("check_not_null", "stg_anp_precos_semanal", "error", quality.check_not_null(staged)),
        quality.Check("check_dimension_keys", "stg_ibge_municipios", "error",
                      quality.check_dimension_keys(dim, inputs.states)),
        quality.Check("check_accepted_products", "stg_anp_precos_semanal", "warn",
                      quality.check_accepted_products(staged)),
        quality.Check("check_price_range", "stg_anp_precos_semanal", "error", quality.check_price_range(staged)),
        quality.Check("check_match_rate", "int_anp_geo_resolvido", "error", quality.check_match_rate(geo)),
        quality.Check("check_alias_entries", "municipio_exceptions", "error",
                      quality.check_alias_entries(inputs.aliases)),
        quality.Check("check_mart_keys", "gold", "error", quality.check_mart_keys(state_week, dispersion)),
    ]


def evaluate_checks(spark: SparkSession, inputs: WeeklyInputs, out_root: str) -> list[quality.Check]:
    """Run every report check once and keep its failing rows as a table.

    Each check parses only the columns it reads (Catalyst prunes the staging
    projection per check), which measured cheaper than caching every staged
    column once. The returned checks read the stored tables, so the report
    never re-runs a check.
    """
    checks = all_checks(inputs)
    paths = quality.store_failures(checks, out_root)
    return [quality.Check(c.name, c.table_name, c.severity, spark.read.parquet(paths[c.name])) for c in checks]


def quality_report(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Per-check status and the overall verdict, from the stored failing rows."""
    checks = evaluate_checks(spark, weekly_inputs(spark, root), out_root or work_dir(spark, "check-failures"))
    return quality.quality_report(checks)


def store_failures(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write every check's failing rows to its own table; one row per check with its row count."""
    checks = evaluate_checks(spark, weekly_inputs(spark, root), out_root or work_dir(spark, "check-failures"))
    counts = [c.failures.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(c.name).alias("check_name"), "rows")
              for c in checks]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def check_unit_consistency(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unit_consistency(_staged(weekly_inputs(spark, root)))
