"""Jobs over the weekly survey: silver layers and gold marts.

Each job takes ``(spark, tables_root)`` and returns a lazy DataFrame; nothing
is collected. ``tables_root`` holds the landed tables as Parquet:
``weekly_prices_raw`` (bronze), ``state_names``, ``municipality_snapshots``,
``town_aliases`` and ``distribution_prices``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import marts, quality, resolve, staging
from pricelake.session import work_dir
from pricelake.sources import dimension, lookups
from pricelake.sources.tables import read_table

WEEKLY_FEED = "semanal_revenda"


@dataclass
class WeeklyInputs:
    bronze: DataFrame
    states: DataFrame
    snapshots: DataFrame
    aliases: DataFrame


def weekly_inputs(spark: SparkSession, root: str) -> WeeklyInputs:
    bronze = read_table(spark, root, "weekly_prices_raw").where(F.col("fonte") == WEEKLY_FEED)
    return WeeklyInputs(
        bronze=bronze,
        states=read_table(spark, root, "state_names"),
        snapshots=read_table(spark, root, "municipality_snapshots"),
        aliases=read_table(spark, root, "town_aliases"),
    )


def staged_dimension(inputs: WeeklyInputs) -> DataFrame:
    return staging.stage_municipalities_from_landed(inputs.snapshots)


def resolved_rows(inputs: WeeklyInputs) -> DataFrame:
    staged = staging.stage_weekly_prices(inputs.bronze, inputs.states)
    return resolve.resolve_municipality(staged, staged_dimension(inputs), inputs.aliases)


def resolved_prices(inputs: WeeklyInputs) -> DataFrame:
    return resolve.resolved_only(resolved_rows(inputs))


# --- lookups and dimension -------------------------------------------------

def load_state_names(spark: SparkSession, root: str) -> DataFrame:
    return lookups.load_state_names(read_table(spark, root, "state_names"))


def load_town_aliases(spark: SparkSession, root: str, failures: str | None = None) -> DataFrame:
    """The typed alias dictionary; entries missing key or code are stored as check failures."""
    aliases = lookups.load_town_aliases(read_table(spark, root, "town_aliases"))
    quality.check_alias_entries(aliases).write.mode("overwrite") \
        .parquet(failures or work_dir(spark, "alias-entry-failures"))
    return aliases


def flatten_municipalities(spark: SparkSession, root: str) -> DataFrame:
    return dimension.flatten_municipalities(read_table(spark, root, "municipality_snapshots"))


def stage_municipalities(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_municipalities_from_landed(read_table(spark, root, "municipality_snapshots"))


# --- staging -----------------------------------------------------------------

def stage_weekly_prices(spark: SparkSession, root: str) -> DataFrame:
    inputs = weekly_inputs(spark, root)
    return staging.stage_weekly_prices(inputs.bronze, inputs.states)


def lookup_state_code(spark: SparkSession, root: str) -> DataFrame:
    inputs = weekly_inputs(spark, root)
    return staging.state_codes(inputs.bronze, inputs.states)


def normalize_town_names(spark: SparkSession, root: str) -> DataFrame:
    return staging.normalize_town_names(weekly_inputs(spark, root).bronze)


def parse_optional_decimals(spark: SparkSession, root: str) -> DataFrame:
    return staging.parse_optional_decimals(weekly_inputs(spark, root).bronze)


def find_cast_failures(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Bronze rows whose strict fields will not cast, kept as a quarantine table."""
    path = quarantine or work_dir(spark, "cast-failures")
    staging.find_cast_failures(weekly_inputs(spark, root).bronze).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- resolution --------------------------------------------------------------

def match_direct(spark: SparkSession, root: str) -> DataFrame:
    inputs = weekly_inputs(spark, root)
    staged = staging.stage_weekly_prices(inputs.bronze, inputs.states)
    return resolve.match_direct(staged, staged_dimension(inputs))


def match_alias(spark: SparkSession, root: str) -> DataFrame:
    inputs = weekly_inputs(spark, root)
    staged = staging.stage_weekly_prices(inputs.bronze, inputs.states)
    return resolve.match_alias(resolve.match_direct(staged, staged_dimension(inputs)), inputs.aliases)


def resolve_municipality(spark: SparkSession, root: str) -> DataFrame:
    return resolved_rows(weekly_inputs(spark, root))


def resolved_only(spark: SparkSession, root: str) -> DataFrame:
    return resolved_prices(weekly_inputs(spark, root))


def unresolved_town_report(spark: SparkSession, root: str) -> DataFrame:
    return resolve.unresolved_town_report(resolved_rows(weekly_inputs(spark, root)))


def dedupe_republished_weeks(spark: SparkSession, root: str) -> DataFrame:
    return resolve.dedupe_republished_weeks(resolved_rows(weekly_inputs(spark, root)))


# --- gold marts --------------------------------------------------------------

def weekly_state_prices(spark: SparkSession, root: str) -> DataFrame:
    return marts.weekly_state_prices(resolved_prices(weekly_inputs(spark, root)))


def national_price_series(spark: SparkSession, root: str) -> DataFrame:
    return marts.national_price_series(resolved_prices(weekly_inputs(spark, root)))


def product_week_stats(spark: SparkSession, root: str) -> DataFrame:
    return marts.product_week_stats(resolved_prices(weekly_inputs(spark, root)))


def price_zscores(spark: SparkSession, root: str) -> DataFrame:
    return marts.price_zscores(resolved_prices(weekly_inputs(spark, root)))


def top_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return marts.top_anomalies(resolved_prices(weekly_inputs(spark, root)))


def price_dispersion(spark: SparkSession, root: str) -> DataFrame:
    return marts.price_dispersion(resolved_prices(weekly_inputs(spark, root)))


def retail_distribution_margin(spark: SparkSession, root: str) -> DataFrame:
    state_week = marts.weekly_state_prices(resolved_prices(weekly_inputs(spark, root)))
    return marts.retail_distribution_margin(state_week, read_table(spark, root, "distribution_prices"))
