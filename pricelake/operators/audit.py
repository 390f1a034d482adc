"""Audits of the ingestion log: loads per feed and period, and schema drift.

The log has one record per loaded file, so these are small aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ingestion_audit_summary(log: DataFrame) -> DataFrame:
    """Files, distinct contents, rows and reloads per feed and period label."""
    return (log.groupBy("fonte", "ano_mes")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count_distinct("file_hash").alias("distinct_contents"),
                 F.sum("rows").cast("bigint").alias("rows"))
            .withColumn("reloads", F.col("files") - F.col("distinct_contents")))


def schema_drift_report(log: DataFrame) -> DataFrame:
    """Each detected column list per feed against the feed's most common list.

    Lists compare as ordered lists. The reference list is the one with the
    most files (ties: the first seen); ``missing`` and ``extra`` are sorted
    names absent from, or added to, that reference.
    """
    per_list = (log.groupBy("fonte", "schema_detected")
                .agg(F.count(F.lit(1)).alias("files"),
                     F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))
    rank = Window.partitionBy("fonte").orderBy(F.col("files").desc(), F.col("first_seen").asc(),
                                               F.array_join("schema_detected", ",").asc())
    common = (per_list.withColumn("_r", F.row_number().over(rank)).where(F.col("_r") == 1)
              .select("fonte", F.col("schema_detected").alias("_common")))
    joined = per_list.join(common, "fonte", "left")
    return joined.select(
        "fonte", "schema_detected", F.col("files").cast("bigint"), "first_seen", "last_seen",
        F.array_sort(F.array_except("_common", "schema_detected")).alias("missing"),
        F.array_sort(F.array_except("schema_detected", "_common")).alias("extra"))


INGESTION_AUDIT_SUMMARY_SQL = """
SELECT fonte, ano_mes, count(*) AS files, count(DISTINCT file_hash) AS distinct_contents,
       CAST(sum(rows) AS BIGINT) AS rows, count(*) - count(DISTINCT file_hash) AS reloads
FROM ingestion_log GROUP BY fonte, ano_mes
"""

SCHEMA_DRIFT_REPORT_SQL = """
WITH per_list AS (
  SELECT fonte, schema_detected, count(*) AS files, min(timestamp) AS first_seen, max(timestamp) AS last_seen
  FROM ingestion_log GROUP BY fonte, schema_detected
), common AS (
  SELECT fonte, schema_detected AS common_list FROM (
    SELECT *, row_number() OVER (PARTITION BY fonte ORDER BY files DESC, first_seen ASC,
                                 array_to_string(schema_detected, ',') ASC) AS r FROM per_list)
  WHERE r = 1
)
SELECT p.fonte, p.schema_detected, p.files, p.first_seen, p.last_seen,
       list_sort(list_distinct(list_filter(c.common_list, lambda x: NOT list_contains(p.schema_detected, x)))) AS missing,
       list_sort(list_distinct(list_filter(p.schema_detected, lambda x: NOT list_contains(c.common_list, x)))) AS extra
FROM per_list p LEFT JOIN common c ON p.fonte = c.fonte
"""
