"""Spark-native analytics for periodic retail fuel-price surveys.

The package lands messy survey files as bronze, types them and resolves free-text
town names to official codes (silver), builds weekly price marts (gold) and runs
data-quality checks that keep their failing rows. Every operator is a plain
function over DataFrames or Columns, so jobs compose by calling each other.

Subpackages:

* ``functions`` - Column expressions (text keys, lenient and strict parsing,
  exact price statistics).
* ``sources`` - readers and writers: landed files, bronze, the municipality
  dimension and lookups.
* ``operators`` - DataFrame -> DataFrame building blocks (staging, resolution,
  marts, checks, analytics).
* ``plans`` - jobs of ``(spark, tables_root)`` that wire operators to tables.
* ``streaming`` - Structured Streaming versions of landing and the state mart.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
