"""Streaming jobs reach the batch result; plans keep lookups broadcast and scans pruned."""

import os
import tempfile

from rowcompare import assert_same_rows, data_dir
from pricelake.operators import marts
from pricelake.plans import weekly
from pricelake.streaming import state_mart


def _plan(df) -> str:
    """The physical plan text, via a temporary view and EXPLAIN."""
    df.createOrReplaceTempView("plan_under_test")
    return df.sparkSession.sql("EXPLAIN FORMATTED SELECT * FROM plan_under_test").collect()[0][0]


def test_streaming_state_mart_equals_batch(spark):
    root = data_dir("sf0.001")
    inputs = weekly.weekly_inputs(spark, root)
    work = tempfile.mkdtemp(prefix="stream-test-")
    src, out, ckpt = (os.path.join(work, n) for n in ("bronze", "mart", "ckpt"))
    rows = inputs.bronze.orderBy("_ingested_at").collect()
    third = len(rows) // 3
    for i, part in enumerate((rows[:third], rows[third:2 * third], rows[2 * third:])):
        spark.createDataFrame(part, inputs.bronze.schema).write.mode("append").parquet(src)
        q = state_mart.start_state_mart_stream(spark, src, inputs.bronze.schema, inputs.states,
                                               weekly.staged_dimension(inputs), inputs.aliases, out, ckpt)
        q.awaitTermination()
        if i == 1:
            state_mart.compact_state_mart(spark, out)
    assert_same_rows(state_mart.read_state_mart(spark, out), marts.WEEKLY_STATE_PRICES_SQL, root)


def test_state_mart_batches_order_numerically(spark):
    """Eleven micro-batches (ids past 9) with a compaction between them still give the batch mart."""
    root = data_dir("sf0.001")
    inputs = weekly.weekly_inputs(spark, root)
    work = tempfile.mkdtemp(prefix="stream-order-test-")
    src, out, ckpt = (os.path.join(work, n) for n in ("bronze", "mart", "ckpt"))
    spark.createDataFrame(inputs.bronze.orderBy("_ingested_at").collect(), inputs.bronze.schema) \
        .repartition(11).write.parquet(src)
    q = state_mart.start_state_mart_stream(spark, src, inputs.bronze.schema, inputs.states,
                                           weekly.staged_dimension(inputs), inputs.aliases, out, ckpt,
                                           max_files_per_trigger=1)
    q.awaitTermination()
    batches = spark.read.parquet(os.path.join(out, "updates")).select("batch_id").distinct().count()
    assert batches >= 11
    # With partition type inference off, batch ids read back as text ("10" < "9").
    key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    spark.conf.set(key, "false")
    try:
        state_mart.compact_state_mart(spark, out)
        assert_same_rows(state_mart.read_state_mart(spark, out), marts.WEEKLY_STATE_PRICES_SQL, root)
    finally:
        spark.conf.set(key, "true")


def test_lookups_are_broadcast_and_no_python_runs(spark):
    plan = _plan(weekly.weekly_state_prices(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan
    assert "Python" not in plan
