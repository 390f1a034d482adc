"""Helpers shared by the operators: texts in Arrow slices, and intermediate tables on shared storage."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.words import SLICE_BYTES, slices
from pricelake.session import work_dir
from pricelake.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table `name` under `root`, as it is."""
    return spark.read.parquet(table_path(root, name))


def row_key(doc_id: Column, text: Column) -> Column:
    """A digest of a row's id and text, never null; only rows that repeat both share it."""
    return F.xxhash64(doc_id.cast("long"), F.coalesce(text.cast("string"), F.lit("")))


def free_name(frame: DataFrame, wanted: str = "_row") -> str:
    """A column name that the frame does not use yet."""
    used = {name.lower() for name in frame.columns}
    while wanted in used:
        wanted += "_"
    return wanted


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to the cluster's shared work folder and read it back.

    The table outlives lost executors and cuts the lineage. A local session without a checkpoint
    folder gets one of its own.
    """
    spark = frame.sparkSession
    context = spark.sparkContext
    named = context.getCheckpointDir() or context.getConf().get("spark.checkpoint.dir")
    if not named and not spark.conf.get("spark.checkpoint.dir", None):
        if not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; the job needs a shared work folder")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tables-"))
    path = work_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def map_texts(
    frame: DataFrame,
    text: Column,
    schema: str,
    work: Callable[..., pa.RecordBatch | None],
    keep: dict[str, Column],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `work(texts, **kept columns)` to slices of about `slice_bytes` of text; null texts are empty."""

    names = list(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0)
            for start, stop in slices(texts, slice_bytes):
                kept = {name: batch.column(i + 1).slice(start, stop - start) for i, name in enumerate(names)}
                out = work(texts.slice(start, stop - start), **kept)
                if out is not None:
                    yield out

    columns = [F.coalesce(text.cast("string"), F.lit("")).alias("text")]
    columns += [column.alias(name) for name, column in keep.items()]
    return frame.select(*columns).mapInArrow(run, schema)


def list_array(values: pa.Array, bounds) -> pa.Array:
    """A list column from flat values and row boundaries."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def char_lengths(texts: pa.Array) -> pa.Array:
    return pc.utf8_length(texts).cast(pa.int64())
