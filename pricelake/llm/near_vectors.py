"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors whose cosine reaches the threshold lie within a distance epsilon, and so do their projections
on any axes. Vectors are sorted by the grid cells, epsilon wide, of their leading principal components and
cut into blocks. Only blocks whose projections come within epsilon are compared; a comparison halves both
sequences until the parts are provably apart or small, and then takes exact cosines. Equal vectors are
compared once. No task returns pairs, only counts and the links that keep each part connected.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.components import connected_components, join_labels
from pricelake.llm.frames import read, saved

#: Vectors that the principal axes are fitted on at most; the axes only steer the search.
AXES_SAMPLE = 10_000
AXES = 8
BLOCK_ROWS = 4096
LEAF_ROWS = 512


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """The leading principal axes of unit vectors, one per column."""
    centred = vectors - vectors.mean(axis=0)
    return np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :AXES]


def _apart(left: np.ndarray, right: np.ndarray, epsilon: float) -> bool:
    gap = np.maximum(0, np.maximum(left.min(axis=0) - right.max(axis=0), right.min(axis=0) - left.max(axis=0)))
    return float(gap @ gap) > epsilon * epsilon * (1 + 1e-9)


def join_intervals(left: np.ndarray, right: np.ndarray, axes: np.ndarray, threshold: float, same: bool, weights: tuple):
    """Links between two sequences of unit vectors: weighted counts for either side, and labels that connect them."""
    epsilon = math.sqrt(max(0.0, 2 - 2 * threshold))
    places = left @ axes, right @ axes
    single = left.astype(np.float32), right.astype(np.float32)
    counts = np.zeros(len(left), np.int64), np.zeros(len(right), np.int64)
    labels = np.arange(len(left) + (0 if same else len(right)))
    shift = 0 if same else len(left)
    stack = [(0, len(left), 0, len(right))]
    while stack:
        a, b, c, d = stack.pop()
        if same and c > a or _apart(places[0][a:b], places[1][c:d], epsilon):
            continue
        if max(b - a, d - c) > LEAF_ROWS:
            halves = [(a, (a + b) // 2), ((a + b) // 2, b)] if b - a > LEAF_ROWS else [(a, b)]
            others = [(c, (c + d) // 2), ((c + d) // 2, d)] if d - c > LEAF_ROWS else [(c, d)]
            stack += [(*x, *y) for x in halves for y in others]
            continue
        rows, columns = np.nonzero(single[0][a:b] @ single[1][c:d].T >= threshold - 1e-4)
        exact = np.einsum("ij,ij->i", left[a + rows], right[c + columns]) >= threshold
        rows, columns = rows[exact] + a, columns[exact] + c
        if same:
            rows, columns = rows[rows > columns], columns[rows > columns]
        if len(rows):
            np.add.at(counts[0], rows, weights[1][columns])
            np.add.at(counts[1], columns, weights[0][rows])
            join_labels(labels, rows, columns + shift)
    return counts, labels


def _blocks(vectors: DataFrame, axes: np.ndarray, epsilon: float) -> DataFrame:
    """Vectors in epsilon grid order, packed into blocks with the bounds of their projections."""
    fields = "vec_id long, copies long, vector binary, cells array<int>"

    def place(batches):
        for batch in batches:
            values = np.array(batch.column(2).flatten(), np.float64).reshape(batch.num_rows, -1)
            values /= np.linalg.norm(values, axis=1, keepdims=True)
            cells = np.floor(values @ axes / epsilon).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([row.tobytes() for row in values], pa.binary()), pa.array(list(cells), pa.list_(pa.int32()))],
                ["vec_id", "copies", "vector", "cells"],
            )

    placed = vectors.select("vec_id", "copies", "vector").mapInArrow(place, fields)
    # By id within a cell, so that a crowded cell spreads over several ranges.
    ordered = placed.repartitionByRange("cells", "vec_id").sortWithinPartitions("cells", "vec_id")

    def pack(batches):
        waiting, number = [], 0
        first = TaskContext.get().partitionId() << 32

        def block(rows: pa.Table) -> pa.RecordBatch:
            data = b"".join(rows["vector"].to_pylist())
            places = np.frombuffer(data).reshape(rows.num_rows, -1) @ axes
            ids, copies = (rows[name].to_numpy().tobytes() for name in ("vec_id", "copies"))
            return pa.RecordBatch.from_arrays(
                [pa.array([first + number]), pa.array([ids]), pa.array([copies]), pa.array([data]),
                 pa.array([places.min(axis=0)], pa.list_(pa.float64())), pa.array([places.max(axis=0)], pa.list_(pa.float64()))],
                ["block", "ids", "copies", "vectors", "low", "high"],
            )

        for batch in batches:
            waiting.append(batch)
            rows = pa.Table.from_batches(waiting)
            while rows.num_rows >= BLOCK_ROWS:
                yield block(rows.slice(0, BLOCK_ROWS))
                rows, number = rows.slice(BLOCK_ROWS), number + 1
            waiting = rows.to_batches()
        if waiting and sum(batch.num_rows for batch in waiting):
            yield block(pa.Table.from_batches(waiting))

    return ordered.mapInArrow(pack, "block long, ids binary, copies binary, vectors binary, low array<double>, high array<double>")


def _near_blocks(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Pairs of blocks whose projections come within epsilon, found over shared cells of the first two axes."""
    cell = [(F.floor(F.col("low")[i] / epsilon), F.floor(F.col("high")[i] / epsilon)) for i in range(2)]
    bounds = blocks.select("block", "low", "high")
    spans = bounds.select("*", F.explode(F.sequence(cell[0][0], cell[0][1])).alias("x")).select("*", F.explode(F.sequence(cell[1][0], cell[1][1])).alias("y"))
    around = F.array(*(F.struct((F.col("x") + i).alias("x"), (F.col("y") + j).alias("y")) for i in (-1, 0, 1) for j in (-1, 0, 1)))
    left = spans.select("block", "low", "high", F.explode(around).alias("at")).select(
        F.col("block").alias("left"), F.col("low").alias("left_low"), F.col("high").alias("left_high"), "at.x", "at.y"
    )
    right = spans.select(F.col("block").alias("right"), "low", "high", "x", "y")
    gaps = F.zip_with(
        F.zip_with("left_low", "high", lambda a, b: a - b), F.zip_with("low", "left_high", lambda a, b: a - b),
        lambda a, b: F.greatest(a, b, F.lit(0.0)),
    )
    distance = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    near = left.join(right, ["x", "y"]).where((F.col("left") >= F.col("right")) & (distance <= epsilon * epsilon * (1 + 1e-9)))
    return near.select("left", "right").distinct()


def _links(blocks: DataFrame, axes: np.ndarray, threshold: float) -> DataFrame:
    """For every vector with links in a pair of blocks: how many, and a vector it is connected with."""
    pairs = saved(_near_blocks(blocks, math.sqrt(2 - 2 * threshold)), "block-pairs")
    left = blocks.select(F.col("block").alias("left"), F.struct("ids", "copies", "vectors").alias("a"))
    right = blocks.select(F.col("block").alias("right"), F.struct("ids", "copies", "vectors").alias("b"))
    joined = pairs.join(left, "left").join(right, "right")

    def compare(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                sides = []
                for side in (row["a"], row["b"]):
                    ids = np.frombuffer(side["ids"], np.int64)
                    sides.append((ids, np.frombuffer(side["copies"], np.int64), np.frombuffer(side["vectors"]).reshape(len(ids), -1)))
                same = row["left"] == row["right"]
                (ids, copies, vectors), (other_ids, other_copies, others) = sides
                counts, labels = join_intervals(vectors, others, axes, threshold, same, (copies, other_copies))
                everyone, found = (ids, counts[0] + counts[1]) if same else (np.concatenate([ids, other_ids]), np.concatenate(counts))
                linked = found > 0
                if linked.any():
                    yield pa.RecordBatch.from_arrays([pa.array(x[linked]) for x in (everyone, found, everyone[labels])], ["vec_id", "links", "other"])

    return joined.select("left", "right", "a", "b").mapInArrow(compare, "vec_id long, links long, other long")


def near_duplicates(embeddings: DataFrame, threshold: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: vec_id, n_links (others with a cosine of at least `threshold`), component_id, kept.

    component_id is the smallest id reachable by links; kept marks the vectors that carry it. Vectors that are
    null, empty, zero or hold null or non-finite components link with nothing, nor do vectors of different
    length. Ids are expected to be unique; rows that repeat an id share its links.
    """
    rows = embeddings.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)))
    usable = rows.where(F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)))
    # Adding 0.0 makes equal components equal bytes.
    usable = usable.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))
    groups = saved(usable.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct-vectors")
    links = None
    for length in [row[0] for row in groups.select(F.size("vector")).distinct().collect()]:
        alike = groups.where(F.size("vector") == length)
        sample = np.array([row["vector"] for row in alike.orderBy(F.xxhash64("vec_id")).limit(AXES_SAMPLE).select("vector").collect()])
        axes = principal_axes(sample / np.linalg.norm(sample, axis=1, keepdims=True))
        if axes.shape[1] < 2:
            axes = np.hstack([axes, np.zeros((length, 2 - axes.shape[1]))])
        blocks = saved(_blocks(alike, axes, math.sqrt(2 - 2 * threshold)), "vector-blocks")
        found = _links(blocks, axes, threshold)
        links = found if links is None else links.unionByName(found)
    if links is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = saved(links, "vector-links")
    totals = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    components = connected_components(links.select(F.col("vec_id").alias("left"), F.col("other").alias("right")))
    classes = groups.select("vector", F.col("vec_id").alias("node"), "copies").join(totals.withColumnRenamed("vec_id", "node"), "node", "left").join(components, "node", "left")
    own = usable.join(classes, "vector").groupBy("vec_id").agg(
        F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.min(F.coalesce("component", "node")).alias("component_id")
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id").join(own, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")
    )


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95."""
    return near_duplicates(read(spark, root, "embeddings"))
