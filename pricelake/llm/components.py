"""Connected components of links that stay distributed."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.frames import saved


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give nodes connected by links the smallest label among them, in place; labels start as the nodes' indexes."""
    while True:
        before = labels.copy()
        low = np.minimum(labels[left], labels[right])
        for ends in (labels[left], labels[right], left, right):
            np.minimum.at(labels, ends, low)
        labels[:] = labels[labels]
        if np.array_equal(labels, before):
            return


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (left, right), the component being its smallest node.

    Alternates two steps until every node hangs on its component's smallest node: connect the larger
    neighbours of each node to its smallest one, then do the same with the smaller neighbours. The number
    of links never grows, and the rounds grow with the logarithm of the longest chain.
    """
    pairs = links.where("left <> right").select(F.greatest("left", "right").alias("node"), F.least("left", "right").alias("low")).distinct()
    pairs = saved(pairs, "links")
    while True:
        both = pairs.unionByName(pairs.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("least")).withColumn("least", F.least("least", "node"))
        large = both.join(least, "node").where(F.col("low") > F.col("node")).select(F.col("low").alias("node"), F.col("least").alias("low"))
        large = large.distinct()
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array("node", "low")).alias("node"), F.col("least").alias("low"))
        pairs = saved(small.where("node <> low").distinct(), "links")
        heads = pairs.select(F.col("low").alias("node")).distinct()
        done = pairs.agg(F.count("*") == F.count_distinct("node")).first()[0] and pairs.join(heads, "node", "left_semi").isEmpty()
        if done:
            own = heads.select("node", F.col("node").alias("component"))
            return pairs.select("node", F.col("low").alias("component")).unionByName(own)
