"""Audit how document filters interact: what each removes in every order in which they can be applied.

Documents are reduced to the set of filters that they fail, counted per part of the corpus. A part's counts
become a decision diagram with one level per filter: each node splits its documents into those that pass and
those that fail. Swapping two neighbouring levels touches the nodes of these two alone, so all orders are
reached from one another by single swaps. In each order, the path on which every filter is passed tells what is
kept and removed step by step.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.frames import read

_WORD_BREAK = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
#: Filters by letter; the last, whether an earlier document has the same text, needs the whole table.
FILTERS = "ABCDE"
COUNTS = ["rows", "good", "toxic"]


def failure_mask(text: Column) -> Column:
    """The filters that a text fails by itself, one bit each.

    A: too few words; B: too few of the words are distinct; C: too many capital letters; D: it holds a sign
    of markup or code.
    """
    words = F.filter(F.split(text, _WORD_BREAK), lambda word: word != "")
    sizes = F.struct(F.size(words).alias("all"), F.size(F.array_distinct(words)).alias("distinct"))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))

    def mask(size: Column) -> Column:
        fails = [
            size["all"] < MIN_WORDS,
            100 * size["distinct"] < MIN_DISTINCT_PERCENT * size["all"],
            100 * capitals > MAX_CAPITALS_PERCENT * F.length(text),
            text.rlike("[#$%&*|]"),
        ]
        return sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))

    return F.transform(F.array(sizes), mask)[0]


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part and set of failed filters: the documents, and how many of them are labelled good or toxic.

    `part` is the source, empty if null. A document repeats another if a smaller doc_id has the same text; rows
    that share the smallest doc_id do not, and a null doc_id is the largest. Null texts are empty. A document
    with several label rows counts as good or toxic if any of them says so.
    """
    marked = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic")
    )
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        failure_mask(text).alias("mask"),
    )
    kinds = ["digest", "part", "mask", "good", "toxic"]
    rows = rows.join(marked, "doc_id", "left").fillna(0, ["good", "toxic"])
    # Copies are counted before they meet, so a text with many copies sends a few rows.
    place = F.coalesce("doc_id", F.lit(2**63 - 1))
    alike = rows.groupBy(*kinds, place.alias("place")).agg(F.count("*").alias("rows"))
    alike = alike.groupBy(*kinds).agg(F.sum("rows").alias("rows"), F.min(F.struct("place", "rows")).alias("first"))
    texts = alike.groupBy("digest").agg(F.collect_list(F.struct(*kinds[1:], "rows", "first")).alias("kinds"), F.min("first.place").alias("first_place"))
    each = texts.select("first_place", F.inline("kinds"))
    firsts = F.when(F.col("first.place") == F.col("first_place"), F.col("first.rows")).otherwise(0)
    repeated = 1 << FILTERS.index("E")
    split = F.array(F.struct(F.col("mask").alias("mask"), firsts.alias("rows")), F.struct((F.col("mask") + repeated).alias("mask"), (F.col("rows") - firsts).alias("rows")))
    counted = each.select("part", "good", "toxic", F.inline(split)).where("rows > 0")
    return counted.groupBy("part", "mask").agg(
        F.sum("rows").alias("rows"), F.sum(F.col("rows") * F.col("good")).alias("good"), F.sum(F.col("rows") * F.col("toxic")).alias("toxic")
    )


class Diagram:
    """A decision diagram over filters. A node is (counts, documents that pass, documents that fail).

    Equal nodes are one object. Leaves are the counts alone.
    """

    def __init__(self, counts: dict[int, tuple[int, ...]], filters: str):
        self.order = filters
        self._nodes: dict[tuple, tuple] = {}
        self._none = (0,) * len(COUNTS)
        self.root = self._build(counts, 0, 0)

    def _build(self, counts: dict[int, tuple[int, ...]], level: int, mask: int) -> tuple:
        if level == len(self.order):
            leaf = (counts.get(mask, self._none),)
            return self._nodes.setdefault(leaf, leaf)
        return self._node(self._build(counts, level + 1, mask), self._build(counts, level + 1, mask | 1 << level))

    def _node(self, passing: tuple, failing: tuple) -> tuple:
        key = (id(passing), id(failing))
        if key not in self._nodes:
            self._nodes[key] = (tuple(map(sum, zip(passing[0], failing[0]))), passing, failing)
        return self._nodes[key]

    def swap(self, level: int) -> None:
        """Exchange the filters of a level and the next one."""
        done: dict[int, tuple] = {}

        def changed(node: tuple, depth: int) -> tuple:
            if id(node) not in done:
                _, passing, failing = node
                if depth:
                    new = self._node(changed(passing, depth - 1), changed(failing, depth - 1))
                else:
                    new = self._node(self._node(passing[1], failing[1]), self._node(passing[2], failing[2]))
                done[id(node)] = new
            return done[id(node)]

        self.root = changed(self.root, level)
        own = self.order
        self.order = own[:level] + own[level + 1] + own[level] + own[level + 2 :]

    def steps(self) -> Iterator[tuple[str, tuple[int, ...], tuple[int, ...]]]:
        """For each filter in order: its name, the counts that it keeps and those that it removes."""
        node = self.root
        for name in self.order:
            _, passing, failing = node
            yield name, passing[0], failing[0]
            node = passing


def swaps(size: int) -> Iterator[int]:
    """Levels to swap so that every order of `size` filters comes up once, the first one before any swap."""
    if size < 2:
        return
    down, inner = True, swaps(size - 1)
    while True:  # the last filter wanders through all the others, which then move on by one swap
        yield from range(size - 2, -1, -1) if down else range(size - 1)
        move = next(inner, None)
        if move is None:
            return
        yield move + down
        down = not down


STEP_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    """Every step of every order for one part, from its counts by failure mask (at most one row per set of filters)."""
    by_mask = {mask: tuple(each) for mask, *each in counts[["mask", *COUNTS]].astype("int64").itertuples(index=False)}
    fails = {name: sum(c[0] for mask, c in by_mask.items() if mask >> i & 1) for i, name in enumerate(FILTERS)}
    alone = {name: by_mask.get(1 << i, (0,))[0] for i, name in enumerate(FILTERS)}
    diagram, rows, shares = Diagram(by_mask, FILTERS), [], dict.fromkeys(FILTERS, 0)
    for level in [None, *swaps(len(FILTERS))]:
        if level is not None:
            diagram.swap(level)
        for step, (name, kept, removed) in enumerate(diagram.steps(), 1):
            shares[name] += removed[0]
            rows.append((counts["part"].iloc[0], diagram.order, step, kept[0], removed[0], fails[name] - removed[0], alone[name], removed[1], removed[2]))
    return pd.DataFrame([(*row, shares[row[1][row[2] - 1]]) for row in rows], columns=[field.split()[0] for field in STEP_SCHEMA.split(", ")])


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of five filters keeps and removes, per part of the corpus, order of the filters and step.

    redundant counts documents that fail the step's filter but were removed before; unique_fails those that
    fail no other filter; shapley is what the filter removes, summed over all orders. An empty table gives no
    rows. See `failure_counts` for nulls and repeated rows; columns other than doc_id, text and source are ignored.
    """
    return failure_counts(documents, labels).groupBy("part").applyInPandas(audit_part, STEP_SCHEMA)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all documents, by source."""
    return audit_filters(read(spark, root, "documents"), read(spark, root, "labels"))
