"""Near copies of documents by an exact Jaccard join over word n-grams.

The universe of hashed n-grams is cut into segments, as many as a similar pair can differ in, plus some. So
two similar documents agree in at least one whole segment, and only documents that share a segment's hash
are compared. Documents are handled by size band, because larger sets may differ in more places. Segments
are allocated by cost: a document leaves out its smallest segments, which many others would share, and for
small sets fewer segments with one element deleted in turn are used where that is cheaper.

Documents with equal sets are one node. Nodes that share a segment are first compared by sketches, which tell
at least how many elements two sets differ in and so rule out most pairs that only have a passage in common.
Nodes connected by what is left form a cluster, whose sets are compared block by block. In a cluster too large
for that, nodes that share a segment are compared with one of them, and only those not yet in one component are
compared further, with more and more of the others.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import repeats
from pricelake.llm.components import connected_components, join_labels
from pricelake.llm.frames import free_name, list_array, map_texts, read, row_key, saved
from pricelake.llm.tokens import gather
from pricelake.llm.words import mix, pair_up, text_bytes, window_hashes, word_hashes, word_spans
from pricelake.sources.lookups import bounded_broadcast

#: Bytes of text whose shingles a task holds at once.
SLICE = 1_500_000
#: More bands than any size needs.
MAX_BANDS = 1_000
#: Cost of an empty segment, which many others share, in signatures.
EMPTY_COST = 60.0
#: Documents whose ids are sent to every task, to pick their texts out without a shuffle.
MAX_LISTED_DOCUMENTS = 10_000_000
#: Copies whose keys (8 bytes each) are sent to every task, to drop them without a shuffle of texts.
MAX_LISTED_ROWS = 1_000_000

#: Nodes of a cluster that meet in one task, and nodes of a cluster that is compared in such blocks.
BLOCK_NODES = 1_000
LARGEST_CLUSTER = 50_000
#: Nodes that share one segment and are compared by sketches; a larger crowd is taken for connected at first.
LARGEST_CROWD = 50_000
#: Rows of nodes with their sketches that meet in one task, about.
SKETCHES_AT_ONCE = 100_000
#: Size of the largest sketch in words of 64 bits.
WIDEST_SKETCH = 32


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-gram hashes in ascending order, on end, and their boundaries."""
    data, bounds = text_bytes(texts)
    starts, ends, first = word_spans(data, bounds)
    hashes = word_hashes(data, starts, ends, lower=True)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    grams = window_hashes(hashes, words)
    whole = row[: len(grams)] == row[words - 1 :] if len(grams) else np.zeros(0, bool)
    grams, owner = grams[whole], row[: len(grams)][whole]
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < words))
    alone = np.zeros(len(short), np.uint64)
    for place in range(words - 1):  # a shorter text is one n-gram of all its words
        at = np.minimum(first[short] + place, len(hashes) - 1)
        alone = np.where(first[short] + place < first[short + 1], pair_up(alone, hashes[at]), alone) if len(short) else alone
    grams, owner = np.concatenate([grams, alone]), np.concatenate([owner, short])
    order = np.argsort(grams)
    order = order[np.argsort(owner[order], kind="stable")]
    grams, owner = grams[order], owner[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[fresh], np.searchsorted(owner[fresh], np.arange(len(texts) + 1))


def _expected_excess(mean: float, allowed: int) -> float:
    """Expected number of rare events beyond `allowed`, at `mean` events on average."""
    chance, excess = math.exp(-mean), mean - allowed
    for count in range(allowed):
        excess += (allowed - count) * chance
        chance *= mean / (count + 1)
    return max(excess, 0.0)


@lru_cache
def size_bands(largest: int, percent: int) -> list[tuple[int, int, int, int, bool]]:
    """For each band: its largest size, the largest partner, segments, how many are left out, and whether elements are deleted.

    Two sets of sizes x and y that are similar differ in at most (100 - p) (x + y) / (100 + p) elements. With e
    segments left out by either side, 2 e more are needed; e is chosen so that signatures and empty segments
    that must be used cost least. A band's sizes differ by less than similar sets may, so partners are at most
    one band apart.
    """
    bands, low = [], 1
    while low <= largest:
        high = max(low, low * 100 // percent)
        partner = high * 100 // percent
        most = (100 - percent) * (high + partner) // (100 + percent)

        def cost(left_out: int) -> float:
            segments = most + 1 + 2 * left_out
            return segments - left_out + EMPTY_COST * _expected_excess(segments * math.exp(-low / segments), left_out)

        left_out = 0
        while cost(left_out + 1) < cost(left_out):
            left_out += 1
        halves = (most + 2) // 2
        deleted = halves + high + EMPTY_COST * halves * math.exp(-low / halves) * (1 + low / halves) < cost(left_out)
        segments = halves if deleted else most + 1 + 2 * left_out
        bands.append((high, partner, segments if most else 0, 0 if deleted else left_out, deleted))
        low = high + 1
    return bands


def signatures(grams: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the segments that each set is looked up by, and the set's index for each hash."""
    sizes = np.diff(bounds)
    bands = size_bands(1 << int(sizes.max(initial=0)).bit_length(), percent)
    if not bands:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    highs, partners, segments, left_out, deleted = (np.array(column) for column in zip(*bands))
    band = np.searchsorted(highs, sizes)
    own = np.flatnonzero(sizes > 0)
    lower = own[(band[own] > 0) & (sizes[own] <= partners[band[own] - 1])]
    sets, level = np.concatenate([own, lower]), np.concatenate([band[own], band[lower] - 1])
    sets, level = sets[segments[level] > 0], level[segments[level] > 0]
    if not len(sets):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    parts, counts = segments[level], sizes[sets]
    tokens = gather(grams, bounds[sets], counts)
    view = np.repeat(np.arange(len(sets)), counts)
    begin = np.cumsum(parts) - parts
    segment = begin[view] + (((tokens >> np.uint64(32)) * parts[view].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
    scattered = mix(tokens)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scattered)])
    edges = np.searchsorted(segment, np.arange(parts.sum() + 1))
    totals, filled = sums[edges[1:]] - sums[edges[:-1]], np.diff(edges)
    holder = np.repeat(np.arange(len(sets)), parts)
    place = ((np.arange(len(holder)) - begin[holder]) * MAX_BANDS + level[holder]).astype(np.uint64)
    smallest = np.argsort(filled, kind="stable")
    smallest = smallest[np.argsort(holder[smallest], kind="stable")]
    used = np.ones(len(holder), bool)
    used[smallest] = np.arange(len(holder)) - begin[holder] >= left_out[level[holder]]
    label = mix(place + np.uint64(1))
    shorter = deleted[level[view]]
    without = totals[segment[shorter]] - scattered[shorter]
    hashes = np.concatenate([pair_up(label[used], totals[used]), pair_up(label[segment[shorter]], without)])
    return hashes, np.concatenate([sets[holder[used]], sets[view[shorter]]])


def _nodes(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A signed 64-bit digest of each set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(0xA5A5A5A5A5A5A5A5)))])
    return pair_up(sums[bounds[1:]] - sums[bounds[:-1]], np.diff(bounds).astype(np.uint64)).view(np.int64)


def _sketch_words(sizes: np.ndarray) -> np.ndarray:
    """Words of 64 bits in the sketch of a set: a power of two, with a bit or more for each element."""
    return np.minimum(1 << np.ceil(np.log2(np.maximum(sizes, 64) / 64)).astype(np.int64), WIDEST_SKETCH)


def sketches(grams: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Bits that tell whether an odd number of a set's elements fall on them.

    Two sets differ in at least as many elements as their sketches differ in bits. A sketch folds to half its
    size by XOR of its halves.
    """
    sizes = np.diff(bounds)
    words = _sketch_words(sizes)
    ends = np.cumsum(words)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = (mix(grams) & (64 * words[owner] - 1).astype(np.uint64)).astype(np.int64) + 64 * (ends - words)[owner]
    odd = np.bincount(place, minlength=64 * int(words.sum())) & 1
    data = np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()
    return [data[8 * (end - count) : 8 * end] for end, count in zip(ends.tolist(), words.tolist())]


def _alike_by_sketch(percent: int):
    """Of nodes that share a signature, connect those whose sketches do not rule out that they are similar."""

    def connect(rows: pa.Table) -> pa.Table:
        signature, size = rows["signature"].to_numpy(), rows["n_shingles"].to_numpy()
        order = np.lexsort((size, signature))
        signature, size = signature[order], size[order]
        nodes, node = np.unique(rows["node"].to_numpy()[order], return_inverse=True)
        data, width = rows["sketch"].combine_chunks().take(pa.array(order)), _sketch_words(size)
        labels = np.arange(len(nodes))
        for words in np.unique(width):
            near = np.flatnonzero((width >= words) & (size <= size[width == words].max() * 100 // percent))
            bits = np.zeros((len(near), words), np.uint64)
            for wide in np.unique(width[near]):
                own = np.flatnonzero(width[near] == wide)
                whole = np.frombuffer(b"".join(data.take(pa.array(near[own])).to_pylist()), np.uint64)
                bits[own] = np.bitwise_xor.reduce(whole.reshape(len(own), wide // words, words), axis=1)
            first, step, left, right = np.flatnonzero(width[near] == words), 1, [], []
            while len(first):  # every node with the next one, then with the one after that, up to the largest partner
                first = first[first + step < len(near)]
                a, b = near[first], near[first + step]
                reached = (signature[a] == signature[b]) & (size[b] <= size[a] * 100 // percent)
                first, a, b = first[reached], a[reached], b[reached]
                new = np.flatnonzero(labels[node[a]] != labels[node[b]])
                apart = np.bitwise_count(bits[first[new]] ^ bits[first[new] + step]).sum(axis=1, dtype=np.int64)
                new = new[apart * (100 + percent) <= (100 - percent) * (size[a[new]] + size[b[new]])]
                left.append(node[a[new]])
                right.append(node[b[new]])
                step += 1
                if not len(first) or sum(map(len, left)) > SKETCHES_AT_ONCE:
                    join_labels(labels, np.concatenate(left), np.concatenate(right))
                    left, right = [], []
        moved = labels != np.arange(len(nodes))
        return pa.table({"left": nodes[moved], "right": nodes[labels[moved]]})

    return connect


def possible_links(members: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """Links (left, right) that connect all nodes that may be similar; `described` has node, n_shingles and sketch."""
    crowds = members.groupBy("signature").agg(F.count("*").alias("size"), F.min("node").alias("right")).where(F.col("size") > LARGEST_CROWD)
    crowds = saved(crowds, "crowded-segments")
    bins = members.count() // SKETCHES_AT_ONCE + 1
    few = members.join(bounded_broadcast(crowds.select("signature")), "signature", "left_anti").join(described, "node")
    few = few.select("signature", "node", "n_shingles", "sketch").groupBy(F.pmod(F.xxhash64("signature"), F.lit(bins)))
    crowded = members.join(bounded_broadcast(crowds), "signature").select(F.col("node").alias("left"), "right")
    return few.applyInArrow(_alike_by_sketch(percent), "left long, right long").unionByName(crowded)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (left, right) whose sets are similar."""
    left = sets.select(F.col("node").alias("left"), F.col("grams").alias("left_grams"))
    right = sets.select(F.col("node").alias("right"), F.col("grams").alias("right_grams"))
    shared = F.size(F.array_intersect("left_grams", "right_grams"))
    union = F.size("left_grams") + F.size("right_grams") - shared
    return pairs.join(right, "right").join(left, "left").where(100 * shared >= percent * union).select("left", "right")


def links_by_pivots(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (left, right) that connect all similar nodes; `members` has signature and node.

    Every signature's nodes are compared with a few of them, the pivots, drawn by a hash. Signatures whose nodes
    have all come together are done; for the others the pivots become four times as many, until all were.
    """
    rest = members.withColumn("component", F.col("node"))
    links = components = None
    pivots = 1
    while True:
        crowds = rest.groupBy("signature").agg(F.count("*").alias("size"), F.min(F.struct(F.xxhash64("node").alias("draw"), "node")).alias("first"))
        share = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) / (1 << 30)
        together = rest.join(crowds, "signature")
        chosen = together.where((share * F.col("size") < (pivots if pivots > 1 else 0)) | (F.col("size") <= pivots) | (F.col("node") == F.col("first.node")))
        chosen = chosen.select("signature", F.col("node").alias("pivot"), F.col("component").alias("pivot_component"))
        pairs = rest.join(chosen, "signature").where("component <> pivot_component")
        pairs = pairs.select(F.least("node", "pivot").alias("left"), F.greatest("node", "pivot").alias("right")).distinct()
        found = saved(_verified(pairs, sets, percent), "similar-nodes")
        links = found if links is None else links.unionByName(found)
        largest = crowds.agg(F.max("size")).first()[0] or 0
        if not found.isEmpty():
            components = connected_components(links)
        if largest <= max(pivots, 2) or components is None and largest <= pivots:
            return links
        if components is not None:
            rest = rest.drop("component").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
        apart = rest.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
        rest = saved(rest.join(apart.select("signature"), "signature", "left_semi").select("signature", "node", "component"), "undecided")
        if rest.isEmpty():
            return links
        pivots *= 4


def _linked_in_block(percent: int):
    """Compare the sets of one block, or of two with each other; returns links that connect the similar ones."""

    def compare(rows: pa.Table) -> pa.Table:
        grams = rows["grams"].combine_chunks()
        sizes = pc.list_value_length(grams).to_numpy()
        order = np.argsort(sizes, kind="stable")
        sizes, nodes, blocks = sizes[order], rows["node"].to_numpy()[order], rows["block"].to_numpy()[order]
        _, tokens = np.unique(grams.take(pa.array(order)).flatten().to_numpy(), return_inverse=True)
        tokens = tokens.astype(np.int32)
        ends = np.cumsum(sizes)
        begins = ends - sizes
        crossing = blocks.min() != blocks.max()
        marked = np.zeros(int(tokens.max()) + 1, np.int32)
        labels = np.arange(len(sizes))
        for i in range(len(sizes)):
            stop = int(np.searchsorted(sizes, sizes[i] * 100 // percent, side="right"))
            open_pairs = labels[i + 1 : stop] != labels[i]  # nodes that have come together need no further link
            if crossing:
                open_pairs &= blocks[i + 1 : stop] != blocks[i]
            others = np.flatnonzero(open_pairs) + i + 1
            if not len(others):
                continue
            own = tokens[begins[i] : ends[i]]
            marked[own] = 1
            shared = np.add.reduceat(marked[gather(tokens, begins[others], sizes[others])], np.cumsum(sizes[others]) - sizes[others])
            marked[own] = 0
            alike = others[100 * shared >= percent * (sizes[i] + sizes[others] - shared)]
            if len(alike):
                labels[np.isin(labels, labels[alike])] = labels[i]
        moved = labels != np.arange(len(sizes))
        return pa.table({"left": nodes[moved], "right": nodes[labels[moved]]})

    return compare


def links_by_blocks(clusters: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (left, right) that connect all similar nodes of each cluster; `clusters` has node, component and size.

    A cluster is dealt into blocks, and every two blocks meet in a task of their own.
    """
    count = F.ceil(F.col("size") / BLOCK_NODES).cast("int")
    dealt = clusters.withColumn("count", count).withColumn("block", F.pmod(F.xxhash64("node"), F.col("count")).cast("int"))
    meetings = F.transform(F.sequence(F.lit(0), F.col("count") - 1), lambda other: F.struct(F.least("block", other).alias("low"), F.greatest("block", other).alias("high")))
    placed = sets.join(bounded_broadcast(dealt), "node").withColumn("meeting", F.explode(meetings)).select(
        "component", "meeting.low", "meeting.high", "block", "node", "grams"
    )
    return placed.groupBy("component", "low", "high").applyInArrow(_linked_in_block(percent), "left long, right long")


def similar_nodes(members: DataFrame, described: DataFrame, sets: DataFrame, percent: int) -> DataFrame | None:
    """(node, component) of all nodes with a similar other node; `members` has signature and node."""
    near = connected_components(possible_links(members, described, percent))
    clusters = near.join(near.groupBy("component").agg(F.count("*").alias("size")), "component")
    clusters = saved(clusters, "clusters")
    links = saved(links_by_blocks(clusters.where(F.col("size") <= LARGEST_CLUSTER), sets, percent), "similar-nodes")
    crowded = clusters.where(F.col("size") > LARGEST_CLUSTER)
    if not crowded.isEmpty():
        links = links.unionByName(links_by_pivots(members.join(crowded.select("node"), "node", "left_semi"), sets, percent))
    return None if links.isEmpty() else connected_components(links)


def join_similar(documents: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest id reachable by links.

    Two documents link if their sets of `words`-word shingles (A-Z lowered) share at least `percent` percent of
    their union. A text with fewer words is one shingle; null and blank texts have none and link with nothing.
    Repeated rows stay and fall into one component.
    """
    bins = repeats.bin_count(documents.sparkSession)
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def describe(texts: pa.Array, doc_id: pa.Array) -> pa.RecordBatch:
        grams, bounds = shingle_sets(texts, words)
        columns = [doc_id, pa.array(np.diff(bounds)), pa.array(_nodes(grams, bounds)), pa.array(sketches(grams, bounds), pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "node", "sketch"])

    def sign(texts: pa.Array) -> pa.RecordBatch:
        grams, bounds = shingle_sets(texts, words)
        hashes, owner = signatures(grams, bounds, percent)
        return repeats.pack(hashes, _nodes(grams, bounds)[owner], bins, distinct=True)

    def collect(texts: pa.Array, node: pa.Array) -> pa.RecordBatch:
        grams, bounds = shingle_sets(texts, words)
        rows = pa.RecordBatch.from_arrays([node, list_array(pa.array(grams.view(np.int64)), bounds)], ["node", "grams"])
        # Of rows that share an id, only those with the node's set speak for it.
        return rows.filter(pa.array(_nodes(grams, bounds) == node.to_numpy()))

    text = F.col("text")
    described = saved(map_texts(rows, text, "doc_id long, n_shingles long, node long, sketch binary", describe, {"doc_id": F.col("doc_id")}, SLICE), "shingle-counts")
    told = repeats.tell_owners(map_texts(rows, text, repeats.SCHEMA, sign, {}, SLICE), distinct=True)
    members = saved(told.select(F.explode("found").alias("signature"), F.col("owner").alias("node")).distinct(), "shared-segments")
    speakers = described.where("n_shingles > 0 and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"), F.max("sketch").alias("sketch")
    )
    compared = saved(speakers.join(members.select("node").distinct(), "node", "left_semi"), "compared-documents")
    texts = rows.join(bounded_broadcast(compared.select("doc_id", "node"), MAX_LISTED_DOCUMENTS), "doc_id").select("text", "node")
    sets = map_texts(texts, text, "node long, grams array<long>", collect, {"node": F.col("node")}, SLICE)
    components = similar_nodes(members, compared.drop("doc_id"), sets, percent)
    grouped = described.where("n_shingles > 0").drop("sketch").withColumn("class", F.col("node"))
    if components is not None:
        grouped = grouped.drop("class").join(components, "node", "left").withColumn("class", F.coalesce("component", "node"))
    smallest = grouped.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    linked = grouped.join(smallest, "class").select("doc_id", "n_shingles", "component_id")
    return linked.unionByName(described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def keep_representatives(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Rows are told apart by id and text, so different texts under one id or without an id all stay. Texts
    without words are no copies of each other.
    """
    row = free_name(documents)
    keyed = documents.withColumn(row, row_key(F.col("doc_id"), F.col("text")))
    names = keyed.select(F.col(row).alias("row"), "doc_id").distinct()
    joined = join_similar(keyed, words, percent, id_col=row).where("n_shingles > 0").select(F.col("doc_id").alias("row"), "component_id")
    joined = saved(joined.distinct(), "near-copies")
    crowds = joined.groupBy("component_id").agg(F.count("*").alias("size")).where("size > 1").select("component_id")
    copies = saved(joined.join(crowds, "component_id").join(names, "row"), "copies")
    first = copies.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row")).alias("first"))
    others = copies.select("row").join(first.select(F.col("first.row").alias("row")), "row", "left_anti")
    # Rows that repeat both id and text share a key; where they have words, one of them stays.
    repeated = keyed.groupBy(F.col(row).alias("row")).agg(F.count("*").alias("size")).where("size > 1").join(joined, "row", "left_semi")
    repeated = saved(repeated.select(F.col("row").alias(row)), "repeated-rows")
    others = saved(others.withColumnRenamed("row", row), "other-copies")
    kept = keyed.join(bounded_broadcast(others, MAX_LISTED_ROWS), row, "left_anti")
    if not repeated.isEmpty():
        once = kept.join(repeated, row, "left_semi").dropDuplicates([row])
        kept = kept.join(repeated, row, "left_anti").unionByName(once)
    return kept.drop(row)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Components of all documents whose four-word shingles are at least 85 percent alike."""
    return join_similar(read(spark, root, "documents"), words=4, percent=85)
