"""Find and remove personal data: e-mail and IP addresses, card and phone numbers, and names that give them away.

Patterns find the four kinds. A name in a document with a protected value is then weighed by how much it reveals
of it. Counts over the whole corpus tell how many bits are missing to know the value once the name is known: none
if the name only occurs together with the value, more the oftener it occurs without it. Names that leave too
little unknown are generalised wherever they occur. The measure depends on the documents with the name alone, so
it is the same in a small and in a large corpus. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.frames import read, saved
from pricelake.sources.lookups import bounded_broadcast

#: Kinds in reporting order. Starts are tied to the edge of a run of characters, or to the end of the match
#: before, so a long run is read once; the matches stay the leftmost ones.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
LABELS = [f"<{kind.upper()}>" for kind in KINDS]
#: Text that every match of a kind holds; texts without it are not searched.
_SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"
_BYTE_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"

#: A name that leaves at most so many bits of a value unknown gives it away.
MISSING_BITS = 1.0
#: Documents without the value that every name is taken to stand in besides those seen, so that few uses weigh less.
UNSEEN_USES = 1
#: A word with a capital within a sentence, as names have.
_NAME = r"(?<=[\p{L}\p{N},;)>\]][\x20]{1,2}|[(<\[])\p{Lu}[\p{L}\p{M}]+"
_NOT_WORD = r"[^\p{L}\p{M}]+"
#: Names that are sent to every task, to count them without a shuffle of all words.
MAX_LISTED_NAMES = 500_000
#: Items taken together when a long array is read, and characters when a long text is cut.
_BLOCK = 256
_CUT = 1024


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed a single time, however often `use` mentions it."""
    return F.get(F.transform(F.array(value), use), 0)


def walk(items: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Read an array from left to right with a place in the text, from 0 on: the struct of the last place, `at`, and `out`.

    `step(at, item)` gives the next place and the results (an array of `kind`) that the item adds. Results are
    gathered in blocks, so the time is about proportional to the length of the array.
    """

    def next_item(seen: Column, item: Column) -> Column:
        at, more = step(seen["at"], item)
        return F.struct(at.cast("int").alias("at"), F.concat(seen["out"], more).alias("out"))

    def all_blocks(every: Column) -> Column:
        def next_block(seen: Column, block: Column) -> Column:
            start = F.struct(seen["at"].alias("at"), F.array().cast(f"array<{kind}>").alias("out"))
            done = F.aggregate(F.slice(every, block * _BLOCK + 1, _BLOCK), start, next_item)
            return once(done, lambda part: F.struct(part["at"].alias("at"), F.concat(seen["out"], F.array(part["out"])).alias("out")))

        none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{kind}>>").alias("out"))
        blocks = F.sequence(F.lit(0), (F.size(every) / _BLOCK).cast("int"))
        return F.aggregate(blocks, none, next_block, lambda seen: F.struct(seen["at"].alias("at"), F.flatten(seen["out"]).alias("out")))

    return once(items, all_blocks)


def located(text: Column, pattern: str) -> Column:
    """Leftmost, non-overlapping matches as an array of (start, end, value), in code points."""
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(between, matches, lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit")))

    def step(at: Column, item: Column) -> tuple[Column, Column]:
        start = at + item["gap"]
        end = start + F.coalesce(F.length(item["hit"]), F.lit(0))
        return end, F.array(F.struct(start.alias("start"), end.alias("end"), item["hit"].alias("value")))

    # The last gap has no match behind it.
    return F.filter(walk(steps, "struct<start:int,end:int,value:string>", step)["out"], lambda found: found["value"].isNotNull())


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    backwards = F.split(F.reverse(_digits(value)), "")

    def weight(digit: Column, place: Column) -> Column:
        number = F.coalesce(F.try_to_number(digit, F.lit("9")).cast("int"), F.lit(0))
        return F.when(place % 2 == 0, number).otherwise(number * 2 - F.when(number > 4, 9).otherwise(0))

    return F.aggregate(F.transform(backwards, weight), F.lit(0), lambda total, part: total + part) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(_BYTE_PARTS)
    if kind == "card":
        return _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _valid_matches(text: Column, kind: str) -> Column:
    return F.filter(located(text, PATTERNS[kind]), lambda hit: _valid(kind, hit["value"]))


def _spans(found: Column, kind: str) -> Column:
    number = KINDS.index(kind)

    def span(hit: Column) -> Column:
        return F.struct(hit["start"].alias("start"), F.lit(number).alias("kind"), hit["end"].alias("end"), hit["value"].alias("value"))

    return F.transform(found, span)


def pattern_spans(text: Column) -> Column:
    """All valid matches of the four kinds: (start, kind number, end, value) by start, then kind."""
    every = []
    for kind in PATTERNS:
        possible = text.contains(_SIGNS[kind]) if _SIGNS[kind] else text.rlike("[0-9][ -]?[0-9]")
        every.append(F.when(possible, _spans(_valid_matches(text, kind), kind)).otherwise(F.array().cast(_SPANS)))
    return F.sort_array(F.concat(*every))


def name_spans(text: Column, names: Column) -> Column:
    """All uses of the given names (lower case) in any case; none if `names` is null."""
    found = F.filter(located(text, r"[\p{L}\p{M}]+"), lambda hit: F.array_contains(names, F.lower(hit["value"])))
    return F.when(names.isNull(), F.array().cast(_SPANS)).otherwise(_spans(found, "term"))


def redacted(text: Column, spans: Column, labels: list[str] = LABELS) -> Column:
    """The text with each span replaced by the label of its kind; of overlapping spans the first stays."""
    names = F.array(*map(F.lit, labels))
    # Long texts are cut first, since finding a place in a text means reading it from its beginning.
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CUT}}}"), F.lit(0))

    def replace(given: Column) -> Column:
        def part(start: Column, end: Column) -> Column:
            first = (start / _CUT).cast("int")
            near = F.array_join(F.slice(given["pieces"], first + 1, (end / _CUT).cast("int") - first + 1), "")
            return F.substring(near, start % _CUT + 1, end - start)

        def step(at: Column, span: Column) -> tuple[Column, Column]:
            shown = F.array(part(at, span["start"]), F.get(names, span["kind"]))
            inside = span["start"] < at
            return F.when(inside, at).otherwise(span["end"]), F.when(inside, F.array().cast("array<string>")).otherwise(shown)

        def whole(done: Column) -> Column:
            return F.concat(F.array_join(done["out"], ""), part(done["at"], F.length(text)))

        return once(walk(given["spans"], "string", step), whole)

    return once(spans, lambda own: F.when(F.size(own) == 0, text).otherwise(once(F.struct(own.alias("spans"), pieces.alias("pieces")), replace)))


def _rows(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """doc_id, text and a key of both, under which repeated rows fall together."""
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return rows.withColumn("row_id", F.xxhash64("doc_id", "text"))


def _searched(rows: DataFrame) -> DataFrame:
    """row_id, doc_id, the pattern spans, and the distinct names outside them in rows that have any."""
    found = rows.withColumn("spans", pattern_spans(F.col("text")))
    names = F.regexp_extract_all(redacted(F.col("text"), F.col("spans"), ["."] * len(KINDS)), F.lit(_NAME), F.lit(0))
    names = F.when(F.size("spans") > 0, F.array_distinct(F.transform(names, F.lower)))
    return saved(found.select("row_id", "doc_id", "spans", names.alias("names")), "personal-data")


def revealing_names(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The names (term) that give away a protected value.

    All counts are of rows of `rows`. Values that stand in the same rows are weighed as one, so a long list of
    addresses costs no more than a single one.
    """
    private = found.where("size(names) > 0").withColumn("row", F.monotonically_increasing_id())
    private = saved(private.select("row", "names", F.array_distinct(F.col("spans.value")).alias("held")), "private-rows")
    held = private.select("row", F.explode("held").alias("value"))
    values = held.groupBy("value").agg(F.bit_xor(F.xxhash64("row")).alias("rows"))
    groups = held.join(values, "value").select("row", F.col("rows").alias("group")).distinct()
    together = groups.join(private.select("row", F.explode("names").alias("term")), "row")
    joint = together.groupBy("group", "term").agg(F.count("*").alias("joint")).groupBy("term").agg(F.max("joint").alias("joint"))
    joint = saved(joint, "names-beside-values")
    uses = _words(rows).join(bounded_broadcast(joint.select("term"), MAX_LISTED_NAMES), "term", "left_semi").groupBy("term").agg(F.count("*").alias("uses"))
    missing = -F.log2(F.col("joint") / (F.col("uses") + UNSEEN_USES))
    return joint.join(uses, "term").where(missing <= MISSING_BITS).select("term")


def _words(rows: DataFrame) -> DataFrame:
    """The distinct words (term) of each row, in lower case."""
    return rows.select("row_id", F.explode(F.array_distinct(F.split(F.lower("text"), _NOT_WORD))).alias("term"))


def names_by_row(rows: DataFrame, found: DataFrame) -> DataFrame:
    """row_id and the revealing names in that row, for the rows that hold any."""
    terms = saved(revealing_names(rows, found), "revealing-names")
    if terms.isEmpty():
        return rows.sparkSession.createDataFrame([], "row_id long, names array<string>")
    holders = _words(rows).join(bounded_broadcast(terms, MAX_LISTED_NAMES), "term", "left_semi")
    return saved(holders.groupBy("row_id").agg(F.sort_array(F.collect_set("term")).alias("names")), "rows-with-names")


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The spans of personal data in every text: doc_id and spans (start, kind, end, value) by start.

    `kind` indexes KINDS; offsets are code points from 0, ends exclusive. Null texts are empty and have no
    spans. Repeated rows stay and are searched each for itself. Only words that stand somewhere with a capital
    within a sentence count as names.
    """
    rows = _rows(documents, id_col, text_col)
    found = _searched(rows)
    named = rows.join(names_by_row(rows, found), "row_id").dropDuplicates(["row_id"])
    named = named.select("row_id", name_spans(F.col("text"), F.col("names")).alias("named"))
    spans = F.when(F.col("named").isNull(), F.col("spans")).otherwise(F.sort_array(F.concat("spans", "named")))
    return found.join(named, "row_id", "left").select("doc_id", spans.alias("spans"))


def remove_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with every span of personal data replaced by its kind.

    All rows and columns stay, whatever their names; null texts stay null, and repeated or missing ids do not matter.
    """
    rows = _rows(documents, id_col, text_col)
    named = names_by_row(rows, _searched(rows))
    row_id = F.xxhash64(documents[id_col].cast("long"), F.coalesce(documents[text_col].cast("string"), F.lit("")))
    joined = documents.join(named, row_id == named["row_id"], "left")
    text = documents[text_col]
    spans = F.sort_array(F.concat(pattern_spans(text), name_spans(text, named["names"])))
    return joined.select(*[redacted(text, spans).alias(name) if name == text_col else documents[name] for name in documents.columns])


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read(spark, root, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size("spans") - F.size(F.array_remove(kinds, KINDS.index(kind)))).cast("long").alias(f"n_{kind}") for kind in PATTERNS
    ]
    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
