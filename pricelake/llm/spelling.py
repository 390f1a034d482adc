"""Group spelling variants: words that differ by one letter, and the common form that each leads to.

Near words are found over a reduced alphabet. Letters are hashed to a few symbols, so many words share one
reduced word; each distinct reduced word then lists its whole neighbourhood (all reduced words that one edit
can make of it, and itself), and the lists are joined with the reduced vocabulary. Only words whose reduced
words meet are compared letter by letter. Reduced words are numbers, so a long word costs no more per edit than
a short one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.frames import saved
from pricelake.llm.words import mix

#: Latin letters, as words are made of.
LETTERS = r"[A-Za-zÀ-ÿ]+"
SYMBOLS = 6
_BASE = 0x9E3779B97F4A7C15
#: Letters turned into neighbourhoods at once.
BLOCK = 200_000


def lower_ascii(text: Column) -> Column:
    """The text with A to Z lowered and all else as it is."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, capitals, capitals.lower())


def word_uses(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """All uses of words: the other columns of `documents` and `word`, a run of Latin letters with A to Z lowered."""
    others = [F.col(name) for name in documents.columns if name not in (text_col, "word")]
    return documents.select(*others, F.explode(F.regexp_extract_all(lower_ascii(F.col(text_col)), F.lit(LETTERS), F.lit(0))).alias("word"))


def _symbols(letters: np.ndarray) -> np.ndarray:
    return mix(letters.astype(np.uint64)) % np.uint64(SYMBOLS) + np.uint64(1)


class Reduced:
    """Reduced words on end: symbols from 1 to SYMBOLS, and each word's polynomial in them as its number."""

    def __init__(self, words: pa.Array):
        text = "".join(words.to_pylist())
        self.sizes = np.fromiter(map(len, words.to_pylist()), np.int64, len(words))
        self.symbols = _symbols(np.frombuffer(text.encode("utf-32-le"), np.uint32))
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes
        self.place = np.arange(len(self.symbols)) - np.repeat(self.starts, self.sizes)
        powers = np.full(int(self.sizes.max(initial=0)) + 2, _BASE, np.uint64)
        powers[0] = 1
        self.powers = np.multiply.accumulate(powers)
        self._sums = np.zeros(len(self.symbols) + 1, np.uint64)
        np.cumsum(self.symbols * self.powers[self.place], out=self._sums[1:])
        self.numbers = self._sums[self.ends] - self._sums[self.starts]

    def neighbourhood(self) -> tuple[np.ndarray, np.ndarray]:
        """Owners and numbers of all reduced words within one edit. Of each two neighbours only one lists the other.

        An insertion is a deletion seen from the longer word, and a replacement by a smaller symbol one by a
        greater symbol seen from the other word, so deletions and replacements by greater symbols meet every pair.
        """
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        power = self.powers[self.place]
        before = self._sums[:-1] - self._sums[self.starts][owner]
        behind = self._sums[self.ends][owner] - self._sums[1:]
        # Behind a deleted letter every letter moves up by one place.
        owners, numbers = [np.arange(len(self.sizes)), owner], [self.numbers, before + behind * np.uint64(pow(_BASE, -1, 2**64))]
        for more in range(1, SYMBOLS):
            fits = self.symbols + np.uint64(more) <= SYMBOLS
            owners.append(owner[fits])
            numbers.append(self.numbers[owner[fits]] + np.uint64(more) * power[fits])
        return np.concatenate(owners), np.concatenate(numbers)


def _reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        numbers = Reduced(batch.column(0)).numbers.view(np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers)], ["word", "n", "reduced"])


def _list_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        step = max(1, BLOCK * batch.num_rows // max(1, batch.column(0).nbytes))
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            owners, numbers = Reduced(part.column(0)).neighbourhood()
            pairs = np.unique(np.stack([part.column(1).to_numpy()[owners], numbers.view(np.int64)]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["reduced", "near"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every two words of `vocabulary` (word, n; no repeats) that one inserted, deleted or replaced letter sets apart.

    Both directions are listed: word, near and near_n.
    """
    reduced = saved(vocabulary.select("word", "n").mapInArrow(_reduce, "word string, n long, reduced long"), "reduced-words")
    shared = reduced.groupBy("reduced").agg(F.min("word").alias("word"))
    listed = shared.select("word", "reduced").mapInArrow(_list_neighbours, "reduced long, near long")
    others = reduced.select(F.col("reduced").alias("near"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    met = listed.join(others, "near").join(reduced, "reduced")
    # Words of one reduced word meet in both directions, all others in one.
    once = (F.col("near") != F.col("reduced")) | (F.col("word") < F.col("other"))
    near = met.where(once & (F.levenshtein("word", "other", 1) == 1))
    ways = F.array(
        F.struct(F.col("word").alias("word"), F.col("other").alias("near"), F.col("other_n").alias("near_n")),
        F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return near.select(F.inline(ways)).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """The end of each word's chain of forms. Chains halve in every round."""
    steps = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = saved(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        steps = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return steps


def group_variants(uses: DataFrame, min_length: int = 5, min_uses: int = 3, dominance: int = 2) -> DataFrame:
    """The words of `uses` (one row per use, column word) with their near words and common forms.

    Only words of at least `min_length` letters and `min_uses` uses count. Returns word, form, root, n (uses), n_near
    (near words) and form_n. The form is the near word with most uses, of equals the first in code-point order, if it
    has at least `dominance` times as many as the word itself, else null. The root is where the forms end: the
    word itself without a form. Null words and other columns are ignored; an empty table gives no rows.
    """
    counted = uses.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = saved(counted.where(F.col("n") >= min_uses), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near"))).alias("best")
    nearest = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best)
    joined = vocabulary.join(nearest, "word", "left")
    leads = -F.col("best.rank") >= dominance * F.col("n")
    named = joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.rank")).alias("form_n")
    )
    named = saved(named, "spelling-forms")
    roots = _roots(named.where("form is not null"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
