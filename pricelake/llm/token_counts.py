"""Count the tokens of texts with a byte-level BPE tokenizer compiled into finite-state transducers.

Two deterministic transducers do the work of the tokenizer file:

* The *splitter* reads character classes and marks where a pre-token (a word with its leading space, a number,
  marks, white space, an English ending) begins. It has eight states, so what a stretch of text does to them is
  one of a few dozen maps. Texts are cut into chunks, each chunk's map is put together from its characters,
  and a prefix scan over the chunks gives the state in which each chunk begins.
* The *counter* reads the bytes of a pre-token. Each transition carries how many tokens it adds to the count
  (or takes from it, when a byte merges what came before). A state holds what later bytes can depend on: the
  unfinished tokens that end here, and for each the token before it. Transitions are compiled when first met.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.frames import map_texts, read
from pricelake.llm.tokens import byte_characters, tokenizer_file
from pricelake.llm.words import text_bytes

#: Classes of characters as the splitter reads them. A gap is white space with more white space, or nothing,
#: behind it; an apostrophe may begin an ending of two ('s) or three ('re) characters.
LETTER, NUMBER, MARK, SPACE, BREAK, GAP, ENDING2, ENDING3 = range(8)
_SYMBOLS = 8
#: States of the splitter, by what a further character would continue.
NOTHING, IN_LETTERS, IN_NUMBER, IN_MARKS, AFTER_SPACE, IN_GAP, ENDS_NEXT, ENDS_AFTER_NEXT = range(8)
_STATES = 8

_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CHUNK = 256
#: Compiled states kept by one worker; beyond them the counter starts afresh. Each takes 1 KB and its description.
MAX_STATES = 200_000
#: Pre-tokens read side by side; down to FEW of them, each is read by itself.
WORDS_AT_ONCE = 50_000
FEW = 16
#: A transition that adds no token.
_EVEN = 128
SLICE = 8_000_000


def _moves(symbol: int) -> tuple[list[int], list[bool]]:
    """For every state: the next one, and whether a pre-token begins at this character."""
    into = {LETTER: IN_LETTERS, NUMBER: IN_NUMBER, MARK: IN_MARKS, SPACE: AFTER_SPACE, BREAK: NOTHING, GAP: IN_GAP, ENDING2: ENDS_NEXT, ENDING3: ENDS_AFTER_NEXT}
    nexts, begins = [], []
    for state in range(_STATES):
        mark = symbol in (MARK, ENDING2, ENDING3)
        if state == ENDS_AFTER_NEXT:
            nexts.append(ENDS_NEXT)
            begins.append(False)
        elif state == ENDS_NEXT:
            nexts.append(NOTHING)
            begins.append(False)
        elif mark and state in (IN_MARKS, AFTER_SPACE):
            nexts.append(IN_MARKS)
            begins.append(False)
        else:
            nexts.append(into[symbol])
            begins.append(not (state == AFTER_SPACE and symbol in (LETTER, NUMBER) or state == into[symbol] and symbol in (LETTER, NUMBER, GAP)))
    return nexts, begins


class Splitter:
    """Finds where pre-tokens begin."""

    def __init__(self):
        classes = np.full(0x110000, MARK, np.uint8)
        for code in range(0x110000):
            kind = unicodedata.category(chr(code))[0]
            if kind in "LN":
                classes[code] = LETTER if kind == "L" else NUMBER
        classes[_WHITE_SPACE] = BREAK
        classes[0x20] = SPACE
        self.classes = classes
        own = [_moves(symbol) for symbol in range(_SYMBOLS)]
        # A first character finds no state before it, whatever came before its text.
        first = [([nexts[NOTHING]] * _STATES, [True] * _STATES) for nexts, _ in own]
        self._begins = np.array([begins for _, begins in own + first])
        maps = [tuple(nexts) for nexts, _ in own + first]
        known = {tuple(range(_STATES)): 0}
        for each in maps:
            known.setdefault(each, len(known))
        self._of_symbol = np.array([known[each] for each in maps], np.uint16)
        listed, products = list(known), {}
        for left in listed:  # grows while it is read, until no new map comes up
            for right in set(maps):
                both = tuple(right[state] for state in left)
                if both not in known:
                    known[both] = len(known)
                    listed.append(both)
        for left, i in known.items():
            for right, j in known.items():
                products[i, j] = known[tuple(right[state] for state in left)]
        self._maps = np.array(listed, np.uint8)
        self._after = np.zeros((len(known), len(known)), np.uint16)
        for (i, j), both in products.items():
            self._after[i, j] = both

    def _read(self, codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Symbols of all characters; those at `firsts` begin a text."""
        symbols = self.classes[codes]
        blank = (symbols == SPACE) | (symbols == BREAK)
        ends = np.zeros(len(codes) + 1, bool)
        ends[firsts] = True
        ends[-1] = True
        followed = np.append(blank[1:], True) | ends[1:]
        symbols[blank & followed] = GAP
        quotes = np.flatnonzero(codes == ord("'"))
        padded = np.concatenate([codes, np.zeros(2, codes.dtype)])
        one = np.where(ends[quotes + 1], 0, padded[quotes + 1])
        two = np.where(ends[np.minimum(quotes + 2, len(codes))], 0, padded[quotes + 2])
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(quotes), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        symbols[quotes[short]] = ENDING2
        symbols[quotes[long]] = ENDING3
        symbols[firsts] += _SYMBOLS
        return symbols

    def begins(self, codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Whether a pre-token begins at each character (code points) of the texts that begin at `firsts`."""
        symbols = self._read(codes, firsts)
        size = len(symbols)
        count = -(-size // CHUNK)
        padded = np.zeros(count * CHUNK, np.uint8)
        padded[:size] = symbols
        across = np.ascontiguousarray(padded.reshape(count, CHUNK).T)
        # What each chunk does to the states, up to every character in it.
        done = np.empty((CHUNK, count), np.uint16)
        done[0] = 0
        for place in range(1, CHUNK):
            done[place] = self._after[done[place - 1], self._of_symbol[across[place - 1]]]
        whole = self._after[done[-1], self._of_symbol[across[-1]]]
        step = 1
        while step < count:  # after each round, a chunk's map covers twice as many chunks before it
            whole[step:] = self._after[whole[:-step], whole[step:]]
            step *= 2
        start = np.concatenate([[NOTHING], self._maps[whole[:-1], NOTHING]])
        states = self._maps[done, start]
        return self._begins[across, states].T.reshape(-1)[:size]


class Counter:
    """Counts the tokens of pre-tokens, byte by byte, by the merges of a vocabulary."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        values = {character: byte for byte, character in enumerate(byte_characters())}
        pairs = [tuple(merge.split(" ") if isinstance(merge, str) else merge) for merge in merges]
        self._rank = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)}
        self._parts = {vocabulary[a + b]: (vocabulary[a], vocabulary[b]) for a, b in reversed(pairs)}
        # A tree of all tokens' bytes: the node behind each byte, and the token that ends at a node.
        self._nodes: list[dict[int, int]] = [{}]
        self._token = [-1]
        for text in [*byte_characters(), *(a + b for a, b in pairs)]:
            node = 0
            for character in text:
                node = self._nodes[node].setdefault(values[character], len(self._nodes))
                if node == len(self._nodes):
                    self._nodes.append({})
                    self._token.append(-1)
            self._token[node] = vocabulary[text]
        self._edges: dict[tuple[int, bool], list[tuple[int, float]]] = {}
        self._start()

    def _start(self) -> None:
        self._apart: dict[tuple[int, int], bool] = {}
        self._state = [((0, -1, 0),)]
        self._number = {self._state[0]: 0}
        # For each state and byte the next state and the tokens added, in one number; 0 if not compiled yet.
        self._steps = np.zeros((MAX_STATES + WORDS_AT_ONCE) * 256, np.int32)

    def _enter(self, state: tuple) -> int:
        """The number of a state, a new one if it has none."""
        number = self._number.setdefault(state, len(self._state))
        if number == len(self._state):
            self._state.append(state)
        return number

    def _afresh(self, states: np.ndarray) -> np.ndarray:
        """Forget what was compiled, but for the given states; returns their new numbers."""
        kept, index = np.unique(states, return_inverse=True)
        kept = [self._state[state] for state in kept.tolist()]
        self._start()
        return np.array([self._enter(state) for state in kept], np.int64)[index]

    def _edge(self, token: int, right: bool) -> list[tuple[int, float]]:
        """The tokens that once formed this edge of a token, the last first, and the rank of the merge that ended each."""
        if (token, right) not in self._edges:
            part, edge = token, [(token, float("inf"))]
            while part in self._parts:
                ended = self._rank[self._parts[part]]
                part = self._parts[part][right]
                edge.append((part, ended))
            self._edges[token, right] = edge
        return self._edges[token, right]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two tokens next to each other stay as they are: no merge across them comes before their own."""
        known = self._apart.get((left, right))
        if known is None:
            known = True
            for a, a_ended in self._edge(left, True):
                for b, b_ended in self._edge(right, False):
                    rank = self._rank.get((a, b))
                    # Of equal merges the leftmost goes first.
                    if rank is not None and rank < a_ended and rank <= b_ended:
                        known = False
            self._apart[left, right] = known
        return known

    def _compile(self, place: int) -> None:
        """Work out one transition; its place in the table is the state times 256 plus the byte."""
        begun, last, added = [], -1, 0
        for node, before, lead in self._state[place >> 8]:
            node = self._nodes[node].get(place & 255)
            if node is None:
                continue
            token = self._token[node]
            if last < 0 <= token and (before < 0 or self.stay_apart(before, token)):
                last, added = token, lead + 1
            if self._nodes[node]:
                begun.append((node, before, lead))
        reached = (*[(node, before, lead - added) for node, before, lead in begun], (0, last, 0))
        self._steps[place] = self._enter(reached) << 8 | added + _EVEN

    def _step(self, states: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states after one more byte each, and the tokens that it adds."""
        places = (states << 8) | following
        steps = self._steps[places]
        if not steps.all():
            for place in np.unique(places[steps == 0]).tolist():
                self._compile(place)
            steps = self._steps[places]
        return steps >> 8, (steps & 255) - _EVEN

    def _rest(self, reached: tuple, data: bytes) -> int:
        """The tokens that the last bytes of a long pre-token add."""
        state, total = self._enter(reached), 0
        for byte in data:
            place = state << 8 | byte
            if not self._steps[place]:
                if len(self._state) >= MAX_STATES:
                    place = int(self._afresh(np.array([state]))[0]) << 8 | byte
                self._compile(place)
            step = int(self._steps[place])
            state, total = step >> 8, total + (step & 255) - _EVEN
        return total

    def _count(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The number of tokens of each pre-token; all are read side by side, the longest first."""
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        states, totals = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        place, going = 0, int(np.count_nonzero(sizes))
        while going > FEW:
            if len(self._state) >= MAX_STATES:
                states[:going] = self._afresh(states[:going])
            states[:going], added = self._step(states[:going], data[starts[:going] + place])
            totals[:going] += added
            place += 1
            going = int(np.searchsorted(-sizes, -place))
        for i, state in enumerate([self._state[number] for number in states[:going].tolist()]):
            totals[i] += self._rest(state, data[starts[i] + place : starts[i] + sizes[i]].tobytes())
        out = np.empty(len(sizes), np.int64)
        out[order] = totals
        return out

    def count(self, words: pa.LargeBinaryArray) -> np.ndarray:
        """The number of tokens of each pre-token."""
        data, bounds = text_bytes(words)
        sizes = np.diff(bounds)
        parts = [slice(i, i + WORDS_AT_ONCE) for i in range(0, len(sizes), WORDS_AT_ONCE)]
        return np.concatenate([np.zeros(0, np.int64), *(self._count(data, bounds[:-1][part], sizes[part]) for part in parts)])


class TokenCounter:
    """Counts tokens as the tokenizers library does by default: a special token's string is that one token."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        self._specials = [token["content"] for token in described["added_tokens"]]
        self._splitter = Splitter()
        self._counter = Counter(described["model"]["vocab"], described["model"]["merges"])

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        texts = texts.cast(pa.large_string())
        parts = np.ones(len(texts), np.int64)
        specials = np.zeros(len(texts), np.int64)
        for special in self._specials:
            if pc.any(pc.match_substring(texts, special)).as_py():
                pieces = pc.split_pattern(texts, special)
                found = pc.list_value_length(pieces).to_numpy()
                owners = np.repeat(np.arange(len(parts)), parts)
                specials += np.bincount(owners, found - 1, len(specials)).astype(np.int64)
                parts = np.bincount(owners, found, len(parts)).astype(np.int64)
                texts = pieces.flatten()
        ends = np.concatenate([[0], np.cumsum(self._plain(texts))])
        bounds = np.concatenate([[0], np.cumsum(parts)])
        return ends[bounds[1:]] - ends[bounds[:-1]] + specials

    def _plain(self, texts: pa.Array) -> np.ndarray:
        data, bounds = text_bytes(texts)
        if not len(data):
            return np.zeros(len(texts), np.int64)
        # Places of characters are those of the bytes that begin one.
        leads = np.flatnonzero((data & 0xC0) != 0x80)
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        firsts = np.searchsorted(leads, np.unique(bounds[:-1][np.diff(bounds) > 0]))
        begins = leads[self._splitter.begins(codes, firsts)]
        offsets = pa.py_buffer(np.append(begins, len(data)))
        words = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, offsets, pa.py_buffer(data)]).dictionary_encode()
        counts = self._counter.count(words.dictionary)[words.indices.to_numpy()]
        ends = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(begins, bounds)]
        return np.diff(ends)


_loaded: dict[str, TokenCounter] = {}


def token_counter(path: str) -> TokenCounter:
    """The compiled tokenizer of a file, one per Python worker."""
    if path not in _loaded:
        _loaded[path] = TokenCounter(path)
    return _loaded[path]


def count_tokens(documents: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The size of every text: one row per input row with doc_id, n_bytes (UTF-8) and n_tokens.

    Null and empty texts have none. Repeated rows and null ids stay; other columns are ignored. Texts are read
    whole, in time proportional to their length.
    """

    def count(texts: pa.Array, doc_id: pa.Array) -> pa.RecordBatch:
        counts = token_counter(tokenizer_path).count(texts)
        return pa.RecordBatch.from_arrays([doc_id, pc.binary_length(texts).cast(pa.int64()), pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])

    return map_texts(documents, F.col(text_col), "doc_id long, n_bytes long, n_tokens long", count, {"doc_id": F.col(id_col).cast("long")}, SLICE)


def document_token_counts(spark: SparkSession, root: str, limit: int = 512) -> DataFrame:
    """Token counts of all documents, and which of them exceed `limit` tokens."""
    counted = count_tokens(read(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
