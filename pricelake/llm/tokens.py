"""Token ids of whole texts, encoded once per distinct word and put together with array operations."""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Workers keep their words between tasks, also while they run other work.
MAX_CACHED_WORDS = 200_000

#: Letters whose lower case and composition do not depend on their neighbours.
_LATIN_WORD = re.compile("[a-zà-öø-ÿÀ-ÖØ-Þ]+")
#: A run of marks is a token of its own, unless an apostrophe starts an English ending such as 's or an
#: accent belongs to the letter before it. A dotted capital I counts as one: in lower case it ends in an accent.
_MARKS = r"([^\s\p{L}\p{N}]+)"
_TIED = r"['İ\p{M}]"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Bytes that print as Latin-1 characters keep them; the others take the characters from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(byte if byte in printable else next(spare)) for byte in range(256)]


def gather(flat: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the runs `flat[start : start + count]`."""
    shift = np.repeat((starts - np.cumsum(counts) + counts).astype(np.int32), counts)
    shift += np.arange(len(shift), dtype=np.int32)
    return flat[shift]


class WordTokenizer:
    """Encodes texts by a tokenizer file whose vocabulary drops white space, so words are independent.

    Words are split at spaces, line breaks and runs of marks; each distinct word is encoded once and remembered.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._characters = {i: c for i, c in enumerate(byte_characters())}
        self._known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Encode words not met before; plain ones skip the parts of the tokenizer that leave them as they are."""
        others, tokenize, known = [], self._model.tokenize, self._known
        for word in words:
            if word.isascii() and word.isalpha():
                known[word] = array("i", [token.id for token in tokenize(word)]).tobytes()
            elif _LATIN_WORD.fullmatch(word):
                mapped = word.lower().encode().decode("latin-1").translate(self._characters)
                known[word] = array("i", [token.id for token in tokenize(mapped)]).tobytes()
            else:
                others.append(word)
        for word, encoding in zip(others, self._tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            known[word] = array("i", encoding.ids).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts on end, and each text's boundaries in them."""
        lowered = pc.ascii_lower(pc.replace_substring(texts, "\n", " "))
        apart = pc.replace_substring_regex(lowered, _MARKS, r" \1 ")
        words = pc.split_pattern(pc.if_else(pc.match_substring_regex(lowered, _TIED), lowered, apart), " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self._known) > MAX_CACHED_WORDS:
            self._known.clear()
        known = self._known
        self._learn([word for word in distinct if word not in known])
        entries = [known[word] for word in distinct]
        sizes = np.fromiter(map(len, entries), np.int64, len(entries)) // 4
        flat = np.frombuffer(b"".join(entries), np.int32)
        index = coded.indices.to_numpy()
        counts = sizes[index]
        bounds = np.concatenate([[0], np.cumsum(counts)])
        offsets = words.offsets.to_numpy().astype(np.int64)
        return gather(flat, (np.cumsum(sizes) - sizes)[index], counts), bounds[offsets - offsets[0]]


_loaded: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once per Python worker."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
