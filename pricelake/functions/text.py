"""Text keys and name cleaning as JVM-side Column expressions.

Spark has no Unicode normalisation function, so accent folding is a
``translate`` from every precomposed character to its NFD base letter followed
by removal of any remaining combining marks. The translate table is generated
from ``unicodedata`` by rule at import time; nothing is transcribed by hand.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space the join key collapses and trims: space, tab, CR, LF and FF.
# A no-break space is deliberately not in this set.
KEY_WHITESPACE = " \t\r\n\f"

# What Python's str.strip() removes (str.isspace), used where raw header cells
# are "trimmed" the way a spreadsheet reader would.
_PY_SPACE_CLASS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"


def _space_separators() -> str:
    """Every BMP character of Unicode category Zs (space separators), by rule."""
    return "".join(chr(cp) for cp in range(0x10000)
                   if not 0xD800 <= cp <= 0xDFFF and unicodedata.category(chr(cp)) == "Zs")


# What SQL engines' Unicode-aware trim removes: space separators, a no-break
# space included. Tabs and line breaks are kept.
SPACE_SEPARATORS = _space_separators()


def _is_mark(ch: str) -> bool:
    return unicodedata.category(ch).startswith("M")


@lru_cache(maxsize=None)
def _fold_table() -> tuple[str, str]:
    """(from, to) strings mapping each BMP character to its canonically decomposed base.

    Only characters whose decomposition minus combining marks
    is exactly one character can be expressed by ``translate``; characters that
    decompose into several base characters (for example Hangul syllables) are
    left alone.
    """
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(c for c in decomposed if not _is_mark(c))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


@lru_cache(maxsize=None)
def _ascii_parts() -> dict[str, str]:
    """The ASCII characters in the NFKD form of each BMP character beyond ASCII, where there are any."""
    parts = {}
    for cp in range(0x80, 0x10000):
        if not 0xD800 <= cp <= 0xDFFF:
            ascii_only = unicodedata.normalize("NFKD", chr(cp)).encode("ascii", "ignore").decode()
            if ascii_only:
                parts[chr(cp)] = ascii_only
    return parts


def to_ascii(col: Column) -> Column:
    """NFKD-decompose and drop what is still not ASCII; one character may give several."""
    parts = _ascii_parts()
    single = {c: p for c, p in parts.items() if len(p) == 1}
    text = F.translate(col, "".join(single), "".join(single.values()))
    longer = F.create_map(*[F.lit(x) for c, p in parts.items() if len(p) > 1 for x in (c, p)])
    spelt = F.array_join(F.transform(F.split(text, ""), lambda c: F.coalesce(F.when(c > "\x7f", F.element_at(longer, c)), c)), "")
    return F.regexp_replace(F.when(text.rlike("[^\\x00-\\x7F]"), spelt).otherwise(text), "[^\\x00-\\x7F]", "")


def strip_accents(col: Column) -> Column:
    """NFD-decompose and drop combining marks (canonical accent folding)."""
    src, dst = _fold_table()
    return F.regexp_replace(F.translate(col, src, dst), "\\p{M}", "")


def name_key(col: Column | str) -> Column:
    """Join key for free-text names.

    Decompose to NFD and drop combining marks, lower-case, turn each run of
    space, tab, CR, LF or FF into one space and trim those. Hyphens and
    apostrophes survive; a no-break space is not white space here; null stays
    null. The key is idempotent, and case and accents never matter.
    """
    c = F.col(col) if isinstance(col, str) else col
    folded = F.lower(strip_accents(c))
    collapsed = F.regexp_replace(folded, "[ \\t\\r\\n\\f]+", " ")
    return F.btrim(collapsed, F.lit(" "))


def sql_trim(col: Column | str) -> Column:
    """Trim Unicode space separators at both ends, keeping tabs and line breaks."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(SPACE_SEPARATORS))


def strip_whitespace(col: Column | str) -> Column:
    """Trim every Unicode white space character at both ends (like str.strip)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"^{_PY_SPACE_CLASS}+|{_PY_SPACE_CLASS}+$", "")


def slug(col: Column | str) -> Column:
    """Clean snake_case ASCII column name from a raw header cell.

    Trim, NFKD-decompose, drop what is still not ASCII, lower-case, replace
    each run of characters other than a-z and 0-9 by ``_`` and trim ``_``.
    Null gives an empty name. Applies to names only, never to values.
    """
    c = F.col(col) if isinstance(col, str) else col
    snake = F.regexp_replace(F.lower(to_ascii(strip_whitespace(c))), "[^a-z0-9]+", "_")
    return F.coalesce(F.regexp_replace(snake, "^_+|_+$", ""), F.lit(""))
