"""Strict and lenient parsing of the text values landed in bronze.

Strict parsers return null for a value that does not have the expected shape,
so callers can either quarantine it (``cast_failure``) or fail the job
(``strict``). Spark's own casts are more forgiving than the survey's formats
(a bare year casts to a date, ``1e3`` to a decimal), so each parser checks the
text shape first and then casts with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DAY_FIRST_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_INTEGER = r"^[+-]?[0-9]+$"
_PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_ISO_INSTANT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
                r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _guarded(text: Column, pattern: str, target: str) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(pattern), trimmed.try_cast(target))


def parse_iso_date(c: Column | str) -> Column:
    """``yyyy-mm-dd`` to date; anything else (a bare year, day-first) is null."""
    return _guarded(_col(c), _ISO_DATE, "date")


def parse_day_first_date(c: Column | str) -> Column:
    """``dd/mm/yyyy`` to date; anything else is null."""
    text = F.trim(_col(c))
    return F.when(text.rlike(_DAY_FIRST_DATE), F.try_to_date(text, "d/M/yyyy"))


def parse_integer(c: Column | str) -> Column:
    """Integer text to int; ``12.0`` or out-of-range values are null."""
    return _guarded(_col(c), _INTEGER, "int")


def parse_decimal(c: Column | str, precision: int = 10, scale: int = 3) -> Column:
    """Plain decimal text (dot separator, no exponent) to ``decimal(p, s)``.

    Extra fractional digits round half up; values that do not fit are null.
    """
    return _guarded(_col(c), _PLAIN_DECIMAL, DecimalType(precision, scale).simpleString())


def parse_instant(c: Column | str) -> Column:
    """ISO-8601 instant with optional offset to a timestamp in UTC wall time."""
    return _guarded(_col(c), _ISO_INSTANT, "timestamp")


def parse_optional_decimal(c: Column | str, precision: int = 10, scale: int = 3,
                           marker: str = "-") -> Column:
    """Lenient number: the marker, blanks and junk such as ``n/d`` become null."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed != F.lit(marker), parse_decimal(trimmed, precision, scale))


def parse_comma_decimal(c: Column | str, precision: int = 10, scale: int = 3) -> Column:
    """Decimal text with one comma or one dot as separator; else null.

    The comma becomes a dot and the text must then be one plain decimal, so
    a value carrying both separators (``6.520,00``) is rejected.
    """
    return parse_decimal(F.translate(_col(c), ",", "."), precision, scale)


def strict(parsed: Column, raw: Column | str, field: str) -> Column:
    """The parsed value, failing the job when a non-null raw value did not parse."""
    raw_col = _col(raw)
    return F.when(raw_col.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"cannot cast {field}: "), raw_col))
                  ).otherwise(parsed)


def cast_failure(parsed: Column, raw: Column | str) -> Column:
    """True when a non-null raw value did not parse."""
    raw_col = _col(raw)
    return raw_col.isNotNull() & parsed.isNull()
