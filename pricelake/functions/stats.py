"""Exact price statistics over fixed-scale decimals.

Prices are ``decimal(10, 3)``. Summing their unscaled integers (thousandths)
is exact, so a mean is one correctly rounded division and a sample variance
comes from exact integer moments:

    var = (n * sum(x^2) - sum(x)^2) / (n * (n - 1))

Every piece is a plain ``sum``/``count``, so Spark computes them with partial
(map-side) aggregation and a hot group costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_WIDE_INT = DecimalType(38, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unscaled(c: Column | str, scale: int = 3) -> Column:
    """The decimal as an exact integer count of 10^-scale units."""
    return (_col(c) * F.lit(10 ** scale)).cast(DecimalType(28, 0))


def moment_aggs(c: Column | str, prefix: str, scale: int = 3) -> list[Column]:
    """Aggregates n, sum(x) and sum(x^2) of a decimal column, in units."""
    u = unscaled(c, scale)
    return [
        F.count(_col(c)).alias(f"{prefix}_n"),
        F.sum(u).cast(_WIDE_INT).alias(f"{prefix}_s1"),
        F.sum((u * u).cast(_WIDE_INT)).cast(_WIDE_INT).alias(f"{prefix}_s2"),
    ]


def mean_from_moments(prefix: str, scale: int = 3) -> Column:
    """Mean as a double from ``moment_aggs`` columns; null when n is 0."""
    n, s1 = F.col(f"{prefix}_n"), F.col(f"{prefix}_s1")
    return F.when(n > 0, s1.cast("double") / (n.cast("double") * F.lit(float(10 ** scale))))


def variance_from_moments(prefix: str, scale: int = 3) -> Column:
    """Sample variance as a double; null with fewer than two values."""
    n, s1, s2 = F.col(f"{prefix}_n"), F.col(f"{prefix}_s1"), F.col(f"{prefix}_s2")
    numerator = (n.cast(_WIDE_INT) * s2 - s1 * s1).cast(_WIDE_INT)
    denominator = (n.cast("double") * (n - 1).cast("double")) * F.lit(float(10 ** (2 * scale)))
    return F.when(n > 1, numerator.cast("double") / denominator)


def stddev_from_moments(prefix: str, scale: int = 3) -> Column:
    """Sample standard deviation as a double; null with fewer than two values."""
    return F.sqrt(variance_from_moments(prefix, scale))


def round_half_up(c: Column, places: int) -> Column:
    """Round a double half away from zero on its shortest decimal form."""
    return F.round(c, places)
