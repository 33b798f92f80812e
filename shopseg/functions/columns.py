"""Column expressions shared by the jobs.

All of these are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000.0
# A mean calendar month of 30.436875 days, in seconds (365.2425 / 12 days).
SECONDS_PER_AVERAGE_MONTH = 2_629_746


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in fractional days, exact to the microsecond; null if either is null."""
    return F.timestamp_diff("MICROSECOND", col(earlier), col(later)).cast("double") / F.lit(MICROS_PER_DAY)


def purchase_hour(ts: str | Column) -> Column:
    return F.hour(col(ts)).cast("int")


def weekday_name(ts: str | Column) -> Column:
    """Full English day name with a capital initial, e.g. ``Monday``."""
    return F.date_format(col(ts), "EEEE")


def purchase_month(ts: str | Column) -> Column:
    return F.month(col(ts)).cast("int")


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of ``ts`` as a date."""
    return F.trunc(F.to_date(col(ts)), "month")


def product_volume(length: str | Column, height: str | Column, width: str | Column) -> Column:
    """Parcel volume in cubic centimetres; null when any side is null."""
    return (col(length) * col(height) * col(width)).cast("double")


def spend_band(total_spent: str | Column) -> Column:
    """0 below 100, 1 from 100 up to 300, 2 from 300; a rule-based label for the metric checks."""
    x = col(total_spent)
    return F.when(x < 100, 0).when(x < 300, 1).when(x.isNotNull(), 2).cast("int")


def month_band(favorite_month: str | Column) -> Column:
    """Quarter of the year (0-3) of a month number."""
    return F.floor((col(favorite_month) - 1) / 3).cast("int")


def seeded_hash(key: str | Column, seed: int = 42) -> Column:
    """First eight hex digits of ``md5('<seed>:<key>')`` as an unsigned integer.

    A portable, engine-independent pseudo-random number per key, used for
    samples and train/test/fold splits so they do not depend on partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def row_fingerprint(*cols: str | Column) -> Column:
    """SHA-256 of a row's values, nulls distinct from empty text.

    Deduplicating on the fingerprint instead of wide text columns keeps the
    shuffle narrow; two different rows share a fingerprint with probability
    around 2**-256.
    """
    # JSON cuts timestamps to milliseconds; as text they keep their microseconds.
    packed = F.to_json(F.struct(*[col(c).cast("string").alias(f"_{i}") for i, c in enumerate(cols)]))
    return F.sha2(packed, 256)


# Bernoulli coefficients of the Stirling series for ln Gamma, as (numerator,
# denominator) of the terms 1/(12z), -1/(360z^3), 1/(1260z^5), -1/(1680z^7).
_STIRLING_TERMS = ((1.0, 12.0, 1), (-1.0, 360.0, 3), (1.0, 1260.0, 5), (-1.0, 1680.0, 7))


def log_factorial(n: str | Column) -> Column:
    """``ln(n!)`` for a non-negative count, as a JVM-side expression.

    Spark has no ``lgamma``; this uses the Stirling series on ``z = n + 9``
    (accurate to about 1e-15 relative there) and subtracts ``ln`` of the
    eight factors between ``n + 1`` and ``z``.
    """
    z = col(n).cast("double") + F.lit(9.0)
    series = (z - 0.5) * F.log(z) - z + F.lit(0.5 * math.log(2 * math.pi))
    for num, den, power in _STIRLING_TERMS:
        series = series + F.lit(num) / (F.lit(den) * F.pow(z, power))
    # ln Gamma(z) = ln((z - 1)!); remove ln((n + 1)(n + 2)...(n + 8)).
    shift = F.lit(0.0)
    for k in range(1, 9):
        shift = shift + F.log(col(n).cast("double") + F.lit(float(k)))
    return series - shift
