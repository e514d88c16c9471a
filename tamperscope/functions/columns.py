"""Scalar column helpers.

All helpers return ``Column`` expressions built from Spark's own functions,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

#: Scores are compared with their thresholds after rounding to this many
#: decimals, so that a value that ties a threshold up to floating-point noise
#: does not alert.
SCORE_DECIMALS = 9

#: A deviation no larger than this fraction of max(1, |mean|) counts as zero.
RELATIVE_SPREAD_FLOOR = 1e-12


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values, infinities included, are unchanged."""
    x = col(c)
    return F.when(F.isnan(x), F.lit(None)).otherwise(x)


def round9(c: str | Column) -> Column:
    """Round a score to the comparison precision."""
    return F.round(col(c), SCORE_DECIMALS)


def round2(c: str | Column) -> Column:
    """Round half up to cents: floor(100 x + 0.5) / 100, the same on every engine."""
    return F.floor(col(c) * 100 + 0.5) / 100


def spread_ok(sd: str | Column, mean: str | Column) -> Column:
    """True when a deviation is distinguishable from zero relative to its mean."""
    return col(sd) > F.lit(RELATIVE_SPREAD_FLOOR) * F.greatest(F.lit(1.0), F.abs(col(mean)))


def floor_to(ts: str | Column, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` that holds ``ts``.

    Works on the microsecond count, so the result does not depend on the
    session time zone.
    """
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def next_tick(ts: str | Column, first: str | Column, seconds: int) -> Column:
    """The tick at or after ``ts`` of a grid with a tick at ``first`` and every ``seconds``."""
    micros = F.unix_micros(col(ts))
    step = F.lit(seconds * MICROS_PER_SECOND)
    return F.timestamp_micros(micros + F.pmod(F.unix_micros(col(first)) - micros, step))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col(ts)) / F.lit(86_400 * MICROS_PER_SECOND)).cast("int"))


def severity(value: str | Column, steps: Sequence[tuple[float, str]],
             below: str | None = None) -> Column:
    """Name of the highest step whose bound is <= value.

    ``steps`` are (bound, name) pairs in ascending order of bound. Values
    below the first bound get ``below`` (or the first name when ``below`` is
    None); a NULL value gives NULL.
    """
    v = col(value)
    ordered = sorted(steps, key=lambda s: s[0])
    expr = F.lit(below if below is not None else ordered[0][1])
    for bound, name in ordered:
        expr = F.when(v >= F.lit(bound), F.lit(name)).otherwise(expr)
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(expr)


def trimmed(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")
