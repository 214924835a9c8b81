"""Small column builders used across operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column | str, places: int) -> Column:
    """Round half away from zero to ``places`` decimals, independent of summation order.

    The value is first rounded to 9 decimals, so floating-point noise from the
    order in which partitions were summed cannot move a result across a tie:
    every partitioning of the data publishes the same figure. Values within
    5e-10 of a tie round away from zero.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.round(F.round(c, 9), places)


def utc_day(time_col: str) -> Column:
    """Calendar date of an instant in the session time zone (UTC by setting)."""
    return F.to_date(F.col(time_col))


def bucket_key(series: Sequence[str], day: Column, slice_: Column) -> Column:
    """One non-null struct naming a (series, day, time slice) bucket.

    Struct equality treats NULL fields as equal, so joins and partitions on this
    column group a NULL turbine or a NULL day as a value of its own while the
    struct itself never is NULL.
    """
    return F.struct(*[F.col(c) for c in series], day.alias("_day"), slice_.alias("_slice"))


def day_slice(time_col: str, day: Column, slices_per_day: int) -> Column:
    """Index of the equal time slice of its UTC day an instant falls in."""
    if slices_per_day <= 1:
        return F.lit(0)
    seconds = F.unix_seconds(F.col(time_col)) - F.unix_seconds(day.cast("timestamp"))
    return F.floor(seconds * F.lit(slices_per_day) / F.lit(86400)).cast("int")


def in_range(col: str, low: float, high: float) -> Column:
    """TRUE within [low, high]; NaN is above every number, so it is out of range."""
    return F.col(col).between(F.lit(low), F.lit(high))
