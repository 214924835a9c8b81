"""Per-day and per-series statistics of the target measure, and data profiles.

All statistics are grouped aggregates with map-side partial aggregation, so a
hot series costs one partial row per map task, not a skewed reduce task.
Counts are of non-null values, not of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeforce.functions import round_half_up
from galeforce.operators.cleaning import BUCKET, DAY, dedup_latest, with_bucket
from galeforce.spec import READINGS, SeriesSpec


def daily_summary(cleaned: DataFrame, spec: SeriesSpec = READINGS) -> DataFrame:
    """Min, max, mean (4 places) and count of the target per series and UTC day.

    Grouping is on the bucket key, so a frame still partitioned by buckets
    (``clean(..., keep_bucket=True)``) is aggregated without a shuffle; with
    several slices per day the slice results are merged per day afterwards,
    on the small per-slice table.
    """
    x = F.col(spec.target)
    per = with_bucket(cleaned, spec).groupBy(BUCKET).agg(
        F.min(x).alias("min_power"),
        F.max(x).alias("max_power"),
        F.sum(x).alias("_sum"),
        F.count(x).alias("record_count"),
    )
    per = per.select(
        *[F.col(f"{BUCKET}.{c}").alias(c) for c in spec.series],
        F.col(f"{BUCKET}.{DAY}").alias("date"),
        "min_power",
        "max_power",
        "_sum",
        "record_count",
    )
    if spec.slices_per_day > 1:
        per = per.groupBy(*spec.series, "date").agg(
            F.min("min_power").alias("min_power"),
            F.max("max_power").alias("max_power"),
            F.sum("_sum").alias("_sum"),
            F.sum("record_count").alias("record_count"),
        )
    mean = F.when(F.col("record_count") > 0, F.col("_sum") / F.col("record_count"))
    return per.select(
        *spec.series,
        "date",
        "min_power",
        "max_power",
        round_half_up(mean, 4).alias("mean_power"),
        F.col("record_count").cast("bigint").alias("record_count"),
    )


def overall_summary(cleaned: DataFrame, spec: SeriesSpec = READINGS) -> DataFrame:
    """Whole-period min, max, mean and sample deviation (4 places) and count per series."""
    x = F.col(spec.target)
    return cleaned.groupBy(*spec.series).agg(
        F.min(x).alias("min_power"),
        F.max(x).alias("max_power"),
        round_half_up(F.avg(x), 4).alias("mean_power"),
        round_half_up(F.stddev_samp(x), 4).alias("std_power"),
        F.count(x).alias("total_records"),
    )


def incomplete_days(daily: DataFrame, spec: SeriesSpec = READINGS, expected: int = 24) -> DataFrame:
    """Series-days with fewer than ``expected`` non-null target readings.

    A day without any row cannot appear; imputed readings count.
    """
    return daily.filter(F.col("record_count") < expected).select(*spec.series, "date", "record_count")


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min and max of each numeric column, as numbers.

    One global aggregate computes every statistic in a single pass; the wide
    row is then turned into one row per column.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("count"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"std{i}").alias("stddev"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(F.inline(rows))


def distinct_series_count(df: DataFrame, scope: str, spec: SeriesSpec = READINGS) -> DataFrame:
    """Exact number of distinct series; a NULL key part counts as a value."""
    return (
        df.select(*spec.series)
        .distinct()
        .agg(F.count(F.lit(1)).alias("series_count"))
        .select(F.lit(scope).alias("scope"), "series_count")
    )


def late_arrivals(raw: DataFrame, spec: SeriesSpec = READINGS, grace_days: int = 1,
                  ingested: str = "_ingested_at") -> DataFrame:
    """Per site and UTC reading day: readings, those ingested late, and the worst delay.

    A reading is late when it was ingested on or after the end of the
    ``grace_days``-th day after its own day, i.e. after the run that should
    have picked it up; late readings change days already published. Readings
    without an instant are left out.
    """
    day = F.to_date(F.col(spec.time))
    cutoff = F.date_add(day, grace_days + 1).cast("timestamp")
    delay_hours = (F.unix_micros(F.col(ingested)) - F.unix_micros(F.col(spec.time))) / F.lit(3.6e9)
    return (
        raw.filter(F.col(spec.time).isNotNull())
        .groupBy(spec.series[0], day.alias("date"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col(ingested) >= cutoff).alias("late_readings"),
            round_half_up(F.max(delay_hours), 2).alias("max_delay_hours"),
        )
    )


def restated_days(earlier: DataFrame, current: DataFrame, spec: SeriesSpec = READINGS,
                  tolerance: float = 1e-6) -> DataFrame:
    """Series-days whose published daily figures differ between two daily summaries.

    Figures differ when they are more than ``tolerance`` apart or only one of them
    is NULL. Days that only one summary holds are left out.
    """
    def differs(c: str) -> Column:
        before, after = F.col(f"a.{c}"), F.col(f"b.{c}")
        return ~before.eqNullSafe(after) & F.coalesce(F.abs(before - after) > tolerance, F.lit(True))

    changed = reduce(Column.__or__, [differs(c) for c in ("record_count", "min_power", "max_power", "mean_power")])
    keys = [*spec.series, "date"]
    return earlier.alias("a").join(current.alias("b"), keys).where(changed).select(
        *keys, F.col("a.mean_power").alias("mean_before"), F.col("b.mean_power").alias("mean_after"),
        F.col("a.record_count").alias("count_before"), F.col("b.record_count").alias("count_after"))


def ingest_duplicates(raw: DataFrame, spec: SeriesSpec = READINGS) -> DataFrame:
    """Per source file: rows, lines ingested more than once, and rows superseded by later copies.

    ``superseded_rows`` counts the file's rows that de-duplication drops for
    another reading of the same key: a later ingest or a correction. Exact repeats
    of a row, equal in instant of ingest, file and line, count once.
    """
    ingested, src, line = spec.lineage
    lines = raw.groupBy(src, line).agg(F.count(F.lit(1)).alias("_n"), F.count_distinct(ingested).alias("_ingests"))
    per_file = lines.groupBy(src).agg(
        F.sum("_n").alias("rows"), F.count_if(F.col("_n") > 1).alias("repeated_lines"), F.sum("_ingests").alias("_own"))
    kept = dedup_latest(raw, spec).groupBy(src).agg(F.count(F.lit(1)).alias("_kept"))
    superseded = F.col("_own") - F.coalesce(F.col("_kept"), F.lit(0))
    return per_file.join(kept, src, "left").select(src, "rows", "repeated_lines", superseded.alias("superseded_rows"))
