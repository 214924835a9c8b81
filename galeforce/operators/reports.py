"""Report queries over published tables: fleet trend, rankings, top-k, previews.

Sorting happens only here, on small aggregated results or under a limit
(which Spark plans as a per-partition top-k without a global sort).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeforce.functions import round_half_up
from galeforce.operators.quality import FAILED_RULES
from galeforce.spec import READINGS, SeriesSpec


def fleet_daily_power(daily: DataFrame) -> DataFrame:
    """Per date: unweighted mean of turbine daily means, fleet min and max (3 places), readings."""
    return (
        daily.groupBy("date")
        .agg(
            round_half_up(F.avg("mean_power"), 3).alias("avg_mean_power"),
            round_half_up(F.min("min_power"), 3).alias("fleet_min_power"),
            round_half_up(F.max("max_power"), 3).alias("fleet_max_power"),
            F.sum("record_count").cast("bigint").alias("total_readings"),
        )
        .orderBy("date")
    )


def site_daily_power(daily: DataFrame, site: str = "site_id") -> DataFrame:
    """Per site and date: the fleet trend figures of :func:`fleet_daily_power`, site by site."""
    return (
        daily.groupBy(site, "date")
        .agg(
            round_half_up(F.avg("mean_power"), 3).alias("avg_mean_power"),
            round_half_up(F.min("min_power"), 3).alias("fleet_min_power"),
            round_half_up(F.max("max_power"), 3).alias("fleet_max_power"),
            F.sum("record_count").cast("bigint").alias("total_readings"),
        )
        .orderBy(site, "date")
    )


def quarantine_by_rule(quarantine: DataFrame) -> DataFrame:
    """Quarantined (row, rule) pairs per rule name, largest first."""
    return (
        quarantine.select(F.explode(FAILED_RULES).alias("failed_rule"))
        .groupBy("failed_rule")
        .agg(F.count(F.lit(1)).alias("rows_quarantined"))
        .orderBy(F.desc("rows_quarantined"), "failed_rule")
    )


def power_by_turbine(overall: DataFrame, spec: SeriesSpec = READINGS) -> DataFrame:
    """The overall summary ordered by series."""
    return overall.orderBy(*spec.series)


def anomaly_hotspots(summary: DataFrame, spec: SeriesSpec = READINGS) -> DataFrame:
    """Series ranked by anomaly count, then by largest |z|, then by key."""
    return summary.orderBy(F.desc("anomaly_count"), F.desc("max_abs_z_score"), *spec.series)


def top_anomalies(anomalies: DataFrame, spec: SeriesSpec = READINGS, k: int = 200) -> DataFrame:
    """The ``k`` most severe anomalies by |z|, ties broken by key and time."""
    return (
        anomalies.orderBy(F.abs(F.col("z_score")).desc(), *spec.series, spec.time)
        .limit(k)
        .select(spec.time, *spec.series, spec.target, "daily_mean", "deviation_mw", "z_score")
    )


def ordered_preview(df: DataFrame, spec: SeriesSpec = READINGS, n: int = 10) -> DataFrame:
    """The first ``n`` rows in series and time order."""
    return df.orderBy(*spec.series, spec.time).limit(n)
