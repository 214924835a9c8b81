"""What a turbine yields at each wind speed, and how its output departs from that.

The curve of a series is made of bins of wind speed, 0.5 m/s wide by default. Bins are
aggregated before the shuffle, so a calm season's one huge bin is no burden.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeforce.functions import round_half_up, utc_day
from galeforce.spec import READINGS, SeriesSpec

BINS_PER_UNIT = 2


def in_wind_bins(readings: DataFrame, spec: SeriesSpec = READINGS, wind: str = "wind_speed") -> DataFrame:
    """Readings with wind speed and target, and the number of their bin as ``_bin``."""
    both = F.col(wind).isNotNull() & F.col(spec.target).isNotNull()
    return readings.where(both).withColumn("_bin", F.floor(F.col(wind) * BINS_PER_UNIT))


def robust_power_limits(readings: DataFrame, spec: SeriesSpec = READINGS, width: float = 3.0) -> DataFrame:
    """Quartiles of the target per series and wind bin, and limits that outliers can't widen.

    The limits lie ``width`` deviations around the median, with the deviation taken
    from the quartiles (a normal distribution's quartiles are 1.349 deviations
    apart). Quartiles come from mergeable sketches with a rank error of 1 in 10,000,
    so no bin's readings are gathered or sorted.
    """
    quartiles = F.percentile_approx(spec.target, [0.25, 0.5, 0.75], 10_000)
    bins = in_wind_bins(readings, spec).groupBy(*spec.series, "_bin").agg(F.count(F.lit(1)).alias("readings"), quartiles.alias("_q"))
    names = ("lower_quartile", "median_power", "upper_quartile")
    bins = bins.select(*spec.series, (F.col("_bin") / BINS_PER_UNIT).alias("bin_start"), "readings",
                       *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
    reach = width * (F.col("upper_quartile") - F.col("lower_quartile")) / 1.349
    return bins.select("*", (F.col("median_power") - reach).alias("lower_limit"), (F.col("median_power") + reach).alias("upper_limit"))


def running_scores(z: list[float], slack: float, alarm_above: float) -> Iterator[float]:
    """Running sum of what exceeds ``slack``, never under 0, from 0 again after an alarm."""
    score = 0.0
    for value in z:
        score = max(0.0, (0.0 if score > alarm_above else score) + value - slack)
        yield score


def yield_drift(readings: DataFrame, spec: SeriesSpec = READINGS, slack: float = 0.5, alarm_above: float = 5.0) -> DataFrame:
    """Days on which a series' output has slowly fallen below its own power curve.

    A day's shortfall is the mean of expected less measured output. Measured in
    deviations of the series' shortfalls, less ``slack``, it is summed up day by
    day. An alarm is raised above ``alarm_above``. A series whose shortfall never
    varies has scores of 0. The running sum works on one row for each day.
    """
    binned = in_wind_bins(readings, spec)
    curve = binned.groupBy(*spec.series, "_bin").agg(F.avg(spec.target).alias("_expected"))
    shortfall = F.avg(F.col("_expected") - F.col(spec.target))
    days = (
        binned.join(curve, [*spec.series, "_bin"])
        .groupBy(*spec.series, utc_day(spec.time).alias("date")).agg(shortfall.alias("shortfall_mw"))
    )

    def accumulate(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        deviation = rows.shortfall_mw.std()
        varies = deviation >= 1e-9  # False without a deviation
        scores = running_scores((rows.shortfall_mw / deviation).tolist(), slack, alarm_above) if varies else [0.0] * len(rows)
        rows["drift_score"] = list(scores)
        return rows

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in days.schema)
    scored = days.groupBy(*spec.series).applyInPandas(accumulate, f"{types}, drift_score double")
    return scored.select(*spec.series, "date", round_half_up("shortfall_mw", 4).alias("shortfall_mw"),
                         round_half_up("drift_score", 4).alias("drift_score"), (F.col("drift_score") > alarm_above).alias("alarm"))
