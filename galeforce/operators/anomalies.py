"""Daily z-scores of the target measure and the anomalies they flag.

The daily baseline is a whole-partition window over the (series, day) bucket:
no join back, and when the input is still bucket-partitioned, no shuffle. When
a sensor's days are cut into time slices, slice moments are merged per day on
the small per-slice table and joined back on the bucket key instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galeforce.functions import round_half_up
from galeforce.operators.cleaning import BUCKET, DAY, drop_bucket, with_bucket
from galeforce.spec import READINGS, SeriesSpec


def _day_moments(b: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Per bucket: the mean and sample deviation of the target over its whole day.

    Slice moments (count, mean, M2) are aggregated where the data already is
    and merged per series-day on the small per-slice table.
    """
    x = F.col(spec.target)
    per = b.groupBy(BUCKET).agg(F.count(x).alias("_n"), F.avg(x).alias("_mu"), F.var_pop(x).alias("_v"),
                                F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    per = per.select("*", *[F.col(f"{BUCKET}.{c}").alias(c) for c in (*spec.series, DAY)])
    day = Window.partitionBy(*spec.series, DAY)
    n = F.col("_n").cast("double")
    total = F.sum(n).over(day)
    mean = F.when(total > 0, F.sum(F.coalesce(n * F.col("_mu"), F.lit(0.0))).over(day) / total)
    step = per.withColumn("_total", total).withColumn("_mean", mean)
    m2 = F.sum(F.coalesce(n * F.col("_v") + n * (F.col("_mu") - F.col("_mean")) ** 2, F.lit(0.0))).over(day)
    lowest, highest = F.min("_lo").over(day), F.max("_hi").over(day)
    constant = lowest == highest  # merged means carry rounding noise; a constant day has none
    return step.select(
        BUCKET,
        F.when(constant, lowest).otherwise(F.col("_mean")).alias("_day_mean"),
        F.when(F.col("_total") > 1, F.when(constant, F.lit(0.0)).otherwise(F.sqrt(m2 / (F.col("_total") - 1))))
        .alias("_day_std"),
    )


def attach_daily_baseline(df: DataFrame, spec: SeriesSpec = READINGS) -> DataFrame:
    """Add ``date``, ``daily_mean`` and ``daily_std`` (sample) of the target.

    The baseline includes the reading itself. Rows with a NULL series key part
    or NULL instant get no baseline. With one slice per day the baseline is a
    whole-partition window over the bucket; with more, slice moments are
    merged per day on the small table and joined back on the bucket key.
    """
    b = with_bucket(df, spec)
    x = F.col(spec.target)
    keyed = F.lit(True)
    for c in (*spec.series, spec.time):
        keyed = keyed & F.col(c).isNotNull()
    if spec.slices_per_day <= 1:
        day = Window.partitionBy(BUCKET)
        lowest, constant = F.min(x).over(day), F.min(x).over(day) == F.max(x).over(day)
        mean = F.when(constant, lowest).otherwise(F.avg(x).over(day))
        std = F.when(constant & (F.count(x).over(day) > 1), F.lit(0.0)).otherwise(F.stddev_samp(x).over(day))
        based = b
    else:
        based = b.join(_day_moments(b, spec), BUCKET, "left")
        mean, std = F.col("_day_mean"), F.col("_day_std")
    out = based.withColumns(
        {
            "date": F.col(DAY),
            "daily_mean": F.when(keyed, mean),
            "daily_std": F.when(keyed, std),
        }
    ).select(*b.columns, "date", "daily_mean", "daily_std")
    return out if BUCKET in df.columns else drop_bucket(out)


def z_score_column(spec: SeriesSpec = READINGS):
    """(x - mean) / std rounded to 4 places when std > 0, else 0.0."""
    x, m, s = F.col(spec.target), F.col("daily_mean"), F.col("daily_std")
    return F.when(s > 0, round_half_up((x - m) / s, 4)).otherwise(F.lit(0.0))


def daily_zscore(df: DataFrame, spec: SeriesSpec = READINGS) -> DataFrame:
    """Score every reading against its series-day baseline."""
    based = attach_daily_baseline(df, spec)
    return based.withColumn("z_score", z_score_column(spec))


def detect_anomalies(df: DataFrame, spec: SeriesSpec = READINGS, threshold: float | Column = 2.0,
                     context: tuple[str, ...] = ("wind_speed",)) -> DataFrame:
    """Readings whose rounded z-score exceeds ``threshold`` in absolute value.

    ``context`` names columns reported beside the target; ``threshold`` may be an
    expression over the readings' columns.

    The comparison is strict and on the rounded score. ``deviation_mw`` uses the
    unrounded daily mean; the published mean and deviation are rounded.
    """
    return exceeding(attach_daily_baseline(df, spec), spec, threshold, context)


def exceeding(based: DataFrame, spec: SeriesSpec = READINGS, threshold: float | Column = 2.0,
              context: tuple[str, ...] = ("wind_speed",)) -> DataFrame:
    """:func:`detect_anomalies` for readings that carry their daily baseline already."""
    x = F.col(spec.target)
    return based.withColumn("z_score", z_score_column(spec)).filter(F.abs(F.col("z_score")) > threshold).select(
        spec.time,
        *spec.series,
        spec.target,
        *context,
        round_half_up(F.col("daily_mean"), 4).alias("daily_mean"),
        round_half_up(F.col("daily_std"), 4).alias("daily_std"),
        "z_score",
        round_half_up(x - F.col("daily_mean"), 4).alias("deviation_mw"),
    )


def anomaly_summary(anomalies: DataFrame, spec: SeriesSpec = READINGS) -> DataFrame:
    """Per series with anomalies: count, mean signed deviation, largest |z|."""
    return anomalies.groupBy(*spec.series).agg(
        F.count(F.lit(1)).alias("anomaly_count"),
        round_half_up(F.avg("deviation_mw"), 4).alias("avg_deviation_mw"),
        round_half_up(F.max(F.abs(F.col("z_score"))), 4).alias("max_abs_z_score"),
    )


def power_curve_deviation(readings: DataFrame, spec: SeriesSpec = READINGS, wind: str = "wind_speed",
                          bins_per_unit: int = 2, threshold: float = 2.0) -> DataFrame:
    """Readings whose power departs from the series' own wind-to-power curve.

    The curve is the mean power in each wind bin (0.5 m/s wide by default) over
    the whole history. A reading is listed when its rounded score against its bin
    exceeds ``threshold``; a bin with constant power lists nothing. Bin statistics
    are combined before the shuffle and joined back, so a calm season's one huge
    bin can be split over tasks.
    """
    x = F.col(spec.target)
    binned = readings.where(F.col(wind).isNotNull() & x.isNotNull()).withColumn(
        "_bin", F.floor(F.col(wind) * bins_per_unit))
    curve = binned.groupBy(*spec.series, "_bin").agg(
        F.avg(x).alias("expected_power"), F.stddev_samp(x).alias("_std"), F.min(x).alias("_lo"), F.max(x).alias("_hi")
    ).where("_lo < _hi").drop("_lo", "_hi")
    off = x - F.col("expected_power")
    return (
        binned.join(curve, [*spec.series, "_bin"])
        .select(spec.time, *spec.series, wind, spec.target, "expected_power", off.alias("deviation_mw"),
                round_half_up(off / F.col("_std"), 4).alias("z_score"))
        .where(F.abs("z_score") > threshold)
    )


def stuck_meter_days(cleaned: DataFrame, spec: SeriesSpec = READINGS, wind: str = "wind_speed",
                     calm_below: float = 1.0, output_above: float = 0.5) -> DataFrame:
    """Per series and UTC day: readings that report output in calm air.

    A reading with wind below ``calm_below`` m/s and power above
    ``output_above`` MW points at a stuck power meter or anemometer. Only days
    with at least one such reading appear, with their share of the day's
    readings (4 places).
    """
    suspect = (F.col(wind) < calm_below) & (F.col(spec.target) > output_above)
    return (
        cleaned.groupBy(*spec.series, F.to_date(F.col(spec.time)).alias("date"))
        .agg(
            F.count_if(suspect).alias("suspect_readings"),
            F.count(F.lit(1)).alias("readings"),
        )
        .filter(F.col("suspect_readings") > 0)
        .withColumn("suspect_share", round_half_up(F.col("suspect_readings") / F.col("readings"), 4))
    )
