"""How a series' output moves: ramps, starts and stops, and the comparison with its neighbours.

A single dense series may hold a large share of all rows, so the work on readings is
partitioned by series and UTC day. Only a small table of days is ordered per series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galeforce.functions import round_half_up, utc_day
from galeforce.operators.cleaning import BUCKET, DAY, SLICE, with_bucket
from galeforce.spec import READINGS, SeriesSpec

MICROS_PER_HOUR = 3_600_000_000


def _measured(readings: DataFrame, spec: SeriesSpec) -> DataFrame:
    return readings.where(F.col(spec.target).isNotNull() & F.col(spec.time).isNotNull())


def power_ramps(cleaned: DataFrame, spec: SeriesSpec = READINGS, hours: int = 4) -> DataFrame:
    """Steepest rise and fall of the target within ``hours``, per series and UTC day.

    Any two readings at most so far apart are compared. A change belongs to the day
    of its later reading. The last hours of a day are therefore also dealt to the
    next day, where they only serve as earlier readings.

    Time is cut into spans of ``hours``. The readings before another one lie in its
    own span, up to it, and in the span before, from ``hours`` earlier on. Both are
    running extremes, so the work grows with the readings however dense they are.
    """
    x, own_day, span = F.col(spec.target), utc_day(spec.time), hours * MICROS_PER_HOUR
    later_day = F.to_date(F.col(spec.time) + F.expr(f"INTERVAL {hours} HOURS"))
    rows = _measured(cleaned, spec).select(
        *spec.series, F.unix_micros(spec.time).alias("_at"), spec.target, own_day.alias("_own"),
        F.explode(F.array_distinct(F.array(own_day, later_day))).alias("date")).repartition(*spec.series, "date")
    # Each reading stands at its own instant, and once more ``hours`` earlier to look from there to the span's end.
    looks = F.when(F.col("date") == F.col("_own"), F.array(F.lit(0), F.lit(span))).otherwise(F.array(F.lit(0)))
    marks = rows.withColumn("_back", F.explode(looks)).withColumn("_at", F.col("_at") - F.col("_back"))
    marks = marks.withColumns({"_span": F.floor(F.col("_at") / span), "_x": F.when(F.col("_back") == 0, x)})
    in_span = Window.partitionBy(*spec.series, "date", "_span")
    up_to = in_span.orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    onwards = in_span.orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    marks = marks.withColumns({"_low": F.min("_x").over(up_to), "_high": F.max("_x").over(up_to),
                               "_low_on": F.min("_x").over(onwards), "_high_on": F.max("_x").over(onwards)})
    own = F.col("_back") == 0
    changes = marks.where("date = _own").withColumns({
        "_rise": x - F.when(own, F.col("_low")).otherwise(F.col("_low_on")),
        "_fall": F.when(own, F.col("_high")).otherwise(F.col("_high_on")) - x})
    return changes.groupBy(*spec.series, "date").agg(
        round_half_up(F.max("_rise"), 4).alias("max_rise_mw"), round_half_up(F.max("_fall"), 4).alias("max_fall_mw"))


def start_stop_cycles(cleaned: DataFrame, spec: SeriesSpec = READINGS, producing_above: float = 0.5,
                      short_hours: int = 2) -> DataFrame:
    """Starts, and stops of at most ``short_hours``, per series and month.

    A run is a longest sequence of readings that all produce or all don't. It lasts
    until the next run begins and counts in the month in which it began. The first
    run of a series counts in neither figure, and its last one is no short stop.

    Runs that begin and end within a bucket are counted there. Only one row for each
    bucket is ordered per series, for the runs that begin or end at its edges.
    """
    time, on = F.col(spec.time), F.col("_on")

    def short(begin: Column, end: Column) -> Column:
        return F.coalesce(F.unix_micros(end) - F.unix_micros(begin) <= short_hours * MICROS_PER_HOUR, F.lit(False))

    states = with_bucket(_measured(cleaned, spec), spec).select(BUCKET, spec.time, (F.col(spec.target) > producing_above).alias("_on"))
    in_order = Window.partitionBy(BUCKET).orderBy(spec.time)
    # A bucket's first reading and every change in it.
    marks = states.withColumn("_before", F.lag("_on").over(in_order)).where("_before is null or _before != _on")
    marks = marks.withColumn("_next", F.lead(spec.time).over(in_order))
    change = F.col("_before").isNotNull()
    edges = marks.groupBy(BUCKET).agg(
        F.min(time).alias("_first"), F.min_by(on, time).alias("_first_on"), F.max_by(on, time).alias("_last_on"),
        F.min(F.when(change, time)).alias("_change"), F.max(F.when(change, time)).alias("_last_change"),
        F.count_if(change & on).alias("_starts"), F.count_if(change & ~on & short(time, F.col("_next"))).alias("_short"))
    edges = edges.select("*", *[F.col(f"{BUCKET}.{c}").alias(c) for c in (*spec.series, DAY, SLICE)])

    buckets = Window.partitionBy(*spec.series).orderBy(DAY, SLICE)
    latest_first = Window.partitionBy(*spec.series).orderBy(F.desc(DAY), F.desc(SLICE))
    # A run begins with a bucket's first reading if the bucket before ended in the other state.
    begins = F.coalesce(F.lag("_last_on").over(buckets) != F.col("_first_on"), F.lit(False))
    edges = edges.withColumn("_begin", F.when(begins, F.col("_first")))
    later = F.last(F.coalesce("_begin", "_change"), ignorenulls=True).over(
        latest_first.rowsBetween(Window.unboundedPreceding, -1))
    begun = F.col("_begin").isNotNull()
    edges = edges.withColumn("_later", later).withColumns({
        "_starts": F.col("_starts") + (begun & F.col("_first_on")).cast("int"),
        "_short": F.col("_short")
        + (begun & ~F.col("_first_on") & short(F.col("_begin"), F.coalesce("_change", "_later"))).cast("int")
        + (~F.col("_last_on") & short(F.col("_last_change"), F.col("_later"))).cast("int")})
    return edges.groupBy(*spec.series, F.trunc(DAY, "month").alias("month")).agg(
        F.sum("_starts").alias("starts"), F.sum("_short").alias("short_stops"))


def _sector(direction: Column, degrees: int) -> Column:
    return (F.floor(direction / degrees) * degrees % 360).cast("int")


def wake_effects(readings: DataFrame, spec: SeriesSpec = READINGS, site: str = "site_id", unit: str = "turbine_id",
                 direction: str = "wind_direction", degrees: int = 30) -> DataFrame:
    """Output of each turbine relative to each other one of its site, by wind direction.

    ``readings`` has one row for each turbine and instant. Turbines are compared at
    equal instants, in the sector that the first one's wind direction names. The
    readings of a site and instant, one for each turbine at most, meet in one row,
    so one shuffle serves all pairs.
    """
    own = F.struct(F.col(unit).alias("unit"), F.col(direction).alias("direction"), F.col(spec.target).alias("power"))
    together = _measured(readings, spec).groupBy(site, spec.time).agg(F.collect_list(own).alias("all")).where(F.size("all") > 1)
    pairs = together.select(site, F.explode("all").alias("one"), "all").where("one.direction is not null").select(
        site, "one", F.explode("all").alias("other")).where("one.unit != other.unit")
    power, other = F.sum("one.power"), F.sum("other.power")
    return pairs.groupBy(site, F.col("one.unit").alias(unit), F.col("other.unit").alias("other_turbine_id"),
                         _sector(F.col("one.direction"), degrees).alias("sector")).agg(
        F.count(F.lit(1)).alias("comparisons"), F.when(other != 0, power / other).alias("relative_power"))
