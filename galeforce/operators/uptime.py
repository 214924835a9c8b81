"""When turbines reported, when they were silent, and what they yielded.

Everything starts with an aggregate per turbine and hour or day, combined before
the shuffle. The steps after it work on that small table: a turbine has at most
8,784 hours a year, however many readings it sends.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galeforce.functions import utc_day
from galeforce.operators.cleaning import BUCKET
from galeforce.session import stored
from galeforce.spec import READINGS, SeriesSpec

HOURS_PER_DAY = 24


def _hour(spec: SeriesSpec) -> Column:
    return F.date_trunc("hour", F.col(spec.time))


def daily_availability(cleaned: DataFrame, last_day: Column, spec: SeriesSpec = READINGS) -> DataFrame:
    """Hours of each UTC day with a target value, and their share of the day.

    Lists every day from a series' first reading to ``last_day``, silent days
    with 0 hours. Several readings in one hour count once.
    """
    measured = F.when(F.col(spec.target).isNotNull(), F.hour(spec.time))
    present = (
        cleaned.where(F.col(spec.time).isNotNull())
        .groupBy(*spec.series, utc_day(spec.time).alias("date"))
        .agg(F.count_distinct(measured).alias("hours_present"))
    )
    following = F.lead("date").over(Window.partitionBy(*spec.series).orderBy("date"))
    until = F.coalesce(F.date_sub(following, 1), last_day)  # the silent days after a day belong to its row
    days = present.withColumn("_until", until).select(
        *spec.series, "hours_present", F.posexplode(F.sequence("date", "_until")).alias("_silent", "date"))
    hours = F.when(F.col("_silent") == 0, F.col("hours_present")).otherwise(F.lit(0)).cast("bigint")
    return days.select(*spec.series, "date", hours.alias("hours_present"), (hours / HOURS_PER_DAY).alias("availability"))


def outage_episodes(readings: DataFrame, spec: SeriesSpec = READINGS) -> DataFrame:
    """Unbroken spans of UTC hours without a reading, between two hours that have one.

    ``outage_end`` is the start of the next hour with a reading. The measures
    don't matter, and neither do repeated readings.
    """
    hours = readings.where(F.col(spec.time).isNotNull()).select(*spec.series, _hour(spec).alias("_hour")).distinct()
    following = F.lead("_hour").over(Window.partitionBy(*spec.series).orderBy("_hour"))
    start = F.col("_hour") + F.expr("INTERVAL 1 HOUR")
    missing = ((F.unix_seconds("outage_end") - F.unix_seconds("outage_start")) / 3600).cast("bigint")
    return (
        hours.select(*spec.series, start.alias("outage_start"), following.alias("outage_end"))
        .where("outage_end > outage_start")
        .withColumn("hours_missing", missing)
    )


def _missing_hours(outages: DataFrame) -> DataFrame:
    """One row for each missing hour of each outage."""
    hours = F.expr("sequence(outage_start, outage_end - INTERVAL 1 HOUR, INTERVAL 1 HOUR)")
    return outages.withColumn("_hour", F.explode(hours))


def site_outages(outages: DataFrame, cleaned: DataFrame, spec: SeriesSpec = READINGS, site: str = "site_id") -> DataFrame:
    """The most turbines of a site that were down in the same hour, per UTC day.

    ``outages`` comes from :func:`outage_episodes`. ``share_down`` relates the most
    to the site's turbines in ``cleaned``. Of several hours with the most turbines
    down the first is given.
    """
    down = _missing_hours(outages).groupBy(site, "_hour").agg(F.count(F.lit(1)).alias("_down"))
    days = down.groupBy(site, F.to_date("_hour").alias("date")).agg(
        F.max("_down").alias("max_down"),
        F.max_by("_hour", F.struct("_down", -F.unix_seconds("_hour"))).alias("peak_start"),
        F.sum("_down").alias("turbine_hours_down"))
    fleet = cleaned.select(*spec.series).distinct().groupBy(site).agg(F.count(F.lit(1)).alias("_turbines"))
    return days.join(fleet, site, "left").withColumn("share_down", F.col("max_down") / F.col("_turbines")).drop("_turbines")


def outage_losses(outages: DataFrame, cleaned: DataFrame, spec: SeriesSpec = READINGS, site: str = "site_id") -> DataFrame:
    """Energy that each outage cost, in MWh, from what the site's other turbines yielded meanwhile.

    A missing hour costs the mean power of the turbines that have some in that hour,
    each counted once. The turbine itself has none then. Hours without any are not
    estimated.
    """
    hour = _hour(spec).alias("_hour")
    turbine = [BUCKET] if BUCKET in cleaned.columns else spec.series
    # Buckets that the readings still have keep each turbine's hours together. The yields are stored, since
    # the join's conditions on keys would reach one of the two reads of the shuffled readings, and so double it.
    yields = stored(
        cleaned.where(F.col(spec.target).isNotNull() & F.col(spec.time).isNotNull())
        .groupBy(*turbine, hour).agg(F.first(site).alias("_site"), F.avg(spec.target).alias("_power"))
        .groupBy(F.col("_site").alias(site), "_hour").agg(F.avg("_power").alias("_power")), "hourly-yields")
    return (
        _missing_hours(outages).join(yields, [site, "_hour"], "left")
        .groupBy(*spec.series, "outage_start", "hours_missing")
        .agg(F.count("_power").alias("hours_estimated"), F.sum("_power").alias("lost_energy_mwh"))
    )


def in_force(register: DataFrame, spec: SeriesSpec = READINGS) -> DataFrame:
    """Register entries with ``_from`` and ``_to``, so that one entry at most covers an instant.

    An entry ends where the series' next one begins. Of entries that begin at the
    same instant the highest ``register_id`` counts: the others cover nothing.
    """
    order = Window.partitionBy(*spec.series).orderBy("in_force_from", "register_id")
    spans = register.withColumns({"_from": F.col("in_force_from"), "_to": F.lead("in_force_from").over(order)})
    return spans.where("_to is null or _from < _to")


def with_entry_in_force(readings: DataFrame, register: DataFrame, columns: Sequence[str],
                        spec: SeriesSpec = READINGS) -> DataFrame:
    """Add ``columns`` of the register entry in force at each reading's instant, NULL where there is none."""
    entries = in_force(register, spec).select(*spec.series, "_from", "_to", *columns).alias("r")
    same = [F.col(f"h.{c}") == F.col(f"r.{c}") for c in spec.series]
    at = F.col(f"h.{spec.time}")
    within = (at >= F.col("r._from")) & (F.col("r._to").isNull() | (at < F.col("r._to")))
    joined = readings.alias("h").join(entries, [*same, within], "left")
    return joined.select("h.*", *[F.col(f"r.{c}") for c in columns])


def capacity_factors(cleaned: DataFrame, register: DataFrame, spec: SeriesSpec = READINGS) -> DataFrame:
    """Energy of each series and month in MWh, and its share of what the rated power allowed.

    An hour's energy is its mean power. Hours without a reading count on neither
    side, and hours without a positive rated power count in the energy alone.
    """
    hourly = (
        cleaned.where(F.col(spec.target).isNotNull() & F.col(spec.time).isNotNull())
        .groupBy(*spec.series, _hour(spec).alias("_hour"))
        .agg(F.avg(spec.target).alias("_energy"))
    )
    hours = with_entry_in_force(hourly, register, ["rated_power"], replace(spec, time="_hour"))
    usable = F.col("rated_power") > 0
    return hours.groupBy(*spec.series, F.trunc("_hour", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("hours_present"),
        F.sum("_energy").alias("energy_mwh"),
        (F.sum(F.when(usable, F.col("_energy"))) / F.sum(F.when(usable, F.col("rated_power")))).alias("capacity_factor"),
    )
