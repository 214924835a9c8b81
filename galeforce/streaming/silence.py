"""Alerts for series that fall silent, kept up to date by a stream of readings.

Readings may arrive late by any time and in any order. The stored state is small all
the same: the first and last reading of each series, and the two readings around each
silence. Whatever lies between other readings can't become a silence any more. A
batch may be processed twice without harm, because known readings change nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galeforce.sources.tables import overwrite_table
from galeforce.spec import READINGS, SeriesSpec

HOURS = 6
MICROS_PER_HOUR = 3_600_000_000


def merged_marks(marks: DataFrame | None, readings: DataFrame, spec: SeriesSpec = READINGS, hours: int = HOURS) -> DataFrame:
    """The state after a batch: ``at``, an instant with a reading, and ``opens``, whether silence or the end follows it.

    ``marks`` is the state before, None at the start. Of each hour only the first and
    last reading count, so a dense series is small before it is put in order.
    """
    in_hour = readings.where(F.col(spec.time).isNotNull()).groupBy(*spec.series, F.date_trunc("hour", spec.time)).agg(
        F.array(F.min(spec.time), F.max(spec.time)).alias("_ends"))
    points = in_hour.select(*spec.series, F.explode(F.array_distinct("_ends")).alias("at"), F.lit(None).cast("boolean").alias("opens"))
    if marks is not None:
        points = points.unionByName(marks.select(points.columns)).groupBy(*spec.series, "at").agg(F.max("opens").alias("opens"))
    order = Window.partitionBy(*spec.series).orderBy("at")
    # Between two readings that no silence parts, others are known to lie: new ones there tell nothing.
    known = F.last("opens", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    points = points.withColumn("open", F.coalesce(known, F.lit(True))).where("opens is not null or open")
    gap = F.unix_micros(F.lead("at").over(order)) - F.unix_micros("at")
    # nothing follows the last reading
    steps = points.withColumn("silent", F.coalesce(F.col("open") & (gap > hours * MICROS_PER_HOUR), F.lit(True)))
    return steps.withColumn("ends", F.coalesce(F.lag("silent").over(order), F.lit(True))).where("silent or ends").select(
        *spec.series, "at", F.col("silent").alias("opens"))


def standing_alerts(marks: DataFrame, spec: SeriesSpec = READINGS, hours: int = HOURS) -> DataFrame:
    """One row for each silence: ``silent_since`` and ``resumed_at``, which is NULL while it lasts.

    A series is still silent when the latest reading of any series is more than
    ``hours`` after its last one.
    """
    latest = marks.select(F.max("at")).scalar()
    steps = marks.withColumn("resumed_at", F.lead("at").over(Window.partitionBy(*spec.series).orderBy("at")))
    lasting = F.unix_micros(latest) - F.unix_micros("at") > hours * MICROS_PER_HOUR
    return steps.where("opens").where(F.col("resumed_at").isNotNull() | lasting).select(
        *spec.series, F.col("at").alias("silent_since"), "resumed_at")


def watch_silence(readings: DataFrame, table: str, checkpoint: str, prepare: Callable[[DataFrame], DataFrame] | None = None,
                  spec: SeriesSpec = READINGS, hours: int = HOURS) -> DataFrame:
    """Process what a stream of readings offers now, keep the state in ``table``, and return the standing alerts.

    A later call with the same ``checkpoint`` goes on where this one ended.
    ``prepare`` selects the readings of a batch that count.
    """
    spark = readings.sparkSession

    def merge(batch: DataFrame, _: int) -> None:
        session = batch.sparkSession
        before = session.table(table) if session.catalog.tableExists(table) else None
        overwrite_table(merged_marks(before, prepare(batch) if prepare else batch, spec, hours), table)

    query = readings.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return standing_alerts(spark.table(table), spec, hours)


def readings_stream(spark: SparkSession, path: str, files_at_once: int = 100) -> DataFrame:
    """A stream over the Parquet files of a readings table, a folder or a single file."""
    pattern = f"{path[:-1]}[{path[-1]}]"  # Spark takes a plain path for a folder, but a pattern for either
    return spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", files_at_once).parquet(pattern)
