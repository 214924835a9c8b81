"""Every published version of the daily figures, so that any earlier report can be reproduced."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galeforce.sources.tables import append_table
from galeforce.spec import READINGS, SeriesSpec

FIGURES = ("min_power", "max_power", "mean_power", "record_count")
TOLERANCE = 1e-6


def publish_version(daily: DataFrame, table: str, at: datetime.datetime, spec: SeriesSpec = READINGS) -> None:
    """Store the days whose figures are new or differ from their latest version, valid from ``at``.

    Figures differ by more than 1e-6, or where one is NULL and the other isn't. Only
    differences are stored. Publishing again for the same time replaces what that
    time had stored, so a run that broke off is simply repeated.
    """
    spark = daily.sparkSession
    keys = [*spec.series, "date"]
    changed = daily
    if spark.catalog.tableExists(table):
        earlier = spark.table(table).where(F.col("valid_from") < F.lit(at))
        latest = earlier.groupBy(*keys).agg(F.max_by(F.struct(*FIGURES), "valid_from").alias("_latest"))
        same = F.col("_latest").isNotNull()
        for c in FIGURES:
            old, new = F.col(f"_latest.{c}"), F.col(c)
            same = same & F.coalesce(F.abs(old - new) <= TOLERANCE, old.isNull() & new.isNull())
        changed = daily.join(latest, keys, "left").where(~same).select(daily.columns)
    append_table(changed.withColumn("valid_from", F.lit(at)).checkpoint(), table, batch_tag=at.strftime("%Y%m%dT%H%M%S%f"))


def versions(spark: SparkSession, table: str, spec: SeriesSpec = READINGS) -> DataFrame:
    """All versions with ``valid_from`` and ``valid_to``, which is NULL for the latest."""
    order = Window.partitionBy(*spec.series, "date").orderBy("valid_from")
    return spark.table(table).withColumn("valid_to", F.lead("valid_from").over(order)).select(
        *spec.series, "date", "valid_from", "valid_to", *FIGURES)


def figures_at(spark: SparkSession, table: str, at: datetime.datetime, spec: SeriesSpec = READINGS) -> DataFrame:
    """The daily figures as they were published at a time."""
    valid = (F.col("valid_from") <= F.lit(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at)))
    return versions(spark, table, spec).where(valid).drop("valid_from", "valid_to")
