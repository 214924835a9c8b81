"""Incremental job: clean only readings whose key is not stored yet, then upsert.

Run on a batch of raw readings (for example all landed files, re-read each
day), it finds the readings whose natural key equals no stored key, cleans
those alone (de-duplicate, null out-of-range values, impute, cap), and
upserts the daily statistics, the anomalies and the cleaned readings.

By default the statistics of the new rows replace the stored rows of their
keys: a turbine-day split over two batches ends up with the statistics of
the second batch only. With
``recompute`` every touched turbine-day is recomputed from the merged cleaned
readings instead, and stored anomalies of those days that no longer qualify
are removed.

Failure safety: the new readings are cleaned and stored before anything is written
to the tables, and the cleaned readings are written last. A run stopped between writes therefore finds the
same new keys when restarted and writes the same rows again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galeforce.operators import anomalies as an
from galeforce.operators import cleaning as cl
from galeforce.operators import summaries as sm
from galeforce.plans.layers import table_counts
from galeforce.session import configure, stored
from galeforce.sources.tables import by_partition, new_records, upsert_table
from galeforce.spec import READINGS, SeriesSpec

EVENT_DATE = "event_date"


@dataclass(frozen=True)
class IncrementalTables:
    namespace: str

    @property
    def cleaned(self) -> str:
        return f"{self.namespace}.cleaned_readings"

    @property
    def daily(self) -> str:
        return f"{self.namespace}.daily_summary"

    @property
    def anomalies(self) -> str:
        return f"{self.namespace}.anomalies"

    @property
    def all(self) -> list[str]:
        return [self.cleaned, self.daily, self.anomalies]


def _null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def _equal(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & (left[c] == right[c])
    return cond


def _in_partitions(df: DataFrame, col: str, values: list) -> DataFrame:
    cond = F.col(col).isin([v for v in values if v is not None])
    if None in values:
        cond = cond | F.col(col).isNull()
    return df.filter(cond)


def replace_groups(spark: SparkSession, table: str, rows: DataFrame, groups: DataFrame,
                   group_cols: Sequence[str], partition_col: str) -> None:
    """Replace every stored row of the given groups with ``rows``.

    Groups match null-safely. Only the date partitions holding touched groups
    are rewritten; a rewritten partition left without rows is dropped.
    """
    touched_parts = [r[0] for r in groups.select(partition_col).distinct().collect()]
    stored = spark.table(table)
    columns = stored.columns
    in_parts = _in_partitions(stored, partition_col, touched_parts)
    kept = in_parts.join(groups, _null_safe(in_parts, groups, group_cols), "left_anti")
    content = kept.unionByName(rows.select(*columns)).select(*columns)
    filled = {r[0] for r in content.select(partition_col).distinct().collect()}
    if content.limit(1).count() > 0:
        by_partition(content, partition_col).write.insertInto(table, overwrite=True)
    for value in touched_parts:
        if value is not None and value not in filled:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({partition_col} = '{value}')")
    spark.catalog.refreshTable(table)


def incremental_run(spark: SparkSession, batch: DataFrame, tables: IncrementalTables,
                    order: Sequence[str] | None = None, recompute: bool = False,
                    spec: SeriesSpec = READINGS) -> DataFrame:
    """One run of the incremental job; returns ``table_name, row_count`` afterwards.

    ``batch`` holds raw readings with the columns ``order`` names, which decide
    (greatest wins) which copy of a key survives de-duplication.
    """
    configure(spark)
    keys = list(spec.key)
    day = F.to_date(F.col(spec.time))
    new = new_records(batch, tables.cleaned, keys, EVENT_DATE, day)
    # The daily baseline is found while the readings still lie together by turbine and day.
    based = an.attach_daily_baseline(cl.clean(new, spec, repair=True, order=order, keep_bucket=True), spec)
    based = stored(cl.drop_bucket(based))
    if based.isEmpty():
        return _counts(spark, tables)
    cleaned = based.select(*spec.reading_columns)
    dated = cleaned.withColumn(EVENT_DATE, F.to_date(F.col(spec.time)))
    daily_keys = [*spec.series, "date"]

    if recompute and spark.catalog.tableExists(tables.cleaned):
        groups = dated.select(*spec.series, EVENT_DATE).distinct()
        parts = [r[0] for r in groups.select(EVENT_DATE).distinct().collect()]
        known = _in_partitions(spark.table(tables.cleaned), EVENT_DATE, parts)
        known = known.join(groups, _null_safe(known, groups, [*spec.series, EVENT_DATE]), "left_semi")
        known = known.join(dated, _equal(known, dated, keys), "left_anti")
        merged = known.unionByName(dated.select(*known.columns)).drop(EVENT_DATE)
        # both are read several times, and before the tables they come from change
        daily = stored(sm.daily_summary(merged, spec))
        flagged = stored(an.detect_anomalies(merged, spec).withColumn(EVENT_DATE, F.to_date(F.col(spec.time))))
        daily_groups = groups.withColumnRenamed(EVENT_DATE, "date")
        replace_groups(spark, tables.daily, daily, daily_groups, daily_keys, "date")
        replace_groups(spark, tables.anomalies, flagged, groups, [*spec.series, EVENT_DATE], EVENT_DATE)
    else:
        upsert_table(stored(sm.daily_summary(cleaned, spec)), tables.daily, daily_keys, "date")
        upsert_table(stored(an.exceeding(based, spec)), tables.anomalies, keys, EVENT_DATE,
                     F.to_date(F.col(spec.time)))

    upsert_table(cleaned, tables.cleaned, keys, EVENT_DATE, F.to_date(F.col(spec.time)))
    return _counts(spark, tables)


def _counts(spark: SparkSession, tables: IncrementalTables) -> DataFrame:
    present = [t for t in tables.all if spark.catalog.tableExists(t)]
    if not present:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    return table_counts(spark, present)


def read_daily(spark: SparkSession, tables: IncrementalTables, spec: SeriesSpec = READINGS) -> DataFrame:
    """The stored daily statistics with columns in publishing order."""
    return spark.table(tables.daily).select(
        *spec.series, "date", "min_power", "max_power", "mean_power", "record_count"
    )

