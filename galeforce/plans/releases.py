"""Several tables published together, so that readers never mix two runs.

Each table keeps the rows of all its releases, one partition for each. Its fixed name
is a view of the partition that one shared entry names. Switching that entry is a
single step of the catalog and moves all tables at once, forwards or back.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from galeforce.operators import anomalies as an
from galeforce.operators import summaries as sm
from galeforce.operators.cleaning import drop_bucket
from galeforce.session import scratch_path
from galeforce.sources.tables import INGEST_BATCH, append_table, ensure_namespace
from galeforce.spec import READINGS, SeriesSpec


def gold_tables(cleaned: DataFrame, spec: SeriesSpec = READINGS) -> dict[str, DataFrame]:
    """The four published tables of one run over cleaned readings.

    The readings are computed once, with their daily baseline, and stored in the
    shared folder. All four tables are read from there.
    """
    path = scratch_path(cleaned.sparkSession, "release-readings")
    drop_bucket(an.attach_daily_baseline(cleaned, spec)).write.parquet(path)
    based = cleaned.sparkSession.read.parquet(path)
    anomalies = an.exceeding(based, spec)
    return {
        "gold_daily_summary": sm.daily_summary(based, spec),
        "gold_overall_summary": sm.overall_summary(based, spec),
        "gold_anomalies": anomalies,
        "gold_anomaly_summary": an.anomaly_summary(anomalies, spec),
    }


class Releases:
    """Releases of a group of tables in one namespace, numbered from 1."""

    def __init__(self, spark: SparkSession, namespace: str) -> None:
        self.spark, self.namespace = spark, namespace
        self.made: dict[int, list[str]] = {}
        ensure_namespace(spark, self.pointer)
        if not spark.catalog.tableExists(self.pointer):
            self._switch(0, 0)

    @property
    def pointer(self) -> str:
        return f"{self.namespace}.current_release"

    def _switch(self, release: int, latest: int) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.pointer} AS SELECT {release} AS release, {latest} AS latest")

    def _store(self, name: str) -> str:
        return f"{self.namespace}.{name}_releases"

    def current(self) -> int:
        return self.spark.table(self.pointer).first().release

    def publish(self, tables: Mapping[str, DataFrame]) -> int:
        """Store all tables, then make them current together; returns the release's number.

        If a write fails, the earlier release stays current, and the next attempt
        takes the same number and replaces what the failed one has left.
        """
        number = self.spark.table(self.pointer).first().latest + 1
        for name, rows in tables.items():
            append_table(rows, self._store(name), batch_tag=str(number))
        for name, rows in tables.items():
            columns = ", ".join(f"`{c}`" for c in rows.columns)
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.namespace}.{name} AS SELECT {columns} FROM {self._store(name)} "
                           f"WHERE {INGEST_BATCH} = (SELECT CAST(release AS STRING) FROM {self.pointer})")
        self._switch(number, number)
        self.made[number] = list(tables)
        return number

    def restore(self, number: int) -> None:
        """Make a stored release current again. ``ValueError`` if there is none of that number."""
        latest = self.spark.table(self.pointer).first().latest
        stores = self.spark.sql(f"SHOW TABLES IN {self.namespace} LIKE '*_releases'").collect()
        held = [self.spark.sql(f"SHOW PARTITIONS {self.namespace}.{row.tableName} PARTITION ({INGEST_BATCH} = '{number}')").count()
                for row in stores]
        if not 1 <= number <= latest or not any(held):
            raise ValueError(f"release {number} is not stored")
        self._switch(number, latest)

    def drop_older(self) -> list[int]:
        """Delete the releases that this object has published and that are older than the current one."""
        older = [number for number in sorted(self.made) if number < self.current()]
        for number in older:
            for name in self.made.pop(number):
                self.spark.sql(f"ALTER TABLE {self._store(name)} DROP IF EXISTS PARTITION ({INGEST_BATCH} = '{number}')")
        return older
