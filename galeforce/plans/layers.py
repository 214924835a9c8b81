"""Silver and gold refreshes: recompute the published tables in full from the raw table.

Late readings are handled by recomputing, so a late row is never dropped and
may change earlier days. Every write replaces the table's rows and schema, so
running a refresh twice leaves the same tables, apart from the quarantine
time, which is that of the latest run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeforce.operators import anomalies as an
from galeforce.operators import cleaning as cl
from galeforce.operators import quality as q
from galeforce.operators import summaries as sm
from galeforce.sources.tables import append_table, overwrite_table
from galeforce.spec import LINEAGE_COLUMNS, RAW_COLUMNS, READINGS, SeriesSpec

POWER_PRESENT = ("power_output_present", "power_output IS NOT NULL")


@dataclass(frozen=True)
class LayerTables:
    """Names of the tables of one deployment, all in one namespace."""

    namespace: str

    def name(self, table: str) -> str:
        return f"{self.namespace}.{table}"

    @property
    def bronze(self) -> str:
        return self.name("bronze_readings")

    @property
    def quarantine(self) -> str:
        return self.name("silver_quarantine")

    @property
    def cleaned(self) -> str:
        return self.name("silver_cleaned_readings")

    @property
    def dropped(self) -> str:
        return self.name("silver_dropped_rows")

    @property
    def daily(self) -> str:
        return self.name("gold_daily_summary")

    @property
    def overall(self) -> str:
        return self.name("gold_overall_summary")

    @property
    def anomalies(self) -> str:
        return self.name("gold_anomalies")

    @property
    def anomaly_summary(self) -> str:
        return self.name("gold_anomaly_summary")

    @property
    def all(self) -> list[str]:
        return [self.bronze, self.quarantine, self.cleaned, self.daily, self.overall, self.anomalies,
                self.anomaly_summary]


@dataclass
class SilverResult:
    cleaned: DataFrame
    dropped: dict[str, int]


def silver_refresh(raw: DataFrame, rules: Sequence[q.Rule], tables: LayerTables, keep_lineage: bool = False,
                   expectations: Sequence[tuple[str, str]] = (), spec: SeriesSpec = READINGS) -> SilverResult:
    """Gate the raw readings, write the quarantine, clean the valid rows and write them.

    Rules are resolved against the raw schema before anything is written. With
    ``keep_lineage`` both tables keep the lineage columns (the cleaned table
    those of each key's surviving copy). ``expectations`` are ``(name, sql)``
    pairs applied to the cleaned rows; failing rows are dropped, and their number
    is appended to the table of dropped rows under the expectation's name.
    """
    lineage = [c for c in LINEAGE_COLUMNS if c in raw.columns]
    gated = raw.select(*RAW_COLUMNS, *lineage)
    q.check_rules(gated, rules)

    quarantine = q.quarantined_rows(gated if keep_lineage else gated.select(*RAW_COLUMNS), rules)
    overwrite_table(quarantine, tables.quarantine)

    valid = q.valid_rows(gated, rules)
    cleaned = cl.clean_with_lineage(valid, spec) if keep_lineage else cl.clean(valid, spec)
    observations = []
    for name, constraint in expectations:
        cleaned, obs = q.expect_or_drop(cleaned, name, constraint)
        observations.append((name, obs))
    stored = overwrite_table(cleaned, tables.cleaned)
    dropped = {name: int(obs.get[name]) for name, obs in observations}
    if dropped:
        counts = raw.sparkSession.createDataFrame(list(dropped.items()), "expectation string, dropped_rows long")
        append_table(counts.withColumn("recorded_at", F.current_timestamp()), tables.dropped)
    return SilverResult(stored, dropped)


def gold_refresh(spark: SparkSession, tables: LayerTables, spec: SeriesSpec = READINGS) -> DataFrame:
    """Publish the daily and overall summaries, the anomalies and their summary.

    The anomaly summary is computed from the stored anomalies, not recomputed.
    Returns ``table_name, row_count`` of the four tables afterwards.
    """
    cleaned = spark.table(tables.cleaned)
    overwrite_table(sm.daily_summary(cleaned, spec), tables.daily)
    overwrite_table(sm.overall_summary(cleaned, spec), tables.overall)
    overwrite_table(an.detect_anomalies(cleaned, spec), tables.anomalies)
    overwrite_table(an.anomaly_summary(spark.table(tables.anomalies), spec), tables.anomaly_summary)
    return table_counts(spark, [tables.daily, tables.overall, tables.anomalies, tables.anomaly_summary])


def table_counts(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """``table_name, row_count`` for each table; counts come from the stored files."""
    parts = [
        spark.table(n).groupBy().count().selectExpr(f"'{n.split('.')[-1]}' AS table_name", "count AS row_count")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
