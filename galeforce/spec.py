"""Description of a sensor time series: which columns are keys, time and measures."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class SeriesSpec:
    """Names the columns the operators work on.

    ``series`` identifies one sensor (a turbine at a site), ``time`` orders its
    readings, ``measures`` are the values that get filled, and ``target`` is the
    measure that is capped, summarised and scored. ``lineage`` orders copies of
    one reading from oldest to newest ingest.

    ``slices_per_day`` splits each series-day into that many equal time slices
    for the per-series work (filling, capping, daily baselines). One slice per
    day suits hourly or minute data; a sensor dense enough that one of its days
    would overload a task gets more slices, and results do not change.
    """

    series: tuple[str, ...] = ("site_id", "turbine_id")
    time: str = "timestamp"
    measures: tuple[str, ...] = ("wind_speed", "wind_direction", "power_output")
    target: str = "power_output"
    lineage: tuple[str, ...] = ("_ingested_at", "_source_file", "_source_line")
    slices_per_day: int = 1

    @property
    def key(self) -> tuple[str, ...]:
        """Natural key of a reading: the series plus the instant."""
        return (*self.series, self.time)

    @property
    def reading_columns(self) -> list[str]:
        """Key and measures in the order cleaned tables store them."""
        return [*self.series, self.time, *self.measures]


READINGS = SeriesSpec()

# Declared layout of a landed CSV file and of the raw table's reading columns.
READING_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("site_id", T.LongType(), True),
        T.StructField("turbine_id", T.IntegerType(), True),
        T.StructField("wind_speed", T.DoubleType(), True),
        T.StructField("wind_direction", T.DoubleType(), True),
        T.StructField("power_output", T.DoubleType(), True),
    ]
)

RAW_COLUMNS = [f.name for f in READING_SCHEMA.fields]
LINEAGE_COLUMNS = ["_ingested_at", "_source_file", "_source_line"]

# Timestamp layout of landed files; anything else parses to NULL.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Valid measure ranges, inclusive, as (column, low, high).
MEASURE_RANGES = (
    ("wind_speed", 0.0, 100.0),
    ("wind_direction", 0.0, 360.0),
    ("power_output", 0.0, 15.0),
)
