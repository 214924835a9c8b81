"""galeforce: wind-fleet telemetry on stock Apache Spark.

Readings arrive as CSV files, are checked against SQL rules, de-duplicated,
gap-filled and outlier-capped, and published as daily summaries, anomaly
lists and fleet reports. Every operator is a lazy ``DataFrame -> DataFrame``
function parameterised by a :class:`SeriesSpec`, so Catalyst plans the whole
chain and nothing passes through the Spark driver.
"""

from galeforce.spec import READINGS, READING_SCHEMA, SeriesSpec

__all__ = ["READINGS", "READING_SCHEMA", "SeriesSpec"]
