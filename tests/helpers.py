"""Builders of small reading tables for unit tests."""

from __future__ import annotations

import datetime

from galeforce.spec import READING_SCHEMA

BASE = datetime.datetime(2022, 3, 1, 0, 0, 0)


def hour(h: float) -> datetime.datetime:
    return BASE + datetime.timedelta(hours=h)


def readings(spark, rows, lineage: bool = False):
    """Rows of (h, turbine, speed, direction, power[, ingested_h, file, line]); site is 1."""
    out = []
    for r in rows:
        h, turbine, speed, direction, power = r[:5]
        base = (None if h is None else hour(h), 1, turbine, speed, direction, power)
        if lineage:
            ing, src, line = r[5:8]
            base = base + (hour(ing), src, line)
        out.append(base)
    schema = READING_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " ")
    if lineage:
        schema += ", _ingested_at timestamp, _source_file string, _source_line int"
    return spark.createDataFrame(out, schema)


def by_time(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("turbine_id", "timestamp").collect()]
