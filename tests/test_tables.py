"""Overwrite, append with added columns, upsert and new-key detection."""

from __future__ import annotations

import pytest
from helpers import hour, readings
from pyspark.sql import functions as F

from galeforce.sources import tables

KEYS = ["site_id", "turbine_id", "timestamp"]


def day_of():
    return F.to_date("timestamp")


def _rows(spark, hours, power=1.0):
    return readings(spark, [(h, 1, 1.0, 1.0, power) for h in hours])


def test_overwrite_is_idempotent_and_replaces_schema(spark):
    ns = tables.fresh_namespace(spark, "t")
    df = _rows(spark, range(30))
    tables.overwrite_table(df, f"{ns}.r")
    assert tables.overwrite_table(df, f"{ns}.r").count() == 30
    replaced = tables.overwrite_table(df.select("timestamp"), f"{ns}.r")
    assert replaced.columns == ["timestamp"]


def test_append_creates_then_widens(spark):
    t = f"{tables.fresh_namespace(spark, 't')}.raw"
    tables.append_table(_rows(spark, range(3)), t)
    tables.append_table(_rows(spark, range(2)).withColumn("_run", F.lit("second")), t)
    out = spark.table(t)
    assert out.count() == 5
    assert out.filter("_run = 'second'").count() == 2
    assert out.filter("_run IS NULL").count() == 3


def test_upsert_replaces_matching_keys_and_inserts_the_rest(spark):
    t = f"{tables.fresh_namespace(spark, 't')}.readings"
    tables.upsert_table(_rows(spark, [3, 30, 31], 0.5), t, KEYS, "event_date", day_of())
    tables.upsert_table(_rows(spark, [30, 55], 7.5), t, KEYS, "event_date", day_of())
    powers = [r["power_output"] for r in spark.table(t).orderBy("timestamp").collect()]
    assert powers == [0.5, 7.5, 0.5, 7.5]


def test_upsert_writes_few_files_whatever_the_number_of_tasks(spark):
    t = f"{tables.fresh_namespace(spark, 't')}.readings"
    for power in (1.0, 2.0):
        rows = _rows(spark, range(480), power).repartition(40)
        tables.upsert_table(rows, t, KEYS, "event_date", day_of())
        files = spark.table(t).select("event_date", F.input_file_name().alias("f")).distinct().groupBy("event_date").count()
        assert files.count() == 20 and files.agg(F.max("count")).first()[0] <= tables.FILES_PER_PARTITION


def test_upsert_rewrites_only_partitions_with_replaced_rows(spark):
    t = f"{tables.fresh_namespace(spark, 't')}.readings"

    def files():
        return {r[0] for r in spark.table(t).select(F.input_file_name()).distinct().collect()}

    tables.upsert_table(_rows(spark, [3, 30]), t, KEYS, "event_date", day_of())
    before = files()
    tables.upsert_table(_rows(spark, [4, 30], 2.0), t, KEYS, "event_date", day_of())
    kept = before & files()
    assert len(kept) == 1 and "event_date=" in min(kept)
    assert [r.power_output for r in spark.table(t).orderBy("timestamp").collect()] == [1.0, 2.0, 2.0]


def test_upsert_never_matches_null_keys(spark):
    t = f"{tables.fresh_namespace(spark, 't')}.readings"
    nulls = readings(spark, [(None, 1, 1.0, 1.0, 1.0)])
    tables.upsert_table(nulls, t, KEYS, "event_date", day_of())
    tables.upsert_table(nulls, t, KEYS, "event_date", day_of())
    assert spark.table(t).count() == 2


def test_upsert_rejects_repeated_source_keys_and_leaves_target(spark):
    t = f"{tables.fresh_namespace(spark, 't')}.readings"
    tables.upsert_table(_rows(spark, range(5)), t, KEYS, "event_date", day_of())
    with pytest.raises(ValueError, match="repeats a key"):
        tables.upsert_table(_rows(spark, [1, 1]), t, KEYS, "event_date", day_of())
    assert spark.table(t).count() == 5


def test_new_records_are_those_with_unseen_keys(spark):
    t = f"{tables.fresh_namespace(spark, 't')}.readings"
    assert tables.new_records(_rows(spark, [8]), t, KEYS).count() == 1  # no table yet
    tables.upsert_table(_rows(spark, [8, 33]), t, KEYS, "event_date", day_of())
    found = tables.new_records(_rows(spark, [8, 9, 33, 90], 4.0), t, KEYS).orderBy("timestamp").collect()
    assert [r["timestamp"] for r in found] == [hour(9), hour(90)]


def test_new_records_stay_the_same_when_the_table_changes(spark):
    t = f"{tables.fresh_namespace(spark, 't')}.readings"
    tables.upsert_table(_rows(spark, [8]), t, KEYS, "event_date", day_of())
    batch = _rows(spark, [8, 9]).unionByName(readings(spark, [(None, 1, 1.0, 1.0, 1.0)]))
    found = tables.new_records(batch, t, KEYS)
    tables.upsert_table(_rows(spark, [9]), t, KEYS, "event_date", day_of())
    assert {r.timestamp for r in found.collect()} == {hour(9), None}


def test_failed_overwrite_keeps_the_old_rows(spark):
    t = f"{tables.fresh_namespace(spark, 't')}.r"
    tables.overwrite_table(_rows(spark, range(7)), t)
    with pytest.raises(Exception, match="broken on purpose"):
        tables.overwrite_table(_rows(spark, range(3)).withColumn("x", F.raise_error(F.lit("broken on purpose"))), t)
    assert spark.table(t).count() == 7


def test_replayed_batch_replaces_its_own_partition(spark):
    t = f"{tables.fresh_namespace(spark, 't')}.raw"
    tables.append_table(_rows(spark, range(4)), t, batch_tag="s-000000000000")
    tables.append_table(_rows(spark, range(3)), t, batch_tag="s-000000000001")
    tables.append_table(_rows(spark, range(3)), t, batch_tag="s-000000000001")
    assert spark.table(t).count() == 7
    tables.append_table(_rows(spark, range(2)).withColumn("_run", F.lit("x")), t)
    out = spark.table(t)
    assert out.count() == 9
    assert out.filter("_run = 'x'").count() == 2
