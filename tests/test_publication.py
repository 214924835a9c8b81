"""Gapless replacement, releases, versions, cleaning with history, and silence alerts."""

from __future__ import annotations

import datetime
import random
import threading

import pytest
from helpers import hour, readings
from pyspark.sql import functions as F

from galeforce.operators import cleaning, summaries
from galeforce.plans.releases import Releases
from galeforce.plans.versions import figures_at, publish_version, versions
from galeforce.sources import tables
from galeforce.streaming import silence


def test_readers_always_find_a_complete_table(spark):
    name = f"{tables.fresh_namespace(spark, 'gapless')}.numbers"
    tables.overwrite_table(spark.range(10), name)
    seen, stop = [], threading.Event()

    def poll():
        reader = spark.newSession()
        while not stop.is_set():
            try:
                seen.append(reader.table(name).count())
            except Exception as error:  # any failure counts
                seen.append(str(error))

    reader = threading.Thread(target=poll)
    reader.start()
    for size in (20, 30, 40, 50):
        tables.overwrite_table(spark.range(size), name)
    stop.set()
    reader.join()
    assert seen and set(seen) <= {10, 20, 30, 40, 50}, set(seen)
    assert len(tables.unused_versions(spark, name)) == 4
    assert tables.overwrite_table(spark.range(60), name, keep_seconds=0).count() == 60
    assert len(tables.unused_versions(spark, name)) == 0


def test_a_plain_table_becomes_the_first_version(spark):
    name = f"{tables.fresh_namespace(spark, 'gapless')}.numbers"
    spark.range(3).write.saveAsTable(name)
    assert tables.overwrite_table(spark.range(5), name).count() == 5
    (old,) = tables.unused_versions(spark, name)
    assert spark.table(old).count() == 3


def test_tables_of_a_release_move_together(spark):
    releases = Releases(spark, tables.fresh_namespace(spark, "release"))

    def publish(n, broken=False):
        bad = F.when(F.col("id") >= 0, F.raise_error(F.lit("broken on purpose"))) if broken else F.col("id")
        return releases.publish({"a": spark.range(n), "b": spark.range(2 * n).withColumn("id", bad.cast("long"))})

    def found():
        return releases.current(), *(spark.table(f"{releases.namespace}.{name}").count() for name in "ab")

    assert (publish(1), found()) == (1, (1, 1, 2))
    assert (publish(2), found()) == (2, (2, 2, 4))
    with pytest.raises(Exception, match="broken on purpose"):
        publish(3, broken=True)
    assert found() == (2, 2, 4)
    assert (publish(4), found()) == (3, (3, 4, 8))
    releases.restore(1)
    assert found() == (1, 1, 2)
    releases.restore(2)
    assert releases.drop_older() == [1] and found() == (2, 2, 4)
    with pytest.raises(ValueError, match="release 1"):
        releases.restore(1)
    assert Releases(spark, releases.namespace).publish({"a": spark.range(7), "b": spark.range(7)}) == 4


def test_versions_give_back_every_publication(spark):
    table = f"{tables.fresh_namespace(spark, 'versions')}.daily"
    days = [datetime.datetime(2022, 4, d) for d in (1, 2, 3)]
    states = [[(0, 1.0), (30, 2.0)], [(0, 1.0), (30, 2.5)], [(0, 1.0), (30, 2.5), (60, None)]]
    published = [summaries.daily_summary(readings(spark, [(h, 1, 1.0, 1.0, p) for h, p in state])) for state in states]
    for at, daily in zip(days, published):
        publish_version(daily, table, at)
    publish_version(published[2], table, days[2])  # repeated after a crash
    assert [(r.date.day, r.valid_from.day, r.valid_to and r.valid_to.day) for r in
            versions(spark, table).orderBy("date", "valid_from").collect()] == [(1, 1, None), (2, 1, 2), (2, 2, None), (3, 3, None)]
    for at, daily in zip(days, published):
        assert sorted(map(str, figures_at(spark, table, at).collect())) == sorted(map(str, daily.collect()))


def silences(instants, latest):
    ordered = sorted(set(instants))
    found = [(a, b) for a, b in zip(ordered, ordered[1:]) if b - a > 6]
    return found + [(ordered[-1], None)] * (latest - ordered[-1] > 6)


@pytest.mark.parametrize("seed", range(3))
def test_alerts_do_not_depend_on_the_order_of_arrival(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.choice([0, 40, 80]) + rng.choice(range(40)) / 2, turbine) for turbine in (1, 2, 3) for _ in range(14)]
    rows += [(70, 1), (70, 1), (106.0, 2)]
    rng.shuffle(rows)
    marks = None
    for at in range(0, len(rows), 9):
        batch = readings(spark, [(h, t, None, None, None) for h, t in rows[at:at + 9]])
        for _ in range(2):  # a batch processed twice changes nothing
            marks = silence.merged_marks(marks, batch).checkpoint()
    got = {(r.turbine_id, r.silent_since, r.resumed_at) for r in silence.standing_alerts(marks).collect()}
    latest = max(h for h, _ in rows)
    assert got == {(t, hour(a), b and hour(b)) for t in (1, 2, 3) for a, b in silences([h for h, x in rows if x == t], latest)}


def test_a_stopped_stream_goes_on_where_it_ended(spark, tmp_path):
    table = f"{tables.fresh_namespace(spark, 'silence')}.marks"
    folder, checkpoint = str(tmp_path / "readings"), str(tmp_path / "checkpoint")

    def arrive(*hours):
        readings(spark, [(h, 1, None, None, None) for h in hours]).write.mode("append").parquet(folder)
        return [(r.silent_since, r.resumed_at) for r in
                silence.watch_silence(silence.readings_stream(spark, folder, 1), table, checkpoint).orderBy("silent_since").collect()]

    assert arrive(0, 1, 20) == [(hour(1), hour(20))]
    assert arrive(10, 40) == [(hour(1), hour(10)), (hour(10), hour(20)), (hour(20), hour(40))]
    assert arrive(5, 15, 15) == [(hour(20), hour(40))]
