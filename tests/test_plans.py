"""The physical plans have the intended shape: JVM-only, one scan, no shrinking frames."""

from __future__ import annotations

from galeforce.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_runs_without_python_and_without_shrinking_frames(spark, small_dir):
    plan = jobs.clean_readings(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)
    assert "currentrow$(), unboundedfollowing$()" not in plan


def test_daily_summary_scans_once_and_reuses_the_bucket_shuffle(spark, small_dir):
    plan = _executed(jobs.daily_summary(spark, small_dir))
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
    assert "ReusedExchange" in final


def test_gate_filter_reaches_the_scan(spark, small_dir):
    plan = jobs.quality_valid(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(timestamp)" in plan


def test_a_hot_series_is_spread_over_many_tasks(spark):
    from helpers import readings
    from pyspark.sql import functions as F

    from galeforce.operators import cleaning as cl

    # One turbine, 40 days at six readings an hour, every fifth power missing.
    rows = [(i / 6, 1, 5.0, 90.0, None if i % 5 == 0 else float(i % 7)) for i in range(40 * 24 * 6)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = cl.clean(readings(spark, rows), keep_bucket=True)
        tasks = out.select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert tasks >= 3


def test_copies_collapse_before_the_shuffle(spark):
    from helpers import readings

    from galeforce.operators import cleaning as cl

    rows = [(0, 1, 1.0, 1.0, 1.0, 1, "a.csv", 2)] * 5000 + [(1, 1, 1.0, 1.0, 2.0, 1, "a.csv", 3)]
    deduped = cl.dedup_latest(readings(spark, rows, lineage=True))
    assert deduped.count() == 2
    plan = deduped._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan


def test_a_dense_day_is_spread_over_many_tasks_when_sliced(spark):
    import dataclasses

    from helpers import readings
    from pyspark.sql import functions as F

    from galeforce.operators import cleaning as cl
    from galeforce.spec import READINGS

    # One turbine, one day, a reading every five seconds.
    rows = [(i / 720, 1, 5.0, 90.0, None if i % 9 == 0 else float(i % 11)) for i in range(24 * 720)]
    sliced = dataclasses.replace(READINGS, slices_per_day=48)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = cl.clean(readings(spark, rows), sliced, keep_bucket=True)
        tasks = out.select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert tasks >= 3


def _new_shuffles(df) -> int:
    return _executed(df).split("== Initial Plan ==")[0].count("- Exchange hashpartitioning")


def test_readings_are_shuffled_once_for_deduplication_and_filling(spark, small_dir):
    # The other shuffle is that of the small table of days.
    for job in (jobs.impute_missing, jobs.backward_fill, jobs.clean_readings):
        assert _new_shuffles(job(spark, small_dir)) == 2, job.__name__


def test_deduplication_and_filling_share_one_sort(spark, small_dir):
    for job in (jobs.impute_missing, jobs.backward_fill, jobs.clean_readings):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "SortAggregate" not in plan, job.__name__
        assert plan.split("REPARTITION_BY_COL")[0].count("- Sort [_bucket") == 1, job.__name__


def test_the_tables_of_a_release_do_not_repeat_the_cleaning(spark, small_dir):
    from galeforce.plans.releases import gold_tables

    tables = gold_tables(jobs.cleaned(spark, small_dir, keep_bucket=True))
    for name, rows in tables.items():
        assert "Window" not in rows._jdf.queryExecution().executedPlan().toString(), name


def test_ramps_and_cycles_compare_no_reading_with_its_whole_frame(spark, small_dir):
    for job in (jobs.power_ramps, jobs.start_stop_cycles):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "specifiedwindowframe(RangeFrame, -" not in plan, job.__name__
        assert "1, unboundedfollowing$()" not in plan, job.__name__


def test_readings_stored_in_buckets_are_cleaned_without_another_shuffle(spark, small_dir):
    from galeforce.operators import cleaning as cl
    from galeforce.sources.tables import fresh_namespace, read_readings

    raw = read_readings(spark, small_dir)
    table = cl.store_in_buckets(raw, f"{fresh_namespace(spark, 'buckets')}.readings")
    cleaned = cl.clean(table)
    assert sorted(map(str, cleaned.collect())) == sorted(map(str, cl.clean(raw).collect()))
    assert _new_shuffles(cleaned) == 1  # that of the small table of days


def test_many_readings_are_stored_in_more_parts(spark, small_dir, monkeypatch):
    from galeforce.operators import cleaning as cl
    from galeforce.sources.tables import fresh_namespace, read_readings

    monkeypatch.setattr(cl, "ROWS_PER_PART", 100)
    name = f"{fresh_namespace(spark, 'buckets')}.readings"
    raw = read_readings(spark, small_dir).limit(5000)
    cl.store_in_buckets(raw, name)
    assert spark.sql(f"DESCRIBE EXTENDED {name}").where("col_name = 'Num Buckets'").first().data_type == "50"


def test_shuffles_start_with_many_parts_whatever_the_session_sets(spark):
    from galeforce.session import configure

    parts = configure(spark).conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
    assert int(parts) >= 200


def test_outage_losses_repeat_no_cleaning(spark, small_dir):
    plan = jobs.outage_losses(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "_bucket" not in plan


def test_only_failing_rows_are_searched_for_the_rules_they_break(spark, small_dir):
    plan = jobs.quality_quarantine(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Filter (size(" not in plan
