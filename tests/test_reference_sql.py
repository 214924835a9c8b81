"""Every job with reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest
from compare import compare, duck

from galeforce.plans import jobs
from galeforce.plans.reference_sql import REFERENCE_SQL

ORDERED = {"fleet_daily_power", "power_by_turbine", "anomaly_hotspots", "top_anomalies", "ordered_preview",
           "quarantine_by_rule", "site_daily_power"}

JOB_OF = {"table_scan": jobs.table_scan, "table_overwrite": jobs.table_overwrite}

# Jobs also checked on the data set with nulls, repeats and out-of-range values.
ODD_SUBSET = ["dedup_readings", "rule_tagging", "clean_repair", "detect_anomalies", "run_audit",
              "turbine_availability", "outage_episodes", "capacity_factors", "power_curve_deviation",
              "class_limits_refresh", "power_ramps", "start_stop_cycles", "wake_effects", "site_outages", "outage_losses"]


def _check(spark, data_dir, name):
    job = JOB_OF.get(name) or getattr(jobs, name)
    got = job(spark, data_dir).toPandas()
    want = duck(data_dir).execute(REFERENCE_SQL[name]).df()
    problems = compare(got, want, ordered=name in ORDERED)
    assert not problems, f"{name}: {problems}"


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, small_dir, name):
    _check(spark, small_dir, name)


@pytest.mark.parametrize("name", ODD_SUBSET)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)


def test_quarantine_is_the_failing_rows_with_their_tags(spark, small_dir):
    from pyspark.sql import functions as F

    got = jobs.quality_quarantine(spark, small_dir)
    assert got.filter(F.col("_quarantined_at").isNull()).count() == 0
    assert got.select("_quarantined_at").distinct().count() == 1
    sql = f"SELECT * FROM ({REFERENCE_SQL['rule_tagging']}) WHERE len(_failed_rules) > 0"
    problems = compare(got.drop("_quarantined_at").toPandas(), duck(small_dir).execute(sql).df())
    assert not problems, problems
