"""Daily and overall statistics, z-scores, anomalies and reports."""

from __future__ import annotations

import datetime

import pytest
from helpers import readings

from galeforce.operators import anomalies as an
from galeforce.operators import reports as rp
from galeforce.operators import summaries as sm


def test_daily_statistics_leave_missing_power_out(spark):
    df = readings(spark, [(6, 4, 8.0, 10.0, 2.5), (7, 4, 9.0, 20.0, 7.0), (9, 4, 3.0, 30.0, 1.0), (11, 4, 5.0, 5.0, None),
                          (40, 4, 5.0, 5.0, None)])
    rows = [tuple(r)[2:] for r in sm.daily_summary(df).orderBy("date").collect()]
    assert rows == [(datetime.date(2022, 3, 1), 1.0, 7.0, 3.5, 3), (datetime.date(2022, 3, 2), None, None, None, 0)]


def test_days_are_utc_calendar_days(spark):
    df = readings(spark, [(23, 1, 1.0, 1.0, 1.0), (24, 1, 1.0, 1.0, 1.0)])
    assert sm.daily_summary(df).count() == 2


def test_overall_statistics_per_turbine(spark):
    df = readings(spark, [(2, 9, 5.0, 1.0, 2.0), (90, 9, 5.0, 1.0, 4.0), (400, 9, 5.0, 1.0, 9.0), (2, 11, 5.0, 1.0, 6.5)])
    got = {r["turbine_id"]: (r["min_power"], r["max_power"], r["mean_power"], r["std_power"], r["total_records"])
           for r in sm.overall_summary(df).collect()}
    assert got == {9: (2.0, 9.0, 5.0, 3.6056, 3), 11: (6.5, 6.5, 6.5, None, 1)}


def test_outlying_reading_is_flagged_with_its_score(spark):
    df = readings(spark, [(2 * h, 3, 7.0, 90.0, 14.0 if h == 4 else 6.0) for h in range(8)])
    found = an.detect_anomalies(df).select("daily_mean", "daily_std", "z_score", "deviation_mw").collect()
    assert [tuple(r) for r in found] == [(7.0, 2.8284, 2.4749, 7.0)]


@pytest.mark.parametrize("n, z, flagged", [(5, 1.7889, False), (6, 2.0412, True)])
def test_day_needs_six_readings_to_flag(spark, n, z, flagged):
    df = readings(spark, [(h, 1, 1.0, 1.0, 0.0) for h in range(n - 1)] + [(n - 1, 1, 1.0, 1.0, 1.0)])
    scores = an.daily_zscore(df).filter("power_output = 1.0").collect()
    assert scores[0]["z_score"] == z
    assert (an.detect_anomalies(df).count() == 1) is flagged


def test_null_keys_are_never_scored(spark):
    df = readings(spark, [(h, None, 1.0, 1.0, 0.0) for h in range(9)] + [(9, None, 1.0, 1.0, 9.0)])
    assert an.detect_anomalies(df).count() == 0


def test_anomaly_summary_uses_signed_deviation(spark):
    rows = [(h, 1, 1.0, 1.0, 5.0) for h in range(10)] + [(10, 1, 1.0, 1.0, 50.0)]
    rows += [(24 + h, 1, 1.0, 1.0, 5.0) for h in range(10)] + [(34, 1, 1.0, 1.0, -40.0)]
    summary = an.anomaly_summary(an.detect_anomalies(readings(spark, rows))).collect()
    assert summary[0]["anomaly_count"] == 2
    assert abs(summary[0]["avg_deviation_mw"]) < 1.0


def test_fleet_mean_is_unweighted_and_ordered(spark):
    rows = [(h, 1, 1.0, 1.0, 1.0) for h in range(20)] + [(0, 2, 1.0, 1.0, 3.0)] + [(25, 1, 1.0, 1.0, 2.0)]
    fleet = rp.fleet_daily_power(sm.daily_summary(readings(spark, rows))).collect()
    assert [r["date"] for r in fleet] == sorted(r["date"] for r in fleet)
    assert fleet[0]["avg_mean_power"] == 2.0
    assert fleet[0]["total_readings"] == 21


def test_top_anomalies_break_ties_by_key_and_time(spark):
    rows = []
    for t in (2, 1):
        rows += [(h, t, 1.0, 1.0, 0.0) for h in range(9)] + [(9, t, 1.0, 1.0, 1.0)]
    top = rp.top_anomalies(an.detect_anomalies(readings(spark, rows)), k=1).collect()
    assert top[0]["turbine_id"] == 1


def test_column_profile_is_numeric(spark):
    df = readings(spark, [(0, 1, 1.0, 10.0, 2.0), (1, 3, 3.0, 20.0, None)])
    prof = {r["column_name"]: r for r in sm.column_profile(df, ["turbine_id", "power_output"]).collect()}
    assert (prof["turbine_id"]["count"], prof["turbine_id"]["mean"], prof["turbine_id"]["max"]) == (2, 2.0, 3.0)
    assert prof["power_output"]["stddev"] is None


def test_distinct_series_counts_null_as_a_value(spark):
    df = readings(spark, [(0, None, 1.0, 1.0, 1.0), (1, None, 1.0, 1.0, 1.0), (0, 5, 1.0, 1.0, 1.0)])
    assert sm.distinct_series_count(df, "input").first()["series_count"] == 2


def test_superseded_rows_are_not_exact_repeats(spark):
    rows = [
        (0, 1, 1.0, 1.0, 1.0, 5, "a.csv", 2), (0, 1, 1.0, 1.0, 1.0, 5, "a.csv", 2),  # an exact repeat
        (1, 1, 1.0, 1.0, 2.0, 5, "a.csv", 3), (1, 1, 1.0, 1.0, 2.0, 8, "a.csv", 3),  # the line ingested again
        (2, 1, 1.0, 1.0, 3.0, 5, "a.csv", 4), (2, 1, 1.0, 1.0, 4.0, 9, "b.csv", 2),  # a correction
    ]
    got = sm.ingest_duplicates(readings(spark, rows, lineage=True)).orderBy("_source_file").collect()
    assert [tuple(r) for r in got] == [("a.csv", 5, 2, 2), ("b.csv", 1, 0, 0)]
