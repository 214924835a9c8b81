"""Availability, outages, yield, power curves and rule files on small tables with known answers."""

from __future__ import annotations

import datetime

import pytest
from helpers import hour, readings
from pyspark.sql import functions as F

from galeforce.operators import anomalies, summaries, uptime
from galeforce.sources.rule_files import load_rule_file, read_rule_files


def test_silent_days_are_listed_up_to_the_fleets_last_day(spark):
    rows = [(0, 1, 5.0, 1.0, 2.0), (0.5, 1, 5.0, 1.0, 2.5), (3, 1, 5.0, 1.0, None), (50, 1, 5.0, 1.0, 3.0),
            (30, 2, 5.0, 1.0, None)]
    last = F.lit(datetime.date(2022, 3, 4))
    got = uptime.daily_availability(readings(spark, rows), last).orderBy("turbine_id", "date").collect()
    assert [(r.turbine_id, r.date.day, r.hours_present) for r in got] == [
        (1, 1, 1), (1, 2, 0), (1, 3, 1), (1, 4, 0), (2, 2, 0), (2, 3, 0), (2, 4, 0)]
    assert got[0].availability == pytest.approx(1 / 24)


def test_outages_lie_between_hours_with_readings(spark):
    rows = [(h, 1, None, None, None) for h in (20.75, 21.0, 21.5, 27.25, 28)] + [(4, 2, None, None, None)]
    got = uptime.outage_episodes(readings(spark, rows)).collect()
    assert [(r.outage_start, r.outage_end, r.hours_missing) for r in got] == [(hour(22), hour(27), 5)]


def test_capacity_factor_follows_the_entry_in_force(spark):
    rows = [(0, 1, None, None, 1.0), (0.5, 1, None, None, 3.0), (1, 1, None, None, 4.0), (2, 1, None, None, 5.0)]
    entries = [(1, 1, 1, hour(1), 99.0), (2, 1, 1, hour(1), 8.0), (3, 1, 1, hour(2), None), (4, 1, 2, hour(0), 1.0)]
    register = spark.createDataFrame(
        entries, "register_id long, site_id long, turbine_id int, in_force_from timestamp, rated_power double")
    (got,) = uptime.capacity_factors(readings(spark, rows), register).collect()
    assert (got.month, got.hours_present, got.energy_mwh) == (datetime.date(2022, 3, 1), 3, 11.0)
    assert got.capacity_factor == 0.5


def test_power_curve_lists_the_reading_off_its_bin(spark):
    rows = [(h, 1, 7.1, None, 3.0 + h % 2 / 10) for h in range(12)] + [(20, 1, 7.4, None, 0.2)]
    rows += [(h, 1, 7.5, None, 6.6) for h in range(30, 40)] + [(50, 1, 7.2, None, None), (51, 1, None, None, 9.0)]
    (got,) = anomalies.power_curve_deviation(readings(spark, rows)).collect()
    assert got.timestamp == hour(20) and got.expected_power == pytest.approx(36.8 / 13) and got.z_score < -3


def test_restated_days_compare_nulls_and_skip_new_days(spark):
    schema = ("site_id long, turbine_id int, date string, min_power double, max_power double, mean_power double, "
              "record_count long")
    before = [(1, 1, "a", 1.0, 2.0, 1.5, 9), (1, 1, "b", None, None, None, 0), (1, 1, "c", None, None, None, 0)]
    after = [(1, 1, "a", 1.0 + 1e-9, 2.0, 1.5, 9), (1, 1, "b", 1.0, 1.0, 1.0, 0), before[2], (1, 1, "d", 1.0, 1.0, 1.0, 1)]
    got = summaries.restated_days(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)).collect()
    assert [(r.date, r.mean_before, r.mean_after) for r in got] == [("b", None, 1.0)]


def test_rule_files_bind_by_header_and_keep_quoted_text(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        'description,constraint,name\n"says ""hi"",\nthen more"," a > 1 ",\tÉole \n,a > 2,# off\nx,,empty\n,b IN (1),last\n',
        encoding="utf-8")
    (tmp_path / "none.csv").write_text("name,constraint,description\n#x,a,b\n")
    got = read_rule_files(spark, [f"{tmp_path}/one.csv", f"{tmp_path}/none.csv"]).orderBy("position").collect()
    assert [tuple(r) for r in got] == [("one.csv", 1, "Éole", "a > 1", 'says "hi",\nthen more'),
                                       ("one.csv", 2, "last", "b IN (1)", "")]
    assert [r.name for r in load_rule_file(spark, f"{tmp_path}/one.csv")] == ["Éole", "last"]
    with pytest.raises(ValueError, match="none.csv"):
        load_rule_file(spark, f"{tmp_path}/none.csv")
