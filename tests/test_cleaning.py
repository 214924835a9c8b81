"""De-duplication, filling and capping on small tables with known answers."""

from __future__ import annotations

import math
import random

import pytest
from helpers import by_time, hour, readings

from galeforce.operators import cleaning as cl


def test_copies_of_a_key_leave_one_row(spark):
    df = readings(spark, [(5, 8, 4.0, 30.0, 1.5)] * 3 + [(6, 8, 4.0, 30.0, 1.5), (5, 12, 6.0, 31.0, 2.5)])
    assert by_time(cl.dedup_latest(df), "turbine_id", "power_output") == [(8, 1.5), (8, 1.5), (12, 2.5)]


def test_latest_ingest_wins_then_file_then_line(spark):
    rows = [
        (0, 1, 1.0, 1.0, 1.0, 5, "a.csv", 9),
        (0, 1, 2.0, 2.0, 2.0, 6, "a.csv", 1),  # latest ingest
        (1, 1, 3.0, 3.0, 3.0, 5, "a.csv", 2),
        (1, 1, 4.0, 4.0, 4.0, 5, "b.csv", 1),  # same ingest, greater file
        (2, 1, 5.0, 5.0, 5.0, 5, "a.csv", 3),
        (2, 1, 6.0, 6.0, 6.0, 5, "a.csv", 4),  # same file, greater line
    ]
    out = cl.dedup_latest(readings(spark, rows, lineage=True))
    assert by_time(out, "power_output") == [(2.0,), (4.0,), (6.0,)]


def test_null_keys_group_together(spark):
    df = readings(spark, [(None, 1, 1.0, 1.0, 1.0), (None, 1, 1.0, 1.0, 1.0), (0, None, 1.0, 1.0, 1.0),
                          (0, None, 2.0, 1.0, 1.0)])
    assert cl.dedup_latest(df).count() == 2


def test_leading_and_trailing_gaps_take_the_nearest_value(spark):
    df = readings(spark, [(3, 6, None, 44.0, 1.0), (9, 6, 5.5, None, None), (70, 6, None, None, 8.0)])
    assert by_time(cl.impute_missing(df), "wind_speed", "wind_direction", "power_output") == [
        (5.5, 44.0, 1.0), (5.5, 44.0, 1.0), (5.5, 44.0, 8.0)]


def test_each_measure_is_filled_from_its_own_latest_value(spark):
    df = readings(spark, [(0, 3, 8.5, None, 1.25), (4, 3, None, 45.0, 0.75), (9, 3, 6.5, None, None), (11, 3, None, None, None)])
    assert by_time(cl.impute_missing(df), "wind_speed", "wind_direction", "power_output") == [
        (8.5, 45.0, 1.25), (8.5, 45.0, 0.75), (6.5, 45.0, 0.75), (6.5, 45.0, 0.75)]


def test_fill_crosses_days_and_long_gaps(spark):
    df = readings(spark, [(5, 1, 1.0, 1.0, 7.0), (30, 1, None, None, None), (300, 1, None, None, None),
                          (301, 1, 2.0, 2.0, None)])
    assert by_time(cl.forward_fill(df), "power_output") == [(7.0,)] * 4
    assert by_time(cl.backward_fill(df), "wind_speed") == [(1.0,), (2.0,), (2.0,), (2.0,)]


def test_measure_null_throughout_stays_null(spark):
    df = readings(spark, [(0, 1, 1.0, 1.0, None), (1, 1, 2.0, 2.0, None)])
    assert by_time(cl.impute_missing(df), "power_output") == [(None,), (None,)]


def _brute_fill(values, how):
    out = []
    for i, v in enumerate(values):
        if v is not None:
            out.append(v)
            continue
        earlier = [x for x in values[:i] if x is not None]
        later = [x for x in values[i + 1:] if x is not None]
        if how == "forward":
            out.append(earlier[-1] if earlier else None)
        elif how == "backward":
            out.append(later[0] if later else None)
        else:
            out.append(earlier[-1] if earlier else (later[0] if later else None))
    return out


@pytest.mark.parametrize("how", ["forward", "backward", "impute"])
def test_fill_matches_brute_force_on_random_series(spark, how):
    rng = random.Random(7)
    rows = []
    for turbine in (1, 2, 3):
        h = 0.0
        for _ in range(120):
            h += rng.choice([0.25, 1, 1, 1, 7, 30])
            power = None if rng.random() < 0.4 else round(rng.uniform(0, 15), 3)
            rows.append((h, turbine, 1.0, 1.0, power))
    df = readings(spark, rows)
    op = {"forward": cl.forward_fill, "backward": cl.backward_fill, "impute": cl.impute_missing}[how]
    got = by_time(op(df), "turbine_id", "power_output")
    want = []
    for turbine in (1, 2, 3):
        series = [r[4] for r in sorted(rows, key=lambda r: r[0]) if r[1] == turbine]
        want += [(turbine, v) for v in _brute_fill(series, how)]
    assert got == want


def test_cap_limits_power_to_three_deviations(spark):
    # sixteen readings with a mean of 5 and a deviation of 4
    df = readings(spark, [(h, 5, 9.0, 45.0, 20.0 if h == 6 else 4.0) for h in range(16)])
    powers = [p for (p,) in by_time(cl.cap_outliers(df), "power_output")]
    assert powers[6] == pytest.approx(17.0) and powers[:6] + powers[7:] == [4.0] * 15


def test_cap_leaves_single_reading_and_null_power_alone(spark):
    df = readings(spark, [(0, 1, 1.0, 1.0, 99.0), (0, 2, 1.0, 1.0, None), (1, 2, 1.0, 1.0, 3.0),
                          (2, 2, 1.0, 1.0, 5.0)])
    out = dict(((t, h), p) for t, h, p in by_time(cl.cap_outliers(df), "turbine_id", "timestamp", "power_output"))
    assert out[(1, hour(0))] == 99.0
    assert out[(2, hour(0))] is None


def test_null_turbine_gets_no_baseline_but_is_filled_as_its_own_series(spark):
    df = readings(spark, [(h, None, 1.0, 1.0, 3.0 if h else None) for h in range(12)] + [(12, None, 1.0, 1.0, 90.0)])
    out = cl.clean(df, repair=False)
    powers = [p for (p,) in by_time(out, "power_output")]
    assert powers[0] == 3.0
    assert powers[-1] == 90.0


def test_clean_keeps_one_row_per_key_and_fills_everything(spark):
    rows = [(h, t, 10.0, 180.0, None if h % 5 == 0 else 2.0 + t) for t in (1, 2) for h in range(48)]
    df = readings(spark, rows + [rows[0]])
    out = cl.clean(df)
    assert out.count() == 96
    assert out.filter("power_output IS NULL").count() == 0


def test_series_statistics_match_a_plain_aggregate(spark):
    rng = random.Random(3)
    rows = [(h, t, 1.0, 1.0, None if rng.random() < 0.3 else rng.uniform(0, 10)) for t in (1, 2) for h in range(200)]
    df = cl.impute_missing(readings(spark, rows))
    joined = cl.attach_series_baseline(df).groupBy("turbine_id").agg({"series_mean": "max", "series_std": "max"})
    plain = df.groupBy("turbine_id").agg({"power_output": "avg"}).join(
        df.groupBy("turbine_id").agg({"power_output": "stddev_samp"}), "turbine_id")
    got = {r[0]: (r[1], r[2]) for r in joined.select("turbine_id", "max(series_mean)", "max(series_std)").collect()}
    want = {r[0]: (r[1], r[2]) for r in plain.select("turbine_id", "avg(power_output)",
                                                      "stddev_samp(power_output)").collect()}
    for t in want:
        assert got[t][0] == pytest.approx(want[t][0], rel=1e-12)
        assert got[t][1] == pytest.approx(want[t][1], rel=1e-12)
