"""Ramps, cycles, neighbours, shared outages and power curves on small tables with known answers."""

from __future__ import annotations

import datetime

import pytest
from helpers import hour, readings

from galeforce.operators import dynamics, power_curves, uptime
from galeforce.sources.tables import read_readings

MARCH = datetime.date(2022, 3, 1)


def power(spark, values, turbine=1):
    return readings(spark, [(h, turbine, 6.0, 10.0, p) for h, p in values])


def test_ramps_reach_over_midnight_and_no_farther_than_four_hours(spark):
    values = [(19.9, 0.0), (20, 1.0), (23, 4.0), (24, 7.0), (27.5, 3.0), (80, 9.0), (81, None)]
    got = dynamics.power_ramps(power(spark, values)).orderBy("date").collect()
    assert [(r.date.day, r.max_rise_mw, r.max_fall_mw) for r in got] == [(1, 4.0, 0.0), (2, 6.0, 4.0), (4, 0.0, 0.0)]


def test_cycles_count_known_runs_in_the_month_they_begin(spark):
    on, off = 2.0, 0.5
    values = [(0, off), (1, on), (2, on), (3, off), (5, on), (6, off), (8.1, on), (745, None), (746, off), (747, on), (1500, off)]
    got = dynamics.start_stop_cycles(power(spark, values)).orderBy("month").collect()
    assert [(r.month.month, r.starts, r.short_stops) for r in got] == [(3, 3, 1), (4, 1, 1), (5, 0, 0)]


def test_neighbours_are_compared_at_equal_instants(spark):
    rows = [(0, 1, 5.0, 360.0, 2.0), (0, 2, 5.0, 29.9, 4.0), (0, 3, 5.0, None, 0.0), (1, 1, 5.0, 0.0, 1.0), (1, 2, 5.0, 30.0, None),
            (2, 1, 5.0, 90.0, 3.0)]
    got = dynamics.wake_effects(readings(spark, rows)).collect()
    assert {(r.turbine_id, r.other_turbine_id, r.sector, r.comparisons, r.relative_power) for r in got} == {
        (1, 2, 0, 1, 0.5), (1, 3, 0, 1, None), (2, 1, 0, 1, 2.0), (2, 3, 0, 1, None)}


def test_shared_outages_and_what_they_cost(spark):
    hours = {1: [0, 5], 2: [0, 1, 2, 5], 3: range(6)}
    rows = readings(spark, [(h, t, 5.0, 1.0, float(t)) for t, present in hours.items() for h in present] + [(3.5, 3, 5.0, 1.0, 9.0)])
    outages = uptime.outage_episodes(rows)
    (day,) = uptime.site_outages(outages, rows).collect()
    assert (day.date, day.max_down, day.peak_start, day.turbine_hours_down) == (MARCH, 2, hour(3), 6)
    assert day.share_down == pytest.approx(2 / 3)
    got = {r.turbine_id: (r.hours_missing, r.hours_estimated, r.lost_energy_mwh) for r in uptime.outage_losses(outages, rows).collect()}
    assert got == {1: (4, 4, 2.5 + 2.5 + 6.0 + 3.0), 2: (2, 2, 9.0)}


def test_an_outlier_does_not_widen_robust_limits(spark):
    values = [(h, 3.0 + h % 10 / 10) for h in range(100)] + [(200, 14.0)]
    (row,) = power_curves.robust_power_limits(power(spark, values)).collect()
    assert (row.bin_start, row.readings, row.median_power) == (6.0, 101, pytest.approx(3.5, abs=0.11))
    assert row.upper_limit - row.median_power == pytest.approx(3 * (row.upper_quartile - row.lower_quartile) / 1.349) and row.upper_limit < 5


def test_running_scores_start_again_after_an_alarm():
    assert list(power_curves.running_scores([2.0, 4.5, 1.0, -3.0, 1.0], 0.5, 5.0)) == [1.5, 5.5, 0.5, 0.0, 0.5]


def test_a_falling_yield_raises_an_alarm(spark):
    values = [(24 * d + h, 5.0 - (0.2 * (d - 30) if d > 30 else 0.0)) for d in range(45) for h in (1, 2)]
    falling = power(spark, values).unionByName(power(spark, [(h, 2.0) for h in range(72)], turbine=2))
    got = power_curves.yield_drift(falling).orderBy("turbine_id", "date").collect()
    first = [r for r in got if r.turbine_id == 1]
    assert len(first) == 45 and not any(r.alarm for r in first[:31]) and any(r.alarm for r in first[31:])
    assert first[0].shortfall_mw < 0 < first[-1].shortfall_mw
    assert {(r.shortfall_mw, r.drift_score, r.alarm) for r in got if r.turbine_id == 2} == {(0.0, 0.0, False)}
