"""Cutting days into time slices changes the partitioning, never the results."""

from __future__ import annotations

import dataclasses

import pytest
from compare import compare

from galeforce.operators import anomalies as an
from galeforce.operators import cleaning as cl
from galeforce.sources.tables import read_readings
from galeforce.spec import READINGS

SLICED = dataclasses.replace(READINGS, slices_per_day=24)


def _same(a, b):
    problems = compare(a.toPandas(), b.toPandas())
    assert not problems, problems


def test_repair_with_null_instants_does_not_depend_on_slicing(spark, small_dir):
    raw = read_readings(spark, small_dir)
    _same(cl.clean(raw, SLICED, repair=True), cl.clean(raw, READINGS, repair=True))


@pytest.mark.parametrize("slices", [1, 2, 5, 24])
def test_constant_power_is_never_anomalous_or_capped(spark, slices):
    from helpers import readings

    spec = dataclasses.replace(READINGS, slices_per_day=slices)
    rows = [(h / 7, t, 5.0, 5.0, 0.1 * t + 0.7) for t in range(1, 13) for h in range(500)]
    df = readings(spark, rows)
    assert an.detect_anomalies(df, spec).count() == 0
    capped = cl.fill_bucketed(cl.with_bucket(df, spec), spec, "impute", n_std=3.0, flag_capped="_capped")
    assert capped.filter("_capped").count() == 0
