"""The incremental job: new keys only, upserts, recompute option, restart safety."""

from __future__ import annotations

import pytest
from helpers import readings
from pyspark.sql import functions as F

from galeforce.plans import incremental as inc
from galeforce.sources import tables

ORDER = ["_ingested_at", "_source_file", "_source_line"]


def _batch(spark, hours, power, ingested):
    rows = [(h, 1, 5.0, 90.0, power(h), ingested, "f.csv", int(h)) for h in hours]
    return readings(spark, rows, lineage=True)


def _counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_split_day_keeps_statistics_of_the_second_batch(spark):
    store = inc.IncrementalTables(tables.fresh_namespace(spark, "inc"))
    first = _batch(spark, range(12), lambda h: 1.0, 100)
    second = first.unionByName(_batch(spark, range(12, 24), lambda h: 3.0, 200))
    assert _counts(inc.incremental_run(spark, first, store, ORDER))["cleaned_readings"] == 12
    counts = _counts(inc.incremental_run(spark, second, store, ORDER))
    assert counts["cleaned_readings"] == 24
    day = inc.read_daily(spark, store).collect()
    assert len(day) == 1 and day[0]["record_count"] == 12 and day[0]["mean_power"] == 3.0
    again = _counts(inc.incremental_run(spark, second, store, ORDER))
    assert again == counts


def test_recompute_uses_the_merged_table(spark):
    store = inc.IncrementalTables(tables.fresh_namespace(spark, "inc"))
    first = _batch(spark, range(12), lambda h: 1.0, 100)
    second = first.unionByName(_batch(spark, range(12, 24), lambda h: 3.0, 200))
    inc.incremental_run(spark, first, store, ORDER)
    inc.incremental_run(spark, second, store, ORDER, recompute=True)
    day = inc.read_daily(spark, store).collect()
    assert day[0]["record_count"] == 24 and day[0]["mean_power"] == 2.0


def test_recompute_drops_anomalies_that_no_longer_qualify(spark):
    store = inc.IncrementalTables(tables.fresh_namespace(spark, "inc"))
    first = _batch(spark, range(10), lambda h: 9.0 if h == 9 else 1.0, 100)
    inc.incremental_run(spark, first, store, ORDER)
    assert spark.table(store.anomalies).count() == 1
    second = first.unionByName(_batch(spark, range(10, 24), lambda h: 9.0, 200))
    inc.incremental_run(spark, second, store, ORDER, recompute=True)
    assert spark.table(store.anomalies).filter(F.hour("timestamp") == 9).count() == 0


def test_restart_after_stop_ends_where_a_clean_run_ends(spark, monkeypatch):
    plain = inc.IncrementalTables(tables.fresh_namespace(spark, "inc"))
    retried = inc.IncrementalTables(tables.fresh_namespace(spark, "inc"))
    first = _batch(spark, range(12), lambda h: 1.0, 100)
    second = first.unionByName(_batch(spark, range(12, 30), lambda h: 2.0 + h % 3, 200))
    for store in (plain, retried):
        inc.incremental_run(spark, first, store, ORDER)
    upsert = inc.upsert_table

    def breaking_off(rows, table, *args):
        if table == retried.cleaned:
            raise InterruptedError
        return upsert(rows, table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(inc, "upsert_table", breaking_off)
        inc.incremental_run(spark, second, retried, ORDER)
    assert _counts(inc.incremental_run(spark, second, retried, ORDER)) == _counts(
        inc.incremental_run(spark, second, plain, ORDER))
