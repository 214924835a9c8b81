"""Files that grow, and the small files that ingest leaves behind."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from galeforce.sources import compaction, growing_files, tables

HEADER = "timestamp,site_id,turbine_id,wind_speed,wind_direction,power_output"


def _line(hour: int, power: float = 1.0) -> str:
    return f"2025-01-01 {hour:02d}:00:00,1,1,5.0,90.0,{power}"


def _land(root: str, name: str, lines: list[str], end: str = "\n") -> None:
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write("\n".join(lines) + (end if lines else ""))


@pytest.fixture
def store(spark):
    namespace = tables.fresh_namespace(spark, "growing")
    return tempfile.mkdtemp(prefix="landing-"), f"{namespace}.readings", f"{namespace}.progress"


def _lines(spark, table):
    rows = spark.table(table).select("_source_file", "_source_line", "power_output", "landing_date").collect()
    return sorted((os.path.basename(r[0]), r[1], r[2], r[3].day) for r in rows)


def test_each_line_is_read_once_as_files_grow_shrink_and_change(spark, store):
    root, table, progress = store

    def run(day):
        return growing_files.ingest_appended_lines(spark, root, table, progress, datetime.date(2025, 1, day))

    _land(root, "s 1/a.csv", [HEADER, _line(0), _line(1)])
    _land(root, "s 1/b.csv", [HEADER, _line(0), "", _line(0)], end="")
    _land(root, "s 1/empty.csv", [])
    assert run(1) == 4
    assert run(2) == 0
    # The first line changes, which is not read again; an equal line is added, which is another reading.
    _land(root, "s 1/a.csv", [HEADER, _line(0, 9), _line(1), _line(1), _line(2)])
    _land(root, "s 1/b.csv", [HEADER])
    _land(root, "s 1/empty.csv", [HEADER, _line(5)])
    assert run(3) == 3
    _land(root, "s 1/b.csv", [HEADER, _line(7), _line(7), _line(7), _line(8)])
    assert run(4) == 1
    assert run(5) == 0
    assert _lines(spark, table) == [
        ("a.csv", 2, 1.0, 1), ("a.csv", 3, 1.0, 1), ("a.csv", 4, 1.0, 3), ("a.csv", 5, 1.0, 3),
        ("b.csv", 2, 1.0, 1), ("b.csv", 4, 1.0, 1), ("b.csv", 5, 1.0, 4), ("empty.csv", 2, 1.0, 3)]


def test_a_file_that_lands_with_an_old_time_is_read(spark, store):
    root, table, progress = store
    _land(root, "new.csv", [HEADER, _line(0)])
    assert growing_files.ingest_appended_lines(spark, root, table, progress) == 1
    _land(root, "old.csv", [HEADER, _line(1)])
    os.utime(os.path.join(root, "old.csv"), (946_684_800, 946_684_800))
    assert growing_files.ingest_appended_lines(spark, root, table, progress) == 1


@pytest.mark.parametrize("afterwards", ["same", "longer", "shorter"])
def test_a_run_that_broke_off_neither_loses_nor_repeats_lines(spark, store, monkeypatch, afterwards):
    root, table, progress = store
    _land(root, "a.csv", [HEADER, _line(0)])
    growing_files.ingest_appended_lines(spark, root, table, progress)
    _land(root, "a.csv", [HEADER, _line(0), _line(1)])

    def lost(*_):
        raise OSError("storage lost")

    with monkeypatch.context() as patch:
        patch.setattr(growing_files, "overwrite_table", lost)
        with pytest.raises(OSError):
            growing_files.ingest_appended_lines(spark, root, table, progress)
    _land(root, "a.csv", [HEADER, _line(0), _line(1), _line(2)][:{"same": 3, "longer": 4, "shorter": 1}[afterwards]])
    growing_files.ingest_appended_lines(spark, root, table, progress)
    _land(root, "a.csv", [HEADER, _line(0), _line(1), _line(2), _line(3)])
    growing_files.ingest_appended_lines(spark, root, table, progress)
    assert [line for _, line, _, _ in _lines(spark, table)] == [2, 3, 4, 5]


def _rows(spark, table):
    return sorted(map(str, spark.table(table).collect()))


def test_a_compaction_that_breaks_off_leaves_every_row_once(spark, store, monkeypatch):
    _, table, _ = store
    for batch in ("a", "b's"):
        tables.append_table(spark.range(40).selectExpr("id", "'x' AS name").repartition(4), table, batch_tag=batch)
    before = _rows(spark, table)
    run, switched = type(spark).sql, []

    def breaking_off(self, query, *args, **kwargs):
        if query.startswith("ALTER TABLE"):
            switched.append(query)
            if len(switched) == 2:
                raise OSError("catalog lost")
        return run(self, query, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "sql", breaking_off)
        with pytest.raises(OSError):
            compaction.compact_batches(spark, table)
    spark.catalog.refreshTable(table)
    assert _rows(spark, table) == before
    assert compaction.compact_batches(spark, table) == 1
    assert _rows(spark, table) == before
