"""Lenient CSV reads, line parsing and malformed-line triage on made-up files."""

from __future__ import annotations

import os
import tempfile

import pytest

from galeforce.sources import csv

HEADER = "timestamp,site_id,turbine_id,wind_speed,wind_direction,power_output"

# Made-up landing lines covering every kind of defect the reader must survive.
LINES = [
    "﻿" + HEADER + "\r",
    "2025-01-01 00:00:00,7,1,3.5,100,NaN\r",
    '08/09/2025 00:00,7,2,NA,"100",1\r',
    "\r",
    "2025-01-01 01:00:00,7,2\r",
    "2025-01-01 02:00:00,7,2,3,4,5,6\r",
    "junk, more junk,x\r",
    '"2025-01-01 05:00:00","7","",,"",\r',
    "2025-02-30 04:00:00,7,1,1,1,1\r",
    "2025-01-01 06:00:00,7,99999999999,1,2,3\r",
    "2025-01-01 07:00:00,7,1,1e2,2.5E-1,3\r",
    "2025-01-01 08:00:00,7,1,1e,2,3\r",
]


def _land(files: dict[str, list[str]]) -> str:
    root = tempfile.mkdtemp(prefix="landing-")
    for rel, lines in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines))
    return root


def test_lenient_read_keeps_rows_and_nulls_bad_fields(spark):
    root = _land({"site_7/group_1/a.csv": LINES, "site_7/group_2/empty.csv": [HEADER]})
    rows = csv.read_csv(spark, root).orderBy("source_file").collect()
    assert len(rows) == 10
    by_hour = {r["timestamp"].hour: r for r in rows if r["timestamp"] is not None}
    assert by_hour[1]["wind_speed"] is None
    assert by_hour[2]["power_output"] == 5.0
    assert by_hour[6]["turbine_id"] is None
    assert str(by_hour[0]["power_output"]) == "nan"
    counts = {os.path.basename(r["source_file"]): r["rows_read"] for r in csv.rows_per_file(spark, root).collect()}
    assert counts == {"a.csv": 10, "empty.csv": 0}


def test_line_parser_agrees_with_the_file_reader(spark):
    root = _land({"g/a.csv": LINES})
    lines = csv.read_lines(spark, root)
    by_lines = sorted(tuple(map(str, tuple(r)[:6])) for r in csv.parse_lines(lines).collect())
    by_reader = sorted(tuple(map(str, tuple(r)[:6])) for r in csv.read_csv(spark, root).collect())
    assert by_lines == by_reader


def _fields(body):
    """Fields as a CSV reader takes them apart."""
    import csv as plain

    return next(plain.reader([body]))


def _brute_malformed(lines):
    import datetime
    import re

    bad = []
    for no, line in enumerate(lines, start=1):
        body = line[:-1] if line.endswith("\r") else line
        if no == 1 or body == "":
            continue
        fields = _fields(body)

        def instant(f):
            if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", f):
                return False
            try:
                datetime.datetime.strptime(f, "%Y-%m-%d %H:%M:%S")
                return True
            except ValueError:
                return False

        def integer(f, bits):
            return bool(re.fullmatch(r"[+-]?\d+", f)) and -(2 ** (bits - 1)) <= int(f) < 2 ** (bits - 1)

        def number(f):
            return f == "NaN" or bool(re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", f))

        checks = [instant, lambda f: integer(f, 64), lambda f: integer(f, 32), number, number, number]
        if len(fields) != 6 or any(f != "" and not ok(f) for f, ok in zip(fields, checks)):
            bad.append(no)
    return bad


def test_malformed_lines_match_brute_force(spark):
    df = spark.createDataFrame([("/a.csv", i + 1, line) for i, line in enumerate(LINES)],
                               "file_path string, line_no int, line string")
    got = sorted(r["line_no"] for r in csv.malformed_lines(df).collect())
    assert got == _brute_malformed(LINES)
    assert 2 not in got and 3 in got and 5 in got and 9 in got


def test_versions_pick_latest_or_first(spark):
    import datetime

    t1, t2 = datetime.datetime(2025, 1, 1), datetime.datetime(2025, 1, 2)
    df = spark.createDataFrame(
        [("/a.csv", t1, 1, "h"), ("/a.csv", t2, 1, "h"), ("/a.csv", t2, 2, "x")],
        "file_path string, landed_at timestamp, line_no int, line string",
    )
    assert csv.versions(df, "latest").count() == 2
    assert csv.versions(df, "first").count() == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_malformed_lines_of_landed_files_match_brute_force(spark, data_root, folder):
    import duckdb

    from galeforce.plans import jobs

    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip("data set absent")
    got = sorted((r["file_path"], r["line_no"]) for r in jobs.csv_malformed_lines(spark, data_dir).collect())
    rows = duckdb.connect().execute(f"""
        SELECT l.file_path, l.line_no, l.line FROM read_parquet('{data_dir}/landed_lines.parquet') l
        JOIN (SELECT file_path, max(landed_at) AS landed_at FROM read_parquet('{data_dir}/landed_lines.parquet')
              GROUP BY 1) v USING (file_path, landed_at)""").fetchall()
    files: dict[str, dict[int, str]] = {}
    for path, no, line in rows:
        files.setdefault(path, {})[no] = line
    want = []
    for path, lines in files.items():
        seq = [lines.get(i, "") for i in range(1, max(lines) + 1)]
        want += [(path, n) for n in _brute_malformed(seq)]
    assert got == sorted(want)


@pytest.mark.parametrize("line, listed", [
    ('"2025-01-01 00:00:00,7,2,3,4,5', True),  # the quote swallows the line
    ('2025-01-01 00:00:00,7,2,3,4,"5"', False),
    ('2025-01-01 00:00:00,7,2,3,4,"5', False),  # read as 5 all the same
    ("2025-01-01 00:00:00,7,2,3,4,5\r\r", True),
    ("\r\r", True),
    ("\r", False),
    ("2025-01-01 00:00:00,7,2,3,4,5\r", False),
])
def test_malformed_line_cases(spark, line, listed):
    df = spark.createDataFrame([("/a.csv", 2, line)], "file_path string, line_no int, line string")
    assert (csv.malformed_lines(df).count() == 1) is listed
