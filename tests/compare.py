"""Row-set comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("turbine_readings", "quality_rules", "landed_lines", "turbine_register")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    if isinstance(v, np.generic):
        v = v.item()
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        # pandas cannot tell NULL from NaN in a float column, so both compare as missing
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, (np.ndarray, list, tuple)):
        return "|".join(str(x) for x in list(v))
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return v.isoformat() + "T00:00:00"
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def _is_missing(v) -> bool:
    if isinstance(v, (np.ndarray, list, tuple)):
        return False
    try:
        return bool(pd.isna(v)) and not isinstance(v, float)
    except (TypeError, ValueError):
        return False


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(None if _is_missing(v) else _norm_value(v) for v in rec) for rec in df.itertuples(index=False, name=None)]


def _key(row):
    def one(v):
        if v is None:
            return (0, 0.0, "")
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (1, round(float(v), 6), "")
        return (2, 0.0, str(v))

    return tuple(one(v) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def compare(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, tol: float = 1e-6, ordered: bool = False):
    """Return a list of mismatch descriptions (empty when equal as multisets)."""
    problems = []
    if list(spark_pdf.columns) != list(ref_pdf.columns):
        problems.append(f"columns {list(spark_pdf.columns)} != {list(ref_pdf.columns)}")
        return problems
    if len(spark_pdf) != len(ref_pdf):
        problems.append(f"row count {len(spark_pdf)} != {len(ref_pdf)}")
    a, b = _rows(spark_pdf), _rows(ref_pdf)
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    bad = 0
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(u, v, tol) for u, v in zip(x, y)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs: {x} vs {y}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
