"""Datasets of the tests, and helpers to compare Spark results with DuckDB reference SQL.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` datasets.
"""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("corpus", "queries", "qrels", "run_log", "stop_words", "lemma_forms")


def dataset(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, pd.Timestamp):
        return value.tz_convert("UTC").isoformat() if value.tzinfo else value.tz_localize("UTC").isoformat()
    if hasattr(value, "isoformat") and hasattr(value, "tzinfo"):
        ts = pd.Timestamp(value)
        return _norm(ts)
    return value


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in df[list(columns)].itertuples(index=False, name=None)]
    return out


def spark_rows(sdf, columns) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in sdf.select(*columns).collect()]


def diff(expected: list[tuple], actual: list[tuple], ordered: bool = False):
    if ordered:
        return None if expected == actual else (expected[:5], actual[:5])
    e, a = sorted(expected, key=repr), sorted(actual, key=repr)
    if e == a:
        return None
    missing = [r for r in e if r not in set(a)][:5]
    extra = [r for r in a if r not in set(e)][:5]
    return {"expected": len(e), "actual": len(a), "missing": missing, "extra": extra}
