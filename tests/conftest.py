"""Shared fixtures: one local Spark session, the stored test tables, and a
comparison of a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import math
import os

import pytest

from tracelens.session import build_session

TABLES = ["vmtable", "deployments", "subscriptions", "vm_cpu_readings", "instance_events",
          "instance_usage", "machine_events", "collection_events", "baseline_curves", "baseline_shares", "bucket_definitions"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duckdb_query(base_dir: str, sql: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        v = v.item()
        if isinstance(v, float) and math.isnan(v):
            return None
        return v
    try:
        import pandas as pd
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, 0.0, ""))
        elif isinstance(x, bool):
            out.append((1, float(x), ""))
        elif isinstance(x, (int, float)):
            out.append((1, round(float(x), 9), ""))
        else:
            out.append((2, 0.0, str(x)))
    return tuple(out)


def rows_of(pdf, columns):
    return [tuple(_norm(v) for v in r) for r in pdf[columns].itertuples(index=False, name=None)]


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-9, ordered=False):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, f"row {i}: {a} vs {e}"
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), f"row {i}: {a} vs {e}"
            else:
                assert x == y, f"row {i}: {a} vs {e}"


def assert_matches_sql(df, base_dir: str, sql: str, ordered=False):
    """The Spark result equals the reference SQL's rows (column by column)."""
    actual = df.toPandas()
    expected = duckdb_query(base_dir, sql)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                            list(expected.columns))
    cols = list(actual.columns)
    assert_same_rows(rows_of(actual, cols), rows_of(expected, cols), ordered=ordered)
