"""Shared fixtures: one local Spark session and the test-data folders from TEST_DATA_DIR."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from civitas.session import local_session

TABLES = ["filings", "code_history", "contacts", "gazetteer", "activity_groups", "area_cities", "area_lists"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8, shuffle_partitions=8, app="civitas-tests")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def assert_same_as_sql(df, sql: str, data_dir: str, rel: float = 1e-9) -> None:
    """The Spark result equals the SQL result as a multiset of rows, floats compared with tolerance."""
    con = duck(data_dir)
    res = con.sql(sql)
    expected_cols = [c for c in res.columns]
    expected = rows_of(res.fetchall())
    assert [c for c in df.columns] == expected_cols, (df.columns, expected_cols)
    got = rows_of([tuple(r) for r in df.collect()])
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)
