"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB
comparison helper."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pandas as pd
import pytest

from lakeworks.session import build_session
from lakeworks.sources.tables import INPUT_TABLES


def _data_dir() -> str:
    path = os.environ.get("TEST_DATA_DIR")
    if not path:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return path


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="lakeworks-test-ckpt-")
    session = build_session(
        "local[4]",
        app_name="lakeworks-tests",
        shuffle_partitions=4,
        extra={"spark.checkpoint.dir": ckpt, "lakeworks.lake.root": os.path.join(ckpt, "lake")},
    )
    session.sparkContext.setCheckpointDir(ckpt)
    yield session


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    parts = []
    for v in row:
        if v is None:
            parts.append((0, ""))
        elif isinstance(v, float):
            parts.append((1, f"{v:.6e}"))
        else:
            parts.append((1, str(v)))
    return parts


def _close(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    """Order-insensitive comparison of a Spark result with expected rows."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g = sorted(_rows(got), key=_key)
    e = sorted(_rows(expected), key=_key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for i, (rg, re_) in enumerate(zip(g, e)):
        for c, a, b in zip(got.columns, rg, re_):
            assert _close(a, b, tol), f"row {i} column {c}: {a!r} != {b!r}\n got {rg}\n exp {re_}"


@pytest.fixture(scope="session")
def matches_sql():
    """``matches_sql(df, sql, root)`` asserts the Spark result equals DuckDB's on ``root``."""

    def check(spark_df, sql: str, root: str, tol: float = 1e-9) -> None:
        con = duck_for(root)
        expected = con.execute(sql).df()
        assert_same_rows(spark_df, expected, tol)

    return check
