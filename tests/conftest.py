"""Shared fixtures: one local Spark session, the test-data folders, and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession


def _data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_root() -> Path:
    return _data_root()


@pytest.fixture(scope="session")
def small(data_root: Path) -> str:
    """Folder with the smallest tables."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root: Path) -> str:
    """Folder with the tables used for result comparisons."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root: Path) -> str:
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    return str(data_root / "odd")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cellar-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cellar-test-"))
    yield session


def duck(folder: str, sql: str) -> list[tuple]:
    """Run check SQL in DuckDB with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con.sql(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def normalized(rows: list[tuple]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def same_rows(got: list[tuple], want: list[tuple], ordered: bool = False) -> None:
    g, w = normalized(got), normalized(want)
    if not ordered:
        g, w = sorted(g, key=_sort_key), sorted(w, key=_sort_key)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
