"""Shared fixtures: one local Spark session and the folder of input tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``. The session writes its warehouse into a fresh
temporary folder, and sets a checkpoint directory only when none is set.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lakehold-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("lakehold-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "6g")
               .config("spark.lakehold.warehouse", f"{scratch}/warehouse")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view of its own name."""
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{folder}/{name}'")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)


def assert_same(df, con, sql: str) -> None:
    """The DataFrame equals the SQL result: same columns, same bag of rows."""
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols
    got = rows_of(df)
    if got != expected:
        have, want = Counter(got), Counter(expected)
        missing = sorted((want - have).elements(), key=_key)[:5]
        extra = sorted((have - want).elements(), key=_key)[:5]
        raise AssertionError(f"{len(got)} rows, expected {len(expected)}; "
                             f"missing {missing} extra {extra}")
