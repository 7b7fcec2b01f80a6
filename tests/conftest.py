"""Shared fixtures: a local Spark session and DuckDB views over the landing extracts.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` extract sets comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from stagekit.sources.tables import EXTRACTS


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def extract_root(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="stagekit-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("stagekit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in EXTRACTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", round(v, 9))
    if isinstance(v, (list, tuple)):
        return ("3list", tuple(_norm(x) for x in v))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return ("4ts", v.to_pydatetime().replace(tzinfo=None).isoformat())
    if hasattr(v, "isoformat"):
        try:
            return ("4ts", v.replace(tzinfo=None).isoformat())
        except TypeError:
            return ("4ts", v.isoformat())
    if isinstance(v, bool):
        return ("5bool", v)
    if isinstance(v, int):
        return ("2num", round(float(v), 9))
    return ("6str", str(v))


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in r) for r in res.fetchall()]


def assert_same_bag(df, con, sql: str):
    cols, expected = rows_of_duck(con, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = rows_of_spark(df)
    assert len(got) == len(expected), (len(got), len(expected))
    assert sorted(got, key=repr) == sorted(expected, key=repr)
