"""Shared Spark session and table folders for the tests.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 table folders.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("meterflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root: str) -> str:
    return os.path.join(data_root, "sf0.001")


def table_folders(data_root: str) -> list[str]:
    """sf0.01, plus the small folder of odd rows (nulls, repeats) when it sits beside it."""
    odd = os.path.join(data_root, "odd")
    return [os.path.join(data_root, "sf0.01")] + ([odd] if os.path.isdir(odd) else [])


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck_tables(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with a view per table of a table folder."""
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con


def rows_of(pdf, digits: int = 6) -> list[tuple]:
    """Rows as sorted tuples with floats rounded and missing values as None, for order-free comparison."""
    import datetime
    import math

    import numpy as np
    import pandas as pd

    def cell(v):
        if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
            return None
        if isinstance(v, np.generic):
            v = v.item()
        if isinstance(v, float):
            return int(v) if v.is_integer() else round(v, digits)
        if isinstance(v, np.ndarray):
            v = v.tolist()
        if isinstance(v, (list, tuple)):
            return tuple(round(x, digits) if isinstance(x, float) else x for x in v)
        if isinstance(v, pd.Timestamp):
            v = v.to_pydatetime().replace(tzinfo=None)
        if isinstance(v, datetime.datetime) and v.time() == datetime.time(0):
            return v.date().isoformat()
        if isinstance(v, (datetime.date, datetime.datetime)):
            return v.isoformat()
        return v

    out = [tuple(cell(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))
