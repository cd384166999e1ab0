"""Shared fixtures: one local Spark session and DuckDB views over test tables.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 table
folders (and ``odd``, a small copy with NULLs, repeated rows and repeated
keys). It has no default.
"""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from supply_metrics.session import recommended_conf


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


TABLES = [
    "plants", "products", "family_lead_times", "lanes", "access_grants", "kpi_targets",
    "customer_accounts", "batch_records", "order_lines", "shipments", "order_batch_links",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = SparkSession.builder.master("local[*]").appName("supply-metrics-tests")
    for k, v in recommended_conf(8).items():
        builder = builder.config(k, v)
    builder = builder.config("spark.driver.memory", "4g")
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        # no shared folder configured: use a private one for the test run
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def raw_dir(request):
    """Small clean-ish tables and the deliberately odd copy."""
    return data_dir(request.param)


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")


def duck(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.ndarray):
        return v.tolist()
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert(None) if v.tzinfo is not None else v).to_pydatetime()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]


def _key(row):
    return tuple((0, "") if v is None else (1, v) if not isinstance(v, (int, float, bool))
                 else (1, float(v)) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                     columns: list[str] | None = None):
    columns = columns or list(expected.columns)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = sorted(rows_of(actual, columns), key=lambda r: tuple(str(x) for x in r))
    e = sorted(rows_of(expected, columns), key=lambda r: tuple(str(x) for x in r))
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for c, x, y in zip(columns, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, ra, re_)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (c, ra, re_)
            else:
                assert x == y, (c, ra, re_)


def assert_matches_sql(df, sql: str, base_dir: str, rel: float = 1e-9):
    """Compare a Spark result with a DuckDB statement over the same tables."""
    actual = df.toPandas()
    expected = duck(sql, base_dir)
    assert_same_rows(actual, expected, rel)
