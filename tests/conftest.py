import datetime
import decimal
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from txrisk.session import RECOMMENDED_CONF

TABLES = ("account_txns", "txn_feed", "bank_accounts", "merchant_registry")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("txrisk-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        # a zone with daylight-saving jumps: results must not depend on it
        .config("spark.sql.session.timeZone", "America/New_York")
    )
    for k, v in RECOMMENDED_CONF.items():
        if k != "spark.sql.session.timeZone":
            builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="txrisk-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir():
    return f"{data_root()}/odd"


def duck_for(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.10g}")
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    return v


def bag(rows):
    """Rows as a multiset of normalised tuples (order-insensitive)."""
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def _plain(v):
    v = _norm(v)
    return float(v) if isinstance(v, float) else v


def _sort_key(row):
    # floats rounded coarsely for ordering only; None sorts first
    return tuple((0, "") if v is None else (1, f"{v:.6g}" if isinstance(v, float) else str(v)) for v in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(df, con, sql):
    """Same multiset of rows; doubles equal to 1e-9 relative, since
    summation order differs between engines."""
    assert_rows_close(df.collect(), con.sql(sql).fetchall())


def assert_rows_close(got_rows, want_rows):
    got = sorted((tuple(_plain(v) for v in r) for r in got_rows), key=_sort_key)
    want = sorted((tuple(_plain(v) for v in r) for r in want_rows), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)), f"row {g} differs from {w}"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="txrisk-test-")
