"""Shared fixtures: a local Spark session, the table folders and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("api_responses", "match_messages", "standing_messages", "matches", "standings", "team_metrics", "quarantine")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="matchday-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("matchday-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoints)
        session.conf.set("spark.checkpoint.dir", checkpoints)
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    root = data_root()
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(root, "odd")):
        odd = os.path.join(root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    return odd


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalized_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, con, sql: str):
    got = normalized_rows(spark_df.collect())
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    want = normalized_rows(rel.fetchall())
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
