"""Shared fixtures: one local Spark session and DuckDB views over a data folder."""

from __future__ import annotations

import math
import os
import datetime

import duckdb
import pytest

from shoprec.session import build_session

TABLES = ["products", "shoppers", "ratings", "action_log", "access_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8,
                            extra={"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm_value(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(norm_value(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(records) -> list:
    return sorted((tuple(norm_value(v) for v in r) for r in records), key=_key)


def assert_same(df, con, sql: str):
    got = rows_of(df.collect())
    rel = con.sql(sql)
    want = rows_of(rel.fetchall())
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert len(got) == len(want)
    assert got == want
