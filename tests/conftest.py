"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest

from clickwarden.session import build_session

TABLES = ("wire_lines", "verdict_commits", "broker_records", "verdict_log", "score_cache", "ip_activity", "probes", "rule_settings")


def data_dir(scale: str = "sf0.01") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="clickwarden-test-ckpt-")
    session = build_session("local[8]", "clickwarden-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": ckpt})
    session.sparkContext.setCheckpointDir(ckpt)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(map(_norm, v))
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql("SELECT " + ", ".join(f'"{c}"' for c in columns) + f" FROM ({sql})")
    return [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same_rows(got, want, limit: int = 10):
    cg, cw = Counter(got), Counter(want)
    missing = list((cw - cg).elements())[:limit]
    extra = list((cg - cw).elements())[:limit]
    assert not missing and not extra, f"rows differ: {len(got)} vs {len(want)}; missing {missing}; extra {extra}"
