"""The versioned score cache and the committed per-batch outputs."""

from __future__ import annotations

import os
from clickwarden.sources.score_cache import ScoreCacheStore
from tests.staging import scratch


def _scores(spark, k):
    return spark.createDataFrame([("192.0.2.1", 1704067200, k, 1704067200 + k, 1704067800)],
                                 "ip string, bucket_start bigint, count bigint, event_time bigint, expires_at bigint")


def test_cache_versions_retry_and_retention(spark):
    root = scratch("cache-")
    store = ScoreCacheStore(spark, root, retain=2)
    folders = [store.write(_scores(spark, v), v) for v in range(1, 6)]
    assert store.latest_version() == 5
    assert store.read().collect()[0]["count"] == 5
    assert store.write(_scores(spark, 99), 5) == folders[-1]
    assert store.read(5).collect()[0]["count"] == 5
    assert [os.path.exists(f) for f in folders] == [False, False, False, True, True]
    other = ScoreCacheStore(spark, root, retain=2)
    other.write(_scores(spark, 6), 6)
    assert os.path.exists(folders[3])
