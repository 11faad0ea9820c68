"""The three detection policies on boundary inputs, and the streak rule's closed form."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickwarden.operators import bucket, rate, streak
from clickwarden.rules import DEFAULT_RULE, Rule
from tests.policy_cases import CASES, clicks_of, labels_of, streak_recurrence

SCHEMA = "ip string, event_time bigint, batch_id bigint, seq bigint"


def _all_cases(spark):
    rows = []
    for i, case in enumerate(CASES):
        rows += [(f"192.0.2.{i + 1}",) + r[1:] + (case[0],) for r in clicks_of(case[1], f"192.0.2.{i + 1}")]
    return spark.createDataFrame(rows, SCHEMA + ", case string")


def _labels(df, case):
    got = df.where(F.col("case") == case).orderBy("seq").select("is_bot").collect()
    return [r[0] for r in got]


@pytest.fixture(scope="module")
def labelled(spark):
    clicks = _all_cases(spark).withColumn("line_id", F.col("seq"))
    r = rate.label_clicks(clicks, DEFAULT_RULE).select("case", "seq", "is_bot").toPandas()
    s = streak.detect_streak(clicks, DEFAULT_RULE, order=("batch_id", "seq")).select("case", "seq", "is_bot").toPandas()
    b = bucket.detect_bucket(clicks, DEFAULT_RULE).select("case", "seq", "is_bot").toPandas()
    return {"rate": r, "streak": s, "bucket": b}


def _series(pdf, case):
    return pdf[pdf["case"] == case].sort_values("seq")["is_bot"].tolist()


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_rate_policy(labelled, case):
    assert _series(labelled["rate"], case[0]) == labels_of(case[2])


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_streak_policy(labelled, case):
    assert _series(labelled["streak"], case[0]) == labels_of(case[3])


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_bucket_policy(labelled, case):
    assert _series(labelled["bucket"], case[0]) == labels_of(case[4])


def test_rate_ignores_input_order_and_higher_threshold_only_clears(spark):
    rows = [r for i, c in enumerate(CASES) for r in clicks_of(c[1], f"198.51.100.{i + 1}")]
    rows = [(ip, t, b, k) for k, (ip, t, b, _) in enumerate(rows)]
    clicks = spark.createDataFrame(rows, SCHEMA).withColumn("line_id", F.col("seq"))
    shuffled = clicks.orderBy(F.rand(7)).repartition(5)
    a = {r.seq: r.is_bot for r in rate.label_clicks(clicks, DEFAULT_RULE).collect()}
    b = {r.seq: r.is_bot for r in rate.label_clicks(shuffled, DEFAULT_RULE).collect()}
    assert a == b
    higher = {r.seq: r.is_bot for r in rate.label_clicks(clicks, Rule(count=30)).collect()}
    assert all(a[k] or not higher[k] for k in a)


times = st.lists(st.integers(min_value=0, max_value=400), min_size=1, max_size=120)


def test_spark_fold_equals_recurrence(spark):
    rng = np.random.default_rng(11)
    rows, want = [], {}
    for k in range(40):
        ip = f"10.9.{k // 200}.{k % 200}"
        ts = (1_700_000_000 + np.cumsum(rng.integers(-3, 14, size=int(rng.integers(1, 80))))).tolist()
        for i, t in enumerate(ts):
            rows.append((ip, int(t), i // 7, i))
        for i, s in enumerate(streak_recurrence(ts)):
            want[(ip, i)] = s
    clicks = spark.createDataFrame(rows, SCHEMA)
    folded = streak.fold_streaks(clicks, DEFAULT_RULE, order=("seq",))
    got = {(r.ip, r.seq): (r.last_time, r["count"], r.detected) for r in folded.collect()}
    assert got == want
    chunked = streak.fold_streaks_chunked(clicks, DEFAULT_RULE, order=("seq",), chunk="batch_id")
    got = {(r.ip, r.seq): (r.last_time, r["count"], r.detected) for r in chunked.collect()}
    assert got == want


def test_streak_resume_from_saved_state(spark):
    # A saved run of 20 clicks continues: the next click within W is a detection.
    saved = spark.createDataFrame([("192.0.2.50", 1704067200, 20, None)], "ip string, last_time bigint, count bigint, detected bigint")
    clicks = spark.createDataFrame([("192.0.2.50", 1704067205, 1, 0), ("192.0.2.51", 1704067205, 1, 0)], SCHEMA)
    out = {r.ip: r.is_bot for r in streak.detect_streak(clicks, DEFAULT_RULE, order=("seq",), initial=saved).collect()}
    assert out == {"192.0.2.50": True, "192.0.2.51": False}
    state = {r.ip: (r.last_time, r["count"], r.detected) for r in
             streak.streak_state(clicks, DEFAULT_RULE, order=("seq",), initial=saved).collect()}
    assert state["192.0.2.50"] == (1704067205, 1, 1704067205)
    assert state["192.0.2.51"] == (1704067205, 1, None)


def _brute_intervals(rows, expire):
    out, by = [], {}
    for ip, t, c in rows:
        by.setdefault(ip, []).append((t, c))
    for ip, lst in by.items():
        lst.sort()
        cur = None
        for t, c in lst:
            if cur and t - cur[1] <= expire:
                cur[1], cur[2] = t, cur[2] + c
            else:
                if cur:
                    out.append((ip, cur[0], cur[1] + expire, cur[2]))
                cur = [t, t, c]
        out.append((ip, cur[0], cur[1] + expire, cur[2]))
    return sorted(out)


@pytest.mark.parametrize("slab", [86400, 1000, 50])
def test_intervals_across_slabs_equal_brute_force(spark, slab):
    import random
    rnd = random.Random(slab)
    rows = []
    for k in range(30):
        t = 1_700_000_000 + rnd.randint(0, 1000)
        for _ in range(rnd.randint(1, 60)):
            t += rnd.choice([1, 5, 300, 599, 600, 601, 2000, 86397])
            rows.append((f"198.51.100.{k}", t, rnd.randint(1, 5)))
    df = spark.createDataFrame(rows, "ip string, event_time bigint, triggers bigint")
    got = sorted(tuple(r) for r in rate.intervals_from_triggers(df, 600, slab=slab)
                 .select("ip", "banned_from", "banned_until", "triggers").collect())
    assert got == _brute_intervals(rows, 600)
