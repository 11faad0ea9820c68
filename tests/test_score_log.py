"""The log of bucket scores against sums over all its additions."""

import random
from collections import defaultdict

from clickwarden.sources.score_log import ScoreLog

_ROWS = "ip string, bucket_start long, count long, event_time long"


def _sums(batches):
    total = defaultdict(lambda: [0, -1])
    for rows in batches:
        for ip, bucket, count, time in rows:
            kept = total[ip, bucket]
            kept[0] += count
            kept[1] = max(kept[1], time)
    return sorted((ip or "", bucket, count, time) for (ip, bucket), (count, time) in total.items())


def _found(scores):
    return sorted((r.ip or "", r.bucket_start, r["count"], r.event_time) for r in scores.collect())


def test_scores_are_the_sums_of_all_batches(spark, tmp_path):
    rng = random.Random(1)
    log = ScoreLog(spark, str(tmp_path / "scores"), merge_after=3, tidy=True)
    batches = []
    for batch in range(8):
        rows = [(f"10.0.0.{rng.randint(1, 5)}", b := 600 * rng.randint(0, 2), rng.randint(1, 9), b + rng.randint(0, 599)) for _ in range(6)]
        batches.append(rows)
        assert log.add(spark.createDataFrame(rows, _ROWS), batch)
        assert not log.add(spark.createDataFrame(rows, _ROWS), batch)
        assert _found(log.scores(60)) == _sums(batches)
    asked = spark.createDataFrame([("10.0.0.1",), ("10.0.0.1",), ("10.9.9.9",), (None,)], "ip string")
    assert _found(log.scores_of(asked)) == [r for r in _sums(batches) if r[0] == "10.0.0.1"]
    assert all(r.expires_at == r.event_time + 60 for r in log.scores(60).collect())


def test_a_batch_writes_only_the_partitions_of_its_addresses(spark, tmp_path):
    log = ScoreLog(spark, str(tmp_path / "scores"))
    log.add(spark.createDataFrame([(f"10.0.1.{i}", 0, 1, 5) for i in range(200)], _ROWS), 0)
    before = {r.part: r.files for r in log.table.files().collect()}
    log.add(spark.createDataFrame([("10.0.1.7", 0, 1, 6)], _ROWS), 1)
    after = {r.part: r.files for r in log.table.files().collect()}
    assert len(before) > 30 and sum(after[p] != before[p] for p in before) == 1


def test_merging_drops_only_buckets_that_stay_stale(spark, tmp_path):
    log = ScoreLog(spark, str(tmp_path / "scores"), merge_after=2)
    log.add(spark.createDataFrame([("10.0.0.1", 0, 4, 10)], _ROWS), 0)
    log.add(spark.createDataFrame([("10.0.0.1", 600, 5, 700)], _ROWS), 1, useless_before=600)
    assert _found(log.scores(60)) == [("10.0.0.1", 600, 5, 700)]
    log.add(spark.createDataFrame([("10.0.0.1", 600, 1, 710)], _ROWS), 2, useless_before=1200)
    assert log.scores(60).count() == 0  # the merge left no row of the partition
    log.add(spark.createDataFrame([("10.0.0.1", 1200, 2, 1300)], _ROWS), 3)
    assert _found(log.scores(60)) == [("10.0.0.1", 1200, 2, 1300)]
