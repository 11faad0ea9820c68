"""Bucket scores of addresses as a log of changes, merged now and then.

The windowed detector adds to the scores of the addresses that it just saw.  Each
batch therefore writes only those additions, into partitions by a hash of the
address, and reads only the partitions its own addresses fall into.  A partition
that has gathered some batches is merged into one row for each address and bucket,
so the cost of a batch follows its own addresses and not all that were ever seen.

A score counts as long as its latest click is fresh.  Merging drops a bucket only
when no click that may still come could make it fresh again, so results don't depend
on when merges happen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.functions.events import later
from clickwarden.sources.partitioned_store import PartitionedStore

PARTS = 64
_SCHEMA = "ip string, bucket_start long, count long, event_time long, part long"


def _part(ip: Column) -> Column:
    return F.pmod(F.xxhash64(ip), F.lit(PARTS))


def _total(rows: DataFrame) -> DataFrame:
    return rows.groupBy("part", "ip", "bucket_start").agg(F.sum("count").alias("count"), F.max("event_time").alias("event_time"))


class ScoreLog:
    """The scores below ``root``; ``merge_after`` batches in a partition cause a merge.

    With ``tidy``, files that this object wrote itself are removed once a merge has replaced them and another has passed.
    """

    def __init__(self, spark: SparkSession, root: str, merge_after: int = 16, tidy: bool = False):
        self.table = PartitionedStore(spark, root, _SCHEMA, merge_after, tidy)

    def last_batch(self) -> int:
        """The newest batch whose additions are in the log, or -1."""
        return self.table.last_batch()

    def add(self, additions: DataFrame, batch_id: int, useless_before: int | None = None) -> bool:
        """Add ``count`` to the scores of ``ip`` and ``bucket_start``; False if the batch is in the log already.

        A merge drops buckets that start before ``useless_before``.
        """
        def merge(rows: DataFrame) -> DataFrame:
            kept = rows if useless_before is None else rows.filter(F.col("bucket_start") >= useless_before)
            return _total(kept)

        rows = additions.select("ip", "bucket_start", "count", "event_time", _part(F.col("ip")).alias("part"))
        return self.table.add(_total(rows).repartition("part"), batch_id, merge)

    def scores_of(self, addresses: DataFrame) -> DataFrame:
        """Current scores of the addresses in column ``ip``; partitions without any of them aren't read."""
        wanted = addresses.select("ip").distinct()
        parts = [r.part for r in wanted.select(_part(F.col("ip")).alias("part")).distinct().collect()]  # at most PARTS numbers
        return _total(self.table.read(parts).join(wanted, "ip", "left_semi")).drop("part")

    def scores(self, ttl: int) -> DataFrame:
        """All scores, each with the time ``expires_at``, ``ttl`` seconds after its latest click."""
        return _total(self.table.read()).drop("part").withColumn("expires_at", later(F.col("event_time"), ttl))
