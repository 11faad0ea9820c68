"""The streak state of each address as a log that batches add to.

A batch writes the states of its own addresses, into partitions by a hash of the
address, and reads only the partitions its own addresses fall into.  The newest state
of an address counts.  A partition that has gathered some batches is merged into one
row for each address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.sources.partitioned_store import PartitionedStore

PARTS = 64
STATE = ("last_time", "count", "detected")


class StreakStates:
    def __init__(self, spark: SparkSession, root: str, idle_s: int | None = None):
        """With ``idle_s``, states that no batch of the last ``idle_s`` seconds has renewed are forgotten."""
        self.table = PartitionedStore(spark, root, "ip string, last_time long, count long, detected long, batch long, written_at timestamp, part long")
        self.idle_s = idle_s

    def last_batch(self) -> int:
        """The newest batch whose states are in the log, or -1."""
        return self.table.last_batch()

    def _newest(self, rows: DataFrame) -> DataFrame:
        newest = rows.groupBy("part", "ip").agg(F.max_by(F.struct(*STATE, "batch", "written_at"), "batch").alias("_s")).select("part", "ip", "_s.*")
        if self.idle_s is None:
            return newest
        return newest.where(F.unix_micros("written_at") >= F.unix_micros(F.current_timestamp()) - self.idle_s * 1_000_000)

    def add(self, states: DataFrame, batch_id: int) -> bool:
        """Add the states that a batch leaves, one for each of its addresses; False if the batch is in the log already."""
        rows = states.select("ip", *STATE, F.lit(batch_id).cast("long").alias("batch"), F.current_timestamp().alias("written_at"),
                             F.pmod(F.xxhash64("ip"), F.lit(PARTS)).alias("part"))
        return self.table.add(rows.repartition("part"), batch_id, self._newest)

    def of(self, addresses: DataFrame) -> DataFrame:
        """The states of the addresses in column ``ip``, which have one."""
        wanted = addresses.select("ip").distinct()
        parts = [r.part for r in wanted.select(F.pmod(F.xxhash64("ip"), F.lit(PARTS)).alias("part")).distinct().collect()]  # at most PARTS numbers
        return self._newest(self.table.read(parts).join(wanted, "ip", "left_semi")).select("ip", *STATE)

    def states(self) -> DataFrame:
        """The newest state of every address: ip, last_time, count, detected."""
        return self._newest(self.table.read()).select("ip", *STATE)
