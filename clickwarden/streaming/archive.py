"""The event archive: every parsed event, by date, appended by a stream and compacted by a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.operators.ingest import archived_events
from clickwarden.sources.partitioned_store import FILE_BYTES, PartitionedStore
from clickwarden.streaming.runner import finish, trigger
from clickwarden.streaming.sources import landing_stream

COLUMNS = ("line_id", "type", "ip", "event_time", "url", "event_date")
_SCHEMA = "line_id long, type string, ip string, event_time long, url string, event_date date, part long"
# The partition of events whose time is beyond the range of dates.
_UNDATED = -(2**40)


def archive_table(spark: SparkSession, root: str) -> PartitionedStore:
    return PartitionedStore(spark, root, _SCHEMA, merge_after=1000)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """All archived events; a compaction that runs meanwhile changes nothing about them."""
    return archive_table(spark, root).read().select(*COLUMNS)


def start_event_archive(spark: SparkSession, landing: str, root: str, live: bool = False, files_per_batch: int | None = 32):
    """Append the events of landed files to the archive below ``root``, one folder for each batch and date.

    With None for ``files_per_batch``, batches are as large as their volume allows.
    """
    table = archive_table(spark, root)

    def each(batch: DataFrame, batch_id: int) -> None:
        table.add(batch.withColumn("part", F.coalesce(F.unix_date("event_date").cast("long"), F.lit(_UNDATED))), batch_id)

    events = archived_events(landing_stream(spark, landing, files_per_batch))
    writer = events.writeStream.queryName("event_archive").option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint").foreachBatch(each)
    return trigger(writer, live).start()


def compact_archive(spark: SparkSession, root: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Replace each date's small files by fewer, larger ones; per date, its events and how many files it had and has."""
    table = archive_table(spark, root)
    before = table.files().select("part", F.col("files").alias("files_before")).toArrow()  # one row for each date
    many = [part for part, files in zip(before["part"].to_pylist(), before["files_before"].to_pylist()) if files > 1]
    table.compact(many, file_bytes=file_bytes)
    now = table.files().select("part", F.col("files").alias("files_after"))
    events = table.read().groupBy("part", "event_date").agg(
        F.count(F.lit(1)).alias("events"), F.min("event_time").alias("first_event_time"), F.max("event_time").alias("last_event_time"))
    return events.join(spark.createDataFrame(before, "part long, files_before long"), "part").join(now, "part").select(
        "event_date", "events", "first_event_time", "last_event_time", "files_before", "files_after")


def event_archive(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Replay landed files into the archive; returns its events."""
    finish(start_event_archive(spark, landing, root, files_per_batch=None))
    return read_archive(spark, root)


def archive_compaction(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Replay landed files into the archive and compact it."""
    finish(start_event_archive(spark, landing, root, files_per_batch=None))
    return compact_archive(spark, root)
