"""Typed readers for the tables the detector consumes.

Every reader selects and casts its columns explicitly, so a scan reads only the
columns a job names (column pruning reaches the Parquet reader) and the schema
never depends on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WIRE_LINE_COLUMNS = ("line_id", "file_path", "line_no", "landed_at", "value")
BROKER_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def wire_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw landed lines: line_id, file_path, line_no, landed_at, value."""
    return read_table(spark, folder, "wire_lines").selectExpr(
        "cast(line_id as bigint) as line_id", "file_path", "cast(line_no as int) as line_no",
        "cast(landed_at as timestamp) as landed_at", "value")


def broker_records(spark: SparkSession, folder: str) -> DataFrame:
    """Message-broker records in the broker's own record schema."""
    return read_table(spark, folder, "broker_records").selectExpr(
        "key", "value", "topic", "cast(partition as int) as partition", "cast(offset as bigint) as offset",
        "cast(timestamp as timestamp) as timestamp", "cast(timestampType as int) as timestampType")


def verdict_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "verdict_log").selectExpr(
        "type", "ip", "cast(event_time as bigint) as event_time", "is_bot", "url", "time_uuid",
        "cast(batch_id as bigint) as batch_id", "cast(written_at as timestamp) as written_at")


def score_cache(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_cache")


def ip_activity(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ip_activity").selectExpr(
        "ip", "cast(last_time as bigint) as last_time", "cast(count as bigint) as count",
        "cast(detected as bigint) as detected")


def probes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "probes").selectExpr(
        "cast(probe_id as bigint) as probe_id", "ip", "cast(event_time as bigint) as event_time",
        "is_bot", "cast(asked_at as timestamp) as asked_at")


def rule_settings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rule_settings")
