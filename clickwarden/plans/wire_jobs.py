"""Jobs over landed JSON-lines (the ``wire_lines`` table): ingest steps and verdicts by the rate rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.functions.click_ids import line_click_id
from clickwarden.operators import ingest, rate
from clickwarden.rules import DEFAULT_RULE
from clickwarden.session import new_run_dir
from clickwarden.sources import tables, verdict_store


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.wire_lines(spark, folder)


def _accepted(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    return ingest.accepted_clicks(_lines(spark, folder), *keep)


def parse_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw line decoded into the four wire fields as text, with a malformed flag."""
    return ingest.parse_events(_lines(spark, folder))


def drop_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient clean: only lines that are one JSON object; null members kept."""
    return ingest.drop_malformed(_lines(spark, folder))


def parse_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Strict clean: full events with an integer event time."""
    return ingest.parse_strict(_lines(spark, folder))


def rejected_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that cannot become a stored event, with its first failing reason, written to a quarantine table."""
    path = f"{new_run_dir(spark, 'quarantine')}/rejected"
    ingest.rejected_events(_lines(spark, folder)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def filter_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient rows whose type is exactly 'click'."""
    return ingest.filter_clicks(ingest.drop_malformed(_lines(spark, folder)))


def normalize_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient clicks with a typed event time and UTC timestamp."""
    return ingest.normalize_clicks(_lines(spark, folder))


def validate_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each lenient row's address is a valid IPv4 or IPv6 literal."""
    return ingest.validate_ip(_lines(spark, folder))


def accepted_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted clicks of all landed lines (the batch form of the file ingest)."""
    return _accepted(spark, folder)


def archived_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every strictly parsed event, clicks and others, with its UTC date."""
    return ingest.archived_events(_lines(spark, folder))


def assign_click_ids(spark: SparkSession, folder: str) -> DataFrame:
    """A stable, unique version-1 time UUID for every accepted click."""
    clicks = _accepted(spark, folder)
    return clicks.select("line_id", line_click_id(F.col("event_time"), F.col("line_id")).alias("time_uuid"))


def rate_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """Per click: clicks of its address in the last W seconds and whether that exceeds N."""
    return rate.rate_triggers(_accepted(spark, folder), DEFAULT_RULE)


def detect_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted click labelled by the rate rule, written as the verdict store and read back."""
    verdicts = rate.detect_rate(_accepted(spark, folder), DEFAULT_RULE)
    stored = verdict_store.store_verdicts(verdicts, f"{new_run_dir(spark, 'verdicts')}/store",
                                          line_click_id(F.col("event_time"), F.col("line_id")))
    return stored.select("line_id", "type", "ip", "event_time", "url", "is_bot")


def ban_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Ban intervals from rate-rule triggers."""
    return rate.ban_intervals(_accepted(spark, folder), DEFAULT_RULE)


def active_bots(spark: SparkSession, folder: str, as_of: int = 1709640000) -> DataFrame:
    """Addresses banned at the report instant."""
    return rate.active_bots(rate.ban_intervals(_accepted(spark, folder), DEFAULT_RULE), as_of)


# Reference SQL over DuckDB views named like the tables.
ACCEPTED = ingest.ACCEPTED_CLICKS_SQL
ASSIGN_CLICK_IDS_CHECK_SQL = f"SELECT line_id, event_time FROM ({ACCEPTED})"
RATE_TRIGGERS_SQL = rate.rate_triggers_sql(ACCEPTED)
DETECT_RATE_SQL = rate.detect_rate_sql(ACCEPTED)
BAN_INTERVALS_SQL = rate.ban_intervals_sql(ACCEPTED)
ACTIVE_BOTS_SQL = f"""
SELECT ip, banned_from, banned_until FROM ({BAN_INTERVALS_SQL}) WHERE banned_from <= 1709640000 AND 1709640000 <= banned_until
"""
