"""Jobs over message-broker records: decoding, offset audits and the streak and windowed detectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.functions.addresses import canonical_ip
from clickwarden.operators import bucket, rate, streak
from clickwarden.rules import DEFAULT_RULE
from clickwarden.session import materialize
from clickwarden.sources import broker, tables


def kafka_record_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Broker records as message text with their source coordinates."""
    return broker.decode_records(tables.broker_records(spark, folder))


def broker_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: offset range, records present, offsets missing and repeated."""
    rec = tables.broker_records(spark, folder)
    per = rec.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"), F.countDistinct("offset").alias("_distinct"))
    return per.select("topic", "partition", "first_offset", "last_offset", "records",
                      (F.col("last_offset") - F.col("first_offset") + 1 - F.col("_distinct")).alias("missing"),
                      (F.col("records") - F.col("_distinct")).alias("repeated"))


def broker_clicks(spark: SparkSession, folder: str, url_required: bool = True) -> DataFrame:
    """Accepted broker clicks (batch form of the broker ingest)."""
    return broker.accepted_records(tables.broker_records(spark, folder), url_required)


def broker_click_ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """partition, offset, type, ip, event_time, url, broker_time of every accepted broker click."""
    return broker_clicks(spark, folder).select("partition", "offset", "type", "ip", "event_time", "url", "broker_time")


def detect_streak(spark: SparkSession, folder: str) -> DataFrame:
    """Broker clicks labelled by the streak rule, one batch per UTC second of record time."""
    lab = streak.detect_streak(broker_clicks(spark, folder), DEFAULT_RULE)
    return lab.select("partition", "offset", "ip", "event_time", "url", "is_bot")


def streak_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each address's final streak state after all its broker clicks."""
    return streak.streak_state(broker_clicks(spark, folder), DEFAULT_RULE)


def streak_detection_resume_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Streak labels when every address starts from its saved state instead of an empty one."""
    saved = tables.ip_activity(spark, folder).withColumn("ip", canonical_ip(F.col("ip")))
    lab = streak.detect_streak(broker_clicks(spark, folder), DEFAULT_RULE, initial=saved)
    return lab.select("partition", "offset", "ip", "event_time", "is_bot")


def detect_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Broker clicks labelled by the windowed policy, one batch per UTC second of record time."""
    lab = bucket.detect_bucket(broker_clicks(spark, folder, url_required=False), DEFAULT_RULE)
    return lab.select("partition", "offset", "ip", "event_time", "url", "is_bot")


def detect_bucket_with_cache(spark: SparkSession, folder: str) -> DataFrame:
    """The windowed policy starting from the cached scores (never expired during a replay)."""
    clicks = broker_clicks(spark, folder, url_required=False)
    lab = bucket.detect_bucket(clicks, DEFAULT_RULE, starting_cache=tables.score_cache(spark, folder))
    return lab.select("partition", "offset", "type", "ip", "event_time", "url", "is_bot")


def policy_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Broker clicks on which the rate, streak and windowed rules disagree."""
    clicks = materialize(broker_clicks(spark, folder), "broker-clicks")
    keys = ["partition", "offset"]
    r = rate.label_clicks(clicks, DEFAULT_RULE, reuse=False).select(*keys, "ip", "event_time", F.col("is_bot").alias("rate"))
    s = streak.detect_streak(clicks, DEFAULT_RULE).select(*keys, F.col("is_bot").alias("streak"))
    b = (bucket.detect_bucket(broker_clicks(spark, folder, url_required=False), DEFAULT_RULE)
         .select(*keys, F.col("is_bot").alias("bucket")))
    joined = r.join(s, keys).join(b, keys)
    agree = (F.col("rate") == F.col("streak")) & (F.col("streak") == F.col("bucket"))
    return joined.where(~agree).select(*keys, "ip", "event_time", "rate", "streak", "bucket")


# --------------------------------------------------------------------------- reference SQL (DuckDB)

BROKER_TEXT_SQL = """
SELECT topic, "partition", "offset", "timestamp" AS broker_time,
       CASE WHEN value IS NULL THEN NULL ELSE coalesce(try(decode(value)), '<<invalid utf8>>') END AS value_text
FROM broker_records
"""

KAFKA_RECORD_DECODE_CHECK_SQL = BROKER_TEXT_SQL

BROKER_OFFSET_GAPS_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing, count(*) - count(DISTINCT "offset") AS repeated
FROM broker_records GROUP BY topic, "partition"
"""


def broker_clicks_sql(url_required: bool = True) -> str:
    from clickwarden.functions.addresses import IPV4_BODY, IPV6_BODY
    url_check = "OR url IS NULL" if url_required else ""
    valid = f"coalesce(regexp_full_match(ip, '{IPV4_BODY}') OR regexp_full_match(ip, '{IPV6_BODY}'), false)"
    return f"""
SELECT "partition", "offset", type, lower(ip) AS ip, et AS event_time, url, broker_time,
       CAST(floor(epoch_us(broker_time) / 1000000) AS BIGINT) AS batch_id
FROM (
  SELECT *, CASE WHEN regexp_full_match(event_time, '[+-]?[0-9]+') THEN try_cast(event_time AS BIGINT) END AS et
  FROM (
    SELECT "partition", "offset", broker_time,
           CASE WHEN ok THEN value_text->>'$.type' END AS type, CASE WHEN ok THEN value_text->>'$.ip' END AS ip,
           CASE WHEN ok THEN value_text->>'$.event_time' END AS event_time, CASE WHEN ok THEN value_text->>'$.url' END AS url
    FROM (SELECT *, CASE WHEN coalesce(json_valid(value_text), false) THEN json_type(value_text) = 'OBJECT' ELSE false END AS ok
          FROM ({BROKER_TEXT_SQL}))))
WHERE NOT (type IS NULL OR ip IS NULL OR event_time IS NULL {url_check}) AND et IS NOT NULL AND type = 'click' AND {valid}
"""


BROKER_CLICK_INGEST_SQL = f"""SELECT "partition", "offset", type, ip, event_time, url, broker_time FROM ({broker_clicks_sql()})"""

DETECT_BUCKET_SQL = f"""
SELECT "partition", "offset", ip, event_time, url, is_bot FROM ({bucket.detect_bucket_sql(broker_clicks_sql(False))})
"""

BUCKET_DETECTION_STREAM_SQL = f"""
SELECT "partition", "offset", type, ip, event_time, url, is_bot
FROM ({bucket.detect_bucket_sql(broker_clicks_sql(False), cache='SELECT * FROM score_cache')})
"""


def _streak_fold_sql(clicks: str, n: int = 20, w: int = 10, initial: str | None = None) -> str:
    """The streak recurrence itself, folded row by row with a recursive query."""
    init_join = ""
    init_cols = "0::BIGINT AS l0, 0::BIGINT AS c0, NULL::BIGINT AS d0"
    if initial:
        init_join = f"LEFT JOIN ({initial}) s ON s.ip = o.ip"
        init_cols = "coalesce(s.last_time, 0)::BIGINT AS l0, coalesce(s.count, 0)::BIGINT AS c0, s.detected::BIGINT AS d0"
    return f"""
WITH RECURSIVE o AS (
  SELECT *, row_number() OVER (PARTITION BY ip ORDER BY broker_time, "partition", "offset") AS rn FROM ({clicks})),
st AS (SELECT o.ip, {init_cols} FROM (SELECT DISTINCT ip FROM o) o {init_join}),
f(ip, rn, last_time, cnt, detected) AS (
  SELECT o.ip, o.rn,
         greatest(o.event_time, st.l0),
         CASE WHEN abs(o.event_time - st.l0) > {w} THEN 1 WHEN st.c0 >= {n} THEN 1 ELSE st.c0 + 1 END,
         CASE WHEN abs(o.event_time - st.l0) > {w} THEN NULL WHEN st.c0 >= {n} THEN greatest(o.event_time, st.l0) ELSE st.d0 END
  FROM o JOIN st ON o.ip = st.ip WHERE o.rn = 1
  UNION ALL
  SELECT o.ip, o.rn,
         greatest(o.event_time, f.last_time),
         CASE WHEN abs(o.event_time - f.last_time) > {w} THEN 1 WHEN f.cnt >= {n} THEN 1 ELSE f.cnt + 1 END,
         CASE WHEN abs(o.event_time - f.last_time) > {w} THEN NULL WHEN f.cnt >= {n} THEN greatest(o.event_time, f.last_time)
              ELSE f.detected END
  FROM f JOIN o ON o.ip = f.ip AND o.rn = f.rn + 1)
SELECT o.*, f.last_time, f.cnt, f.detected FROM o JOIN f ON o.ip = f.ip AND o.rn = f.rn
"""


def detect_streak_sql(e: int = 600, initial: str | None = None) -> str:
    folded = _streak_fold_sql(broker_clicks_sql(), initial=initial)
    return f"""
SELECT "partition", "offset", ip, event_time, url, type,
       coalesce(fin IS NOT NULL AND event_time <= fin + {e}, false) AS is_bot
FROM (SELECT *, last_value(detected) OVER (PARTITION BY ip, batch_id ORDER BY rn
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS fin FROM ({folded}))
"""


DETECT_STREAK_SQL = f"""SELECT "partition", "offset", ip, event_time, url, is_bot FROM ({detect_streak_sql()})"""
STREAK_DETECTION_STREAM_SQL = f"""
SELECT "partition", "offset", type, ip, event_time, url, is_bot FROM ({detect_streak_sql()})
"""

STREAK_STATE_SQL = f"""
SELECT ip, last_time, cnt::BIGINT AS count, detected FROM (
  SELECT *, row_number() OVER (PARTITION BY ip ORDER BY rn DESC) AS back
  FROM ({_streak_fold_sql(broker_clicks_sql())})) WHERE back = 1
"""

STREAK_DETECTION_RESUME_SQL = f"""
SELECT "partition", "offset", ip, event_time, is_bot
FROM ({detect_streak_sql(initial="SELECT lower(ip) AS ip, last_time, count, detected FROM ip_activity")})
"""

POLICY_DISAGREEMENT_SQL = f"""
WITH r AS (SELECT "partition", "offset", ip, event_time, is_bot AS rate FROM ({rate.detect_rate_sql(broker_clicks_sql()).replace('line_id', '"partition", "offset"')})),
s AS (SELECT "partition", "offset", is_bot AS streak FROM ({detect_streak_sql()})),
b AS (SELECT "partition", "offset", is_bot AS bucket FROM ({DETECT_BUCKET_SQL}))
SELECT r."partition", r."offset", r.ip, r.event_time, rate, streak, bucket
FROM r JOIN s USING ("partition", "offset") JOIN b USING ("partition", "offset")
WHERE NOT (rate = streak AND streak = bucket)
"""
