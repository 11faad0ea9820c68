"""Jobs over the verdict store, the score cache and saved per-address streak state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.functions.addresses import probe_ip
from clickwarden.functions.events import later
from clickwarden.operators import ingest, rate, streak, windows
from clickwarden.plans.common import SPAN_START, first_file
from clickwarden.rules import DEFAULT_RULE
from clickwarden.session import new_run_dir
from clickwarden.sources import tables, verdict_store
from clickwarden.sources.score_cache import ScoreCacheStore

# --------------------------------------------------------------------------- verdict store


def verdict_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict store after merging every logged batch (one row per key, the last written), written as a table."""
    merged = verdict_store.upsert(tables.verdict_log(spark, folder))
    stored = verdict_store.write_store(merged, f"{new_run_dir(spark, 'verdict-store')}/store")
    return stored.select(*verdict_store.STORE_COLUMNS)


def verdict_retry_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict batches written more than once: writes, rows, keys and flipped verdicts."""
    log = tables.verdict_log(spark, folder)
    per_key = log.groupBy("batch_id", *verdict_store.STORE_KEY).agg(
        F.count(F.lit(1)).alias("_rows"), (F.countDistinct("is_bot") > 1).alias("_flip"))
    per_batch = per_key.groupBy("batch_id").agg(
        F.sum("_rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("keys"), F.count_if("_flip").alias("flipped"))
    writes = log.groupBy("batch_id").agg(F.countDistinct("written_at").alias("writes")).where(F.col("writes") > 1)
    return writes.join(per_batch, "batch_id").select("batch_id", "writes", "rows", "keys", "flipped")


def verdict_recheck(spark: SparkSession, folder: str) -> DataFrame:
    """Stored verdicts that disagree with the rate rule re-applied to the stored clicks."""
    store = verdict_store.upsert(tables.verdict_log(spark, folder)).withColumn("ip", F.lower(F.col("ip")))
    lab = rate.label_clicks(store.withColumnRenamed("is_bot", "stored"), DEFAULT_RULE)
    return (lab.where(F.col("stored") != F.col("is_bot"))
               .select("ip", "event_time", "time_uuid", "stored", F.col("is_bot").alias("recomputed")))


def ip_ever_bot(spark: SparkSession, folder: str) -> DataFrame:
    """For each asked address: whether the verdict store ever flagged it."""
    store = verdict_store.upsert(tables.verdict_log(spark, folder))
    flagged = store.groupBy(probe_ip(F.col("ip")).alias("ip")).agg(F.bool_or("is_bot").alias("_ever"))
    asked = tables.probes(spark, folder).select(probe_ip(F.col("ip")).alias("ip")).distinct()
    return asked.join(flagged, "ip", "left").select("ip", F.coalesce("_ever", F.lit(False)).alias("ever_bot"))


def verdict_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """For each probe with a time and a verdict: does the store hold that row?"""
    store = verdict_store.upsert(tables.verdict_log(spark, folder))
    held = (store.select(probe_ip(F.col("ip")).alias("ip"), "event_time", "is_bot").distinct()
                 .withColumn("_found", F.lit(True)))
    asked = (tables.probes(spark, folder).where(F.col("event_time").isNotNull() & F.col("is_bot").isNotNull())
             .select("probe_id", probe_ip(F.col("ip")).alias("ip"), "event_time", "is_bot"))
    return asked.join(held, ["ip", "event_time", "is_bot"], "left").select(
        "probe_id", "ip", "event_time", "is_bot", F.coalesce("_found", F.lit(False)).alias("found"))


# --------------------------------------------------------------------------- score cache

def score_cache_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All cached per-address scores with a fixed schema."""
    return windows.scan_scores(tables.score_cache(spark, folder))


def fresh_scores(spark: SparkSession, folder: str, as_of: int = SPAN_START) -> DataFrame:
    """Cached scores younger than the ban length at ``as_of``."""
    return windows.fresh_scores(tables.score_cache(spark, folder), as_of, DEFAULT_RULE.expire)


def _default_ttl(spark: SparkSession, folder: str) -> int:
    row = tables.rule_settings(spark, folder).where(F.col("profile") == "default").select("cache_ttl_s").first()
    return int(row[0]) if row else DEFAULT_RULE.cache_ttl


def score_cache_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cached scores as a new snapshot with expiry times and return what was written.

    The snapshot is written twice under the same version to show that a retry
    leaves exactly one committed snapshot.
    """
    ttl = _default_ttl(spark, folder)
    scores = windows.scan_scores(tables.score_cache(spark, folder)).withColumn(
        "expires_at", later(F.col("event_time"), ttl))
    store = ScoreCacheStore(spark, new_run_dir(spark, "score-cache"))
    store.write(scores, 1)
    store.write(scores, 1)
    return store.read(1).select("ip", "count", "event_time", "expires_at")


def _first_batch(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.accepted_clicks(first_file(tables.wire_lines(spark, folder)))


def union_scores(spark: SparkSession, folder: str, as_of: int = SPAN_START) -> DataFrame:
    """The first landed batch's peak windows plus fresh cached scores, duplicates kept."""
    peaks = windows.peak_windows(windows.sliding_counts(_first_batch(spark, folder), DEFAULT_RULE))
    cached = windows.fresh_scores(tables.score_cache(spark, folder), as_of, DEFAULT_RULE.expire)
    return windows.union_scores(peaks, cached)


def bucket_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores summed per address and epoch-aligned ban-length bucket."""
    return windows.bucket_scores(union_scores(spark, folder), DEFAULT_RULE.expire)


def bot_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Buckets whose score reaches the click threshold."""
    return windows.bot_buckets(bucket_scores(spark, folder), DEFAULT_RULE.count)


def label_interval_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each first-batch click with the latest bot bucket of its address containing its time."""
    clicks = _first_batch(spark, folder)
    joined = windows.label_interval_join(clicks, bot_buckets(spark, folder), DEFAULT_RULE.expire)
    return joined.select("line_id", "ip", "event_time", "bucket_start", "bucket_count")


def verdict_projection(spark: SparkSession, folder: str) -> DataFrame:
    """First-batch clicks as stored verdict columns."""
    clicks = _first_batch(spark, folder)
    joined = windows.label_interval_join(clicks, bot_buckets(spark, folder), DEFAULT_RULE.expire)
    return windows.verdict_projection(joined)


def score_cache_refresh(spark: SparkSession, folder: str, as_of: int = SPAN_START) -> DataFrame:
    """One cache step: fresh cached scores plus the first batch's peaks, per bucket, written as a snapshot."""
    e = DEFAULT_RULE.expire
    fresh = (windows.fresh_scores(tables.score_cache(spark, folder), as_of, e)
             .where(F.col("count").isNotNull()))
    peaks = windows.peak_windows(windows.sliding_counts(_first_batch(spark, folder), DEFAULT_RULE))
    summed = windows.bucket_scores(windows.union_scores(peaks, fresh), e)
    snapshot = summed.select("ip", "bucket_start", "count", "event_time",
                             later(F.col("event_time"), e).alias("expires_at"))
    store = ScoreCacheStore(spark, new_run_dir(spark, "score-cache"))
    store.write(snapshot, 1)
    return store.read(1)


# --------------------------------------------------------------------------- saved streak state

def idle_state_eviction(spark: SparkSession, folder: str, as_of: int = SPAN_START) -> DataFrame:
    """Saved streak states active within the last E seconds; idle ones are evicted."""
    return streak.idle_state_eviction(tables.ip_activity(spark, folder), as_of, DEFAULT_RULE.expire)


def ban_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each timed probe's address is still banned according to saved streak state."""
    return streak.ban_expiry(tables.probes(spark, folder), tables.ip_activity(spark, folder), DEFAULT_RULE.expire)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

UPSERT_SQL = verdict_store.UPSERT_SQL

VERDICT_RETRY_AUDIT_SQL = """
WITH k AS (SELECT batch_id, ip, event_time, time_uuid, count(*) AS r, count(DISTINCT is_bot) > 1 AS f
           FROM verdict_log GROUP BY ALL),
b AS (SELECT batch_id, sum(r)::BIGINT AS rows, count(*) AS keys, count(*) FILTER (WHERE f) AS flipped FROM k GROUP BY batch_id),
w AS (SELECT batch_id, count(DISTINCT written_at) AS writes FROM verdict_log GROUP BY batch_id HAVING count(DISTINCT written_at) > 1)
SELECT batch_id, writes, rows, keys, flipped FROM w JOIN b USING (batch_id)
"""

VERDICT_RECHECK_SQL = f"""
SELECT ip, event_time, time_uuid, stored, is_bot AS recomputed FROM (
  {rate.detect_rate_sql("SELECT lower(ip) AS ip, event_time, time_uuid, is_bot AS stored, type, url, 0 AS line_id FROM (" + UPSERT_SQL + ")")
   .replace("SELECT line_id, type,", "SELECT time_uuid, stored, type,")})
WHERE stored <> is_bot
"""

IP_EVER_BOT_SQL = f"""
SELECT p.ip, coalesce(s.ever, false) AS ever_bot
FROM (SELECT DISTINCT lower(trim(ip)) AS ip FROM probes) p
LEFT JOIN (SELECT lower(trim(ip)) AS ip, bool_or(is_bot) AS ever FROM ({UPSERT_SQL}) GROUP BY 1) s USING (ip)
"""

VERDICT_LOOKUP_SQL = f"""
SELECT p.probe_id, lower(trim(p.ip)) AS ip, p.event_time, p.is_bot,
       EXISTS (SELECT 1 FROM ({UPSERT_SQL}) s WHERE lower(trim(s.ip)) = lower(trim(p.ip))
               AND s.event_time = p.event_time AND s.is_bot = p.is_bot) AS found
FROM probes p WHERE p.event_time IS NOT NULL AND p.is_bot IS NOT NULL
"""

SCORE_CACHE_SCAN_SQL = windows.SCORE_CACHE_SCAN_SQL
FRESH_SCORES_SQL = windows.fresh_scores_sql()

SCORE_CACHE_OVERWRITE_SQL = """
SELECT ip, CAST(count AS BIGINT) AS count, CAST(event_time AS BIGINT) AS event_time,
       CAST(event_time AS BIGINT) + (SELECT cache_ttl_s FROM rule_settings WHERE profile = 'default') AS expires_at
FROM score_cache
"""

FIRST_BATCH_SQL = f"""
SELECT * FROM ({ingest.ACCEPTED_CLICKS_SQL})
WHERE file_path = (SELECT file_path FROM wire_lines ORDER BY landed_at, file_path LIMIT 1)
"""

UNION_SCORES_SQL = f"""
SELECT ip, count, event_time, 'batch' AS source FROM ({windows.peak_windows_sql(windows.sliding_counts_sql(FIRST_BATCH_SQL))})
UNION ALL
SELECT ip, count, event_time, 'cache' AS source FROM ({windows.fresh_scores_sql()})
"""

BUCKET_SCORES_SQL = windows.bucket_scores_sql(UNION_SCORES_SQL)
BOT_BUCKETS_SQL = f"SELECT * FROM ({BUCKET_SCORES_SQL}) WHERE count >= 20"

LABEL_INTERVAL_JOIN_SQL = f"""
SELECT c.line_id, c.ip, c.event_time, b.bucket_start, b.count AS bucket_count
FROM ({FIRST_BATCH_SQL}) c
LEFT JOIN LATERAL (SELECT bucket_start, count FROM ({BOT_BUCKETS_SQL}) bb
                   WHERE bb.ip = c.ip AND bb.bucket_start <= c.event_time AND c.event_time <= bb.bucket_end
                   ORDER BY bucket_start DESC LIMIT 1) b ON true
"""

VERDICT_PROJECTION_SQL = f"""
SELECT c.line_id, 'click' AS type, c.ip, c.event_time, c.url, j.bucket_start IS NOT NULL AS is_bot
FROM ({FIRST_BATCH_SQL}) c JOIN ({LABEL_INTERVAL_JOIN_SQL}) j USING (line_id)
"""

SCORE_CACHE_REFRESH_SQL = f"""
SELECT ip, bucket_start, count, event_time, event_time + 600 AS expires_at FROM ({windows.bucket_scores_sql(
    UNION_SCORES_SQL.replace("FROM (" + windows.fresh_scores_sql() + ")",
                             "FROM (" + windows.fresh_scores_sql() + ") WHERE count IS NOT NULL"))})
"""

IDLE_STATE_EVICTION_SQL = f"SELECT ip, last_time, count, detected FROM ip_activity WHERE last_time > {SPAN_START - 600}"

BAN_EXPIRY_SQL = """
SELECT p.probe_id, lower(trim(p.ip)) AS ip, p.event_time,
       coalesce(p.event_time <= a.det + 600, false) AS banned
FROM probes p LEFT JOIN (SELECT lower(trim(ip)) AS ip, max(detected) AS det FROM ip_activity GROUP BY 1) a
  ON a.ip = lower(trim(p.ip))
WHERE p.event_time IS NOT NULL
"""
