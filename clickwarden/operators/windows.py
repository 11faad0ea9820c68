"""Sliding windows, peak windows and bucket scores (the windowed policy's building blocks).

Windows are ``[k*S, k*S + W)`` in epoch seconds.  Clicks are pre-aggregated per
(address, second) before each second is expanded into its W/S windows, so the
expansion multiplies distinct seconds, not raw clicks.  Peaks are a
``max(struct(count, event_time))`` aggregate, which Spark computes partially on
the map side; ties in count go to the latest time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwarden.functions.events import bucket_end, floor_to, later
from clickwarden.rules import DEFAULT_RULE, Rule


def _window_offsets(t: Column, window: int, slide: int) -> Column:
    """How far the starts of the windows ``[k * S, k * S + W)`` holding second ``t`` lie before it."""
    place = F.pmod(t, F.lit(slide))
    return F.when(place < F.lit(window), F.sequence(place, F.lit(window - 1).cast("bigint"), F.lit(slide).cast("bigint")))


def sliding_counts(clicks: DataFrame, rule: Rule = DEFAULT_RULE, keys: tuple[str, ...] = ("ip",)) -> DataFrame:
    """Per (keys, window_start): window_end, count, event_time (latest click in the window)."""
    seconds = clicks.groupBy(*keys, "event_time").agg(F.count(F.lit(1)).alias("_n"))
    offsets = seconds.select(*keys, "event_time", "_n", F.explode(_window_offsets(F.col("event_time"), rule.window, rule.slide)).alias("_before"))
    # A window that would begin before the smallest 64-bit number has no start to report.
    expanded = (offsets.select(*keys, "event_time", "_n", F.try_subtract("event_time", "_before").alias("window_start"))
                       .where(F.col("window_start").isNotNull()))
    return (expanded.groupBy(*keys, "window_start")
                    .agg(F.sum("_n").alias("count"), F.max("event_time").alias("event_time"))
                    .select(*keys, "window_start", later(F.col("window_start"), rule.window).alias("window_end"),
                            "count", "event_time"))


def peak_windows(windows: DataFrame, keys: tuple[str, ...] = ("ip",)) -> DataFrame:
    """Per keys: the highest window count and the latest click time among windows with that count."""
    best = F.max(F.struct("count", "event_time")).alias("_best")
    return windows.groupBy(*keys).agg(best).select(*keys, F.col("_best.count").alias("count"),
                                                   F.col("_best.event_time").alias("event_time"))


def scan_scores(cache: DataFrame) -> DataFrame:
    """Cached scores with a fixed schema: ip, count, event_time as 64-bit integers; nothing dropped."""
    return cache.select("ip", F.col("count").cast("bigint").alias("count"),
                        F.col("event_time").cast("bigint").alias("event_time"))


def fresh_scores(cache: DataFrame, as_of: int, expire: int) -> DataFrame:
    """Cached scores younger than the ban length at ``as_of`` (``event_time > as_of - E``)."""
    return scan_scores(cache).where(F.col("event_time").isNotNull()
                                    & (F.col("event_time") > F.lit(as_of - expire)))


def union_scores(peaks: DataFrame, cached: DataFrame) -> DataFrame:
    """This batch's peaks (source 'batch') plus cached scores (source 'cache'), duplicates kept."""
    return (peaks.select("ip", "count", "event_time", F.lit("batch").alias("source"))
                 .unionByName(cached.select("ip", "count", "event_time", F.lit("cache").alias("source"))))


def bucket_scores(scores: DataFrame, expire: int) -> DataFrame:
    """Per (ip, bucket_start): bucket_end, count (null counts ignored, 0 if all null), latest event_time."""
    bucket = floor_to(F.col("event_time"), expire)
    return (scores.withColumn("bucket_start", bucket)
                  .groupBy("ip", "bucket_start")
                  .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("count"),
                       F.max("event_time").alias("event_time"))
                  .select("ip", "bucket_start", bucket_end(F.col("bucket_start"), expire).alias("bucket_end"),
                          "count", "event_time"))


def bot_buckets(buckets: DataFrame, count: int) -> DataFrame:
    """Buckets whose score reaches the click threshold."""
    return buckets.where(F.col("count") >= F.lit(count))


def containing_buckets(t: Column, expire: int) -> tuple[Column, Column]:
    """The bucket starts whose closed range ``[start, start + E]`` holds ``t``.

    Always ``floor(t / E) * E``; a time exactly on a boundary also lies in the
    previous bucket.  Matching these two starts by equality turns the interval
    join into two equi-joins.
    """
    own = floor_to(t, expire)
    previous = F.when(t == own, F.try_subtract(own, F.lit(expire)))
    return own, previous


def label_interval_join(clicks: DataFrame, buckets: DataFrame, expire: int) -> DataFrame:
    """Each click with the latest same-address bucket containing its time (both ends inclusive).

    Adds ``bucket_start`` and ``bucket_count``, null when no bucket matches.
    Buckets are unique per (ip, bucket_start), so no click is repeated.
    """
    own, previous = containing_buckets(F.col("event_time"), expire)
    b_own = buckets.select(F.col("ip").alias("_ip1"), F.col("bucket_start").alias("_own_start"),
                           F.col("count").alias("_own_count"))
    b_prev = buckets.select(F.col("ip").alias("_ip2"), F.col("bucket_start").alias("_prev_start"),
                            F.col("count").alias("_prev_count"))
    c = clicks.withColumn("_own", own).withColumn("_prev", previous)
    joined = (c.join(b_own, (F.col("ip") == F.col("_ip1")) & (F.col("_own") == F.col("_own_start")), "left")
               .join(b_prev, (F.col("ip") == F.col("_ip2")) & (F.col("_prev") == F.col("_prev_start")), "left"))
    return (joined.withColumn("bucket_start", F.coalesce("_own_start", "_prev_start"))
                  .withColumn("bucket_count", F.when(F.col("_own_start").isNotNull(), F.col("_own_count"))
                              .otherwise(F.col("_prev_count")))
                  .drop("_ip1", "_ip2", "_own", "_prev", "_own_start", "_prev_start", "_own_count", "_prev_count"))


def verdict_projection(joined: DataFrame) -> DataFrame:
    """Stored verdict columns: line_id, type 'click', ip, event_time, url, is_bot (never null)."""
    return joined.select("line_id", F.lit("click").alias("type"), "ip", "event_time", "url",
                         F.col("bucket_start").isNotNull().alias("is_bot"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over an ``accepted`` relation.

def sliding_counts_sql(accepted: str, w: int = 10, s: int = 1, keys: str = "ip") -> str:
    return f"""
SELECT {keys}, window_start, window_start + {w} AS window_end, count(*) AS count, max(event_time) AS event_time
FROM (SELECT {keys}, event_time,
             unnest(generate_series(CAST(ceil((event_time - {w - 1}) / {s}) * {s} AS BIGINT),
                                    CAST(floor(event_time / {s}) * {s} AS BIGINT), {s})) AS window_start
      FROM ({accepted}))
GROUP BY {keys}, window_start
"""


def peak_windows_sql(windows: str, keys: str = "ip") -> str:
    return f"""
SELECT {keys}, max(count) AS count, max(event_time) FILTER (WHERE rk = 1) AS event_time FROM (
  SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY count DESC) AS rk FROM ({windows}))
GROUP BY {keys}
"""


def fresh_scores_sql(as_of: int = 1709510400, e: int = 600) -> str:
    return f"""
SELECT ip, CAST(count AS BIGINT) AS count, CAST(event_time AS BIGINT) AS event_time FROM score_cache
WHERE event_time IS NOT NULL AND event_time > {as_of - e}
"""


SCORE_CACHE_SCAN_SQL = "SELECT ip, CAST(count AS BIGINT) AS count, CAST(event_time AS BIGINT) AS event_time FROM score_cache"


def bucket_scores_sql(scores: str, e: int = 600) -> str:
    return f"""
SELECT ip, bucket_start, bucket_start + {e} AS bucket_end, coalesce(sum(count), 0)::BIGINT AS count,
       max(event_time) AS event_time
FROM (SELECT *, CAST(floor(event_time / {e}) * {e} AS BIGINT) AS bucket_start FROM ({scores}))
GROUP BY ip, bucket_start
"""
