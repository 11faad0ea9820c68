"""The windowed policy: per-batch peak windows accumulate in per-address buckets.

For each micro-batch every address's busiest sliding window (computed over that
batch's clicks only) is credited to the bucket ``floor(peak time / E) * E``.  A
bucket's score after batch ``b`` is the sum of its credits up to ``b`` plus any
cached score it started with.  A click of batch ``b`` is a bot click when its
address has a bucket whose score has reached N by ``b`` and whose closed range
``[start, start + E]`` contains the click's time.

The batch form takes an explicit ``batch_id`` column, so the result does not
depend on how the input happened to be split.  Scores only grow, so each
bucket is summarised by the first batch in which it reached N; labelling is
then two equi-joins on (address, bucket start).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwarden.functions.events import floor_to
from clickwarden.operators.windows import containing_buckets, peak_windows, sliding_counts
from clickwarden.rules import DEFAULT_RULE, Rule

BEFORE_ALL_BATCHES = -(2 ** 62)


def batch_peaks(clicks: DataFrame, rule: Rule = DEFAULT_RULE, batch: str = "batch_id") -> DataFrame:
    """Per (ip, batch): the peak window count and its latest click time over that batch alone."""
    return peak_windows(sliding_counts(clicks, rule, keys=("ip", batch)), keys=("ip", batch))


def bucket_credits(peaks: DataFrame, rule: Rule = DEFAULT_RULE, batch: str = "batch_id") -> DataFrame:
    """ip, batch, bucket_start, credit, event_time."""
    return peaks.select("ip", F.col(batch).alias("batch_id"),
                        floor_to(F.col("event_time"), rule.expire).alias("bucket_start"),
                        F.col("count").cast("bigint").alias("credit"), "event_time")


def cache_credits(cache: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Starting scores from a score cache, credited before the first batch.

    Rows without count or time carry no score and are skipped.
    """
    rows = cache.where(F.col("count").isNotNull() & F.col("event_time").isNotNull())
    return rows.select("ip", F.lit(BEFORE_ALL_BATCHES).cast("bigint").alias("batch_id"),
                       floor_to(F.col("event_time").cast("bigint"), rule.expire).alias("bucket_start"),
                       F.col("count").cast("bigint").alias("credit"), F.col("event_time").cast("bigint").alias("event_time"))


def scoring_buckets(credits: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Per (ip, bucket_start) that ever scores: ``from_batch``, the first batch with score >= N."""
    running = Window.partitionBy("ip", "bucket_start").orderBy("batch_id").rangeBetween(Window.unboundedPreceding, 0)
    cum = credits.withColumn("_score", F.sum("credit").over(running))
    return (cum.groupBy("ip", "bucket_start")
               .agg(F.min(F.when(F.col("_score") >= F.lit(rule.count), F.col("batch_id"))).alias("from_batch"))
               .where(F.col("from_batch").isNotNull()))


def label_by_buckets(clicks: DataFrame, scoring: DataFrame, rule: Rule = DEFAULT_RULE,
                     batch: str = "batch_id") -> DataFrame:
    """All click columns plus ``is_bot`` from the scoring buckets."""
    own, previous = containing_buckets(F.col("event_time"), rule.expire)
    s_own = scoring.select(F.col("ip").alias("_ip1"), F.col("bucket_start").alias("_b1"), F.col("from_batch").alias("_f1"))
    s_prev = scoring.select(F.col("ip").alias("_ip2"), F.col("bucket_start").alias("_b2"), F.col("from_batch").alias("_f2"))
    c = clicks.withColumn("_own", own).withColumn("_prev", previous)
    joined = (c.join(s_own, (F.col("ip") == F.col("_ip1")) & (F.col("_own") == F.col("_b1")), "left")
               .join(s_prev, (F.col("ip") == F.col("_ip2")) & (F.col("_prev") == F.col("_b2")), "left"))
    is_bot = F.coalesce(F.col("_f1") <= F.col(batch), F.lit(False)) | F.coalesce(F.col("_f2") <= F.col(batch), F.lit(False))
    return joined.withColumn("is_bot", is_bot).drop("_ip1", "_b1", "_f1", "_ip2", "_b2", "_f2", "_own", "_prev")


def detect_bucket(clicks: DataFrame, rule: Rule = DEFAULT_RULE, batch: str = "batch_id",
                  starting_cache: DataFrame | None = None) -> DataFrame:
    """All click columns plus ``is_bot`` under the windowed policy."""
    credits = bucket_credits(batch_peaks(clicks, rule, batch), rule, batch)
    if starting_cache is not None:
        credits = credits.unionByName(cache_credits(starting_cache, rule))
    return label_by_buckets(clicks, scoring_buckets(credits, rule), rule, batch)


def detect_bucket_sql(clicks: str, n: int = 20, w: int = 10, s: int = 1, e: int = 600,
                      cache: str | None = None) -> str:
    """Reference SQL (DuckDB) over a relation of clicks with ip, event_time, batch_id."""
    cache_part = ""
    if cache:
        cache_part = f"""UNION ALL SELECT ip, -4611686018427387904 AS batch_id,
            CAST(floor(event_time / {e}) * {e} AS BIGINT) AS bucket_start, CAST(count AS BIGINT) AS credit
            FROM ({cache}) WHERE count IS NOT NULL AND event_time IS NOT NULL"""
    return f"""
WITH c AS (SELECT * FROM ({clicks})),
win AS (
  SELECT ip, batch_id, window_start, count(*) AS cnt, max(event_time) AS mt FROM (
    SELECT ip, batch_id, event_time,
           unnest(generate_series(CAST(ceil((event_time - {w - 1}) / {s}) * {s} AS BIGINT),
                                  CAST(floor(event_time / {s}) * {s} AS BIGINT), {s})) AS window_start FROM c)
  GROUP BY ip, batch_id, window_start),
peak AS (
  SELECT ip, batch_id, arg_max(mt, cnt * 10000000000 + mt) AS pt, max(cnt) AS cnt FROM win GROUP BY ip, batch_id),
credit AS (
  SELECT ip, batch_id, CAST(floor(pt / {e}) * {e} AS BIGINT) AS bucket_start, cnt AS credit FROM peak
  {cache_part}),
score AS (
  SELECT ip, bucket_start, batch_id,
         sum(credit) OVER (PARTITION BY ip, bucket_start ORDER BY batch_id RANGE UNBOUNDED PRECEDING) AS sc FROM credit),
firsts AS (SELECT ip, bucket_start, min(batch_id) AS fb FROM score WHERE sc >= {n} GROUP BY ip, bucket_start)
SELECT c.*, EXISTS (SELECT 1 FROM firsts f WHERE f.ip = c.ip AND f.fb <= c.batch_id
                    AND f.bucket_start <= c.event_time AND c.event_time <= f.bucket_start + {e}) AS is_bot
FROM c
"""
