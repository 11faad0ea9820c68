"""Reports over labelled clicks: traffic, bot exposure, ban history, feed health and sketches.

Every report pre-aggregates per (group, address) before it aggregates per
group, so distinct-address counts never need a global distinct and hot
addresses collapse to one row per group on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwarden.functions.addresses import network_of, probe_ip
from clickwarden.functions.events import floor_to, later, timestamp_to_epoch
from clickwarden.functions.urls import feed_of, url_host
from clickwarden.operators import ingest, rate, windows
from clickwarden.plans.common import REPORT_AS_OF, REPORT_HORIZON, SPAN_END, SPAN_START
from clickwarden.rules import DEFAULT_RULE, Rule, rule_profiles
from clickwarden.session import materialize
from clickwarden.sources import tables


def _accepted(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    return ingest.accepted_clicks(tables.wire_lines(spark, folder), *keep)


def _labelled_seconds(clicks: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Clicks per address and second with ``is_bot``; no click is read twice."""
    return rate.second_labels(rate.per_second(clicks), rule)


def _bot_clicks() -> Column:
    return F.coalesce(F.sum(F.when(F.col("is_bot"), F.col("clicks"))), F.lit(0)).cast("bigint")


def _in_horizon(clicks: DataFrame, as_of: int, horizon: int) -> DataFrame:
    return clicks.where((F.col("event_time") > F.lit(as_of - horizon)) & (F.col("event_time") <= F.lit(as_of)))


# --------------------------------------------------------------------------- recent traffic

def click_rate(spark: SparkSession, folder: str, as_of: int = REPORT_AS_OF, horizon: int = REPORT_HORIZON) -> DataFrame:
    """Clicks and clicks per minute per address over the last ten minutes."""
    recent = _in_horizon(_accepted(spark, folder), as_of, horizon)
    return (recent.groupBy("ip").agg(F.count(F.lit(1)).alias("clicks"))
                  .select("ip", "clicks", (F.col("clicks") / F.lit(horizon / 60.0)).alias("per_minute")))


def consecutive_pairs(clicks: DataFrame) -> DataFrame:
    """Consecutive click pairs per address in (event_time, line_id) order: ip, from_url, to_url.

    No window spans an address's whole history.  Clicks are paired inside each
    (address, second); the first click of a second pairs with the last click of
    the address's previous non-empty second, found from a one-row-per-second
    summary.  A hot address therefore splits into one task per second.
    """
    in_second = Window.partitionBy("ip", "event_time").orderBy("line_id")
    ranked = clicks.select("ip", "event_time", "line_id", "url",
                           F.lag("url").over(in_second).alias("from_url"),
                           F.row_number().over(in_second).alias("_pos"))
    inner = ranked.where(F.col("_pos") > 1).select("ip", "from_url", F.col("url").alias("to_url"))
    seconds = clicks.groupBy("ip", "event_time").agg(
        F.min_by("url", "line_id").alias("_first_url"), F.max_by("url", "line_id").alias("_last_url"))
    by_second = Window.partitionBy("ip").orderBy("event_time")
    linked = seconds.select("ip", F.lag("_last_url").over(by_second).alias("from_url"),
                            F.col("_first_url").alias("to_url"),
                            F.row_number().over(by_second).alias("_pos"))
    across = linked.where(F.col("_pos") > 1).select("ip", "from_url", "to_url")
    return inner.unionByName(across)


def url_transitions(spark: SparkSession, folder: str, as_of: int = REPORT_AS_OF,
                    horizon: int = REPORT_HORIZON) -> DataFrame:
    """Consecutive page pairs per address over the last ten minutes, with their counts."""
    recent = _in_horizon(_accepted(spark, folder), as_of, horizon)
    return consecutive_pairs(recent).groupBy("ip", "from_url", "to_url").agg(F.count(F.lit(1)).alias("n"))


def traffic_report_10min(spark: SparkSession, folder: str, as_of: int = REPORT_AS_OF,
                         horizon: int = REPORT_HORIZON) -> DataFrame:
    """Per address over the last ten minutes: clicks, rate, pages, page changes and ban status now.

    An address is banned now exactly when it has a trigger within the last E seconds, so older clicks aren't needed.
    """
    rule = DEFAULT_RULE
    clicks = materialize(_in_horizon(_accepted(spark, folder), as_of, max(horizon, rule.expire + rule.window)), "recent-clicks")
    recent = _in_horizon(clicks, as_of, horizon)
    changes = (consecutive_pairs(recent)
               .groupBy("ip").agg(F.count_if(~F.col("from_url").eqNullSafe(F.col("to_url"))).alias("transitions")))
    per_ip = recent.groupBy("ip").agg(F.count(F.lit(1)).alias("clicks"), F.countDistinct("url").alias("pages"))
    triggers = rate.trigger_seconds(clicks, rule).where(F.col("event_time") >= F.lit(as_of - rule.expire))
    banned = triggers.select("ip", F.lit(True).alias("_b")).distinct()
    return (per_ip.join(changes, "ip", "left").join(banned, "ip", "left")
                  .select("ip", "clicks", (F.col("clicks") / F.lit(horizon / 60.0)).alias("per_minute"), "pages",
                          F.coalesce("transitions", F.lit(0)).cast("bigint").alias("transitions"),
                          F.coalesce("_b", F.lit(False)).alias("banned")))


# --------------------------------------------------------------------------- bot exposure

def billable_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Per banner page and UTC day: clicks, bot clicks and the clicks an advertiser pays for."""
    lab = rate.label_counts(_accepted(spark, folder), "url", "event_date")
    return (lab.groupBy("url", "event_date")
               .agg(F.sum("clicks").alias("clicks"), _bot_clicks().alias("bot_clicks"))
               .withColumn("billable_clicks", F.col("clicks") - F.col("bot_clicks")))


def _per_group_and_ip(lab: DataFrame, *groups: str) -> DataFrame:
    return lab.groupBy(*groups, "ip").agg(F.sum("clicks").alias("_c"), _bot_clicks().alias("_b"))


def site_bot_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Per advertised host: clicks, bot clicks, bot addresses and the bot share."""
    lab = rate.label_counts(_accepted(spark, folder).withColumn("host", url_host(F.col("url"))), "host")
    per = _per_group_and_ip(lab, "host")
    return (per.groupBy("host").agg(F.sum("_c").alias("clicks"), F.sum("_b").alias("bot_clicks"),
                                    F.count_if(F.col("_b") > 0).alias("bot_ips"))
               .select("host", F.col("clicks").cast("bigint"), F.col("bot_clicks").cast("bigint"), "bot_ips",
                       (F.col("bot_clicks") / F.col("clicks")).alias("bot_share")))


def hourly_bot_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per event-time hour: clicks, bot clicks, active addresses and active bots."""
    lab = _labelled_seconds(_accepted(spark, folder)).withColumn("hour_start", floor_to(F.col("event_time"), 3600))
    per = _per_group_and_ip(lab, "hour_start")
    return per.groupBy("hour_start").agg(
        F.sum("_c").cast("bigint").alias("clicks"), F.sum("_b").cast("bigint").alias("bot_clicks"),
        F.count(F.lit(1)).alias("ips"), F.count_if(F.col("_b") > 0).alias("bot_ips"))


def _ip_totals(lab: DataFrame) -> DataFrame:
    bot_t = F.when(F.col("is_bot"), F.col("event_time"))
    return lab.groupBy("ip").agg(F.sum("clicks").alias("clicks"), _bot_clicks().alias("bot_clicks"),
                                 F.min(bot_t).alias("first_bot_time"), F.max(bot_t).alias("last_bot_time"))


def top_bot_ips(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k addresses with the most bot-labelled clicks (ties by address)."""
    per = _ip_totals(_labelled_seconds(_accepted(spark, folder))).where(F.col("bot_clicks") > 0)
    top = per.orderBy(F.col("bot_clicks").desc(), F.col("ip").asc()).limit(k)
    order = Window.orderBy(F.col("bot_clicks").desc(), F.col("ip").asc())
    return top.select(F.row_number().over(order).alias("rank"), "ip", "bot_clicks", "clicks")


def bot_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Bot addresses grouped by IPv4 /24 and IPv6 /64 network, to expose bot farms."""
    per = _ip_totals(_labelled_seconds(_accepted(spark, folder))).withColumn("network", network_of(F.col("ip")))
    return (per.groupBy("network")
               .agg(F.count_if(F.col("bot_clicks") > 0).alias("bot_ips"),
                    F.sum("bot_clicks").cast("bigint").alias("bot_clicks"),
                    F.sum("clicks").cast("bigint").alias("clicks"),
                    F.min("first_bot_time").alias("first_bot_time"), F.max("last_bot_time").alias("last_bot_time"))
               .where(F.col("bot_ips") > 0))


def partner_bot_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per partner feed and UTC day: accepted clicks, bot clicks, bot addresses and the bot share."""
    clicks = _accepted(spark, folder, "file_path").withColumn("feed", feed_of(F.col("file_path"))).drop("file_path")
    per = _per_group_and_ip(rate.label_counts(clicks, "feed", "event_date"), "feed", "event_date")
    return (per.groupBy("feed", "event_date")
               .agg(F.sum("_c").cast("bigint").alias("clicks"), F.sum("_b").cast("bigint").alias("bot_clicks"),
                    F.count_if(F.col("_b") > 0).alias("bot_ips"))
               .withColumn("bot_share", F.col("bot_clicks") / F.col("clicks")))


def bot_ip_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour: ban intervals starting and ending in it, to see how fast bot farms rotate addresses."""
    iv = rate.ban_intervals(_accepted(spark, folder), DEFAULT_RULE)
    starts = iv.groupBy(floor_to(F.col("banned_from"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("bans_started"))
    ends = iv.groupBy(floor_to(F.col("banned_until"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("bans_ended"))
    return (starts.join(ends, "hour_start", "full")
                  .select("hour_start", F.coalesce("bans_started", F.lit(0)).alias("bans_started"),
                          F.coalesce("bans_ended", F.lit(0)).alias("bans_ended")))


def bot_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Per bot address: ban intervals, first trigger, last release and total banned time."""
    iv = rate.ban_intervals(_accepted(spark, folder), DEFAULT_RULE)
    return iv.groupBy("ip").agg(
        F.count(F.lit(1)).alias("intervals"), F.min("banned_from").alias("first_banned_from"),
        F.max("banned_until").alias("last_banned_until"),
        F.sum(F.col("banned_until") - F.col("banned_from")).cast("bigint").alias("banned_seconds"),
        F.sum("triggers").cast("bigint").alias("triggers"))


def banned_count_per_minute(spark: SparkSession, folder: str, start: int = SPAN_START, end: int = SPAN_END,
                            step: int = 60) -> DataFrame:
    """How many addresses are banned at each minute of the span.

    Each interval adds +1 at the first grid minute it covers and -1 after the
    last; a running sum over the (fixed-size) minute grid gives the series.
    """
    iv = rate.ban_intervals(_accepted(spark, folder), DEFAULT_RULE)
    last_k = (end - start) // step
    first = F.ceil((F.greatest("banned_from", F.lit(start)) - F.lit(start)) / F.lit(step))
    last = F.floor((F.greatest(F.least("banned_until", F.lit(end)), F.lit(start - 1)) - F.lit(start)) / F.lit(step))
    spans = iv.select(first.alias("a"), last.alias("b")).where(F.col("a") <= F.col("b"))
    deltas = (spans.select(F.col("a").alias("k"), F.lit(1).alias("d"))
                   .unionByName(spans.select((F.col("b") + 1).alias("k"), F.lit(-1).alias("d")))
                   .groupBy("k").agg(F.sum("d").alias("d")))
    grid = spark.range(0, last_k + 1).withColumnRenamed("id", "k")
    series = grid.join(deltas, "k", "left").select("k", F.coalesce("d", F.lit(0)).alias("d"))
    running = F.sum("d").over(Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0))
    return series.select((F.lit(start) + F.col("k") * F.lit(step)).cast("bigint").alias("as_of"),
                         running.cast("bigint").alias("banned_ips"))


def rule_profile_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """The rate rule under every stored rule profile: how much traffic each would flag.

    The settings table is a handful of profiles; each becomes one labelling
    branch over the same clicks per address and second, unioned into one plan.
    """
    seconds = materialize(rate.per_second(_accepted(spark, folder)), "click-seconds")
    profiles = rule_profiles(tables.rule_settings(spark, folder)).collect()
    parts = []
    for p in profiles:
        rule = Rule(count=int(p["count"]), window=int(p["window_s"]), slide=int(p["slide_s"]),
                    expire=int(p["expire_s"]), cache_ttl=int(p["cache_ttl_s"]))
        per = _per_group_and_ip(rate.second_labels(seconds, rule))
        parts.append(per.groupBy().agg(F.sum("_c").alias("clicks"), F.sum("_b").alias("bot_clicks"),
                                       F.count_if(F.col("_b") > 0).alias("bot_ips"))
                        .select(F.lit(p["profile"]).alias("profile"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("profile", F.coalesce(F.col("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
                      F.coalesce(F.col("bot_clicks"), F.lit(0)).cast("bigint").alias("bot_clicks"), "bot_ips",
                      (F.col("bot_clicks") / F.col("clicks")).alias("bot_share"))


# --------------------------------------------------------------------------- windows and sketches

def sliding_click_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks and latest click time per address and sliding window."""
    return windows.sliding_counts(_accepted(spark, folder), DEFAULT_RULE)


def peak_window_per_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Each address's busiest sliding window."""
    return windows.peak_windows(windows.sliding_counts(_accepted(spark, folder), DEFAULT_RULE))


def approx_peak_quantiles(spark: SparkSession, folder: str,
                          qs: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Approximate quantiles of the per-address peak ten-second click count."""
    peaks = windows.peak_windows(windows.sliding_counts(_accepted(spark, folder), DEFAULT_RULE))
    arr = peaks.groupBy().agg(F.percentile_approx("count", list(qs), 10000).alias("_v"))
    qarr = F.array(*[F.lit(q) for q in qs])
    return arr.select(F.inline(F.arrays_zip(qarr.alias("q"), F.col("_v").alias("value")))).select(
        F.col("q").cast("double"), F.col("value").cast("bigint"))


def approx_distinct_ips_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per host and hour: exact clicks and a HyperLogLog++ estimate of distinct addresses."""
    clicks = _accepted(spark, folder).select(url_host(F.col("url")).alias("host"),
                                             floor_to(F.col("event_time"), 3600).alias("hour_start"), "ip")
    return clicks.groupBy("host", "hour_start").agg(
        F.count(F.lit(1)).alias("clicks"), F.approx_count_distinct("ip", 0.01).cast("double").alias("approx_ips"))


def heavy_hitter_ips(spark: SparkSession, folder: str, share: float = 0.01, width: int = 600) -> DataFrame:
    """Per ten-minute window, addresses sending at least ``share`` of its clicks.

    Counts are exact: a distributed count per (window, address) needs memory
    per task bounded by its partition, and one total per window joins back.
    """
    clicks = _accepted(spark, folder).withColumn("window_start", floor_to(F.col("event_time"), width))
    per = clicks.groupBy("window_start", "ip").agg(F.count(F.lit(1)).alias("approx_clicks"))
    totals = per.groupBy("window_start").agg(F.sum("approx_clicks").alias("_t"))
    return (per.join(totals, "window_start").where(F.col("approx_clicks") >= F.lit(share) * F.col("_t"))
               .select("window_start", "ip", "approx_clicks"))


# --------------------------------------------------------------------------- feed and payload audits

def feed_lateness(spark: SparkSession, folder: str, late_after: int = 60) -> DataFrame:
    """Per partner: how late its clicks land (counts, nearest-rank p50 and p99, maximum).

    Lines are counted by delay first; a running sum over the delays then finds the ranks.
    """
    lines = tables.wire_lines(spark, folder)
    routed = ingest.classify_lines(lines).withColumn("feed", feed_of(F.col("file_path")))
    acc = F.col("route") == ingest.ACCEPTED
    landed = timestamp_to_epoch(F.col("landed_at"))
    # A difference beyond 64 bits counts as the farthest one.
    farthest = F.when(F.col("event_time") < 0, F.lit(2**63 - 1)).otherwise(F.lit(-2**63))
    delay = F.when(acc & landed.isNotNull(), F.coalesce(F.try_subtract(landed, F.col("event_time")), farthest))
    d = routed.select("feed", delay.alias("delay")).groupBy("feed", "delay").agg(F.count(F.lit(1)).alias("_n"))
    clicks = F.when(F.col("delay").isNotNull(), F.col("_n")).otherwise(0)
    up_to = Window.partitionBy("feed").orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_upto", F.sum(clicks).over(up_to))
    totals = d.groupBy("feed").agg(F.max("_upto").alias("_clicks")).withColumnRenamed("feed", "_feed")
    d = d.join(totals, F.col("feed").eqNullSafe(F.col("_feed")))
    where = lambda test: F.coalesce(F.sum(F.when(test, F.col("_n"))), F.lit(0)).cast("bigint")
    ranked = lambda percent: F.min(F.when(F.col("_upto") * 100 >= F.col("_clicks") * percent, F.col("delay"))).cast("bigint")
    return d.groupBy("feed").agg(
        F.sum("_n").cast("bigint").alias("lines"), where(F.col("delay").isNotNull()).alias("clicks"),
        where(F.col("delay") > late_after).alias("late_clicks"), where(F.col("delay") < 0).alias("future_clicks"),
        ranked(50).alias("p50_delay"), ranked(99).alias("p99_delay"), F.max("delay").cast("bigint").alias("max_delay"))


def landing_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """An audit row per landed file: lines, accepted clicks, rejects, other events, time range, addresses."""
    routed = ingest.classify_lines(tables.wire_lines(spark, folder))
    acc = F.col("route") == ingest.ACCEPTED
    per_ip = routed.groupBy("file_path", "landed_at", F.when(acc, F.col("ip")).alias("_ip")).agg(
        F.count(F.lit(1)).alias("_lines"), F.count_if(acc).alias("_clicks"),
        F.count_if(F.col("route") == ingest.REJECTED).alias("_rej"),
        F.min(F.when(acc, F.col("event_time"))).alias("_min"), F.max(F.when(acc, F.col("event_time"))).alias("_max"))
    out = per_ip.groupBy("file_path").agg(
        F.min("landed_at").alias("landed_at"), F.sum("_lines").cast("bigint").alias("lines"),
        F.sum("_clicks").cast("bigint").alias("clicks"), F.sum("_rej").cast("bigint").alias("rejected"),
        F.min("_min").alias("min_event_time"), F.max("_max").alias("max_event_time"),
        F.count("_ip").alias("ips"))
    return out.select("file_path", feed_of(F.col("file_path")).alias("feed"), "landed_at", "lines", "clicks",
                      "rejected", (F.col("lines") - F.col("clicks") - F.col("rejected")).alias("other"),
                      "min_event_time", "max_event_time", "ips")


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per partner and reason: quarantined lines and the smallest example line id."""
    routed = ingest.classify_lines(tables.wire_lines(spark, folder)).where(F.col("route") == ingest.REJECTED)
    return (routed.groupBy(feed_of(F.col("file_path")).alias("feed"), "reason")
                  .agg(F.count(F.lit(1)).alias("lines"), F.min("line_id").alias("example_line_id")))


def repeated_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Message texts that arrived more than once: copies, files and the first line id."""
    lines = tables.wire_lines(spark, folder)
    per_file = lines.groupBy("value", "file_path").agg(F.count(F.lit(1)).alias("_c"), F.min("line_id").alias("_m"))
    return (per_file.groupBy("value").agg(F.sum("_c").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("files"),
                                          F.min("_m").alias("first_line_id"))
                    .where(F.col("copies") > 1))


def address_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses sent in more than one spelling (padding, letter case)."""
    rows = ingest.drop_malformed(tables.wire_lines(spark, folder)).where(F.col("ip").isNotNull())
    per = rows.groupBy(probe_ip(F.col("ip")).alias("address"), "ip").agg(F.count(F.lit(1)).alias("_c"))
    return (per.groupBy("address").agg(F.count(F.lit(1)).alias("spellings"), F.sum("_c").cast("bigint").alias("lines"))
               .where(F.col("spellings") >= 2))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_ACC = ingest.ACCEPTED_CLICKS_SQL
_LAB = rate.detect_rate_sql(_ACC)
_IV = rate.ban_intervals_sql(_ACC)
_RECENT = f"SELECT * FROM ({_ACC}) WHERE event_time > {REPORT_AS_OF - REPORT_HORIZON} AND event_time <= {REPORT_AS_OF}"
_HOST = "CASE WHEN strpos(url, '://') > 0 THEN lower(regexp_extract(split_part(url, '://', 2), '^([^/?#]*)', 1)) END"
_FEED = "CASE WHEN strpos(file_path, 'feed=') > 0 THEN split_part(split_part(file_path, 'feed=', 2), '/', 1) END"

CLICK_RATE_SQL = f"SELECT ip, count(*) AS clicks, count(*) / 10.0 AS per_minute FROM ({_RECENT}) GROUP BY ip"

URL_TRANSITIONS_SQL = f"""
SELECT ip, from_url, to_url, count(*) AS n FROM (
  SELECT ip, lag(url) OVER (PARTITION BY ip ORDER BY event_time, line_id) AS from_url, url AS to_url,
         row_number() OVER (PARTITION BY ip ORDER BY event_time, line_id) AS pos FROM ({_RECENT}))
WHERE pos > 1 GROUP BY ALL
"""

TRAFFIC_REPORT_10MIN_SQL = f"""
WITH r AS (SELECT * FROM ({_RECENT})),
p AS (SELECT ip, lag(url) OVER (PARTITION BY ip ORDER BY event_time, line_id) AS f, url AS t,
             row_number() OVER (PARTITION BY ip ORDER BY event_time, line_id) AS pos FROM r),
tr AS (SELECT ip, count(*) FILTER (WHERE pos > 1 AND f IS DISTINCT FROM t) AS transitions FROM p GROUP BY ip),
b AS (SELECT DISTINCT ip FROM ({_IV}) WHERE banned_from <= {REPORT_AS_OF} AND {REPORT_AS_OF} <= banned_until)
SELECT r.ip, count(*) AS clicks, count(*) / 10.0 AS per_minute, count(DISTINCT url) AS pages,
       any_value(tr.transitions) AS transitions, bool_or(b.ip IS NOT NULL) AS banned
FROM r JOIN tr USING (ip) LEFT JOIN b USING (ip) GROUP BY r.ip
"""

BILLABLE_CLICKS_SQL = f"""
SELECT url, DATE '1970-01-01' + CAST(floor(event_time / 86400) AS INTEGER) AS event_date, count(*) AS clicks,
       count(*) FILTER (WHERE is_bot) AS bot_clicks, count(*) - count(*) FILTER (WHERE is_bot) AS billable_clicks
FROM ({_LAB}) GROUP BY ALL
"""

SITE_BOT_EXPOSURE_SQL = f"""
SELECT {_HOST} AS host, count(*) AS clicks, count(*) FILTER (WHERE is_bot) AS bot_clicks,
       count(DISTINCT ip) FILTER (WHERE is_bot) AS bot_ips, count(*) FILTER (WHERE is_bot) / count(*) AS bot_share
FROM ({_LAB}) GROUP BY 1
"""

HOURLY_BOT_SHARE_SQL = f"""
SELECT CAST(floor(event_time / 3600) * 3600 AS BIGINT) AS hour_start, count(*) AS clicks,
       count(*) FILTER (WHERE is_bot) AS bot_clicks, count(DISTINCT ip) AS ips, count(DISTINCT ip) FILTER (WHERE is_bot) AS bot_ips
FROM ({_LAB}) GROUP BY 1
"""

TOP_BOT_IPS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY bot_clicks DESC, ip) AS INTEGER) AS rank, ip, bot_clicks, clicks FROM (
  SELECT ip, count(*) FILTER (WHERE is_bot) AS bot_clicks, count(*) AS clicks FROM ({_LAB}) GROUP BY ip HAVING bot_clicks > 0)
ORDER BY bot_clicks DESC, ip LIMIT 20
"""

BOT_LIFETIMES_SQL = f"""
SELECT ip, count(*) AS intervals, min(banned_from) AS first_banned_from, max(banned_until) AS last_banned_until,
       sum(banned_until - banned_from)::BIGINT AS banned_seconds, sum(triggers)::BIGINT AS triggers
FROM ({_IV}) GROUP BY ip
"""

BANNED_COUNT_PER_MINUTE_SQL = f"""
SELECT g.as_of, count(i.ip) AS banned_ips
FROM (SELECT {SPAN_START} + 60 * k AS as_of FROM range(0, {(SPAN_END - SPAN_START) // 60 + 1}) t(k)) g
LEFT JOIN ({_IV}) i ON i.banned_from <= g.as_of AND g.as_of <= i.banned_until
GROUP BY g.as_of
"""

RULE_PROFILE_SWEEP_SQL_TEMPLATE = """
SELECT '{profile}' AS profile, count(*) AS clicks, count(*) FILTER (WHERE is_bot) AS bot_clicks,
       count(DISTINCT ip) FILTER (WHERE is_bot) AS bot_ips, count(*) FILTER (WHERE is_bot) / count(*) AS bot_share
FROM ({labelled})
"""


def rule_profile_sweep_sql(profiles: list[tuple[str, int, int, int]]) -> str:
    """One branch per (profile, count, window_s, expire_s)."""
    parts = [RULE_PROFILE_SWEEP_SQL_TEMPLATE.format(profile=p, labelled=rate.detect_rate_sql(_ACC, n, w, e))
             for p, n, w, e in profiles]
    return " UNION ALL ".join(parts)


RULE_PROFILE_SWEEP_SQL = rule_profile_sweep_sql([
    ("default", 20, 10, 600), ("strict", 10, 10, 1800), ("loose", 40, 10, 300),
    ("short_window", 5, 2, 600), ("long_window", 60, 60, 3600)])

SLIDING_CLICK_COUNTS_SQL = windows.sliding_counts_sql(_ACC)
PEAK_WINDOW_PER_IP_SQL = windows.peak_windows_sql(SLIDING_CLICK_COUNTS_SQL)

APPROX_DISTINCT_IPS_HOURLY_CHECK_SQL = f"""
SELECT {_HOST} AS host, CAST(floor(event_time / 3600) * 3600 AS BIGINT) AS hour_start, count(*) AS clicks,
       count(DISTINCT ip) AS exact_ips FROM ({_ACC}) GROUP BY 1, 2
"""

HEAVY_HITTER_IPS_CHECK_SQL = f"""
SELECT window_start, ip, c AS approx_clicks, c / t AS share FROM (
  SELECT *, sum(c) OVER (PARTITION BY window_start) AS t FROM (
    SELECT CAST(floor(event_time / 600) * 600 AS BIGINT) AS window_start, ip, count(*) AS c FROM ({_ACC}) GROUP BY 1, 2))
"""

HEAVY_HITTER_IPS_SQL = f"""
SELECT window_start, ip, approx_clicks FROM ({HEAVY_HITTER_IPS_CHECK_SQL}) WHERE approx_clicks >= 0.01 * (approx_clicks / share)
"""

FEED_LATENESS_SQL = f"""
WITH c AS (SELECT {_FEED} AS feed, CAST(floor(epoch_us(landed_at) / 1000000) AS BIGINT) - event_time AS delay FROM ({_ACC})),
l AS (SELECT {_FEED} AS feed, count(*) AS lines FROM wire_lines GROUP BY 1)
SELECT l.feed, l.lines, count(c.delay) AS clicks, count(*) FILTER (WHERE c.delay > 60) AS late_clicks,
       count(*) FILTER (WHERE c.delay < 0) AS future_clicks,
       CAST(quantile_disc(c.delay, 0.5) AS BIGINT) AS p50_delay, CAST(quantile_disc(c.delay, 0.99) AS BIGINT) AS p99_delay,
       max(c.delay) AS max_delay
FROM l LEFT JOIN c USING (feed) GROUP BY l.feed, l.lines
"""

LANDING_FILE_MANIFEST_SQL = f"""
WITH cl AS (SELECT * FROM ({ingest.CLASSIFIED_LINES_SQL})),
a AS (SELECT file_path, count(*) AS clicks, min(event_time) AS mn, max(event_time) AS mx, count(DISTINCT ip) AS ips
      FROM ({_ACC}) GROUP BY 1),
f AS (SELECT file_path, min(landed_at) AS landed_at, count(*) AS lines, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
      FROM cl GROUP BY 1)
SELECT f.file_path, {_FEED.replace('file_path', 'f.file_path')} AS feed, f.landed_at, f.lines, coalesce(a.clicks, 0) AS clicks,
       f.rejected, f.lines - coalesce(a.clicks, 0) - f.rejected AS other, a.mn AS min_event_time, a.mx AS max_event_time,
       coalesce(a.ips, 0) AS ips
FROM f LEFT JOIN a USING (file_path)
"""

REJECT_REASON_COUNTS_SQL = f"""
SELECT {_FEED} AS feed, reason, count(*) AS lines, min(line_id) AS example_line_id
FROM ({ingest.CLASSIFIED_LINES_SQL}) WHERE reason IS NOT NULL GROUP BY 1, 2
"""

REPEATED_PAYLOADS_SQL = """
SELECT value, count(*) AS copies, count(DISTINCT file_path) AS files, min(line_id) AS first_line_id
FROM wire_lines GROUP BY value HAVING count(*) > 1
"""

ADDRESS_SPELLINGS_SQL = f"""
SELECT lower(trim(ip)) AS address, count(DISTINCT ip) AS spellings, count(*) AS lines
FROM ({ingest.DROP_MALFORMED_SQL}) WHERE ip IS NOT NULL GROUP BY 1 HAVING count(DISTINCT ip) >= 2
"""

PARTNER_BOT_SHARE_SQL = f"""
SELECT {_FEED} AS feed, DATE '1970-01-01' + CAST(floor(event_time / 86400) AS INTEGER) AS event_date,
       count(*) AS clicks, count(*) FILTER (WHERE is_bot) AS bot_clicks,
       count(DISTINCT ip) FILTER (WHERE is_bot) AS bot_ips, count(*) FILTER (WHERE is_bot) / count(*) AS bot_share
FROM (SELECT l.*, a.file_path FROM ({_LAB}) l JOIN ({_ACC}) a USING (line_id)) GROUP BY 1, 2
"""

BOT_IP_CHURN_SQL = f"""
WITH iv AS ({_IV}),
s AS (SELECT CAST(floor(banned_from / 3600) * 3600 AS BIGINT) AS hour_start, count(*) AS bans_started FROM iv GROUP BY 1),
e AS (SELECT CAST(floor(banned_until / 3600) * 3600 AS BIGINT) AS hour_start, count(*) AS bans_ended FROM iv GROUP BY 1)
SELECT coalesce(s.hour_start, e.hour_start) AS hour_start, coalesce(bans_started, 0) AS bans_started,
       coalesce(bans_ended, 0) AS bans_ended
FROM s FULL OUTER JOIN e ON s.hour_start = e.hour_start
"""
