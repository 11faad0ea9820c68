"""The rate rule: more than N clicks from one address in W seconds of event time.

For a click at ``t`` let ``n`` be its address's clicks in ``(t - W, t]``, all
clicks of second ``t`` included.  A click is a *trigger* when ``n > N``.  A click
is a bot click when some trigger of its address lies in ``[t - E, t]``, i.e. the
latest trigger at or before ``t`` is at most E seconds old.  Triggers turn into
ban intervals: an interval starts at a trigger with no earlier trigger within E
seconds and ends E seconds after its last trigger.

Scale: a bot is a hot key by definition (one address may send a third of all
traffic), so the rule never windows over raw clicks.  Clicks are first
pre-aggregated per (address, second) with map-side partial aggregation; the
windows then run over per-second counts partitioned by (address, time slab),
where each slab also receives the few seconds of history its windows look back
into (a "halo").  The work per task is bounded by the slab width in seconds,
whatever the traffic of one address.  Labels join back to clicks on
(address, second); adaptive execution splits a hot second on that join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwarden.functions.events import floor_to, later
from clickwarden.rules import DEFAULT_RULE, Rule
from clickwarden.session import materialize


def per_second(clicks: DataFrame, key: str = "ip", time: str = "event_time") -> DataFrame:
    """Clicks per (key, second): ``clicks``."""
    return clicks.groupBy(key, time).agg(F.count(F.lit(1)).alias("clicks"))


def slab_width(halo: int) -> int:
    """Slabs are at least an hour and at least eight halos wide."""
    return max(3600, 8 * halo)


def with_halo(rows: DataFrame, halo: int, time: str = "event_time") -> DataFrame:
    """Assign each row to its time slab and copy rows within ``halo`` s of the next slab into it.

    Adds ``slab``, ``place`` (seconds since the slab's start) and ``is_halo``.  A window whose frame looks back at most
    ``halo`` seconds, partitioned by (key, slab), then sees every row it needs;
    only rows with ``is_halo = false`` are results.
    """
    width = slab_width(halo)
    # On whole numbers and without sums, so that every 64-bit time has its slab.
    place = F.pmod(F.col(time), F.lit(width))
    slab = F.expr(f"`{time}` div {width}L - if(`{time}` % {width}L < 0, 1L, 0L)")
    slabs = F.when(place >= F.lit(width - halo),
                   F.array(F.struct(slab.alias("slab"), place.alias("place"), F.lit(False).alias("is_halo")),
                           F.struct((slab + 1).alias("slab"), (place - width).alias("place"), F.lit(True).alias("is_halo")))
                   ).otherwise(F.array(F.struct(slab.alias("slab"), place.alias("place"), F.lit(False).alias("is_halo"))))
    return rows.select("*", F.inline(slabs))


def second_labels(seconds: DataFrame, rule: Rule = DEFAULT_RULE, key: str = "ip") -> DataFrame:
    """Rate-rule results per (key, second) from per-second click counts.

    Input columns: key, event_time, clicks.  Output adds ``n`` (clicks in
    ``(t - W, t]``), ``is_trigger`` (n > N), ``last_trigger`` (latest trigger second
    in ``[t - E, t]``, or null) and ``is_bot``.
    """
    halo = rule.expire + rule.window - 1
    rows = with_halo(seconds, halo)
    order = Window.partitionBy(key, "slab").orderBy("place")
    n = F.sum("clicks").over(order.rangeBetween(-(rule.window - 1), 0))
    rows = rows.withColumn("n", n).withColumn("is_trigger", F.col("n") > F.lit(rule.count))
    trig_time = F.when(F.col("is_trigger"), F.col("event_time"))
    last_trigger = F.max(trig_time).over(order.rangeBetween(-rule.expire, 0))
    return (rows.withColumn("last_trigger", last_trigger)
                .where(~F.col("is_halo"))
                .select(key, "event_time", "clicks", "n", "is_trigger", "last_trigger",
                        F.col("last_trigger").isNotNull().alias("is_bot")))


def second_counts_in_window(seconds: DataFrame, window: int, key: str = "ip") -> DataFrame:
    """Per (key, second): ``n``, the clicks in ``(t - window, t]``."""
    rows = with_halo(seconds, window - 1)
    order = Window.partitionBy(key, "slab").orderBy("place").rangeBetween(-(window - 1), 0)
    return (rows.withColumn("n", F.sum("clicks").over(order))
                .where(~F.col("is_halo")).select(key, "event_time", "clicks", "n"))


def rate_triggers(clicks: DataFrame, rule: Rule = DEFAULT_RULE, reuse: bool = True) -> DataFrame:
    """Per click: line_id, ip, event_time, n, is_trigger.

    With ``reuse`` the clicks are materialized once, since they are both
    aggregated and joined back.
    """
    if reuse:
        clicks = materialize(clicks.select("line_id", "ip", "event_time"), "clicks")
    counts = second_counts_in_window(per_second(clicks), rule.window)
    return (clicks.join(counts, ["ip", "event_time"], "inner")
                  .select("line_id", "ip", "event_time", "n", (F.col("n") > F.lit(rule.count)).alias("is_trigger")))


def label_clicks(clicks: DataFrame, rule: Rule = DEFAULT_RULE, key: str = "ip", reuse: bool = True) -> DataFrame:
    """All click columns plus ``is_bot`` under the rate rule; one row per input click.

    With ``reuse`` the clicks are materialized once (they are aggregated per
    second and joined back to their labels); pass False for inputs that are
    cheap to read twice.
    """
    if reuse:
        clicks = materialize(clicks, "clicks")
    return _with_labels(clicks, per_second(clicks, key), rule, key)


def _with_labels(rows: DataFrame, seconds: DataFrame, rule: Rule, key: str) -> DataFrame:
    """``rows`` with ``is_bot``; only the few bot seconds are joined."""
    bots = second_labels(seconds, rule, key).where("is_bot").select(key, "event_time", "is_bot")
    return rows.join(bots, [key, "event_time"], "left").withColumn("is_bot", F.coalesce("is_bot", F.lit(False)))


def label_counts(clicks: DataFrame, *groups: str, rule: Rule = DEFAULT_RULE, key: str = "ip") -> DataFrame:
    """Clicks per address, second and ``groups``, with ``is_bot``: what reports on groups need instead of single clicks."""
    counts = materialize(clicks.groupBy(key, "event_time", *groups).agg(F.count(F.lit(1)).alias("clicks")), "click-counts")
    return _with_labels(counts, counts.groupBy(key, "event_time").agg(F.sum("clicks").alias("clicks")), rule, key)


def detect_rate(clicks: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Verdicts: line_id, type, ip, event_time, url, is_bot."""
    return label_clicks(clicks, rule).select("line_id", "type", "ip", "event_time", "url", "is_bot")


def trigger_seconds(clicks: DataFrame, rule: Rule = DEFAULT_RULE, key: str = "ip") -> DataFrame:
    """Seconds holding triggers: key, event_time, triggers (trigger clicks in that second)."""
    counts = second_counts_in_window(per_second(clicks, key), rule.window, key)
    return (counts.where(F.col("n") > F.lit(rule.count))
                  .select(key, "event_time", F.col("clicks").alias("triggers")))


def triggers_with_interval(triggers: DataFrame, expire: int, key: str = "ip", slab: int = 86400) -> DataFrame:
    """Trigger seconds (key, event_time, triggers) with ``banned_from``, the first trigger of their ban interval.

    A new interval starts where the gap to the previous trigger exceeds E (a gap
    of exactly E continues it).  Gaps and islands are found per
    (address, day slab) and stitched across slabs through one summary row per
    slab: the previous slab's last trigger decides whether a slab's first
    trigger starts an interval, and the latest earlier start names the interval
    of triggers before a slab's own first start.  No task holds more than one
    slab of one address.
    """
    trig = materialize(triggers.select(key, "event_time", "triggers"), "trigger-seconds")
    t = trig.withColumn("_slab", floor_to(F.col("event_time"), slab))
    in_slab = Window.partitionBy(key, "_slab").orderBy("event_time")
    before = Window.partitionBy(key).orderBy("_slab").rowsBetween(Window.unboundedPreceding, -1)
    last_before = (t.groupBy(key, "_slab").agg(F.max("event_time").alias("_smax"))
                    .select(key, "_slab", F.max("_smax").over(before).alias("_prev_max")))
    prev = F.coalesce(F.lag("event_time").over(in_slab), F.col("_prev_max"))
    starts = (t.join(last_before, [key, "_slab"])
               .withColumn("_start", F.when(prev.isNull() | F.coalesce(F.try_subtract(F.col("event_time"), prev) > F.lit(expire), F.lit(True)),
                                            F.col("event_time"))))
    start_before = (starts.groupBy(key, "_slab").agg(F.max("_start").alias("_sstart"))
                          .select(key, "_slab", F.max("_sstart").over(before).alias("_prev_start")))
    local_start = F.max("_start").over(in_slab.rowsBetween(Window.unboundedPreceding, 0))
    return (starts.join(start_before, [key, "_slab"])
                  .select(key, "event_time", "triggers", F.coalesce(local_start, F.col("_prev_start")).alias("banned_from")))


def intervals_from_triggers(triggers: DataFrame, expire: int, key: str = "ip", slab: int = 86400) -> DataFrame:
    """Ban intervals from trigger seconds (key, event_time, triggers), found in slabs of ``slab`` seconds."""
    return (triggers_with_interval(triggers, expire, key, slab).groupBy(key, "banned_from")
            .agg(later(F.max("event_time"), expire).alias("banned_until"), F.sum("triggers").cast("bigint").alias("triggers")))


def ban_intervals(clicks: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """ip, banned_from, banned_until, triggers: one row per ban interval."""
    return intervals_from_triggers(trigger_seconds(clicks, rule), rule.expire).select(
        "ip", "banned_from", "banned_until", "triggers")


def active_bots(intervals: DataFrame, as_of: int) -> DataFrame:
    """Addresses banned at ``as_of``: ip, banned_from, banned_until."""
    return (intervals.where((F.col("banned_from") <= F.lit(as_of)) & (F.lit(as_of) <= F.col("banned_until")))
                     .select("ip", "banned_from", "banned_until"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over an ``accepted`` relation of clicks.

def rate_triggers_sql(accepted: str, n: int = 20, w: int = 10) -> str:
    return f"""
SELECT a.line_id, a.ip, a.event_time,
       count(*) OVER (PARTITION BY a.ip ORDER BY a.event_time RANGE BETWEEN {w - 1} PRECEDING AND CURRENT ROW) AS n,
       n > {n} AS is_trigger
FROM ({accepted}) a
"""


def detect_rate_sql(accepted: str, n: int = 20, w: int = 10, e: int = 600) -> str:
    return f"""
SELECT line_id, type, ip, event_time, url, coalesce(
         max(CASE WHEN is_trigger THEN event_time END) OVER (
             PARTITION BY ip ORDER BY event_time RANGE BETWEEN {e} PRECEDING AND CURRENT ROW) IS NOT NULL, false) AS is_bot
FROM (SELECT *, count(*) OVER (PARTITION BY ip ORDER BY event_time
                               RANGE BETWEEN {w - 1} PRECEDING AND CURRENT ROW) > {n} AS is_trigger
      FROM ({accepted}))
"""


def ban_intervals_sql(accepted: str, n: int = 20, w: int = 10, e: int = 600) -> str:
    return f"""
WITH t AS (
  SELECT ip, event_time, count(*) AS k FROM ({rate_triggers_sql(accepted, n, w)}) WHERE is_trigger GROUP BY ip, event_time),
g AS (
  SELECT ip, event_time, k,
         CASE WHEN event_time - lag(event_time) OVER (PARTITION BY ip ORDER BY event_time) <= {e} THEN 0 ELSE 1 END AS s
  FROM t),
c AS (SELECT *, sum(s) OVER (PARTITION BY ip ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS grp FROM g)
SELECT ip, min(event_time) AS banned_from, max(event_time) + {e} AS banned_until, sum(k)::BIGINT AS triggers
FROM c GROUP BY ip, grp
"""
