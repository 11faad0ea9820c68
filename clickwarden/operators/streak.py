"""The streak rule (the default streaming detector's rule).

Per address, clicks are folded in arrival order into a state
``(last, count, detected)`` starting from ``(0, 0, null)``.  For a click at
``t`` with ``hi = max(t, last)``:

* ``|t - last| > W``: the run breaks, state ``(hi, 1, null)``;
* else if ``count >= N``: a detection, state ``(hi, 1, hi)``;
* else ``(hi, count + 1, detected)``.

All of an address's clicks in one micro-batch are labelled from the state
after its last click of that batch: ``is_bot = detected is not null and
t <= detected + E``.

The fold has a closed form, so the batch job needs no per-row Python: ``last``
is a running maximum, runs start where ``|t - prev| > W``, and within a run of
row numbers ``k`` a detection happens exactly when ``(k - 1) % N == 0`` for
``k > 1``; ``detected`` is the latest detection of the current run.  Every
quantity is a running aggregate over one window ordered by arrival, which
Spark evaluates in a single sort per address partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwarden.functions.events import later
from clickwarden.rules import DEFAULT_RULE, Rule
from clickwarden.session import checkpoint_root, materialize

ARRIVAL = ("broker_time", "partition", "offset")


def _apart(a: Column, b: Column, width: int) -> Column:
    """Whether two times are more than ``width`` seconds apart, however far that is."""
    return ~F.coalesce(F.try_subtract(a, b).between(-width, width), F.lit(False))


def fold_streaks(clicks: DataFrame, rule: Rule = DEFAULT_RULE, order: tuple[str, ...] = ARRIVAL,
                 initial: DataFrame | None = None) -> DataFrame:
    """Per click, the state after it: adds ``last_time``, ``count`` and ``detected``.

    ``initial`` (ip, last_time, count, detected) gives saved starting states;
    addresses without one start at (0, 0, null).  One window per address;
    ``fold_streaks_chunked`` computes the same result split by chunks.
    """
    n, w = rule.count, rule.window
    data = _with_initial(clicks, initial)
    last0 = F.coalesce(F.col("_last0"), F.lit(0))
    k0 = F.least(F.coalesce(F.col("_count0"), F.lit(0)), F.lit(n))
    by_ip = Window.partitionBy("ip").orderBy(*order)
    upto_prev = by_ip.rowsBetween(Window.unboundedPreceding, -1)
    upto_here = by_ip.rowsBetween(Window.unboundedPreceding, 0)
    prev = F.greatest(F.max("event_time").over(upto_prev), last0)
    step = (data.withColumn("_prev", prev)
                .withColumn("_hi", F.greatest(F.col("event_time"), F.col("_prev")))
                .withColumn("_idx", F.row_number().over(by_ip))
                .withColumn("_brk", _apart(F.col("event_time"), F.col("_prev"), w)))
    step = step.withColumn("_run_start", F.max(F.when(F.col("_brk"), F.col("_idx"))).over(upto_here))
    k = F.when(F.col("_run_start").isNotNull(), F.col("_idx") - F.col("_run_start") + 1).otherwise(k0 + F.col("_idx"))
    step = step.withColumn("_k", k).withColumn("_det", (F.col("_k") > 1) & (((F.col("_k") - 1) % F.lit(n)) == 0))
    step = (step.withColumn("_last_det_idx", F.max(F.when(F.col("_det"), F.col("_idx"))).over(upto_here))
                .withColumn("_max_det", F.max(F.when(F.col("_det"), F.col("_hi"))).over(upto_here)))
    return _finish_fold(step, n)


def _prefix_before(summary: DataFrame, chunk: str, aggs: dict) -> DataFrame:
    """Per (ip, chunk): aggregates over the address's earlier chunks (a prefix scan over chunk summaries)."""
    before = Window.partitionBy("ip").orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    return summary.select("ip", chunk, *[fn(F.col(src)).over(before).alias(dst) for dst, (fn, src) in aggs.items()])


def _write_round(rows: DataFrame) -> DataFrame:
    return materialize(rows, "streak-round")


def fold_streaks_chunked(clicks: DataFrame, rule: Rule = DEFAULT_RULE, order: tuple[str, ...] = ARRIVAL,
                         chunk: str = "batch_id", initial: DataFrame | None = None,
                         keep: Callable[[DataFrame], DataFrame] = _write_round) -> DataFrame:
    """The same fold as ``fold_streaks``, split into chunks of arrival order (e.g. batch seconds).

    Every running quantity of the closed form (the running maximum, the row
    number, the latest run start and the latest detection) is an associative
    prefix aggregate, so it is computed in three rounds: inside each
    (address, chunk) with a window, then across chunks from one summary row per
    (address, chunk).  No task ever holds more than one chunk of one address,
    so a hot address is spread over as many tasks as it has chunks.  Each
    round's rows are kept by ``keep``, by default written below the checkpoint folder,
    so later rounds do not recompute earlier ones.  ``chunk`` must be non-decreasing in ``order``.
    ``place`` numbers an address's clicks in the order they were folded in, repeated records included.
    """
    n, w = rule.count, rule.window
    checkpoint_root(clicks.sparkSession)
    data = _with_initial(clicks, initial)
    in_chunk = Window.partitionBy("ip", chunk).orderBy(*order)
    upto_prev = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    upto_here = in_chunk.rowsBetween(Window.unboundedPreceding, 0)

    s1 = data.groupBy("ip", chunk).agg(F.count(F.lit(1)).alias("_cnt"), F.max("event_time").alias("_cmax"))
    p1 = _prefix_before(s1, chunk, {"_rows_before": (F.sum, "_cnt"), "_max_before": (F.max, "_cmax")})
    last0 = F.coalesce(F.col("_last0"), F.lit(0))
    r1 = data.join(p1, ["ip", chunk])
    prev = F.greatest(F.max("event_time").over(upto_prev), F.col("_max_before"), last0)
    r1 = (r1.withColumn("_prev", prev)
            .withColumn("_hi", F.greatest(F.col("event_time"), F.col("_prev")))
            .withColumn("_idx", F.coalesce(F.col("_rows_before"), F.lit(0)) + F.row_number().over(in_chunk))
            .withColumn("_brk", _apart(F.col("event_time"), F.col("_prev"), w)))
    r1 = r1.withColumn("_rs_local", F.max(F.when(F.col("_brk"), F.col("_idx"))).over(upto_here))
    r1 = keep(r1.drop("_rows_before", "_max_before"))
    upto_here = Window.partitionBy("ip", chunk).orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0)  # as in the first round, also for equal rows

    s2 = r1.groupBy("ip", chunk).agg(F.max(F.when(F.col("_brk"), F.col("_idx"))).alias("_rs_c"))
    p2 = _prefix_before(s2, chunk, {"_rs_before": (F.max, "_rs_c")})
    r2 = r1.join(p2, ["ip", chunk]).withColumn("_run_start", F.greatest("_rs_local", "_rs_before"))
    k0 = F.least(F.coalesce(F.col("_count0"), F.lit(0)), F.lit(n))
    k = F.when(F.col("_run_start").isNotNull(), F.col("_idx") - F.col("_run_start") + 1).otherwise(k0 + F.col("_idx"))
    r2 = r2.withColumn("_k", k).withColumn("_det", (F.col("_k") > 1) & (((F.col("_k") - 1) % F.lit(n)) == 0))
    r2 = (r2.withColumn("_ld_local", F.max(F.when(F.col("_det"), F.col("_idx"))).over(upto_here))
            .withColumn("_md_local", F.max(F.when(F.col("_det"), F.col("_hi"))).over(upto_here)))
    r2 = keep(r2.drop("_rs_local", "_rs_before"))

    s3 = r2.groupBy("ip", chunk).agg(F.max(F.when(F.col("_det"), F.col("_idx"))).alias("_ld_c"),
                                     F.max(F.when(F.col("_det"), F.col("_hi"))).alias("_md_c"))
    p3 = _prefix_before(s3, chunk, {"_ld_before": (F.max, "_ld_c"), "_md_before": (F.max, "_md_c")})
    r3 = (r2.join(p3, ["ip", chunk])
            .withColumn("_last_det_idx", F.greatest("_ld_local", "_ld_before"))
            .withColumn("_max_det", F.greatest("_md_local", "_md_before")))
    return _finish_fold(r3, n)


def _with_initial(clicks: DataFrame, initial: DataFrame | None) -> DataFrame:
    if initial is not None:
        init = initial.select("ip", F.col("last_time").alias("_last0"), F.col("count").alias("_count0"),
                              F.col("detected").alias("_det0"))
        return clicks.join(init, "ip", "left")
    return (clicks.withColumn("_last0", F.lit(None).cast("bigint")).withColumn("_count0", F.lit(None).cast("bigint"))
                  .withColumn("_det0", F.lit(None).cast("bigint")))


def _finish_fold(step: DataFrame, n: int) -> DataFrame:
    in_first_run = F.col("_run_start").isNull()
    detected = (F.when(F.col("_last_det_idx").isNotNull()
                       & (in_first_run | (F.col("_last_det_idx") >= F.col("_run_start"))), F.col("_max_det"))
                 .when(in_first_run, F.col("_det0")))
    keep = [c for c in step.columns if not c.startswith("_")]
    return step.select(*keep, F.col("_hi").alias("last_time"),
                       (((F.col("_k") - 1) % F.lit(n)) + 1).cast("bigint").alias("count"),
                       detected.alias("detected"), F.col("_idx").alias("place"))


def states_after_batches(clicks: DataFrame, rule: Rule = DEFAULT_RULE, order: tuple[str, ...] = ARRIVAL, batch: str = "batch_id",
                         initial: DataFrame | None = None, keep: Callable[[DataFrame], DataFrame] = _write_round) -> DataFrame:
    """The state of each address after each batch that has clicks of it: ip, ``batch``, last_time, count, detected."""
    folded = fold_streaks_chunked(clicks, rule, order, batch, initial, keep)
    last = F.max_by(F.struct("last_time", "count", "detected"), "place").alias("_s")
    return folded.groupBy("ip", batch).agg(last).select("ip", batch, "_s.*")


def within_ban(detected: Column, event_time: Column, expire: int) -> Column:
    """Whether a click falls before the end of the ban that ``detected`` starts, if it isn't null."""
    return F.coalesce(event_time <= later(detected, expire), F.lit(False))


def detect_streak(clicks: DataFrame, rule: Rule = DEFAULT_RULE, order: tuple[str, ...] = ARRIVAL,
                  batch: str = "batch_id", initial: DataFrame | None = None) -> DataFrame:
    """All click columns plus ``is_bot``: each (address, batch) labelled from its end-of-batch state.

    The fold is chunked by batch, so the work of one address spreads over its batches.
    """
    folded = fold_streaks_chunked(clicks, rule, order, batch, initial)
    in_batch = Window.partitionBy("ip", batch).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    final = F.last("detected").over(in_batch)
    labelled = folded.withColumn("_final", final)
    return labelled.withColumn("is_bot", within_ban(F.col("_final"), F.col("event_time"), rule.expire)).drop("_final", "last_time", "count", "detected", "place")


def streak_state(clicks: DataFrame, rule: Rule = DEFAULT_RULE, order: tuple[str, ...] = ARRIVAL,
                 initial: DataFrame | None = None, batch: str = "batch_id") -> DataFrame:
    """Each address's final state: ip, last_time, count, detected."""
    folded = fold_streaks_chunked(clicks, rule, order, batch, initial)
    last = F.max_by(F.struct("last_time", "count", "detected"), "place")
    return folded.groupBy("ip").agg(last.alias("_s")).select(
        "ip", "_s.last_time", "_s.count", "_s.detected")


def ban_expiry(probes: DataFrame, state: DataFrame, expire: int) -> DataFrame:
    """Whether each timed probe's address is banned by saved state: probe_id, ip, event_time, banned.

    Saved detections are reduced to the latest per normalised address first, so
    a probe row is never repeated.
    """
    from clickwarden.functions.addresses import probe_ip
    det = (state.select(probe_ip(F.col("ip")).alias("ip"), "detected").groupBy("ip")
                .agg(F.max("detected").alias("_det")))
    asked = probes.where(F.col("event_time").isNotNull()).select(
        "probe_id", probe_ip(F.col("ip")).alias("ip"), "event_time")
    banned = F.coalesce(F.col("_det").isNotNull() & (F.col("event_time") <= later(F.col("_det"), expire)), F.lit(False))
    return asked.join(det, "ip", "left").select("probe_id", "ip", "event_time", banned.alias("banned"))


def idle_state_eviction(state: DataFrame, as_of: int, expire: int) -> DataFrame:
    """Streak states active within the last E seconds; older ones are forgotten."""
    return state.where(F.col("last_time") > F.lit(as_of - expire)).select("ip", "last_time", "count", "detected")
