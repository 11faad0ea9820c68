"""Plan shape of the batch jobs: JVM-only expressions, no all-pairs joins, pruned scans."""

from __future__ import annotations

import pytest

from clickwarden.plans import broker_jobs as bj
from clickwarden.plans import reports as rp
from clickwarden.plans import store_jobs as sj
from clickwarden.plans import wire_jobs as wj
from tests.conftest import data_dir


def rate_labels(spark, folder):
    """The labelling plan of the rate rule (before the verdicts are stored)."""
    from clickwarden.operators import ingest, rate
    from clickwarden.sources import tables
    return rate.detect_rate(ingest.accepted_clicks(tables.wire_lines(spark, folder)))

JOBS = [rate_labels, wj.rate_triggers, wj.ban_intervals, rp.traffic_report_10min, rp.billable_clicks,
        rp.bot_networks, rp.banned_count_per_minute, rp.feed_lateness, rp.landing_file_manifest,
        bj.detect_streak, bj.detect_bucket, bj.policy_disagreement, sj.verdict_store_upsert, sj.verdict_lookup,
        sj.label_interval_join]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_all_pairs(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_scan_reads_only_needed_columns(spark):
    from clickwarden.operators import ingest
    from clickwarden.sources import tables
    plan = _plan(ingest.accepted_clicks(tables.wire_lines(spark, data_dir("sf0.001"))))
    assert "ReadSchema: struct<line_id:bigint,value:string>" in plan or (
        "file_path" not in plan.split("ReadSchema")[1].split("\n")[0])


def _window_partitions(plan: str) -> list[list[str]]:
    """Partition columns of every Window operator in a physical plan string."""
    import re
    out = []
    for m in re.finditer(r"Window \[.*?\], \[([^\]]*)\], \[", plan):
        out.append([re.sub(r"#\d+L?$", "", c.strip()) for c in m.group(1).split(",") if c.strip()])
    return out


@pytest.mark.parametrize("job", [rate_labels, wj.rate_triggers, wj.ban_intervals, bj.detect_streak,
                                 rp.url_transitions], ids=lambda j: j.__name__)
def test_no_window_over_a_whole_address(spark, job):
    """Hot addresses: windows over clicks are split by time (slab, second or batch), never by address alone.

    Windows over per-chunk summary rows (one row per address and chunk) are the exception they need.
    """
    df = job(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    parts = _window_partitions(plan)
    chunked = [c for c in parts if len(c) >= 2 and c[0] == "ip"]
    assert chunked, parts
    assert all(c[1] in ("slab", "_slab", "event_time", "batch_id") for c in chunked), parts
    assert all(c == ["ip"] or c in chunked for c in parts), parts
