"""Batch jobs against their reference SQL on the smallest and the odd tables, and sketch bounds."""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right

import pytest

from clickwarden.plans import broker_jobs as bj
from clickwarden.plans import reports as rp
from clickwarden.plans import wire_jobs as wj
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, scale):
    folder = data_dir(scale)
    got = {(r.host, r.hour_start): (r.clicks, r.approx_ips) for r in rp.approx_distinct_ips_hourly(spark, folder).collect()}
    want = {(h, s): (c, e) for h, s, c, e in duck(folder).sql(rp.APPROX_DISTINCT_IPS_HOURLY_CHECK_SQL).fetchall()}
    assert set(got) == set(want)
    for k, (clicks, exact) in want.items():
        assert got[k][0] == clicks
        assert abs(got[k][1] - exact) <= 0.05 * exact, k


def test_approx_peak_quantiles_rank_bounds(spark):
    folder = data_dir("sf0.01")
    values = sorted(r[1] for r in duck(folder).sql(rp.PEAK_WINDOW_PER_IP_SQL).fetchall())
    n = len(values)
    for r in rp.approx_peak_quantiles(spark, folder).collect():
        assert r.value in values
        # The ranks that the value holds must reach the wanted one, but for the stated error.
        first, last = bisect_left(values, r.value) + 1, bisect_right(values, r.value)
        error = n / 10_000 + 1
        assert first - error <= r.q * n <= last + error, (r.q, r.value, first, last)


def test_heavy_hitters_bounds(spark):
    folder = data_dir("sf0.01")
    got = {(r.window_start, r.ip): r.approx_clicks for r in rp.heavy_hitter_ips(spark, folder).collect()}
    for ws, ip, c, share in duck(folder).sql(rp.HEAVY_HITTER_IPS_CHECK_SQL).fetchall():
        total = c / share
        if c >= 0.01 * total:
            assert (ws, ip) in got and abs(got[(ws, ip)] - c) <= 0.005 * total
        if c < 0.005 * total:
            assert (ws, ip) not in got


def test_click_ids_are_version_one_unique_and_stable(spark):
    folder = data_dir("sf0.01")
    first = {r.line_id: r.time_uuid for r in wj.assign_click_ids(spark, folder).collect()}
    again = {r.line_id: r.time_uuid for r in wj.assign_click_ids(spark, folder).collect()}
    assert first == again
    assert len(set(first.values())) == len(first)
    times = dict(duck(folder).sql(wj.ASSIGN_CLICK_IDS_CHECK_SQL).fetchall())
    assert set(times) == set(first)
    pattern = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-1[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    for line_id, u in first.items():
        assert pattern.match(u), u
        h = u.replace("-", "")
        ticks = (int(h[12:16], 16) & 0x0FFF) << 48 | int(h[8:12], 16) << 32 | int(h[0:8], 16)
        assert math.floor((ticks - 122192928000000000) / 10_000_000) == times[line_id]


def test_kafka_decode_replaces_invalid_utf8(spark):
    folder = data_dir("sf0.01")
    got = {(r.partition, r.offset): r.value_text for r in bj.kafka_record_decode(spark, folder).collect()}
    raw = duck(folder).sql('SELECT "partition", "offset", value FROM broker_records').fetchall()
    assert len(got) == len(raw)
    assert set(got) == {(p, o) for p, o, _ in raw}
    for p, o, v in raw:
        want = None if v is None else bytes(v).decode("utf-8", errors="replace")
        assert got[(p, o)] == want


def test_bot_networks_from_labels(spark):
    folder = data_dir("sf0.01")
    lab = wj.detect_rate(spark, folder).toPandas()
    nets = {r.network: r for r in rp.bot_networks(spark, folder).collect()}
    import ipaddress
    lab["network"] = [
        (str(ipaddress.ip_network(f"{ip}/24", strict=False)) if ipaddress.ip_address(ip).version == 4
         else ":".join(ipaddress.ip_address(ip).exploded.split(":")[:4]) + "::/64") for ip in lab["ip"]]
    bots = lab[lab["is_bot"]]
    assert set(nets) == set(bots["network"])
    for net, g in lab[lab["network"].isin(set(bots["network"]))].groupby("network"):
        b = g[g["is_bot"]]
        r = nets[net]
        assert (r.bot_ips, r.bot_clicks, r.clicks) == (b["ip"].nunique(), len(b), len(g))
        assert (r.first_bot_time, r.last_bot_time) == (b["event_time"].min(), b["event_time"].max())
