"""Decoding, cleaning, routing and address checks."""

from __future__ import annotations

import ipaddress
import random

import pytest
from pyspark.sql import functions as F

from clickwarden.functions.addresses import ip_valid, network_of
from clickwarden.operators import ingest
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

# Lines as partners might send them, all made up for the test.
LINES = [
    (1, '{"type": "click", "ip": "192.0.2.1", "event_time": "1704067200", "url": "https://a.example/x"}',
     "accepted", None),
    (2, '', "rejected", "malformed_json"),
    (3, 'null', "rejected", "malformed_json"),
    (4, 'partner heartbeat ok', "rejected", "malformed_json"),
    (5, '{"type": "click", "ip": "19', "rejected", "malformed_json"),
    (6, '[{"type": "click", "ip": "192.0.2.1", "event_time": "1", "url": "u"}]', "rejected", "malformed_json"),
    (7, '{"type": "click", "ip": "192.0.2.1", "event_time": "1", "url": "u"} trailing', "rejected", "malformed_json"),
    (8, '{"type": "click", "ip": "192.0.2.1", "event_time": "1", "url": "u"}}', "rejected", "malformed_json"),
    (9, '{"type": "click", "ip": "192.0.2.1", "event_time": "1", "url": "u"}]', "rejected", "malformed_json"),
    (10, '{"type": "click"}', "rejected", "missing_field"),
    (11, '{"type": "click", "ip": null, "event_time": "1704067200", "url": null}', "rejected", "missing_field"),
    (12, '{"type": "click", "ip": "192.0.2.1", "event_time": "abc", "url": "u"}', "rejected", "bad_event_time"),
    (13, '{"type": "click", "ip": "192.0.2.1", "event_time": "1.5", "url": "u"}', "rejected", "bad_event_time"),
    (14, '{"type": "click", "ip": "192.0.2.1", "event_time": "1e3", "url": "u"}', "rejected", "bad_event_time"),
    (15, '{"type": "click", "ip": "192.0.2.1", "event_time": " 1704067200", "url": "u"}', "rejected", "bad_event_time"),
    (16, '{"type": "click", "ip": "192.0.2.1", "event_time": "", "url": "u"}', "rejected", "bad_event_time"),
    (17, '{"type": "click", "ip": "999.1.1.1", "event_time": "1704067200", "url": "u"}', "rejected", "bad_ip"),
    (18, '{"type": "click", "ip": " 192.0.2.1 ", "event_time": "1704067200", "url": "u"}', "rejected", "bad_ip"),
    (19, '{"type": "click", "ip": "192.0.2.1", "event_time": 1704067200, "url": "u"}', "accepted", None),
    (20, '{"type": "click", "ip": "192.0.2.1", "event_time": "2147483648", "url": "u"}', "accepted", None),
    (21, '{"ip": "2001:DB8::A",\t"url": "caf\\u00e9", "type": "click", "event_time": "1704067200", "ua": "x"}',
     "accepted", None),
    (22, '{"type": "view", "ip": "localhost", "event_time": "1704067200", "url": "u"}', "archived", None),
    (23, '{"type": "Click", "ip": "192.0.2.1", "event_time": "1704067200", "url": "u"}', "archived", None),
    (24, '{"type": "CLICK ", "ip": "192.0.2.1", "event_time": "1704067200", "url": "u"}', "archived", None),
    (25, '{"type": "click", "ip": "192.0.2.1", "event_time": "99999999999999999999", "url": "u"}', "rejected",
     "bad_event_time"),
    (26, '  {"type": "click", "ip": "192.0.2.1", "event_time": "-5", "url": "u"}  ', "accepted", None),
]


@pytest.fixture(scope="module")
def routed(spark):
    df = spark.createDataFrame([(i, v) for i, v, _, _ in LINES], "line_id bigint, value string")
    return {r.line_id: r for r in ingest.classify_lines(df).collect()}


@pytest.mark.parametrize("line", LINES, ids=[str(x[0]) for x in LINES])
def test_route_and_reason(routed, line):
    r = routed[line[0]]
    assert (r.route, r.reason) == (line[2], line[3])


def test_accepted_fields(routed):
    r = routed[21]
    assert (r.ip, r.url, r.event_time) == ("2001:db8::a", "café", 1704067200)
    assert routed[19].event_time == 1704067200 and routed[20].event_time == 2147483648
    assert routed[26].event_time == -5
    assert str(routed[1].event_date) == "2024-01-01"


def _addresses(seed: int = 3, n: int = 400) -> list[str]:
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        v6 = ipaddress.IPv6Address(rnd.getrandbits(128) if rnd.random() < 0.5 else
                                   (rnd.getrandbits(16) << 112) | rnd.getrandbits(16))
        out += [str(v6), v6.exploded, v6.exploded.upper(), str(v6).upper()]
        v4 = ipaddress.IPv4Address(rnd.getrandbits(32))
        out += [str(v4), f"::ffff:{v4}"]
    bad = ["999.1.1.1", "1.2.3", "1.2.3.4.5", "256.256.256.256", "localhost", "", " 1.2.3.4", "1.2.3.4 ",
           "fe80::zz", "1::2::3", "1:2:3:4:5:6:7:8:9", "12345::", ":1:2", "1:2:3:4:5:6:7:", "::1.2.3",
           "1:2:3:4:5:6:7:1.2.3.4", "fe80::1%eth0", "1.2.3.-4", "::g", ":::"]
    return out + bad


def _python_valid(a: str) -> bool:
    if "%" in a or a != a.strip():
        return False
    try:
        ipaddress.ip_address(a)
        return True
    except ValueError:
        return False


def test_ip_valid_matches_python(spark):
    addrs = _addresses()
    df = spark.createDataFrame([(a,) for a in addrs], "ip string")
    got = {r.ip: r.ok for r in df.select("ip", ip_valid(F.col("ip")).alias("ok")).collect()}
    wrong = [a for a in addrs if got[a] != _python_valid(a)]
    assert not wrong, wrong[:10]


def test_ip_valid_null_and_case(spark):
    df = spark.createDataFrame([(None,), ("2001:DB8::1",), ("2001:db8::1",), ("010.1.1.1",)], "ip string")
    assert [r[0] for r in df.select(ip_valid(F.col("ip"))).collect()] == [False, True, True, True]


def test_network_of_matches_python(spark):
    addrs = [a.lower() for a in _addresses(5, 200) if _python_valid(a)]
    df = spark.createDataFrame([(a,) for a in addrs], "ip string")
    got = {r.ip: r.net for r in df.select("ip", network_of(F.col("ip")).alias("net")).collect()}
    for a in addrs:
        ip = ipaddress.ip_address(a)
        if ip.version == 4:
            want = str(ipaddress.ip_network(f"{a}/24", strict=False)).replace("/24", "/24")
        else:
            groups = ip.exploded.split(":")[:4]
            want = ":".join(groups) + "::/64"
        assert got[a] == want, a


INGEST_SQL = {
    "parse_events": (ingest.parse_events, ingest.PARSE_EVENTS_SQL),
    "drop_malformed": (ingest.drop_malformed, ingest.DROP_MALFORMED_SQL),
    "parse_strict": (ingest.parse_strict, ingest.PARSE_STRICT_SQL),
    "rejected_events": (ingest.rejected_events, ingest.REJECTED_EVENTS_SQL),
    "normalize_clicks": (ingest.normalize_clicks, ingest.NORMALIZE_CLICKS_SQL),
    "validate_ip": (ingest.validate_ip, ingest.VALIDATE_IP_SQL),
    "accepted": (ingest.accepted_clicks, ingest.FILE_CLICK_INGEST_SQL),
    "archive": (ingest.archived_events, ingest.EVENT_ARCHIVE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(INGEST_SQL))
def test_ingest_matches_reference_sql(spark, scale, name):
    from clickwarden.sources import tables
    folder = data_dir(scale)
    fn, sql = INGEST_SQL[name]
    df = fn(tables.wire_lines(spark, folder))
    assert_same_rows(rows_of_spark(df, df.columns), rows_of_duck(duck(folder), sql, df.columns))


def test_every_line_lands_exactly_once(spark):
    from clickwarden.sources import tables
    lines = tables.wire_lines(spark, data_dir("odd"))
    routed = ingest.classify_lines(lines)
    assert routed.count() == lines.count()
    assert routed.where(F.col("route").isNull()).count() == 0


# Lines made up for the tests: times and addresses that a parser or a sum could trip over.
ODD_TIMES = {"1704067200.0": None, '"1704067200\\n"': None, "17e8": None, "1.50": None, "-0": 0, "1709640000000": 1709640000000,
             "1709640000000000": 1709640000000000, str(2**63 - 1): 2**63 - 1, str(-2**63): -2**63, "1" + "0" * 40: None}


def _odd_lines(spark):
    values = [f'{{"type":"click","ip":"192.0.2.1","event_time":{t},"url":"u"}}' for t in ODD_TIMES]
    values += ['{"type":"click","ip":"192.0.2.1\\n","event_time":1,"url":"u"}', '{"type":"click","ip":"::1\\n","event_time":1,"url":"u"}',
               '{"type":"click","x":1,"x":2,"ip":"::1","event_time":1,"url":"u"}']
    return spark.createDataFrame([(i, "f", i, None, v) for i, v in enumerate(values)],
                                 "line_id long, file_path string, line_no int, landed_at timestamp, value string")


def test_every_line_has_one_place_whatever_its_time(spark):
    from clickwarden.operators.ingest import classify_lines, parse_events
    lines = _odd_lines(spark)
    text = {r.line_id: r.event_time for r in parse_events(lines).collect()}
    assert [text[i] for i in (0, 2, 3, 4)] == ["1704067200.0", "17e8", "1.50", "-0"]
    rows = {r.line_id: r for r in classify_lines(lines).select("line_id", "event_time", "reason").collect()}
    assert len(rows) == len(ODD_TIMES) + 3
    for i, want in enumerate(ODD_TIMES.values()):
        assert rows[i].event_time == want and rows[i].reason == (None if want is not None else "bad_event_time")
    assert [rows[len(ODD_TIMES) + k].reason for k in range(3)] == ["bad_ip", "bad_ip", None]


def test_numbers_are_read_from_the_member_itself(spark):
    """Lines made up for the test: numbers in nested objects, earlier repeats and strings don't count."""
    from clickwarden.operators.ingest import classify_lines, parse_events
    rest = '"type":"click","ip":"192.0.2.1","url":"http://a.example/\\u00e9"'
    lines = {f'{{"geo":{{"event_time":1.5,"ip":0}},"event_time":"1709640000",{rest}}}': "1709640000",
             f'{{"event_time":1.5,"event_time":1709640000,{rest}}}': "1709640000",
             f'{{"event_time":1709640000,{rest},"geo":{{"event_time":1.5}}}}': "1709640000",
             f'{{"note":"\\"event_time\\": 7.0,","event_time":1.50 ,{rest}}}': "1.50",
             f'{{"event_time":-0,"x":[1,2.0,{{"event_time":3e1}}],{rest}}}': "-0",
             f'{{"event_time":17E+8,{rest}}}': "17E+8", f'{{"event_time":"1.50",{rest}}}': "1.50"}
    df = spark.createDataFrame([(i, "f", i, None, v) for i, v in enumerate(lines)],
                               "line_id long, file_path string, line_no int, landed_at timestamp, value string")
    assert [r.event_time for r in parse_events(df).orderBy("line_id").collect()] == list(lines.values())
    reasons = [r.reason for r in classify_lines(df).orderBy("line_id").collect()]
    assert reasons == [None, None, None, "bad_event_time", None, "bad_event_time", "bad_event_time"]
