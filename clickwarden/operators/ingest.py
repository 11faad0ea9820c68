"""From raw lines to accepted clicks.

Every landed line ends in exactly one of three places:

* **accepted**: a full event whose type is exactly ``click`` and whose address is
  a valid IP literal; it is stored and labelled;
* **archive only**: a full event of another type; archived, never labelled;
* **rejected**: everything else, quarantined with the first reason that applies:
  ``malformed_json``, ``missing_field``, ``bad_event_time`` or ``bad_ip``.

All steps are narrow projections and filters over one scan, so they pipeline
inside one whole-stage-codegen stage and add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwarden.functions.addresses import IPV4_BODY, IPV6_BODY, canonical_ip, ip_valid
from clickwarden.functions.events import WIRE_FIELDS, as_written, epoch_date, epoch_to_timestamp, parse_wire, strict_epoch, \
    wire_field

ACCEPTED = "accepted"
ARCHIVED = "archived"
REJECTED = "rejected"


def decode_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add the four wire fields as text and ``malformed``; other columns pass through.

    A line that is not exactly one JSON object gets four nulls and
    ``malformed = true``.  Members are matched case-sensitively, extra members are
    ignored and nothing is trimmed or case-folded.  The line is parsed once in
    its own projection, so each field reads the same parsed value.  Of a repeated
    member the last one counts; the session is set to parse such objects.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    ok, parsed = parse_wire(F.col(value))
    # The parse and the field reads share one projection, where the common
    # parse is evaluated once.  The results then pass a one-row generator: a
    # later filter on them cannot be pushed below it, so the parse is never
    # inlined into (and repeated by) a filter.
    read = lines.select("*", ok.alias("_ok"), *[F.when(ok, wire_field(parsed, f)).alias(f"_{f}") for f in WIRE_FIELDS])
    carried = F.struct(*[F.col(f"_{f}").alias(f) for f in WIRE_FIELDS], (~F.col("_ok")).alias("malformed"))
    staged = read.select(*[F.col(c) for c in lines.columns], F.inline(F.array(carried)))
    return staged.withColumns({f: as_written(F.col(f), f, F.col(value)) for f in WIRE_FIELDS})


def classify_lines(lines: DataFrame, value: str = "value", url_required: bool = True,
                   keep_sent_ip: bool = False) -> DataFrame:
    """Decode and route every line: adds type, ip, event_time (bigint), url, event_date, reason, route.

    ``route`` is ``accepted``, ``archived`` or ``rejected``.  Accepted addresses
    are in canonical form (IPv6 lower-cased).  With ``url_required=False`` a
    missing url does not reject a click (the windowed policy stores such clicks).
    Each check is computed once in its own projection and then only referenced.
    """
    dec = decode_lines(lines, value)
    checked = dec.select("*", strict_epoch(F.col("event_time")).alias("_et"), ip_valid(F.col("ip")).alias("_ip_ok"))
    t = F.col("type")
    missing = t.isNull() | F.col("ip").isNull() | F.col("event_time").isNull()
    if url_required:
        missing = missing | F.col("url").isNull()
    reason = (F.when(F.col("malformed"), F.lit("malformed_json"))
              .when(missing, F.lit("missing_field"))
              .when(F.col("_et").isNull(), F.lit("bad_event_time"))
              .when((t == "click") & ~F.col("_ip_ok"), F.lit("bad_ip")))
    reasoned = checked.select("*", reason.alias("reason"))
    route = (F.when(F.col("reason").isNotNull(), F.lit(REJECTED))
             .when(t == "click", F.lit(ACCEPTED))
             .otherwise(F.lit(ARCHIVED)))
    # The verdict leaves through a one-row generator.  Filters on route or reason
    # then stop here instead of being pushed below the projections, where the
    # optimizer would inline (and re-evaluate) the whole parse inside the filter.
    routed = reasoned.select(*[F.col(c) for c in reasoned.columns if c != "reason"],
                             F.inline(F.array(F.struct(F.col("reason").alias("reason"), route.alias("route")))))
    keep = [c for c in routed.columns if c not in ("ip", "event_time", "_et", "_ip_ok")]
    sent = [F.col("ip").alias("sent_ip")] if keep_sent_ip else []
    return routed.select(
        *[F.col(c) for c in keep if c not in ("route", "reason")], *sent,
        F.when(F.col("route") == ACCEPTED, canonical_ip(F.col("ip"))).otherwise(F.col("ip")).alias("ip"),
        F.col("_et").alias("event_time"), epoch_date(F.col("_et")).alias("event_date"), "reason", "route")


# ---------------------------------------------------------------------------
# Named steps, each a thin projection of the routing above.

def parse_events(lines: DataFrame) -> DataFrame:
    """line_id, type, ip, event_time (text), url, malformed: one row per line."""
    return decode_lines(lines).select("line_id", *WIRE_FIELDS, "malformed")


def drop_malformed(lines: DataFrame) -> DataFrame:
    """Lenient clean: lines that are one JSON object, null members kept."""
    return decode_lines(lines).where(~F.col("malformed")).select("line_id", *WIRE_FIELDS)


def parse_strict(lines: DataFrame) -> DataFrame:
    """Strict clean: full events with an integer event time; any type and address."""
    dec = decode_lines(lines)
    et = strict_epoch(F.col("event_time"))
    return (dec.where(~F.col("malformed") & F.col("type").isNotNull() & F.col("ip").isNotNull()
                      & F.col("url").isNotNull() & et.isNotNull())
               .select("line_id", "type", "ip", et.alias("event_time"), "url"))


def rejected_events(lines: DataFrame) -> DataFrame:
    """Quarantine rows: line_id, value, reason."""
    return classify_lines(lines).where(F.col("route") == REJECTED).select("line_id", "value", "reason")


def filter_clicks(lenient: DataFrame) -> DataFrame:
    """Keep rows whose type is exactly 'click' (case and blanks count)."""
    return lenient.where(F.col("type") == "click")


def normalize_clicks(lines: DataFrame) -> DataFrame:
    """Lenient clicks with a typed event time and UTC timestamp; nothing dropped after the click filter."""
    clicks = filter_clicks(drop_malformed(lines))
    et = strict_epoch(F.col("event_time"))
    return clicks.select("line_id", "type", "ip", "url", et.alias("event_time"),
                         epoch_to_timestamp(et).alias("time"))


def validate_ip(lines: DataFrame) -> DataFrame:
    """line_id, ip as given, ip_valid, for every lenient row."""
    return drop_malformed(lines).select("line_id", "ip", ip_valid(F.col("ip")).alias("ip_valid"))


def accepted_clicks(lines: DataFrame, *keep: str) -> DataFrame:
    """Accepted clicks: line_id, type, ip, event_time, url, event_date (plus ``keep`` columns)."""
    return (classify_lines(lines).where(F.col("route") == ACCEPTED)
            .select("line_id", "type", "ip", "event_time", "url", "event_date", *keep))


def archived_events(lines: DataFrame) -> DataFrame:
    """Every strictly parsed event, clicks and others, with its UTC date."""
    dec = decode_lines(lines)
    et = strict_epoch(F.col("event_time"))
    return (dec.where(~F.col("malformed") & F.col("type").isNotNull() & F.col("ip").isNotNull()
                      & F.col("url").isNotNull() & et.isNotNull())
               .select("line_id", "type", "ip", et.alias("event_time"), "url", epoch_date(et).alias("event_date")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating the same results over a ``wire_lines`` view.

PARSED_LINES_SQL = """
SELECT line_id, file_path, line_no, landed_at, value, NOT ok AS malformed,
       CASE WHEN ok THEN value->>'$.type' END AS type,
       CASE WHEN ok THEN value->>'$.ip' END AS ip,
       CASE WHEN ok THEN value->>'$.event_time' END AS event_time,
       CASE WHEN ok THEN value->>'$.url' END AS url
FROM (SELECT *, CASE WHEN coalesce(json_valid(value), false) THEN json_type(value) = 'OBJECT' ELSE false END AS ok
      FROM wire_lines)
"""

IP_VALID_SQL = (f"coalesce(regexp_full_match(ip, '{IPV4_BODY}') OR regexp_full_match(ip, '{IPV6_BODY}'), false)")

CLASSIFIED_LINES_SQL = f"""
SELECT *,
  CASE WHEN malformed THEN 'malformed_json'
       WHEN type IS NULL OR ip IS NULL OR event_time IS NULL OR url IS NULL THEN 'missing_field'
       WHEN et IS NULL THEN 'bad_event_time'
       WHEN type = 'click' AND NOT {IP_VALID_SQL} THEN 'bad_ip' END AS reason
FROM (SELECT *, CASE WHEN regexp_full_match(event_time, '[+-]?[0-9]+') THEN try_cast(event_time AS BIGINT) END AS et
      FROM ({PARSED_LINES_SQL}))
"""

ACCEPTED_CLICKS_SQL = f"""
SELECT line_id, file_path, landed_at, type, lower(ip) AS ip, et AS event_time, url,
       DATE '1970-01-01' + CAST(floor(et / 86400) AS INTEGER) AS event_date
FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NULL AND type = 'click'
"""

PARSE_EVENTS_SQL = f"SELECT line_id, type, ip, event_time, url, malformed FROM ({PARSED_LINES_SQL})"
DROP_MALFORMED_SQL = f"SELECT line_id, type, ip, event_time, url FROM ({PARSED_LINES_SQL}) WHERE NOT malformed"
PARSE_STRICT_SQL = f"""
SELECT line_id, type, ip, et AS event_time, url FROM ({CLASSIFIED_LINES_SQL})
WHERE NOT malformed AND type IS NOT NULL AND ip IS NOT NULL AND url IS NOT NULL AND et IS NOT NULL
"""
REJECTED_EVENTS_SQL = f"SELECT line_id, value, reason FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NOT NULL"
FILTER_CLICKS_SQL = f"SELECT * FROM ({DROP_MALFORMED_SQL}) WHERE type = 'click'"
NORMALIZE_CLICKS_SQL = f"""
SELECT line_id, type, ip, url, et AS event_time, make_timestamp(et * 1000000) AS time
FROM (SELECT *, CASE WHEN regexp_full_match(event_time, '[+-]?[0-9]+') THEN try_cast(event_time AS BIGINT) END AS et
      FROM ({FILTER_CLICKS_SQL}))
"""
VALIDATE_IP_SQL = f"SELECT line_id, ip, {IP_VALID_SQL} AS ip_valid FROM ({DROP_MALFORMED_SQL})"
FILE_CLICK_INGEST_SQL = f"SELECT line_id, type, ip, event_time, url, event_date FROM ({ACCEPTED_CLICKS_SQL})"
EVENT_ARCHIVE_SQL = f"""
SELECT line_id, type, ip, event_time, url, DATE '1970-01-01' + CAST(floor(event_time / 86400) AS INTEGER) AS event_date
FROM ({PARSE_STRICT_SQL})
"""
