"""Decoding wire events.

A wire event is one JSON object with the members ``type``, ``ip``,
``event_time`` and ``url``; partners send the time as quoted epoch seconds or
as a bare JSON number.  All decoding runs on the JVM with ``from_json`` and the
Variant parser; no Python touches a line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WIRE_FIELDS = ("type", "ip", "event_time", "url")
WIRE_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in WIRE_FIELDS])

# An event time is an optional sign and decimal digits, nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# What the parser makes of numbers that can be written in several ways: 1.50, 2e3 and -0 come out as 1.5, 2000.0 and 0.
# Of 7.0 only 7 is left, so a whole number has to be looked up if the line holds such text.
_REWRITTEN_NUMBER = r"^-?(?:0|Infinity|[0-9]+\.[0-9]+(?:E-?[0-9]+)?|[0-9]+E-?[0-9]+)$"

# A number outside strings, with all that lies between it and the number before.
_NEXT_NUMBER = r'\G([^"0-9-]*+(?:"(?:[^"\\]++|\\.)*+"[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'


def parse_wire(value: Column) -> tuple[Column, Column]:
    """Parse a line once; returns (``ok``, ``parsed``).

    ``ok`` is true when the text is exactly one JSON object, optionally
    surrounded by blanks.  Spark's JSON parsers stop after the first complete
    value and ignore what follows it, so the line is parsed wrapped as ``[X]``:
    any text after the object then either breaks the array or shows up as a
    second element.  The one gap is text that starts by closing the array
    (``]``), so lines containing ``]`` are also parsed wrapped as ``{"k": X}``.
    ``parsed`` is the Variant of ``[X]``; read fields with ``wire_field``.
    """
    as_array = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    one_element = F.try_variant_get(as_array, "$[1]", "variant").isNull()
    starts_object = value.rlike(r"^[ \t\r\n]*\{")
    closes_once = F.when(value.contains("]"),
                         F.try_parse_json(F.concat(F.lit('{"k":'), value, F.lit("}"))).isNotNull()).otherwise(True)
    ok = F.coalesce(starts_object & as_array.isNotNull() & one_element & closes_once, F.lit(False))
    return ok, as_array


def wire_field(parsed: Column, name: str) -> Column:
    """A member of a parsed line as text: strings unescaped, numbers by their worth, JSON null as null."""
    return F.try_variant_get(parsed, f"$[0].{name}", "string")


def as_written(text: Column, name: str, value: Column) -> Column:
    """``text``, the member ``name`` of the line ``value``, with a number as the line writes it.

    Where the parser can have changed a number's text, the line is parsed again with every number in quotes.
    """
    cut = text.rlike(r"^-?[0-9]+$") & value.contains(".0") & value.rlike(r"[0-9]\.0+[ \t\r\n]*[,}]")
    quoted = F.try_parse_json(F.regexp_replace(value, _NEXT_NUMBER, '$1"$2"'))
    return F.when(text.rlike(_REWRITTEN_NUMBER) | cut, F.try_variant_get(quoted, f"$.{name}", "string")).otherwise(text)


def is_single_object(value: Column) -> Column:
    """True when the text is exactly one JSON object (see ``parse_wire``)."""
    return parse_wire(value)[0]


def strict_epoch(text: Column) -> Column:
    """Epoch seconds from text made only of an optional sign and digits, within 64 bits; else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def epoch_to_timestamp(seconds: Column) -> Column:
    """The UTC instant ``seconds`` after the epoch; null beyond the range of timestamps."""
    return F.when(seconds.between(-(2**63 // 10**6) + 1, 2**63 // 10**6 - 1), F.timestamp_seconds(seconds))


def _div(seconds: Column, width: int) -> Column:
    """Whole-number quotient, rounded down; exact for every 64-bit time."""
    return F.call_function("div", seconds, F.lit(width).cast("bigint")) - F.when(seconds % F.lit(width) < 0, 1).otherwise(0)


def epoch_date(seconds: Column) -> Column:
    """The UTC calendar date of an epoch second; null beyond the range of dates."""
    return F.date_from_unix_date(_div(seconds, 86400).try_cast("int"))


def timestamp_to_epoch(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp (floored)."""
    return F.unix_seconds(ts)


def later(seconds: Column, by: int | Column) -> Column:
    """``seconds + by``, or the largest 64-bit number if the sum is beyond it."""
    step = by if isinstance(by, Column) else F.lit(by)
    return F.coalesce(F.try_add(seconds, step), F.when(seconds.isNotNull(), F.lit(2**63 - 1)))


def floor_to(seconds: Column, width: int) -> Column:
    """Start of the epoch-aligned bucket of ``width`` seconds holding ``seconds``.

    The first bucket of all begins before the smallest 64-bit number, which stands for its start.
    """
    start = F.try_subtract(seconds, F.pmod(seconds, F.lit(width)))
    return F.coalesce(start, F.when(seconds.isNotNull(), F.lit(-2**63))).cast("bigint")


def bucket_end(start: Column, width: int) -> Column:
    """End of the bucket whose start ``floor_to`` gave."""
    return later(start, F.lit(width) - F.pmod(start, F.lit(width)))
