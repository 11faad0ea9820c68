"""IP address checks and normal forms, as Spark column expressions.

The verdict store's address column accepts only IPv4 and IPv6 literals, so an
address is checked with one regular expression that the JVM evaluates inside
whole-stage code generation.  The IPv6 pattern is generated from the grammar
of the standard text form rather than written out by hand.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_HEX = r"[0-9A-Fa-f]{1,4}"


def _groups(n: int) -> str:
    """``n`` colon-separated hex groups (empty for zero)."""
    if n == 0:
        return ""
    if n == 1:
        return _HEX
    return rf"{_HEX}(?::{_HEX}){{{n - 1}}}"


def _ipv6_alternatives() -> list[str]:
    """Every shape of the IPv6 text form.

    Eight groups in full; or ``left::right`` where ``::`` stands for at least one
    zero group, so at most seven groups are written; an IPv4 tail takes the
    place of the last two groups.
    """
    alts = [_groups(8), rf"(?:{_HEX}:){{6}}{_IPV4}"]
    for left in range(0, 8):
        for right in range(0, 8 - left):
            alts.append(_groups(left) + "::" + _groups(right))
    for left in range(0, 6):
        for right in range(0, 6 - left):
            tail = (_groups(right) + ":" if right else "") + _IPV4
            alts.append(_groups(left) + "::" + tail)
    return alts


IPV4_PATTERN = rf"^{_IPV4}\z"
IPV6_PATTERN = "^(?:" + "|".join(_ipv6_alternatives()) + ")\\z"
# The same patterns without anchors, for engines with full-match functions.
IPV4_BODY = _IPV4
IPV6_BODY = "(?:" + "|".join(_ipv6_alternatives()) + ")"


def is_ipv4(ip: Column) -> Column:
    return F.coalesce(ip.rlike(IPV4_PATTERN), F.lit(False))


def is_ipv6(ip: Column) -> Column:
    return F.coalesce(ip.rlike(IPV6_PATTERN), F.lit(False))


def ip_valid(ip: Column) -> Column:
    """True for a valid IPv4 or IPv6 literal; blanks, zone suffixes and null are invalid.

    Only text with a colon can be IPv6, so the long IPv6 pattern runs only there.
    """
    return F.coalesce(F.when(ip.contains(":"), ip.rlike(IPV6_PATTERN)).otherwise(ip.rlike(IPV4_PATTERN)),
                      F.lit(False))


def canonical_ip(ip: Column) -> Column:
    """An accepted address: IPv6 hex letters lower-cased, IPv4 unchanged.

    Valid literals contain no letters other than hex digits, so lower-casing the
    whole text is exactly that.
    """
    return F.lower(ip)


def probe_ip(ip: Column) -> Column:
    """Addresses as asked by people: blanks trimmed and letters lower-cased."""
    return F.lower(F.trim(ip))


def network_of(ip: Column) -> Column:
    """The bot-farm network of an accepted address: IPv4 /24 or IPv6 /64.

    IPv4 ``a.b.c.d`` gives ``a.b.c.0/24``.  IPv6 is expanded (``::`` becomes the
    missing zero groups, an IPv4 tail becomes two groups) and its first four
    groups, each padded to four lower-case hex digits, are followed by ``::/64``.
    """
    v4 = F.concat(F.substring_index(ip, ".", 3), F.lit(".0/24"))
    low = F.lower(ip)
    # An IPv4 tail ("::ffff:1.2.3.4") turns into two hex groups first.
    has_tail = low.rlike(r"\.")
    tail_parts = F.split(F.substring_index(low, ":", -1), r"\.")
    tail_hex = F.concat(
        F.lpad(F.lower(F.hex(tail_parts.getItem(0).cast("int") * 256 + tail_parts.getItem(1).cast("int"))), 4, "0"),
        F.lit(":"),
        F.lpad(F.lower(F.hex(tail_parts.getItem(2).cast("int") * 256 + tail_parts.getItem(3).cast("int"))), 4, "0"),
    )
    head = F.regexp_replace(low, r"[^:]*$", "")
    v6 = F.when(has_tail, F.concat(head, tail_hex)).otherwise(low)
    halves = F.split(v6, "::", 2)
    left = F.when(halves.getItem(0) == "", F.array().cast("array<string>")).otherwise(F.split(halves.getItem(0), ":"))
    right = F.when(F.size(halves) < 2, F.array().cast("array<string>")).when(
        halves.getItem(1) == "", F.array().cast("array<string>")).otherwise(F.split(halves.getItem(1), ":"))
    missing = F.lit(8) - F.size(left) - F.size(right)
    zeros = F.array_repeat(F.lit("0"), F.greatest(missing, F.lit(0)))
    full = F.when(F.size(halves) < 2, left).otherwise(F.concat(left, zeros, right))
    first4 = F.slice(full, 1, 4)
    padded = F.transform(first4, lambda g: F.lpad(g, 4, "0"))
    v6net = F.concat(F.array_join(padded, ":"), F.lit("::/64"))
    return F.when(is_ipv4(ip), v4).when(is_ipv6(ip), v6net)
