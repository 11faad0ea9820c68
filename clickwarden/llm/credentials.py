"""Secrets in texts: strong patterns, and weak parts of credentials that complete each other.

A credential has an identifier, a secret and often an endpoint.  Some parts give
themselves away: a value assigned to a name like ``password`` (``assign``), a cloud
access key id (``access``) and a long hexadecimal string (``hex``).  Those are always
reported.  Others look like ordinary text when they stand alone: account names
(``account``), long mixed strings (``key``) and service addresses (``endpoint``).
These weak parts are reported only where the rest of the credential is near: a key
needs an identifier, an account a secret, and an endpoint both.

Near means within ``reach`` characters and in the same paragraph.  Parts are joined
by these intervals: the parts of a role never overlap, so of their sorted starts and
ends two binary searches give all that lie in an interval, and a text with very many
parts needs no pairs.  All work on a text happens in one task, without a shuffle.

Defined results: null and empty texts have no spans; texts of any length are searched
whole; repeated rows give equal rows; an empty table gives no rows; columns other
than the id and the text play no part.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.session import ship_package
from clickwarden.sources.tables import read_table

# Kinds in the order in which spans that begin together are listed, with the part of a credential that each is.
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret", "account": "identifier", "key": "secret", "endpoint": "endpoint"}
STRONG = ("assign", "access", "hex")
# What must be near a weak part.
NEEDS = {"account": ("secret",), "key": ("identifier",), "endpoint": ("identifier", "secret")}
REACH = 400

_SECRET_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ACCOUNT_NAMES = (b"client", b"user", b"login", b"account", b"key_id", b"keyid")
_ASSIGN = re.compile(r"""(?ia:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ACCOUNT = re.compile(r"""(?ia:client_?id|user(?:_?name)?|login|account|key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""")
_KEY = re.compile(r"(?<![A-Za-z0-9/+=])(?=[/+0-9A-Z]*[a-z])(?=[/+0-9a-z]*[A-Z])(?=[/+A-Za-z]*[0-9])[A-Za-z0-9/+]{32,}={0,2}(?![A-Za-z0-9/+=])")
_ENDPOINT = re.compile(r"""(?ia:https?://[a-z0-9.-]+(?::[0-9]+)?|(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[a-z0-9.-]{3,})""")
_PARAGRAPH = re.compile(r"\n[\x20\t\r]*\n")

Span = tuple[int, int, str]


def strong_spans(text: str, lowered: bytes) -> list[Span]:
    """Start, end and kind of the parts that are reported wherever they stand; ``lowered`` is the text's lower-case UTF-8."""
    spans = [(*m.span(), "hex") for m in _HEX.finditer(text)]
    if any(name in lowered for name in _SECRET_NAMES):
        spans += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if b"akia" in lowered:
        spans += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    return spans


def weak_spans(text: str, lowered: bytes, strong: list[Span]) -> list[Span]:
    """Weak parts outside the strong ones, searched for only if what they need can be there."""
    roles = {ROLES[kind] for _, _, kind in strong}
    weak = [(*m.span(), "account") for m in _ACCOUNT.finditer(text)] if any(name in lowered for name in _ACCOUNT_NAMES) else []
    if weak or "identifier" in roles:
        weak += [(*m.span(), "key") for m in _KEY.finditer(text)]
    if {ROLES[kind] for _, _, kind in weak} | roles >= {"identifier", "secret"}:
        weak += [(*m.span(), "endpoint") for m in _ENDPOINT.finditer(text)]
    taken = sorted(strong)
    starts, ends = [s for s, _, _ in taken], sorted(e for _, e, _ in taken)
    return [s for s in weak if bisect_right(ends, s[0]) >= bisect_left(starts, s[1])]


def linked_spans(text: str, reach: int = REACH) -> list[Span]:
    """All strong parts, and the weak parts with what they need within ``reach`` characters of their paragraph."""
    lowered = text.encode().lower()
    strong = strong_spans(text, lowered)
    weak = weak_spans(text, lowered, strong)
    if weak:
        breaks = [m.start() for m in _PARAGRAPH.finditer(text)]
        parts = sorted(strong + weak)
        starts = {role: [s for s, _, kind in parts if ROLES[kind] == role] for role in ROLES.values()}
        ends = {role: sorted(e for _, e, kind in parts if ROLES[kind] == role) for role in ROLES.values()}
        for start, end, kind in weak:
            at = bisect_right(breaks, start)
            low = max(start - reach, breaks[at - 1] if at else 0)
            high = min(end + reach, breaks[at] if at < len(breaks) else len(text))
            # Parts that begin before ``high``, less those that end by ``low``.
            if all(bisect_left(starts[role], high) > bisect_right(ends[role], low) for role in NEEDS[kind]):
                strong.append((start, end, kind))
    order = list(ROLES)
    return sorted(strong, key=lambda s: (s[0], order.index(s[2]), s[1]))


def find_credentials(documents: DataFrame, reach: int = REACH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document with its ``spans``: kind, start and end in characters, by start and kind."""
    kind = documents.schema[id_col].dataType.simpleString()
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": k, "start": s, "end": e} for s, e, k in linked_spans(t.as_py() or "", reach)] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], names=["id", "spans"])

    ship_package(documents.sparkSession)
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(search, f"id {kind}, spans array<struct<kind: string, start: long, end: long>>").withColumnRenamed("id", id_col)


def credential_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many strong parts of each kind, a digest of them, and the list of all spans."""
    listed = lambda spans: f"array_join(transform({spans}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"
    strong = f"filter(spans, s -> s.kind in {STRONG})"
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in STRONG]
    return find_credentials(read_table(spark, folder, "documents")).select(
        "doc_id", *counts, F.sha2(F.expr(listed(strong)), 256).alias("base_sha256"), F.expr(listed("spans")).alias("spans"))
