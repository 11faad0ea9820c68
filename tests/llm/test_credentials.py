"""Credential search against the plain patterns, on texts made up for the tests; no secret here is real."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from clickwarden.llm.credentials import credential_digests, find_credentials, linked_spans, strong_spans, weak_spans

ACCESS = "AKIA" + "QWERTY1234567890"
KEY = "aB3dE5" * 6 + "Zz9/"
PIECES = ['token = "abc123DEF"', "Secret:abc", "api_key='", "APIKEY = longer-value", ACCESS, "AKIASHORT", "deadbeef" * 4, "0123456789abcdef", KEY,
          "user: somebody", "login=x", "https://db.example.com:5432/x", "host = db-1", "\n\n", "\n", " ", "é日本😀", "word", "ſecret=abcdefgh", "toKen=abcdefgh",
          "password password=abcdefg", "token=token: abcdefgh"]


def _plain(text):
    """The strong parts by the patterns as they are stated."""
    assign = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
                        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{('assign', 'access', 'hex')[k]}:{s}:{e}" for s, k, e in sorted(spans)]


def _near(text, reach):
    """Weak parts checked pair by pair, whether or not their company is reported itself."""
    lowered = text.encode().lower()
    strong = strong_spans(text, lowered)
    parts, reported = strong + weak_spans(text, lowered, strong), linked_spans(text, reach)
    roles = {"assign": "s", "hex": "s", "key": "s", "access": "i", "account": "i", "endpoint": "e"}
    for start, end, kind in parts:
        near = {roles[k] for s, e, k in parts if s < end + reach and e > start - reach
                and not re.search(r"\n[ \t\r]*\n", text[min(s, start):max(s, start)])}
        needed = {"account": {"s"}, "key": {"i"}, "endpoint": {"s", "i"}}.get(kind, set())
        assert ((start, end, kind) in reported) == (near >= needed)


def test_strong_parts_equal_the_patterns_and_weak_ones_have_company(spark, tmp_path):
    rng = random.Random(7)
    texts = ["".join(rng.choice(PIECES) + rng.choice([" ", "", ", "]) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    texts += [None, "", "word " * 200_000 + ACCESS]
    pq.write_table(pa.table({"doc_id": [i % 3001 for i in range(len(texts))], "text": texts, "spans": ["clash"] * len(texts)}), tmp_path / "documents.parquet")
    rows = credential_digests(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    want = sorted(((i % 3001, _plain(t or "")) for i, t in enumerate(texts)), key=str)
    got = sorted(((r.doc_id, [s for s in r.spans.split(",") if s.split(":")[0] in ("assign", "access", "hex")]) for r in rows), key=str)
    assert got == want
    for r in rows:
        strong = [s for s in r.spans.split(",") if s.split(":")[0] in ("assign", "access", "hex")]
        assert r.base_sha256 == hashlib.sha256(",".join(strong).encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s.startswith(k) for s in strong) for k in ("assign", "access", "hex")]
    for text in texts[:3000]:
        _near(text, 40)


def test_weak_parts_need_the_rest_of_the_credential(spark):
    texts = {f"see {KEY} here": [], f"{ACCESS} and {KEY}": ["access", "key"], f"{ACCESS}\n\n{KEY}": ["access"], f"{ACCESS}{' x' * 400} {KEY}": ["access"],
             f"https://a.example user: bob {KEY}": ["endpoint", "account", "key"], "https://a.example user: bob": [], "host=a.example password=abcdef": ["assign"]}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: [s.kind for s in r.spans] for r in find_credentials(docs).collect()}
    assert [rows[i] for i in range(len(texts))] == list(texts.values())
    assert find_credentials(docs.limit(0)).count() == 0
