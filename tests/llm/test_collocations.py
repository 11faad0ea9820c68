"""Phrases against a plain count of all word sequences, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from clickwarden.llm import collocations as module
from clickwarden.llm.collocations import collocations, count_pairs


def _plain(rows, top, max_words, min_count):
    counts, totals, out = {}, Counter(), []
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            own = counts.setdefault(lang, Counter())
            own.update(tuple(words[i:i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= own[p[i:j]]}
        found = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def _texts(rng):
    words = ["the", "The", "of", "new", "york", "city", "a", "b", "é", "日本", "É", "x\x0by", "don't", "\xa0"] + [f"w{i}" for i in range(30)]
    for _ in range(250):
        parts = [rng.choice(["new york city hall", "of the", "a a a a a a", rng.choice(words), rng.choice(words)]) + rng.choice([" ", "  ", "\t", ", ", ".", "\n"])
                 for _ in range(rng.randint(0, 40))]
        yield rng.choice(["en", "de", None, "und"]), "".join(parts)


@pytest.mark.parametrize("table_size", [7, 10_000])
def test_phrases_equal_a_plain_count(spark, monkeypatch, table_size):
    """Small tables leave most words and phrases out, which must change nothing."""
    rows = [*_texts(random.Random(4)), ("en", None), ("en", ""), ("fr", " \n"), ("en", "of the " * 30_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    got = collocations(docs, top=40, max_words=5, min_count=6, table_size=table_size).collect()
    assert sorted(map(tuple, got)) == _plain(rows, 40, 5, 6)


def test_pairs_are_counted_alike_in_dense_and_sparse_tiles(monkeypatch):
    monkeypatch.setattr(module, "DENSE_PAIRS", 50)
    rng = np.random.default_rng(1)
    a, b = (rng.zipf(1.3, 20_000) % 3_000_000 for _ in range(2))
    want = Counter(zip(a.tolist(), b.tolist()))
    for limit in (3_000_000, 2_000):
        keep = (a < limit) & (b < limit)
        got = {(x, y): n for x, y, n in zip(*(c.tolist() for c in count_pairs(a[keep], b[keep])))}
        assert got == {p: n for p, n in want.items() if max(p) < limit}


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string"), top=5).count() == 0
