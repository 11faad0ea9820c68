"""Periodic runs against a plain search of all periods, on word sequences made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from clickwarden.llm.periodic_runs import find_runs, periodic_runs, run_digests


def _all_periods(words, min_words):
    """Every run by trying each period in turn: start, length and period."""
    least = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - q:
            start = i
            while i < len(words) - q and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(min_words, 2 * q) and i > start:
                least.setdefault((start, i + q), q)
            i += i == start
    return sorted((s, e - s, q) for (s, e), q in least.items())


def _sequences(rng, count):
    for _ in range(count):
        letters, size, out = rng.choice([2, 2, 3, 4]), rng.randint(0, 70), []
        while len(out) < size:
            unit = [rng.randrange(letters) for _ in range(rng.randint(1, 14))]
            out += (unit * rng.randint(1, 6))[:rng.randint(1, 40)]
        yield out[:size]
    for a in range(3, 12):  # two progressions that meet: one run for each odd period
        yield [0, 1] * a + [0, 0] + [1, 0] * (14 - a)


@pytest.mark.parametrize("min_words", [2, 5, 12])
def test_runs_equal_those_of_all_periods(min_words):
    texts = list(_sequences(random.Random(min_words), 1500))
    first = np.r_[0, np.cumsum([len(t) + 1 for t in texts])]
    words = np.array([w for i, t in enumerate(texts) for w in (*t, 1000 + i)])
    got = find_runs(words, np.repeat(np.arange(len(texts)), np.diff(first)), min_words)
    want = [(s + a, length, q) for a, t in zip(first.tolist(), texts) for s, length, q in _all_periods(t, min_words)]
    assert [tuple(r) for r in got.tolist()] == want and len(want) > 500


def test_documents_with_odd_rows(spark):
    unit = " a b\tc\n"
    texts = [None, "", " \n", "x " * 40, unit * 5 + "end", "é 日本 " * 12, unit * 5 + "end", "w " * 300_000, "a b c d e f g h i j k"]
    docs = spark.createDataFrame([(i % 7, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, id int")
    rows = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()]
    want = [(0, [], ""), (1, [], ""), (2, [], ""), (3, [(0, 40, 1)], "x"), (4, [(0, 15, 3)], "a b c end"), (5, [(0, 24, 2)], "é 日本"),
            (6, [(0, 15, 3)], "a b c end"), (0, [(0, 300_000, 1)], "w"), (1, [], "a b c d e f g h i j k")]
    assert sorted(rows) == sorted(want)
    assert periodic_runs(docs.limit(0)).count() == 0
    digests = {r.doc_id: r for r in run_digests(docs.where("doc_id in (2, 4)")).collect()}
    assert digests[2].n_runs == 0 and digests[2].length is None and digests[2].exponent_milli is None
    assert (digests[4].start, digests[4].length, digests[4].period, digests[4].exponent_milli) == (0, 15, 3, 5000)
