"""Periodic runs of words: stretches that repeat a few words over and over, as stuck generators and menus do.

A run of period ``q`` is a stretch in which words ``q`` apart are equal, ``q`` being
the smallest such number, and which no neighbouring word extends.  Runs are found
with a dictionary of basic factors.  For every power of two, the stretches of that
many words are numbered so that equal stretches share a number; each number comes
from the pair of its halves.  Occurrences of a stretch that follow one another
within twice its length form arithmetic progressions, and their distances propose
periods.  Each proposal is extended as far as the words repeat, and runs proposed
more than once are kept once.  Only stretches that occur again in their own text
are carried to the next length, so ordinary prose drops out after a few words.

Many texts are searched at once, each closed by a word that occurs nowhere else.
All work on a text happens in one task, without a shuffle.

Defined results: null, empty and blank texts have no runs and stay empty; texts of
any length are searched whole; repeated rows give equal rows; an empty table gives
no rows; columns other than the id and the text play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwarden.session import ship_package

MIN_WORDS = 12
# Words searched at once; a longer text is searched alone.
BLOCK_WORDS = 1_000_000

SPAN = "struct<start: long, length: long, period: long>"


def _halves(names: np.ndarray, at: np.ndarray, size: int, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the stretches of ``2 * size`` words from the numbers of their halves; stretches found once in their text go."""
    slot = np.searchsorted(at, at + size)
    slot[slot == len(at)] = 0  # there is no stretch so far on
    both = np.flatnonzero(at[slot] == at + size)
    if not len(both):
        return names[:0], at[:0]
    at, pairs = at[both], names[both] << 32 | names[slot[both]]
    order = np.argsort(pairs, kind="stable")
    pairs, where = pairs[order], at[order]
    new = np.r_[True, pairs[1:] != pairs[:-1]]
    again = ~new[1:] & (text[where[1:]] == text[where[:-1]])
    keep = np.r_[again, False] | np.r_[False, again]
    names, at = np.cumsum(new)[keep], where[keep]
    order = np.argsort(at)
    return names[order], at[order]


def _proposals(names: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of equal stretches that follow one another within twice their length.

    Occurrences at most half a length apart form a progression.  Two progressions
    propose the distances from the last member of the first to every member of the
    second, and from every member of the first to the last of the second: any two
    equal stretches of theirs in one run lie as far apart as one of these pairs.
    """
    order = np.lexsort((at, names))
    names, at = names[order], at[order]
    gap = np.where(names[1:] == names[:-1], at[1:] - at[:-1], 4 * size)
    if not len(gap) or gap.min() > 2 * size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    breaks = np.flatnonzero(np.r_[True, gap > size // 2, True])  # progressions are [breaks[i], breaks[i + 1])
    first, last = breaks[:-1], breaks[1:] - 1
    inner = first[last > first]
    places, distances = [at[inner]], [at[inner + 1] - at[inner]]
    for ahead in range(1, 5):  # more than four progressions don't begin within twice the length
        a, b = np.arange(len(first) - ahead), np.arange(ahead, len(first))
        near = (names[last[a]] == names[first[b]]) & (at[first[b]] - at[last[a]] <= 2 * size)
        a, b = a[near], b[near]
        if not len(a):
            break
        sizes = last[b] - first[b] + 1
        member = np.repeat(first[b] - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())
        start = np.repeat(at[last[a]], sizes)
        places.append(start)
        distances.append(at[member] - start)
        sizes = last[a] - first[a] + 1
        member = np.repeat(first[a] - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())
        places.append(at[member])
        distances.append(np.repeat(at[last[b]], sizes) - at[member])
    place, distance = np.concatenate(places), np.concatenate(distances)
    near = distance <= 2 * size
    place, distance = place[near], distance[near]
    order = np.lexsort((place, distance))
    place, distance = place[order], distance[order]
    follows = np.r_[False, (place[1:] - place[:-1] <= size) & (distance[1:] == distance[:-1])]  # the same run
    return place[~follows], distance[~follows]


def _equal_ahead(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from ``a`` and ``b`` on are equal, going by ``step`` (1 or -1); ``a < b``."""
    count, width = 0, 32
    while True:
        room = min(width, len(words) - b - count if step > 0 else a - count + 1)
        if room <= 0:
            return count
        x, y = a + count * step, b + count * step
        same = words[x:x + room] == words[y:y + room] if step > 0 else (words[x - room + 1:x + 1] == words[y - room + 1:y + 1])[::-1]
        if not same.all():
            return count + int(same.argmin())
        count, width = count + room, width * 2


def find_runs(words: np.ndarray, text: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows of start, length and period of all runs of at least ``min_words`` words and two periods, sorted.

    ``words`` are numbers below 2**31 and ``text`` says which text each belongs to; a
    number found once must close each text.
    """
    names, at, size = words.astype(np.int64), np.arange(len(words)), 1
    found: dict[int, list[tuple[int, int]]] = {}
    while len(at):
        # Every run repeats at least half of min_words, so shorter stretches needn't propose anything.
        if size * 2 > min_words // 2:
            for place, period in zip(*(x.tolist() for x in _proposals(names, at, size))):
                known = found.setdefault(period, [])
                if known and any(start <= place and place + period < end for start, end in known[-2:]):
                    continue
                start = place - _equal_ahead(words, place - 1, place + period - 1, -1)
                end = place + period + _equal_ahead(words, place, place + period, 1)
                known.append((start, end))
        names, at = _halves(names, at, size, text)
        size *= 2
    runs = sorted({(start, period, end) for period, spans in found.items() for start, end in spans
                   if end - start >= max(min_words, 2 * period)})
    least: dict[tuple[int, int], int] = {}
    for start, period, end in runs:  # a multiple of the smallest period covers the same stretch
        least.setdefault((start, end), period)
    return np.array(sorted((start, end - start, period) for (start, end), period in least.items()), np.int64).reshape(-1, 3)


def _searched(texts: list[bytes], min_words: int) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Each text's words and runs."""
    split = [t.split() for t in texts]  # on bytes, only ASCII white space splits
    number: dict[bytes, int] = {}
    counts = np.fromiter(map(len, split), np.int64, len(split))
    first = np.r_[0, np.cumsum(counts + 1)]
    words = np.fromiter((i for s in split for i in (*(number.setdefault(w, len(number)) for w in s), -1)), np.int64, first[-1])
    words[first[1:] - 1] = len(number) + np.arange(len(split))
    runs = find_runs(words, np.repeat(np.arange(len(split)), counts + 1), min_words)
    edges = np.searchsorted(runs[:, 0], first)
    for i, own in enumerate(split):
        mine = runs[edges[i]:edges[i + 1]]
        yield own, mine - np.array([first[i], 0, 0])


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The text with the first period of each run only, its words joined by one blank."""
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
    return b" ".join(words)


def periodic_runs(documents: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document with its ``runs`` (start, length and period in words, by start and period) and its ``collapsed`` text."""
    kind = documents.schema[id_col].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t.as_py() or "").encode() for t in batch.column(1)]
            a = 0
            while a < len(texts):
                b, room = a, BLOCK_WORDS * 6
                while b < len(texts) and (b == a or room >= len(texts[b])):
                    room -= len(texts[b])
                    b += 1
                spans, collapsed = [], []
                for words, runs in _searched(texts[a:b], min_words):
                    spans.append([dict(zip(("start", "length", "period"), r)) for r in runs.tolist()])
                    collapsed.append(collapse(words, runs).decode())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(spans, pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))),
                     pa.array(collapsed)], names=["id", "runs", "collapsed"])
                a = b

    ship_package(documents.sparkSession)
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(search, f"id {kind}, runs array<{SPAN}>, collapsed string").withColumnRenamed("id", id_col)


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one with its exponent in thousandths, and digests of all runs and of the collapsed text."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return periodic_runs(documents).withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"), F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"), F.expr("_longest.length * 1000 div -_longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
