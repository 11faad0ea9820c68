"""Phrases whose words stand together far more often than chance would have it, for each language.

A phrase of up to ``max_words`` words counts if it occurs ``min_count`` times.  Its
words are counted first and numbered by frequency.  Texts are rewritten as these
numbers, rare words and the ends of pieces as gaps, and pairs of numbers are counted
by direct address: the plane of all pairs is cut into square tiles, of which the well
filled ones are counted in dense arrays and the others as sorted lists of pairs.
Frequent pairs are numbered by frequency in turn, and the next pass pairs each with
the word behind it, so phrases grow by one word a pass and only out of frequent ones.
Tasks count their own texts and Spark adds up what they found.

Every pass looks numbers up in a table of the ``table_size`` most frequent words or
phrases, which bounds what is sent to all workers.  What such a table leaves out is
counted all the same, under hashes of the words and without tiles.

A phrase's score compares its count with what its two parts would give by chance,
at the cut that explains it best.  A phrase that nearly always stands inside one
longer phrase is left out in favour of that one.

Defined results: A-Z count as a-z; a null language is ``und``; null, empty and blank
texts have no words; texts of any length are read whole; repeated rows count each
time; an empty table gives no rows; other columns play no part.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwarden.llm.words import mix
from clickwarden.session import materialize, ship_package
from clickwarden.sources.tables import read_table

MAX_WORDS = 5
MIN_COUNT = 100
# Words or phrases in the table sent to all workers.
TABLE_SIZE = 500_000
# Side of a tile, and the pairs from which on it is counted in a dense array.
TILE = 512
DENSE_PAIRS = TILE * TILE // 8
# Distinct words, and numbers of words, that a task gathers before it hands them on.
HELD_WORDS = 100_000
HELD_NUMBERS = 400_000
# Rows handed on at a time.
BATCH_ROWS = 50_000
# Numbers in the texts for each share of the phrases, all counts of which are added up in one go.
SHARE_NUMBERS = 4_000_000
LEAST_SHARES = 64

GAP = -1  # a rare word or the end of a piece
UNLISTED = -2  # a phrase that a full table may have left out
_HASHED = 1 << 62  # numbers from here on are hashes of words

_MARK = ord(".")
_FOLD = bytes(_MARK if i in b".,;:!?\n\v\f\r" else i for i in range(256))


def split_words(text: str) -> list[bytes]:
    """Lower-case words in order, with ``b"."`` wherever a piece ends."""
    # On bytes, only A-Z change and only ASCII white space splits.  A word holds no full stop, so it can mark the ends.
    return text.encode().lower().translate(_FOLD).replace(b".", b" . ").split()


def _batches(documents: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    return documents.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))


def word_counts(texts: DataFrame) -> DataFrame:
    """``n`` of every ``lang`` and ``word``; the row without a word holds all words of the language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def hand_on() -> Iterator[pa.RecordBatch]:
            for lang, own in counts.items():
                own.pop(b".", None)
                rows = chain([(None, sum(own.values()))], ((w.decode(), n) for w, n in own.items()))
                while part := list(islice(rows, BATCH_ROWS)):
                    words, n = zip(*part)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n)), pa.array(words, pa.string()), pa.array(n, pa.int64())],
                                                     names=["lang", "word", "n"])
            counts.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts.setdefault(lang, Counter()).update(split_words(text.as_py() or ""))
                if sum(map(len, counts.values())) > HELD_WORDS:
                    yield from hand_on()
        yield from hand_on()

    counted = texts.mapInArrow(count, "lang string, word string, n long")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))


@dataclass
class PhraseTable:
    """The most frequent phrases of one length: ``keys`` joins the number of all words but the last with the last.

    ``numbers`` are the phrases' ranks, in the order of the sorted keys, and ``words`` the
    numbers of their words in the order of the ranks.  Unless ``whole``, frequent phrases were left out.
    """

    keys: np.ndarray
    numbers: np.ndarray
    words: np.ndarray
    whole: bool

    def find(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Numbers of the phrases ``before`` + ``word``."""
        out = np.full(len(before), GAP if self.whole else UNLISTED, np.int64)
        short = np.flatnonzero(word < 1 << 31)
        if len(self.keys):
            keys = before[short] << 31 | word[short]
            slot = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            hit = self.keys[slot] == keys
            out[short[hit]] = self.numbers[slot[hit]]
        out[word >= 1 << 31] = UNLISTED
        return out


def count_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of numbers below 2**31 and how often each occurs."""
    across = int(b.max(initial=0)) // TILE + 1
    tile = a // TILE * across + b // TILE
    tiles, filled = np.unique(tile, return_counts=True) if across * (int(a.max(initial=0)) // TILE + 1) > 1 << 22 else (None, np.bincount(tile))
    well_filled = np.flatnonzero(filled >= DENSE_PAIRS) if tiles is None else tiles[filled >= DENSE_PAIRS]
    found = []
    for t in well_filled.tolist():
        own = tile == t
        cells = np.bincount((a[own] % TILE) * TILE + b[own] % TILE, minlength=TILE * TILE)
        at = np.flatnonzero(cells)
        found.append((t // across * TILE + at // TILE, t % across * TILE + at % TILE, cells[at]))
    rest = ~np.isin(tile, well_filled) if len(well_filled) else slice(None)
    keys, n = np.unique(a[rest] << 31 | b[rest], return_counts=True)
    found.append((keys >> 31, keys & ((1 << 31) - 1), n))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _add_up(rows: np.ndarray, n: np.ndarray, min_count: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of numbers with the sum of their counts, where it is at least ``min_count``."""
    order = np.lexsort(rows.T)
    rows, n = rows[order], n[order]
    first = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]).any(axis=1)])
    total = np.add.reduceat(n, first)
    return rows[first[total >= min_count]], total[total >= min_count]


def spelled_out(pairs: np.ndarray, tables: list[PhraseTable]) -> np.ndarray:
    """Rows of word numbers from pairs of a phrase (or word) in the last table and the word behind it."""
    a, b = pairs >> 31, pairs & ((1 << 31) - 1)
    return np.column_stack([tables[-1].words[a] if tables else a, b])


def count_phrases(words: np.ndarray, tables: list[PhraseTable]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Phrases one word longer than those of the last table, and how often each occurs.

    The first rows hold pairs of a number in the last table and one of a word; the others
    hold the numbers of all words, where a full table may have left the phrase out.
    """
    size = len(tables) + 2
    phrase = words
    for length, table in enumerate(tables, 2):
        longer = np.full(len(words), GAP, np.int64)
        at = np.flatnonzero((phrase[:-1] != GAP) & (phrase[1:] != GAP))
        last = words[np.minimum(at + length - 1, len(words) - 1)]
        known = (phrase[at] >= 0) & (phrase[at] < 1 << 31)
        longer[at[known]] = table.find(phrase[at[known]], last[known])
        longer[at[~known]] = UNLISTED
        phrase = longer
    at = np.flatnonzero((phrase[:-1] != GAP) & (phrase[1:] != GAP))
    before, last = phrase[at], words[at + size - 1]
    tiled = (before >= 0) & (before < 1 << 31) & (last < 1 << 31)
    a, b, n = count_pairs(before[tiled], last[tiled])
    found, at = [((a << 31 | b)[:, None], n)], at[~tiled]
    if len(at):
        found.append(_add_up(np.column_stack([words[at + i] for i in range(size)]), np.ones(len(at), np.int64), 1))
    return found


def _encoded(texts: DataFrame, words: DataFrame, table_size: int) -> tuple[DataFrame, DataFrame]:
    """Texts as arrays of word numbers, and the frequent words with their numbers."""
    from xxhash import xxh64_intdigest

    spark = texts.sparkSession
    hashed = words.withColumn("hash", F.xxhash64(F.concat("lang", F.lit("\0"), "word")).bitwiseAND(F.lit(_HASHED - 1)).bitwiseOR(F.lit(_HASHED)))
    top = hashed.orderBy(F.desc("n"), "lang", "word").limit(table_size).toArrow()
    whole = top.num_rows < table_size or words.count() == table_size
    number: dict[str, dict[bytes, int]] = {}
    for i, (lang, word) in enumerate(zip(top["lang"].to_pylist(), top["word"].to_pylist())):
        number.setdefault(lang, {b".": GAP})[word.encode()] = i
    ranks = spark.createDataFrame(pa.table({"hash": top["hash"], "rank": pa.array(range(top.num_rows), pa.int64())}))
    numbered = hashed.join(ranks, "hash", "left").select(F.coalesce("rank", "hash").alias("id"), "lang", "word", "n")
    shared = spark.sparkContext.broadcast(number)

    class Hashed(dict):
        """The numbers of a language's words, with hashes for all that have none."""

        def __init__(self, known: dict[bytes, int], lang: str):
            super().__init__(known)
            self.start = lang.encode() + b"\0"

        def __missing__(self, word: bytes) -> int:
            return xxh64_intdigest(self.start + word, 42) & (_HASHED - 1) | _HASHED

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, held, size = dict(shared.value), [], 0

        def hand_on() -> pa.RecordBatch:
            ids = np.concatenate(held)
            ids = ids[np.r_[True, (ids[1:] != GAP) | (ids[:-1] != GAP)]]
            return pa.RecordBatch.from_arrays([pa.array([(ids if ids.max() >= 1 << 31 else ids.astype(np.int32)).tobytes()], pa.binary()),
                                               pa.array([len(ids)], pa.int64())], names=["ids", "size"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if lang not in tables:
                    tables[lang] = {b".": GAP}
                if not whole and not isinstance(tables[lang], Hashed):
                    tables[lang] = Hashed(tables[lang], lang)
                found = split_words(text.as_py() or "")
                ids = map(tables[lang].get, found, repeat(GAP)) if whole else map(tables[lang].__getitem__, found)
                held += [np.fromiter(ids, np.int64, len(found)), np.array([GAP])]
                size += len(found) + 1
                if size >= HELD_NUMBERS:
                    yield hand_on()
                    held, size = [], 0
        if held:
            yield hand_on()

    return materialize(texts.mapInArrow(encode, "ids binary, size long"), "word-numbers"), materialize(numbered, "frequent-words")


def _longer_phrases(encoded: DataFrame, tables: list[PhraseTable], min_count: int) -> DataFrame:
    """Frequent phrases one word longer than those of the last table: columns ``w0``, ``w1``, ... and ``n``.

    Tasks hand on what they counted as packed arrays, dealt by a hash of the phrase into
    shares small enough to be added up in memory.
    """
    size = len(tables) + 2
    names = [f"w{i}" for i in range(size)]
    shared = encoded.sparkSession.sparkContext.broadcast(tables)
    shares = max(LEAST_SHARES, -(-(encoded.agg(F.sum("size")).first()[0] or 0) // SHARE_NUMBERS))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0

        def hand_on() -> Iterator[pa.RecordBatch]:
            for packed, (rows, n) in enumerate(count_phrases(np.concatenate([*held, np.full(size, GAP)]), shared.value)):
                hashes = np.zeros(len(rows), np.uint64)
                for column in rows.T:
                    hashes = mix(hashes + column.astype(np.uint64) + np.uint64(1))
                share = (hashes % np.uint64(shares)).astype(np.int64)
                order = np.argsort(share, kind="stable")
                rows, n = rows[order], n[order].astype(np.int32)
                own, first = np.unique(share[order], return_index=True)
                edges = [*first.tolist(), len(n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own), pa.array([rows.shape[1]] * len(own), pa.int32()), pa.array([rows[i:j].tobytes() for i, j in zip(edges, edges[1:])], pa.binary()),
                     pa.array([n[i:j].tobytes() for i, j in zip(edges, edges[1:])], pa.binary())], names=["share", "width", "rows", "n"])

        for batch in batches:
            for ids, length in zip(batch.column(0), batch.column(1).to_pylist()):
                raw = ids.as_buffer()
                held.append(np.frombuffer(raw, np.int32 if raw.size == 4 * length else np.int64).astype(np.int64))
                total += length
                if total >= HELD_NUMBERS:
                    yield from hand_on()
                    held, total = [], 0
        if held:
            yield from hand_on()

    def add_up(group: pa.Table) -> pa.Table:
        width = group["width"][0].as_py()
        rows = np.concatenate([np.frombuffer(r.as_buffer(), np.int64) for r in group["rows"]]).reshape(-1, width)
        rows, n = _add_up(rows, np.concatenate([np.frombuffer(r.as_buffer(), np.int32) for r in group["n"]]).astype(np.int64), min_count)
        if width == 1:
            rows = spelled_out(rows[:, 0], shared.value)
        return pa.table([*(pa.array(rows[:, k]) for k in range(size)), pa.array(n)], names=[*names, "n"])

    counted = encoded.mapInArrow(count, "share long, width int, rows binary, n binary")
    return counted.groupBy("share", "width").applyInArrow(add_up, ", ".join(f"{c} long" for c in (*names, "n")))


def _table_of(phrases: DataFrame, tables: list[PhraseTable], table_size: int) -> PhraseTable:
    names = phrases.columns[:-1]
    top = phrases.orderBy(F.desc("n"), *names).limit(table_size).toArrow()
    words = np.column_stack([top[c].to_numpy() for c in names]).astype(np.int64).reshape(-1, len(names))
    before = words[:, 0]
    for i, table in enumerate(tables, 1):
        known = (before >= 0) & (before < 1 << 31)
        before = np.where(known, table.find(np.where(known, before, 0), words[:, i]), UNLISTED)
    tiled = np.flatnonzero((before >= 0) & (before < 1 << 31) & (words[:, -1] < 1 << 31))
    words, keys = words[tiled], before[tiled] << 31 | words[tiled, -1]
    order = np.argsort(keys)
    return PhraseTable(keys[order], order, words, top.num_rows < table_size)


def phrase_counts(documents: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, table_size: int = TABLE_SIZE,
                  lang_col: str = "lang", text_col: str = "text") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Frequent phrases and words as arrays ``w`` of word numbers with their count ``a``; the words; and ``n`` of each language."""
    ship_package(documents.sparkSession)
    texts = _batches(documents, lang_col, text_col)
    kept = materialize(word_counts(texts).filter(F.col("word").isNull() | (F.col("n") >= min_count)), "word-counts")
    encoded, words = _encoded(texts, kept.filter(F.col("word").isNotNull()), table_size)
    levels, tables = [words.select(F.array("id").alias("w"), F.col("n").alias("a"))], []
    for size in range(2, max_words + 1):
        phrases = materialize(_longer_phrases(encoded, tables, min_count), "phrases")
        levels.append(phrases.select(F.array(*phrases.columns[:-1]).alias("w"), F.col("n").alias("a")))
        if size < max_words:
            tables.append(_table_of(phrases, tables, table_size))
    return reduce(DataFrame.unionByName, levels), words, kept.filter(F.col("word").isNull()).select("lang", "n")


def collocations(documents: DataFrame, top: int, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, covered_percent: int = 100,
                 table_size: int = TABLE_SIZE, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``a``, ``l`` and ``r`` count the phrase and its two parts, and ``n`` all words of the
    language; ``score`` is 1000 * a * n / (l * r), rounded down, at the cut where it is
    lowest.  Phrases go whose count is covered to ``covered_percent`` by a longer one.
    """
    counts, words, totals = phrase_counts(documents, max_words, min_count, table_size, lang_col, text_col)
    cuts = counts.filter(F.size("w") > 1).select("w", "a", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k"))
    cuts = cuts.select("w", "a", "k", F.expr("slice(w, 1, k)").alias("left"), F.expr("slice(w, k + 1, size(w) - k)").alias("right"))
    parts = (cuts.join(counts.select(F.col("w").alias("left"), F.col("a").alias("l")), "left")
                 .join(counts.select(F.col("w").alias("right"), F.col("a").alias("r")), "right"))
    parts = materialize(parts, "phrase-cuts")
    # A phrase inside a much longer one is also inside one that is longer by a single word and no less frequent.
    covers = lambda side, part: (parts.filter((F.size(side) > 1) & (F.size(side) == F.size("w") - 1) & (F.col("a") * 100 >= F.col(part) * covered_percent))
                                 .select(F.col(side).alias("w")))
    own = parts.join(words.select(F.col("id").alias("_id"), "lang"), F.col("w")[0] == F.col("_id")).join(totals, "lang")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    score = F.call_function("div", (F.col("a") * 1000).cast("decimal(19,0)") * exact("n"), exact("l") * exact("r"))
    best = own.groupBy("w", "lang", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    best = best.select("w", "lang", "a", "n", "cut.*").join(covers("left", "l").unionByName(covers("right", "r")), "w", "left_anti")
    ranked = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = materialize(best.withColumn("_place", F.rank().over(ranked)).filter(F.col("_place") <= top), "best-phrases")
    spelled = (best.select("w", F.posexplode("w").alias("at", "id")).join(words.select("id", "word"), "id").groupBy("w")
                   .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda p: p["word"]), " ").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.join(spelled, "w").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
                .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of every language in the documents."""
    return collocations(read_table(spark, folder, "documents"), top=2000)
