"""Log-probabilities of texts by a word-pair model held in a log-frequency Bloom filter.

The corpus is counted in two steps.  Each task lists, for a stretch of its texts,
the different words and word pairs as 64-bit hashes; buckets of hashes then meet in
one task each, which has the exact counts of its words and pairs.  For the filter,
counts are rounded to levels about a quarter apart, and an entry of level L is put
into the bucket's part of the filter once for every level up to L.  A count is read
by asking for one level after another until one is missing.

Each bucket reads its own part of the filter for all stretches and sends them the
levels it found, with the exact counts of words.  Stretches then score their texts.
The number of buckets follows the corpus, so a part stays small and every entry has
``BITS_PER_ENTRY`` bits at any size; no task and no worker holds the whole filter.

A text's probability is the mean of what the words alone and the word pairs give it.
Words alone: discounted counts, the discounted share going to unknown words.  Pairs:
half the pair's share among its first word's counts, half the word alone.

Defined results: a null text is an empty one, which is its end alone; an empty
training set knows no word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.llm.language import fold
from clickwarden.llm.words import Block, blocks, mix
from clickwarden.session import materialize, ship_package
from clickwarden.sources.tables import read_table

BITS_PER_ENTRY = 8
PROBES = 3
DISCOUNT = 0.75
# About this much text is counted by one task at once.
BUCKET_BYTES = 8_000_000
STRETCH_BYTES = 8_000_000

_END = np.uint64(0x9FB21C651E98DF25)
_NO_ID = -(1 << 63)


def _levels() -> np.ndarray:
    levels = [1]
    while levels[-1] < 1 << 50:
        levels.append(max(levels[-1] + 1, levels[-1] * 5 // 4))
    return np.array(levels, np.int64)


LEVELS = _levels()
MEANING = np.r_[0, (LEVELS[:-1] + LEVELS[1:] - 1) / 2, LEVELS[-1]]  # the mean count of a level, by levels found


def tokens_of(block: Block) -> np.ndarray:
    """Hashes of all words, with a text end after the words of each text."""
    tokens = np.full(len(block.starts) + len(block.counts), _END)
    tokens[np.arange(len(block.starts)) + block.text_of_word()] = block.hashes()
    return tokens


def pair_hashes(tokens: np.ndarray) -> np.ndarray:
    """Hashes of each token's pair with the one before; a text's first word follows a text end."""
    before = np.r_[np.full(min(1, len(tokens)), _END), tokens[:-1]]
    return mix(before * np.uint64(0xD6E8FEB86659FD93) + tokens)


def _places(hashes: np.ndarray, level: int, probe: int, bits: np.ndarray | np.uint64) -> np.ndarray:
    """Bit numbers below ``bits``, which is under 2**32."""
    salt = np.uint64(((level * PROBES + probe + 1) * 0x9E3779B97F4A7C15) % (1 << 64))
    return (mix(hashes + salt) >> np.uint64(32)) * bits >> np.uint64(32)


def _slices(hashes: np.ndarray) -> Iterator[np.ndarray]:
    """Parts of an array, small enough that a dozen arrays of their size don't matter."""
    return (hashes[a:a + 250_000] for a in range(0, len(hashes), 250_000))


def filter_part(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A filter's bytes for entries with their counts."""
    level = np.searchsorted(LEVELS, counts, "right").astype(np.uint8)
    size = max(8, int(level.sum(dtype=np.int64)) * BITS_PER_ENTRY // 8)
    bits = np.zeros(size * 8, bool)
    for k in range(int(level.max(initial=0))):
        for own in _slices(hashes[level > k]):
            for probe in range(PROBES):
                bits[_places(own, k, probe, np.uint64(size * 8))] = True
    return np.packbits(bits, bitorder="little")


def filter_levels(part: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """How many levels of each hash a filter holds, by probes for one level after another."""
    found, size = [np.zeros(0, np.uint8)], np.uint64(len(part) * 8)
    for asked in _slices(hashes):
        levels, own = np.zeros(len(asked), np.uint8), np.arange(len(asked))
        for level in range(len(LEVELS)):
            for probe in range(PROBES):
                at = _places(asked, level, probe, size)
                hit = np.flatnonzero(part[at >> np.uint64(3)] & (np.uint8(1) << (at & np.uint64(7)).astype(np.uint8)))
                own, asked = own[hit], asked[hit]
            if not len(own):
                break
            levels[own] = level + 1
        found.append(levels)
    return np.concatenate(found)


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


_LISTED = ("home int, stretch long, bucket int, ids binary, sizes binary, vocabulary binary, tokens binary, "
           "words binary, learned binary, pairs binary, pair_counts binary")
_COUNTED = ("stretch long, bucket int, ids binary, sizes binary, vocabulary binary, tokens binary, "
            "counts binary, levels binary, pair_levels binary, n_tokens long, n_types long")


def _records(schema: str, rows: list[dict]) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.table({c.split()[0]: pa.array([r.get(c.split()[0]) for r in rows], kinds[c.split()[1]]) for c in schema.split(", ")})


def _stretches(rows: DataFrame, buckets: int) -> DataFrame:
    """Stretches of texts as rows for the buckets that count them.

    A stretch gives one row on its texts (``bucket`` is null), which any bucket may carry, and for each
    bucket one with its different words and pairs and how often each occurs in training texts.
    """
    def list_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, learn = batch.column(0).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            done = 0
            while done < len(batch):
                parts, sizes, begin, size = [], [], done, 0
                for _, b, block in blocks(batch.column(1).slice(begin)):
                    parts.append(tokens_of(block))
                    sizes.append(block.counts + 1)
                    done, size = begin + b, size + len(block.data)
                    if size > STRETCH_BYTES or done - begin > 50_000:
                        break
                tokens, sizes = np.concatenate(parts), np.concatenate(sizes)
                del parts
                learned = np.repeat(learn[begin:done], sizes)
                pair, which = np.unique(pair_hashes(tokens), return_inverse=True)
                pair_counts = np.bincount(which[learned], minlength=len(pair)).astype(np.uint32)
                word, which = np.unique(tokens, return_inverse=True)
                counts = np.bincount(which[learned], minlength=len(word)).astype(np.uint32)
                carrier = int(bucket_of(mix(np.array([stretch], np.uint64)), buckets)[0])
                yield from _records(_LISTED, [{
                    "home": carrier, "stretch": stretch, "ids": ids[begin:done].tobytes(), "sizes": sizes.astype(np.int64).tobytes(),
                    "vocabulary": word.tobytes(), "tokens": which.astype(_place_kind(len(word))).tobytes()}]).to_batches()
                cut = np.searchsorted(bucket_of(word, buckets), np.arange(buckets + 1))
                pair_cut = np.searchsorted(bucket_of(pair, buckets), np.arange(buckets + 1))
                for k in np.flatnonzero(np.diff(cut) + np.diff(pair_cut)).tolist():
                    own, paired = slice(cut[k], cut[k + 1]), slice(pair_cut[k], pair_cut[k + 1])
                    yield from _records(_LISTED, [{
                        "home": k, "stretch": stretch, "bucket": k, "words": word[own].tobytes(), "learned": _packed(counts[own]),
                        "pairs": pair[paired].astype(np.uint32).tobytes(), "pair_counts": _packed(pair_counts[paired])}]).to_batches()
                stretch += 1

    return rows.mapInArrow(list_tokens, _LISTED)


def _place_kind(places: int) -> type:
    return np.uint16 if places <= 65_536 else np.uint32


def _packed(counts: np.ndarray) -> bytes:
    """Counts in one byte each if they all fit."""
    return counts.astype(np.uint8 if counts.max(initial=0) < 256 else np.uint32).tobytes()


def _unpacked(column: pa.ChunkedArray, hashes: list[np.ndarray]) -> list[np.ndarray]:
    """The counts of each array of hashes."""
    return [np.frombuffer(c.as_buffer(), np.uint8 if c.as_buffer().size == len(h) else np.uint32)
            for c, h in zip((c for c in column if c.is_valid), hashes)]


def _joined(arrays: list[bytes], kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(arrays), kind)


def _arrays(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    """The arrays in a binary column, not copied."""
    return [np.frombuffer(value.as_buffer(), kind) for value in column if value.is_valid]


def _add_up(hashes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different hashes in order, the total count of each, and where each given hash is among them.

    Of pairs only 32 bits are given.  The bucket holds the others, and the few pairs of a
    bucket that share all bits are rare beside the filter's own false hits.
    """
    every = np.concatenate(hashes)
    order = np.argsort(every)
    every = every[order]
    new = np.r_[True, every[1:] != every[:-1]][:len(every)]
    every = every[new]
    which = np.empty(len(order), np.uint32)
    which[order] = np.cumsum(new, dtype=np.uint32) - np.uint32(1)
    del order, new
    totals = np.bincount(which, weights=np.concatenate(counts), minlength=len(every)).astype(np.int64)
    return every, totals, which


def _count(stretches: DataFrame, buckets: int) -> DataFrame:
    """Per bucket one row with totals, and for each stretch the counts and filter levels of its words and pairs there.

    Rows on the texts of a stretch pass through.
    """
    def count(table: pa.Table) -> pa.Table:
        bucket = pc.max(table.column("bucket")).as_py()
        out = table.select(["stretch", "ids", "sizes", "vocabulary", "tokens"]).filter(pc.is_null(table.column("bucket"))).to_pylist()
        if bucket is None:
            return _records(_COUNTED, out)
        words, pairs = _arrays(table.column("words"), np.uint64), _arrays(table.column("pairs"), np.uint32)
        types, counts, which = _add_up(words, _unpacked(table.column("learned"), words))
        pair_types, pair_counts, pair_which = _add_up(pairs, _unpacked(table.column("pair_counts"), pairs))
        pair_types = pair_types.astype(np.uint64)
        seen, paired = counts > 0, pair_counts > 0
        part = filter_part(np.r_[types[seen], pair_types[paired]], np.r_[counts[seen], pair_counts[paired]])
        levels, pair_levels = filter_levels(part, types), filter_levels(part, pair_types)
        at = pair_at = 0
        stretches_here = table.column("stretch").filter(pc.is_valid(table.column("bucket"))).to_pylist()
        for stretch, held, held_pairs in zip(stretches_here, words, pairs):
            here, there = which[at:at + len(held)], pair_which[pair_at:pair_at + len(held_pairs)]
            out.append({"stretch": stretch, "bucket": bucket, "counts": counts[here].tobytes(), "levels": levels[here].tobytes(),
                        "pair_levels": pair_levels[there].tobytes()})
            at, pair_at = at + len(held), pair_at + len(held_pairs)
        out.append({"bucket": bucket, "n_tokens": int(counts.sum()), "n_types": int(seen.sum())})
        return _records(_COUNTED, out)

    return stretches.groupBy("home").applyInArrow(count, _COUNTED)


def text_log10(count: np.ndarray, pair_count: np.ndarray, sizes: np.ndarray, train_tokens: int, train_types: int) -> np.ndarray:
    """Log10 probability of each text from the counts of its tokens and pairs; text i has ``sizes[i]`` tokens."""
    total = max(train_tokens, 1)
    alone = np.where(count > 0, (count - DISCOUNT) / total, max(DISCOUNT * train_types, 1) / total)
    before = np.r_[count[-1:], count[:-1]]  # the last token is a text end, as is the one before the first
    share = np.minimum(np.where(before > 0, pair_count / np.maximum(before, 1), 0), 1)
    both = np.where(before > 0, 0.5 * share + 0.5 * alone, alone)
    text = np.repeat(np.arange(len(sizes)), sizes)
    sums = [np.bincount(text, weights=np.log10(np.minimum(p, 1)), minlength=len(sizes)) for p in (alone, both)]
    high, low = np.maximum(*sums), np.minimum(*sums)
    return high + np.log10(0.5 + 0.5 * 10 ** np.maximum(low - high, -300))


def _score(counted: DataFrame, train_tokens: int, train_types: int) -> DataFrame:
    """Scores of each text, put together stretch by stretch."""
    def score(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        texts = next(r for r in rows if r["bucket"] is None)
        # Words and pairs are in the order of their hashes, hence of their buckets.
        found = sorted((r for r in rows if r["bucket"] is not None), key=lambda r: r["bucket"])
        joined = lambda name, kind: _joined([r[name] for r in found], kind)
        sizes, vocabulary = np.frombuffer(texts["sizes"], np.int64), np.frombuffer(texts["vocabulary"], np.uint64)
        tokens = np.frombuffer(texts["tokens"], _place_kind(len(vocabulary)))
        pair = np.unique(pair_hashes(vocabulary[tokens]), return_inverse=True)[1]
        value = text_log10(MEANING[joined("levels", np.uint8)][tokens], MEANING[joined("pair_levels", np.uint8)][pair],
                           sizes, train_tokens, train_types)
        exact, text = joined("counts", np.int64)[tokens], np.repeat(np.arange(len(sizes)), sizes)
        base = np.bincount(text, weights=np.log10(exact + 1), minlength=len(sizes)) - sizes * np.log10(train_tokens + train_types + 1)
        return pa.table({"id": np.frombuffer(texts["ids"], np.int64), "n_tokens": sizes,
                         "n_known": np.bincount(text, weights=exact > 0, minlength=len(sizes)).astype(np.int64),
                         "base_score": base, "score": value})

    rows = counted.filter("stretch is not null").drop("n_tokens", "n_types")
    return rows.groupBy("stretch").applyInArrow(score, "id long, n_tokens long, n_known long, base_score double, score double")


def score_texts(documents: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of all texts by a model of those where ``learn`` holds.

    Returns ``n_tokens``, ``n_known`` (tokens that occur in the training texts), ``train_tokens``,
    ``base_score`` (exact add-one word counts) and ``score``.  ``id_col`` holds whole numbers.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"),
                            F.col(text_col).cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(size // BUCKET_BYTES) + 1
    counted = materialize(_count(_stretches(rows, buckets), buckets), "ngram-counts")
    tokens, types = (n or 0 for n in counted.agg(F.sum("n_tokens"), F.sum("n_types")).first())
    return _score(counted, tokens, types).select(
        F.when(F.col("id") != _NO_ID, F.col("id")).alias(id_col), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document, learned from six of seven folds of them."""
    documents = read_table(spark, folder, "documents")
    return score_texts(documents, fold("doc_id", 7) != 2).select(
        "doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
