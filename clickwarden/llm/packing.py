"""Best-fit packing of tokenised documents into training sequences of fixed length.

Documents are tokenised, ended with a separator id and, only if longer than a
sequence, cut.  Pieces that fill a sequence need no packing.  The others are
packed by tree: every task packs its share best-fit (longest first, each into
the fullest sequence that still takes it), nearly full sequences are final, and
the rest go on as items of the next round with fewer tasks, until one task holds
them or another round would no longer save any.

A task holds at most ``ITEMS_PER_TASK`` lengths, never texts.  Each round is
written to the shared checkpoint folder, so a lost executor repeats one round.

Defined results: a null or empty text is one piece holding just the separator;
an empty table gives no rows; ties and repeated rows are packed like any others; a text may
be as long as a task's memory allows.  Names of special tokens in a text are ordinary text.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.llm.byte_bpe import SPLIT_PATTERN, encode_texts, merge_replay, read_ranks
from clickwarden.session import materialize, ship_package
from clickwarden.sources.tables import read_table

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
ITEMS_PER_TASK = 100_000
# A sequence with at most this share free is final.
NEARLY_FULL = 1 / 256

_BINS = "members array<long>, lengths array<int>, used int"


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: str):
    import tiktoken

    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(vocabulary), special_tokens={})


def _token_ids(vocabulary: str, text: str) -> np.ndarray:
    try:
        return _tokenizer(vocabulary).encode_to_numpy(text)
    except ValueError:  # the library can't split about a million blanks in a row
        return np.frombuffer(next(encode_texts(merge_replay(vocabulary), [text])), "<u4")


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise and cut: one row per piece with ``piece``, ``start``, ``length`` and ``ids_crc32``.

    The first piece of a long document takes the odd length, so all others fill a sequence.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = np.append(_token_ids(vocabulary, text.as_py() or ""), SEPARATOR_ID).astype("<u4")
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)] if len(ids) > capacity else [0, len(ids)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    row.append(i)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(ids[a:b]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                names=["id", "piece", "start", "length", "ids_crc32"])

    ship_package(documents.sparkSession)
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("id", id_col)


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Positions of the items in each bin: longest first, each into the bin with the least room that takes it."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if some bin has room r
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[chosen].append(item)
        else:
            room, chosen = capacity, len(bins)
            bins.append([item])
        if room > size:
            by_room.setdefault(room - size, []).append(chosen)
            rooms |= 1 << (room - size)
    return bins


def pack(items: DataFrame, capacity: int, items_per_task: int = ITEMS_PER_TASK) -> DataFrame:
    """Place items (``item_id`` long, unique; ``length`` from 1 to ``capacity``) into as few sequences as found.

    Returns ``item_id``, ``sequence_id`` (the id of an item in the sequence) and ``offset``.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members: list[list[int]] = []
        lengths: list[list[int]] = []
        for batch in batches:
            members += batch.column(0).to_pylist()
            lengths += batch.column(1).to_pylist()
        packed = best_fit([sum(x) for x in lengths], capacity)
        for begin in range(0, len(packed), 10_000):
            part = packed[begin:begin + 10_000]
            inside = [[n for i in one for n in lengths[i]] for one in part]
            yield pa.RecordBatch.from_arrays(
                [pa.array([[m for i in one for m in members[i]] for one in part], pa.list_(pa.int64())),
                 pa.array(inside, pa.list_(pa.int32())), pa.array([sum(x) for x in inside], pa.int32())],
                names=["members", "lengths", "used"])

    ship_package(items.sparkSession)
    as_bins = items.select(F.array("item_id").alias("members"), F.array(F.col("length").cast("int")).alias("lengths"),
                           F.col("length").cast("int").alias("used"))
    full = F.col("used") >= int(capacity * (1 - NEARLY_FULL))
    done = as_bins.filter(F.col("used") == capacity)
    waiting = as_bins.filter(F.col("used") < capacity)
    count = waiting.count()
    while count:
        tasks = -(-count // items_per_task)
        packed = materialize(waiting.repartition(tasks).mapInArrow(merge, _BINS), "packing-round")
        left = packed.filter(~full).count()
        if tasks == 1 or left > 0.95 * count:
            done = done.unionByName(packed)
            break
        done, waiting, count = done.unionByName(packed.filter(full)), packed.filter(~full), left
    offsets = F.expr("transform(sequence(1, size(lengths)), i -> aggregate(slice(lengths, 1, i - 1), 0L, (a, n) -> a + n))")
    return done.select(F.col("members")[0].alias("sequence_id"), F.explode(F.arrays_zip("members", offsets.alias("offsets"))).alias("_m")).select(
        F.col("_m.members").alias("item_id"), "sequence_id", F.col("_m.offsets").alias("offset"))


def pack_documents(documents: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS,
                   items_per_task: int = ITEMS_PER_TASK, id_col: str = "doc_id") -> DataFrame:
    """Pieces of all documents with their place: ``sequence_id`` and ``offset``."""
    pieces = materialize(token_pieces(documents, vocabulary, capacity, id_col).withColumn(
        "_item", F.monotonically_increasing_id()), "packing-pieces")
    placed = pack(pieces.select(F.col("_item").alias("item_id"), "length"), capacity, items_per_task)
    return pieces.join(placed, pieces["_item"] == placed["item_id"]).drop("_item", "item_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces, packed into training sequences of ``SEQUENCE_TOKENS`` tokens."""
    return pack_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
