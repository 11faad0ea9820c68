"""Near-duplicate documents: SimHash fingerprints that differ in a few bits.

Two fingerprints at most ``max_bits`` apart are found without comparing all
pairs.  They are cut into as few segments as make one of them differ in at most
one bit (two segments for three bits).  Every distinct fingerprint is indexed
under each segment as it is and under the segment with one bit left out, one
entry for each bit.  Equal entries are joined and checked on all 64 bits.  An
entry with a bit left out only meets entries whose bit there is the opposite, so
each way to differ is found once.  Links then join into components.

Copies share a fingerprint and are indexed once, whatever their number.

Defined results: null, empty and blank texts have fingerprint zero and are linked
like any other; a text shorter than a shingle is one shingle; an empty table
gives no rows; rows that repeat a document id are the same document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.llm.components import connected_components
from clickwarden.session import materialize, ship_package
from clickwarden.sources.tables import read_table

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint as an unsigned number: a bit is set if over half of the shingles' hashes have it."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()  # on bytes, only A-Z change and only ASCII white space splits
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for begin in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[begin:begin + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``fingerprint`` of each document as a signed 64-bit number."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((simhash(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], names=["id", "fingerprint"])

    ship_package(documents.sparkSession)
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(mark, f"id {kind}, fingerprint long").withColumnRenamed("id", id_col)


def _entries(marks: DataFrame, segments: int, bit: int) -> DataFrame:
    """Index entries: whole segments, and segments without one bit where that bit is ``bit``.

    ``entry`` holds segment, left-out bit and what remains of the segment.
    """
    width = 64 // segments
    entries = []
    for segment in range(segments):
        own = width if segment < segments - 1 else 64 - width * (segments - 1)
        value = f"(shiftrightunsigned(fingerprint, {segment * width}) & {(1 << own) - 1}L)" if own < 64 else "fingerprint"
        entries.append(f"array(named_struct('part', {segment * 65 + 64}, 'rest', {value}))")
        entries.append(f"transform(filter(sequence(0, {own - 1}), b -> (shiftrightunsigned({value}, b) & 1L) = {bit}L), "
                       f"b -> named_struct('part', {segment * 65} + b, 'rest', {value} & ~shiftleft(1L, b)))")
    return marks.select("fingerprint", F.expr(f"inline(concat({', '.join(entries)}))"))


def close_fingerprints(marks: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (``fingerprint``, ``other``) of distinct fingerprints that differ in 1 to ``max_bits`` bits.

    The index has over thirty entries for each fingerprint, which Spark can't tell from the size of ``marks``.  Both
    sides are thus sorted and merged; a broadcast would gather all entries of one side in the driver.
    """
    segments = max_bits // 2 + 1
    zero, one = _entries(marks, segments, 0), _entries(marks, segments, 1)
    one = one.select(F.col("fingerprint").alias("other"), "part", "rest")
    whole = F.col("part") % 65 == 64
    return zero.hint("merge").join(one, ["part", "rest"]).filter(
        (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_bits)
        & (~whole | (F.col("fingerprint") < F.col("other")))).select("fingerprint", "other")


def duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document with its ``fingerprint`` and ``component_id``, the smallest document id linked to it."""
    marked = materialize(fingerprints(documents, shingle_words, id_col, text_col), "fingerprints")
    marks = materialize(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "fingerprint-marks")
    close = close_fingerprints(marks.select("fingerprint"), max_bits)
    other = marks.select(F.col("fingerprint").alias("other"), F.col("first_id").alias("_other"))
    links = close.join(marks, "fingerprint").join(other, "other").select(F.col("first_id").alias("node"), F.col("_other").alias("other"))
    groups = connected_components(links)
    named = marks.join(groups, marks["first_id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return marked.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint in hexadecimal."""
    return duplicate_groups(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
