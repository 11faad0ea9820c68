"""Shards that all hold the sources in the proportions of the whole.

Rows are shuffled by a seeded hash and ranked within their source.  Ordered by
rank as a fraction of the source's size, the sources interleave evenly, and equal
cuts of that order are the shards.  Their row counts differ by one at most.

Ranks are counts of whole buckets before a row plus its place in its own bucket.
Buckets hold about ``BUCKET_ROWS`` rows however large a source is, and only ids,
sizes and checksums are ordered, never texts.

Defined results: a null source is the empty source; a null text has size 8 and the
checksum of no bytes; repeated rows are rows of their own; an empty table gives none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwarden.session import materialize
from clickwarden.sources.tables import read_table

SHARDS = 24
SEED = 20_240_305
BUCKET_ROWS = 4_000


def _ranked(rows: DataFrame, name: str, groups: list[str], bucket: Column, order: list[str]) -> DataFrame:
    """Adds ``name``, the place from 0 in the order of ``order`` within ``groups``; ``bucket`` grows with that order."""
    rows = rows.withColumn("_bucket", bucket)
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*groups, "_bucket").count().withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    return rows.withColumn("_place", F.row_number().over(inside) - 1).join(counts, [*groups, "_bucket"]).withColumn(
        name, F.col("_before") + F.col("_place")).drop("_bucket", "_before", "_place")


def interleave(rows: DataFrame, shards: int = SHARDS, seed: int = SEED, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """``rows`` with ``shard`` from 0 and ``slot``, the row's place in its shard."""
    marked = materialize(rows.withColumn("_source", F.coalesce(F.col(source_col).cast("string"), F.lit(""))).withColumn(
        "_draw", F.xxhash64(F.lit(seed), id_col)), "shard-rows")
    total = marked.count()
    buckets = max(1, total // BUCKET_ROWS)
    # The upper half of the hash picks the bucket, so buckets follow the order of the draws.
    by_draw = (F.shiftright("_draw", 32) + (1 << 31)) * F.lit(buckets).cast("long")
    ranked = _ranked(marked, "_rank", ["_source"], F.shiftright(by_draw, 32), ["_draw", id_col])
    sizes = marked.groupBy("_source").agg(F.count(F.lit(1)).alias("_rows"))
    fraction = (2 * F.col("_rank") + 1) / (2 * F.col("_rows"))
    ranked = materialize(ranked.join(sizes, "_source").withColumn("_fraction", fraction).drop("_rank", "_rows"), "shard-ranks")
    placed = _ranked(ranked.withColumn("_all", F.lit(0)), "_at", ["_all"], F.floor(F.col("_fraction") * buckets), ["_fraction", "_source", "_draw", id_col])
    shard = F.expr(f"_at * {shards} div {max(total, 1)}")
    return placed.withColumn("shard", shard.cast("int")).withColumn(
        "slot", F.expr(f"_at - (shard * {total}L + {shards - 1}) div {shards}")).drop("_source", "_draw", "_fraction", "_all", "_at")


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, with its size and checksum."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = read_table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return interleave(rows).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                   F.lit(None).cast("int").alias("grown_shard"), "source")
