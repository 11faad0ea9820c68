"""Approximate nearest vectors by inner product, with a permutation index.

A bounded sample of vectors serves as pivots.  Every vector is represented by the
order of the pivots as seen from it, and posted, with each pivot's place in that
order, in that pivot's inverted file; files are kept in blocks of a few thousand
vectors.  A query reads the files of its nearest pivots only and sums the
differences of places (footrule distance).  The best share of a block by footrule
is then ranked exactly on the original vectors.

Every vector is indexed and every query meets every block, so the work is queries
times rows at a few bytes a pivot; tasks hold one block and one group of queries.

Defined results: vectors that are null, zero or hold null or non-finite numbers take
no part, nor do those of another length than most or without an id; repeated candidates
are ranked each, a query id is searched once (with its least vector, if it has several);
equal scores go by the smaller id; with few candidates all are returned; an empty table
gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwarden.session import materialize, ship_package
from clickwarden.sources.tables import read_table

NEIGHBOURS = 20
PIVOTS = 256
NEAREST_PIVOTS = 64
BLOCK_ROWS = 20_000
QUERY_GROUP = 2_000
# Share of a block that is ranked exactly, and how many at least.
RERANK_SHARE = 0.1
RERANK_LEAST = 200

_BLOCK = "ids binary, places binary, vectors binary"


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can be compared."""
    finite = F.forall("vector", lambda x: F.coalesce((x == x) & (F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    return vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).filter(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def pivot_places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each pivot and vector, the pivot's place among all pivots by nearness."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    places = np.empty((len(pivots), len(vectors)), np.uint8)
    places[order, np.arange(len(vectors))[:, None]] = np.arange(len(pivots), dtype=np.uint8)
    return places


def _post(rows: DataFrame, pivots: np.ndarray, block_rows: int, blocks: int) -> DataFrame:
    """Blocks of vectors with their inverted files, one row each."""
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = [np.zeros(0, np.int64)], [np.zeros((0, pivots.shape[1]))]
        for batch in batches:
            ids.append(batch.column(0).to_numpy())
            vectors.append(batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1))
        every, data = np.concatenate(ids), np.concatenate(vectors)
        for a in range(0, len(every), block_rows):
            part = data[a:a + block_rows]
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (
                every[a:a + block_rows], pivot_places(part, pivots), part)], names=["ids", "places", "vectors"])

    return rows.repartition(blocks).mapInArrow(post, _BLOCK)


def search_block(query_places: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, places: np.ndarray, vectors: np.ndarray,
                 ids: np.ndarray, neighbours: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its best vectors of one block: query id, ids and scores."""
    rerank = min(len(ids), int(RERANK_LEAST + RERANK_SHARE * len(ids)))
    for i, query in enumerate(queries):
        kept = np.arange(len(ids))
        if rerank < len(ids):
            distance = np.zeros(len(ids), np.uint16)
            for pivot in np.argsort(query_places[:, i])[:NEAREST_PIVOTS]:
                place, posted = query_places[pivot, i], places[pivot]
                distance += np.maximum(posted, place) - np.minimum(posted, place)
            kept = np.argpartition(distance, rerank - 1)[:rerank]
        kept = kept[ids[kept] != query_ids[i]]
        score = vectors[kept] @ query
        best = np.lexsort((ids[kept], -score))[:neighbours]
        yield int(query_ids[i]), ids[kept[best]], score[best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the nearest vectors found for each query."""
    spark = vectors.sparkSession
    ship_package(spark)
    rows, asked = usable_vectors(vectors, id_col, vector_col), usable_vectors(queries, id_col, vector_col)
    common = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = common.width if common else 1
    rows, asked = rows.filter(F.size("vector") == width), asked.filter(F.size("vector") == width)
    asked = asked.groupBy("id").agg(F.min("vector").alias("vector"))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    pivots = np.array([r.vector for r in sample]).reshape(-1, width)
    groups = max(1, -(-asked.count() // QUERY_GROUP))
    index = materialize(_post(rows, pivots, BLOCK_ROWS, max(1, -(-rows.count() // BLOCK_ROWS))), "vector-index")
    posted = _post(asked, pivots, QUERY_GROUP, groups).select(*(F.col(c).alias(f"query_{c}") for c in ("ids", "places", "vectors")))
    # A query group goes to each block once; both sides are keyed by the group's number.
    posted = materialize(posted.withColumn("part", F.monotonically_increasing_id()), "vector-queries")
    parts = [r.part for r in posted.select("part").collect()]
    if not parts:
        parts = [-1]
    pairs = index.withColumn("part", F.explode(F.array(*map(F.lit, parts)))).join(posted, "part")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                found = list(search_block(
                    np.frombuffer(row["query_places"], np.uint8).reshape(-1, len(query_ids)), np.frombuffer(row["query_vectors"]).reshape(-1, width),
                    query_ids, np.frombuffer(row["places"], np.uint8).reshape(-1, len(ids)), np.frombuffer(row["vectors"]).reshape(-1, width), ids, neighbours))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64)),
                     pa.array(np.concatenate([i for _, i, _ in found])), pa.array(np.concatenate([s for _, _, s in found]))],
                    names=["query_id", "vec_id", "score"])

    found = pairs.select("ids", "places", "vectors", "query_ids", "query_places", "query_vectors").mapInArrow(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def neighbours_of_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))
