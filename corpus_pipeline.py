"""Prepare a text corpus for training: from raw documents to packed token sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)`` and
returns what it keeps; its result is written as Parquet and read again as the
next step's ``docs``, so a lost executor repeats part of one step at most.  All
steps but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.llm import language, near_duplicates, packing, quality_rules
from clickwarden.session import materialize
from clickwarden.sources.tables import read_table


# A text is kept if one language holds at least this share of it.
LEAST_LANGUAGE_SHARE = 0.4


def _whole_rows(docs: DataFrame) -> DataFrame:
    """``docs`` as one column ``document`` beside its text, so that the columns a step adds can't clash with others."""
    return docs.select(F.struct("*").alias("document"), *docs.columns)


def _placed_rows(docs: DataFrame) -> DataFrame:
    """``docs`` as one column ``document`` with ``row``, the place in its file, as ids may be missing or repeated."""
    try:
        place = F.concat_ws(":", F.hex(F.xxhash64("_metadata.file_path")), "_metadata.row_index")
        return docs.select(F.struct(*docs.columns).alias("document"), place.alias("row"))
    except AnalysisException:  # not read from files, so its rows have no places yet
        return _placed_rows(materialize(docs, "documents"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a main language; those without letters and jumbles of languages go.

    Languages are learned from ``lang``; if no text has one, every document with a letter stays.
    """
    model = language.fit(docs)
    if not model.names:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    labelled = language.label_texts(_whole_rows(docs), model, id_col="document")
    return labelled.filter(F.col("score") >= LEAST_LANGUAGE_SHARE).select("document.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep; ``labels`` in ``folder`` calibrates the rules."""
    rows = _whole_rows(docs).select("document", "doc_id", "text", "lang")
    return quality_rules.judge_documents(rows, read_table(spark, folder, "labels"), carry=("document",)).filter("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, or any if none has an id or several share it."""
    rows = _placed_rows(docs)
    ids = rows.select("row", F.col("document.doc_id").alias("doc_id"))
    groups = near_duplicates.duplicate_groups(rows.select("row", F.col("document.text").alias("text")), id_col="row").join(ids, "row")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
