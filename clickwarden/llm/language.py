"""Language of texts, and of the spans within mixed texts.

Letters' scripts come first: a word's candidates are the languages whose learning
texts use its script.  Each candidate scores the word by its letter triples, and a
Viterbi pass over the words, which pays a penalty for each change of language,
labels spans.  A text's language is the one that holds most of its words' bytes.

Learning reads about ``sample_texts`` labelled texts a language, chosen by a hash
of their ids; all texts are labelled, whole, in one pass without a shuffle.

Defined results: ``und`` with score 0 for a null text or one without a letter;
without any labelled text every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickwarden.llm.words import Block, blocks
from clickwarden.session import ship_package
from clickwarden.sources.tables import read_table

UNDETERMINED = "und"
SAMPLE_TEXTS = 1000
SWITCH_PENALTY = 12.0
_BUCKETS = 1 << 16

# First code points of Unicode ranges, each with the script that its letters belong to.
SCRIPTS = ((0x0, "Latin"), (0x370, "Greek"), (0x400, "Cyrillic"), (0x530, "Armenian"), (0x590, "Hebrew"), (0x600, "Arabic"),
           (0x900, "Devanagari"), (0x980, "Bengali"), (0xA00, "Gurmukhi"), (0xA80, "Gujarati"), (0xB80, "Tamil"), (0xC00, "Telugu"),
           (0xE00, "Thai"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1E00, "Latin"), (0x1F00, "Greek"),
           (0x2000, "Signs"), (0x3040, "Kana"), (0x3400, "Han"), (0xAC00, "Hangul"), (0xE000, "Signs"), (0x20000, "Han"))
_NAMES = sorted({name for _, name in SCRIPTS})
_STARTS = np.array([start for start, _ in SCRIPTS])
_KINDS = np.array([_NAMES.index(name) for _, name in SCRIPTS], np.int16)


def word_scripts(block: Block) -> np.ndarray:
    """The script of each word: that of its first character beyond ASCII outside signs, else Latin."""
    data = block.data
    script = np.full(len(block.starts), _NAMES.index("Latin"), np.int16)
    lead = np.flatnonzero(data >= 0xC2)
    if not len(lead):
        return script
    after = lambda k: data[np.minimum(lead + k, len(data) - 1)].astype(np.int32) & 0x3F
    b = data[lead].astype(np.int32)
    point = np.where(b < 0xE0, (b & 0x1F) << 6 | after(1), np.where(
        b < 0xF0, (b & 0x0F) << 12 | after(1) << 6 | after(2), (b & 0x07) << 18 | after(1) << 12 | after(2) << 6 | after(3)))
    kind = _KINDS[np.searchsorted(_STARTS, point, "right") - 1]
    letter = kind != _NAMES.index("Signs")
    word = np.searchsorted(block.starts, lead[letter], "right") - 1
    script[word[::-1]] = kind[letter][::-1]  # the first one of a word is written last
    return script


def triples(data: np.ndarray) -> np.ndarray:
    """For each byte, the bucket of the bytes before, at and after it; white space is one sign."""
    own = np.r_[32, np.where((data >= 9) & (data <= 13), 32, data), 32].astype(np.uint32)
    return ((own[:-2] * 65536 + own[1:-1] * 256 + own[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(16)


@dataclass
class LanguageModel:
    """Names, triple scores (bucket x language) and which script each language uses (script x language)."""

    names: list[str]
    scores: np.ndarray
    uses: np.ndarray


def fit(documents: DataFrame, sample_texts: int = SAMPLE_TEXTS, id_col: str = "doc_id", text_col: str = "text",
        lang_col: str = "lang") -> LanguageModel:
    """Learn from about ``sample_texts`` texts of each language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: dict[str, np.ndarray] = {}
        scripts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for begin, end, block in blocks(batch.column(1), 2_000_000):
                found, script = triples(block.data), word_scripts(block)
                for i in range(end - begin):
                    lang = langs[begin + i]
                    grams.setdefault(lang, np.zeros(_BUCKETS, np.int64))
                    grams[lang] += np.bincount(found[block.begin[i]:block.begin[i + 1]], minlength=_BUCKETS)
                    scripts.setdefault(lang, np.zeros(len(_NAMES), np.int64))
                    scripts[lang] += np.bincount(script[block.first[i]:block.first[i + 1]], minlength=len(_NAMES))
        yield pa.RecordBatch.from_arrays([pa.array(list(grams), pa.string()), pa.array([x.tobytes() for x in grams.values()], pa.binary()),
                                          pa.array([scripts[k].tobytes() for k in grams], pa.binary())], names=["lang", "grams", "scripts"])

    ship_package(documents.sparkSession)
    known = documents.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}  # one row a language
    draw = F.pmod(F.xxhash64(F.lit("language sample"), id_col), F.lit(1_000_000)) / 1e6
    chosen = F.lit(False)
    for lang, n in sizes.items():
        chosen |= (F.col(lang_col) == lang) & (draw < min(1.0, sample_texts / n))
    parts = known.filter(chosen).select(F.col(lang_col).cast("string"), F.col(text_col).cast("string")).coalesce(8).mapInArrow(
        count, "lang string, grams binary, scripts binary").collect() if sizes else []
    names = sorted({r.lang for r in parts})
    total = lambda field, lang: sum(np.frombuffer(r[field], np.int64) for r in parts if r.lang == lang)
    grams = np.stack([total("grams", n) for n in names], 1) if names else np.zeros((_BUCKETS, 0))
    scripts = np.stack([total("scripts", n) for n in names], 1) if names else np.zeros((len(_NAMES), 0))
    scores = np.log((grams + 0.5) / (grams.sum(0) + 0.5 * _BUCKETS))
    scores -= scores.mean(1, keepdims=True) if names else 0
    return LanguageModel(names, scores.astype(np.float32), scripts >= 0.01 * scripts.sum(0))


def viterbi(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of each word, for all texts side by side; text i holds words ``first[i]`` to ``first[i + 1]``."""
    labels = np.zeros(len(scores), np.int16)
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begin, counts = first[:-1][order], counts[order]
    steps = int(counts[0]) if len(counts) else 0
    active = np.searchsorted(-counts, -np.arange(steps + 1), "left")  # texts with more than t words
    came = np.zeros(scores.shape, np.int16)
    stay = np.arange(scores.shape[1], dtype=np.int16)
    best = np.zeros((len(counts), scores.shape[1]), np.float32)
    for t in range(steps):
        n = active[t]
        word = begin[:n] + t
        top = best[:n].argmax(1)
        reach = best[np.arange(n), top][:, None] - np.float32(penalty)
        came[word] = np.where(best[:n] >= reach, stay, top[:, None])
        best[:n] = np.maximum(best[:n], reach) + scores[word]
    state = best.argmax(1)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        word = begin[:n] + t
        labels[word] = state[:n]
        state[:n] = came[word, state[:n]]
    return labels


def label_texts(documents: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``lang_pred``, ``score`` (its share of the text's word bytes) and ``spans`` (UTF-8 byte ranges with their language)."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # 65,536 scores a language
    span = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        names = pa.array(own.names, pa.string())
        for batch in batches:
            for a, b, block in blocks(batch.column(1)):
                size = b - a
                lettered = np.fromiter((any(map(str.isalpha, t or "")) for t in batch.column(1).slice(a, size).to_pylist()), bool, size)
                if not own.names:
                    lettered[:] = False
                found = triples(block.data)
                scores = np.zeros((len(block.starts), max(len(own.names), 1)), np.float32)
                for k in range(len(own.names) if len(block.starts) else 0):
                    along = np.cumsum(own.scores[found, k], dtype=np.float64)
                    scores[:, k] = along[block.ends - 1] - along[block.starts] + own.scores[found[block.starts], k]
                candidate = own.uses[word_scripts(block)]
                scores[~candidate & candidate.any(1, keepdims=True)] = -1000 if own.names else 0
                labels = viterbi(scores, block.first, penalty)
                held = np.bincount(block.text_of_word() * scores.shape[1] + labels, weights=block.ends - block.starts,
                                   minlength=size * scores.shape[1]).reshape(size, -1)
                top = held.argmax(1)
                share = np.where(lettered, held[np.arange(size), top] / np.maximum(held.sum(1), 1), 0.0)
                # A span begins where a text or another language begins.
                text = block.text_of_word()
                opens = np.flatnonzero(np.r_[True, (labels[1:] != labels[:-1]) | (text[1:] != text[:-1])]) if len(text) else np.zeros(0, np.int64)
                closes = np.r_[opens[1:], len(text)][:len(opens)] - 1
                at = block.begin[text[opens]]
                kept = lettered[text[opens]]
                opens, closes, at = opens[kept], closes[kept], at[kept]
                parts = pa.StructArray.from_arrays(
                    [pa.array(block.starts[opens] - at), pa.array(block.ends[closes] - at),
                     names.take(pa.array(labels[opens])) if len(opens) else pa.array([], pa.string())], fields=list(span.value_type))
                edges = np.searchsorted(text[opens], np.arange(size + 1)).astype(np.int32)
                pred = [own.names[k] if ok else UNDETERMINED for k, ok in zip(top.tolist(), lettered.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, size), pa.array(pred, pa.string()), pa.array(share),
                     pa.ListArray.from_arrays(pa.array(edges), parts).cast(span)], names=["id", "lang_pred", "score", "spans"])

    ship_package(documents.sparkSession)
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = StructType.fromDDL("lang_pred string, score double, spans array<struct<begin:long,end:long,lang:string>>")
    return rows.mapInArrow(label, StructType([rows.schema["id"], *schema])).withColumnRenamed("id", id_col)


def fold(id_col: str, folds: int) -> Column:
    """A row's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four folds of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    model = fit(documents.filter(fold("doc_id", 4) != 2))
    return label_texts(documents, model).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "spans")
