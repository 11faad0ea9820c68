"""Byte-level BPE: text to token ids and back, by replaying merges over a block of the corpus.

A task takes its documents in blocks.  Of each block it keeps every distinct
piece of text once, lays all pieces out in one byte array, and replays the
merges over that array in rank order: an inverted index leads from a mergeable
pair to the positions where it stands, so one merge is applied everywhere at
once and only the neighbours of merged positions are looked at again.  The
documents are then written out by looking their pieces up.

Blocks are independent, so there is no shuffle and nothing is broadcast; a lost
task encodes its own documents again.  Memory follows ``BLOCK_CHARS`` (or the
longest single text), not the corpus.

Defined results: a null text is encoded like an empty one, to no ids.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.session import ship_package
from clickwarden.sources.tables import read_table

# The split pattern published with this vocabulary: contractions, then words, numbers and signs, each with
# at most one blank before it, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Text taken up at once by one task.
BLOCK_CHARS = 12_000_000

# UTF-8 never holds these two bytes, so they can mark borders between pieces of text.
_TOKEN_END, _PIECE_END = 0xFF, 0xFE
_LOOSE_BLANK = re.compile(r" (?!\S)")
_CUT = re.compile(r" (?=\S)")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to id, from a ``.tiktoken`` rank file or a ``.json`` byte-level BPE vocabulary."""
    if path.endswith(".tiktoken"):
        with open(path, "rb") as file:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    # Printable Latin-1 characters stand for themselves, the other bytes for characters from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {token["content"] for token in spec.get("added_tokens", ())}
    return {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}


def pieces_of(text: str) -> list[str]:
    """Cut before blanks that start a word; the split pattern never matches across such a cut.

    The first piece is as in the text, all others lack their leading blank.
    """
    return text.split(" ") if _LOOSE_BLANK.search(text) is None else _CUT.split(text)


class MergeReplay:
    """Encodes many short pieces of text at once with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        import regex

        self._split = regex.compile(SPLIT_PATTERN).findall
        self.size = max(ranks.values()) + 1
        self._length = np.zeros(self.size + 1, np.int64)
        self._byte_ids = np.full(256, self.size, np.int32)  # the id past the last stands for a border
        joins = []
        for token, rank in ranks.items():
            self._length[rank] = len(token)
            if len(token) == 1:
                self._byte_ids[token[0]] = rank
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    joins.append((left, right, rank))
        table = np.array(joins, np.int64).reshape(-1, 3)
        self._after = self._partners(table[:, 0], table[:, 1], table[:, 2])
        self._before = self._partners(table[:, 1], table[:, 0], table[:, 2])
        self._byte_ids[[_TOKEN_END, _PIECE_END]] = self.size
        self._pair_ranks = np.full(1 << 16, -1, np.int32)
        for token, rank in ranks.items():
            if len(token) == 2 and max(token) < _PIECE_END:
                self._pair_ranks[token[0] * 256 + token[1]] = rank
        words = sorted(ranks.items(), key=lambda x: x[1])
        self._bytes = np.frombuffer(b"".join(t for t, _ in words), np.uint8)
        self._starts = np.zeros(self.size + 1, np.int64)
        self._starts[[r for _, r in words]] = np.cumsum([0, *(len(t) for t, _ in words)])[:-1]

    def _partners(self, token: np.ndarray, partner: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, ...]:
        """The tokens that merge with a token, sorted, with the merged ids; the first array has each token's range."""
        order = np.lexsort((partner, token))
        return np.searchsorted(token[order], np.arange(self.size + 1)), partner[order], rank[order]

    def encode(self, pieces: Iterable[str]) -> list[bytes]:
        """The ids of each piece as little-endian unsigned 32-bit integers."""
        token_end, piece_end = bytes([_TOKEN_END]), bytes([_PIECE_END])
        split = self._split
        body = []
        for piece in pieces:
            word = piece.encode()
            if not piece[1:].isalpha() or not (piece[0] == " " or piece[0].isalpha()):
                if piece[1:-1].isalpha() and piece[0] == " " and piece[-1] in ".,":  # a plain word and one sign
                    word = word[:-1] + token_end + word[-1:]
                else:
                    word = token_end.join([t.encode() for t in split(piece)])
            body.append(word)
        if not body:
            return []
        text = np.frombuffer(piece_end + piece_end.join(body) + piece_end, np.uint8)
        ids, at = self._replay(text)
        ends = np.searchsorted(at, np.flatnonzero(text == _PIECE_END)) * 4
        packed = ids.astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def _replay(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and start positions of all tokens, borders left out."""
        token = self._byte_ids[text]
        width = np.ones(len(text), np.int32)       # bytes of the token that starts here, 0 inside a token
        opening = np.arange(len(text), dtype=np.int32)  # at a token's last byte: where it starts
        waiting: dict[int, list[np.ndarray]] = {}

        def post(ranks: np.ndarray, at: np.ndarray) -> None:
            order = np.argsort(ranks, kind="stable")
            ranks, at = ranks[order], at[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for rank, a, b in zip(ranks[np.r_[0, cuts]].tolist(), [0, *cuts.tolist()], [*cuts.tolist(), len(at)]):
                if rank in waiting:
                    waiting[rank].append(at[a:b])
                else:
                    waiting[rank] = [at[a:b]]
                    heapq.heappush(queue, rank)

        queue: list[int] = []
        ranks = self._pair_ranks[text[:-1].astype(np.int32) * 256 + text[1:]]
        found = np.flatnonzero(ranks >= 0)
        if len(found):
            post(ranks[found], found)
        while queue:
            rank = heapq.heappop(queue)
            posted = waiting.pop(rank)
            at = posted[0] if len(posted) == 1 else np.unique(np.concatenate(posted))
            # A posting still holds if the two tokens that now stand here cover exactly the merged token's bytes.
            own = width[at]
            after = at + own
            good = (own > 0) & (own + width[after] == self._length[rank])
            if not good.all():
                at, after = at[good], after[good]
            if not len(at):
                continue
            touching = at[1:] == after[:-1]
            if touching.any():  # as in "aaa": from the left, every second one
                index = np.arange(len(at))
                run = np.maximum.accumulate(np.where(np.r_[False, touching], 0, index))
                at, after = at[(index - run) % 2 == 0], after[(index - run) % 2 == 0]
            token[at] = rank
            width[after] = 0
            width[at] = self._length[rank]
            end = at + self._length[rank]
            opening[end - 1] = at
            for (first, partner, merged), other, where in ((self._after, end, at), (self._before, opening[at - 1], None)):
                a, b = first[rank], first[rank + 1]
                if a == b:
                    continue
                beside = token[other]
                slot = np.minimum(np.searchsorted(partner[a:b], beside), b - a - 1) + a
                match = partner[slot] == beside
                if match.any():
                    post(merged[slot[match]], (other if where is None else where)[match])
        kept = np.flatnonzero((width > 0) & (token < self.size))
        return token[kept], kept

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        ids = ids.astype(np.int64)
        length = self._length[ids]
        ends = np.cumsum(length)
        if not len(ids):
            return b""
        return self._bytes[np.arange(ends[-1]) + np.repeat(self._starts[ids] - ends + length, length)].tobytes()


@lru_cache(maxsize=2)
def merge_replay(path: str) -> MergeReplay:
    """The encoder of a vocabulary file, made once in each worker."""
    return MergeReplay(read_ranks(path))


def encode_texts(coder: MergeReplay, texts: list[str | None]) -> Iterator[bytes]:
    """Ids of each text, as little-endian unsigned 32-bit integers; a null text gives none."""
    begin = 0
    while begin < len(texts):
        end, chars = begin, 0
        while end < len(texts) and (end == begin or chars + len(texts[end] or "") <= BLOCK_CHARS):
            chars += len(texts[end] or "")
            end += 1
        first: dict[str, bytes] = {}
        later: dict[str, bytes] = {}
        for text in texts[begin:end]:
            if text:
                head, *rest = pieces_of(text)
                first[head] = b""
                later.update(dict.fromkeys(rest, b""))
        first.pop("", None)
        first.update(zip(list(first), coder.encode(first)))
        later.update(zip(list(later), coder.encode([" " + piece for piece in later])))
        first[""] = b""
        for text in texts[begin:end]:
            if text:
                head, *rest = pieces_of(text)
                yield first[head] + b"".join(map(later.__getitem__, rest))
            else:
                yield b""
        begin = end


def encode_documents(documents: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id column, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = merge_replay(vocabulary)
        for batch in batches:
            ids = list(encode_texts(coder, batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=["id", "n_tokens", "ids"])

    ship_package(documents.sparkSession)
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, n_tokens long, ids binary").withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, vocabulary: str, id_col: str = "doc_id") -> DataFrame:
    """``encoded`` (as ``encode_documents`` returns it) with ``decoded``: the UTF-8 bytes behind the ids."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = merge_replay(vocabulary)
        for batch in batches:
            texts = [coder.decode(np.frombuffer(x or b"", "<u4")) for x in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=["id", "n_tokens", "ids", "decoded"])

    ship_package(encoded.sparkSession)
    rows = encoded.select(F.col(id_col).alias("id"), "n_tokens", "ids")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"id {kind}, n_tokens long, ids binary, decoded binary").withColumnRenamed("id", id_col)


def token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token count and SHA-256 of ids and of decoded bytes.

    Equal ``decoded_sha256`` and text digests prove that the round trip loses nothing.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_documents(read_table(spark, folder, "documents"), path)
    return decode_documents(encoded, path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
