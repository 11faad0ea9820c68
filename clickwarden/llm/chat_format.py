"""One chat format from records of many layouts, with the mask of what a model learns to say.

A record's layout is recognised by a fingerprint: the hash of its nested field
paths and kinds.  The fingerprint selects a declared mapping to canonical turns
(role and text), so records of different layouts can stand in one column, and a new
layout is one more entry in ``LAYOUTS``.

Formatted, a turn is ``<turn role>text</turn>`` and a line end.  Within roles and
texts the signs that could pass for a mark are escaped, which ``read_turns``
reverses.  The loss mask lists the assistant texts as ranges of code points.

Defined results: null roles and texts are empty; a record of unknown layout has null
turns and keeps its fingerprint; repeated rows are repeated turns.  A conversation is
one record, so one task holds the whole of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwarden.session import ship_package

_TURNS = "array<struct<role:string,text:string>>"


def _turn(role: str, path: str) -> str:
    return f"named_struct('role', '{role}', 'text', variant_get(record, '$.{path}', 'string'))"


def _listed(path: str, role: str, text: str) -> str:
    """Turns from a list whose entries name a speaker; common names of speakers become canonical roles."""
    entry = f"array<struct<`{role}`:string,`{text}`:string>>"
    canonical = f"coalesce(map('human', 'user', 'gpt', 'assistant', 'bot', 'assistant', 'model', 'assistant')[m.`{role}`], m.`{role}`)"
    return f"transform(variant_get(record, '{path}', '{entry}'), m -> named_struct('role', {canonical}, 'text', m.`{text}`))"


# Field paths with their kinds, names in order, and the turns that such a record holds.
LAYOUTS = {
    "OBJECT<turns: ARRAY<OBJECT<role: STRING, text: STRING>>>": f"variant_get(record, '$.turns', '{_TURNS}')",
    "OBJECT<messages: ARRAY<OBJECT<content: STRING, role: STRING>>>": _listed("$.messages", "role", "content"),
    "ARRAY<OBJECT<content: STRING, role: STRING>>": _listed("$", "role", "content"),
    "OBJECT<conversations: ARRAY<OBJECT<from: STRING, value: STRING>>>": _listed("$.conversations", "from", "value"),
    "OBJECT<completion: STRING, prompt: STRING>": f"array({_turn('user', 'prompt')}, {_turn('assistant', 'completion')})",
    "OBJECT<prompt: STRING, response: STRING>": f"array({_turn('user', 'prompt')}, {_turn('assistant', 'response')})",
    "OBJECT<answer: STRING, question: STRING>": f"array({_turn('user', 'question')}, {_turn('assistant', 'answer')})",
    "OBJECT<instruction: STRING, output: STRING>": f"array({_turn('user', 'instruction')}, {_turn('assistant', 'output')})",
    "OBJECT<input: STRING, instruction: STRING, output: STRING>":
        "array(named_struct('role', 'user', 'text', concat_ws('\\n', variant_get(record, '$.instruction', 'string'), "
        f"nullif(variant_get(record, '$.input', 'string'), ''))), {_turn('assistant', 'output')})",
}


def fingerprint(record: Column) -> Column:
    """Hash of a variant record's nested field paths and kinds; nulls count as text."""
    return F.sha2(F.replace(F.schema_of_variant(record), F.lit("VOID"), F.lit("STRING")), 256)


def canonical_turns(records: DataFrame, record_col: str = "record", layouts: dict[str, str] = LAYOUTS) -> DataFrame:
    """``records`` with ``layout_fingerprint`` and ``turns``; ``record_col`` is a variant, as ``parse_json`` gives."""
    if record_col != "record":
        records = records.withColumnRenamed(record_col, "record")
    turns = F.lit(None).cast(_TURNS)
    for paths, mapping in layouts.items():
        turns = F.when(F.col("layout_fingerprint") == hashlib.sha256(paths.encode()).hexdigest(), F.expr(mapping)).otherwise(turns)
    filled = F.transform(turns, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    return records.withColumn("layout_fingerprint", fingerprint(F.col("record"))).withColumn("turns", filled).withColumnRenamed("record", record_col)


def conversation_records(rows: DataFrame) -> DataFrame:
    """One record for each ``conv_id`` of rows by ``turn``, with their ``role`` and ``text``."""
    entry = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.sort_array(F.collect_list(entry)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", F.to_variant_object(F.struct("turns")).alias("record"))


@dataclass
class Chat:
    """A formatted conversation and the ranges of its assistant texts."""

    text: str
    loss: list[tuple[int, int]]


def escape(text: str) -> str:
    return text.replace("\\", "\\b").replace("<", "\\l").replace(">", "\\g")


def unescape(text: str) -> str:
    return text.replace("\\g", ">").replace("\\l", "<").replace("\\b", "\\")


def format_turns(turns: list[tuple[str, str]]) -> Chat:
    parts, loss, at = [], [], 0
    for role, text in turns:
        head, body = f"<turn {escape(role)}>", escape(text)
        if role == "assistant":
            loss.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "</turn>\n"]
        at += len(head) + len(body) + 8
    return Chat("".join(parts), loss)


def read_turns(chat: str) -> list[tuple[str, str]]:
    """The roles and texts behind a formatted conversation."""
    turns = []
    for part in chat.split("</turn>\n")[:-1]:
        role, _, text = part.removeprefix("<turn ").partition(">")
        turns.append((unescape(role), unescape(text)))
    return turns


def format_chats(canonical: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``chat`` (text) and ``loss`` (ranges of code points) for each row of ``canonical_turns``; null turns are left out."""
    span = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chats = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([c.text for c in chats], pa.string()),
                 pa.array([[{"begin": a, "end": b} for a, b in c.loss] for c in chats], span)], names=["id", "chat", "loss"])

    ship_package(canonical.sparkSession)
    rows = canonical.filter("turns is not null").select(F.col(id_col).alias("id"), "turns")
    return rows.mapInArrow(write, f"id {rows.schema['id'].dataType.simpleString()}, chat string, loss array<struct<begin:long,end:long>>"
                           ).withColumnRenamed("id", id_col)


def chat_digests(chats: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What formatted chats hold, read back from them: turns, and text under the loss mask."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            out = []
            for chat, loss in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns = read_turns(chat)
                learned = "".join(unescape(chat[s["begin"]:s["end"]]) for s in loss)
                out.append((len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)), len(learned), digest(learned), len(chat)))
            columns = list(zip(*out)) or [()] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             names=["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    rows = chats.select(F.col(id_col).alias("id"), "chat", "loss")
    return rows.mapInArrow(read, f"id {rows.schema['id'].dataType.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, "
                           "loss_sha256 string, formatted_chars long").withColumnRenamed("id", id_col)


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations given as rows by turn, and read them back."""
    return chat_digests(format_chats(canonical_turns(conversation_records(rows))))
