"""Chat records of different layouts as one template, with a loss mask.

A record's layout is known by a fingerprint: the hash of its nested field
paths. Each fingerprint selects a declared mapping that yields canonical
(role, text) turns. The template marks turns with control strings; where
a text or role holds one itself, it is escaped in a way that can be undone.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST_TEXT = 20_000_000  # limit of Spark's JSON parser for one string
START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Control strings of this and other common templates, without their first character.
ESCAPED = r"([<\[])(?=\|im_start\|>|\|im_sep\|>|\|im_end\|>|/?s>|/?INST\]|/?SYS>|\|endoftext\|>)"


class Layout(NamedTuple):
    """Field paths as ``field_paths`` spells them, and SQL that turns the record ``v`` into turns."""

    paths: str
    turns: str


def pair(user: str, assistant: str) -> str:
    return (f"array(named_struct('role', 'user', 'text', variant_get(v, '$.{user}', 'string')), "
            f"named_struct('role', 'assistant', 'text', variant_get(v, '$.{assistant}', 'string')))")


LAYOUTS = [
    Layout("OBJECT<messages: ARRAY<OBJECT<content, role>>>",
           "transform(variant_get(v, '$.messages', 'array<struct<role:string,content:string>>'), x -> named_struct('role', x.role, 'text', x.content))"),
    Layout("OBJECT<conversations: ARRAY<OBJECT<from, value>>>",
           "transform(variant_get(v, '$.conversations', 'array<struct<from:string,value:string>>'), x -> named_struct("
           "'role', case x.from when 'human' then 'user' when 'gpt' then 'assistant' else x.from end, 'text', x.value))"),
    Layout("OBJECT<instruction, output>", pair("instruction", "output")),
    Layout("OBJECT<prompt, response>", pair("prompt", "response")),
]


def field_paths(record: Column) -> Column:
    """Nested field names of a VARIANT, in order of name, without the types of plain values."""
    return F.regexp_replace(F.schema_of_variant(record), ": (?!OBJECT|ARRAY)[A-Z]+(\\([0-9,]+\\))?", "")


def canonical_turns(records: DataFrame) -> DataFrame:
    """conv_id and ``turns`` of JSON records; NULL if the layout is not declared or it is no JSON. NULL texts and roles become ''.

    The parser takes strings of up to 20 million characters. A longer record that
    it can't read fails the job instead of losing the conversation.
    """
    parsed = F.try_parse_json("record")
    too_long = F.concat(F.lit("can't read the record of conversation "), F.col("conv_id").cast("string"), F.lit(f": a text may have over {LONGEST_TEXT} characters"))
    checked = F.when(parsed.isNull() & (F.length("record") > LONGEST_TEXT), F.raise_error(too_long).cast("variant")).otherwise(parsed)
    read = records.select("conv_id", checked.alias("v")).withColumn("fingerprint", F.xxhash64(field_paths(F.col("v"))))
    turns = F.expr("case fingerprint " + " ".join(f"when xxhash64('{x.paths}') then {x.turns}" for x in LAYOUTS) + " end")
    return read.select("conv_id", F.transform(turns, lambda x: F.struct(
        F.coalesce(x["role"], F.lit("")).alias("role"), F.coalesce(x["text"], F.lit("")).alias("text"))).alias("turns"))


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), ESCAPED, "$1\\\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def format_chats(records: DataFrame) -> DataFrame:
    """conv_id, ``formatted`` and ``loss_spans`` of each row of ``records(conv_id, record)``.

    ``record`` is JSON in one of LAYOUTS. loss_spans has (start, length) of
    each assistant text in ``formatted``, in code points from 0. Records of an
    unknown layout, and NULL ones, keep their row with NULLs. Other columns
    are not read; repeated rows are formatted each.
    """
    found = canonical_turns(records)
    parts = F.transform("turns", lambda x: F.struct(
        F.concat(F.lit(START), escape(x["role"]), F.lit(MIDDLE)).alias("head"), escape(x["text"]).alias("text"), (x["role"] == "assistant").alias("loss")))
    spans = F.aggregate(
        "parts", F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans")),
        lambda done, x: F.struct(
            (done["at"] + F.length(x["head"]) + F.length(x["text"]) + len(END) + 1).alias("at"),
            F.when(x["loss"], F.array_append(done["spans"], F.struct((done["at"] + F.length(x["head"])).alias("start"), F.length(x["text"]).alias("length")))).otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])
    return found.select("conv_id", parts.alias("parts")).select(
        "conv_id", F.array_join(F.transform("parts", lambda x: F.concat(x["head"], x["text"], F.lit(END + "\n"))), "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat, as they were before formatting."""
    marked = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda x: x != "")
    return F.transform(marked, lambda x: F.struct(
        unescape(F.substring_index(F.substr(x, F.lit(len(START) + 1)), MIDDLE, 1)).alias("role"),
        unescape(F.substr(x, F.instr(x, MIDDLE) + len(MIDDLE))).alias("text")))


def chat_digests(chats: DataFrame) -> DataFrame:
    """What ``format_chats`` wrote, read back: turns and loss text as counts and SHA-256 digests."""
    turns = read_turns(F.col("formatted"))
    loss = F.transform("loss_spans", lambda s: unescape(F.substr(F.col("formatted"), s["start"] + 1, s["length"])))
    read = chats.select("conv_id", turns.alias("turns"), F.array_join(loss, "").alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"))
    spelt = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spelt, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
