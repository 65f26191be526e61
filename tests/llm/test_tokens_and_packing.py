"""Token counts and packed sequences against the tokenizer library on whole texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from llm.corpus import ODD_TEXTS, documents
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimrecon.llm.packing import pack, pack_documents, plan_slots
from claimrecon.llm.token_counts import count_tokens, split_long, token_count


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_texts(n=300):
    rng = random.Random(5)
    alphabet = "ab,.!'9Zéß  \n\n  \t\r\x0b\x1c\x85 　᠎́中"
    return ["".join(rng.choice(alphabet) for _ in range(rng.randrange(60))) for _ in range(n)]


def test_counts_equal_the_librarys_on_whole_texts(spark):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    texts = ODD_TEXTS + random_texts()
    expected = [len(library.encode(x or "", add_special_tokens=False)) for x in texts]
    got = documents(spark, texts).select("doc_id", token_count(F.col("text"), tokenizer("byte_bpe_50k.json")).alias("n")).orderBy("doc_id").collect()
    assert [row["n"] for row in got] == expected


def test_long_texts_are_cut_without_changing_the_count():
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    text = " \n".join(random_texts())
    parts = list(split_long(text, 50))
    assert "".join(parts) == text and len(parts) > 50
    assert sum(len(library.encode(x, add_special_tokens=False)) for x in parts) == len(library.encode(text, add_special_tokens=False))
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        assert count_tokens([], file.read()) == []


def check_sequences(rows, capacity):
    ends = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert all(end <= capacity for end in ends.values())
    return len(ends)


@pytest.mark.parametrize("capacity", [16, 2048])
def test_packed_pieces_hold_the_librarys_ids(spark, capacity):
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    # Made-up texts: punctuation beside letters, accents that join, and special strings in either case.
    texts = ODD_TEXTS + random_texts(100) + ["it's. 'll be.so (don't)=1,5 a_b@c.d e'", "é. É, İ. ß! e=\u0338 a\u0301. ÷.×", "End.<|ENDOFTEXT|>. a.b", "End.<|endoftext|>. A.B"]
    rows = pack_documents(documents(spark, texts), tokenizer("word_bpe_49k.json"), capacity).collect()
    found = {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in rows}
    expected = {}
    for doc, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            part = ids[start:start + capacity]
            expected[doc, piece] = start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())
    assert found == expected and len(rows) == len(expected)
    check_sequences(rows, capacity)


def one_by_one(counts, capacity):
    """Sequences that best-fit decreasing opens when it places pieces singly."""
    rooms = []
    for length in sorted((k for k, n in counts.items() for _ in range(n)), reverse=True):
        fitting = [(room, k) for k, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting)[1]] -= length
        else:
            rooms.append(capacity - length)
    return len(rooms)


def test_plan_fills_every_slot_once_and_packs_tightly():
    rng = random.Random(3)
    for capacity in (1, 7, 60):
        counts = {length: rng.randrange(1, 40) for length in range(1, capacity + 1)}
        used = {}
        seen = {length: 0 for length in counts}
        for run in plan_slots(counts.items(), capacity):
            assert run.first_rank == seen[run.length]
            seen[run.length] += run.slots
            for slot in range(run.slots):
                sequence, place = run.first_sequence + slot // run.per_sequence, run.offset + slot % run.per_sequence * run.length
                assert used.get(sequence, 0) == place
                used[sequence] = place + run.length
        assert seen == counts and max(used.values()) <= capacity
        assert len(used) == one_by_one(counts, capacity)


def test_empty_table_and_one_common_length(spark):
    empty = documents(spark, [])
    assert pack_documents(empty, tokenizer("word_bpe_49k.json")).count() == 0
    hot = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit(700).cast("long").alias("length"))
    assert check_sequences(pack(hot, 2048, ["doc_id"]).collect(), 2048) == 2500
