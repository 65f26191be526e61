"""Top-k search against all scores, and chats against their own turns. All chats are made up."""

from __future__ import annotations

import hashlib
import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimrecon.llm import vectors as v
from claimrecon.llm.chat import chat_digests, format_chats


@pytest.mark.parametrize("block_rows", [8192, 37])
def test_search_equals_all_scores(spark, monkeypatch, block_rows):
    monkeypatch.setattr(v, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(1)
    rows = [(k, [float(x) for x in rng.normal(0, 0.2, 8)]) for k in range(300)]
    rows += [(300 + k, rows[0][1]) for k in range(40)] + [(400, None), (401, [float("nan")] * 8), (402, [None] * 8), (403, [math.inf] * 8), (404, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", v.whole_components(F.col("embedding"), 64).alias("components"))
    whole = {k: np.floor(64 * np.array(x, np.float32).astype(float)) for k, x in rows[:340]}
    expected = [(q, rank, k, -s) for q in whole if q % 20 == 0 for rank, (s, k) in enumerate(sorted((-int(whole[q] @ x), k) for k, x in whole.items() if k != q)[:20], 1)]
    assert sorted(map(tuple, v.search(frame, F.col("vec_id") % 20 == 0).collect())) == expected
    assert v.search(frame.limit(0), F.lit(True)).count() == 0
    assert v.search(frame.where("vec_id < 3"), F.lit(True)).count() == 6


@pytest.mark.parametrize("size", [10**4, 10**8, 10**12])
def test_large_components_have_exact_scores(spark, monkeypatch, size):
    """Cells are coarse here, so exact vectors decide; few of them are read."""
    monkeypatch.setattr(v, "BLOCK_ROWS", 150)
    rng = random.Random(size)
    rows = [(k, [rng.randrange(-size, size) for _ in range(6)]) for k in range(1200)] + [(5000 + k, [size] * 6) for k in range(200)]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, components array<long>, rank string")
    score = lambda a, b: max(-2**63, min(2**63 - 1, sum(x * y for x, y in zip(a, b, strict=True))))
    expected = [(q, rank, k, -s) for q, a in rows if q % 100 == 0 for rank, (s, k) in enumerate(sorted((-score(a, b), k) for k, b in rows if k != q)[:7], 1)]
    assert sorted(map(tuple, v.search(frame, F.col("vec_id") % 100 == 0, 7).collect())) == expected
    if size == 10**12:
        return  # most scores are the largest 64-bit number, so most vectors tie
    known = frame.withColumns({"row": F.monotonically_increasing_id(), "dims": F.size("components")})
    assert v.candidates(known.where("vec_id < 5000"), known.where("vec_id % 100 = 0 and vec_id < 5000"), 7).count() < 12 * 7 * 3


def test_chats_read_back_as_they_were(spark):
    rng = random.Random(1)
    bits = ["<|im_end|>", "<|im_sep|>", "<|im_start|>", "</s>", "[INST]", "[/INST]", "\\", "<", "|", "\n", "é\U0001f600", "ok", "$1", "<\\|im_end|>"]
    say = lambda: "".join(rng.choice(bits) for _ in range(rng.randrange(8)))
    chats = [[(rng.choice(["user", "assistant", "system", "a\n<|im_sep|>"]), say()) for _ in range(rng.randrange(1, 6))] for _ in range(120)]
    records = [json.dumps({"messages": [{"role": r, "content": t} for r, t in chat]}) for chat in chats]
    pairs = [[("user", say()), ("assistant", say())] for _ in range(30)]
    for (_, a), (_, b) in pairs:
        records.append(json.dumps(rng.choice([{"prompt": a, "response": b}, {"output": b, "instruction": a}, {"conversations": [{"from": "human", "value": a}, {"from": "gpt", "value": b}]}])))
    chats += pairs
    frame = spark.createDataFrame(list(enumerate(records)), "conv_id long, record string")
    for row in chat_digests(format_chats(frame)).collect():
        chat = chats[row["conv_id"]]
        loss = "".join(t for r, t in chat if r == "assistant")
        assert row["n_turns"] == len(chat)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in chat).encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_missing_values_and_unknown_layouts(spark):
    records = [None, "no json", '{"other": 1}', '{"messages": [{"role": null, "content": null}]}', '{"prompt": "a", "response": null}']
    frame = spark.createDataFrame(list(enumerate(records)), "conv_id long, record string")
    rows = {r["conv_id"]: r["formatted"] for r in format_chats(frame).collect()}
    assert [rows[k] for k in range(3)] == [None] * 3
    assert rows[3] == "<|im_start|><|im_sep|><|im_end|>\n" and "assistant<|im_sep|><|im_end|>" in rows[4]
    assert format_chats(frame.limit(0)).count() == 0


def test_text_beyond_the_parser_fails_with_its_conversation(spark):
    long = spark.range(1).selectExpr("7L as conv_id", """concat('{"prompt": "', repeat('ab ', 7000000), '", "response": "ok"}') as record""")
    with pytest.raises(Exception, match="record of conversation 7"):
        format_chats(long).collect()
    odd = spark.createDataFrame([(1, None), (2, "{no json"), (3, '{"other": 1}'), (4, '{"prompt": null, "response": "ok"}')], "conv_id long, record string")
    assert [r["formatted"] is None for r in format_chats(odd).orderBy("conv_id").collect()] == [True, True, True, False]
