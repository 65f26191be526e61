"""Repetition rules and balanced shards against direct computations."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from llm.corpus import ODD_TEXTS, documents
from pyspark.sql import functions as F

from claimrecon.llm.repetition import keeps, longest_repeats, measure, repetition
from claimrecon.llm.shards import balanced_shards, shard_documents, write_shards


def direct(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    seen, repeated = Counter(windows), set()
    for k, window in enumerate(windows):
        if seen[window] > 1:
            repeated.update(range(k, k + 5))
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), sum(len(words[k]) for k in repeated))


def texts():
    rng = random.Random(2)
    return ODD_TEXTS + ["".join(rng.choice(["a", "b", "é#", " ", " ", "\n", "\t", "\xa0"]) for _ in range(rng.randrange(400))) for _ in range(200)]


def test_counts_equal_direct_ones(spark):
    rows = documents(spark, texts()).select("doc_id", "text", repetition(F.col("text")).alias("m")).collect()
    for row in rows:
        assert tuple(row["m"])[:6] == direct(row["text"]), row["text"]


def test_longest_repeats_by_brute_force():
    rng = np.random.default_rng(4)
    for size in (0, 1, 2, 30, 60):
        for _ in range(20):
            x = rng.integers(0, 3, size)
            def common(i, j):
                k = 0
                while max(i, j) + k < size and x[i + k] == x[j + k]:
                    k += 1
                return k
            assert longest_repeats(x).tolist() == [max((common(i, j) for j in range(size) if j != i), default=0) for i in range(size)]


def test_verdict(spark):
    rng = random.Random(8)
    fresh = [f"w{rng.randrange(10**9)}" for _ in range(2000)]
    passage = fresh[:150]
    cases = {" ".join(fresh): True, " ".join(fresh[:9]): False, " ".join(fresh[:40] * 3): False, " ".join(fresh + passage): False, " ".join(fresh + passage[:60]): True}
    rows = documents(spark, list(cases)).select("text", keeps(repetition(F.col("text"))).alias("kept")).collect()
    assert {row["text"]: row["kept"] for row in rows} == cases
    assert measure([], 5).shape[0] == 0


def test_document_shards_are_contiguous_and_balanced(spark, tmp_path):
    docs = documents(spark, texts() * 5)
    assigned = shard_documents(docs, 16)
    rows = sorted(assigned.collect(), key=lambda r: r["doc_id"])
    sizes = np.bincount([r["shard"] for r in rows], [r["size"] for r in rows], 16)
    largest = max(r["size"] for r in rows)
    assert abs(sizes - sizes.mean()).max() <= largest
    assert [r["shard"] for r in rows] == sorted(r["shard"] for r in rows)
    for shard in range(16):
        slots = [r["slot"] for r in rows if r["shard"] == shard]
        assert slots == list(range(len(slots)))
    by_id = {r["doc_id"]: r for r in docs.collect()}
    for r in rows:
        data = (by_id[r["doc_id"]]["text"] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
    write_shards(docs, assigned, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(rows)


@pytest.mark.parametrize("n", [0, 1, 5])
def test_few_or_equal_rows(spark, n):
    rows = spark.range(n).select(F.lit(None).cast("long").alias("id"), F.lit(3).cast("long").alias("size"))
    placed = balanced_shards(rows, 4).collect()
    assert len(placed) == n and len({(r["shard"], r["slot"]) for r in placed}) == n


def test_small_last_row_of_a_large_input_stays_in_the_last_shard(spark):
    rows = spark.range(301).select("id", F.when(F.col("id") == 300, 500).otherwise(100_000_000).cast("long").alias("size"))
    placed = {r["id"]: r["shard"] for r in balanced_shards(rows, 16).collect()}
    total = 300 * 100_000_000 + 500
    assert placed == {k: (2 * k + 1) * 100_000_000 * 16 // (2 * total) for k in range(300)} | {300: 15}
