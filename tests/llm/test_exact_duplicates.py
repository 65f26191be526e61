"""Equal texts against a dictionary of them. All texts are made up."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from llm.corpus import ODD_TEXTS, documents
from pyspark.sql import functions as F

from claimrecon.llm import exact_duplicates as e


@pytest.mark.parametrize(("partitions", "merged"), [(1, 16), (7, 2), (40, 3), (40, 16)])
def test_groups_equal_direct_ones(spark, monkeypatch, partitions, merged):
    monkeypatch.setattr(e, "MERGED_RUNS", merged)
    texts = [*ODD_TEXTS, *["copy"] * 70, *[f"text {k % 90}" for k in range(150)], "copy ", "Copy", "x" * 5000]
    groups = defaultdict(list)
    for k, text in enumerate(texts):
        groups[text or ""].append(k)
    expected = [(k, max(groups[text or ""]), len(groups[text or ""]), k == max(groups[text or ""]), hashlib.sha256((text or "").encode()).hexdigest()) for k, text in enumerate(texts)]
    got = e.exact_duplicates(documents(spark, texts).repartition(partitions))
    assert sorted(map(tuple, got.collect())) == expected


def test_repeated_and_missing_ids_keep_one_row(spark):
    rows = documents(spark, ["a", "a", "a", "b", "b"]).withColumn("doc_id", F.when(F.col("doc_id") < 2, 7).when(F.col("doc_id") == 2, 3))
    got = e.exact_duplicates(rows).collect()
    assert sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in got) == [
        (0, 0, 2, False), (0, 0, 2, True), (3, 7, 3, False), (7, 7, 3, False), (7, 7, 3, True)]
    assert e.exact_duplicates(rows.limit(0)).count() == 0
