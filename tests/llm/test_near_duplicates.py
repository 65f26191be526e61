"""Near-duplicate groups against all pairs compared directly. All texts are made up."""

from __future__ import annotations

import random
import re

import pytest
from llm.corpus import ODD_TEXTS, documents

from claimrecon.llm.components import connected_components
from claimrecon.llm.near_duplicates import near_duplicates


def fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def directly(texts, percent=75):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", fold(text))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, x in enumerate(sets):
        for b in range(a):
            if x and sets[b] and 100 * len(x & sets[b]) >= percent * len(x | sets[b]):
                p, q = sorted((top(a), top(b)))
                root[q] = p
    return [(k, len(sets[k]), top(k)) for k in range(len(texts))]


def family(rng, words, copies, edits):
    """Copies of one text, each with some words replaced, dropped or added at an end."""
    base = [f"w{rng.randrange(10**6)}" for _ in range(words)]
    out = []
    for _ in range(copies):
        own = list(base)
        for _ in range(rng.randrange(edits + 1)):
            own[rng.randrange(len(own))] = f"e{rng.randrange(10**6)}"
        cut = rng.randrange(1 + words // 8)
        out.append(" ".join(own[cut:] + [f"t{rng.randrange(50)}" for _ in range(rng.randrange(1 + words // 8))]))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_direct_ones(spark, seed):
    rng = random.Random(seed)
    texts = list(ODD_TEXTS)
    for words, copies, edits in ((7, 12, 1), (9, 25, 1), (14, 40, 1), (22, 40, 2), (40, 60, 2), (120, 120, 6), (400, 30, 12)):
        texts += family(rng, words, copies, edits)
    passage = " ".join(f"p{k}" for k in range(60))  # shared by unrelated texts
    texts += [f"{passage} " + " ".join(f"u{rng.randrange(10**6)}" for _ in range(rng.choice([3, 8, 12, 30]))) for _ in range(60)]
    texts += [texts[60].upper(), texts[100].replace(" ", "\n ")]
    rng.shuffle(texts)
    assert sorted(map(tuple, near_duplicates(documents(spark, texts)).collect())) == directly(texts)


def test_one_large_group_beside_sets_that_just_miss_and_just_meet(spark):
    """Copies of one text differ in their last words; others share so much of it that similarity is 74 or 76 %."""
    base = [f"w{k}" for k in range(100)]
    near = [" ".join(base[:96] + [f"n{k}"]) for k in range(300)]
    miss = [" ".join(base[:86] + [f"m{k}x{j}" for j in range(16)]) for k in range(40)]
    meet = [" ".join(base[:88] + [f"o{k}x{j}" for j in range(12)]) for k in range(40)]
    texts = [*near, *miss, *meet, " ".join(base)]
    found = near_duplicates(documents(spark, texts)).collect()
    assert sorted(map(tuple, found)) == directly(texts)


def test_empty_table_and_rows_without_id(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
    rows = documents(spark, ["a b c", "a b c"]).selectExpr("if(doc_id = 0, null, doc_id) as doc_id", "text")
    assert [tuple(r) for r in near_duplicates(rows).collect()] == [(1, 1, 1)]


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).selectExpr("id as a", "id - 1 as b").union(spark.range(300, 310).selectExpr("id as a", "300L as b"))
    roots = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert roots == {k: 0 for k in range(1, 200)} | {k: 300 for k in range(301, 310)}


@pytest.mark.parametrize("percent", [50, 66, 101])
def test_similarities_that_the_join_could_miss_are_rejected(spark, percent):
    with pytest.raises(ValueError, match="percent"):
        near_duplicates(documents(spark), percent=percent)
