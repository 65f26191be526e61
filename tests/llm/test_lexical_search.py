"""Ranked search against scores computed one by one. All texts are made up."""

from __future__ import annotations

import math
import random
import re

import pytest
from llm.corpus import ODD_TEXTS, documents

from claimrecon.llm import lexical_search as s


def words(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def directly(texts, queries, k):
    held = [words(t) for t in texts]
    n_docs, n_all = sum(map(bool, held)), sum(map(len, held))
    out = []
    for item, text in queries:
        scores = []
        for doc, found in enumerate(held):
            score, m = 0, 50 + 50 * len(found) * n_docs // n_all
            for term in set(words(text)) & set(found):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in x for x in held) + 1)))
                score += weight * (10**9 * found.count(term) // (1000 * found.count(term) + 20 * m))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize(("k", "held", "together"), [(5, 1 << 22, 100_000), (50, 700, 40)])
def test_ranks_equal_direct_ones(spark, monkeypatch, k, held, together):
    monkeypatch.setattr(s, "HELD_SUMS", held)
    monkeypatch.setattr(s, "QUERY_TERMS", together)
    rng = random.Random(3)
    vocabulary = [f"w{n}" for n in range(60)] + ["É", "naïve", "the", "The"]
    say = lambda n: " ".join(rng.choices(vocabulary, [1 / (1 + k) for k in range(len(vocabulary))], k=n))
    texts = [*ODD_TEXTS, *[say(rng.randrange(1, 60)) for _ in range(150)]]
    texts += texts[30:60]  # equal scores
    queries = [(item, say(rng.randrange(1, 25))) for item in range(30)] + [(90, None), (91, "nowhere_"), (92, "?!"), (93, texts[40])]
    asked = spark.createDataFrame([(*q, 0) for q in queries], "item_id long, text string, doc_id int")
    got = s.lexical_search(documents(spark, texts).repartition(5), asked, k)
    assert sorted(map(tuple, got.collect())) == directly(texts, queries, k)


def test_empty_tables(spark):
    asked = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert s.lexical_search(documents(spark, []), asked).count() == 0
    assert s.lexical_search(documents(spark), asked.limit(0)).count() == 0


def test_shared_sums_are_fewer_and_whole():
    rng = random.Random(1)
    common = list(range(12))
    queries = [sorted(set(common) | set(rng.sample(range(12, 300), 10))) for _ in range(40)] + [[], [5]]
    shared = s.share_sums(queries, 300)
    sums = [{t for t in range(300) if shared.group_of_term[t] == g and any(t in q for q in queries)} for g in range(shared.n_groups)]
    for a, b in shared.pairs:
        assert not sums[a] & sums[b]
        sums.append(sums[a] | sums[b])
    assert [set().union(*(sums[n] for n in nodes)) for nodes in shared.queries] == list(map(set, queries))
    assert len(shared.pairs) + sum(map(len, shared.queries)) < 0.8 * sum(map(len, queries))
