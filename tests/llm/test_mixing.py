"""Mixing rates on made-up texts of three domains."""

from __future__ import annotations

import random

from llm.corpus import ODD_TEXTS, documents
from pyspark.sql import functions as F

from claimrecon.llm.mixing import fit_rates, mixed, posteriors, train

WEIGHTS = {"sea": 0.5, "sky": 0.3, "rock": 0.2}


def corpus(spark):
    rng = random.Random(4)
    names = [rng.choice(["sea", "sea", "sea", "sky", "rock"]) for _ in range(600)]
    texts = [" ".join(rng.choice([f"{name}{rng.randrange(40)}", f"w{rng.randrange(300)}"]) for _ in range(rng.randrange(5, 60))) for name in names]
    labels = spark.createDataFrame([(k, name) for k, name in enumerate(names) if k % 3], "doc_id long, domain string")
    return names, documents(spark, texts), labels


def test_posteriors_on_held_out_texts(spark):
    names, docs, labels = corpus(spark)
    rows = posteriors(docs, train(docs, labels, list(WEIGHTS)), 3).where("doc_id % 3 = 0").collect()
    right = sum(max(zip(r["posterior"], WEIGHTS))[1] == names[r["doc_id"]] for r in rows)
    assert right >= 0.95 * len(rows) and all(abs(sum(r["posterior"]) - 1) < 1e-9 for r in rows)


def test_expected_tokens_match_the_targets(spark):
    _, docs, labels = corpus(spark)
    rows = mixed(docs, labels, WEIGHTS).collect()
    total = sum(r["n_tokens"] for r in rows)
    for k, weight in enumerate(WEIGHTS.values()):
        assert abs(sum(r["rate"] * r["n_tokens"] * r["posterior"][k] for r in rows) - weight * total) <= 0.002 * total
    assert min(r["rate"] for r in rows) >= 0
    assert abs(sum(r["copies"] for r in rows) - sum(r["rate"] for r in rows)) < 0.1 * len(rows)


def test_rates_stay_above_their_least(spark):
    members = spark.createDataFrame([(100, [0.9, 0.1]), (100, [0.2, 0.8])], "n_tokens long, posterior array<double>")
    rates = [r[0] for r in members.select(fit_rates(members, [40.0, 160.0])).collect()]
    assert rates[0] < 0.1 and rates[1] > 1.5
    assert min(r[0] for r in members.select(fit_rates(members, [40.0, 160.0], min_rate=1.0)).collect()) == 1


def test_odd_rows_and_empty_tables(spark):
    _, _, labels = corpus(spark)
    assert mixed(documents(spark, ODD_TEXTS), labels.where(F.lit(False)), WEIGHTS).count() == len(ODD_TEXTS)
    assert mixed(documents(spark, []), labels, WEIGHTS).count() == 0
