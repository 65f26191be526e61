"""The stages on made-up documents: what each must drop, mask or keep."""

from __future__ import annotations

import random
from collections import Counter

from llm.corpus import ODD_TEXTS, documents

import corpus_pipeline
from claimrecon.llm import jobs


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(6)
    clean = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in range(40)]
    texts = [*clean, clean[0] + " end", "again and again " * 40, clean[1][::-1] + " mail to joe@example.org", *ODD_TEXTS]
    docs = documents(spark, texts).drop("length")
    spark.createDataFrame([(k, 1, 0) for k in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(range(40)) <= set(kept) and 40 not in kept and 41 not in kept
    assert kept[42].endswith("mail to [EMAIL]")
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in pieces.select("doc_id").collect()} == set(kept)


def test_mixing_thins_out_what_exceeds_its_share(spark, tmp_path):
    rng = random.Random(9)
    names = rng.choices(["sound", "toxic", "poor"], [75, 12, 13], k=1200)
    docs = documents(spark, [" ".join(f"{name}{rng.randrange(40)}" for _ in range(30)) for name in names]).drop("length")
    labels = [(k, int(name == "sound"), int(name == "toxic")) for k, name in enumerate(names) if k % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rated = {r["doc_id"]: r for r in jobs.mixing_rates(spark, str(tmp_path)).collect()}
    drawn = Counter(r["doc_id"] for r in corpus_pipeline.mix_to_targets(spark, docs, str(tmp_path)).collect())
    assert {k: r["copies"] for k, r in rated.items() if r["copies"]} == drawn
    for name, weight in jobs.TARGET_WEIGHTS.items():
        expected = sum(r["rate"] for k, r in rated.items() if names[k] == name)
        assert abs(expected / sum(r["rate"] for r in rated.values()) - weight) < 0.005
        assert abs(sum(n for k, n in drawn.items() if names[k] == name) / drawn.total() - weight) < 0.02
    assert all(drawn[k] for k, name in enumerate(names) if name == "sound")


def test_near_duplicates_are_dropped_by_row_where_doc_ids_repeat(spark):
    same, other, third = (" ".join(f"{name}{k}" for k in range(80)) for name in "abc")
    rows = [(7, same), (7, same), (8, other), (8, same), (3, same + " end"), (None, third), (None, third)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(3, same + " end"), (8, other), (None, third)])


def test_rows_are_dropped_by_number_without_a_shuffle(spark, tmp_path):
    numbers = [0, 1, 7, 8, 9, 32767, 32768, 32769, 65536, 2**33, 2**33 + 1, 5 * 2**33 + 40000]
    gone = numbers[1::2]
    spark.createDataFrame([(n, f"text {n}") for n in numbers], "_row long, text string").write.parquet(f"{tmp_path}/rows")
    spark.createDataFrame([(n,) for n in gone], "_row long").write.parquet(f"{tmp_path}/gone")
    kept = corpus_pipeline.without_rows(spark.read.parquet(f"{tmp_path}/rows"), spark.read.parquet(f"{tmp_path}/gone"))
    assert sorted(map(tuple, kept.collect())) == [(n, f"text {n}") for n in numbers[::2]]


def test_texts_stay_in_place_when_near_duplicates_are_dropped(spark):
    docs = spark.createDataFrame([(k, f"one text of many, number {k // 2}") for k in range(40)], "doc_id long, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["doc_id"] for r in kept.collect()) == list(range(0, 40, 2))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan
