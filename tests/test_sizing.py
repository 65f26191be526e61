"""Size checks and staging of intermediates."""

from __future__ import annotations

from claimrecon.operators.sizing import REMOVE_SHUFFLES, broadcast_if_small, fits, materialize


def test_fits_reads_at_most_bound_plus_one(spark):
    df = spark.range(100)
    assert fits(df, 100) and not fits(df, 99) and not fits(df, 0)


def test_broadcast_only_under_the_bound(spark):
    small = spark.range(10)
    hinted = broadcast_if_small(small, 10)
    plain = broadcast_if_small(spark.range(11), 10)
    join_hinted = spark.range(1000).join(hinted, "id")
    join_plain = spark.range(1000).join(plain, "id")
    assert "broadcast" in join_hinted._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in join_plain._jdf.queryExecution().analyzed().toString().lower()


def test_materialize_keeps_rows_and_cuts_lineage(spark):
    earlier = spark.conf.get(REMOVE_SHUFFLES)
    df = spark.createDataFrame([(1, None), (1, None), (2, "")], "k int, v string")
    staged = materialize(df, "test")
    assert sorted(staged.collect(), key=str) == sorted(df.collect(), key=str)
    assert spark.conf.get(REMOVE_SHUFFLES) == earlier
    assert "FileScan parquet" in staged._jdf.queryExecution().executedPlan().toString()
