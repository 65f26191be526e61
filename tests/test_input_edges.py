"""Inputs at the edge of what is accepted, and rebuilt tables. All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimrecon.functions.columns import normalize_year_month
from claimrecon.plans.diagnostics import approx_monthly_members, missing_code


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("label", ["2024/01", " 202401 ", ""])
def test_other_month_labels_fail_in_any_mode(spark, ansi, label):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        good = spark.createDataFrame([("2024-01",), (None,)], "m string").select(normalize_year_month("m")).collect()
        assert [r[0] for r in good] == [202401, None]
        with pytest.raises(Exception, match="not a month label"):
            spark.createDataFrame([(label,)], "m string").select(normalize_year_month("m")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_only_spaces_are_blank(spark):
    codes = spark.createDataFrame([(" ",), (" \n",), ("",), (None,)], "c string")
    row = missing_code(codes, ("c",)).first()
    assert (row["lines"], row["missing_lines"], row["blank_lines"]) == (4, 2, 1)


def test_small_groups_are_estimated_closely(spark):
    people = spark.range(6000).selectExpr("concat('p', id) as person_id", "concat('s', id div (2 + id % 7 div 7 + 10)) as data_source").union(
        spark.sql("select cast(null as string), 'nobody'"))
    rows = people.selectExpr("person_id", "data_source", "'x' as payer", "'y' as plan", "'202401' as year_month")
    calendar = spark.sql("select date'2024-01-01' as full_date, 1 as day, date'2024-01-01' as first_day_of_month, 202401 as year_month_int, '2024-01' as year_month")
    exact = {r[0]: r[1] for r in people.groupBy("data_source").agg(F.count_distinct("person_id")).collect()}
    for row in approx_monthly_members(rows, calendar).collect():
        assert abs(row["members_estimate"] - exact[row["data_source"]]) <= 0.05 * exact[row["data_source"]]
