"""Invariants that hold on any input without mixed blank keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimrecon import jobs
from claimrecon.operators.review import prior_month


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_status_counts_add_up(spark, folder):
    v = jobs.mapping_validity_monthly(spark, folder)
    bad = v.where(
        (F.col("valid_claim_lines") + F.col("invalid_claim_lines") + F.col("null_claim_lines")
         + F.col("not_applicable_claim_lines") != F.col("claim_lines_total"))
        | (F.col("applicable_claim_lines")
           != F.col("claim_lines_total") - F.col("not_applicable_claim_lines")))
    assert bad.count() == 0


def test_deduped_sets_give_one_observation_per_line(spark, folder):
    v = jobs.mapping_validity_deduped_code_sets(spark, folder)
    medical = v.where(F.col("field_name") != "ndc_code").groupBy(
        "data_source", "payer", "plan", "year_month_int").agg(
        F.countDistinct("claim_lines_total").alias("totals"))
    assert medical.where(F.col("totals") != 1).count() == 0


def test_summary_orderings(spark, folder):
    s = jobs.monthly_summary_folded_keys(spark, folder)
    bad = s.where((F.col("members_with_claims") > F.col("members"))
                  | (F.col("members") > F.col("member_months"))
                  | (F.col("claims") > F.col("claim_lines")))
    assert bad.count() == 0


def test_each_series_has_consecutive_months(spark, folder):
    s = jobs.monthly_summary_folded_keys(spark, folder)
    w = Window.partitionBy("data_source", "payer", "plan").orderBy("year_month_int")
    gaps = s.withColumn("_prev", F.lag("year_month_int").over(w)).where(
        F.col("_prev").isNotNull() & (F.col("_prev") != prior_month("year_month_int")))
    assert gaps.count() == 0
    assert s.groupBy("data_source", "payer", "plan", "year_month_int").count().where(
        "count > 1").count() == 0
