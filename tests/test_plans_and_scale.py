"""Plan shape and scale properties: scans, pruning, no Python rows, no Cartesian products."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from claimrecon import jobs
from claimrecon.operators.review import top_values
from claimrecon.plans.diagnostics import approx_monthly_members
from claimrecon.plans.summary import SummaryParts, monthly_summary
from claimrecon.plans.validity import mapping_validity_monthly
from claimrecon.sources.tables import ClaimsTables
from compare import diff_multisets


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return ClaimsTables(spark, os.path.join(data_root, "sf0.001"))


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validity_scans_medical_claims_once_with_pruned_columns(tables):
    df = mapping_validity_monthly(tables.medical_claim, tables.pharmacy_claim, tables.calendar,
                                  tables.terminology, tables.provider, "x")
    plan = physical(df)
    medical_scans = re.findall(r"FileScan parquet [^\n]*medical_claim\.parquet[^\n]*", plan)
    medical_scans = [s for s in medical_scans if "core_medical_claim" not in s]
    assert len(medical_scans) == 1
    columns = re.match(r"FileScan parquet [^\[]*\[([^\]]*)\]", medical_scans[0]).group(1)
    names = {c.split("#")[0] for c in columns.split(",")}
    assert "drg_code" in names
    assert not names & {"file_name", "allowed_amount", "charge_amount", "member_id"}


def test_no_python_rows_and_no_cartesian_products(tables):
    for df in (monthly_summary(tables.member_months, tables.core_medical_claim,
                               tables.calendar, "x"),
               mapping_validity_monthly(tables.medical_claim, tables.pharmacy_claim,
                                        tables.calendar, tables.terminology, tables.provider,
                                        "x")):
        plan = physical(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                     "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in plan


def test_summary_scan_prunes_enrollment_columns(tables):
    # The summary reads enrollment once, into its checkpointed keys; check that scan.
    parts = SummaryParts(tables.member_months, tables.core_medical_claim, tables.calendar)
    plan = physical(parts.aligned_member_months)
    scans = re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\][^\n]*member_months\.parquet", plan)
    assert scans
    for columns in scans:
        names = {c.split("#")[0] for c in columns.split(",")}
        assert not names & {"file_name", "ingest_datetime", "member_id", "payer_type"}


def test_single_summary_steps_write_nothing(spark, tables, monkeypatch):
    monkeypatch.setattr("claimrecon.plans.summary.materialize", lambda *_: pytest.fail("a step was written"))
    parts = SummaryParts(tables.member_months, tables.core_medical_claim, tables.calendar)
    for step in (parts.keys, parts.enrolled_lines, parts.enrolled, parts.bounds, parts.spine):
        assert step.columns
    assert "medical_claim_id" not in physical(parts.enrolled)


def test_results_do_not_depend_on_partitioning(spark, tables):
    base = mapping_validity_monthly(tables.medical_claim, tables.pharmacy_claim,
                                    tables.calendar, tables.terminology, tables.provider, "x")
    shuffled = mapping_validity_monthly(tables.medical_claim.repartition(7),
                                        tables.pharmacy_claim.repartition(3), tables.calendar,
                                        tables.terminology.repartition(5), tables.provider,
                                        "x")
    assert diff_multisets(shuffled.toPandas(), base.toPandas()) == ""
    summary = monthly_summary(tables.member_months.repartition(9),
                              tables.core_medical_claim.repartition(4), tables.calendar, "x")
    expected = monthly_summary(tables.member_months, tables.core_medical_claim,
                               tables.calendar, "x")
    assert diff_multisets(summary.toPandas(), expected.toPandas()) == ""


def test_approx_members_within_five_percent(spark, data_root):
    for folder in ("sf0.01", "odd"):
        t = ClaimsTables(spark, os.path.join(data_root, folder))
        approx = approx_monthly_members(t.member_months, t.calendar)
        exact = jobs.member_month_counts(spark, os.path.join(data_root, folder))
        keys = ["data_source", "payer", "plan", "year_month_int"]
        a, e = approx.alias("a"), exact.alias("e")
        cond = [F.col(f"a.{k}").eqNullSafe(F.col(f"e.{k}")) for k in keys]
        joined = a.join(e, cond[0] & cond[1] & cond[2] & cond[3], "full_outer").select(
            F.col("a.members_estimate").alias("estimate"), F.col("e.members").alias("exact"),
            F.col("a.member_months").alias("approx_rows"),
            F.col("e.member_months").alias("exact_rows")).collect()
        assert joined
        for r in joined:
            assert r.estimate is not None and r.exact is not None
            assert abs(r.estimate - r.exact) <= 0.05 * r.exact
            assert (r.estimate == 0) == (r.exact == 0)
            assert r.approx_rows == r.exact_rows


def test_top_values_matches_a_full_sort(spark):
    rows = [("f", f"c{i % 37}", (i * 7919) % 13) for i in range(500)]
    df = spark.createDataFrame(rows, "field_name string, code string, w long").groupBy(
        "field_name", "code").agg(F.sum("w").alias("w"))
    got = [(r.code, r.w) for r in top_values(df, "field_name", "code", "w", 5, buckets=4)
           .orderBy("rank").collect()]
    full = sorted(((r.code, r.w) for r in df.collect()), key=lambda x: (-x[1], x[0]))[:5]
    assert got == full
