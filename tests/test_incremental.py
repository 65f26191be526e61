"""Refreshing stored outputs: equal to a full build, stamps kept, reruns change nothing."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from claimrecon.plans import incremental
from claimrecon.plans.incremental import (
    build_summary_table,
    build_validity_table,
    refresh_summary_table,
    refresh_validity_table,
)
from claimrecon.plans.summary import monthly_summary
from claimrecon.plans.validity import ValidityInputs, mapping_validity_monthly
from claimrecon.sources.tables import ClaimsTables
from compare import diff_multisets

OLD, NEW = "2023-01-01 00:00:00+00:00", "2024-06-01 00:00:00+00:00"
CUTOFF = "2023-07-01 00:00:00"


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return ClaimsTables(spark, os.path.join(data_root, "odd"))


def early(df):
    return df.where(F.col("ingest_datetime") < F.lit(CUTOFF).cast("timestamp_ntz"))


def without_stamp(df):
    return df.drop("last_run").toPandas()


def test_validity_refresh_equals_full_build(spark, tables):
    prefix = f"v{uuid.uuid4().hex[:8]}"
    full = ValidityInputs(tables.medical_claim, tables.pharmacy_claim, tables.calendar,
                          tables.terminology, tables.provider)
    before = ValidityInputs(early(tables.medical_claim), early(tables.pharmacy_claim),
                            tables.calendar, tables.terminology, tables.provider)
    build_validity_table(spark, before, OLD, prefix)
    stored = refresh_validity_table(spark, full, NEW, prefix)
    refreshed = spark.table(stored.qualified)
    expected = mapping_validity_monthly(tables.medical_claim, tables.pharmacy_claim,
                                        tables.calendar, tables.terminology, tables.provider,
                                        NEW)
    assert diff_multisets(without_stamp(refreshed), without_stamp(expected)) == ""
    stamps = {r.last_run for r in refreshed.select("last_run").distinct().collect()}
    assert stamps == {OLD, NEW}

    # Late pharmacy lines only touch ndc_code groups.
    late_rx_groups = refreshed.where((F.col("last_run") == NEW)
                                     & (F.col("field_name") == "ndc_code")).count()
    assert late_rx_groups > 0

    again = refresh_validity_table(spark, full, "2099-01-01", prefix)
    assert again.location == stored.location


def test_summary_refresh_recomputes_changed_families_only(spark, tables, monkeypatch):
    prefix = f"f{uuid.uuid4().hex[:8]}"
    series = tables.core_medical_claim.where("data_source is not null and person_id is not null").select("data_source", "payer", "plan").first()
    other = ~(F.col("data_source").eqNullSafe(series[0]) & F.col("payer").eqNullSafe(series[1]) & F.col("plan").eqNullSafe(series[2]))
    fewer = ClaimsTables(spark, tables.folder, {"member_months": tables.member_months.where(other)})
    build_summary_table(spark, fewer, OLD, prefix)
    sources = []
    whole = incremental.monthly_summary

    def watched(enrollment, claims, *rest):
        sources.extend(enrollment.union(enrollment.limit(0)).select("data_source", F.coalesce("payer", F.lit("")), F.coalesce("plan", F.lit(""))).distinct().collect())
        return whole(enrollment, claims, *rest)

    monkeypatch.setattr(incremental, "monthly_summary", watched)
    stored = refresh_summary_table(spark, tables, NEW, prefix)
    assert [tuple(r) for r in sources] == [(series[0], series[1] or "", series[2] or "")]
    monkeypatch.undo()
    expected = monthly_summary(tables.member_months, tables.core_medical_claim, tables.calendar, NEW)
    assert diff_multisets(without_stamp(spark.table(stored.qualified)), without_stamp(expected)) == ""
    assert refresh_summary_table(spark, tables, "2099-01-01", prefix).location == stored.location
    refresh_summary_table(spark, fewer, NEW, prefix)  # rows that are gone count as a change too
    gone = monthly_summary(fewer.member_months, tables.core_medical_claim, tables.calendar, NEW)
    assert diff_multisets(without_stamp(spark.table(stored.qualified)), without_stamp(gone)) == ""
