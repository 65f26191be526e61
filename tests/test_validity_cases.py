"""Hand-derived cases for mapping validity: gates, blanks, typed DRG lookup, repeats."""

# People, claims, payers and codes below are made up for the tests.

from __future__ import annotations

import pytest

from builders import (
    CORE_CLAIMS,
    MEDICAL,
    MEMBER_MONTHS,
    PHARMACY,
    PROVIDER,
    TERMINOLOGY,
    calendar,
    medical_line,
    pharmacy_line,
)
from claimrecon.operators import checks, review
from claimrecon.plans.summary import monthly_summary
from claimrecon.plans.validity import mapping_validity_monthly

RUN_AT = "2024-05-01 00:00:00+00:00"
GATED_OTHERS = ("procedure_code_1", "procedure_code_2", "procedure_code_3",
                "discharge_disposition_code", "admit_source_code", "admit_type_code",
                "bill_type_code")
UNGATED_EMPTY = ("diagnosis_code_1", "diagnosis_code_2", "diagnosis_code_3",
                 "rendering_npi", "billing_npi", "facility_npi")


def code_sets(spark, extra=()):
    return spark.createDataFrame([
        ("ms_drg", "470"), ("apr_drg", "139"), ("revenue_center", "0450"),
        ("place_of_service", "11"), ("hcpcs_level_2", "J1100"), ("ndc", "00000000001"),
        *extra], TERMINOLOGY)


def case_c_medical(spark):
    j = "2024-01-15"
    return spark.createDataFrame([
        medical_line(line_date=j, claim_type="institutional", drg_code_type="ms-drg",
                     drg_code="470", revenue_center_code="0450", place_of_service_code="11",
                     hcpcs_code="J1100"),
        medical_line(line_date=j, claim_type="institutional", drg_code_type="apr-drg",
                     drg_code="470", revenue_center_code="450", hcpcs_code="j1100"),
        medical_line(line_date=j, claim_type="institutional", drg_code="470",
                     revenue_center_code="", hcpcs_code=" "),
        medical_line(line_date=j, claim_type="professional", drg_code_type="ms-drg",
                     drg_code="470", revenue_center_code="0450", place_of_service_code="11",
                     hcpcs_code=""),
        medical_line(line_date=j, drg_code_type="apr-drg", drg_code="139",
                     place_of_service_code="99"),
        medical_line(line_date=j, claim_type="dental", place_of_service_code="11",
                     hcpcs_code="J1100"),
    ], MEDICAL)


def case_c_pharmacy(spark):
    return spark.createDataFrame([
        pharmacy_line("2024-01-05", "2024-02-01", "00000000001"),
        pharmacy_line(None, "2024-02-01", "1"),
        pharmacy_line(None, None, "1"),
    ], PHARMACY)


@pytest.fixture(scope="module")
def cal(spark):
    return calendar(spark, "2024-01-01", "2024-04-30")


def counts(row):
    return (row.claim_lines_total, row.applicable_claim_lines, row.valid_claim_lines,
            row.invalid_claim_lines, row.null_claim_lines, row.not_applicable_claim_lines)


def run(spark, cal, medical, pharmacy, terminology, **kw):
    providers = spark.createDataFrame([], PROVIDER)
    return mapping_validity_monthly(medical, pharmacy, cal, terminology, providers, RUN_AT, **kw)


@pytest.fixture(scope="module", params=[1_000_000, 0, 2])
def broadcast_bound(request):
    """Broadcast every set, none (all lookups shuffled), or only the smallest."""
    return request.param


def test_case_c(spark, cal, broadcast_bound):
    out = run(spark, cal, case_c_medical(spark), case_c_pharmacy(spark), code_sets(spark),
              max_broadcast_codes=broadcast_bound).collect()
    assert len(out) == 19
    by = {(r.field_name, r.year_month_int): r for r in out}
    assert counts(by["drg_code", 202401]) == (6, 4, 2, 2, 0, 2)
    assert by["drg_code", 202401].valid_rate_applicable == 0.5
    assert counts(by["revenue_center_code", 202401]) == (6, 4, 1, 1, 2, 2)
    assert by["revenue_center_code", 202401].valid_rate_applicable == 0.25
    assert counts(by["place_of_service_code", 202401]) == (6, 2, 1, 1, 0, 4)
    assert counts(by["hcpcs_code", 202401]) == (6, 6, 2, 2, 2, 0)
    assert by["hcpcs_code", 202401].valid_rate_applicable == pytest.approx(1 / 3)
    for f in GATED_OTHERS:
        assert counts(by[f, 202401]) == (6, 4, 0, 0, 4, 2)
        assert by[f, 202401].valid_rate_applicable == 0.0
    for f in UNGATED_EMPTY:
        assert counts(by[f, 202401]) == (6, 6, 0, 0, 6, 0)
    assert counts(by["ndc_code", 202401]) == (1, 1, 1, 0, 0, 0)
    assert counts(by["ndc_code", 202402]) == (1, 1, 0, 1, 0, 0)
    r = by["drg_code", 202401]
    assert (r.valid_rate, r.invalid_rate, r.null_rate, r.not_applicable_rate) == (
        2 / 6, 2 / 6, 0.0, 2 / 6)
    assert {x.last_run for x in out} == {RUN_AT}


def test_case_c2_repeated_listing_counts_twice(spark, cal, broadcast_bound):
    terminology = code_sets(spark, extra=[("revenue_center", "0450")])
    out = run(spark, cal, case_c_medical(spark), case_c_pharmacy(spark), terminology,
              max_broadcast_codes=broadcast_bound)
    row = [r for r in out.collect() if r.field_name == "revenue_center_code"][0]
    assert counts(row) == (8, 5, 2, 1, 2, 3)
    assert row.valid_rate_applicable == pytest.approx(2 / 5)
    deduped = run(spark, cal, case_c_medical(spark), case_c_pharmacy(spark), terminology,
                  max_broadcast_codes=broadcast_bound, dedupe_code_sets=True)
    row = [r for r in deduped.collect() if r.field_name == "revenue_center_code"][0]
    assert counts(row) == (6, 4, 1, 1, 2, 2)


def test_case_c3_nothing_applicable_gives_null_rate(spark, cal):
    medical = case_c_medical(spark).where("claim_type = 'professional'")
    out = run(spark, cal, medical, spark.createDataFrame([], PHARMACY), code_sets(spark))
    row = [r for r in out.collect() if r.field_name == "drg_code"][0]
    assert counts(row) == (1, 0, 0, 0, 0, 1)
    assert row.valid_rate_applicable is None


def test_case_c4_no_gap_filling_and_blank_keys_apart(spark, cal):
    pharmacy = spark.createDataFrame([
        pharmacy_line("2024-01-10", None, "00000000001", payer=None),
        pharmacy_line("2024-01-11", None, "00000000001", payer=""),
        pharmacy_line("2024-03-10", None, "00000000001", payer=None),
    ], PHARMACY)
    out = run(spark, cal, spark.createDataFrame([], MEDICAL), pharmacy, code_sets(spark))
    rows = sorted(((r.payer is None, r.payer, r.year_month_int), counts(r))
                  for r in out.collect())
    assert [k for k, _ in rows] == [(False, "", 202401), (True, None, 202401),
                                    (True, None, 202403)]
    assert {c for _, c in rows} == {(1, 1, 1, 0, 0, 0)}


def test_case_d_checks_fire(spark, cal):
    validity = run(spark, cal, case_c_medical(spark), case_c_pharmacy(spark), code_sets(spark))
    one = validity.where("field_name = 'hcpcs_code'")
    grain = ("data_source", "payer", "plan", "year_month_int", "field_name")
    dup = checks.check_unique_grain({"v": (validity.unionByName(one), grain)}).collect()
    assert [(r.field_name, r.row_count) for r in dup] == [("hcpcs_code", 2)]

    nulled = validity.selectExpr(
        *[("case when field_name = 'hcpcs_code' then null else field_name end as field_name"
           if c == "field_name" else c) for c in validity.columns])
    tally = {r.column_name: r.null_rows for r in checks.check_not_null(
        {"v": (nulled, checks.VALIDITY_REQUIRED)}).collect()}
    assert tally["field_name"] == 1 and tally["data_source"] == 0

    def patched(expr_by_column):
        return validity.selectExpr(*[expr_by_column.get(c, c) for c in validity.columns])

    bad = patched({
        "valid_rate": "case when field_name = 'hcpcs_code' then 1.01 else valid_rate end "
                      "as valid_rate",
        "null_rate": "case when field_name = 'drg_code' then -0.01 else null_rate end "
                     "as null_rate"})
    assert checks.check_rate_bounds(bad).collect()[0].violations == 2
    nulled_rate = patched({"valid_rate_applicable": "cast(null as double) as "
                                                    "valid_rate_applicable"})
    assert checks.check_rate_bounds(nulled_rate).collect()[0].violations == 0


def test_case_e_validity_totals(spark, cal):
    validity = run(spark, cal, case_c_medical(spark), case_c_pharmacy(spark), code_sets(spark))
    ndc = [r for r in review.validity_totals(validity).collect() if r.field_name == "ndc_code"]
    assert len(ndc) == 1 and ndc[0].claim_lines_total == 2 and ndc[0].valid_rate == 0.5


def test_output_checks_tally_each_declared_test(spark, cal):
    validity = run(spark, cal, case_c_medical(spark), case_c_pharmacy(spark), code_sets(spark))
    broken = validity.unionByName(validity.where("field_name = 'hcpcs_code'")).selectExpr(
        *[("case when field_name = 'drg_code' then -0.5 else null_rate end as null_rate"
           if c == "null_rate" else c) for c in validity.columns])
    summary = monthly_summary(
        spark.createDataFrame([(None, "P", "G", "a", "202401")], MEMBER_MONTHS),
        spark.createDataFrame([], CORE_CLAIMS), cal, RUN_AT)
    result = {(r.table_name, r.check_name): (r.violations, r.passed)
              for r in checks.output_checks(summary, broken).collect()}
    assert len(result) == 16
    assert result["mapping_validity_monthly", "unique_grain"] == (1, False)
    assert result["mapping_validity_monthly", "rate_bounds"] == (1, False)
    assert result["mapping_validity_monthly", "not_null:field_name"] == (0, True)
    assert result["monthly_summary", "not_null:data_source"] == (1, False)
    assert result["monthly_summary", "unique_grain"] == (0, True)
