"""Diagnostics and review reports on hand-written rows with NULL, '', repeats and gaps."""

# People, claims, payers and codes below are made up for the tests.

from __future__ import annotations

import datetime as dt

import pytest

from builders import (
    CORE_CLAIMS,
    MEDICAL,
    MEMBER_MONTHS,
    PHARMACY,
    PROVIDER,
    TERMINOLOGY,
    calendar,
    d,
    medical_line,
    money,
    pharmacy_line,
)
from claimrecon.operators import checks, review
from claimrecon.plans import diagnostics
from claimrecon.plans.validity import ValidityInputs
from claimrecon.schemas import MEDICAL_CODE_FIELDS

SUMMARY = ("data_source string, payer string, plan string, year_month_int int, year_month string, member_months bigint, members bigint, "
           "claims bigint, claim_lines bigint, paid_amount decimal(28,2), members_with_claims bigint, pmpm_paid double, claims_per_1000 double")
VALIDITY = ("data_source string, payer string, plan string, year_month_int int, year_month string, field_name string, "
            "claim_lines_total bigint, applicable_claim_lines bigint, valid_claim_lines bigint, invalid_claim_lines bigint, "
            "null_claim_lines bigint, not_applicable_claim_lines bigint, valid_rate_applicable double")


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def same(df, *expected):
    assert found(df) == sorted(expected, key=str)


@pytest.fixture(scope="module")
def cal(spark):
    return calendar(spark, "2024-01-01", "2024-03-31")


@pytest.fixture(scope="module")
def core(spark):
    lines = [("s1", "", "G", "a", "c1", "2024-01-10", None, "10.00"), ("s1", "P", "G", "b", "c2", "2024-02-10", None, "5.00"),
             ("s1", "P", "G", "b", "c2", None, "2024-02-11", None), ("s1", "P", "G", "b", "c2", None, "2024-02-11", None),
             ("s1", "P", "G", None, None, "2024-02-12", None, "1.00"), (None, "P", "G", "b", "c3", "2024-01-12", None, "2.00"),
             ("s1", "P", "G", "b", "c4", None, None, "7.00"), ("s1", "P", "G", "b", "c5", "1900-01-01", "2024-01-01", "8.00")]
    return spark.createDataFrame([("line", *keys, d(line), d(header), money(paid)) for *keys, line, header, paid in lines], CORE_CLAIMS)


@pytest.fixture(scope="module")
def enrollment(spark):
    return spark.createDataFrame([("s1", None, "G", "a", "202401"), ("s1", None, "G", "a", "202401"), ("s1", "P", "G", "b", "2024-01"),
                                  ("s2", "", None, "z", "202401"), ("s2", None, None, None, "202402")], MEMBER_MONTHS)


def test_lines_without_enrollment(enrollment, core, cal):
    same(diagnostics.unenrolled_claims_monthly(enrollment, core, cal),
         ("s1", "P", "G", 202402, 4, 1, 1, money("6.00")), (None, "P", "G", 202401, 1, 1, 1, money("2.00")))


def test_lines_without_a_usable_date(spark, core, cal):
    medical = spark.createDataFrame([medical_line(payer=None), medical_line(payer="", header_date="2024-01-01")], MEDICAL)
    pharmacy = spark.createDataFrame([pharmacy_line(None, "2026-01-01", "x"), pharmacy_line(None, "2024-01-01", "x")], PHARMACY)
    same(diagnostics.undated_claim_lines(core, medical, pharmacy, cal),
         ("core_medical_claim", "s1", "", "G", 1, 0, 0, 1), ("core_medical_claim", "s1", "P", "G", 6, 1, 1, 4),
         ("core_medical_claim", None, "P", "G", 1, 0, 0, 1), ("medical_claim", "s1", None, "G", 1, 1, 0, 0),
         ("medical_claim", "s1", "", "G", 1, 0, 0, 1), ("pharmacy_claim", "s1", "P", "G", 2, 0, 1, 1))


def test_series_spellings(enrollment, core):
    same(diagnostics.series_spellings(enrollment, core),
         ("s1", "", "G", 2, 1, 1, 1, 2), ("s1", "P", "G", 1, 6, 1, 1, 1), (None, "P", "G", 0, 1, 0, 1, 1), ("s2", "", "", 2, 0, 2, 0, 2))


def test_fields_that_apply_to_each_claim_type(spark):
    types = (None, "institutional", "institutional", "professional", "Professional", "dental", "")
    lines = spark.createDataFrame([medical_line(claim_type=t) for t in types], MEDICAL)
    same(diagnostics.field_applicability(lines),
         (None, 1, True, True), ("institutional", 2, True, False), ("professional", 1, False, True),
         ("Professional", 1, False, False), ("dental", 1, False, False), ("", 1, False, False))


@pytest.mark.parametrize("bound", [1_000_000, 0])
def test_code_lookups(spark, monkeypatch, bound):
    monkeypatch.setattr(diagnostics, "MAX_BROADCAST_CODES", bound)
    codes = spark.createDataFrame([("hcpcs_level_2", "J1"), ("hcpcs_level_2", "J1"), ("hcpcs_level_2", ""), ("icd_10_cm", "J1"), ("icd_10_cm", None),
                                   ("ms_drg", "001"), ("apr_drg", "001"), ("apr_drg", "001"), ("ndc", "5")], TERMINOLOGY)
    medical = spark.createDataFrame(
        [medical_line(hcpcs_code=c, drg_code=g, drg_code_type=t) for c, g, t in (
            ("J1", "001", "ms-drg"), ("J1", "001", "apr-drg"), ("j1", "001", "MS-DRG"), ("", "001", None), (None, None, "ms-drg"))], MEDICAL)
    pharmacy = spark.createDataFrame([pharmacy_line(None, None, c) for c in ("5", "5", " 5")], PHARMACY)
    listed = diagnostics.code_lookup(medical, pharmacy, codes, spark.createDataFrame([("1",)], PROVIDER))
    same(listed.where("field_name in ('hcpcs_code', 'ndc_code')"),
         ("hcpcs_code", "J1", 2, 2), ("hcpcs_code", "j1", 1, 0), ("hcpcs_code", "", 1, 1), ("hcpcs_code", None, 1, 0),
         ("ndc_code", "5", 2, 1), ("ndc_code", " 5", 1, 0))
    others = set(MEDICAL_CODE_FIELDS) - {"hcpcs_code", "drg_code"}
    same(listed.where("field_name not in ('hcpcs_code', 'ndc_code')"), *[(name, None, 5, 0) for name in others])
    same(diagnostics.typed_code_lookup(medical, codes), ("ms-drg", "001", 1, 1), ("apr-drg", "001", 1, 2), ("MS-DRG", "001", 1, 0),
         (None, "001", 1, 0), ("ms-drg", None, 1, 0))


@pytest.fixture(scope="module")
def validity_inputs(spark, cal):
    early, late = "2023-12-31 23:59:59", "2024-01-01 00:00:00"
    medical = [medical_line(line_date="2024-01-02", hcpcs_code="J1", billing_npi="1", ingest=early),
               medical_line(line_date="2024-01-03", hcpcs_code="no", billing_npi="1", ingest=late),
               medical_line(line_date="2024-02-03", hcpcs_code="J1", claim_type="dental", ingest=late),
               medical_line(line_date="2024-03-03", hcpcs_code="J1", ingest=early), medical_line(hcpcs_code="J1", ingest=late)]
    return ValidityInputs(spark.createDataFrame(medical, MEDICAL), spark.createDataFrame([pharmacy_line("2024-01-01", None, "5", ingest=early)], PHARMACY),
                          cal, spark.createDataFrame([("hcpcs_level_2", "J1")], TERMINOLOGY), spark.createDataFrame([("1",)], PROVIDER))


def test_restatement_by_late_lines(validity_inputs):
    changed = diagnostics.late_arrival_restatement(validity_inputs, "2024-01-01 00:00:00")
    assert {r[0] for r in changed.select("year_month_int").collect()} == {202401, 202402}
    same(changed.where("field_name in ('hcpcs_code', 'ndc_code', 'bill_type_code')"),
         ("s1", "P", "G", 202401, "hcpcs_code", 1, 2, 1.0, 0.5), ("s1", "P", "G", 202402, "hcpcs_code", 0, 1, None, 1.0),
         ("s1", "P", "G", 202401, "bill_type_code", 1, 2, 0.0, 0.0), ("s1", "P", "G", 202402, "bill_type_code", 0, 1, None, None))


def test_code_quality_per_billing_provider(validity_inputs):
    # 17 fields a line; a dental line uses the 7 that are not tied to a claim type.
    same(diagnostics.provider_validity_monthly(validity_inputs),
         ("s1", "1", 202401, "2024-01", 34, 34, 3, 1, 30, 3 / 34), ("s1", None, 202402, "2024-02", 17, 7, 1, 0, 6, 1 / 7),
         ("s1", None, 202403, "2024-03", 17, 17, 1, 0, 16, 1 / 17))


@pytest.fixture(scope="module")
def summary(spark):
    def row(payer, month, member_months, claims, paid, pmpm):
        return ("s1", payer, "G", month, f"{month // 100}-{month % 100:02d}", member_months, member_months, claims, claims, money(paid), claims, pmpm, None)
    return spark.createDataFrame([row("P", 202312, 2, 1, "10.00", 5.0), row("P", 202401, 0, 0, "0.00", None), row("P", 202402, 4, 2, "8.00", 2.0),
                                  row(None, 202401, 0, 0, "0.00", None), row(None, 202402, 4, 0, "0.00", 0.0)], SUMMARY)


@pytest.fixture(scope="module")
def validity(spark):
    def row(payer, month, field, applicable, valid):
        return ("s1", payer, "G", month, "any", field, 10, applicable, valid, applicable - valid, 0, 10 - applicable, valid / applicable if applicable else None)
    return spark.createDataFrame([row("P", 202312, "hcpcs_code", 10, 5), row("P", 202401, "hcpcs_code", 8, 8), row("P", 202403, "hcpcs_code", 8, 2),
                                  row("P", 202312, "drg_code", 0, 0), row("P", 202401, "drg_code", 2, 0), row("P", 202401, "ndc_code", 4, 1),
                                  row("", 202402, "hcpcs_code", 4, 1), row(None, 202402, "hcpcs_code", 4, 3)], VALIDITY)


def test_summary_trend(summary):
    same(review.summary_trend(summary),
         (202312, "2023-12", 2, 2, 1, 1, money("10.00"), 1, 0.5, 500.0, 5.0, 10.0),
         (202401, "2024-01", 0, 0, 0, 0, money("0.00"), 0, None, None, None, None),
         (202402, "2024-02", 8, 8, 2, 2, money("8.00"), 2, 0.25, 250.0, 1.0, 4.0))


def test_summary_changes_and_gaps(summary):
    same(review.summary_month_over_month(summary),
         ("s1", "P", "G", 202312, 2, 5.0, None, None, None, None), ("s1", "P", "G", 202401, 0, None, 2, 5.0, -2, None),
         ("s1", "P", "G", 202402, 4, 2.0, 0, None, 4, None), ("s1", None, "G", 202401, 0, None, None, None, None, None),
         ("s1", None, "G", 202402, 4, 0.0, 0, None, 4, None))
    same(review.gap_months(summary), ("s1", "P", "G", 3, 1, 202401, 202401), ("s1", None, "G", 2, 1, 202401, 202401))


def test_validity_trend_and_changes(validity):
    trend = {(r["field_name"], r["year_month_int"]): r for r in review.validity_trend(validity).collect()}
    both = trend["hcpcs_code", 202402]  # '' and NULL as payer add up
    assert (both["claim_lines_total"], both["applicable_claim_lines"], both["valid_claim_lines"]) == (20, 8, 4)
    assert (both["valid_rate"], both["invalid_rate"], both["null_rate"], both["not_applicable_rate"], both["valid_rate_applicable"]) == (0.2, 0.2, 0.0, 0.6, 0.5)
    assert trend["drg_code", 202312]["valid_rate_applicable"] is None and len(trend) == 7
    same(review.validity_month_over_month(validity).where("payer = 'P'").drop("data_source", "payer", "plan"),
         (202312, "hcpcs_code", 0.5, None, None), (202401, "hcpcs_code", 1.0, 0.5, 0.5), (202403, "hcpcs_code", 0.25, None, None),
         (202312, "drg_code", None, None, None), (202401, "drg_code", 0.0, None, None), (202401, "ndc_code", 0.25, None, None))


def test_scorecard_of_spend_and_validity(summary, validity):
    same(review.summary_validity_scorecard(summary, validity).drop("data_source", "plan", "claims_per_1000"),
         ("P", 202312, 2, 5.0, 0.5, None), ("P", 202401, 0, None, 0.8, 0.25), ("P", 202402, 4, 2.0, None, None),
         (None, 202401, 0, None, None, None), (None, 202402, 4, 0.0, 0.5, None))


def test_missing_input_columns_are_reported(spark):
    table = spark.createDataFrame([(dt.date(2024, 1, 1), money("1.00"))], "full_date date, paid decimal(18,2)")
    same(checks.input_schema_check(spark, {"calendar": table}, {"calendar": ("full_date", "Paid", "paid")}),
         ("calendar", "full_date", True, "date"), ("calendar", "Paid", False, None), ("calendar", "paid", True, "decimal(18,2)"))
