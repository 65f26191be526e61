"""Hand-derived cases for the monthly summary: dates, enrollment, blanks, gaps."""

# People, claims, payers and codes below are made up for the tests.

from __future__ import annotations

from decimal import Decimal

import pytest

from builders import CORE_CLAIMS, MEMBER_MONTHS, calendar, d, money
from claimrecon.operators import checks, review
from claimrecon.plans.summary import monthly_summary

RUN_AT = "2024-05-01 00:00:00+00:00"


def rows_by_month(df):
    return {r["year_month_int"]: r for r in df.collect()}


@pytest.fixture(scope="module")
def cal(spark):
    return calendar(spark, "2024-01-01", "2024-04-30")


@pytest.fixture(scope="module")
def case_a(spark, cal):
    enrollment = spark.createDataFrame([
        ("s1", "P", "G", "a", "202401"), ("s1", "P", "G", "a", "202401"),
        ("s1", "P", "G", "b", "2024-01"), ("s1", "P", "G", None, "202401"),
        ("s1", "P", "G", "a", "202403"), ("s1", "P", "G", "b", "202404"),
        ("s1", "P", "G", "c", "202405"), ("s1", "P", "G", "c", "2024-02-01"),
    ], MEMBER_MONTHS)
    lines = [
        ("c1", "a", "2024-01-10", "2024-01-09", "100.00"),
        ("c1", "a", None, "2024-01-09", "50.00"),
        ("c2", "a", "2024-01-20", "2024-01-20", None),
        ("c1", "a", "2024-03-02", "2024-01-09", "-20.00"),
        (None, "b", "2024-04-01", None, "30.00"),
        ("c3", "b", "2024-03-05", None, "999.00"),
        ("c4", "a", "2024-02-10", None, "999.00"),
        ("c5", "a", None, None, "999.00"),
        ("c6", None, "2024-01-15", None, "999.00"),
    ]
    claims = spark.createDataFrame(
        [(f"line-{i}", "s1", "P", "G", person, claim, d(line), d(header), money(paid))
         for i, (claim, person, line, header, paid) in enumerate(lines)], CORE_CLAIMS)
    return enrollment, claims


def test_case_a_month_by_month(case_a, cal):
    enrollment, claims = case_a
    out = rows_by_month(monthly_summary(enrollment, claims, cal, RUN_AT))
    assert sorted(out) == [202401, 202402, 202403, 202404]
    jan, feb, mar, apr = (out[m] for m in sorted(out))
    assert (jan.member_months, jan.members, jan.claims, jan.claim_lines) == (4, 2, 2, 3)
    assert jan.paid_amount == Decimal("150.00") and jan.members_with_claims == 1
    assert (jan.pct_members_with_claims, jan.claims_per_1000, jan.pmpm_paid,
            jan.avg_paid_per_claim) == (0.25, 500.0, 37.5, 75.0)
    assert (feb.member_months, feb.members, feb.claims, feb.claim_lines) == (0, 0, 0, 0)
    assert feb.paid_amount == Decimal("0.00") and feb.members_with_claims == 0
    assert feb.pct_members_with_claims is None and feb.claims_per_1000 is None
    assert feb.pmpm_paid is None and feb.avg_paid_per_claim is None
    assert (mar.member_months, mar.members, mar.claims, mar.claim_lines) == (1, 1, 1, 1)
    assert mar.paid_amount == Decimal("-20.00") and mar.members_with_claims == 1
    assert (mar.pct_members_with_claims, mar.claims_per_1000, mar.pmpm_paid,
            mar.avg_paid_per_claim) == (1.0, 1000.0, -20.0, -20.0)
    assert (apr.member_months, apr.members, apr.claims, apr.claim_lines) == (1, 1, 0, 1)
    assert apr.paid_amount == Decimal("30.00")
    assert (apr.claims_per_1000, apr.pmpm_paid, apr.avg_paid_per_claim) == (0.0, 30.0, None)
    assert {r.last_run for r in out.values()} == {RUN_AT}


def test_case_a_totals_recompute_ratios(case_a, cal):
    enrollment, claims = case_a
    totals = review.summary_totals(monthly_summary(enrollment, claims, cal, RUN_AT)).collect()
    assert len(totals) == 1
    t = totals[0]
    assert (t.months, t.member_months, t.claim_months, t.claim_lines) == (4, 6, 3, 5)
    assert t.paid_amount == Decimal("160.00")
    assert t.pmpm_paid == pytest.approx(160 / 6)


def blank_case(spark, cal, enrollment_payers, claim_payer, source="s1"):
    enrollment = spark.createDataFrame(
        [(source, p, "G", "a", "202401") for p in enrollment_payers], MEMBER_MONTHS)
    claims = spark.createDataFrame(
        [("l1", source, claim_payer, "G", "a", "c1", d("2024-01-10"), None, money("10.00"))],
        CORE_CLAIMS)
    return enrollment, claims


def measures(row):
    return row.member_months, row.claims, row.claim_lines, row.paid_amount


def test_case_b1_null_payer_both_sides(spark, cal):
    out = monthly_summary(*blank_case(spark, cal, [None], None), cal, RUN_AT).collect()
    assert [(r.payer, measures(r)) for r in out] == [(None, (1, 1, 1, Decimal("10.00")))]


def test_case_b2_mixed_spellings_report_twice(spark, cal):
    out = monthly_summary(*blank_case(spark, cal, [None], ""), cal, RUN_AT).collect()
    assert sorted((r.payer is None, measures(r)) for r in out) == [
        (False, (1, 1, 1, Decimal("10.00"))), (True, (1, 1, 1, Decimal("10.00")))]


def test_case_b3_two_enrollment_spellings_multiply(spark, cal):
    summary = monthly_summary(*blank_case(spark, cal, [None, ""], None), cal, RUN_AT)
    out = summary.collect()
    assert len(out) == 8
    assert sum(r.payer is None for r in out) == 4
    assert {measures(r) for r in out} == {(1, 1, 2, Decimal("20.00"))}
    repeated = checks.check_unique_grain({"monthly_summary": (summary, ("data_source", "payer",
                                                                          "plan",
                                                                          "year_month_int"))})
    assert sorted(r.row_count for r in repeated.collect()) == [4, 4]


def test_case_b4_null_source_yields_zero_row(spark, cal):
    summary = monthly_summary(*blank_case(spark, cal, ["P"], "P", source=None), cal, RUN_AT)
    out = summary.collect()
    assert [(r.data_source, measures(r)) for r in out] == [(None, (0, 0, 0, Decimal("0.00")))]
    nulls = checks.check_not_null({"monthly_summary": (summary, checks.SUMMARY_REQUIRED)})
    assert {r.column_name: r.null_rows for r in nulls.collect()}["data_source"] == 1


def test_folded_keys_report_each_series_once(spark, cal):
    b2 = monthly_summary(*blank_case(spark, cal, [None], ""), cal, RUN_AT,
                         fold_blanks=True).collect()
    assert [(r.payer, measures(r)) for r in b2] == [(None, (1, 1, 1, Decimal("10.00")))]
    b3 = monthly_summary(*blank_case(spark, cal, [None, ""], None), cal, RUN_AT,
                         fold_blanks=True).collect()
    assert [(r.payer, measures(r)) for r in b3] == [(None, (2, 1, 1, Decimal("10.00")))]


def test_filter_series_selects_null(spark, cal):
    summary = monthly_summary(*blank_case(spark, cal, [None], ""), cal, RUN_AT)
    assert [r.payer for r in review.filter_series(summary, {"payer": [None]}).collect()] == [None]
    assert [r.payer for r in review.filter_series(summary, {"payer": [""]}).collect()] == [""]
    assert review.filter_series(summary, {"payer": []}).count() == 0
    assert review.filter_series(summary, {"payer": None}).count() == 2


def test_unparseable_month_label_fails(spark, cal):
    enrollment = spark.createDataFrame([("s1", "P", "G", "a", "2024/01")], MEMBER_MONTHS)
    claims = spark.createDataFrame([], CORE_CLAIMS)
    with pytest.raises(Exception):
        monthly_summary(enrollment, claims, cal, RUN_AT).collect()
