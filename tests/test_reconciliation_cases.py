"""Hand-derived cases for reconciling lines, completing paid amounts and following people."""

# People, claims, payers and codes below are made up for the tests.

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from builders import CORE_CLAIMS, MEDICAL, MEMBER_MONTHS, PHARMACY, PROVIDER, TERMINOLOGY, calendar, d, medical_line, money, pharmacy_line

from claimrecon import jobs
from claimrecon.functions.columns import index_month, month_index
from claimrecon.plans.code_review import code_corrections, code_mix_drift
from claimrecon.plans.completion import completed_paid_monthly
from claimrecon.plans.enrollment_flow import FLOWS, enrollment_roll_forward
from claimrecon.plans.reconciliation import enrollment_claim_overlap, paid_bridge, raw_core_reconciliation, unmatched_claim_causes
from claimrecon.plans.summary import monthly_summary
from claimrecon.plans.summary_review import pmpm_change_drivers, summary_outliers
from claimrecon.plans.validity import ValidityInputs

LINES = ("data_source string, payer string, plan string, person_id string, claim_id string, claim_line_number int, "
         "claim_line_start_date date, claim_start_date date, paid_date date, paid_amount decimal(18,2)")


def lines(spark, rows):
    """Rows of (claim, line, service date, paid), with payer and person if given."""
    full = [(source, payer, "G", person, claim, line, d(day), None, d(paid_on), money(paid))
            for claim, line, day, paid, payer, person, paid_on, source in
            [(*r, *(("P", "a", "2024-12-31", "s1")[len(r) - 4:])) for r in rows]]
    return spark.createDataFrame(full, LINES)


@pytest.fixture(scope="module")
def year(spark):
    return calendar(spark, "2024-01-01", "2024-12-31")


def test_months_count_across_years(spark):
    got = spark.createDataFrame([(202312,), (202401,), (202412,)], "m int").select(
        month_index("m").alias("i"), index_month(month_index("m") + 1).alias("next")).collect()
    assert [r["i"] - got[0]["i"] for r in got] == [0, 1, 12]
    assert [r["next"] for r in got] == [202401, 202402, 202501]


def test_raw_and_curated_lines(spark, year):
    raw = lines(spark, [("kept", 1, "2024-01-05", "10"), ("kept", 1, "2024-01-05", "10"), ("changed", 1, "2024-01-05", None),
                        ("moved", 1, "2024-01-05", "5"), (None, 1, "2024-01-05", "1"), (None, 1, "2024-01-05", "2"), ("off", 1, None, "7")])
    core = lines(spark, [("kept", 1, "2024-01-05", "10"), ("changed", 1, "2024-01-05", "3"), ("moved", 1, "2024-02-05", "5"),
                         (None, 2, "2024-01-05", "4"), ("off", 1, "1900-01-01", "7")])
    got = {(r[3], r[4]): tuple(r)[5:] for r in raw_core_reconciliation(raw, core, year).collect()}
    ten = Decimal
    assert got == {
        (202401, "both"): (2, 1, 3, 2, ten("20.00"), ten("13.00")),
        (202401, "raw_only"): (1, 0, 1, 0, ten("5.00"), ten("0.00")),
        (202402, "core_only"): (1, 0, 0, 1, ten("0.00"), ten("5.00")),
        (202401, "no_claim_id"): (None, 0, 2, 1, ten("3.00"), ten("4.00")),
        (None, "both"): (1, 0, 1, 1, ten("7.00"), ten("7.00"))}
    assert raw_core_reconciliation(raw.limit(0), core.limit(0), year).count() == 0


def test_payment_triangle(spark, year):
    """November grows from 100 to 150 within a month, October from 50 to 75 and 90, so December's 40 becomes 40 * 1.5 * 1.2."""
    claims = lines(spark, [
        ("o0", 1, "2024-10-02", "50", "P", "a", "2024-10-09"), ("o1", 1, "2024-10-02", "25", "P", "a", "2024-11-09"),
        ("o2", 1, "2024-10-02", "15", "P", "a", "2024-12-09"), ("n0", 1, "2024-11-02", "100", "P", "a", "2024-09-01"),
        ("n1", 1, "2024-11-02", "50", "P", "a", "2024-12-09"), ("d0", 1, "2024-12-02", "40", "P", "a", "2024-12-09"),
        ("late", 1, "2024-12-02", "999", "P", "a", "2025-01-09"), ("unpaid", 1, "2024-12-02", "999", "P", "a", None),
        ("z0", 1, "2024-11-02", "0", "P", "a", "2024-11-09", "s2"), ("z1", 1, "2024-11-02", "7", "P", "a", "2024-12-09", "s2")])
    enrollment = spark.createDataFrame([(s, "P", "G", "a", f"2024{m}") for s in ("s1", "s2") for m in (10, 11, 12)], MEMBER_MONTHS)
    got = {(r["data_source"], r["year_month_int"]): r for r in completed_paid_monthly(enrollment, claims, year, 202412).collect()}
    assert {k: (r["age_months"], r["paid_to_date"]) for k, r in got.items()} == {
        ("s1", 202410): (2, 90), ("s1", 202411): (1, 150), ("s1", 202412): (0, 40), ("s2", 202411): (1, 7)}
    assert got["s1", 202412]["completed_paid"] == pytest.approx(40 * (225 / 150) * (90 / 75))
    assert got["s1", 202411]["completion_factor"] == pytest.approx(90 / 75)
    assert got["s1", 202410]["completion_factor"] == got["s2", 202411]["completion_factor"] == 1.0  # nothing paid at lag 0 in s2


def test_enrollment_flows(spark, year):
    people = {"stays": [("P", 1), ("P", 2), ("P", 3)], "moves": [("P", 1), ("Q", 2)], "gap": [("P", 1), ("P", 3)],
              "blank": [("", 1), (None, 2)], None: [("P", 1)]}
    rows = [("s1", payer, "G", who, f"2024-0{m}") for who, spans in people.items() for payer, m in spans]
    got = {(r["payer"], r["year_month_int"]): tuple(r[f] for f in FLOWS)
           for r in enrollment_roll_forward(spark.createDataFrame(rows + rows[:2], MEMBER_MONTHS), year).collect()}
    assert got == {
        ("P", 202401): (0, 0, 3, 0, 0, 0, 3), ("P", 202402): (3, 0, 0, 0, 1, 1, 1), ("P", 202403): (1, 0, 0, 1, 0, 0, 2),
        ("Q", 202402): (0, 1, 0, 0, 0, 0, 1), (None, 202401): (0, 0, 1, 0, 0, 0, 1), (None, 202402): (1, 0, 0, 0, 0, 0, 1)}


def test_flows_add_up_on_odd_tables(spark, data_root):
    flows = jobs.enrollment_roll_forward(spark, os.path.join(data_root, "odd"))
    assert flows.count() and not flows.where("opening + moved_in + new_people + returned - moved_out - dropped <> closing").count()


def test_spellings_of_enrolled_people(spark, year):
    enrollment = spark.createDataFrame([("s1", p, "G", who, "202401") for p, who in
                                        ((None, "same"), ("", "other"), (None, "both"), ("", "both"))], MEMBER_MONTHS)
    claims = [(f"l{k}", "s1", None, "G", who, "c", d("2024-01-10"), None, None) for k, who in enumerate(("same", "same", "other", "both", "none", None))]
    got = enrollment_claim_overlap(enrollment, spark.createDataFrame(claims, CORE_CLAIMS), year).collect()
    assert [tuple(r)[3:] for r in got] == [(202401, 4, 1, 1, 1, 1)]


def test_causes_of_unmatched_lines_and_bridge(spark, year):
    enrollment = spark.createDataFrame([("s1", "P", "G", "a", "202402"), ("s1", "P", "G", "a", "202404"), ("s2", "P", "G", "b", "202403"),
                                        ("s1", "", "G", "c", "202403"), ("s1", None, "G", "c", "202403")], MEMBER_MONTHS)
    rows = [("s1", "P", "a", m, "1.00") for m in (1, 2, 3, 5)] + [("s1", "P", "b", 3, None), ("s1", "P", "x", 3, "1"), ("s1", "P", None, 3, "1"),
                                                                   (None, "P", "a", 3, "1"), ("s1", None, "c", 3, "2")]
    claims = spark.createDataFrame([(f"l{k}", s, p, "G", who, f"c{k}", d(f"2024-0{m}-03"), None, money(paid))
                                    for k, (s, p, who, m, paid) in enumerate(rows)], CORE_CLAIMS)
    causes = unmatched_claim_causes(enrollment, claims, year).collect()
    assert sorted((r["cause"], r["year_month_int"], r["lines"], r["people"], r["paid"]) for r in causes) == [
        ("after_end", 202405, 1, 1, 1), ("before_start", 202401, 1, 1, 1), ("gap", 202403, 1, 1, 1), ("never_enrolled", 202403, 1, 1, 1),
        ("no_data_source", 202403, 1, 1, 1), ("no_person", 202403, 1, 0, 1), ("other_series", 202403, 1, 1, 0)]

    raw = lines(spark, [("r", 1, "2024-01-01", "9")] * 2)
    summary = monthly_summary(enrollment, claims, year, "now")
    steps = paid_bridge(raw, claims, enrollment, year, summary).where("data_source = 's1'").orderBy("step").collect()
    # The line without a payer matches two spellings; the summary repeats its month for each pair of them.
    assert [(r["stage"], r["lines"], r["lines_change"]) for r in steps[:5]] == [
        ("raw", 2, None), ("curated", 8, 6), ("dated", 8, 0), ("enrolled", 2, -6), ("counted", 3, 1)]
    assert steps[0]["lines"] + sum(r["lines_change"] for r in steps[1:]) == steps[5]["lines"]
    assert steps[0]["paid"] + sum(r["paid_change"] for r in steps[1:]) == steps[5]["paid"]


def validity_inputs(spark, year, medical, pharmacy=(), codes=(), npis=()):
    return ValidityInputs(spark.createDataFrame(medical, MEDICAL), spark.createDataFrame(pharmacy, PHARMACY), year,
                          spark.createDataFrame(codes, TERMINOLOGY), spark.createDataFrame([(n,) for n in npis], PROVIDER))


def test_one_suggestion_for_all_spellings(spark, year):
    spelt = ["a01.1", " A011", "A-01 1", "a01.1", "A011", "A012", "b2", "--", "", None, "Z9"]
    medical = [medical_line(line_date="2024-01-05", diagnosis_code_1=c) for c in spelt]
    medical += [medical_line(line_date="2024-01-05", drg_code_type=t, drg_code="7") for t in ("ms-drg", "MS-DRG", None)]
    medical.append(medical_line(line_date="2024-01-05", claim_type="professional", drg_code_type="ms-drg", drg_code="7"))
    codes = [("icd_10_cm", c) for c in ("A011", "A011", "B2", "B.2")] + [("ms_drg", "007"), ("apr_drg", "07")]
    got = code_corrections(validity_inputs(spark, year, medical, codes=codes)).collect()
    assert sorted(tuple(r) for r in got if r["suggested_code"]) == [
        ("diagnosis_code_1", "icd_10_cm", " A011", 1, 1, "A011"), ("diagnosis_code_1", "icd_10_cm", "A-01 1", 1, 1, "A011"),
        ("diagnosis_code_1", "icd_10_cm", "a01.1", 2, 1, "A011"), ("drg_code", "ms_drg", "7", 1, 1, "007")]
    assert [tuple(r) for r in got if not r["suggested_code"]] == [("diagnosis_code_1", "icd_10_cm", "b2", 1, 2, None)]


def test_drift_of_a_code_mix(spark, year):
    rx = [pharmacy_line(f"2024-{m}-05", None, c) for m, codes in (("01", "aab"), ("02", "abbc"), ("03", "x"), ("04", ["", None])) for c in codes]
    got = code_mix_drift(validity_inputs(spark, year, [], rx)).orderBy("year_month_int").collect()
    assert [tuple(r)[1:5] for r in got] == [("ndc_code", 202402, 4, 3), ("ndc_code", 202403, 1, 7)]
    assert [r["drift"] for r in got] == pytest.approx([(1 / 2 - 1 / 3) + 1 / 4, 1.0])
    assert [r["new_code_share"] for r in got] == [0.25, 1.0]


SUMMARY = ("data_source string, payer string, plan string, year_month_int int, member_months long, claims long, "
           "paid_amount decimal(28,2), claims_per_1000 double, pmpm_paid double")


def test_outliers_need_a_whole_year_before(spark):
    months = [202300 + m for m in range(1, 13)] + [202401, 202402]
    members = [10] * 11 + [12, 11, 10]
    rows = [("s", None, "G", m, n, 1, money("1"), None if m == 202305 else 1.0, float(k)) for k, (m, n) in enumerate(zip(months, members, strict=True))]
    got = {(r["measure"], r["year_month_int"]): tuple(r)[5:] for r in summary_outliers(spark.createDataFrame(rows, SUMMARY), 5).collect()}
    assert got == {("member_months", 202401): (11.0, 10.0, 0.0, None, True), ("member_months", 202402): (10.0, 10.0, 0.0, None, False),
                   ("pmpm_paid", 202401): (12.0, 5.5, 3.0, 6.5 / 3, False), ("pmpm_paid", 202402): (13.0, 6.5, 3.0, 6.5 / 3, False)}


def test_drivers_add_up_to_the_change(spark):
    rows = [("s", p, "G", m, n, c, money(paid), None, None) for p, m, n, c, paid in (
        ("stays", 202301, 10, 5, "100"), ("stays", 202402, 20, 4, "300"), ("ends", 202303, 10, 0, "50"), ("starts", 202412, 20, 1, "10"),
        ("no claims", 202301, 5, 0, "0"), ("no claims", 202401, 5, 2, "30"))]
    got = {r["payer"]: tuple(r)[4:] for r in pmpm_change_drivers(spark.createDataFrame(rows, SUMMARY)).collect()}
    assert sum(map(sum, got.values())) == pytest.approx(340 / 45 - 150 / 25)
    assert got["ends"] == pytest.approx((0, 0, 0, -0.4 * 5)) and got["starts"] == pytest.approx((0, 0, 0, 20 / 45 * 0.5))
    assert got["stays"] == pytest.approx(((20 / 45 - 0.4) * 10, 20 / 45 * (0.2 - 0.5) * 20, 20 / 45 * 5 - 20 / 45 * (0.2 - 0.5) * 20, 0))
    assert got["no claims"] == pytest.approx(((5 / 45 - 0.2) * 0, 0, 5 / 45 * 6, 0))


def test_dictionary_and_quarantine_of_stored_outputs(spark, data_root):
    folder = os.path.join(data_root, "odd")
    dictionary = jobs.output_data_dictionary(spark, folder).collect()
    assert len(dictionary) == 34 and all(r["description"].strip() for r in dictionary)
    assert {r["column_name"]: r["data_type"] for r in dictionary}["paid_amount"] == "decimal(28,2)"
    tables = ["reconciliation__monthly_summary", "reconciliation__mapping_validity_monthly"]
    assert all(spark.catalog.getTable(f"data_quality.{t}").description for t in tables)

    found = jobs.output_quarantine(spark, folder).collect()
    stored = [spark.table(f"data_quality.{t}") for t in tables]
    assert sum(r["row_count"] for r in found) == sum(t.count() for t in stored)
    assert {c for r in found for c in r["failed_checks"].split(",")} >= {"", "not_null:data_source", "unique_grain"}
    clean = jobs.checks.output_checks(*[spark.table(f"data_quality.{t}_clean") for t in tables])
    assert clean.where("violations > 0").count() == 0
