"""Packaged jobs: each takes a session and the folder holding the input tables.

Every job reads the whole input tables (``<folder>/<table>.parquet``) and
returns a DataFrame. Jobs over the monthly summary write its intermediates
when called, and those that store a table write it; the others are lazy. Jobs that take parameters
(run stamp, filter selection, cutoff) use the fixed values in
``claimrecon.plans.defaults`` so repeated runs give identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrecon.functions.columns import normalize_year_month as month_number
from claimrecon.functions.columns import service_date as pick_date
from claimrecon.functions.columns import zero_fill as zero_fill_column
from claimrecon.functions.metrics import run_stamp as add_run_stamp
from claimrecon.functions.metrics import with_validity_rates
from claimrecon.functions.metrics import (
    avg_paid_per_claim as avg_paid_per_claim_column,
    claims_per_1000 as claims_per_1000_column,
    pct_members_with_claims as pct_column,
    pmpm_paid as pmpm_paid_column,
)
from claimrecon.operators import checks, review
from claimrecon.operators.enrollment import (
    activity_months as activity_bag,
    claim_members as claim_member_keys,
    claim_month_totals as total_claims,
    enrolled_member_keys as member_keys,
    enrollment_keys,
    member_month_counts as count_member_months,
    members_with_claims as count_members_with_claims,
)
from claimrecon.operators.periods import (
    align_core_claims as claims_in_months,
    align_lines,
    align_member_months as enrollment_in_months,
    calendar_months as months_of,
    month_list,
)
from claimrecon.operators.rules import FIELD_RULES, rules_for
from claimrecon.operators.validity import (
    classify,
    expand_weights,
    field_observations as observations_of,
    status_counts as counts_of,
)
from claimrecon.plans import (
    build,
    code_review,
    completion,
    diagnostics,
    enrollment_flow,
    reconciliation,
    stored_outputs,
    summary_review,
)
from claimrecon.plans.defaults import (
    JOB_LATE_CUTOFF,
    JOB_OUTLIER_THRESHOLD,
    JOB_PAYER_SELECTION,
    JOB_RUN_AT,
    JOB_VALUATION_MONTH,
)
from claimrecon.plans.summary import monthly_summary as summary_job
from claimrecon.plans.summary import SummaryParts
from claimrecon.plans.validity import (
    ValidityInputs,
    mapping_validity_monthly as validity_job,
    weighted_statuses,
)
from claimrecon.schemas import (
    MAPPING_VALIDITY_DDL,
    MEDICAL_CODE_FIELDS,
    SERIES_KEYS,
    SUMMARY_GRAIN,
    VALIDITY_GRAIN,
)
from claimrecon.sources import scans, sinks
from claimrecon.sources.tables import INPUT_TABLES, ClaimsTables


def _tables(spark: SparkSession, folder: str) -> ClaimsTables:
    return ClaimsTables(spark, folder)


def _validity_inputs(t: ClaimsTables) -> ValidityInputs:
    return ValidityInputs(t.medical_claim, t.pharmacy_claim, t.calendar, t.terminology,
                          t.provider)


def _summary(spark: SparkSession, folder: str, fold_blanks: bool = False) -> DataFrame:
    t = _tables(spark, folder)
    return summary_job(t.member_months, t.core_medical_claim, t.calendar, JOB_RUN_AT,
                       fold_blanks=fold_blanks)


def _parts(spark: SparkSession, folder: str) -> SummaryParts:
    t = _tables(spark, folder)
    return SummaryParts(t.member_months, t.core_medical_claim, t.calendar)


def _with_month_label(df: DataFrame, calendar: DataFrame) -> DataFrame:
    return df.join(month_list(calendar), "year_month_int", "inner")


# ---------------------------------------------------------------- monthly summary


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free monthly enrollment, claims, paid and ratios per series, stored and read back."""
    stored = sinks.write_result_table(_summary(spark, folder), sinks.SUMMARY_TABLE)
    return sinks.read_version(spark, stored)


def monthly_summary_folded_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly summary with '' payer and plan read as NULL: one row per series-month."""
    return _summary(spark, folder, fold_blanks=True)


def calendar_months(spark: SparkSession, folder: str) -> DataFrame:
    """One row per calendar month (first-of-month days)."""
    return months_of(_tables(spark, folder).calendar)


def normalize_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each enrollment row's month label as a YYYYMM integer."""
    mm = scans.scan_member_months(_tables(spark, folder).member_months)
    return mm.select("person_id", "year_month",
                     month_number("year_month").alias("year_month_int"))


def zero_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Curated lines' paid amount with NULL read as 0.00."""
    cc = _tables(spark, folder).core_medical_claim
    return cc.select("medical_claim_id", zero_fill_column("paid_amount").alias("paid_amount"))


def run_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar months with the run stamp column added."""
    return add_run_stamp(months_of(_tables(spark, folder).calendar), JOB_RUN_AT)


def scan_member_months(spark: SparkSession, folder: str) -> DataFrame:
    return scans.scan_member_months(_tables(spark, folder).member_months)


def scan_core_claims(spark: SparkSession, folder: str) -> DataFrame:
    return scans.scan_core_claims(_tables(spark, folder).core_medical_claim)


def align_member_months(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return enrollment_in_months(scans.scan_member_months(t.member_months), t.calendar)


def align_core_claims(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return claims_in_months(scans.scan_core_claims(t.core_medical_claim), t.calendar)


def enrolled_member_keys(spark: SparkSession, folder: str) -> DataFrame:
    return member_keys(enrollment_keys(align_member_months(spark, folder)))


def enrolled_claims(spark: SparkSession, folder: str) -> DataFrame:
    return _parts(spark, folder).enrolled_lines.select(
        "medical_claim_id", *SERIES_KEYS, "person_id", "claim_id", "paid_amount",
        "year_month_int", "year_month")


def month_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return _parts(spark, folder).bounds


def member_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    counts = count_member_months(enrollment_keys(align_member_months(spark, folder)))
    return _with_month_label(counts, _tables(spark, folder).calendar).select(
        *SERIES_KEYS, "year_month_int", "year_month", "member_months", "members")


def claim_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    return total_claims(_parts(spark, folder).enrolled).select(
        *SERIES_KEYS, "year_month_int", "year_month", "claims", "claim_lines", "paid_amount")


def claim_members(spark: SparkSession, folder: str) -> DataFrame:
    return claim_member_keys(_parts(spark, folder).enrolled)


def members_with_claims(spark: SparkSession, folder: str) -> DataFrame:
    return count_members_with_claims(_parts(spark, folder).enrolled).select(
        *SERIES_KEYS, "year_month_int", "members_with_claims")


def activity_months(spark: SparkSession, folder: str) -> DataFrame:
    parts = _parts(spark, folder)
    return activity_bag(parts.aligned_member_months, parts.enrolled_lines)


def month_spine(spark: SparkSession, folder: str) -> DataFrame:
    return _parts(spark, folder).spine


def fill_month_spine(spark: SparkSession, folder: str) -> DataFrame:
    return _parts(spark, folder).filled


def pct_members_with_claims(spark: SparkSession, folder: str) -> DataFrame:
    s = _summary(spark, folder)
    return s.select(*SERIES_KEYS, "year_month_int", "members_with_claims", "member_months",
                    pct_column().alias("pct_members_with_claims"))


def claims_per_1000(spark: SparkSession, folder: str) -> DataFrame:
    s = _summary(spark, folder)
    return s.select(*SERIES_KEYS, "year_month_int", "claims", "member_months",
                    claims_per_1000_column().alias("claims_per_1000"))


def pmpm_paid(spark: SparkSession, folder: str) -> DataFrame:
    s = _summary(spark, folder)
    return s.select(*SERIES_KEYS, "year_month_int", "paid_amount", "member_months",
                    pmpm_paid_column().alias("pmpm_paid"))


def avg_paid_per_claim(spark: SparkSession, folder: str) -> DataFrame:
    s = _summary(spark, folder)
    return s.select(*SERIES_KEYS, "year_month_int", "paid_amount", "claims",
                    avg_paid_per_claim_column().alias("avg_paid_per_claim"))


def filter_series(spark: SparkSession, folder: str) -> DataFrame:
    """Summary rows of the missing payer and one named payer."""
    return review.filter_series(_summary(spark, folder),
                                {"payer": list(JOB_PAYER_SELECTION)})


def summary_trend(spark: SparkSession, folder: str) -> DataFrame:
    return review.summary_trend(_summary(spark, folder)).select(
        "year_month_int", "year_month", "member_months", "person_months", "claim_months",
        "claim_lines", "paid_amount", "members_with_claims_months", "pct_members_with_claims",
        "claims_per_1000", "pmpm_paid", "avg_paid_per_claim")


def summary_totals(spark: SparkSession, folder: str) -> DataFrame:
    return review.summary_totals(_summary(spark, folder)).select(
        *SERIES_KEYS, "months", "member_months", "person_months", "claim_months",
        "claim_lines", "paid_amount", "members_with_claims_months", "pct_members_with_claims",
        "claims_per_1000", "pmpm_paid", "avg_paid_per_claim")


def summary_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    return review.summary_month_over_month(_summary(spark, folder, fold_blanks=True))


def gap_months(spark: SparkSession, folder: str) -> DataFrame:
    return review.gap_months(_summary(spark, folder, fold_blanks=True))


def unenrolled_claims_monthly(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return diagnostics.unenrolled_claims_monthly(t.member_months, t.core_medical_claim,
                                                 t.calendar)


def raw_core_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Raw against curated medical lines per series and month: kept, lost, added and changed."""
    t = _tables(spark, folder)
    return reconciliation.raw_core_reconciliation(t.medical_claim, t.core_medical_claim, t.calendar)


def enrollment_claim_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """People with claims by how their enrollment spells the same series."""
    t = _tables(spark, folder)
    return reconciliation.enrollment_claim_overlap(t.member_months, t.core_medical_claim, t.calendar)


def unmatched_claim_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Why the summary leaves claim lines out for lack of enrollment."""
    t = _tables(spark, folder)
    return reconciliation.unmatched_claim_causes(t.member_months, t.core_medical_claim, t.calendar)


def paid_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and dollars per data source at every step from the raw feed to the summary."""
    t = _tables(spark, folder)
    return reconciliation.paid_bridge(t.medical_claim, t.core_medical_claim, t.member_months, t.calendar,
                                      _summary(spark, folder))


def completed_paid_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """What each service month's paid amount will reach once late payments are in."""
    t = _tables(spark, folder)
    return completion.completed_paid_monthly(t.member_months, t.core_medical_claim, t.calendar, JOB_VALUATION_MONTH)


def enrollment_roll_forward(spark: SparkSession, folder: str) -> DataFrame:
    """New, returned, moved and dropped people per series and month."""
    t = _tables(spark, folder)
    return enrollment_flow.enrollment_roll_forward(t.member_months, t.calendar)


def summary_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Series-months whose enrollment, claims or spend break with the year before."""
    return summary_review.summary_outliers(_summary(spark, folder, fold_blanks=True), JOB_OUTLIER_THRESHOLD)


def pmpm_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Membership mix, use, price and series changes behind the yearly change of paid per member month."""
    return summary_review.pmpm_change_drivers(_summary(spark, folder, fold_blanks=True))


def series_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """How each series family is spelt (NULL against '') in enrollment and claims."""
    t = _tables(spark, folder)
    return diagnostics.series_spellings(t.member_months, t.core_medical_claim)


def approx_monthly_members(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return diagnostics.approx_monthly_members(t.member_months, t.calendar)


# ---------------------------------------------------------------- mapping validity


def _validity(spark: SparkSession, folder: str, dedupe: bool = False) -> DataFrame:
    t = _tables(spark, folder)
    return validity_job(t.medical_claim, t.pharmacy_claim, t.calendar, t.terminology,
                        t.provider, JOB_RUN_AT, dedupe_code_sets=dedupe)


def mapping_validity_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly status counts and rates of 18 coded fields per series."""
    return _validity(spark, folder)


def mapping_validity_deduped_code_sets(spark: SparkSession, folder: str) -> DataFrame:
    return _validity(spark, folder, dedupe=True)


def project_output(spark: SparkSession, folder: str) -> DataFrame:
    return _validity(spark, folder)


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return counts_of(weighted_statuses(_validity_inputs(t)))


def field_observations(spark: SparkSession, folder: str) -> DataFrame:
    """One status row per observation; rows stay unaggregated, so weights are listing counts."""
    t = _tables(spark, folder)
    return expand_weights(weighted_statuses(_validity_inputs(t), pre_aggregate_large=False))


def mapping_status(spark: SparkSession, folder: str) -> DataFrame:
    """Status counts per field over all lines, dated or not."""
    t = _tables(spark, folder)
    medical = scans.scan_input_medical(t.medical_claim)
    pharmacy = scans.scan_input_pharmacy(t.pharmacy_claim)
    obs = observations_of(medical, pharmacy, FIELD_RULES, keep=())
    codes = scans.scan_code_sets(t.terminology, t.provider)
    weighted = classify(obs, codes, FIELD_RULES, group=())
    return weighted.groupBy("field_name", "mapping_status").agg(
        F.sum("weight").cast("bigint").alias("observations"))


def _validate(spark: SparkSession, folder: str, field: str) -> DataFrame:
    t = _tables(spark, folder)
    rules = rules_for([field])
    counts = counts_of(weighted_statuses(_validity_inputs(t), rules))
    return with_validity_rates(counts).drop("field_name")


def validate_drg_code(spark, folder):
    return _validate(spark, folder, "drg_code")


def validate_revenue_center_code(spark, folder):
    return _validate(spark, folder, "revenue_center_code")


def validate_hcpcs_code(spark, folder):
    return _validate(spark, folder, "hcpcs_code")


def validate_diagnosis_code_1(spark, folder):
    return _validate(spark, folder, "diagnosis_code_1")


def validate_diagnosis_code_2(spark, folder):
    return _validate(spark, folder, "diagnosis_code_2")


def validate_diagnosis_code_3(spark, folder):
    return _validate(spark, folder, "diagnosis_code_3")


def validate_procedure_code_1(spark, folder):
    return _validate(spark, folder, "procedure_code_1")


def validate_procedure_code_2(spark, folder):
    return _validate(spark, folder, "procedure_code_2")


def validate_procedure_code_3(spark, folder):
    return _validate(spark, folder, "procedure_code_3")


def validate_discharge_disposition_code(spark, folder):
    return _validate(spark, folder, "discharge_disposition_code")


def validate_admit_source_code(spark, folder):
    return _validate(spark, folder, "admit_source_code")


def validate_admit_type_code(spark, folder):
    return _validate(spark, folder, "admit_type_code")


def validate_bill_type_code(spark, folder):
    return _validate(spark, folder, "bill_type_code")


def validate_place_of_service_code(spark, folder):
    return _validate(spark, folder, "place_of_service_code")


def validate_rendering_npi(spark, folder):
    return _validate(spark, folder, "rendering_npi")


def validate_billing_npi(spark, folder):
    return _validate(spark, folder, "billing_npi")


def validate_facility_npi(spark, folder):
    return _validate(spark, folder, "facility_npi")


def validate_ndc_code(spark, folder):
    return _validate(spark, folder, "ndc_code")


def _rate(spark: SparkSession, folder: str, count: str, base: str, rate: str) -> DataFrame:
    return _validity(spark, folder).select(*SERIES_KEYS, "year_month_int", "field_name",
                                           count, base, rate)


def valid_rate(spark, folder):
    return _rate(spark, folder, "valid_claim_lines", "claim_lines_total", "valid_rate")


def invalid_rate(spark, folder):
    return _rate(spark, folder, "invalid_claim_lines", "claim_lines_total", "invalid_rate")


def null_rate(spark, folder):
    return _rate(spark, folder, "null_claim_lines", "claim_lines_total", "null_rate")


def not_applicable_rate(spark, folder):
    return _rate(spark, folder, "not_applicable_claim_lines", "claim_lines_total",
                 "not_applicable_rate")


def valid_rate_applicable(spark, folder):
    return _rate(spark, folder, "valid_claim_lines", "applicable_claim_lines",
                 "valid_rate_applicable")


def align_input_medical(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    lines = t.medical_claim.select(
        "claim_id", "claim_line_number", *SERIES_KEYS, "claim_type", "drg_code_type",
        pick_date("claim_line_start_date", "claim_start_date").alias("service_date"))
    return align_lines(lines, t.calendar)


def align_input_pharmacy(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    lines = t.pharmacy_claim.select(
        "claim_id", *SERIES_KEYS, "ndc_code",
        pick_date("dispensing_date", "paid_date").alias("service_date"))
    return align_lines(lines, t.calendar)


def service_date(spark: SparkSession, folder: str) -> DataFrame:
    mc = _tables(spark, folder).medical_claim
    return mc.select("claim_id", "claim_line_number", "claim_line_start_date",
                     "claim_start_date",
                     pick_date("claim_line_start_date", "claim_start_date").alias("service_date"))


def scan_input_medical(spark: SparkSession, folder: str) -> DataFrame:
    return scans.scan_input_medical(_tables(spark, folder).medical_claim)


def scan_input_pharmacy(spark: SparkSession, folder: str) -> DataFrame:
    return scans.scan_input_pharmacy(_tables(spark, folder).pharmacy_claim)


def scan_code_sets(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return scans.scan_code_sets(t.terminology, t.provider)


def missing_code(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.missing_code(_tables(spark, folder).medical_claim, MEDICAL_CODE_FIELDS)


def field_applicability(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.field_applicability(_tables(spark, folder).medical_claim)


def code_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return diagnostics.code_lookup(t.medical_claim, t.pharmacy_claim, t.terminology,
                                   t.provider)


def typed_code_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return diagnostics.typed_code_lookup(t.medical_claim, t.terminology)


def validity_trend(spark: SparkSession, folder: str) -> DataFrame:
    return review.validity_trend(_validity(spark, folder)).select(
        "field_name", "year_month_int", "year_month", "claim_lines_total",
        "applicable_claim_lines", "valid_claim_lines", "invalid_claim_lines",
        "null_claim_lines", "not_applicable_claim_lines", "valid_rate", "invalid_rate",
        "null_rate", "not_applicable_rate", "valid_rate_applicable")


def validity_totals(spark: SparkSession, folder: str) -> DataFrame:
    return review.validity_totals(_validity(spark, folder)).select(
        "field_name", *SERIES_KEYS, "claim_lines_total", "applicable_claim_lines",
        "valid_claim_lines", "invalid_claim_lines", "null_claim_lines",
        "not_applicable_claim_lines", "valid_rate", "invalid_rate", "null_rate",
        "not_applicable_rate", "valid_rate_applicable")


def validity_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    return review.validity_month_over_month(_validity(spark, folder))


def top_invalid_codes(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return review.top_invalid_codes(weighted_statuses(_validity_inputs(t), keep_code=True))


def summary_validity_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return review.summary_validity_scorecard(_summary(spark, folder, fold_blanks=True),
                                             _validity(spark, folder))


def late_arrival_restatement(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return diagnostics.late_arrival_restatement(_validity_inputs(t), JOB_LATE_CUTOFF)


def provider_validity_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Code quality of medical lines per data source, billing provider and month."""
    t = _tables(spark, folder)
    return diagnostics.provider_validity_monthly(_validity_inputs(t))


def code_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Listed codes that invalid spellings stand for, with the lines a correction would mend."""
    return code_review.code_corrections(_validity_inputs(_tables(spark, folder)))


def code_mix_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which a feed's codes shift away from the year before."""
    return code_review.code_mix_drift(_validity_inputs(_tables(spark, folder)))


def undated_claim_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return diagnostics.undated_claim_lines(t.core_medical_claim, t.medical_claim,
                                           t.pharmacy_claim, t.calendar)


# ---------------------------------------------------------------- data tests


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_not_null({
        "monthly_summary": (_summary(spark, folder), checks.SUMMARY_REQUIRED),
        "mapping_validity_monthly": (_validity(spark, folder), checks.VALIDITY_REQUIRED)})


def check_unique_grain(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_unique_grain({
        "monthly_summary": (_summary(spark, folder), SUMMARY_GRAIN),
        "mapping_validity_monthly": (_validity(spark, folder), VALIDITY_GRAIN)})


def check_rate_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_rate_bounds(_validity(spark, folder))


def output_checks(spark: SparkSession, folder: str) -> DataFrame:
    return checks.output_checks(_summary(spark, folder), _validity(spark, folder))


def input_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return checks.input_schema_check(spark, {name: t.table(name) for name in INPUT_TABLES})



# ---------------------------------------------------------------- stored outputs


def write_result_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store the monthly summary as data_quality.reconciliation__monthly_summary; read it back."""
    return monthly_summary(spark, folder)


def export_result_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export mapping validity as header CSV to a new shared folder; read the files back."""
    out = sinks.work_folder(spark, "exports", sinks.VALIDITY_TABLE)
    sinks.export_result_csv(_validity(spark, folder), out)
    return sinks.import_result_csv(spark, out, MAPPING_VALIDITY_DDL)


def reconciliation_build(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild both stored outputs; one row per table with the rows stored."""
    return build.reconciliation_build(spark, _tables(spark, folder), JOB_RUN_AT)


def output_data_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild both stored outputs and list their columns with types and descriptions."""
    reconciliation_build(spark, folder)
    return stored_outputs.output_data_dictionary(spark)


def output_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild both stored outputs and store the rows that pass and fail the data tests apart."""
    reconciliation_build(spark, folder)
    return stored_outputs.output_quarantine(spark)
