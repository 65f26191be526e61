"""Scans: check an input's columns, then project what the jobs read.

Each scan validates the schema first (a metadata check, no rows read) and
returns a narrow projection so the Parquet reader prunes every other column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrecon.functions.columns import service_date
from claimrecon.schemas import MEDICAL_CODE_FIELDS, REQUIRED_COLUMNS, require_columns

# Terminology code sets checked by mapping validity, plus the provider list.
PROVIDER_CODE_SET = "provider"


def scan_member_months(member_months: DataFrame) -> DataFrame:
    """Enrollment rows with the series keys, person and month label, unchanged."""
    require_columns(member_months, "member_months")
    return member_months.select("data_source", "payer", "plan", "person_id", "year_month")


def scan_core_claims(core_medical_claim: DataFrame) -> DataFrame:
    """Curated claim lines with the columns the monthly summary reads.

    ``medical_claim_id`` is carried when present (it names the line in
    diagnostics) but is not required.
    """
    require_columns(core_medical_claim, "core_medical_claim")
    line_id = (F.col("medical_claim_id") if "medical_claim_id" in core_medical_claim.columns
               else F.lit(None).cast("string"))
    return core_medical_claim.select(
        line_id.alias("medical_claim_id"), "data_source", "payer", "plan", "person_id",
        "claim_id", "paid_amount", "claim_line_start_date", "claim_start_date")


def scan_input_medical(medical_claim: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Raw medical lines: series keys, service date, types and the 17 code fields.

    ``extra`` names further columns to carry (such as ``ingest_datetime``).
    """
    require_columns(medical_claim, "medical_claim", REQUIRED_COLUMNS["medical_claim"] + extra)
    return medical_claim.select(
        "data_source", "payer", "plan",
        service_date("claim_line_start_date", "claim_start_date").alias("service_date"),
        "claim_type", "drg_code_type", *MEDICAL_CODE_FIELDS, *extra)


def scan_input_pharmacy(pharmacy_claim: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Raw pharmacy lines: series keys, dispensing (else paid) date and drug code."""
    require_columns(pharmacy_claim, "pharmacy_claim",
                    REQUIRED_COLUMNS["pharmacy_claim"] + extra)
    return pharmacy_claim.select(
        "data_source", "payer", "plan",
        service_date("dispensing_date", "paid_date").alias("service_date"), "ndc_code", *extra)


def listed_codes(terminology: DataFrame, provider: DataFrame) -> DataFrame:
    """Every listing ``(code_set, code)``: terminology rows plus one per provider npi."""
    require_columns(terminology, "terminology")
    require_columns(provider, "provider")
    return terminology.select("code_set", "code").unionByName(
        provider.select(F.lit(PROVIDER_CODE_SET).alias("code_set"), F.col("npi").alias("code")))


def scan_code_sets(terminology: DataFrame, provider: DataFrame,
                   dedupe: bool = False) -> DataFrame:
    """All code sets as one long list ``(code_set, code, n)``.

    ``n`` is how many rows list the code in that set. Codes listed more than
    once make matching lines count more than once, as a plain lookup join
    would; ``dedupe=True`` treats each set as a set (``n`` is 1). Codes stay
    exactly as stored and NULL codes are left out. Code sets are reference
    data of bounded size; grouping them is a small shuffle.
    """
    listed = listed_codes(terminology, provider)
    counts = listed.where(F.col("code").isNotNull()).groupBy("code_set", "code").agg(
        F.count(F.lit(1)).alias("n"))
    if dedupe:
        counts = counts.withColumn("n", F.lit(1).cast("bigint"))
    return counts

