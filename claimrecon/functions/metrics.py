"""Derived ratios of both outputs and the run stamp.

A ratio is always recomputed from counts and sums; averaging ratios across
months or series would weight small groups like large ones.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrecon.functions.columns import ratio

STAMP_COLUMN = "last_run"


def pct_members_with_claims(members_with_claims: str = "members_with_claims",
                            member_months: str = "member_months") -> Column:
    """Members with claims over member months, as a 0-1 fraction."""
    return ratio(members_with_claims, member_months)


def claims_per_1000(claims: str = "claims", member_months: str = "member_months") -> Column:
    """Claims per thousand member months, not annualised."""
    return ratio(claims, member_months, scale=1000.0)


def pmpm_paid(paid_amount: str = "paid_amount", member_months: str = "member_months") -> Column:
    """Paid amount per member month."""
    return ratio(paid_amount, member_months)


def avg_paid_per_claim(paid_amount: str = "paid_amount", claims: str = "claims") -> Column:
    """Paid amount per distinct claim."""
    return ratio(paid_amount, claims)


def valid_rate(valid: str = "valid_claim_lines", total: str = "claim_lines_total") -> Column:
    return ratio(valid, total)


def invalid_rate(invalid: str = "invalid_claim_lines", total: str = "claim_lines_total") -> Column:
    return ratio(invalid, total)


def null_rate(null: str = "null_claim_lines", total: str = "claim_lines_total") -> Column:
    return ratio(null, total)


def not_applicable_rate(not_applicable: str = "not_applicable_claim_lines",
                        total: str = "claim_lines_total") -> Column:
    return ratio(not_applicable, total)


def valid_rate_applicable(valid: str = "valid_claim_lines",
                          applicable: str = "applicable_claim_lines") -> Column:
    """Only this rate leaves inapplicable lines out of its base."""
    return ratio(valid, applicable)


def with_summary_ratios(df: DataFrame, members_with_claims: str = "members_with_claims",
                        member_months: str = "member_months", claims: str = "claims",
                        paid_amount: str = "paid_amount") -> DataFrame:
    """Add the four summary ratios computed from the given count columns."""
    return df.withColumns({
        "pct_members_with_claims": pct_members_with_claims(members_with_claims, member_months),
        "claims_per_1000": claims_per_1000(claims, member_months),
        "pmpm_paid": pmpm_paid(paid_amount, member_months),
        "avg_paid_per_claim": avg_paid_per_claim(paid_amount, claims),
    })


def with_validity_rates(df: DataFrame) -> DataFrame:
    """Add the five validity rates computed from the six status counts."""
    return df.withColumns({
        "valid_rate": valid_rate(),
        "invalid_rate": invalid_rate(),
        "null_rate": null_rate(),
        "not_applicable_rate": not_applicable_rate(),
        "valid_rate_applicable": valid_rate_applicable(),
    })


def default_run_at() -> str:
    """The current UTC time as a stamp string, taken once per job."""
    return str(datetime.now(timezone.utc))


def run_stamp(df: DataFrame, run_at: str | None = None, name: str = STAMP_COLUMN) -> DataFrame:
    """Add the run stamp: the caller's string, else the job's start time in UTC.

    The value is a literal, so every row carries the same stamp and Catalyst
    folds it into the projection.
    """
    value = run_at if run_at is not None else default_run_at()
    return df.withColumn(name, F.lit(value).cast("string"))
