"""Column-level building blocks: date and month parsing, code checks, ratios, stamp."""

from claimrecon.functions.columns import (
    blank_key,
    field_applicability,
    mapping_status,
    missing_code,
    normalize_year_month,
    ratio,
    service_date,
    zero_fill,
)
from claimrecon.functions.metrics import (
    STAMP_COLUMN,
    avg_paid_per_claim,
    claims_per_1000,
    default_run_at,
    invalid_rate,
    not_applicable_rate,
    null_rate,
    pct_members_with_claims,
    pmpm_paid,
    run_stamp,
    valid_rate,
    valid_rate_applicable,
    with_summary_ratios,
    with_validity_rates,
)

__all__ = [
    "STAMP_COLUMN", "avg_paid_per_claim", "blank_key", "claims_per_1000", "default_run_at",
    "field_applicability", "invalid_rate", "mapping_status", "missing_code",
    "normalize_year_month", "not_applicable_rate", "null_rate", "pct_members_with_claims",
    "pmpm_paid", "ratio", "run_stamp", "service_date", "valid_rate", "valid_rate_applicable",
    "with_summary_ratios", "with_validity_rates", "zero_fill",
]
