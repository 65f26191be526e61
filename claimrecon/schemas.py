"""Input requirements and output layouts of the two monthly jobs.

Outputs never carry a member or claim identifier: they are safe to share as
plan-level summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SERIES_KEYS = ("data_source", "payer", "plan")

# The 17 medical code fields checked by mapping validity, in output order.
MEDICAL_CODE_FIELDS = (
    "drg_code", "revenue_center_code", "hcpcs_code",
    "diagnosis_code_1", "diagnosis_code_2", "diagnosis_code_3",
    "procedure_code_1", "procedure_code_2", "procedure_code_3",
    "discharge_disposition_code", "admit_source_code", "admit_type_code",
    "bill_type_code", "place_of_service_code",
    "rendering_npi", "billing_npi", "facility_npi",
)

# Columns each input must hold before any job reads its rows.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "member_months": ("data_source", "payer", "plan", "person_id", "year_month"),
    "core_medical_claim": ("data_source", "payer", "plan", "person_id", "claim_id",
                           "paid_amount", "claim_line_start_date", "claim_start_date"),
    "medical_claim": ("data_source", "payer", "plan", "claim_line_start_date",
                      "claim_start_date", "claim_type", "drg_code_type") + MEDICAL_CODE_FIELDS,
    "pharmacy_claim": ("data_source", "payer", "plan", "dispensing_date", "paid_date",
                       "ndc_code"),
    "calendar": ("full_date", "day", "year_month_int", "year_month"),
    "terminology": ("code_set", "code"),
    "provider": ("npi",),
}

_SERIES_MONTH_DDL = (
    "data_source string COMMENT 'Feed that the rows came from', "
    "payer string COMMENT 'Payer as spelt in the inputs', "
    "plan string COMMENT 'Plan as spelt in the inputs', "
    "year_month_int int COMMENT 'Calendar month as the number YYYYMM', "
    "year_month string COMMENT 'Calendar month as the text YYYY-MM', "
)
_STAMP_DDL = "last_run string COMMENT 'When the job that computed the row ran'"

MONTHLY_SUMMARY_DDL = (
    _SERIES_MONTH_DDL +
    "member_months bigint COMMENT 'Enrollment rows, repeats included', "
    "members bigint COMMENT 'Different people enrolled', "
    "claims bigint COMMENT 'Different claims of enrolled people', "
    "claim_lines bigint COMMENT 'Claim lines of enrolled people', "
    "paid_amount decimal(28,2) COMMENT 'Paid on those lines, net of reversals', "
    "members_with_claims bigint COMMENT 'Enrolled people with a claim line in the month', "
    "pct_members_with_claims double COMMENT 'Members with claims divided by member months', "
    "claims_per_1000 double COMMENT 'Claims divided by member months, times 1000', "
    "pmpm_paid double COMMENT 'Paid amount divided by member months', "
    "avg_paid_per_claim double COMMENT 'Paid amount divided by claims', "
    + _STAMP_DDL
)

MAPPING_VALIDITY_DDL = (
    _SERIES_MONTH_DDL +
    "field_name string COMMENT 'Code field that was checked', "
    "claim_lines_total bigint COMMENT 'Dated claim lines', "
    "applicable_claim_lines bigint COMMENT 'Lines of a claim type that uses the field', "
    "valid_claim_lines bigint COMMENT 'Lines whose code is listed in its code set', "
    "invalid_claim_lines bigint COMMENT 'Lines whose code is not listed', "
    "null_claim_lines bigint COMMENT 'Lines without a code', "
    "not_applicable_claim_lines bigint COMMENT 'Lines of a claim type that does not use the field', "
    "valid_rate double COMMENT 'Lines with a listed code divided by all dated lines', "
    "invalid_rate double COMMENT 'Lines with an unlisted code divided by all dated lines', "
    "null_rate double COMMENT 'Lines without a code divided by all dated lines', "
    "not_applicable_rate double COMMENT 'Lines that do not use the field divided by all dated lines', "
    "valid_rate_applicable double COMMENT 'Lines with a listed code divided by applicable lines', "
    + _STAMP_DDL
)

SUMMARY_GRAIN = ("data_source", "payer", "plan", "year_month_int")
VALIDITY_GRAIN = ("data_source", "payer", "plan", "year_month_int", "field_name")

STATUS_COUNT_COLUMNS = (
    "claim_lines_total", "applicable_claim_lines", "valid_claim_lines",
    "invalid_claim_lines", "null_claim_lines", "not_applicable_claim_lines",
)
RATE_COLUMNS = ("valid_rate", "invalid_rate", "null_rate", "not_applicable_rate",
                "valid_rate_applicable")


def ddl_schema(ddl: str) -> StructType:
    """Parse a DDL column list into a ``StructType`` without a running session."""
    return StructType.fromDDL(ddl)


def project_output(df: DataFrame, ddl: str) -> DataFrame:
    """Select exactly the published columns, in order, cast to the published types and described.

    Any other column, including person, member or claim identifiers and
    internal work columns, is left out.
    """
    schema = ddl_schema(ddl)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema.fields])


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns a job reads."""


def require_columns(df: DataFrame, table: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Fail fast, before any row is read, when an input lacks a required column."""
    wanted = columns if columns is not None else REQUIRED_COLUMNS[table]
    present = set(df.columns)
    missing = [c for c in wanted if c not in present]
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns: {', '.join(missing)}")
    return df
