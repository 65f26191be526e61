"""Small input tables built inside tests, with the input schemas the jobs read.

Every person, claim, payer and code in these tests is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from claimrecon.schemas import MEDICAL_CODE_FIELDS

MEMBER_MONTHS = "data_source string, payer string, plan string, person_id string, year_month string"
CORE_CLAIMS = ("medical_claim_id string, data_source string, payer string, plan string, "
               "person_id string, claim_id string, claim_line_start_date date, "
               "claim_start_date date, paid_amount decimal(18,2)")
MEDICAL = ("data_source string, payer string, plan string, claim_line_start_date date, "
           "claim_start_date date, claim_type string, drg_code_type string, "
           + ", ".join(f"{f} string" for f in MEDICAL_CODE_FIELDS)
           + ", ingest_datetime timestamp_ntz")
PHARMACY = ("data_source string, payer string, plan string, dispensing_date date, "
            "paid_date date, ndc_code string, ingest_datetime timestamp_ntz")
TERMINOLOGY = "code_set string, code string"
PROVIDER = "npi string"
CALENDAR = "full_date date, day int, year_month_int int, year_month string"


def d(text: str | None) -> dt.date | None:
    return None if text is None else dt.date.fromisoformat(text)


def money(value: str | None) -> Decimal | None:
    return None if value is None else Decimal(value)


def calendar(spark: SparkSession, first: str, last: str) -> DataFrame:
    """One row per day from ``first`` to ``last`` inclusive."""
    day, end, rows = d(first), d(last), []
    while day <= end:
        rows.append((day, day.day, day.year * 100 + day.month, f"{day.year:04d}-{day.month:02d}"))
        day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, CALENDAR)


def medical_line(data_source="s1", payer="P", plan="G", line_date=None, header_date=None,
                 claim_type=None, drg_code_type=None, ingest="2024-01-01 00:00:00", **codes):
    unknown = set(codes) - set(MEDICAL_CODE_FIELDS)
    assert not unknown, unknown
    return (data_source, payer, plan, d(line_date), d(header_date), claim_type, drg_code_type,
            *[codes.get(f) for f in MEDICAL_CODE_FIELDS],
            dt.datetime.fromisoformat(ingest))


def pharmacy_line(dispensing, paid, ndc, data_source="s1", payer="P", plan="G",
                  ingest="2024-01-01 00:00:00"):
    return (data_source, payer, plan, d(dispensing), d(paid), ndc,
            dt.datetime.fromisoformat(ingest))
