"""Months: calendar reduction, attaching facts to months, bounds and the spine.

Months always come from the calendar table, never from date-part functions,
so a site's fiscal or custom calendar is honoured. The calendar is reference
data with one row per day; its size is checked before it is broadcast, so
the fact tables are never shuffled to attach a month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrecon.functions.columns import normalize_year_month, service_date, zero_fill
from claimrecon.operators.sizing import fits
from claimrecon.schemas import SERIES_KEYS, require_columns

# A daily calendar of three centuries still has under 110,000 rows.
CALENDAR_BROADCAST_ROWS = 200_000


def calendar_months(calendar: DataFrame) -> DataFrame:
    """One row per ``(year_month_int, year_month)`` among first-of-month days."""
    require_columns(calendar, "calendar")
    return (calendar.where(F.col("day") == 1)
            .select("year_month_int", "year_month").distinct())


def _small_calendar(calendar: DataFrame) -> bool:
    # Days bound months too, so one count of the daily table covers both.
    return fits(calendar, CALENDAR_BROADCAST_ROWS)


def month_list(calendar: DataFrame) -> DataFrame:
    """Calendar months, hinted for broadcast when the calendar is proven small."""
    months = calendar_months(calendar)
    return F.broadcast(months) if _small_calendar(calendar) else months


def calendar_days(calendar: DataFrame) -> DataFrame:
    """The calendar reduced to the day-to-month mapping, checked for broadcast."""
    require_columns(calendar, "calendar")
    days = calendar.select("full_date", "year_month_int", "year_month")
    return F.broadcast(days) if _small_calendar(calendar) else days


def attach_month(lines: DataFrame, calendar: DataFrame, date: Column | str) -> DataFrame:
    """Inner-join lines to the calendar day of ``date``; undated lines drop.

    Lines with no date or a date outside the calendar vanish, as the monthly
    outputs have no bucket for them (``undated_claim_lines`` reports them).
    """
    d = F.col(date) if isinstance(date, str) else date
    days = calendar_days(calendar).withColumnRenamed("full_date", "_service_date")
    return lines.withColumn("_service_date", d).join(days, "_service_date", "inner").drop(
        "_service_date")


def align_member_months(member_months: DataFrame, calendar: DataFrame) -> DataFrame:
    """Enrollment rows with their calendar month; labels matching no month drop.

    Output: series keys, ``person_id``, ``year_month_int`` and the calendar's
    ``year_month`` label. Repeated rows are kept: each counts as a member month.
    """
    months = month_list(calendar)
    mm = member_months.select(*SERIES_KEYS, "person_id",
                              normalize_year_month("year_month").alias("year_month_int"))
    return (mm.join(months, "year_month_int", "inner")
            .select(*SERIES_KEYS, "person_id", "year_month_int", "year_month"))


def align_core_claims(core_claims: DataFrame, calendar: DataFrame) -> DataFrame:
    """Curated lines with the month of their line date, else header date.

    ``paid_amount`` is zero-filled here, so every sum downstream treats a
    missing amount as 0 while negative reversals still net off.
    """
    lines = core_claims.select(
        "medical_claim_id", *SERIES_KEYS, "person_id", "claim_id",
        zero_fill("paid_amount").alias("paid_amount"),
        service_date("claim_line_start_date", "claim_start_date").alias("service_date"))
    return attach_month(lines, calendar, "service_date").drop("service_date")


def align_lines(lines: DataFrame, calendar: DataFrame,
                date_column: str = "service_date") -> DataFrame:
    """Scanned raw lines (medical or pharmacy) with their calendar month."""
    return attach_month(lines, calendar, date_column).drop(date_column)


def month_bounds(activity: DataFrame, month: str = "year_month_int") -> DataFrame:
    """First and last active month of each exact series spelling.

    ``activity`` may already be pre-aggregated to one row per series-month;
    min and max are combined map-side, so only one row per series and task
    is shuffled.
    """
    return activity.groupBy(*SERIES_KEYS).agg(
        F.min(month).alias("min_year_month_int"), F.max(month).alias("max_year_month_int"))


def month_spine(bounds: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every calendar month between each series' first and last active month.

    The month list is the broadcast side of a range join; each series row is
    compared with every month, which is linear in series times months, the
    size of the output itself.
    """
    months = month_list(calendar).select(
        F.col("year_month_int").alias("_month"), F.col("year_month").alias("_label"))
    cond = F.col("_month").between(F.col("min_year_month_int"), F.col("max_year_month_int"))
    return bounds.join(months, cond, "inner").select(
        *SERIES_KEYS, F.col("_month").alias("year_month_int"), F.col("_label").alias("year_month"))
