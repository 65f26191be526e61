"""Reconciling claim lines along their way from the raw feed to the monthly summary.

The summary counts curated lines of enrolled people. These jobs account for
every line and dollar it leaves out: lines lost or changed between the raw
and the curated table, lines whose person isn't enrolled and why, and people
enrolled under another spelling of their series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrecon.functions.columns import service_date, zero_fill
from claimrecon.operators.enrollment import (
    JOIN_KEYS,
    SERIES_MONTH,
    enrollment_keys,
    with_blank_keys,
)
from claimrecon.operators.periods import align_core_claims, align_member_months, calendar_days
from claimrecon.schemas import SERIES_KEYS, require_columns
from claimrecon.sources.scans import scan_core_claims, scan_member_months

COUNT, PAID = "bigint", "decimal(28,2)"


def _sum_where(condition, value, kind: str):
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast(kind)


def raw_core_reconciliation(medical_claim: DataFrame, core_claims: DataFrame,
                            calendar: DataFrame) -> DataFrame:
    """Lines and dollars per series, month and whether raw and curated lines match.

    A line is known by its series, month, ``claim_id`` and line number, NULL
    equal to NULL; lines without a ``claim_id`` can't be matched and are
    shown as such, lines without a date in the calendar under a NULL month.
    ``changed_ids`` counts matched lines whose set of distinct paid amounts
    differs.

    Both tables go through one aggregation as a tagged union instead of a
    full join. Amounts are part of its key, so two sets of amounts are
    compared without gathering either: they differ if some amount occurs in
    one table only.
    """
    days = calendar_days(calendar).select(F.col("full_date").alias("_date"), "year_month_int")

    def tagged(lines: DataFrame, table: str, raw: bool) -> DataFrame:
        require_columns(lines, table, (*SERIES_KEYS, "claim_id", "claim_line_number", "paid_amount",
                                       "claim_line_start_date", "claim_start_date"))
        named = F.col("claim_id").isNotNull()
        return lines.select(
            *SERIES_KEYS, service_date("claim_line_start_date", "claim_start_date").alias("_date"),
            "claim_id", F.when(named, F.col("claim_line_number")).alias("claim_line_number"),
            zero_fill("paid_amount").alias("paid"), F.lit(raw).alias("raw"),
        ).join(days, "_date", "left").withColumn("amount", F.when(named, F.col("paid")))

    identity = (*SERIES_MONTH, "claim_id", "claim_line_number")
    both = tagged(medical_claim, "medical_claim", True).unionByName(
        tagged(core_claims, "core_medical_claim", False))
    raw = F.col("raw")
    per_amount = both.groupBy(*identity, "amount").agg(
        F.count_if(raw).alias("raw_lines"), F.count_if(~raw).alias("core_lines"),
        _sum_where(raw, F.col("paid"), PAID).alias("raw_paid"),
        _sum_where(~raw, F.col("paid"), PAID).alias("core_paid"))
    measures = ("raw_lines", "core_lines", "raw_paid", "core_paid")
    per_line = per_amount.groupBy(*identity).agg(
        *[F.sum(m).alias(m) for m in measures],
        F.bool_or((F.col("raw_lines") == 0) | (F.col("core_lines") == 0)).alias("differs"))
    status = (F.when(F.col("claim_id").isNull(), "no_claim_id")
              .when(F.col("core_lines") == 0, "raw_only")
              .when(F.col("raw_lines") == 0, "core_only").otherwise("both"))
    counted = per_line.withColumn("status", status).groupBy(*SERIES_MONTH, "status").agg(
        F.count(F.lit(1)).alias("ids"), F.count_if("differs").alias("changed"),
        *[F.sum(m).cast(PAID if m.endswith("paid") else COUNT).alias(m) for m in measures])
    return counted.select(
        *SERIES_MONTH, "status",
        F.when(F.col("status") != "no_claim_id", F.col("ids")).alias("line_ids"),
        F.when(F.col("status") == "both", F.col("changed")).otherwise(0).cast(COUNT).alias("changed_ids"),
        *measures)


def enrollment_claim_overlap(member_months: DataFrame, core_claims: DataFrame,
                             calendar: DataFrame) -> DataFrame:
    """People with claims per series and month, by how the same series is spelt in their enrollment.

    A missing payer or plan may be NULL in one feed and '' in another. Each
    person with a dated claim line falls in one class: enrolled under the
    line's own spelling only, under another only, under both, or not at all.
    """
    keys = enrollment_keys(align_member_months(scan_member_months(member_months), calendar))
    people = with_blank_keys(align_core_claims(scan_core_claims(core_claims), calendar)
                             .where("person_id is not null")
                             .select(*SERIES_MONTH, "person_id").distinct())
    spelt = keys.select(*JOIN_KEYS, F.col("payer").alias("_payer"), F.col("plan").alias("_plan"),
                        F.lit(True).alias("_enrolled"))
    same = F.col("payer").eqNullSafe(F.col("_payer")) & F.col("plan").eqNullSafe(F.col("_plan"))
    enrolled = F.coalesce("_enrolled", F.lit(False))
    classes = people.join(spelt, list(JOIN_KEYS), "left").groupBy(*SERIES_MONTH, "person_id").agg(
        F.bool_or(enrolled & same).alias("same"), F.bool_or(enrolled & ~same).alias("other"))
    same, other = F.col("same"), F.col("other")
    return classes.groupBy(*SERIES_MONTH).agg(
        F.count(F.lit(1)).alias("people_with_claims"),
        F.count_if(same & ~other).alias("same_spelling_only"),
        F.count_if(other & ~same).alias("other_spelling_only"),
        F.count_if(same & other).alias("both_spellings"),
        F.count_if(~same & ~other).alias("not_enrolled"))


def _person_months(aligned_claims: DataFrame) -> DataFrame:
    """Lines and paid per series spelling, month and person, so that joins see no hot person or NULL."""
    return with_blank_keys(aligned_claims.groupBy(*SERIES_MONTH, "person_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("paid_amount").alias("paid")))


def unmatched_claim_causes(member_months: DataFrame, core_claims: DataFrame,
                           calendar: DataFrame) -> DataFrame:
    """Why dated curated lines aren't counted: per series, month and cause, lines, people and paid.

    The first cause that holds: no data source, no person, enrolled that
    month in another series, a gap between enrolled months, before the first
    or after the last enrolled month, never enrolled.
    """
    keys = enrollment_keys(align_member_months(scan_member_months(member_months), calendar))
    lines = _person_months(align_core_claims(scan_core_claims(core_claims), calendar))
    unmatched = lines.join(keys.select(*JOIN_KEYS), list(JOIN_KEYS), "left_anti")
    months = keys.where("person_id is not null").select("person_id", "year_month_int").distinct()
    spans = months.groupBy("person_id").agg(F.min("year_month_int").alias("first"),
                                            F.max("year_month_int").alias("last"))
    placed = (unmatched.join(months.withColumn("elsewhere", F.lit(True)), ["person_id", "year_month_int"], "left")
              .join(spans, "person_id", "left"))
    month = F.col("year_month_int")
    earlier, later = F.col("first") < month, F.col("last") > month
    cause = (F.when(F.col("data_source").isNull(), "no_data_source")
             .when(F.col("person_id").isNull(), "no_person")
             .when(F.col("elsewhere"), "other_series")
             .when(earlier & later, "gap").when(later, "before_start").when(earlier, "after_end")
             .otherwise("never_enrolled"))
    # The lines are already one row per person, so people need no distinct count.
    return placed.withColumn("cause", cause).groupBy(*SERIES_MONTH, "cause").agg(
        F.sum("lines").alias("lines"), F.count("person_id").alias("people"),
        F.sum("paid").cast(PAID).alias("paid"))


BRIDGE_STAGES = ("raw", "curated", "dated", "enrolled", "counted", "reported")


def paid_bridge(medical_claim: DataFrame, core_claims: DataFrame, member_months: DataFrame,
                calendar: DataFrame, summary: DataFrame) -> DataFrame:
    """Lines and paid per data source at six steps from the raw feed to ``summary``, and each step's change.

    Enrolled lines count once at step 4 and as often as the summary's join
    repeats them at step 5; ``reported`` adds up the rows of the monthly
    summary, repeated series-months included.
    """
    keys = enrollment_keys(align_member_months(scan_member_months(member_months), calendar))
    matches = keys.groupBy(*JOIN_KEYS).agg(F.count(F.lit(1)).alias("matches"))
    dated = _person_months(align_core_claims(scan_core_claims(core_claims), calendar)).join(
        matches, list(JOIN_KEYS), "left")

    def step(df: DataFrame, stage: str, lines, paid) -> DataFrame:
        return df.groupBy("data_source").agg(F.sum(lines).cast(COUNT).alias("lines"),
                                             F.sum(paid).cast(PAID).alias("paid")).withColumn("stage", F.lit(stage))

    lines, paid, n = F.col("lines"), F.col("paid"), F.col("matches")
    per_source = dated.groupBy("data_source").agg(*[
        F.struct(F.coalesce(F.sum(a), F.lit(0)).cast(COUNT).alias("lines"),
                 F.coalesce(F.sum(b), F.lit(0)).cast(PAID).alias("paid"),
                 F.lit(stage).alias("stage")).alias(stage)
        for stage, a, b in (("dated", lines, paid),
                            ("enrolled", F.when(n > 0, lines), F.when(n > 0, paid)),
                            ("counted", lines * n, paid * n))])
    counted = per_source.select("data_source", F.inline(F.array("dated", "enrolled", "counted")))
    one, amount = F.lit(1), zero_fill("paid_amount")
    found = (step(medical_claim, "raw", one, amount).unionByName(step(core_claims, "curated", one, amount))
             .unionByName(counted)
             .unionByName(step(summary, "reported", F.col("claim_lines"), F.col("paid_amount"))))
    values = found.groupBy("data_source").agg(*[
        F.struct(_sum_where(F.col("stage") == stage, F.col("lines"), COUNT).alias("lines"),
                 _sum_where(F.col("stage") == stage, F.col("paid"), PAID).alias("paid")).alias(stage)
        for stage in BRIDGE_STAGES])
    steps = []
    for number, stage in enumerate(BRIDGE_STAGES, 1):
        before = F.col(BRIDGE_STAGES[number - 2]) if number > 1 else None
        steps.append(F.struct(
            F.lit(number).alias("step"), F.lit(stage).alias("stage"),
            F.col(stage)["lines"].alias("lines"), F.col(stage)["paid"].alias("paid"),
            *[(F.lit(None) if before is None else F.col(stage)[v] - before[v]).cast(kind).alias(f"{v}_change")
              for v, kind in (("lines", COUNT), ("paid", PAID))]))
    return values.select("data_source", F.inline(F.array(*steps)))
