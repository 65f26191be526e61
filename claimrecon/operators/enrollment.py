"""Enrollment and enrolled claim lines: the monthly summary's building blocks.

A claim line counts only when its person was enrolled in the same series in
the line's month. Series keys compare with NULL read as '' (``payer_k`` and
``plan_k`` below) while groups keep the exact spelling, so a series spelt
both ways is reported under each spelling.

Shuffle plan. Enrollment is reduced to distinct person-month keys with a
row count, and claim lines to one row per claim, person and month; both
combine map-side before their shuffle, which deals a person with very many
claims over all tasks. Claims then join enrollment on ``(data_source,
payer_k, plan_k, person_id, year_month_int)``. Rows with a NULL key are
dropped first, since they can never match. Everything downstream aggregates
to the series-month grain, combining map-side before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrecon.functions.columns import blank_key
from claimrecon.schemas import SERIES_KEYS

JOIN_KEYS = ("data_source", "payer_k", "plan_k", "person_id", "year_month_int")
SERIES_MONTH = (*SERIES_KEYS, "year_month_int")


def with_blank_keys(df: DataFrame, payer: str = "payer", plan: str = "plan") -> DataFrame:
    """Add ``payer_k`` and ``plan_k``: payer and plan as joins compare them."""
    return df.withColumns({"payer_k": blank_key(payer), "plan_k": blank_key(plan)})


def enrollment_keys(aligned_member_months: DataFrame) -> DataFrame:
    """Distinct enrolled person-months per exact series spelling, with row counts.

    Output: series keys, ``person_id``, ``year_month_int``, ``payer_k``,
    ``plan_k`` and ``enrollment_rows`` (how many enrollment rows, repeats
    included, carry that key). Rows are combined map-side before the
    shuffle, so a hot key (repeated rows, or many rows without a person in
    one series-month) reaches the shuffle as one row per task. The month
    label is left out: the spine supplies it, and the keys stay narrow.
    """
    keyed = with_blank_keys(aligned_member_months).drop("year_month")
    return keyed.groupBy(*SERIES_KEYS, "person_id", "year_month_int", "payer_k", "plan_k").agg(
        F.count(F.lit(1)).alias("enrollment_rows"))


def enrolled_member_keys(keys: DataFrame) -> DataFrame:
    """The distinct ``(series, person_id, year_month_int)`` of enrollment."""
    return keys.select(*SERIES_KEYS, "person_id", "year_month_int")


def person_claims(aligned_claims: DataFrame) -> DataFrame:
    """``claim_lines`` and ``paid_amount`` per series spelling, month, person and claim.

    Lines without a data source or person are left out: enrollment never
    matches them. A NULL ``claim_id`` is a group like any other.
    """
    named = aligned_claims.where("data_source is not null and person_id is not null")
    return named.groupBy(*SERIES_MONTH, "year_month", "person_id", "claim_id").agg(
        F.count(F.lit(1)).alias("claim_lines"), F.sum("paid_amount").alias("paid_amount"))


def enrolled_claims(claims: DataFrame, keys: DataFrame) -> DataFrame:
    """Claim lines, or ``person_claims``, matched to each enrollment key of the same person, series and month.

    One output row per (row, matching key): a line whose series is enrolled
    under both blank spellings appears twice, as in a plain inner join. The
    row keeps its own series values; the matching key's payer and plan are
    carried as ``enrolled_payer`` and ``enrolled_plan``. ``data_source`` and
    ``person_id`` use plain equality, so NULL matches nothing.
    """
    lines = with_blank_keys(claims)
    matched = keys.select(*JOIN_KEYS, F.col("payer").alias("enrolled_payer"),
                          F.col("plan").alias("enrolled_plan"))
    return lines.join(matched, list(JOIN_KEYS), "inner")


def member_month_counts(keys: DataFrame) -> DataFrame:
    """Enrollment rows and distinct non-NULL people per series spelling and month.

    Keys are distinct per person, so counting non-NULL ``person_id`` over
    them is an exact distinct count with no second shuffle.
    """
    return keys.groupBy(*SERIES_MONTH).agg(
        F.sum("enrollment_rows").alias("member_months"),
        F.count("person_id").alias("members"))


def claim_month_totals(claims: DataFrame) -> DataFrame:
    """Distinct claims, lines and paid of enrolled ``person_claims`` per series spelling and month.

    A claim spanning two months counts in both; a NULL ``claim_id`` adds to
    lines and paid but not to claims.
    """
    return claims.groupBy(*SERIES_MONTH).agg(
        F.min("year_month").alias("year_month"),
        F.count_distinct("claim_id").alias("claims"),
        F.sum("claim_lines").alias("claim_lines"),
        F.sum("paid_amount").cast("decimal(28,2)").alias("paid_amount"))


def claim_members(claims: DataFrame) -> DataFrame:
    """Distinct people with an enrolled line per series spelling (the line's) and month."""
    return (claims.select(*SERIES_MONTH, "person_id", "payer_k", "plan_k").distinct()
            .select(*SERIES_MONTH, "person_id"))


def members_with_claims(claims: DataFrame) -> DataFrame:
    """Distinct enrolled people with an enrolled line, under the enrollment's spelling.

    An enrollment key has a claim member exactly when some line matched it in
    ``enrolled_claims``, so the count comes straight from the join output:
    de-duplicate on the key, then count per enrollment spelling and month.
    """
    per_person = claims.select("data_source", "enrolled_payer", "enrolled_plan",
                               "year_month_int", "person_id", "payer_k", "plan_k").distinct()
    return (per_person.groupBy("data_source", "enrolled_payer", "enrolled_plan",
                               "year_month_int")
            .agg(F.count(F.lit(1)).alias("members_with_claims"))
            .withColumnRenamed("enrolled_payer", "payer")
            .withColumnRenamed("enrolled_plan", "plan"))


def activity_months(aligned_member_months: DataFrame, claims: DataFrame) -> DataFrame:
    """Every enrollment row and every enrolled line as ``(series, year_month_int)``; a bag."""
    return (aligned_member_months.select(*SERIES_MONTH)
            .unionByName(claims.select(*SERIES_MONTH)))


def series_month_activity(enrollment: DataFrame, claims: DataFrame) -> DataFrame:
    """Active series-months from enrollment and enrolled claims, aggregated to any degree.

    Bounds over these rows equal bounds over ``activity_months``, which holds
    every enrollment row and claim line.
    """
    return enrollment.select(*SERIES_MONTH).unionByName(claims.select(*SERIES_MONTH))


def fill_month_spine(spine: DataFrame, member_counts: DataFrame, claim_totals: DataFrame,
                     with_claims: DataFrame) -> DataFrame:
    """Attach the three monthly aggregates to every spine month; zero where absent.

    Joins compare data_source and month exactly and payer and plan with NULL
    read as ''. Each combination of matches is a row, so a series spelt both
    ways repeats rows, as its plain left joins would. All inputs are at the
    series-month grain; adaptive execution broadcasts them when small.
    """
    keys = ["data_source", "payer_k", "plan_k", "year_month_int"]
    s = with_blank_keys(spine)
    m = with_blank_keys(member_counts).select(*keys, "member_months", "members")
    c = with_blank_keys(claim_totals).select(*keys, "claims", "claim_lines", "paid_amount")
    w = with_blank_keys(with_claims).select(*keys, "members_with_claims")
    joined = s.join(m, keys, "left").join(c, keys, "left").join(w, keys, "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        *SERIES_KEYS, "year_month_int", "year_month",
        F.coalesce("member_months", zero).alias("member_months"),
        F.coalesce("members", zero).alias("members"),
        F.coalesce("claims", zero).alias("claims"),
        F.coalesce("claim_lines", zero).alias("claim_lines"),
        F.coalesce("paid_amount", F.lit(0).cast("decimal(28,2)")).alias("paid_amount"),
        F.coalesce("members_with_claims", zero).alias("members_with_claims"))
