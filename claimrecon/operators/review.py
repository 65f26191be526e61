"""Review queries over the two outputs: filters, trends, totals and changes.

Sums are taken over counts and amounts and every ratio is recomputed from
the sums; averaging ratios would weight a small series like a large one.
``members``, ``claims`` and ``members_with_claims`` are distinct only within
one series-month, so their sums are labelled as person-, claim- and
member-with-claim-months.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimrecon.functions.columns import ratio
from claimrecon.functions.metrics import with_validity_rates
from claimrecon.schemas import SERIES_KEYS, STATUS_COUNT_COLUMNS


def selection(column: str, values: Iterable | None) -> Column:
    """Predicate of a multi-select: ``None`` keeps all rows, ``[]`` keeps none.

    A selected ``None`` matches NULL; ``''`` is a value of its own.
    """
    if values is None:
        return F.lit(True)
    values = list(values)
    named = [v for v in values if v is not None]
    pred = F.lit(False)
    if named:
        pred = F.col(column).isin(named)
    if any(v is None for v in values):
        pred = pred | F.col(column).isNull()
    return F.coalesce(pred, F.lit(False))


def filter_series(result: DataFrame, selections: Mapping[str, Iterable | None]) -> DataFrame:
    """Keep rows whose columns match every given selection."""
    pred = F.lit(True)
    for column, values in selections.items():
        pred = pred & selection(column, values)
    return result.where(pred)


def _summary_sums() -> list[Column]:
    return [
        F.sum("member_months").cast("bigint").alias("member_months"),
        F.sum("members").cast("bigint").alias("person_months"),
        F.sum("claims").cast("bigint").alias("claim_months"),
        F.sum("claim_lines").cast("bigint").alias("claim_lines"),
        F.sum("paid_amount").cast("decimal(28,2)").alias("paid_amount"),
        F.sum("members_with_claims").cast("bigint").alias("members_with_claims_months"),
    ]


def _summary_sum_ratios(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "pct_members_with_claims": ratio("members_with_claims_months", "member_months"),
        "claims_per_1000": ratio("claim_months", "member_months", scale=1000.0),
        "pmpm_paid": ratio("paid_amount", "member_months"),
        "avg_paid_per_claim": ratio("paid_amount", "claim_months"),
    })


def summary_trend(summary: DataFrame) -> DataFrame:
    """Summary measures per month across all series in ``summary``."""
    sums = summary.groupBy("year_month_int").agg(F.min("year_month").alias("year_month"),
                                                 *_summary_sums())
    return _summary_sum_ratios(sums)


def summary_totals(summary: DataFrame, by: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Summary measures across months, per group ``by`` (default: per series)."""
    sums = summary.groupBy(*by).agg(F.count(F.lit(1)).alias("months"), *_summary_sums())
    return _summary_sum_ratios(sums)


def _validity_sums() -> list[Column]:
    return [F.sum(c).cast("bigint").alias(c) for c in STATUS_COUNT_COLUMNS]


def validity_trend(validity: DataFrame) -> DataFrame:
    """Validity counts and rates per field and month across all series."""
    sums = validity.groupBy("field_name", "year_month_int").agg(
        F.min("year_month").alias("year_month"), *_validity_sums())
    return with_validity_rates(sums)


def validity_totals(validity: DataFrame, by: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Validity counts and rates per field and group ``by`` across months."""
    sums = validity.groupBy("field_name", *by).agg(*_validity_sums())
    return with_validity_rates(sums)


def prior_month(month: Column | str) -> Column:
    """The YYYYMM integer of the calendar month before ``month`` (202401 -> 202312)."""
    m = F.col(month) if isinstance(month, str) else month
    return F.when(m % 100 == 1, m - 89).otherwise(m - 1)


def with_prior(df: DataFrame, partition: tuple[str, ...], columns: dict[str, str],
               month: str = "year_month_int") -> DataFrame:
    """Add ``columns`` (new name -> source column) from the row of the preceding month.

    A row is taken only when it is for the immediately preceding calendar
    month; a missing month gives NULL. The window is partitioned by series
    (and field), so each task holds one series' months, a bounded set.
    """
    w = Window.partitionBy(*partition).orderBy(month)
    prev_month = F.lag(month).over(w)
    is_prior = prev_month == prior_month(month)
    return df.withColumns({
        name: F.when(is_prior, F.lag(src).over(w)) for name, src in columns.items()})


def summary_month_over_month(summary: DataFrame) -> DataFrame:
    """Change in member months and paid per member month from the previous month."""
    out = with_prior(summary, SERIES_KEYS, {"prior_member_months": "member_months",
                                            "prior_pmpm_paid": "pmpm_paid"})
    return out.select(
        *SERIES_KEYS, "year_month_int", "member_months", "pmpm_paid", "prior_member_months",
        "prior_pmpm_paid",
        (F.col("member_months") - F.col("prior_member_months")).alias("member_months_change"),
        (F.col("pmpm_paid") - F.col("prior_pmpm_paid")).alias("pmpm_change"))


def validity_month_over_month(validity: DataFrame) -> DataFrame:
    """Change of each field's applicable valid rate from the previous month."""
    out = with_prior(validity, (*SERIES_KEYS, "field_name"),
                     {"prior_valid_rate_applicable": "valid_rate_applicable"})
    return out.select(
        *SERIES_KEYS, "year_month_int", "field_name", "valid_rate_applicable",
        "prior_valid_rate_applicable",
        (F.col("valid_rate_applicable") - F.col("prior_valid_rate_applicable"))
        .alias("rate_change"))


def gap_months(summary: DataFrame) -> DataFrame:
    """Per series: span length, months without enrollment, first and last such month."""
    gap = F.col("member_months") == 0
    return summary.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("span_months"),
        F.sum(F.when(gap, 1).otherwise(0)).cast("bigint").alias("gap_months"),
        F.min(F.when(gap, F.col("year_month_int"))).alias("first_gap_month"),
        F.max(F.when(gap, F.col("year_month_int"))).alias("last_gap_month"))


def summary_validity_scorecard(summary: DataFrame, validity: DataFrame,
                               pharmacy_fields: tuple[str, ...] = ("ndc_code",)) -> DataFrame:
    """Spend and use per series-month beside the overall code validity of its lines.

    Validity rows are read with '' payer and plan as NULL and matched with
    NULL equal to NULL; validity without a summary row is not shown.
    """
    is_rx = F.col("field_name").isin(list(pharmacy_fields))
    folded = validity.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in ("payer", "plan")})
    zero = F.lit(0).cast("bigint")
    v = folded.groupBy(*SERIES_KEYS, "year_month_int").agg(
        F.sum(F.when(~is_rx, F.col("valid_claim_lines")).otherwise(zero)).alias("_mv"),
        F.sum(F.when(~is_rx, F.col("applicable_claim_lines")).otherwise(zero)).alias("_ma"),
        F.sum(F.when(is_rx, F.col("valid_claim_lines")).otherwise(zero)).alias("_pv"),
        F.sum(F.when(is_rx, F.col("applicable_claim_lines")).otherwise(zero)).alias("_pa"))
    v = v.select(*[F.col(c).alias(f"_v_{c}") for c in (*SERIES_KEYS, "year_month_int")],
                 "_mv", "_ma", "_pv", "_pa")
    cond = None
    for c in (*SERIES_KEYS, "year_month_int"):
        term = F.col(c).eqNullSafe(F.col(f"_v_{c}"))
        cond = term if cond is None else cond & term
    joined = summary.join(v, cond, "left")
    return joined.select(
        *SERIES_KEYS, "year_month_int", "member_months", "pmpm_paid", "claims_per_1000",
        ratio("_mv", "_ma").alias("medical_valid_rate_applicable"),
        ratio("_pv", "_pa").alias("pharmacy_valid_rate_applicable"))


def top_values(df: DataFrame, group: str, value: str, weight: str, k: int,
               buckets: int = 64) -> DataFrame:
    """The ``k`` heaviest values per group, ranked by weight desc then value asc.

    Two stages keep any one task small even when a group has millions of
    values: first the top ``k`` within each (group, hash bucket of value),
    then the top ``k`` among those at most ``k * buckets`` survivors. Ties
    are broken by the value in binary order, so ranks are deterministic.
    """
    order = [F.col(weight).desc(), F.col(value).asc_nulls_first()]
    bucketed = df.withColumn("_bucket", F.pmod(F.hash(F.col(value)), F.lit(buckets)))
    local = bucketed.withColumn(
        "_r", F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)))
    survivors = local.where(F.col("_r") <= k).drop("_r", "_bucket")
    ranked = survivors.withColumn(
        "rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.where(F.col("rank") <= k)


def top_invalid_codes(weighted: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent invalid code values per field, with their share of the field's invalids.

    ``weighted`` holds classified observations with their code (see
    ``classify(..., keep_code=True)``).
    """
    invalid = weighted.where(F.col("mapping_status") == "invalid")
    per_code = invalid.groupBy("field_name", "code").agg(
        F.sum("weight").cast("bigint").alias("observations"))
    totals = per_code.groupBy("field_name").agg(F.sum("observations").alias("_field_total"))
    top = top_values(per_code, "field_name", "code", "observations", k)
    # One total per checked field: a handful of rows.
    return top.join(F.broadcast(totals), "field_name").select(
        "field_name", F.col("rank").cast("int").alias("rank"), "code", "observations",
        ratio("observations", "_field_total").alias("share"))
