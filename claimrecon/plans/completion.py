"""Completing recent months: what paid amounts will reach once late payments are in.

Claims are paid weeks to months after the service. A payment-lag triangle
per data source tells how much a month grows from each lag to the next; the
product of the factors still ahead of a month completes what is paid so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrecon.functions.columns import month_index, service_date, zero_fill
from claimrecon.operators.enrollment import (
    JOIN_KEYS,
    SERIES_MONTH,
    enrolled_claims,
    enrollment_keys,
)
from claimrecon.operators.periods import align_member_months, attach_month
from claimrecon.operators.sizing import materialize
from claimrecon.schemas import SERIES_KEYS, require_columns
from claimrecon.sources.scans import scan_member_months

LAGS = 12  # months after which a service month counts as fully paid


def completed_paid_monthly(member_months: DataFrame, core_claims: DataFrame, calendar: DataFrame,
                           valuation_month: int) -> DataFrame:
    """Paid to date and completed paid per series and service month, as of ``valuation_month`` (YYYYMM).

    Counts lines of enrolled people as the monthly summary does, if both their
    service month and their payment month are the valuation month or earlier;
    lines without a payment date are left out. The factor from one lag to the
    next is taken over the data source's months old enough to show it, and is
    1 where nothing was paid by the earlier lag.
    """
    require_columns(core_claims, "core_medical_claim", (*SERIES_KEYS, "person_id", "paid_amount", "paid_date",
                                                        "claim_line_start_date", "claim_start_date"))
    valuation = valuation_month // 100 * 12 + valuation_month % 100
    dated = attach_month(core_claims.where("data_source is not null and person_id is not null").select(
        *SERIES_KEYS, "person_id", zero_fill("paid_amount").alias("paid"),
        (F.year("paid_date") * 12 + F.month("paid_date")).alias("_paid_month"),
        service_date("claim_line_start_date", "claim_start_date").alias("_service")), calendar, "_service")
    service = month_index("year_month_int")
    known = dated.where((service <= valuation) & (F.col("_paid_month") <= valuation))
    lagged = known.withColumn("lag", F.least(F.greatest(F.col("_paid_month") - service, F.lit(0)), F.lit(LAGS)))
    # One row per person, month and lag before the join: a hot person is no hot join key.
    per_person = lagged.groupBy(*SERIES_MONTH, "person_id", "lag").agg(F.sum("paid").alias("paid"))
    keys = enrollment_keys(align_member_months(scan_member_months(member_months), calendar))
    enrolled = enrolled_claims(per_person, keys.select(*JOIN_KEYS, "payer", "plan"))
    triangle = materialize(
        enrolled.groupBy(*SERIES_MONTH, "lag").agg(F.sum("paid").cast("decimal(28,2)").alias("paid"))
        .withColumn("age_months", (F.lit(valuation) - service).cast("int")), "payment_triangle")

    def paid_by(k: int, age: int):
        return F.sum(F.when((F.col("lag") <= k) & (F.col("age_months") >= age), F.col("paid")))

    factors = triangle.groupBy("data_source").agg(F.array(*[
        F.when(paid_by(k, k + 1) != 0, paid_by(k + 1, k + 1).cast("double") / paid_by(k, k + 1).cast("double"))
        .otherwise(1.0) for k in range(LAGS)]).alias("factors"))
    months = triangle.groupBy(*SERIES_MONTH, "age_months").agg(
        F.sum("paid").cast("decimal(28,2)").alias("paid_to_date"))
    ahead = F.slice("factors", F.least("age_months", F.lit(LAGS)) + 1, F.greatest(F.lit(LAGS) - F.col("age_months"), F.lit(0)))
    return months.join(factors, "data_source").select(
        *SERIES_MONTH, "age_months", "paid_to_date",
        F.aggregate(ahead, F.lit(1.0), lambda product, f: product * f).alias("completion_factor"),
    ).withColumn("completed_paid", F.col("paid_to_date").cast("double") * F.col("completion_factor"))
