"""Reviewing the monthly summary: months that break with the year before, and what moves spend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimrecon.functions.columns import month_index
from claimrecon.schemas import SERIES_KEYS

OUTLIER_MEASURES = ("member_months", "claims_per_1000", "pmpm_paid")
BASELINE_MONTHS = 12
SMALLEST_DIFFERENCE = 1e-6


def _median(values: Column) -> Column:
    """Mean of the middle two of an even number of values."""
    ordered = F.array_sort(values)
    return (ordered[BASELINE_MONTHS // 2 - 1] + ordered[BASELINE_MONTHS // 2]) / 2


def _difference(a: Column, b: Column) -> Column:
    """``a - b``, where rounding errors count as no difference."""
    return F.when(F.abs(a - b) < SMALLEST_DIFFERENCE, 0.0).otherwise(a - b)


def summary_outliers(summary: DataFrame, threshold: float) -> DataFrame:
    """Each series-month's measures against the median of the twelve months before.

    ``summary`` has one row per series and month, blank keys folded. Months
    without all twelve earlier values are left out. A value is an outlier if
    it is more than ``threshold`` times the median absolute deviation away; where
    the earlier months didn't vary, any difference is one.
    """
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in OUTLIER_MEASURES])
    values = summary.select(*SERIES_KEYS, "year_month_int", F.inline(pairs)).where("value is not null")
    year = Window.partitionBy(*SERIES_KEYS, "measure").orderBy(month_index("year_month_int")).rangeBetween(-BASELINE_MONTHS, -1)
    known = values.withColumn("earlier", F.collect_list("value").over(year)).where(F.size("earlier") == BASELINE_MONTHS)
    based = known.withColumn("baseline", _median(F.col("earlier")))
    spread = _median(F.transform("earlier", lambda v: F.abs(_difference(v, F.col("baseline")))))
    away = _difference(F.col("value"), F.col("baseline"))
    return based.withColumn("spread", spread).select(
        *SERIES_KEYS, "year_month_int", "measure", "value", "baseline", "spread",
        F.when(F.col("spread") != 0, away / F.col("spread")).alias("score"),
        (F.abs(away) > threshold * F.col("spread")).alias("is_outlier"))


def pmpm_change_drivers(summary: DataFrame) -> DataFrame:
    """Each series' part in its data source's yearly change of paid per member month.

    The change is split into a shift of members between series (mix), claims
    per member (use), paid per claim (price), and series that start or end;
    over a data source the parts add up to the whole change. ``summary`` has
    blank keys folded.
    """
    measures = ("member_months", "claims", "paid_amount")
    yearly = summary.groupBy(*SERIES_KEYS, F.floor(F.col("year_month_int") / 100).cast("int").alias("year")).agg(
        *[F.sum(m).alias(m) for m in measures])

    def both_years(df: DataFrame, keys: tuple[str, ...], columns: dict[str, str]) -> DataFrame:
        """Each column's sums for the year (suffix 1) and the year before (suffix 0)."""
        laid = df.select(*keys, F.inline(F.array(*[
            F.struct((F.col("year") + shift).alias("year"), *[
                (F.col(c) if suffix == kept else F.lit(0)).cast("decimal(38,2)").alias(f"{name}{suffix}")
                for c, name in columns.items() for suffix in (0, 1)])
            for shift, kept in ((0, 1), (1, 0))])))
        return laid.groupBy(*keys, "year").agg(*[
            F.sum(f"{name}{suffix}").cast("double").alias(f"{name}{suffix}") for name in columns.values() for suffix in (0, 1)])

    series = both_years(yearly, SERIES_KEYS, {"member_months": "m", "claims": "c", "paid_amount": "p"}).where("m0 > 0 or m1 > 0")
    source = both_years(yearly, ("data_source",), {"member_months": "all"}).where("all0 > 0 and all1 > 0")
    joined = series.alias("s").join(source.alias("d"), F.col("s.data_source").eqNullSafe(F.col("d.data_source"))
                                    & (F.col("s.year") == F.col("d.year")))
    m0, m1, c0, c1, p0, p1 = (F.col(c) for c in ("m0", "m1", "c0", "c1", "p0", "p1"))
    share0, share1 = m0 / F.col("all0"), m1 / F.col("all1")
    stays = (m0 > 0) & (m1 > 0)
    use = F.when(stays & (c0 != 0), share1 * (F.try_divide(c1, m1) - F.try_divide(c0, m0)) * F.try_divide(p0, c0)).otherwise(0.0)
    change = F.when(stays, share1 * (F.try_divide(p1, m1) - F.try_divide(p0, m0))).otherwise(0.0)
    return joined.select(
        *[F.col(f"s.{c}") for c in (*SERIES_KEYS, "year")],
        F.when(stays, (share1 - share0) * F.try_divide(p0, m0)).otherwise(0.0).alias("mix_effect"),
        use.alias("use_effect"), (change - use).alias("price_effect"),
        F.when(stays, 0.0).when(m1 > 0, share1 * F.try_divide(p1, m1)).otherwise(-share0 * F.try_divide(p0, m0)).alias("series_effect"))
