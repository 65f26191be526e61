"""Following people across months and series: who joins, returns, moves and leaves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimrecon.functions.columns import index_month, month_index
from claimrecon.operators.enrollment import SERIES_MONTH
from claimrecon.operators.periods import align_member_months, month_bounds, month_spine
from claimrecon.plans.summary import fold_blank_keys
from claimrecon.schemas import SERIES_KEYS
from claimrecon.sources.scans import scan_member_months

FLOWS = ("opening", "moved_in", "new_people", "returned", "moved_out", "dropped", "closing")


def enrollment_roll_forward(member_months: DataFrame, calendar: DataFrame) -> DataFrame:
    """How each month's enrolled people follow from the month before, per series with gaps filled.

    opening + moved_in + new_people + returned - moved_out - dropped = closing.
    People who join were in another series the month before (moved in), in
    none ever (new) or in some earlier month (returned); people who leave are
    in another series now (moved out) or in none (dropped). Payer and plan ''
    count as NULL. Rows without a person enroll nobody.

    Each enrolled person-month is laid down twice, as present in its month
    and as a past member in the next. All a person's classes follow from
    windows over their own rows, at most two per enrolled month and series.
    """
    enrolled = (align_member_months(fold_blank_keys(scan_member_months(member_months)), calendar)
                .where("person_id is not null").select(*SERIES_MONTH, "person_id").distinct())
    laid = enrolled.select(*SERIES_KEYS, "person_id", F.inline(F.array(
        F.struct(F.col("year_month_int"), F.lit(1).alias("here"), F.lit(0).alias("before")),
        F.struct(index_month(month_index("year_month_int") + 1).alias("year_month_int"),
                 F.lit(0).alias("here"), F.lit(1).alias("before")))))
    person, person_month = Window.partitionBy("person_id"), Window.partitionBy("person_id", "year_month_int")
    places = laid.groupBy(*SERIES_MONTH, "person_id").agg(F.max("here").alias("here"), F.max("before").alias("before"))
    known = places.select(
        *SERIES_MONTH, F.col("here") == 1, F.col("before") == 1,
        (F.max("here").over(person_month) == 1).alias("anywhere"),
        (F.max("before").over(person_month) == 1).alias("anywhere_before"),
        F.min(F.when(F.col("here") == 1, F.col("year_month_int"))).over(person).alias("first"),
    ).toDF(*SERIES_MONTH, "here", "before", "anywhere", "anywhere_before", "first")
    here, before = F.col("here"), F.col("before")
    joins, leaves, first_ever = here & ~before, before & ~here, F.col("first") == F.col("year_month_int")
    flows = known.groupBy(*SERIES_MONTH).agg(
        F.count_if(before).alias("opening"),
        F.count_if(joins & F.col("anywhere_before")).alias("moved_in"),
        F.count_if(joins & ~F.col("anywhere_before") & first_ever).alias("new_people"),
        F.count_if(joins & ~F.col("anywhere_before") & ~first_ever).alias("returned"),
        F.count_if(leaves & F.col("anywhere")).alias("moved_out"),
        F.count_if(leaves & ~F.col("anywhere")).alias("dropped"),
        F.count_if(here).alias("closing"))
    # A series' last month has no row after it: what people do then is outside its span.
    spine = month_spine(month_bounds(flows.where("closing > 0")), calendar).drop("year_month").alias("s")
    on = [F.col(f"s.{c}").eqNullSafe(F.col(f"f.{c}")) for c in SERIES_MONTH]
    return spine.join(flows.alias("f"), on, "left").select(
        *[F.col(f"s.{c}") for c in SERIES_MONTH], *[F.coalesce(F.col(f), F.lit(0)).cast("bigint").alias(f) for f in FLOWS])
