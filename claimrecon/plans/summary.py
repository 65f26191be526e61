"""The monthly summary: gap-free enrollment, claim volume, spend and ratios.

Per data source, payer and plan, each month from the series' first to last
active month gets member months, distinct members, distinct claims, claim
lines and paid of people enrolled that month, members with claims, and four
ratios. Gap months carry zeros and NULL ratios. No member or claim
identifier leaves the job.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrecon.functions.metrics import run_stamp, with_summary_ratios
from claimrecon.operators.enrollment import (
    claim_month_totals,
    enrolled_claims,
    enrollment_keys,
    fill_month_spine,
    member_month_counts,
    members_with_claims,
    person_claims,
    series_month_activity,
)
from claimrecon.operators.periods import (
    align_core_claims,
    align_member_months,
    month_bounds,
    month_spine,
)
from claimrecon.operators.sizing import materialize
from claimrecon.schemas import MONTHLY_SUMMARY_DDL, project_output
from claimrecon.sources.scans import scan_core_claims, scan_member_months


def fold_blank_keys(df: DataFrame) -> DataFrame:
    """Read an empty-string payer or plan as NULL; ' ' and case variants stay."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in ("payer", "plan")})


MEASURE_KINDS = ("enrollment", "claims", "members_with_claims")


def stage_monthly_measures(member_counts: DataFrame, claim_totals: DataFrame,
                           with_claims: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the three series-month aggregates once, as one tagged table, and read them back.

    The month spine and the fill both read these aggregates; staged, they
    read a few small files instead of aggregating the large staged keys and
    lines again. One write job covers all three.
    """
    tagged = [df.withColumn("kind", F.lit(kind)) for kind, df in
              zip(MEASURE_KINDS, (member_counts, claim_totals, with_claims))]
    staged = materialize(tagged[0].unionByName(tagged[1], allowMissingColumns=True)
                         .unionByName(tagged[2], allowMissingColumns=True), "monthly_measures")
    parts = []
    for kind, df in zip(MEASURE_KINDS, (member_counts, claim_totals, with_claims)):
        parts.append(staged.where(F.col("kind") == kind).select(*df.columns))
    return parts[0], parts[1], parts[2]


@dataclass(frozen=True)
class SummaryParts:
    """Steps of the monthly summary, each built when first asked for.

    Only ``measures``, and with it ``filled``, writes intermediates; every
    other step is a lazy plan over the inputs it needs.
    """

    member_months: DataFrame
    core_claims: DataFrame
    calendar: DataFrame
    fold_blanks: bool = False

    def _read(self, scanned: DataFrame) -> DataFrame:
        return fold_blank_keys(scanned) if self.fold_blanks else scanned

    @cached_property
    def aligned_member_months(self) -> DataFrame:
        return align_member_months(self._read(scan_member_months(self.member_months)), self.calendar)

    @cached_property
    def aligned_claims(self) -> DataFrame:
        return align_core_claims(self._read(scan_core_claims(self.core_claims)), self.calendar)

    @cached_property
    def keys(self) -> DataFrame:
        return enrollment_keys(self.aligned_member_months)

    @cached_property
    def enrolled_lines(self) -> DataFrame:
        return enrolled_claims(self.aligned_claims, self.keys)

    @cached_property
    def enrolled(self) -> DataFrame:
        """Enrolled claims, one row per claim, person and month instead of one per line."""
        return enrolled_claims(person_claims(self.aligned_claims), self.keys)

    @cached_property
    def bounds(self) -> DataFrame:
        return month_bounds(series_month_activity(self.keys, self.enrolled))

    @cached_property
    def spine(self) -> DataFrame:
        return month_spine(self.bounds, self.calendar)

    @cached_property
    def measures(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Member counts, claim totals and members with claims per series and month, staged."""
        keys = materialize(self.keys, "enrollment_keys")
        claims = materialize(enrolled_claims(person_claims(self.aligned_claims), keys), "enrolled_claims")
        return stage_monthly_measures(member_month_counts(keys), claim_month_totals(claims), members_with_claims(claims))

    @cached_property
    def filled(self) -> DataFrame:
        member_counts, claim_totals, with_claims = self.measures
        spine = month_spine(month_bounds(series_month_activity(member_counts, claim_totals)), self.calendar)
        return fill_month_spine(spine, member_counts, claim_totals, with_claims)


def monthly_summary(member_months: DataFrame, core_claims: DataFrame, calendar: DataFrame,
                    run_at: str | None = None, fold_blanks: bool = False) -> DataFrame:
    """The published monthly summary, 16 columns.

    ``fold_blanks=True`` first reads '' payer and plan as NULL, so a series
    spelt both ways is reported once instead of once per spelling.
    """
    parts = SummaryParts(member_months, core_claims, calendar, fold_blanks)
    return project_output(run_stamp(with_summary_ratios(parts.filled), run_at),
                          MONTHLY_SUMMARY_DDL)
