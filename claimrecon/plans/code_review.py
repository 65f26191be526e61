"""Reviewing codes beyond valid or invalid: spellings to correct and shifts in the mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimrecon.functions.columns import missing_code, month_index
from claimrecon.operators.rules import FIELD_RULES
from claimrecon.operators.sizing import broadcast_if_small, materialize
from claimrecon.operators.validity import MAX_BROADCAST_CODES, field_observations
from claimrecon.plans.validity import ValidityInputs, dated_lines
from claimrecon.sources.scans import scan_code_sets

BASELINE_MONTHS = 12


def plain_form(code: Column | str) -> Column:
    """A code without what spellings differ in: ASCII letters and digits only, upper case, no leading zeros."""
    c = F.col(code) if isinstance(code, str) else code
    return F.regexp_replace(F.upper(F.regexp_replace(c, "[^A-Za-z0-9]", "")), "^0+", "")


def code_corrections(inputs: ValidityInputs) -> DataFrame:
    """Invalid codes of dated lines with the listed code of the same plain form, if there is just one.

    Per field, code set and code: the observations a correction would mend,
    how many different listed codes share the plain form, and the suggestion.
    Codes of no or only unlisted plain forms are left out, and so are DRG
    codes whose type names no code set. Lines are counted per code first, so
    the lookups see one row per distinct spelling.
    """
    observed = field_observations(*dated_lines(inputs, FIELD_RULES), FIELD_RULES, keep=())
    present = observed.where(F.col("applicable") & F.col("code_set").isNotNull() & ~missing_code("code"))
    counted = present.groupBy("field_name", "code_set", "code").agg(F.count(F.lit(1)).alias("observations"))
    listed = scan_code_sets(inputs.terminology, inputs.provider).select("code_set", "code")
    index = (listed.withColumn("plain", plain_form("code")).where("plain <> ''").groupBy("code_set", "plain")
             .agg(F.count(F.lit(1)).alias("candidates"), F.min("code").alias("_first")))
    invalid = counted.join(broadcast_if_small(listed, MAX_BROADCAST_CODES), ["code_set", "code"], "left_anti")
    return (invalid.withColumn("plain", plain_form("code"))
            .join(broadcast_if_small(index, MAX_BROADCAST_CODES), ["code_set", "plain"])
            .select("field_name", "code_set", "code", "observations", "candidates",
                    F.when(F.col("candidates") == 1, F.col("_first")).alias("suggested_code")))


def code_mix_drift(inputs: ValidityInputs) -> DataFrame:
    """How far each month's codes of a data source and field are from those of the twelve months before.

    ``drift`` is half the summed difference between the codes' shares of the
    month and of the baseline, 0 for the same mix and 1 for no common code;
    ``new_code_share`` is the share of codes the baseline lacks.

    Shares add up to 1 on both sides, so the sum of the month's excesses is
    that half, and codes absent from the month need no row. Everything after the
    first count works on one row per code and month.
    """
    observed = field_observations(*dated_lines(inputs, FIELD_RULES), FIELD_RULES, keep=("data_source", "year_month_int"))
    feed = ("data_source", "field_name")
    counts = materialize(
        observed.where(~missing_code("code")).groupBy(*feed, "year_month_int", "code").agg(F.count(F.lit(1)).alias("n")), "code_counts")

    def year_before(*partition: str):
        return Window.partitionBy(*partition).orderBy(month_index("year_month_int")).rangeBetween(-BASELINE_MONTHS, -1)

    totals = counts.groupBy(*feed, "year_month_int").agg(F.sum("n").alias("observations"))
    totals = totals.withColumn("baseline_observations", F.sum("observations").over(year_before(*feed))).where("baseline_observations > 0")
    codes = counts.withColumn("n_before", F.coalesce(F.sum("n").over(year_before(*feed, "code")), F.lit(0)))
    on = [F.col(f"c.{c}").eqNullSafe(F.col(f"t.{c}")) for c in (*feed, "year_month_int")]
    whole = F.col("observations").cast("decimal(19,0)") * F.col("baseline_observations").cast("decimal(19,0)")
    excess = (F.col("n").cast("decimal(19,0)") * F.col("baseline_observations").cast("decimal(19,0)")
              - F.col("n_before").cast("decimal(19,0)") * F.col("observations").cast("decimal(19,0)"))
    group = [*[F.col(f"t.{c}") for c in (*feed, "year_month_int")], "observations", "baseline_observations"]
    shifted = codes.alias("c").join(totals.alias("t"), on).groupBy(*group).agg(
        F.sum(F.greatest(excess, F.lit(0))).alias("moved"), F.coalesce(F.sum(F.when(F.col("n_before") == 0, excess)), F.lit(0)).alias("new"))
    return shifted.select(
        *feed, "year_month_int", "observations", "baseline_observations",
        (F.col("moved").cast("double") / whole.cast("double")).alias("drift"),
        (F.col("new").cast("double") / whole.cast("double")).alias("new_code_share"))
