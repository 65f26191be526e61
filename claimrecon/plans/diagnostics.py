"""Diagnostics around the two monthly jobs.

These explain what the outputs leave out or why a number moved: lines
outside enrollment, lines without a usable date, code values that fail
lookup, and groups restated by late-arriving lines. Each is a single pass
over its inputs with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrecon.functions.columns import blank_key
from claimrecon.functions.columns import missing_code as is_missing
from claimrecon.functions.columns import ratio, service_date
from claimrecon.operators.enrollment import JOIN_KEYS, enrollment_keys, with_blank_keys
from claimrecon.operators.periods import (
    align_core_claims,
    align_lines,
    align_member_months,
    calendar_days,
)
from claimrecon.operators.rules import DRG_CODE_SETS, FIELD_RULES
from claimrecon.operators.sizing import broadcast_if_small
from claimrecon.operators.validity import (
    MAX_BROADCAST_CODES,
    OBSERVATION_KEYS,
    classify,
    field_observations,
)
from claimrecon.plans.validity import ValidityInputs, dated_lines
from claimrecon.schemas import SERIES_KEYS
from claimrecon.sources.scans import (
    scan_code_sets,
    scan_core_claims,
    scan_input_medical,
    scan_input_pharmacy,
    scan_member_months,
)


def unenrolled_claims_monthly(member_months: DataFrame, core_claims: DataFrame,
                              calendar: DataFrame) -> DataFrame:
    """Dated curated lines the summary leaves out because nobody was enrolled.

    A line is unmatched when no enrollment key has its data source, person,
    month and blank-equal payer and plan (an anti join on the summary's join
    keys); NULL person or data source never match. Per series spelling and
    month: lines, distinct claims, distinct people and paid.
    """
    keys = enrollment_keys(align_member_months(scan_member_months(member_months), calendar))
    lines = with_blank_keys(align_core_claims(scan_core_claims(core_claims), calendar))
    unmatched = lines.join(keys.select(*JOIN_KEYS), list(JOIN_KEYS), "left_anti")
    return unmatched.groupBy(*SERIES_KEYS, "year_month_int").agg(
        F.count(F.lit(1)).alias("unmatched_lines"),
        F.count_distinct("claim_id").alias("unmatched_claims"),
        F.count_distinct("person_id").alias("unmatched_people"),
        F.sum("paid_amount").cast("decimal(28,2)").alias("unmatched_paid"))


def approx_monthly_members(member_months: DataFrame, calendar: DataFrame,
                           log2_buckets: int = 14) -> DataFrame:
    """Member months and a HyperLogLog estimate of distinct members per series-month.

    The sketch is merged map-side, so only fixed-size sketches are shuffled
    however many people a series has. 2^14 buckets give a relative standard
    error under 1%; a group whose people are all NULL has 0.
    """
    aligned = align_member_months(scan_member_months(member_months), calendar)
    return aligned.groupBy(*SERIES_KEYS, "year_month_int").agg(
        F.count(F.lit(1)).alias("member_months"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("person_id", log2_buckets)), F.lit(0)).cast("double")
        .alias("members_estimate"))


def missing_code(medical_claim: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Per code field: lines, lines with a NULL or '' code, and lines of spaces only."""
    tallies = medical_claim.agg(
        F.count(F.lit(1)).alias("_lines"),
        *[F.count_if(is_missing(f)).alias(f"_m_{f}") for f in fields],
        *[F.count_if((F.col(f) != "") & (F.trim(f) == "")).alias(f"_b_{f}")
          for f in fields])
    pairs = F.array(*[F.struct(F.lit(f).alias("field_name"), F.col("_lines").alias("lines"),
                               F.col(f"_m_{f}").alias("missing_lines"),
                               F.col(f"_b_{f}").alias("blank_lines")) for f in fields])
    return tallies.select(F.inline(pairs))


def field_applicability(medical_claim: DataFrame) -> DataFrame:
    """Per claim type found: lines, and whether gated fields apply to it."""
    ct = F.col("claim_type")
    return medical_claim.groupBy("claim_type").agg(F.count(F.lit(1)).alias("lines")).select(
        "claim_type", "lines",
        F.coalesce(ct == "institutional", F.lit(True)).alias("institutional_fields_apply"),
        F.coalesce(ct == "professional", F.lit(True)).alias("place_of_service_applies"))


def code_lookup(medical_claim: DataFrame, pharmacy_claim: DataFrame, terminology: DataFrame,
                provider: DataFrame) -> DataFrame:
    """Per field and code value: lines carrying it and how often its set lists it.

    Lines are counted per code before the lookup, so the join sees one row
    per distinct value however skewed the values are.
    """
    rules = tuple(r for r in FIELD_RULES if r.code_set is not None)
    obs = field_observations(scan_input_medical(medical_claim),
                             scan_input_pharmacy(pharmacy_claim), rules, keep=())
    carried = obs.groupBy("field_name", "code_set", "code").agg(
        F.count(F.lit(1)).alias("lines"))
    codes = broadcast_if_small(scan_code_sets(terminology, provider), MAX_BROADCAST_CODES)
    return carried.join(codes, ["code_set", "code"], "left").select(
        "field_name", "code", "lines",
        F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("listed_times"))


def typed_code_lookup(medical_claim: DataFrame, terminology: DataFrame) -> DataFrame:
    """Per DRG type and code: lines, and listings in the set that type names."""
    pairs = medical_claim.groupBy("drg_code_type", "drg_code").agg(
        F.count(F.lit(1)).alias("lines"))
    chooser = None
    for type_value, code_set in DRG_CODE_SETS.items():
        cond = F.col("drg_code_type") == F.lit(type_value)
        chooser = F.when(cond, F.lit(code_set)) if chooser is None else chooser.when(
            cond, F.lit(code_set))
    listed = (terminology.where(F.col("code_set").isin(list(DRG_CODE_SETS.values()))
                                & F.col("code").isNotNull())
              .groupBy("code_set", "code").agg(F.count(F.lit(1)).alias("n")))
    listed = broadcast_if_small(listed, MAX_BROADCAST_CODES)
    keyed = pairs.withColumn("code_set", chooser).withColumn("code", F.col("drg_code"))
    return keyed.join(listed, ["code_set", "code"], "left").select(
        "drg_code_type", "drg_code", "lines",
        F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("listed_times"))


def undated_claim_lines(core_claims: DataFrame, medical_claim: DataFrame,
                        pharmacy_claim: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per table and series: lines, lines without a date, lines dated off the calendar."""
    days = calendar_days(calendar).select(F.col("full_date").alias("_d"),
                                          F.lit(True).alias("_on_calendar"))

    def tally(df: DataFrame, table: str, primary: str, fallback: str) -> DataFrame:
        dated = df.select(*SERIES_KEYS, service_date(primary, fallback).alias("_d"))
        flagged = dated.join(days, "_d", "left")
        no_date = F.col("_d").isNull()
        off = F.col("_d").isNotNull() & F.col("_on_calendar").isNull()
        return flagged.groupBy(*SERIES_KEYS).agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(no_date).alias("no_date_lines"),
            F.count_if(off).alias("off_calendar_lines"),
            F.count_if(F.col("_on_calendar").isNotNull()).alias("kept_lines"),
        ).select(F.lit(table).alias("table_name"), *SERIES_KEYS, "lines", "no_date_lines",
                 "off_calendar_lines", "kept_lines")

    return (tally(core_claims, "core_medical_claim", "claim_line_start_date", "claim_start_date")
            .unionByName(tally(medical_claim, "medical_claim", "claim_line_start_date",
                               "claim_start_date"))
            .unionByName(tally(pharmacy_claim, "pharmacy_claim", "dispensing_date",
                               "paid_date")))


def late_arrival_restatement(inputs: ValidityInputs, cutoff: str,
                             max_broadcast_codes: int = MAX_BROADCAST_CODES) -> DataFrame:
    """Validity groups whose line count changed because lines arrived after ``cutoff``.

    Both states come from one pass: each observation carries whether its
    line was ingested before the cutoff, and the group sums are taken with
    and without the late lines side by side.
    """
    stamp = ("ingest_datetime",)
    medical = align_lines(scan_input_medical(inputs.medical_claim, stamp).withColumn(
        "_early", ingested_before(cutoff)).drop(*stamp), inputs.calendar)
    pharmacy = align_lines(scan_input_pharmacy(inputs.pharmacy_claim, stamp).withColumn(
        "_early", ingested_before(cutoff)).drop(*stamp), inputs.calendar)
    group = (*OBSERVATION_KEYS, "_early")
    obs = field_observations(medical, pharmacy, FIELD_RULES, keep=group)
    codes = scan_code_sets(inputs.terminology, inputs.provider)
    weighted = classify(obs, codes, FIELD_RULES, group, max_broadcast_codes)
    w, st, is_early = F.col("weight"), F.col("mapping_status"), F.col("_early")
    zero = F.lit(0).cast("bigint")
    applicable = st != "not_applicable"
    sums = weighted.groupBy(*SERIES_KEYS, "year_month_int", "field_name").agg(
        F.sum(w).alias("lines_now"),
        F.sum(F.when(is_early, w).otherwise(zero)).alias("lines_at_cutoff"),
        F.sum(F.when(st == "valid", w).otherwise(zero)).alias("_valid_now"),
        F.sum(F.when(applicable, w).otherwise(zero)).alias("_app_now"),
        F.sum(F.when(is_early & (st == "valid"), w).otherwise(zero)).alias("_valid_then"),
        F.sum(F.when(is_early & applicable, w).otherwise(zero)).alias("_app_then"))
    return sums.where(F.col("lines_now") != F.col("lines_at_cutoff")).select(
        *SERIES_KEYS, "year_month_int", "field_name",
        F.col("lines_at_cutoff").cast("bigint").alias("lines_at_cutoff"),
        F.col("lines_now").cast("bigint").alias("lines_now"),
        ratio("_valid_then", "_app_then").alias("valid_rate_applicable_at_cutoff"),
        ratio("_valid_now", "_app_now").alias("valid_rate_applicable_now"))


def ingested_before(cutoff: str, column: str = "ingest_datetime"):
    """Whether a raw line was ingested before ``cutoff`` (a missing stamp counts as late)."""
    return F.coalesce(F.col(column) < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))


PROVIDER_GROUP = ("data_source", "billing_provider", "year_month_int", "year_month")


def provider_validity_monthly(inputs: ValidityInputs,
                              max_broadcast_codes: int = MAX_BROADCAST_CODES) -> DataFrame:
    """Code quality of dated medical lines per data source, billing provider and month.

    Sums the observations of all 17 medical fields by status, so feeds can
    route code fixes to the provider that submits the lines. The grouping
    combines map-side, so a provider that bills a large share of all lines
    reaches the shuffle as one partial row per task.
    """
    rules = tuple(r for r in FIELD_RULES if r.source == "medical")
    medical, _ = dated_lines(inputs, rules)
    lines = medical.withColumn("billing_provider", F.col("billing_npi"))
    obs = field_observations(lines, None, rules, keep=PROVIDER_GROUP)
    codes = scan_code_sets(inputs.terminology, inputs.provider)
    weighted = classify(obs, codes, rules, PROVIDER_GROUP, max_broadcast_codes)
    w, st = F.col("weight"), F.col("mapping_status")
    zero = F.lit(0).cast("bigint")
    sums = weighted.groupBy(*PROVIDER_GROUP).agg(
        F.sum(w).cast("bigint").alias("observations"),
        F.sum(F.when(st != "not_applicable", w).otherwise(zero)).cast("bigint")
        .alias("applicable_observations"),
        F.sum(F.when(st == "valid", w).otherwise(zero)).cast("bigint")
        .alias("valid_observations"),
        F.sum(F.when(st == "invalid", w).otherwise(zero)).cast("bigint")
        .alias("invalid_observations"),
        F.sum(F.when(st == "null", w).otherwise(zero)).cast("bigint")
        .alias("null_observations"))
    return sums.withColumn("valid_rate_applicable",
                           ratio("valid_observations", "applicable_observations"))


def series_spellings(member_months: DataFrame, core_claims: DataFrame) -> DataFrame:
    """How each series family is spelt in enrollment and in curated claims.

    A family is a data source with payer and plan compared NULL-as-''
    (``payer_key``, ``plan_key``); its spellings are the exact (payer, plan)
    values, which within a family differ only in NULL against ''. A family spelt more than
    one way (NULL in one feed, '' in another) is reported under each
    spelling by the monthly summary, with its rows repeated; this sizes that
    effect before anyone folds blank keys. One pass over each input, combined
    map-side per family.
    """
    def per_family(df: DataFrame, rows: str, spellings: str) -> DataFrame:
        keyed = df.select("data_source", "payer", "plan", blank_key("payer").alias("payer_k"),
                          blank_key("plan").alias("plan_k"),
                          F.struct(F.col("payer").isNull().alias("payer_null"),
                                   F.col("plan").isNull().alias("plan_null")).alias("_spelling"))
        return keyed.groupBy("data_source", "payer_k", "plan_k").agg(
            F.count(F.lit(1)).alias(rows),
            F.count_distinct("_spelling").alias(spellings),
            F.collect_set("_spelling").alias(f"_{spellings}"))

    keys = ["data_source", "payer_k", "plan_k"]
    mm = per_family(scan_member_months(member_months), "enrollment_rows",
                    "enrollment_spellings")
    cc = per_family(scan_core_claims(core_claims), "claim_lines", "claim_spellings")
    cond = None
    for k in keys:
        term = F.col(f"m.{k}").eqNullSafe(F.col(f"c.{k}"))
        cond = term if cond is None else cond & term
    joined = mm.alias("m").join(cc.alias("c"), cond, "full_outer")
    both = F.array_union(F.coalesce(F.col("m._enrollment_spellings"), F.array()),
                         F.coalesce(F.col("c._claim_spellings"), F.array()))
    zero = F.lit(0).cast("bigint")
    return joined.select(
        F.coalesce(F.col("m.data_source"), F.col("c.data_source")).alias("data_source"),
        F.coalesce(F.col("m.payer_k"), F.col("c.payer_k")).alias("payer_key"),
        F.coalesce(F.col("m.plan_k"), F.col("c.plan_k")).alias("plan_key"),
        F.coalesce(F.col("m.enrollment_rows"), zero).alias("enrollment_rows"),
        F.coalesce(F.col("c.claim_lines"), zero).alias("claim_lines"),
        F.coalesce(F.col("m.enrollment_spellings"), zero).alias("enrollment_spellings"),
        F.coalesce(F.col("c.claim_spellings"), zero).alias("claim_spellings"),
        F.size(both).cast("bigint").alias("spellings"))
