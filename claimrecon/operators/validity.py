"""Mapping validity: field observations, code lookup and status counts.

Every dated claim line yields one observation per checked field: the series
keys, month, field, whether the field applies to the line's claim type, the
code set to look in and the code. A code is valid when it is listed in that
set, exactly as written. A set that lists a code n times makes each matching
observation count n times (a plain lookup join would), whatever its status.

Execution plan. The 17 medical fields are unpivoted from a single scan with
``inline``. Code sets are reference data, but some (provider registries,
drug lists) can grow large, so sets are sized first: sets that fit under a
row bound are broadcast and classified map-side, and only series-month-field
partial counts are shuffled. Larger sets take a shuffle path: observations
are first counted per code within each group (which collapses hot codes such
as a dominant billing provider or NULL), and only those counts are joined to
the code list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrecon.functions.columns import field_applicability, mapping_status
from claimrecon.operators.rules import (
    DRG_CODE_SETS,
    FieldRule,
    MEDICAL,
    PHARMACY,
)
from claimrecon.schemas import SERIES_KEYS

# Code-set rows that may be broadcast to every task (about 50 MB of short strings).
MAX_BROADCAST_CODES = 1_000_000

OBSERVATION_KEYS = (*SERIES_KEYS, "year_month_int", "year_month")


def _code_set_column(rule: FieldRule) -> Column:
    if rule.code_set is not None:
        return F.lit(rule.code_set)
    chooser = None
    for type_value, code_set in DRG_CODE_SETS.items():
        cond = F.col("drg_code_type") == F.lit(type_value)
        chooser = F.when(cond, F.lit(code_set)) if chooser is None else chooser.when(
            cond, F.lit(code_set))
    return chooser


def _observation_struct(rule: FieldRule) -> Column:
    return F.struct(
        F.lit(rule.field_name).alias("field_name"),
        field_applicability("claim_type", rule.required_claim_type).alias("applicable"),
        _code_set_column(rule).cast("string").alias("code_set"),
        F.col(rule.field_name).cast("string").alias("code"))


def unpivot_fields(lines: DataFrame, rules: tuple[FieldRule, ...],
                   keep: tuple[str, ...] = OBSERVATION_KEYS) -> DataFrame:
    """One row per line and rule: ``keep`` columns plus field, applicability, set and code.

    ``inline`` over an array of structs keeps NULL codes (SQL UNPIVOT would
    drop them) and reads each line once for all fields.
    """
    if not rules:
        raise ValueError("no field rules given")
    if len(rules) == 1:
        s = _observation_struct(rules[0])
        return lines.select(*keep, s.alias("_o")).select(*keep, "_o.*")
    return lines.select(*keep, F.inline(F.array(*[_observation_struct(r) for r in rules])))


def field_observations(medical_lines: DataFrame | None, pharmacy_lines: DataFrame | None,
                       rules: tuple[FieldRule, ...],
                       keep: tuple[str, ...] = OBSERVATION_KEYS) -> DataFrame:
    """Observations of the given rules from medical and pharmacy lines, unioned."""
    parts = []
    medical_rules = tuple(r for r in rules if r.source == MEDICAL)
    pharmacy_rules = tuple(r for r in rules if r.source == PHARMACY)
    if medical_rules and medical_lines is not None:
        parts.append(unpivot_fields(medical_lines, medical_rules, keep))
    if pharmacy_rules and pharmacy_lines is not None:
        rx = pharmacy_lines.withColumn("claim_type", F.lit(None).cast("string"))
        parts.append(unpivot_fields(rx, pharmacy_rules, keep))
    if not parts:
        raise ValueError("no observations: the rules need lines that were not given")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def code_set_sizes(listed: DataFrame, wanted: set[str]) -> dict[str, int]:
    """Rows per wanted code set, collected as one small row per set.

    ``listed`` may be the raw listing ``(code_set, code)`` or the counted list;
    raw rows bound the distinct codes from above, so either is a safe size.
    """
    return {r["code_set"]: r["rows"] for r in
            listed.where(F.col("code_set").isin(sorted(wanted)))
            .groupBy("code_set").agg(F.count(F.lit(1)).alias("rows")).collect()}


def split_code_sets(code_counts: DataFrame, wanted: set[str],
                    max_broadcast_codes: int = MAX_BROADCAST_CODES,
                    sizes: dict[str, int] | None = None) -> tuple[list[str], list[str]]:
    """Split the wanted sets into (broadcast, shuffled) by their row counts.

    Sets are taken smallest first until the broadcast bound would be
    exceeded; the rest are looked up with a shuffle.
    """
    if sizes is None:
        sizes = code_set_sizes(code_counts, wanted)
    sizes = {k: v for k, v in sizes.items() if k in wanted}
    small, large, total = [], [], 0
    for name in sorted(sizes, key=lambda n: (sizes[n], n)):
        if total + sizes[name] <= max_broadcast_codes:
            small.append(name)
            total += sizes[name]
        else:
            large.append(name)
    return small, large


def wanted_sets(rules: tuple[FieldRule, ...]) -> set[str]:
    out: set[str] = set()
    for r in rules:
        out.update(DRG_CODE_SETS.values() if r.code_set is None else {r.code_set})
    return out


def classify(observations: DataFrame, code_counts: DataFrame, rules: tuple[FieldRule, ...],
             group: tuple[str, ...] = OBSERVATION_KEYS,
             max_broadcast_codes: int = MAX_BROADCAST_CODES,
             keep_code: bool = False, sizes: dict[str, int] | None = None,
             pre_aggregate_large: bool = True) -> DataFrame:
    """Weighted statuses: ``group``, ``field_name``, ``mapping_status``, ``weight``.

    ``weight`` is how many observations a row stands for (code-set listings
    included). Rows may be pre-aggregated; sum ``weight`` to count. Small
    code sets are always broadcast. With
    ``keep_code`` the code value is carried as ``code``. ``sizes`` (rows per
    code set) may be given to skip sizing the sets again. A stream cannot
    aggregate before its lookup, so ``pre_aggregate_large=False`` joins
    large sets row by row (a shuffled stream-static join) instead.
    """
    wanted = wanted_sets(rules)
    if sizes is None:
        sizes = code_set_sizes(code_counts, wanted)
    small, large = split_code_sets(code_counts, wanted, max_broadcast_codes, sizes)
    key = ["code_set", "code"]
    # An empty code listed in a large set is looked up here too: at most one row per set, and
    # the many lines without a code need no shuffle.
    small_codes = code_counts.where(F.col("code_set").isin(small) | (F.col("code") == "")).select(
        *key, F.col("n").alias("_n_small"))
    obs = observations.join(F.broadcast(small_codes), key, "left")
    code_cols = ("code",) if keep_code else ()
    if not large:
        return obs.select(
            *group, "field_name", *code_cols,
            mapping_status(F.col("applicable"), F.col("code"),
                           F.col("_n_small").isNotNull()).alias("mapping_status"),
            F.coalesce(F.col("_n_small"), F.lit(1).cast("bigint")).alias("weight"))

    pending = F.coalesce(F.col("code_set").isin(large) & (F.col("code") != ""), F.lit(False))
    resolved_status = mapping_status(F.col("applicable"), F.col("code"),
                                     F.col("_n_small").isNotNull())
    # Rows that need no lookup get a key of their group's own, which matches nothing
    # and spreads them over all tasks; a NULL key would gather them in one.
    elsewhere = F.concat(F.lit("\0"), F.xxhash64(*group, "field_name").cast("string"))
    pre = obs.select(
        *group, "field_name", *code_cols, "applicable",
        F.when(pending, F.col("code_set")).otherwise("").alias("_lk_set"),
        F.when(pending, F.col("code")).otherwise(elsewhere).alias("_lk_code"),
        F.when(~pending, resolved_status).alias("mapping_status"),
        F.when(~pending, F.coalesce(F.col("_n_small"), F.lit(1).cast("bigint")))
        .otherwise(F.lit(1).cast("bigint")).alias("weight"),
    )
    if pre_aggregate_large:
        pre = pre.groupBy(*pre.drop("weight").columns).agg(F.sum("weight").alias("weight"))
    large_codes = code_counts.where(F.col("code_set").isin(large)).select(
        F.col("code_set").alias("_lk_set"), F.col("code").alias("_lk_code"),
        F.col("n").alias("_n_large"))
    looked = pre.join(large_codes, ["_lk_set", "_lk_code"], "left")
    return looked.select(
        *group, "field_name", *code_cols,
        F.coalesce(F.col("mapping_status"),
                   mapping_status(F.col("applicable"), F.col("_lk_code"),
                                  F.col("_n_large").isNotNull())).alias("mapping_status"),
        (F.col("weight") * F.coalesce(F.col("_n_large"), F.lit(1).cast("bigint")))
        .alias("weight"))


def status_counts(weighted: DataFrame, group: tuple[str, ...] = OBSERVATION_KEYS) -> DataFrame:
    """Total, applicable and per-status counts per group and field."""
    w = F.col("weight")
    zero = F.lit(0).cast("bigint")
    st = F.col("mapping_status")
    return weighted.groupBy(*group, "field_name").agg(
        F.sum(w).cast("bigint").alias("claim_lines_total"),
        F.sum(F.when(st != "not_applicable", w).otherwise(zero)).cast("bigint")
        .alias("applicable_claim_lines"),
        F.sum(F.when(st == "valid", w).otherwise(zero)).cast("bigint").alias("valid_claim_lines"),
        F.sum(F.when(st == "invalid", w).otherwise(zero)).cast("bigint")
        .alias("invalid_claim_lines"),
        F.sum(F.when(st == "null", w).otherwise(zero)).cast("bigint").alias("null_claim_lines"),
        F.sum(F.when(st == "not_applicable", w).otherwise(zero)).cast("bigint")
        .alias("not_applicable_claim_lines"))


def expand_weights(weighted: DataFrame) -> DataFrame:
    """One row per observation: repeat each weighted row ``weight`` times.

    Meant for rows classified one by one (``pre_aggregate_large=False``),
    whose weight is how often a code is listed, a small number.
    """
    cols = [c for c in weighted.columns if c != "weight"]
    return weighted.select(*cols, F.explode(F.sequence(F.lit(1).cast("bigint"),
                                                       F.col("weight"))).alias("_copy")).drop(
        "_copy")
