"""Mapping validity per series, month and checked field.

For 17 medical fields and the pharmacy drug code, counts how many dated
claim lines carry a valid, invalid, missing or inapplicable code, and five
rates. Lines are read from the raw (input-layer) claim tables and are not
filtered by enrollment; there is no gap filling.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimrecon.functions.metrics import run_stamp, with_validity_rates
from claimrecon.operators.periods import align_lines
from claimrecon.operators.rules import FIELD_RULES, MEDICAL, PHARMACY, FieldRule
from claimrecon.operators.validity import (
    MAX_BROADCAST_CODES,
    OBSERVATION_KEYS,
    classify,
    code_set_sizes,
    field_observations,
    status_counts,
    wanted_sets,
)
from claimrecon.schemas import MAPPING_VALIDITY_DDL, project_output
from claimrecon.sources.scans import (
    listed_codes,
    scan_code_sets,
    scan_input_medical,
    scan_input_pharmacy,
)


@dataclass(frozen=True)
class ValidityInputs:
    """Raw inputs of mapping validity."""

    medical_claim: DataFrame | None
    pharmacy_claim: DataFrame | None
    calendar: DataFrame
    terminology: DataFrame
    provider: DataFrame


def dated_lines(inputs: ValidityInputs, rules: tuple[FieldRule, ...]
                ) -> tuple[DataFrame | None, DataFrame | None]:
    """Scanned medical and pharmacy lines with their calendar month; undated lines drop."""
    medical = pharmacy = None
    if any(r.source == MEDICAL for r in rules) and inputs.medical_claim is not None:
        medical = align_lines(scan_input_medical(inputs.medical_claim), inputs.calendar)
    if any(r.source == PHARMACY for r in rules) and inputs.pharmacy_claim is not None:
        pharmacy = align_lines(scan_input_pharmacy(inputs.pharmacy_claim),
                               inputs.calendar)
    return medical, pharmacy


def weighted_statuses(inputs: ValidityInputs, rules: tuple[FieldRule, ...] = FIELD_RULES,
                      dedupe_code_sets: bool = False,
                      max_broadcast_codes: int = MAX_BROADCAST_CODES,
                      keep_code: bool = False, pre_aggregate_large: bool = True) -> DataFrame:
    """Classified observations of dated lines, with weights (see ``classify``)."""
    medical, pharmacy = dated_lines(inputs, rules)
    observations = field_observations(medical, pharmacy, rules)
    codes = scan_code_sets(inputs.terminology, inputs.provider, dedupe=dedupe_code_sets)
    sizes = code_set_sizes(listed_codes(inputs.terminology, inputs.provider), wanted_sets(rules))
    return classify(observations, codes, rules, OBSERVATION_KEYS, max_broadcast_codes,
                    keep_code=keep_code, sizes=sizes, pre_aggregate_large=pre_aggregate_large)


def validity_counts(inputs: ValidityInputs, rules: tuple[FieldRule, ...] = FIELD_RULES,
                    dedupe_code_sets: bool = False,
                    max_broadcast_codes: int = MAX_BROADCAST_CODES) -> DataFrame:
    """The six status counts per series, month and field (before rates)."""
    return status_counts(weighted_statuses(inputs, rules, dedupe_code_sets,
                                           max_broadcast_codes))


def mapping_validity_monthly(medical_claim: DataFrame, pharmacy_claim: DataFrame,
                             calendar: DataFrame, terminology: DataFrame, provider: DataFrame,
                             run_at: str | None = None, dedupe_code_sets: bool = False,
                             max_broadcast_codes: int = MAX_BROADCAST_CODES) -> DataFrame:
    """The published mapping validity result, 18 columns.

    ``dedupe_code_sets=True`` treats each code set as a set, so a code listed
    several times no longer multiplies the lines that carry it.
    """
    inputs = ValidityInputs(medical_claim, pharmacy_claim, calendar, terminology, provider)
    counts = validity_counts(inputs, FIELD_RULES, dedupe_code_sets, max_broadcast_codes)
    return project_output(run_stamp(with_validity_rates(counts), run_at), MAPPING_VALIDITY_DDL)
