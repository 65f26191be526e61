"""The field checks of mapping validity, as data.

Each rule names a checked field, the table it is read from, the claim type
it is gated on (None: applies to every line) and the code set a valid value
must be listed in. ``drg_code`` has no single set: its ``drg_code_type``
names the set, see ``DRG_CODE_SETS``.
"""

from __future__ import annotations

from dataclasses import dataclass

MEDICAL = "medical"
PHARMACY = "pharmacy"

INSTITUTIONAL = "institutional"
PROFESSIONAL = "professional"

# DRG type value on the claim line -> code set that lists valid codes of that type.
DRG_CODE_SETS = {"ms-drg": "ms_drg", "apr-drg": "apr_drg"}


@dataclass(frozen=True)
class FieldRule:
    field_name: str
    source: str
    required_claim_type: str | None
    code_set: str | None  # None: chosen per line by the DRG type


# The 18 checked fields: field, source table, claim type it applies to, code set.
FIELD_RULES: tuple[FieldRule, ...] = (
    FieldRule("drg_code", MEDICAL, INSTITUTIONAL, None),
    FieldRule("revenue_center_code", MEDICAL, INSTITUTIONAL, "revenue_center"),
    FieldRule("hcpcs_code", MEDICAL, None, "hcpcs_level_2"),
    FieldRule("diagnosis_code_1", MEDICAL, None, "icd_10_cm"),
    FieldRule("diagnosis_code_2", MEDICAL, None, "icd_10_cm"),
    FieldRule("diagnosis_code_3", MEDICAL, None, "icd_10_cm"),
    FieldRule("procedure_code_1", MEDICAL, INSTITUTIONAL, "icd_10_pcs"),
    FieldRule("procedure_code_2", MEDICAL, INSTITUTIONAL, "icd_10_pcs"),
    FieldRule("procedure_code_3", MEDICAL, INSTITUTIONAL, "icd_10_pcs"),
    FieldRule("discharge_disposition_code", MEDICAL, INSTITUTIONAL, "discharge_disposition"),
    FieldRule("admit_source_code", MEDICAL, INSTITUTIONAL, "admit_source"),
    FieldRule("admit_type_code", MEDICAL, INSTITUTIONAL, "admit_type"),
    FieldRule("bill_type_code", MEDICAL, INSTITUTIONAL, "bill_type"),
    FieldRule("place_of_service_code", MEDICAL, PROFESSIONAL, "place_of_service"),
    FieldRule("rendering_npi", MEDICAL, None, "provider"),
    FieldRule("billing_npi", MEDICAL, None, "provider"),
    FieldRule("facility_npi", MEDICAL, None, "provider"),
    FieldRule("ndc_code", PHARMACY, None, "ndc"),
)

RULES_BY_FIELD = {r.field_name: r for r in FIELD_RULES}


def rules_for(fields: list[str] | tuple[str, ...] | None) -> tuple[FieldRule, ...]:
    """The rules of the named fields, in rule order; all rules when ``fields`` is None."""
    if fields is None:
        return FIELD_RULES
    unknown = set(fields) - set(RULES_BY_FIELD)
    if unknown:
        raise KeyError(f"unknown checked fields: {sorted(unknown)}")
    return tuple(r for r in FIELD_RULES if r.field_name in set(fields))
