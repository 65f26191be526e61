"""Each checked field accepts codes of its own code set only. All codes are made up."""

from __future__ import annotations

from builders import MEDICAL, PHARMACY, PROVIDER, TERMINOLOGY, calendar, medical_line, pharmacy_line
from claimrecon.plans.validity import mapping_validity_monthly

OWN_SET = {
    "drg_code": "ms_drg", "revenue_center_code": "revenue_center", "hcpcs_code": "hcpcs_level_2",
    "diagnosis_code_1": "icd_10_cm", "diagnosis_code_2": "icd_10_cm", "diagnosis_code_3": "icd_10_cm",
    "procedure_code_1": "icd_10_pcs", "procedure_code_2": "icd_10_pcs", "procedure_code_3": "icd_10_pcs",
    "discharge_disposition_code": "discharge_disposition", "admit_source_code": "admit_source",
    "admit_type_code": "admit_type", "bill_type_code": "bill_type", "place_of_service_code": "place_of_service",
    "rendering_npi": "provider", "billing_npi": "provider", "facility_npi": "provider", "ndc_code": "ndc",
}


def test_only_the_own_code_set_counts(spark):
    sets = sorted(set(OWN_SET.values()))
    listed = spark.createDataFrame([(name, f"in {name}") for name in sets if name != "provider"], TERMINOLOGY)
    providers = spark.createDataFrame([("in provider",)], PROVIDER)
    medical = [field for field in OWN_SET if field != "ndc_code"]
    # One line per code set: every field carries that set's code, so exactly one line is valid per field.
    lines = [medical_line(line_date="2024-01-05", drg_code_type="ms-drg", **{field: f"in {name}" for field in medical}) for name in sets]
    drugs = [pharmacy_line("2024-01-05", None, f"in {name}") for name in sets]
    rows = mapping_validity_monthly(
        spark.createDataFrame(lines, MEDICAL), spark.createDataFrame(drugs, PHARMACY), calendar(spark, "2024-01-01", "2024-01-31"), listed, providers).collect()
    assert {r["field_name"]: (r["valid_claim_lines"], r["invalid_claim_lines"]) for r in rows} == dict.fromkeys(OWN_SET, (1, len(sets) - 1))
    # One series per field, whose only line carries that field's own code.
    own = [medical_line(data_source=field, line_date="2024-01-05", drg_code_type="ms-drg", **{field: f"in {OWN_SET[field]}"}) for field in medical]
    found = mapping_validity_monthly(
        spark.createDataFrame(own, MEDICAL), spark.createDataFrame([], PHARMACY), calendar(spark, "2024-01-01", "2024-01-31"), listed, providers)
    assert sorted(tuple(r) for r in found.where("valid_claim_lines = 1").select("data_source", "field_name").collect()) == sorted((f, f) for f in medical)


def test_empty_codes_count_alike_in_small_and_large_sets(spark):
    """A set that lists '' twice makes each line without a code count twice, however the set is looked up."""
    listed = spark.createDataFrame([("icd_10_cm", ""), ("icd_10_cm", ""), ("icd_10_cm", "A")], TERMINOLOGY)
    lines = spark.createDataFrame([medical_line(line_date="2024-01-05", diagnosis_code_1=code) for code in ("", None, "A", "B")], MEDICAL)
    for bound in (0, 1_000_000):
        found = mapping_validity_monthly(lines, spark.createDataFrame([], PHARMACY), calendar(spark, "2024-01-01", "2024-01-31"), listed,
                                         spark.createDataFrame([], PROVIDER), max_broadcast_codes=bound).where("field_name = 'diagnosis_code_1'").first()
        assert (found["null_claim_lines"], found["valid_claim_lines"], found["invalid_claim_lines"]) == (3, 1, 1)
