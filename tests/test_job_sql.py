"""Packaged jobs against SQL written from their definitions, over whole tables with odd rows."""

from __future__ import annotations

import os
from importlib import resources

import pytest
from compare import diff_multisets
from conftest import duck_over

from claimrecon import jobs

JOBS = ("raw_core_reconciliation", "completed_paid_monthly", "enrollment_roll_forward", "enrollment_claim_overlap",
        "code_corrections", "unmatched_claim_causes", "code_mix_drift")


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_job_equals_its_sql(spark, data_root, name, tables):
    folder = os.path.join(data_root, tables)
    expected = duck_over(folder).execute(resources.files("claimrecon.plans").joinpath(f"{name}.sql").read_text()).df()
    assert len(expected)
    assert not diff_multisets(getattr(jobs, name)(spark, folder).toPandas(), expected, digits=8)
