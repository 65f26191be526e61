"""Fixed parameters of the packaged jobs.

A scheduled job passes its own run stamp; the packaged jobs use a fixed one
so that repeated runs over the same inputs give identical rows.
"""

JOB_RUN_AT = "2025-01-01 00:00:00+00:00"

# Payer selection of the packaged series filter: the missing payer and one named payer.
JOB_PAYER_SELECTION = (None, "state medicaid mco")

# Ingest cutoff of the packaged late-arrival restatement.
JOB_LATE_CUTOFF = "2024-01-01 00:00:00"

# Month as of which the packaged completion of paid amounts looks at payments.
JOB_VALUATION_MONTH = 202412

# Times the usual spread at which the packaged review calls a month an outlier.
JOB_OUTLIER_THRESHOLD = 5
