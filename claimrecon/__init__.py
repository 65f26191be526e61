"""Claims reconciliation on Spark.

Two monthly jobs over enrollment, medical and pharmacy claim tables:

* ``monthly_summary`` reconciles enrollment with claims: member months,
  members, claims, lines, paid and four ratios per data source, payer, plan
  and month, gap months included.
* ``mapping_validity_monthly`` measures coded-field quality: per series,
  month and field, how many lines carry a valid, invalid, missing or
  inapplicable code.

Both are plain DataFrame functions; see ``claimrecon.plans``.
"""

from claimrecon.plans.summary import monthly_summary

__all__ = ["monthly_summary"]
