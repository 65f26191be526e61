"""Command line: rebuild, refresh, test or export the two monthly outputs.

    python -m claimrecon build   --input FOLDER [--run-at STAMP] [--prefix P]
    python -m claimrecon refresh --input FOLDER [--run-at STAMP] [--prefix P]
    python -m claimrecon check   --input FOLDER
    python -m claimrecon check   --stored [--prefix P]
    python -m claimrecon export  --input FOLDER --output FOLDER

FOLDER holds the input tables as ``<table>.parquet``. ``check --stored`` tests
the outputs as they were last stored instead of computing them anew. Session settings
(master, shuffle partitions, ``spark.checkpoint.dir``, warehouse) come from
``spark-submit`` or ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from claimrecon.functions.metrics import default_run_at
from claimrecon.operators.checks import output_checks
from claimrecon.plans.build import reconciliation_build
from claimrecon.plans.incremental import refresh_summary_table, refresh_validity_table
from claimrecon.plans.summary import monthly_summary
from claimrecon.plans.validity import ValidityInputs, mapping_validity_monthly
from claimrecon.sources.sinks import (
    SUMMARY_TABLE,
    VALIDITY_TABLE,
    export_result_csv,
    read_result_table,
)
from claimrecon.sources.tables import ClaimsTables


def passed(results: DataFrame) -> int:
    """Show the outcome of the data tests; the exit code is 1 if one failed."""
    rows = results.collect()  # one per test
    for row in rows:
        print(*row, sep="\t")
    return int(not all(row["passed"] for row in rows))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="claimrecon", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=("build", "refresh", "check", "export"))
    parser.add_argument("--input", help="folder holding <table>.parquet")
    parser.add_argument("--stored", action="store_true", help="check the stored outputs")
    parser.add_argument("--run-at", default=None, help="run stamp; default: now, in UTC")
    parser.add_argument("--prefix", default=None, help="schema prefix: <prefix>_data_quality")
    parser.add_argument("--output", default=None, help="export folder (must not exist)")
    args = parser.parse_args(argv)
    from_store = args.command == "check" and args.stored
    if not args.input and not from_store:
        parser.error("--input is needed")

    spark = SparkSession.builder.appName(f"claimrecon-{args.command}").getOrCreate()
    if from_store:
        return passed(output_checks(*[read_result_table(spark, table, args.prefix) for table in (SUMMARY_TABLE, VALIDITY_TABLE)]))
    tables = ClaimsTables(spark, args.input)
    run_at = args.run_at or default_run_at()
    if args.command == "build":
        reconciliation_build(spark, tables, run_at, args.prefix).show(truncate=False)
    elif args.command == "refresh":
        inputs = ValidityInputs(tables.medical_claim, tables.pharmacy_claim, tables.calendar,
                                tables.terminology, tables.provider)
        for stored in (refresh_summary_table(spark, tables, run_at, args.prefix),
                       refresh_validity_table(spark, inputs, run_at, args.prefix)):
            print(f"{stored.qualified} -> {stored.location}")
    elif args.command == "check":
        summary = monthly_summary(tables.member_months, tables.core_medical_claim,
                                  tables.calendar, run_at)
        validity = mapping_validity_monthly(tables.medical_claim, tables.pharmacy_claim,
                                            tables.calendar, tables.terminology,
                                            tables.provider, run_at)
        return passed(output_checks(summary, validity))
    else:
        if not args.output:
            parser.error("export needs --output")
        validity = mapping_validity_monthly(tables.medical_claim, tables.pharmacy_claim,
                                            tables.calendar, tables.terminology,
                                            tables.provider, run_at)
        summary = monthly_summary(tables.member_months, tables.core_medical_claim,
                                  tables.calendar, run_at)
        export_result_csv(summary, f"{args.output.rstrip('/')}/monthly_summary")
        export_result_csv(validity, f"{args.output.rstrip('/')}/mapping_validity_monthly")
    return 0


if __name__ == "__main__":
    sys.exit(main())
