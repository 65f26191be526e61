"""Rebuild both monthly outputs as stored tables.

The two builds read different inputs and share nothing, so either may run
first. Each table is written to a new copy and switched only after its
write succeeds (see ``claimrecon.sources.sinks``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from claimrecon.functions.metrics import default_run_at
from claimrecon.plans.incremental import build_summary_table, build_validity_table
from claimrecon.plans.validity import ValidityInputs
from claimrecon.sources.sinks import StoredTable, read_version
from claimrecon.sources.tables import ClaimsTables

BUILD_REPORT_SCHEMA = StructType([
    StructField("schema_name", StringType()), StructField("table_name", StringType()),
    StructField("row_count", LongType())])


def reconciliation_build(spark: SparkSession, tables: ClaimsTables, run_at: str | None = None,
                         prefix: str | None = None,
                         database_location: str | None = None) -> DataFrame:
    """Build and store both outputs with one run stamp; report rows stored per table.

    Row counts are read from the stored copies, so the report states what a
    reader of the tables will see.
    """
    stamp = run_at if run_at is not None else default_run_at()
    inputs = ValidityInputs(tables.medical_claim, tables.pharmacy_claim, tables.calendar,
                            tables.terminology, tables.provider)
    stored: list[StoredTable] = [
        build_summary_table(spark, tables, stamp, prefix, database_location),
        build_validity_table(spark, inputs, stamp, prefix, database_location),
    ]
    report = [(t.schema_name, t.table_name, read_version(spark, t).count()) for t in stored]
    return spark.createDataFrame(report, BUILD_REPORT_SCHEMA)
