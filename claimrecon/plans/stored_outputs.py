"""Working with the two stored outputs: what their columns mean, and which rows may be shared."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimrecon.operators.checks import SUMMARY_REQUIRED, VALIDITY_REQUIRED, rate_violation
from claimrecon.schemas import SERIES_KEYS, SUMMARY_GRAIN, VALIDITY_GRAIN
from claimrecon.sources.sinks import (
    SUMMARY_TABLE,
    VALIDITY_TABLE,
    read_result_table,
    read_version,
    result_schema,
    write_result_table,
)

OUTPUT_TABLES = (SUMMARY_TABLE, VALIDITY_TABLE)
DICTIONARY = "table_name string, position int, column_name string, data_type string, description string"


def output_data_dictionary(spark: SparkSession, prefix: str | None = None) -> DataFrame:
    """Every column of both stored outputs with its place, type and description, as the catalog has them."""
    rows = []
    for table in OUTPUT_TABLES:
        columns = spark.catalog.listColumns(f"{result_schema(prefix)}.{table}")
        rows += [(table, place, c.name, c.dataType, c.description) for place, c in enumerate(columns, 1)]
    return spark.createDataFrame(rows, DICTIONARY)


def failed_checks(df: DataFrame, grain: tuple[str, ...], required: tuple[str, ...], rates: bool) -> DataFrame:
    """``df`` with ``failed_checks``: the names of the data tests that each row fails, in order, '' for none."""
    tests = {f"not_null:{c}": F.col(c).isNull() for c in required}
    tests["unique_grain"] = F.count(F.lit(1)).over(Window.partitionBy(*grain)) > 1
    if rates:
        tests["rate_bounds"] = rate_violation(df)
    return df.withColumn("failed_checks", F.concat_ws(",", *[F.when(tests[name], name) for name in sorted(tests)]))


def output_quarantine(spark: SparkSession, prefix: str | None = None) -> DataFrame:
    """Split both stored outputs by the data tests of ``output_checks``; count rows per series and failed tests.

    Rows that pass are stored in ``<table>_clean``, all others with the names
    of the tests they fail in ``<table>_quarantine``. The outputs themselves stay
    as they are. All rows of a repeated key fail.
    """
    counts = []
    for table, grain, required in ((SUMMARY_TABLE, SUMMARY_GRAIN, SUMMARY_REQUIRED),
                                   (VALIDITY_TABLE, VALIDITY_GRAIN, VALIDITY_REQUIRED)):
        checked = failed_checks(read_result_table(spark, table, prefix), grain, required, rates=table == VALIDITY_TABLE)
        clean = write_result_table(checked.where("failed_checks = ''").drop("failed_checks"), f"{table}_clean", prefix,
                                   description=f"Rows of {table} that pass every data test")
        failing = write_result_table(checked.where("failed_checks <> ''"), f"{table}_quarantine", prefix,
                                     description=f"Rows of {table} that fail a data test, with the names of the tests")
        stored = read_version(spark, clean).withColumn("failed_checks", F.lit("")).unionByName(read_version(spark, failing))
        counts.append(stored.groupBy(F.lit(table).alias("table_name"), *SERIES_KEYS, "failed_checks").agg(
            F.count(F.lit(1)).alias("row_count")))
    return reduce(DataFrame.unionByName, counts)
