"""Data tests of the outputs and the input schema check.

A test returns the offending keys or a tally of violations; an empty or zero
result means the output passed. Each check is one aggregation over an
output, so only counts reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from claimrecon.schemas import REQUIRED_COLUMNS, SUMMARY_GRAIN, VALIDITY_GRAIN

SUMMARY_REQUIRED = ("data_source", "year_month_int", "year_month")
VALIDITY_REQUIRED = ("data_source", "year_month_int", "year_month", "field_name",
                     "claim_lines_total", "applicable_claim_lines", "valid_claim_lines",
                     "invalid_claim_lines", "null_claim_lines", "not_applicable_claim_lines")
BOUNDED_RATES = ("valid_rate", "invalid_rate", "null_rate", "not_applicable_rate",
                 "valid_rate_applicable")


def null_counts(df: DataFrame, columns: tuple[str, ...], table_name: str) -> DataFrame:
    """``(table_name, column_name, null_rows)`` for each column, in one pass over ``df``."""
    tallies = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
                      for c in columns])
    return tallies.select(F.lit(table_name).alias("table_name"), F.inline(pairs))


def check_not_null(tables: Mapping[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """NULL tallies of the required columns of each named table (zeros included)."""
    parts = [null_counts(df, cols, name) for name, (df, cols) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_grain(df: DataFrame, grain: tuple[str, ...], table_name: str,
                   all_keys: tuple[str, ...] = VALIDITY_GRAIN) -> DataFrame:
    """Grain values occurring more than once; NULL groups with NULL, '' apart."""
    dup = df.groupBy(*grain).agg(F.count(F.lit(1)).alias("row_count")).where(
        F.col("row_count") > 1)
    cols = [F.col(k) if k in grain else F.lit(None).cast("string").alias(k) for k in all_keys]
    return dup.select(F.lit(table_name).alias("table_name"), *cols, "row_count")


def check_unique_grain(tables: Mapping[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """Repeated keys of each named table, with how many rows share each."""
    parts = [repeated_grain(df, grain, name) for name, (df, grain) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rate_violation(df: DataFrame):
    """Predicate: some rate lies outside [0, 1]; a NULL rate never violates."""
    return F.exists(F.array(*BOUNDED_RATES), lambda rate: F.coalesce(~rate.between(0, 1), F.lit(False)))


def check_rate_bounds(validity: DataFrame) -> DataFrame:
    """One row: rows checked and rows with a rate outside [0, 1]."""
    return validity.agg(F.count(F.lit(1)).alias("rows_checked"),
                        F.count_if(rate_violation(validity)).alias("violations"))


def output_checks(summary: DataFrame, validity: DataFrame) -> DataFrame:
    """The sixteen declared data tests with their violation counts.

    Each output is read once: rows are grouped by the output's grain with
    per-group tallies of NULLs and rate violations, and one global pass over
    those groups yields every test of that output.
    """
    def tests(df: DataFrame, table: str, grain: tuple[str, ...], required: tuple[str, ...],
              rates: bool) -> DataFrame:
        tallies = [F.count(F.lit(1)).alias("_rows")]
        tallies += [F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in required]
        if rates:
            tallies.append(F.count_if(rate_violation(df)).alias("_rate"))
        per_key = df.groupBy(*grain).agg(*tallies)
        checks = [("unique_grain", F.count_if(F.col("_rows") > 1))]
        checks += [(f"not_null:{c}", F.sum(f"_null_{c}")) for c in required]
        if rates:
            checks.append(("rate_bounds", F.sum("_rate")))
        totals = per_key.agg(*[F.coalesce(expr, F.lit(0)).cast("bigint").alias(f"_{i}")
                               for i, (_, expr) in enumerate(checks)])
        pairs = F.array(*[F.struct(F.lit(name).alias("check_name"),
                                   F.col(f"_{i}").alias("violations"))
                          for i, (name, _) in enumerate(checks)])
        return totals.select(F.lit(table).alias("table_name"), F.inline(pairs))

    out = tests(summary, "monthly_summary", SUMMARY_GRAIN, SUMMARY_REQUIRED, rates=False)
    out = out.unionByName(tests(validity, "mapping_validity_monthly", VALIDITY_GRAIN,
                                VALIDITY_REQUIRED, rates=True))
    return out.withColumn("passed", F.col("violations") == 0)


INPUT_SCHEMA_CHECK_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("column_name", StringType()),
    StructField("present", BooleanType()), StructField("data_type", StringType())])


def input_schema_check(spark: SparkSession, tables: Mapping[str, DataFrame],
                       required: Mapping[str, tuple[str, ...]] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per required column of each input: present, and its Spark type.

    Reads only table schemas (file footers), never rows, so it can run
    before any job starts.
    """
    rows = []
    for table, columns in required.items():
        fields = {f.name: f.dataType.simpleString() for f in tables[table].schema.fields}
        for c in columns:
            rows.append((table, c, c in fields, fields.get(c)))
    return spark.createDataFrame(rows, INPUT_SCHEMA_CHECK_SCHEMA)
