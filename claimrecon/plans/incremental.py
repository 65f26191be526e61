"""Refreshing stored outputs after new or late input rows.

Mapping validity is additive: counts of a group are sums over its lines. A
refresh therefore reads only the claim rows ingested after the stored
table's high-water mark (a filter Parquet pushes into the scan), counts
them per group, and adds those counts to the stored ones. Groups that got
new lines carry the new run stamp; all others keep theirs. The new
high-water marks are stored in the same version folder as the rows and
become current in the same catalog switch, so a refresh stopped at any
point either happened completely or not at all, and rerunning it neither
loses nor double counts rows.

The monthly summary is not additive (distinct people and claims, the
enrollment join, the month span), and curated claims carry no ingest
stamp. Its version folder therefore holds a fingerprint of each series
family's input rows. A refresh takes new fingerprints in one pass and
recomputes only the families whose rows changed; rows whose values did not
change keep their earlier stamp.

Both outputs are stored in parts, validity by month and the summary by bucket
of series families. A refresh reads and writes the parts it touches only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from claimrecon.functions.metrics import STAMP_COLUMN, with_validity_rates
from claimrecon.operators.families import (
    FAMILY,
    family_bucket,
    family_fingerprints,
    in_families,
    outside_families,
)
from claimrecon.operators.sizing import materialize
from claimrecon.plans.summary import monthly_summary
from claimrecon.plans.validity import ValidityInputs, mapping_validity_monthly, validity_counts
from claimrecon.schemas import (
    MAPPING_VALIDITY_DDL,
    MONTHLY_SUMMARY_DDL,
    SERIES_KEYS,
    STATUS_COUNT_COLUMNS,
    VALIDITY_GRAIN,
    project_output,
)
from claimrecon.sources.parts import part_names, read_parts, replace_parts
from claimrecon.sources.scans import scan_core_claims, scan_member_months
from claimrecon.sources.sinks import (
    SUMMARY_TABLE,
    VALIDITY_TABLE,
    StoredTable,
    read_sidecar,
    read_version,
    stored_table,
)
from claimrecon.sources.tables import ClaimsTables

INGEST_COLUMN = "ingest_datetime"
HIGH_WATER = "high_water"
FINGERPRINTS = "fingerprints"
HIGH_WATER_SCHEMA = StructType([StructField("input_table", StringType()),
                                StructField("high_water", TimestampNTZType())])


def _null_safe_on(left: str, right: str, columns: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
                                       for c in columns])


def high_water_marks(spark: SparkSession, inputs: dict[str, DataFrame],
                     previous: dict[str, object] | None = None) -> DataFrame:
    """Largest ingest stamp per input, never moving back from ``previous``."""
    parts = [df.agg(F.max(INGEST_COLUMN).alias("_hw")).select(
        F.lit(name).alias("input_table"), F.col("_hw").cast("timestamp_ntz").alias(HIGH_WATER))
        for name, df in inputs.items()]
    marks = reduce(DataFrame.unionByName, parts)
    if previous:
        prior = spark.createDataFrame(list(previous.items()), HIGH_WATER_SCHEMA).withColumnRenamed(
            HIGH_WATER, "_prior")
        marks = marks.join(prior, "input_table", "left").select(
            "input_table", F.greatest(F.col(HIGH_WATER), F.col("_prior")).alias(HIGH_WATER))
    return marks


def build_validity_table(spark: SparkSession, inputs: ValidityInputs, run_at: str,
                         prefix: str | None = None,
                         database_location: str | None = None) -> StoredTable:
    """Full build of stored mapping validity, recording the ingest high-water marks."""
    result = mapping_validity_monthly(inputs.medical_claim, inputs.pharmacy_claim,
                                      inputs.calendar, inputs.terminology, inputs.provider,
                                      run_at)
    marks = high_water_marks(spark, {"medical_claim": inputs.medical_claim,
                                     "pharmacy_claim": inputs.pharmacy_claim})
    return replace_parts(result, VALIDITY_TABLE, F.col("year_month_int"), None, prefix, database_location, {HIGH_WATER: marks})


def refresh_validity_table(spark: SparkSession, inputs: ValidityInputs, run_at: str,
                           prefix: str | None = None,
                           database_location: str | None = None) -> StoredTable:
    """Add the claim rows ingested since the last build or refresh to stored validity.

    Builds the table in full when it does not exist yet or has no recorded
    high-water marks. With no new rows the stored table is left as it is.
    """
    stored = stored_table(spark, VALIDITY_TABLE, prefix)
    marks = None if stored is None else read_sidecar(spark, stored, HIGH_WATER)
    if stored is None or stored.pieces is None or marks is None:
        return build_validity_table(spark, inputs, run_at, prefix, database_location)
    previous = {r["input_table"]: r[HIGH_WATER] for r in marks.collect()}

    def newer(df: DataFrame, name: str) -> DataFrame:
        mark = previous.get(name)
        if mark is None:
            return df
        return df.where(F.col(INGEST_COLUMN) > F.lit(mark.isoformat(sep=" "))
                        .cast("timestamp_ntz"))

    fresh = {"medical_claim": newer(inputs.medical_claim, "medical_claim"),
             "pharmacy_claim": newer(inputs.pharmacy_claim, "pharmacy_claim")}
    if all(df.limit(1).count() == 0 for df in fresh.values()):
        return stored
    delta = materialize(validity_counts(ValidityInputs(
        fresh["medical_claim"], fresh["pharmacy_claim"], inputs.calendar, inputs.terminology, inputs.provider)), "new_counts")
    months = part_names(delta, F.col("year_month_int"))
    merged = merge_validity_counts(read_parts(spark, stored, months), delta, run_at)
    return replace_parts(merged, VALIDITY_TABLE, F.col("year_month_int"), months, prefix, database_location,
                         {HIGH_WATER: high_water_marks(spark, fresh, previous)})


def merge_validity_counts(current: DataFrame, delta: DataFrame, run_at: str) -> DataFrame:
    """Stored validity plus new counts per group; touched groups get ``run_at``.

    Groups match on the grain with NULL equal to NULL ('' stays apart).
    """
    keys = (*VALIDITY_GRAIN, "year_month")
    c, d = current.alias("c"), delta.alias("d")
    joined = c.join(d, _null_safe_on("c", "d", keys), "full_outer")
    touched = reduce(lambda a, b: a | b, [F.col(f"d.{k}").isNotNull() for k in
                                          STATUS_COUNT_COLUMNS])
    zero = F.lit(0).cast("bigint")
    merged = joined.select(
        *[F.coalesce(F.col(f"c.{k}"), F.col(f"d.{k}")).alias(k) for k in keys],
        *[(F.coalesce(F.col(f"c.{n}"), zero) + F.coalesce(F.col(f"d.{n}"), zero)).alias(n)
          for n in STATUS_COUNT_COLUMNS],
        F.when(touched, F.lit(run_at)).otherwise(F.col(f"c.{STAMP_COLUMN}"))
        .alias(STAMP_COLUMN))
    return project_output(with_validity_rates(merged), MAPPING_VALIDITY_DDL)


def merge_unchanged_stamps(current: DataFrame, fresh: DataFrame,
                           stamp: str = STAMP_COLUMN) -> DataFrame:
    """``fresh`` rows, keeping the stored stamp of every row that did not change.

    Rows match on all other columns with NULL equal to NULL; repeated rows
    match one for one (numbered within their identical group), so a
    multiset of rows is preserved. ``_unchanged`` tells whether a row matched.
    """
    values = tuple(c for c in fresh.columns if c != stamp)

    def numbered(df: DataFrame) -> DataFrame:
        w = Window.partitionBy(*values).orderBy(F.col(stamp))
        return df.withColumn("_copy", F.row_number().over(w))

    f, c = numbered(fresh).alias("f"), numbered(current).alias("c")
    cond = _null_safe_on("f", "c", (*values, "_copy"))
    joined = f.join(c, cond, "left")
    return joined.select(*[F.col(f"f.{v}").alias(v) for v in values],
                         F.coalesce(F.col(f"c.{stamp}"), F.col(f"f.{stamp}")).alias(stamp),
                         F.col("c._copy").isNotNull().alias("_unchanged"))


def summary_fingerprints(tables: ClaimsTables) -> DataFrame:
    """Fingerprints of what the monthly summary reads, per series family; the calendar's is a family of its own."""
    months = tables.calendar.select("full_date", "day", "year_month_int", "year_month", *[F.lit(None).cast("string").alias(c) for c in SERIES_KEYS])
    return family_fingerprints({"member_months": scan_member_months(tables.member_months),
                                "core_medical_claim": scan_core_claims(tables.core_medical_claim), "calendar": months})


def build_summary_table(spark: SparkSession, tables: ClaimsTables, run_at: str, prefix: str | None = None,
                        database_location: str | None = None) -> StoredTable:
    """Full build of the stored monthly summary, recording the fingerprints of its inputs."""
    fingerprints = materialize(summary_fingerprints(tables), "fingerprints")  # taken before the rows are read
    summary = monthly_summary(tables.member_months, tables.core_medical_claim, tables.calendar, run_at)
    return replace_parts(summary, SUMMARY_TABLE, family_bucket(), None, prefix, database_location, {FINGERPRINTS: fingerprints})


def changed_families(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Families whose fingerprint of some input is new, different or gone."""
    return current.subtract(earlier).union(earlier.subtract(current)).select("input_table", *FAMILY).distinct()


def refresh_summary_table(spark: SparkSession, tables: ClaimsTables, run_at: str,
                          prefix: str | None = None,
                          database_location: str | None = None) -> StoredTable:
    """Bring the stored monthly summary up to date with the current inputs.

    Only series families with new, changed or removed input rows are
    recomputed. Inserted and changed rows carry ``run_at``; unchanged rows
    keep their stamp; rows of months or series no longer produced disappear.
    Everything is recomputed if the calendar changed or the stored version has no
    fingerprints. When no input changed the stored table is not rewritten.
    """
    stored = stored_table(spark, SUMMARY_TABLE, prefix)
    if stored is None:
        return build_summary_table(spark, tables, run_at, prefix, database_location)
    fingerprints = materialize(summary_fingerprints(tables), "fingerprints")
    earlier = read_sidecar(spark, stored, FINGERPRINTS)
    changed = materialize(changed_families(fingerprints.limit(0) if earlier is None else earlier, fingerprints), "changed_families")
    if changed.isEmpty():
        return stored
    if stored.pieces is None or earlier is None or not changed.where("input_table = 'calendar'").isEmpty():
        buckets, current = None, read_version(spark, stored)
        kept, touched, enrollment, claims = current.limit(0), current, tables.member_months, tables.core_medical_claim
    else:
        families = changed.select(*FAMILY).distinct()
        buckets = part_names(families, family_bucket(payer="payer_k", plan="plan_k"))
        current = read_parts(spark, stored, buckets)
        kept, touched = outside_families(current, families), in_families(current, families)
        enrollment, claims = (in_families(df, families) for df in (tables.member_months, tables.core_medical_claim))
    fresh = monthly_summary(enrollment, claims, tables.calendar, run_at)
    merged = merge_unchanged_stamps(touched, fresh).select(*fresh.columns).unionByName(kept)
    return replace_parts(project_output(merged, MONTHLY_SUMMARY_DDL), SUMMARY_TABLE, family_bucket(), buckets, prefix,
                         database_location, {FINGERPRINTS: fingerprints})
