"""Mapping validity maintained continuously while claim lines arrive.

Medical and pharmacy lines are read as streams; calendar and code sets are
static and joined stream-to-static. Status counts are a streaming
aggregation per series, month and field with no watermark: a line for a
month long past still counts, because the state holds one row per group and
groups (series x month x field) do not grow with the number of lines. Each
micro-batch emits the groups it changed, with their new totals, and
``foreachBatch`` upserts them into the stored result table. Emitted totals
are absolute, so replaying a batch after a restart writes the same values
again: nothing is lost or counted twice. Progress and state live in the
checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from claimrecon.functions.metrics import run_stamp, with_validity_rates
from claimrecon.operators.periods import align_lines
from claimrecon.operators.rules import FIELD_RULES
from claimrecon.operators.sizing import adaptive_plans
from claimrecon.operators.validity import (
    MAX_BROADCAST_CODES,
    OBSERVATION_KEYS,
    classify,
    code_set_sizes,
    field_observations,
    status_counts,
    wanted_sets,
)
from claimrecon.schemas import MAPPING_VALIDITY_DDL, VALIDITY_GRAIN, project_output
from claimrecon.sources.parts import part_names, read_parts, replace_parts
from claimrecon.sources.scans import (
    listed_codes,
    scan_code_sets,
    scan_input_medical,
    scan_input_pharmacy,
)
from claimrecon.sources.sinks import VALIDITY_TABLE, stored_table


def read_claim_stream(spark: SparkSession, folder: str, schema: StructType,
                      files_per_trigger: int = 1) -> DataFrame:
    """Parquet files landing in ``folder``, oldest first, as a stream."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder))


def streaming_validity_counts(medical: DataFrame, pharmacy: DataFrame, calendar: DataFrame,
                              terminology: DataFrame, provider: DataFrame,
                              max_broadcast_codes: int = MAX_BROADCAST_CODES) -> DataFrame:
    """Running status counts per series, month and field over two claim streams."""
    med = align_lines(scan_input_medical(medical), calendar)
    rx = align_lines(scan_input_pharmacy(pharmacy), calendar)
    observations = field_observations(med, rx, FIELD_RULES)
    codes = scan_code_sets(terminology, provider)
    sizes = code_set_sizes(listed_codes(terminology, provider), wanted_sets(FIELD_RULES))
    weighted = classify(observations, codes, FIELD_RULES, OBSERVATION_KEYS, max_broadcast_codes,
                        sizes=sizes, pre_aggregate_large=False)
    return status_counts(weighted)


def upsert_validity(updates: DataFrame, run_at: str, prefix: str | None = None,
                    database_location: str | None = None) -> None:
    """Replace the stored rows of the updated groups; add new groups.

    Groups match on the grain with NULL equal to NULL. Only months with
    updates are read and written; they become current in one step.
    """
    spark = updates.sparkSession
    updates = updates.persist()
    try:
        if updates.limit(1).count() == 0:
            return
        fresh = project_output(run_stamp(with_validity_rates(updates), run_at),
                               MAPPING_VALIDITY_DDL)
        stored, months = stored_table(spark, VALIDITY_TABLE, prefix), None
        if stored is not None and stored.pieces is not None:
            months = part_names(updates, F.col("year_month_int"))
            keys = fresh.select(*[F.col(k).alias(f"_u_{k}") for k in VALIDITY_GRAIN])
            cond = reduce(lambda a, b: a & b,
                          [F.col(k).eqNullSafe(F.col(f"_u_{k}")) for k in VALIDITY_GRAIN])
            fresh = read_parts(spark, stored, months).join(keys, cond, "left_anti").unionByName(fresh)
        replace_parts(project_output(fresh, MAPPING_VALIDITY_DDL), VALIDITY_TABLE, F.col("year_month_int"), months, prefix, database_location)
    finally:
        updates.unpersist()


def start_validity_stream(spark: SparkSession, medical_folder: str, pharmacy_folder: str,
                          medical_schema: StructType, pharmacy_schema: StructType,
                          calendar: DataFrame, terminology: DataFrame, provider: DataFrame,
                          checkpoint: str, run_at: str, prefix: str | None = None,
                          files_per_trigger: int = 1, available_now: bool = False
                          ) -> StreamingQuery:
    """Start the continuous validity job; the stored table is its sink.

    With ``available_now`` the query consumes what has landed and stops.
    """
    counts = streaming_validity_counts(
        read_claim_stream(spark, medical_folder, medical_schema, files_per_trigger),
        read_claim_stream(spark, pharmacy_folder, pharmacy_schema, files_per_trigger),
        calendar, terminology, provider)

    def store(batch: DataFrame, _batch_id: int) -> None:
        with adaptive_plans(batch.sparkSession):
            upsert_validity(batch, run_at, prefix)

    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(store))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
