"""Contiguous shards of nearly equal size, from global prefix sums of row sizes.

Rows are put in order by range partitions. Each partition's total goes into a
running sum over partitions, which turns sums within a partition into global
ones; cutting those at equal targets gives the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from claimrecon.operators.sizing import materialize


def balanced_shards(rows: DataFrame, shards: int, size: str = "size", order: list[str] | None = None) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    A row belongs to the shard that its middle byte falls into, so a shard
    misses its equal share by at most one row's size at either end. ``order``
    (all columns by default) fixes which rows are neighbours; equal rows may
    trade places. ``size`` must be 1 or more. An empty input gives an empty result.
    """
    order = order or rows.columns
    ranged = rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    staged = materialize(ranged, "shards")
    totals = staged.groupBy("_part").agg(F.sum(size).alias("_bytes"), F.count("*").alias("_rows"))
    before = W.orderBy("_part").rowsBetween(W.unboundedPreceding, -1)  # one row per partition
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(W.orderBy("_part").rowsBetween(W.unboundedPreceding, W.unboundedFollowing)).alias("_total"))
    inside = W.partitionBy("_part").orderBy(*order).rowsBetween(W.unboundedPreceding, W.currentRow)
    placed = staged.withColumn("_to", F.sum(size).over(inside)).withColumn("_row", F.count("*").over(inside)).join(F.broadcast(offsets), "_part")
    middle = 2 * (F.col("_bytes_before") + F.col("_to")) - F.col(size)
    # Whole-number division: a rounded quotient could lift the last rows of a large input into a shard too many.
    shard = F.call_function("div", middle.cast("decimal(38,0)") * shards, (2 * F.col("_total")).cast("decimal(38,0)")).cast("int")
    placed = placed.withColumn("shard", shard).withColumn("_rank", F.col("_rows_before") + F.col("_row"))
    first = placed.groupBy("shard").agg(F.min("_rank").alias("_first"))  # one row per shard
    return placed.join(F.broadcast(first), "shard").select(*rows.columns, "shard", (F.col("_rank") - F.col("_first")).alias("slot"))


def text_size(text: Column) -> Column:
    """Bytes that a text takes in a shard file: its UTF-8 bytes and the line end; NULL has no text."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row of ``documents``, in order of doc_id.

    Only sizes and checksums are sorted, never texts. NULL texts have size 1;
    rows with a NULL doc_id come first; repeated rows each get a slot.
    """
    rows = documents.select(
        "doc_id", text_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return balanced_shards(rows, shards)


def write_shards(documents: DataFrame, assigned: DataFrame, path: str) -> None:
    """Write the texts of ``documents`` as one folder per shard under ``path``; ``path`` must not exist.

    ``assigned`` is what ``shard_documents`` returns, with unique doc_ids.
    Slots are kept as a column, so a shard can be read back in order.
    """
    placed = documents.select("doc_id", "text").join(assigned.select("doc_id", "shard", "slot"), "doc_id")
    placed.write.mode("errorifexists").partitionBy("shard").parquet(path)
