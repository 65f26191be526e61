"""Equal texts, found by merging sorted runs of digests up a tree.

Each partition's documents make a run: one row per different text, with its
count and the document to keep. In every round a fixed number of neighbouring
runs merge into one, again with one row per text, until one run is left. Its
results then go back down the same tree. No step brings more rows of one text
together than there are runs to merge, or copies within a partition, however
many copies the corpus holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrecon.operators.sizing import materialize

MERGED_RUNS = 16
TEXT = ["digest", "n_bytes"]  # texts are the same if both agree, which is checked in every merge


def merge_runs(runs: DataFrame, run: str) -> DataFrame:
    """One row per text of each new ``run``: the kept document and the number of copies."""
    return runs.groupBy(F.expr(run).alias("run"), *TEXT).agg(F.max("keep").alias("keep"), F.sum("copies").alias("copies"))


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every row of ``documents(doc_id, text)``.

    Rows whose whole texts are identical form a group; a NULL text counts as
    empty. The row with the largest doc_id is kept, its doc_id is keep_id. Of
    rows that repeat that doc_id just one is kept, and a NULL doc_id counts as
    the smallest. Other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(documents.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).alias("n_bytes"),
    ).withColumn("run", F.shiftright("row", 33)), "digests")  # the upper bits of a row's number are its partition
    n_runs = (rows.agg(F.max("run")).first()[0] or 0) + 1

    levels = [materialize(merge_runs(rows.withColumns({"keep": F.struct("doc_id", "row"), "copies": F.lit(1)}), "run"), "run")]
    while n_runs > 1:
        n_runs = -(-n_runs // MERGED_RUNS)
        levels.append(materialize(merge_runs(levels[-1], f"run div {MERGED_RUNS}"), "run"))

    found = levels.pop().where("copies > 1")
    for level in reversed(levels):
        below = level.select(F.col("run").alias("from"), F.expr(f"run div {MERGED_RUNS}").alias("run"), *TEXT)
        found = materialize(below.join(found, ["run", *TEXT]).select(F.col("from").alias("run"), *TEXT, "keep", "copies"), "copies")
    same = F.col("copies").isNull() | (F.col("keep.row") == F.col("row"))
    return rows.join(found, ["run", *TEXT], "left").select(
        "doc_id", F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"), same.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
