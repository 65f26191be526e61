"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, written as
Parquet in between, and returns documents again; the last returns token pieces
with their places in sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrecon.llm import jobs
from claimrecon.llm.mixing import mixed
from claimrecon.llm.near_duplicates import near_duplicates
from claimrecon.llm.packing import pack_documents
from claimrecon.llm.personal_data import masked
from claimrecon.llm.repetition import keeps, repetition
from claimrecon.operators.sizing import broadcast_if_small, materialize, scratch_root

# Bitmaps of 4 KB that may be broadcast to every task, each for up to 32,768 rows.
MAX_BROADCAST_BITMAPS = 20_000


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the repetition rules keep."""
    return docs.where(keeps(repetition(F.col("text"))))


def without_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` except those whose ``_row`` is in ``dropped``.

    Every task gets the dropped numbers as bitmaps, so that no text is shuffled to find its row's number.
    """
    bucket, position = F.bitmap_bucket_number("_row"), F.bitmap_bit_position("_row")
    bitmaps = materialize(dropped.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(position).alias("_bits")), "dropped")
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn("_bucket", bucket).join(broadcast_if_small(bitmaps, MAX_BROADCAST_BITMAPS), "_bucket", "left")
    return marked.where(F.coalesce(F.getbit(byte, (position % 8).cast("int")), F.lit(0)) == 0).select(*rows.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest doc_id; doc_ids may repeat or be NULL."""
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    groups = materialize(groups.join(rows.select("_row", "doc_id"), "_row"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))["_row"]
    kept = groups.groupBy("component_id").agg(first.alias("_row"))
    others = groups.join(kept, "_row", "left_anti").select("_row")
    return without_rows(rows, others).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each personal identifier; n_chars follows the text."""
    clean = docs.withColumn("text", masked(F.col("text")))
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars"))).select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each kind of text has its target share of the tokens.

    Rows without a doc_id stay. Rows that share one all get the highest number of copies among them.
    """
    labels = jobs.labelled_domains(jobs.table(spark, sf_dir, "labels"))
    rates = mixed(docs, labels, jobs.TARGET_WEIGHTS, jobs.GROWTH)
    copies = rates.groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    repeated = docs.join(copies, "doc_id", "left").withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.coalesce("_copies", F.lit(1)))))
    return repeated.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 2,048 tokens."""
    return pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", drop_repetitive),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in ``sf_dir``; needs a shared folder in spark.checkpoint.dir."""
    if scratch_root(spark) is None:
        raise ValueError("spark.checkpoint.dir must name a shared folder for what the stages write")
    docs = jobs.table(spark, sf_dir, "documents")
    root = f"{scratch_root(spark)}/pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.mode("errorifexists").parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
