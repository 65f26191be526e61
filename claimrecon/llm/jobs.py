"""Every corpus operator as a job: ``(spark, folder) -> DataFrame`` over ``<folder>/<table>.parquet``.

Tokenizer files lie in the folder that ``tokenizer_folder`` names, by default
that of the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrecon.llm.exact_duplicates import exact_duplicates
from claimrecon.llm.lexical_search import lexical_search
from claimrecon.llm.mixing import mixed
from claimrecon.llm.near_duplicates import near_duplicates
from claimrecon.llm.packing import pack_documents
from claimrecon.llm.personal_data import KINDS, joined, personal_spans
from claimrecon.llm.repetition import base_failed, keeps, repetition
from claimrecon.llm.shards import shard_documents
from claimrecon.llm.token_counts import token_count
from claimrecon.llm.vectors import search, whole_components

CONTEXT_TOKENS = 1024
SEQUENCE_TOKENS = 2048
SHARDS = 16
# Shares of the tokens that each kind of text should have, in a corpus that grows by a quarter:
# enough to repeat sound texts rather than thin them out.
TARGET_WEIGHTS = {"sound": 0.96, "toxic": 0.03, "poor": 0.01}
GROWTH = 1.25


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: five-word shingles, similarity 0.75 or more."""
    return near_duplicates(table(spark, folder, "documents"))


def balanced_document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in contiguous shards of nearly equal bytes."""
    return shard_documents(table(spark, folder, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal identifiers of every document: counts and digest of the plain ones, and all spans."""
    found = table(spark, folder, "documents").select("doc_id", personal_spans(F.col("text")).alias("found"))
    plain = F.filter("found", lambda s: ~s["disguised"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts of every document and whether the quality rules keep it."""
    m = F.col("m")
    measured = table(spark, folder, "documents").select("doc_id", repetition(F.col("text")).alias("m"))
    return measured.select(
        "doc_id", *[m[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed(m).alias("base_failed"), keeps(m).alias("kept"), m["repeat_chars"].alias("repeat_chars"), m["longest_repeat"].alias("longest_repeat"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces with their places in sequences of 2,048 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    text = F.col("text")
    counted = table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(text, tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all embeddings."""
    vectors = table(spark, folder, "embeddings").select("vec_id", whole_components(F.col("embedding"), 64).alias("components"))
    return search(vectors, F.col("vec_id") % 20 == 0, 20)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, by shared terms."""
    return lexical_search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), 50)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, and which of them is kept."""
    return exact_duplicates(table(spark, folder, "documents"))


def labelled_domains(labels: DataFrame) -> DataFrame:
    """doc_id and domain of labelled documents."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "sound").when(F.col("quality") == 0, "poor").alias("domain"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that sound, toxic and poor texts reach their target weights."""
    found = mixed(table(spark, folder, "documents"), labelled_domains(table(spark, folder, "labels")), TARGET_WEIGHTS, GROWTH)
    return found.select("doc_id", "n_tokens", *[F.col("posterior")[k].alias(f"p_{name}") for k, name in enumerate(TARGET_WEIGHTS)], "rate", "copies")
