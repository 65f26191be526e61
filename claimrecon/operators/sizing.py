"""Size-checked broadcast.

A side is broadcast only after counting it against a fixed row bound. Past
the bound the DataFrame is returned unhinted: Spark then plans a shuffled
join, and adaptive execution may still broadcast it if its measured size is
under ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Row bounds already proven, per DataFrame object: a job that consults the same
# reference table several times counts it once.
_PROVEN: weakref.WeakKeyDictionary[DataFrame, dict[int, bool]] = weakref.WeakKeyDictionary()


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than that plus one."""
    if max_rows <= 0:
        return False
    known = _PROVEN.setdefault(df, {})
    if max_rows not in known:
        known[max_rows] = df.limit(max_rows + 1).count() <= max_rows
    return known[max_rows]


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it is proven to have at most ``max_rows`` rows."""
    return F.broadcast(df) if fits(df, max_rows) else df


def scratch_root(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder as this session sees it, if any.

    Classic sessions report the application's own subfolder of
    ``spark.checkpoint.dir``; sessions without a SparkContext (Spark
    Connect) read the setting itself.
    """
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return spark.conf.get("spark.checkpoint.dir", None)


# Whether a query's shuffle files go once it has ended, instead of when Spark's driver next collects garbage.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that run meanwhile leave no shuffle files behind; the session's own setting comes back afterwards."""
    earlier = spark.conf.get(REMOVE_SHUFFLES)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(REMOVE_SHUFFLES, earlier)


ADAPTIVE = "spark.sql.adaptive.enabled"


@contextmanager
def adaptive_plans(spark: SparkSession) -> Iterator[None]:
    """Queries that run meanwhile adapt to measured sizes; the session's own setting comes back afterwards.

    Structured Streaming switches this off in the session of a micro-batch, for the sake of its state. The
    plain queries of a ``foreachBatch`` sink need it: without it, every task of a partitioned write
    leaves a small file in every partition, and joins and aggregates keep all their shuffle partitions.
    """
    earlier = spark.conf.get(ADAPTIVE)
    spark.conf.set(ADAPTIVE, "true")
    try:
        yield
    finally:
        spark.conf.set(ADAPTIVE, earlier)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once for several consumers and cut its lineage.

    Column pruning gives each consumer of a shared intermediate its own
    projection, so Spark would otherwise scan and shuffle the inputs once per
    consumer. The rows are written once as Parquet to a new folder under the
    cluster's shared checkpoint folder (``spark.checkpoint.dir``) and read
    back: consumers then scan compact columnar files (pruned to the columns
    each needs, with real sizes for adaptive planning), and the data
    survives the loss of the executors that computed it. Without a
    checkpoint folder the plan is returned unchanged and recomputed per
    consumer.
    """
    spark = df.sparkSession
    root = scratch_root(spark)
    if root is None:
        return df
    path = f"{root.rstrip('/')}/stages/{name}-{uuid.uuid4().hex}"
    with shuffles_removed(spark):  # what they held is in the files now
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
