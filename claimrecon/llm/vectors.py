"""Exact top-k search by inner product over vector approximations.

The approximation of a vector is one byte per component: the cell of a grid
that it falls in. A first pass scans these cells only and bounds every score.
What can't be among the k best by its bounds drops out there, and exact
vectors are read for the few that are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from claimrecon.operators.sizing import materialize

BLOCK_ROWS = 8192
QUERY_ROWS = 256  # scanned together, which bounds the memory for scores
CELLS = 256
CANDIDATES = "query_id long, row long, low double, high double"


def whole_components(embedding: Column, scale: int) -> Column:
    """floor(scale * x) of each component; NULL if the vector is, or holds a NULL, NaN or infinite one."""
    usable = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def matrix(data: bytes, kind: type, dims: int) -> np.ndarray:
    return np.frombuffer(data, kind).reshape(-1, dims)


def packed(frame: DataFrame, size: int, name: str, approximate: bool) -> DataFrame:
    """``frame(vec_id, row, components, dims)`` in blocks of about ``size`` rows, as exact vectors or as cells."""
    blocks = -(-frame.count() // size) or 1

    def pack(table: pa.Table) -> pa.Table:
        vectors = np.array(table["components"].combine_chunks().flatten(), np.int64).reshape(table.num_rows, -1)
        low = vectors.min(0)
        width = (vectors.max(0).astype(np.float64) - low) // CELLS + 1
        held = ((vectors.astype(np.float64) - low) // width).clip(0, CELLS - 1).astype(np.uint8) if approximate else vectors
        arrays = [np.array(table["vec_id"], np.int64), np.array(table["row"], np.int64), held, low.astype(np.float64), width]
        return pa.table([table[name][:1], table["dims"][:1], *[pa.array([x.tobytes()], pa.binary()) for x in arrays]], names)

    names = [name, "dims", *[f"{name}_{x}" for x in ("ids", "rows", "data", "low", "width")]]
    dealt = frame.withColumn(name, F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int"))
    return materialize(dealt.groupBy(name, "dims").applyInArrow(pack, f"{name} int, dims int, " + ", ".join(f"{x} binary" for x in names[2:])), name)


def bounded(row: dict, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """CANDIDATES of one block of cells for each query of one block: all that may be among the block's k best."""
    dims = row["dims"]
    queries, cells = matrix(row["asked_data"], np.int64, dims).astype(np.float64), matrix(row["block_data"], np.uint8, dims).astype(np.float64)
    asked, ids, rows = (np.frombuffer(row[x], np.int64) for x in ("asked_ids", "block_ids", "block_rows"))
    low, width = (np.frombuffer(row[x]) for x in ("block_low", "block_width"))
    for first in range(0, len(queries), QUERY_ROWS):
        some = queries[first:first + QUERY_ROWS]
        least = (some * width) @ cells.T + (some @ low + np.minimum(some, 0) @ (width - 1))[:, None]
        least = least.clip(-2.0 ** 63, 2.0 ** 63)  # as the scores are
        size = np.abs(some) @ (np.abs(low) + CELLS * width)
        # Whole numbers below 2**53 are exact; beyond, bounds leave room for rounding.
        spread = np.abs(some) @ (width - 1) + np.where(size < 2.0 ** 52, 0, size * 2.0 ** -44)
        for query, scores, room in zip(asked[first:first + QUERY_ROWS], least, spread, strict=True):
            others = np.flatnonzero(ids != query)
            if len(others) > k:
                sure = np.partition(scores[others], len(others) - k)[len(others) - k]
                others = others[scores[others] + room >= sure]
                if not room:  # these are exact scores, so ties can be settled here
                    others = others[np.lexsort((ids[others], -scores[others]))[:k]]
            yield np.full(len(others), query), rows[others], scores[others] - room, scores[others] + room


def candidates(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The pairs of query_id and row whose bounds allow a place among the query's k best."""
    asked = packed(queries, BLOCK_ROWS, "asked", approximate=False)
    cells = packed(rows, BLOCK_ROWS, "block", approximate=True)
    # Every block of queries meets every block of cells once, each pair under a key of its own.
    blocks, asked_blocks = (frame.select(F.col(name).alias(f"other_{name}"), "dims").distinct() for frame, name in ((cells, "block"), (asked, "asked")))
    left = asked.join(blocks, "dims").withColumnRenamed("other_block", "block")
    right = cells.join(asked_blocks, "dims").withColumnRenamed("other_asked", "asked")

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                out = map(np.concatenate, zip(*bounded(row, k), strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in out], [field.split()[0] for field in CANDIDATES.split(", ")])

    found = left.join(right, ["asked", "block", "dims"]).mapInArrow(scanned, CANDIDATES)
    best = W.partitionBy("query_id").orderBy(F.desc("low"))
    placed = found.withColumn("place", F.row_number().over(best))
    sure = F.min(F.when(F.col("place") == k, F.col("low"))).over(W.partitionBy("query_id"))
    return placed.withColumn("sure", sure).where("sure is null or high >= sure").select("query_id", "row")


@F.arrow_udf(LongType())
def inner_product(left: pa.Array, right: pa.Array) -> pa.Array:
    """Exact inner products of whole numbers; one beyond 64 bits becomes the nearest 64-bit number."""
    out = []
    for a, b in zip(left, right, strict=True):
        x, y = np.asarray(a.values), np.asarray(b.values)
        if np.abs(x.astype(np.float64)) @ np.abs(y.astype(np.float64)) < 2.0 ** 62:
            out.append(int(x @ y))
        else:
            out.append(max(-(1 << 63), min((1 << 63) - 1, sum(p * q for p, q in zip(x.tolist(), y.tolist(), strict=True)))))
    return pa.array(out, pa.int64())


def without_spare_copies(rows: DataFrame, k: int) -> DataFrame:
    """Leave out rows that k others with the same vector always precede, so that very common vectors cost no more than others."""
    copies = W.partitionBy("components").orderBy("vec_id")
    by_id = rows.withColumn("_n", F.dense_rank().over(copies)).where(F.col("_n") <= k + 1)  # one of them may be the query
    return by_id.withColumn("_n", F.row_number().over(W.partitionBy("components", "vec_id").orderBy("row"))).where(F.col("_n") <= k).drop("_n")


def search(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k highest inner products of every query with all vectors but its own: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and ``components``, an array of whole numbers. Rows
    with a NULL id or NULL components take no part, and vectors only meet
    those of their own length. Ties go to the smaller vec_id; with repeated
    ids, no row of the query's own id is returned and each repeated query row
    counts once. Fewer than k candidates give fewer rows.
    """
    usable = vectors.where("vec_id is not null and components is not null and size(components) > 0")
    all_rows = materialize(usable.select("vec_id", "components", F.size("components").alias("dims"), is_query.alias("asks"), F.monotonically_increasing_id().alias("row")), "vectors")
    queries = materialize(all_rows.where("asks").dropDuplicates(["vec_id"]), "queries")
    found = candidates(without_spare_copies(all_rows, k), queries, k)
    exact = found.join(all_rows.select("row", "vec_id", F.col("components").alias("held")), "row").join(
        queries.select(F.col("vec_id").alias("query_id"), F.col("components").alias("asked")), "query_id")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return exact.select("query_id", "vec_id", inner_product("asked", "held").alias("score")).withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
