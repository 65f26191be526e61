"""Ranked lexical search for many queries at once, sharing the sums that they have in common.

A document's score for a query adds up one contribution per term. Queries
share terms, and common terms come in the same company again and again. So
terms that occur in just the same queries are added up once per document, and
sums that several queries need become nodes of a graph, each made from two
others. A query is what is left: a few nodes. Scores are whole numbers, so the
order of adding changes nothing.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from claimrecon.operators.sizing import materialize

QUERY_TERMS = 100_000  # terms of the queries that are evaluated together
HELD_SUMS = 1 << 22  # 64-bit sums that a task holds at once
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
WORDS = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower case."""
    return (text or b"").lower().translate(WORDS).split()


class SharedSums(NamedTuple):
    """How to get each query's sum: terms add up to ``n_groups`` groups, pairs of sums to further ones."""

    group_of_term: np.ndarray
    n_groups: int
    pairs: list[tuple[int, int]]  # sum n_groups + k adds these two
    queries: list[list[int]]


def share_sums(queries: list[list[int]], n_terms: int) -> SharedSums:
    """Mine the sums that several of ``queries`` (lists of different terms) have in common.

    Terms with the same queries form a group. Each query lists its groups from
    the most to the least used, which puts common company side by side. Passes
    over the lists replace neighbours that occur twice or more by their sum, the more
    frequent of two overlapping pairs first, until none is left.
    """
    users = defaultdict(list)
    for query, wanted in enumerate(queries):
        for term in wanted:
            users[term].append(query)
    groups: dict[tuple[int, ...], int] = {}
    group_of_term = np.array([groups.setdefault(tuple(users[term]), len(groups)) for term in range(n_terms)], np.int64)
    lists: list[list[int]] = [[] for _ in queries]
    for group_users, group in sorted(groups.items(), key=lambda x: (-len(x[0]), x[1])):
        for query in group_users:
            lists[query].append(group)

    pairs: dict[tuple[int, int], int] = {}
    while True:
        times = Counter(pair for nodes in lists for pair in zip(nodes, nodes[1:], strict=False))
        shorter = []
        for nodes in lists:
            out, at = [], 0
            while at < len(nodes):
                here, following = times[tuple(nodes[at:at + 2])], times[tuple(nodes[at + 1:at + 3])]
                if here > 1 and here >= following:
                    out.append(pairs.setdefault((nodes[at], nodes[at + 1]), len(groups) + len(pairs)))
                    at += 2
                else:
                    out.append(nodes[at])
                    at += 1
            shorter.append(out)
        if shorter == lists:
            return SharedSums(group_of_term, len(groups), list(pairs), lists)
        lists = shorter


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores above 0 with their ids, ties to smaller ids."""
    some = np.flatnonzero(scores > 0)
    if len(some) > k:
        some = some[scores[some] >= np.partition(scores[some], len(some) - k)[len(some) - k]]
    some = some[np.lexsort((ids[some], -scores[some]))[:k]]
    return scores[some], ids[some]


def term_counts(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (all terms of the text), and which terms of ``vocabulary`` occur how often."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, often = [], [], []
            for text in batch[1].cast(pa.binary()):
                words = terms(text.as_py())
                known = Counter(filter(vocabulary.__contains__, words))
                sizes.append(len(words))
                found.append([vocabulary[word] for word in known])
                often.append(list(known.values()))
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(often, pa.list_(pa.int64()))],
                                             ["doc_id", "n", "terms", "times"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(counted, "doc_id long, n long, terms array<int>, times array<long>")


def search_block(documents: DataFrame, queries: dict[int, set[bytes]], k: int) -> DataFrame:
    """Up to k best documents of every partition for each query: item_id, doc_id, score."""
    vocabulary = {term: n for n, term in enumerate(sorted(set().union(*queries.values())))}
    counts = materialize(term_counts(documents, vocabulary), "term_counts")
    n_docs, n_all = counts.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one row per query term at most
    weights = np.array([np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding.get(n, 0) + 1))) for n in range(len(vocabulary))], np.int64)
    shared = share_sums([sorted(vocabulary[t] for t in wanted) for wanted in queries.values()], len(vocabulary))
    items = list(queries)
    n_sums = shared.n_groups + len(shared.pairs)
    at_once = max(1, HELD_SUMS // max(1, n_sums))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]
        for batch in (piece for whole in batches for piece in (whole.slice(a, at_once) for a in range(0, whole.num_rows, at_once))):
            ids, length = (np.asarray(batch[name]) for name in ("doc_id", "length"))
            found, times = (np.asarray(batch[name].flatten()) for name in ("terms", "times"))
            place = np.repeat(np.arange(len(ids)), np.asarray(batch["terms"].value_lengths()))
            sums = np.zeros((n_sums, len(ids)), np.int64)
            np.add.at(sums, (shared.group_of_term[found], place), weights[found] * (10**9 * times // (1000 * times + 20 * length[place])))
            for at, (a, b) in enumerate(shared.pairs, shared.n_groups):
                np.add(sums[a], sums[b], out=sums[at])
            for query, nodes in enumerate(shared.queries):
                scores = sums[nodes].sum(0)
                old_scores, old_ids = held[query]
                if len(old_scores) == k:
                    new = scores >= old_scores[-1]
                    scores, some = scores[new], ids[new]
                else:
                    some = ids
                if len(scores):
                    held[query] = best(np.append(old_scores, scores), np.append(old_ids, some), k)
        sizes = [len(scores) for scores, _ in held]
        columns = np.repeat(np.array(items, np.int64), sizes), np.concatenate([ids for _, ids in held]), np.concatenate([scores for scores, _ in held])
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["item_id", "doc_id", "score"])

    # Decimals, as the product can exceed 64 bits in a very large corpus.
    length = F.expr(f"50 + cast(cast(50 as decimal(2,0)) * cast(n as decimal(18,0)) * cast({n_docs} as decimal(18,0)) div {n_all or 1} as long)")
    return counts.where("doc_id is not null and size(terms) > 0").select("doc_id", length.alias("length"), "terms", "times").mapInArrow(
        scored, "item_id long, doc_id long, score long")


def query_blocks(queries: DataFrame) -> Iterator[dict[int, set[bytes]]]:
    """The terms of all queries, in blocks of about QUERY_TERMS."""
    block, held = {}, 0
    for item, text in queries.select("item_id", "text").where("item_id is not null").orderBy("item_id").toLocalIterator():
        if held >= QUERY_TERMS and item not in block:
            yield block
            block, held = {}, 0
        wanted = set(terms((text or "").encode()))
        block.setdefault(item, set()).update(wanted)
        held += len(wanted)
    if held:
        yield block


def lexical_search(documents: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The k highest-scoring documents of each query with a score above 0: item_id, rank, doc_id, score.

    ``documents(doc_id, text)`` are ranked for the terms of ``queries(item_id,
    text)``, each counted once, by rarity and by frequency against the
    document's length. Equal scores go to the smaller doc_id. NULL texts have
    no terms; rows without an id aren't ranked but count in the statistics.
    Documents that repeat a doc_id are ranked each; rows that repeat an item_id
    are one query. Each block of queries reads all documents once.
    """
    found = None
    for block in query_blocks(queries):
        ranked = search_block(documents, block, k)
        found = ranked if found is None else found.union(ranked)
    if found is None:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = W.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
