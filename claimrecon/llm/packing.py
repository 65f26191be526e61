"""Packing of tokenized documents into sequences of a fixed capacity.

Best-fit decreasing is planned over the histogram of lengths, not over
documents: sequences with the same room left are one group, and a group is
filled in one step. The plan therefore has a few thousand rows whatever the
size of the corpus. Documents take their slots by joining on their rank
within their length.
"""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from claimrecon.llm.encoding import PieceEncoder, batches_by_size, read_definition, release_memory
from claimrecon.operators.sizing import materialize

END_OF_DOCUMENT = b"\0\0\0\0"
# ASCII punctuation right after a Latin letter or a digit; an apostrophe may belong to what follows it.
PUNCTUATION = re.compile(rb"[!-&(-/:-@\[-`{-~](?:(?<=[A-Za-z0-9].)|(?<=\xc3[\x80-\x96\x98-\xb6\xb8-\xbf].))")
PIECE = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}


class Run(NamedTuple):
    """Slots for ``slots`` pieces of one length: ``per_sequence`` side by side from ``offset`` on."""

    length: int
    first_rank: int
    slots: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_slots(histogram: Iterable[tuple[int, int]], capacity: int) -> list[Run]:
    """Best-fit decreasing over (length, count) pairs: each piece goes where the least room is left."""
    runs: list[Run] = []
    groups: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, sequences)
    rooms: list[int] = []
    sequences = 0

    def put(room: int, first: int, count: int) -> None:
        if room and count:
            if not groups[room]:
                insort(rooms, room)
            groups[room].append((first, count))

    for length, left in sorted(histogram, reverse=True):
        rank = 0
        while left:
            tightest = bisect_left(rooms, length)
            if tightest == len(rooms):
                opened = -(-left // (capacity // length))
                put(capacity, sequences, opened)
                sequences += opened
                continue
            room = rooms[tightest]
            first, count = groups[room].pop()
            if not groups[room]:
                rooms.pop(tightest)
            fit = room // length
            filled = min(count, left // fit)
            for many, each in ((filled, fit), (int(filled < count and left > filled * fit), left - filled * fit)):
                if many and each:
                    each = min(each, fit)
                    runs.append(Run(length, rank, many * each, first, each, capacity - room))
                    put(room - each * length, first, many)
                    rank, left, first, count = rank + many * each, left - many * each, first + many, count - many
            put(room, first, count)
    return runs


def special_strings(definition: str) -> list[bytes]:
    return [token["content"].lower().encode() for token in json.loads(definition)["added_tokens"]]


def split_words(text: bytes, special: list[bytes]) -> list[bytes]:
    """Words in lower case with punctuation set apart, so that fewer differ; as they stand if a special string may be among them."""
    folded = text.lower()  # of bytes, which folds ASCII only
    if any(x in folded for x in special):
        return text.split()
    return PUNCTUATION.sub(rb" \g<0>", folded).split()


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32: each text's token ids, then id 0, cut at ``capacity``.

    Words are encoded one by one, which holds for tokenizers that drop white
    space and case and never join letters or digits to punctuation. NULL and '' give the one piece that holds id 0 alone.
    Encoded words are remembered for as long as a task runs.
    """
    definition = read_definition(tokenizer_file)
    special = special_strings(definition)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(definition, lambda encoding: np.array(encoding.ids, "<u4").tobytes())
        for batch in batches:
            row = 0
            for texts in batches_by_size(text.as_py() or b"" for text in batch["text"].cast(pa.binary())):
                words = [split_words(x, special) for x in texts]
                ids = encoder.lookup(word for found in words for word in found)
                out = []
                for row, found in enumerate(words, row):
                    stream = memoryview(b"".join(map(ids, found)) + END_OF_DOCUMENT)
                    out += [(row, k, start, min(capacity, len(stream) // 4 - start), zlib.crc32(stream[4 * start:4 * (start + capacity)]))
                            for k, start in enumerate(range(0, len(stream) // 4, capacity))]
                row += 1
                rows, *columns = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows)), *map(pa.array, columns, PIECE.values())], ["doc_id", *PIECE])
        release_memory()

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(pieces, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which has a ``length`` from 1 to ``capacity``.

    Sequences are gapless from offset 0. ``order`` breaks ties between pieces
    of one length; repeated rows each get a place. Pieces are ranked within
    their part of the input and the parts' counts are added up, so a very
    common length is never gathered in one task. An empty input gives an
    empty result.
    """
    staged = materialize(pieces.withColumn("_part", F.spark_partition_id()), "pieces")
    counts = staged.groupBy("length", "_part").agg(F.count("*").alias("_count"))
    histogram = [(row["length"], row["n"]) for row in counts.groupBy("length").agg(F.sum("_count").alias("n")).collect()]  # at most `capacity` rows
    plan = staged.sparkSession.createDataFrame(
        [tuple(run) for run in plan_slots(histogram, capacity)],
        "length long, _first long, _slots long, _sequence long, _each long, _offset long")
    before = W.partitionBy("length").orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    offsets = counts.select("length", "_part", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(W.partitionBy("length", "_part").orderBy(*order)) - 1
    ranked = staged.withColumn("_within", within).join(offsets, ["length", "_part"]).withColumn("_rank", F.col("_before") + F.col("_within"))
    at = F.col("_rank") - F.col("_first")
    slotted = ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"]) & at.between(0, F.col("_slots") - 1))
    return slotted.select(
        *[ranked[name] for name in pieces.columns],
        (F.col("_sequence") + F.floor(at / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + at % F.col("_each") * ranked["length"]).alias("offset"))


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """One row per piece of each document's ``text`` with its place in a sequence.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    Other columns of ``documents`` are not read. Rows with a NULL or repeated
    doc_id are packed like any other.
    """
    return pack(token_pieces(documents, tokenizer_file, capacity), capacity, ["doc_id", "piece", "ids_crc32"])
