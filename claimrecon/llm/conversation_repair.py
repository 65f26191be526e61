"""Cheapest repair of conversations whose turns were lost, repeated, cut or mislabelled.

A sound conversation is an optional system turn, then user and assistant in
turn. Turns can be kept, given another role, deleted or inserted at fixed
costs. What is left to pay from each state of that pattern is a vector of four
numbers. Only a few such vectors exist once their minimum is taken off, so a
table holds what every block of turns makes of each of them. A conversation is
looked up block by block from its end; then its blocks are opened from the
first on, with all costs ahead known, so that ties can be settled in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrecon.operators.sizing import materialize

SPACES = " \t\n\x0b\x0c\r"
DELETE, RELABEL, INSERT, CUT = 3, 2, 2, 1  # costs; CUT is for a truncated turn that stays

EMPTY, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired conversation ends with so far
NEXT = (USER, USER, ASSISTANT, USER)  # the turn to insert, or to relabel to, in each state
KEPT = {"s": {EMPTY: SYSTEM}, "u": {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "-": {}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
SYMBOLS = [(initial, cut) for initial in KEPT for cut in (0, CUT)] + [None]  # None: a turn that has to go
BLOCK = 4
FAR = 10**6
SLICE, REPORTS = 1 << 16, 1 << 10  # edits and conversations per Arrow batch


def with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs ahead if turns may be inserted first."""
    for _ in range(2):
        costs = [min(c, INSERT + costs[NEXT[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


AT_END = with_inserts([0, FAR, FAR, 0])


def moves(state: int, symbol: int, after: tuple[int, ...]) -> Iterator[tuple[str, int, int]]:
    """(edit, costs ahead, next state) of each way to deal with a turn, in the order that settles ties."""
    yield "D", DELETE + after[state], state
    if SYMBOLS[symbol]:
        initial, cut = SYMBOLS[symbol]
        if state in KEPT[initial]:
            yield "K", cut + after[KEPT[initial][state]], KEPT[initial][state]
        yield "R", RELABEL + cut + after[NEXT[state]], NEXT[state]


def before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs ahead of a turn from those behind it."""
    return with_inserts([min(cost for _, cost, _ in moves(state, symbol, after)) for state in range(4)])


class BlockTable(NamedTuple):
    vectors: list[tuple[int, ...]]  # costs ahead without their minimum, AT_END first
    block: np.ndarray  # [vector, BLOCK symbols read as one number] -> vector


@lru_cache(maxsize=1)
def block_table() -> BlockTable:
    vectors, ids, single = [AT_END], {AT_END: 0}, []
    for vector in vectors:  # grows until no turn leads to a new vector
        reached = [before(symbol, vector) for symbol in range(len(SYMBOLS))]
        for costs in reached:
            plain = tuple(c - min(costs) for c in costs)
            if plain not in ids:
                ids[plain] = len(vectors)
                vectors.append(plain)
        single.append([ids[tuple(c - min(costs) for c in costs)] for costs in reached])
    single = np.array(single, np.int32)
    block = single
    for _ in range(BLOCK - 1):
        block = np.moveaxis(single[block], -1, 1)  # one more turn in front
    return BlockTable(vectors, block.reshape(len(vectors), -1))


def repair(symbols: np.ndarray) -> Iterator[tuple[str, int | None, str | None]]:
    """(edit, place of the turn or None, new role or None) of the cheapest repair, the first in ASCII order among equals."""
    table = block_table()
    first = len(symbols) % BLOCK  # turns before the first whole block
    codes = symbols[first:].reshape(-1, BLOCK) @ (len(SYMBOLS) ** np.arange(BLOCK - 1, -1, -1))
    behind = [0]
    for code in codes[::-1].tolist():
        behind.append(int(table.block[behind[-1], code]))
    state, cuts = EMPTY, sorted({0, *range(first, len(symbols) + 1, BLOCK)})
    for start, end in zip(cuts, cuts[1:], strict=False):
        ahead = [table.vectors[behind[(len(symbols) - end) // BLOCK]]]
        for symbol in symbols[start:end][::-1].tolist():
            ahead.append(before(symbol, ahead[-1]))
        for place in range(start, end):
            here, after, symbol = ahead[end - place], ahead[end - place - 1], int(symbols[place])
            while True:
                options = {edit: to for edit, cost, to in moves(state, symbol, after) if cost == here[state]}
                if "D" not in options and here[state] == INSERT + here[NEXT[state]]:
                    state = NEXT[state]
                    yield "I", None, ROLES[state]
                    continue
                edit, state = next(iter(options.items()))
                yield edit, place, ROLES[state] if edit == "R" else None
                break
    while AT_END[state]:
        state = NEXT[state]
        yield "I", None, ROLES[state]


def faults(text: Column, repeated: Column) -> Column:
    """The first fault of a turn: blank, duplicate, truncated, or NULL."""
    last = F.substring(F.rtrim(text, F.lit(SPACES)), -1, 1)
    return F.when(last == "", "blank").when(repeated, "duplicate").when(~last.isin(".", "!", "?"), "truncated")


def checked_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, turn, role, text, ``row`` and ``fault`` of each turn; NULL roles and texts become ''."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = materialize(conversations.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        F.unhex(F.sha2(F.concat(role, F.lit("\0"), text), 256)).alias("message")).withColumn("row", F.monotonically_increasing_id()), "turns")
    first = rows.groupBy("conv_id", "message").agg(F.min(F.struct("turn", "row"))["row"].alias("row")).select("row", F.lit(True).alias("first"))
    return materialize(rows.join(first, "row", "left").withColumn("fault", faults(F.col("text"), F.col("first").isNull())).drop("message", "first"), "checked_turns")


def in_order(turns: DataFrame, *order: Column | str) -> DataFrame:
    """Whole conversations, one after another, each in its order."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """(conv_id, its rows) of ordered batches whose first column is conv_id; holds one batch at a time."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    return groupby(rows, key=lambda row: row[0])


def repaired_turns(checked: DataFrame) -> DataFrame:
    """One row per edit: conv_id, ``place`` in order, ``edit`` (K, R, D or I), ``new_role`` and the ``row`` it is about.

    Takes ``checked_turns``. Turns go by their number, NULL first, then as
    stored. Inserted turns have a negative row that no turn has. A task holds
    nine bytes per turn of one conversation, never its texts.
    """
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin(*KEPT), initial).otherwise("-")
    cut = (F.col("fault") == "truncated").cast("int")
    code = F.when(F.col("fault").isin("blank", "duplicate"), len(SYMBOLS) - 1).otherwise(
        2 * (F.array_position(F.array(*map(F.lit, KEPT)), known) - 1) + F.coalesce(cut, F.lit(0)))

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conv, rows in streamed(batches):
            held = np.fromiter(((symbol, row) for _, symbol, row in rows), np.dtype([("symbol", np.uint8), ("row", np.int64)]))
            symbols, ids, near = held["symbol"].astype(np.int64), held["row"], 0
            for place, (edit, turn, role) in enumerate(repair(symbols)):
                near = near if turn is None else turn
                out.append((conv, place, edit, role, int(ids[near]) if turn is not None else -1 - int(ids[near])))
                if len(out) == SLICE:
                    yield edits(out)
                    out = []
        yield edits(out)

    ordered = in_order(checked.select("conv_id", code.cast("int").alias("symbol"), "row", "turn"), F.col("turn").asc_nulls_first(), "row").drop("turn")
    return ordered.mapInArrow(edited, "conv_id long, place long, edit string, new_role string, row long")


def edits(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"conv_id": pa.int64(), "place": pa.int64(), "edit": pa.string(), "new_role": pa.string(), "row": pa.int64()}
    return pa.RecordBatch.from_pylist([dict(zip(kinds, row, strict=True)) for row in rows], pa.schema(list(kinds.items())))


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
COSTS = {"K": 0, "R": RELABEL, "D": DELETE, "I": INSERT}


def report_of(conv: int, rows: Iterator[tuple]) -> tuple:
    """A conversation's row of the report from its edits in order."""
    found = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    digest, audit, between = hashlib.sha256(), [], ""
    illegal = cost = turns = 0
    last = low = high = None
    for _, _, edit, new_role, turn, role, text, fault in rows:
        audit.append(edit)
        cost += COSTS[edit]
        if edit != "I":
            illegal += last is not None and last + role[:1] not in ("su", "ua", "au")
            last = role[:1]
            if turn is not None and turn != high:
                low, high, turns = turn if low is None else low, turn, turns + 1
            if fault:
                found[fault] += 1
                cost += CUT * (edit != "D")
        if edit != "D":
            digest.update(f"{between}{new_role or role}:{text or ''}".encode())
            between = "\n"
    return conv, high - low + 1 - turns if turns else 0, *found.values(), illegal, cost, "".join(audit), digest.hexdigest()


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row per conversation of ``conversations(conv_id, turn, role, text)``: faults found and the repair.

    gaps counts missing turn numbers, illegal the neighbours whose roles can't
    follow one another. ``audit`` has the edits in order, ``repaired_sha256`` the
    digest of the repaired ``role:text`` lines. Rows without a conv_id are left
    out. Texts pass through the digest one by one, so a very long conversation
    takes time but no memory.
    """
    checked = checked_turns(conversations)
    about = checked.select("row", "turn", "role", "text", "fault")
    done = repaired_turns(checked).join(about, "row", "left").select("conv_id", "place", "edit", "new_role", "turn", "role", "text", "fault")

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reports = (report_of(conv, rows) for conv, rows in streamed(batches))
        while some := list(islice(reports, REPORTS)):
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*some, strict=True)], names)

    names = [field.split()[0] for field in REPORT.split(", ")]
    return in_order(done, "place").mapInArrow(reported, REPORT)
