"""Conversation repair against a search through all edits. All turns are made up, many of them damaged on purpose."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import numpy as np
import pytest

from claimrecon.llm.conversation_repair import SYMBOLS, block_table, repair, repair_report

TURNS = "conv_id long, turn long, role string, text string, audit string"


def cheapest(turns):
    """Cheapest edits by Dijkstra's algorithm over (cost, audit): turns are (role initial, has to go, is cut)."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, said = heapq.heappop(heap)
        if (at, said) in done:
            continue
        done.add((at, said))
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", said):
            return cost, audit
        steps = [(2, "I", at, role) for role in "ua"]
        if at < len(turns):
            initial, gone, cut = turns[at]
            steps += [(3, "D", at + 1, "")] + ([] if gone else [(cut, "K", at + 1, initial)] + [(2 + cut, "R", at + 1, role) for role in "ua"])
        for price, edit, to, role in steps:
            if re.fullmatch("s?(ua)*u?", said + role):
                new = said + role
                heapq.heappush(heap, (cost + price, audit + edit, to, new if len(new) < 4 else new[:1].replace("u", "").replace("a", "") + new[-2:].replace("au", "uau")))


def test_block_table_knows_every_block():
    table = block_table()
    assert table.block.shape == (len(table.vectors), len(SYMBOLS) ** 4) and table.block.max() < len(table.vectors) < 100


@pytest.mark.parametrize("length", [0, 1, 2, 3, 4, 5, 8, 11])
def test_edits_equal_those_of_a_full_search(length):
    rng = random.Random(length)
    for _ in range(60):
        symbols = [rng.randrange(len(SYMBOLS)) for _ in range(length)]
        turns = [("-", True, 0) if SYMBOLS[s] is None else (SYMBOLS[s][0], False, SYMBOLS[s][1]) for s in symbols]
        assert "".join(edit for edit, _, _ in repair(np.array(symbols, np.int64))) == cheapest(turns)[1], turns


def directly(rows):
    """The report of one conversation, from its turns in order."""
    seen, turns, found = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            found[fault] += 1
        turns.append((role[:1] if role[:1] in "sua" and role else "-", fault in ("blank", "duplicate"), int(fault == "truncated")))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit = cheapest(turns)
    said, out = "", []
    left = iter(rows)
    for edit in audit:
        role, text = next(left)[1:] if edit != "I" else ("", "")
        if edit != "D":
            role = role if edit == "K" else "assistant" if said == "u" else "user"
            said = role[:1]
            out.append(f"{role}:{text}")
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *found.values(), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_report_equals_direct_one(spark):
    rng = random.Random(7)
    texts = ["Yes.", "No!", "cut", "", " \n", "Why?  ", "Yes.\xa0", "word " * 5000, "\U0001f600."]
    chats = {k: [(turn, rng.choice(["user", "assistant", "user", "assistant", "system", "", "tool"]), rng.choice(texts)) for turn in
                 sorted(rng.sample(range(9), rng.randrange(1, 8)))] for k in range(150)}
    chats[900] = [(None, "user", "Hi."), (3, "assistant", "Yes."), (3, "assistant", "Yes.")]
    chats[901] = [(k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(3000)]
    rows = [(conv, turn, role or None, text or None, "clash") for conv, turns in chats.items() for turn, role, text in turns]
    got = {r[0]: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows + [(None, 1, "user", "x", "")], TURNS)).collect()}
    long = got.pop(901)
    assert long[:6] == (0, 0, 0, 0, 0, 0) and long[6] == "K" * 3000
    assert got == {conv: directly(turns) for conv, turns in chats.items() if conv != 901}
    assert repair_report(spark.createDataFrame([], TURNS)).count() == 0
