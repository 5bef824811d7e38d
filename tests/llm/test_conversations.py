"""Repaired conversations against a search through all edits. All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from twinledger.llm.conversations import repair, reports

SCHEMA = "conv_id bigint, turn bigint, role string, text string, edit string"
TURNS = [("user", "Hi."), ("user", "Is it late?"), ("assistant", "It is."), ("assistant", "Yes!"), ("system", "Be kind."),
         ("user", "And then"), ("assistant", ""), ("user", " \t"), ("tool", "4."), (None, "Who?"), ("user", None),
         ("assistant", "So\n")]


def cheapest(turns):
    """Cost, audit and repaired turns by trying edits in the order of cost and audit."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, state, kept = heapq.heappop(heap)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(turns) and state in ("", "a"):
            return cost, audit, kept
        name = "assistant" if state == "u" else "user"
        heapq.heappush(heap, (cost + 2, audit + "I", i, name[0], kept + ((name, ""),)))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, state, kept))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                if role[:1] == name[0] or (role[:1] == "s" and not state):
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, role[0], kept + ((role, text),)))
                heapq.heappush(heap, (cost + 2 + extra, audit + "R", i + 1, name[0], kept + ((name, text),)))


def expected(rows):
    rows = sorted(((t is not None, t or 0, r or "", x or "") for _, t, r, x, _ in rows))
    seen, turns = set(), []
    for *_, role, text in rows:
        last = re.sub(r"[ \t-\r]+$", "", text)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for known, t, *_ in rows if known}
    cost, audit, kept = cheapest(turns)
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(sum(x[2] == f for x in turns) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{x}" for r, x in kept).encode()).hexdigest())


@pytest.mark.parametrize("batch", [10_000, 3])
def test_repair_equals_a_search_through_all_edits(spark, batch):
    rng, rows = random.Random(5), []
    for conv in range(150):
        n = rng.choice([1, 2, 3, 5, 8, 40])
        rows += [(conv, rng.choice([k, k, k, k // 2, None]), *rng.choice(TURNS), "own") for k in range(n)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = {r[0]: tuple(r)[1:] for r in reports(repair(spark.createDataFrame(rows, SCHEMA))).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found == {c: expected([r for r in rows if r[0] == c]) for c in range(150)}


def test_edits_carry_the_turns(spark):
    rows = [(1, 0, "user", "Hi.", ""), (1, 1, "user", "Hi.", ""), (1, 3, "user", "Well?", "")]
    edits = repair(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r)[1:] for r in edits] == [
        (0, "user", "Hi.", None, "K", "user"), (1, "user", "Hi.", "duplicate", "D", None),
        (3, "user", "Well?", None, "R", "assistant")]


def test_no_conversations(spark):
    assert reports(repair(spark.createDataFrame([], SCHEMA))).collect() == []
