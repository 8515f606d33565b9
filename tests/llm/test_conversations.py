"""Repair of conversations; all chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import itertools

import pytest

from paysift.llm.conversations import (Costs, FOLLOWS, MAY_END, cheapest_edits, numbered_turns, repair_conversations,
                                       transcript_digests)

TURNS = "conv_id long, turn long, role string, text string, place int, fault string"


def by_best_first_search(letters: str, costs: Costs) -> tuple[int, str]:
    heap = [(0, "", 0, 0)]
    while True:
        cost, edits, at, state = heapq.heappop(heap)
        if at == len(letters) and MAY_END[state]:
            return cost, edits
        if len(edits) > 2 * len(letters) + 2:
            continue
        step = [(r, "I", costs.insert, 0) for r in "ua"]
        if at < len(letters):
            heapq.heappush(heap, (cost + costs.delete, edits + "D", at + 1, state))
            letter = letters[at]
            if letter != "-":
                extra = costs.cut_short * letter.isupper()
                step += [(r, "R", costs.rerole + extra, 1) for r in "ua"] + [(letter.lower(), "K", extra, 1)]
        for role, edit, price, moved in step:
            if role in FOLLOWS[state]:
                heapq.heappush(heap, (cost + price, edits + edit, at + moved, FOLLOWS[state][role]))


@pytest.mark.parametrize("costs", [Costs(), Costs(rerole=3, delete=4, insert=1, cut_short=2)])
def test_edits_are_the_cheapest_and_first_of_all(costs):
    for size in range(5):
        for letters in itertools.product("suaUA-x", repeat=size):
            assert cheapest_edits("".join(letters), costs) == by_best_first_search("".join(letters), costs)


def test_long_conversations_are_repaired_whole():
    cost, edits = cheapest_edits("s" + "uaUx-" * 40_000)
    assert len(edits) == 200_001 and cost == 40_000 * 6


def repaired(spark, rows):
    plans, turns = repair_conversations(spark.createDataFrame([(*r, 9, "x") for r in rows], TURNS).repartition(3))
    lines = {}
    for r in sorted(turns.collect(), key=lambda r: r["place"]):
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    digests = {r["conv_id"]: r["sha256"] for r in transcript_digests(turns).collect()}
    assert digests == {i: hashlib.sha256("\n".join(some).encode()).hexdigest() for i, some in lines.items()}
    return {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}, lines


def test_faults_and_repairs(spark):
    plans, lines = repaired(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"), (1, 2, "assistant", "Hi!"),
        (1, 5, "user", "And now?"), (1, 6, "user", "Then this. "),
        (2, 1, "user", " \t\n"), (2, 2, "assistant", "Cut off in the"),
        (3, None, None, None), (3, None, "user", "Without a number."), (None, 4, "user", "A?"), (None, 5, "assistant", "B."),
        (2 ** 62 + 1, 1, "user", "C?"), (2 ** 62 + 1, 2, "assistant", "D."),
    ])
    assert plans == {1: (2, 0, 1, 0, 2, 3, "KKKDKR"), 2: (0, 1, 0, 1, 0, 4, "DD"), 3: (0, 1, 0, 0, 1, 4, "DD"),
                     None: (0, 0, 0, 0, 0, 0, "KK"), 2 ** 62 + 1: (0, 0, 0, 0, 0, 0, "KK")}
    assert lines == {1: ["system:Be kind.", "user:Hello?", "assistant:Hi!", "user:And now?", "assistant:Then this. "],
                     None: ["user:A?", "assistant:B."], 2 ** 62 + 1: ["user:C?", "assistant:D."]}


def test_inserted_turns_are_empty(spark):
    rows = spark.createDataFrame([(1, 1, "assistant", "Yes.")], "conv_id long, turn long, role string, text string")
    plans, turns = repair_conversations(rows, Costs(rerole=9, delete=9, insert=1))
    assert plans.first()["audit"] == "IK"
    assert sorted(tuple(r) for r in turns.collect()) == [(1, 1, "user", ""), (1, 2, "assistant", "Yes.")]


def test_order_of_equal_turns_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, 3, "user", "b."), (1, 3, "user", "a."), (1, None, "user", "c.")],
                                 "conv_id long, turn long, role string, text string")
    assert [r["text"] for r in numbered_turns(rows).orderBy("place").collect()] == ["c.", "a.", "b."]
    plans, turns = repair_conversations(rows.limit(0))
    assert plans.collect() == turns.collect() == transcript_digests(turns).collect() == []
