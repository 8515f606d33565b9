"""Repair of conversations whose turns are missing, cut short, repeated or in the wrong role.

A repaired conversation has an optional system turn, then user and assistant in turns, or it is empty. Each turn is
kept, given another role or deleted, and empty turns may be inserted. The cheapest such edits are found by depth-first
branch-and-bound over one letter per turn; texts never enter the search.

Turns are taken by ``turn`` (nulls first), equal ones by role and text. Null roles and texts count as empty, rows
without ``conv_id`` form one conversation, and an empty table has none. A conversation may hold any share of all rows:
its turns are sorted and hashed as a stream, and only its letters are ever held at once.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from paysift.llm.tables import find_package, settled

#: Roles of a well-formed conversation and which may follow which.
ROLES = {"s": "system", "u": "user", "a": "assistant"}
LEGAL_PAIRS = ("su", "ua", "au")

#: Search states: nothing yet, after system, after user, after assistant. Each maps role initials to the next state.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The state that a turn with the expected role, user or assistant, leads to; and states in which a conversation may end.
EXPECTED, MAY_END = (2, 2, 3, 2), (True, False, False, True)

#: Letter of a turn that has to go. Others have the initial of their role, or NO_ROLE; in upper case if cut short.
MUST_GO, NO_ROLE = "-", "x"


@dataclass(frozen=True)
class Costs:
    """Cost of each edit, and of leaving in a turn that was cut short. Insertion must cost something."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    cut_short: int = 5


def _edits(letter: str, state: int, costs: Costs) -> Iterator[tuple[str, int, int]]:
    """Edit, cost and next state of each way to deal with a turn, in the order of the edits' initials."""
    yield "D", costs.delete, state
    if letter != MUST_GO:
        extra = costs.cut_short if letter.isupper() else 0
        kept = FOLLOWS[state].get(letter.lower())
        if kept is not None:
            yield "K", extra, kept
        yield "R", costs.rerole + extra, EXPECTED[state]


def _least_costs(letters: str, costs: Costs) -> array:
    """Lower bounds of what is left to pay: item 4 * i + s is for the turns from i on in state s."""
    bounds = array("q", bytes(32 * (len(letters) + 1)))
    for i in range(len(letters), -1, -1):
        if i == len(letters):
            here = [0 if ends else 3 * costs.insert for ends in MAY_END]
        else:
            here = [min(cost + bounds[4 * i + 4 + then] for _, cost, then in _edits(letters[i], state, costs))
                    for state in range(4)]
        for _ in range(3):
            here = [min(cost, costs.insert + here[EXPECTED[state]]) for state, cost in enumerate(here)]
        bounds[4 * i:4 * i + 4] = array("q", here)
    return bounds


def cheapest_edits(letters: str, costs: Costs = Costs()) -> tuple[int, str]:
    """Least cost of a repair, and the initials of its edits (Delete, Insert, Keep, Rerole); of several the first in
    ASCII order.

    Branches are taken in ASCII order. One is cut if it can't end below the incumbent, or if its place and state were
    reached before: that earlier way cost no more, and its initials come first. The incumbent starts with the least
    cost that the bounds allow and no edits, so that time grows in proportion to the conversation.
    """
    bounds, size = _least_costs(letters, costs), len(letters)
    incumbent, edits, found = bounds[0] + 1, "", False
    reached, path = bytearray(4 * (size + 1)), bytearray()
    stack = [(0, 0, 0, 0, "")]
    while stack:
        at, state, cost, depth, edit = stack.pop()
        if cost + bounds[4 * at + state] >= incumbent or reached[4 * at + state]:
            continue
        reached[4 * at + state] = 1
        del path[max(0, depth - 1):]
        path += edit.encode()
        if at == size and MAY_END[state]:
            incumbent, edits, found = cost, path.decode(), True
            continue
        ways = [("I", costs.insert, EXPECTED[state], at)]
        if at < size:
            ways += [(e, c, then, at + 1) for e, c, then in _edits(letters[at], state, costs)]
        stack += [(to, then, cost + c, depth + 1, e) for e, c, then, to in sorted(ways, reverse=True)]
    assert found
    return incumbent, edits


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Turns in order: ``conv_id``, ``place`` (from 1), ``turn``, ``role``, ``text`` and ``fault``.

    A fault is ``blank``, else ``duplicate`` (role and text came earlier in the conversation), else ``truncated`` (the
    text doesn't end in a full stop, exclamation or question mark), else null.
    """
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))
    order = W.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = rows.withColumn("place", F.row_number().over(order))
    copies = F.row_number().over(W.partitionBy("conv_id", "role", "text").orderBy("place"))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(copies > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return rows.select("conv_id", "place", "turn", "role", "text", fault.alias("fault"))


def _plan(letters: Column, costs: Costs) -> Column:
    @F.pandas_udf("cost long, audit string")
    def plan(values: pd.Series) -> pd.DataFrame:
        known = {v: cheapest_edits(v, costs) for v in set(values)}
        return pd.DataFrame([known[v] for v in values], columns=["cost", "audit"])

    return plan(letters)


def plan_repairs(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """A row per conversation of :func:`numbered_turns`: how many turn numbers are missing (``gaps``), turns by fault,
    neighbours whose roles don't follow each other (``illegal``), and the cheapest repair as ``cost`` and ``audit``."""
    find_package(turns.sparkSession)
    initial = F.substring("role", 1, 1)
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
              .otherwise(F.when(initial.isin(*ROLES), initial).otherwise(NO_ROLE)))
    letter = F.when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    pair = F.concat(F.lag(initial).over(W.partitionBy("conv_id").orderBy("place")), initial)
    rows = turns.select("conv_id", "turn", "fault", F.struct("place", letter.alias("letter")).alias("step"),
                        (~pair.isin(*LEGAL_PAIRS)).alias("illegal"),
                        (F.row_number().over(W.partitionBy("conv_id", "turn").orderBy("place")) == 1).alias("new_turn"))
    missing = F.max("turn") - F.min("turn") + 1 - F.count_if(F.col("new_turn") & F.col("turn").isNotNull())
    found = rows.groupBy("conv_id").agg(
        F.coalesce(missing, F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        F.array_join(F.array_sort(F.collect_list("step"))["letter"], "").alias("letters"))
    return found.withColumn("plan", _plan(F.col("letters"), costs)).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "plan.cost", "plan.audit")


def _edited_places(plans: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What each turn of the repaired conversations is made from."""
    for batch in plans:
        edits = np.frombuffer("".join(batch["audit"]).encode(), "S1")
        conversation = np.repeat(np.arange(len(batch)), batch["audit"].str.len())
        start = np.searchsorted(conversation, np.arange(len(batch)))

        def numbered(counted: np.ndarray) -> np.ndarray:
            """Number from 1 of each counted edit within its conversation."""
            before = np.concatenate([[0], np.cumsum(counted)])
            return before[1:] - before[start][conversation]

        stays = edits != b"D"
        place, repaired_place = numbered(edits != b"I"), numbered(stays)
        count = np.bincount(conversation, stays, len(batch)).astype(np.int64)
        # Roles alternate and end with the assistant, so counting back from the end tells them apart.
        assistant = (count[conversation] - repaired_place) % 2 == 0
        yield pd.DataFrame({
            "conv_id": batch["conv_id"].to_numpy()[conversation[stays]],
            "place": np.where(edits == b"I", 0, place)[stays], "repaired_place": repaired_place[stays],
            "edit": edits[stays].astype(str), "expected": np.where(assistant, ROLES["a"], ROLES["u"])[stays]})


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Turns after the planned edits: ``conv_id``, ``place`` (from 1), ``role`` and ``text``."""
    kind = plans.schema["conv_id"].dataType
    edits = plans.select(F.col("conv_id").cast("string"), "audit").mapInPandas(
        _edited_places, "conv_id string, place int, repaired_place int, edit string, expected string")
    edits = edits.withColumn("conv_id", F.col("conv_id").cast(kind))
    old = turns.select(F.col("conv_id").alias("old_conv"), F.col("place").alias("old_place"), "role", "text")
    joined = edits.join(old, F.col("conv_id").eqNullSafe(F.col("old_conv")) & (F.col("place") == F.col("old_place")), "left")
    return joined.select("conv_id", F.col("repaired_place").alias("place"),
                         F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("expected")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))


def repair_conversations(conversations: DataFrame, costs: Costs = Costs()) -> tuple[DataFrame, DataFrame]:
    """The plans of :func:`plan_repairs` and the turns of :func:`repaired_turns`."""
    turns = settled(numbered_turns(conversations))
    plans = settled(plan_repairs(turns, costs))
    return plans, repaired_turns(turns, plans)


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hashes conversations whose lines come one after the other, in any number of batches."""
    current, digest = None, None
    for batch in batches:
        done = []
        for conv_id, place, line in zip(batch["conv_id"], batch["place"], batch["line"]):
            if place == 1:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.encode())
        yield pd.DataFrame(done, columns=["conv_id", "sha256"])
    if digest is not None:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["conv_id", "sha256"])


def transcript_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's lines ``role:text``, joined by line breaks.

    ``turns`` has ``conv_id``, ``place`` from 1 without gaps, ``role`` and ``text``.
    """
    find_package(turns.sparkSession)
    lines = turns.select(F.col("conv_id").cast("string"), "place", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    digests = ordered.mapInPandas(_digests, "conv_id string, sha256 string")
    return digests.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))
