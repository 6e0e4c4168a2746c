"""Repairing the structure of conversations with the cheapest edits.

A conversation should go: system (or not), user, assistant, user, assistant, and so on, or be empty. Each turn is kept (K),
given to the role that is due (R) or deleted (D), and empty turns can be inserted (I). The turns still to come enter a decision only
through the least cost of going on from each of four states. These costs are worked out from the end backwards, but
kept only every square root of n turns. On the way forward each block's costs are worked out again, and of the edits
that keep to the least cost the first by letter is taken.

The decisions need one byte for each turn. Texts pass by in order, a batch at a time, so a conversation of any length
fits in a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dichot.llm.storage import stored

SYSTEM, USER, ASSISTANT, OTHER = range(4)
FINE, TRUNCATED, BLANK, DUPLICATE = range(4)
DELETE, INSERT, REROLE, LEFT_TRUNCATED = 2, 5, 1, 5

#: States: nothing yet, after system, after user, after assistant. Only the first and the last may end.
DUE = (2, 2, 3, 2)  # the state after the role that is due
KEPT = {SYSTEM: {0: 1}, USER: {0: 2, 1: 2, 3: 2}, ASSISTANT: {2: 3}, OTHER: {}}
END = (0, 2 * INSERT, INSERT, 0)
NAMES = {2: "user", 3: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

Step = tuple[tuple[int, ...], int, tuple[tuple[str, int], ...]]


@cache
def step_back(code: int, costs: tuple[int, ...]) -> Step:
    """The least costs from before a turn, given those from behind it; what was taken off them all so that the least is 0;
    and for each state the first edit by letter that keeps to them, with the state it leads to.

    ``code`` is the turn's role plus 4 times its fault. The arguments take few values, so the results are remembered."""
    fault, role = divmod(code, 4)
    options: list[list[tuple[int, str, int]]] = [[(DELETE + costs[state], "D", state)] for state in range(4)]
    if fault < BLANK:
        extra = LEFT_TRUNCATED if fault == TRUNCATED else 0
        for state in range(4):
            options[state].append((extra + REROLE + costs[DUE[state]], "R", DUE[state]))
            if state in KEPT[role]:
                options[state].append((extra + costs[KEPT[role][state]], "K", KEPT[role][state]))
    plain = [min(o)[0] for o in options]
    # One insertion can be followed by another, but never by a third: that would be back in the same state.
    once = [min(plain[s], INSERT + plain[DUE[s]]) for s in range(4)]
    least = [min(plain[s], INSERT + once[DUE[s]]) for s in range(4)]
    for state in range(4):
        options[state].append((INSERT + least[DUE[state]], "I", DUE[state]))
    edits = tuple(min((letter, to) for cost, letter, to in options[s] if cost == least[s]) for s in range(4))
    low = min(least)
    return tuple(x - low for x in least), low, edits


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The least cost of repairing a conversation, and the first string of edits by letter that has it."""
    size = isqrt(len(codes)) + 1
    costs, cost, checkpoints = END, 0, []
    for first in range((len(codes) - 1) // size * size, -1, -size):
        checkpoints.append(costs)
        for code in reversed(codes[first : first + size]):
            costs, low, _ = step_back(code, costs)
            cost += low
    cost += costs[0]
    state, audit = 0, []
    for first in range(0, len(codes), size):
        costs, block = checkpoints.pop(), []
        for code in reversed(codes[first : first + size]):
            costs, _, edits = step_back(code, costs)
            block.append(edits)
        while block:
            letter, state = block[-1][state]
            audit.append(letter)
            if letter != "I":
                block.pop()
    return cost, "".join(audit) + "I" * (END[state] // INSERT)


def runs(column: pa.Array) -> Iterator[tuple[int | None, int, int]]:
    """Each value of an ordered column of numbers, with the range of its rows."""
    if len(column):
        values, empty = column.fill_null(0).to_numpy(), column.is_null().to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((values[1:] != values[:-1]) | (empty[1:] != empty[:-1])) + 1
        for a, z in zip([0, *cuts.tolist()], [*cuts.tolist(), len(column)], strict=True):
            yield column[a].as_py(), a, z


def keyed(turns: DataFrame) -> DataFrame:
    """``turns`` with nulls as one space, and ``key``, which tells texts apart and orders them by their beginnings."""
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    return filled.withColumn("key", F.concat(F.substring("text", 1, 64), F.lit("\0"), F.sha2("text", 256)))


PLAN = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation in ``turns`` (conv_id, turn, role, text).

    Returns conv_id; ``gaps``, the numbers missing between the first turn and the last; ``blank``, ``duplicate`` and
    ``truncated``, turns whose first fault it is to have no visible character, to repeat role and text of an earlier turn, or to end in
    none of ``.!?``; ``illegal``, neighbours whose roles may not follow each other; ``cost``; and ``audit``, the
    edits' letters in order. Keeping costs 0, rerole 1, deletion 2 (which blank and repeated turns need) and insertion
    5; a truncated turn that stays costs 5 more. Null turn numbers come first and make no gap; a null role or text
    reads as one space, and rows without a conv_id are one conversation. An empty table gives an empty one. Other columns are not used.
    """
    visible = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), -1, 1)
    fault = F.when(visible == "", BLANK).when(visible.isin(".", "!", "?"), FINE).otherwise(TRUNCATED)
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    slim = keyed(turns).select("conv_id", "turn", "role", "key", fault.alias("fault"), role.alias("kind"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "key").orderBy("turn")) > 1
    marked = slim.withColumn("again", again).withColumn("fault", F.when(F.col("again") & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault")))
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "key", "again")

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, codes, numbers = None, bytearray(), Numbers()
        for batch in batches:
            coded = (batch.column(2).to_numpy() + 4 * batch.column(3).to_numpy()).astype(np.uint8).tobytes()
            done = []
            for conv, a, z in runs(batch.column(0)):
                if codes and conv != current:
                    done.append(planned(current, codes, numbers))
                    codes, numbers = bytearray(), Numbers()
                current = conv
                codes += coded[a:z]
                numbers.add(batch.column(1)[a:z].drop_null().to_numpy())
            yield rows(done)
        if codes:
            yield rows([planned(current, codes, numbers)])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        names = [x.split()[0] for x in PLAN.split(", ")]
        columns = zip(*done, strict=True) if done else [()] * len(names)
        return pa.record_batch([pa.array(c, pa.string() if n == "audit" else pa.int64()) for n, c in zip(names, columns, strict=True)], names)

    return ordered.select("conv_id", "turn", "kind", "fault").mapInArrow(plan, PLAN)


class Numbers:
    """The first, the last and the number of distinct turn numbers, which come in order."""

    def __init__(self):
        self.first = self.last = None
        self.distinct = 0

    def add(self, turns: np.ndarray) -> None:
        if len(turns):
            self.distinct += int((turns[1:] != turns[:-1]).sum()) + int(turns[0] != self.last)
            self.first = int(turns[0]) if self.first is None else self.first
            self.last = int(turns[-1])

    def gaps(self) -> int:
        return self.last - self.first + 1 - self.distinct if self.distinct else 0


def planned(conv: int | None, codes: bytearray, numbers: Numbers) -> tuple:
    all_codes = np.frombuffer(codes, np.uint8)
    faults, kinds = np.bincount(all_codes // 4, minlength=4), all_codes % 4
    pairs = 4 * kinds[:-1] + kinds[1:]
    legal = np.isin(pairs, [4 * SYSTEM + USER, 4 * USER + ASSISTANT, 4 * ASSISTANT + USER]).sum()
    cost, audit = cheapest_edits(bytes(codes))
    return conv, numbers.gaps(), int(faults[BLANK]), int(faults[DUPLICATE]), int(faults[TRUNCATED]), int(len(pairs) - legal), cost, audit


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns of each conversation, side by side and in order: conv_id, place (from 0), role and text.

    ``plans`` has conv_id and audit as :func:`plan_repairs` gives them for the same ``turns``."""
    texts = keyed(turns).withColumn("audit", F.lit(None).cast("string"))
    edits = plans.select("conv_id", F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), F.lit("").alias("key"), "audit")
    # A conversation's edits come before its turns.
    ordered = edits.unionByName(texts).withColumn("is_turn", F.col("audit").isNull()).repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "key")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, state, place = None, "", 0, 0, 0
        for batch in batches:
            roles, audits = batch.column(1).to_pylist(), batch.column(3).to_pylist()
            out: list[tuple] = []

            def insert() -> None:
                nonlocal at, state, place
                while at < len(audit) and audit[at] == "I":
                    state = DUE[state]
                    out.append((conv, place, NAMES[state], None))
                    at, place = at + 1, place + 1

            for row, edits in enumerate(audits):
                insert()
                if edits is not None:
                    conv, audit, at, state, place = batch.column(0)[row].as_py(), edits, 0, 0, 0
                    continue
                if audit[at] != "D":
                    kept = audit[at] == "K"
                    state = KEPT[INITIALS[roles[row][:1]]][state] if kept else DUE[state]
                    out.append((conv, place, roles[row] if kept else NAMES[state], row))
                    place += 1
                at += 1
            insert()
            columns = list(zip(*out, strict=True)) or [()] * 4
            text = batch.column(2).take(pa.array(columns[3], pa.int64())).fill_null("")
            yield pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string()), text], ["conv_id", "place", "role", "text"])

    return ordered.select("conv_id", "role", "text", "audit").mapInArrow(repair, "conv_id bigint, place bigint, role string, text string")


def checksums(repaired: DataFrame) -> DataFrame:
    """``repaired_sha256`` of each conversation that :func:`apply_repairs` leaves: of ``role:text`` for each turn, a newline between two.

    Reads the turns as they come, so ``repaired`` must be that function's own result."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, running = None, None
        for batch in batches:
            done = []
            for current, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 0:
                    if running:
                        done.append((conv, running.hexdigest()))
                    conv, running = current, hashlib.sha256()
                running.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield rows(done)
        if running:
            yield rows([(conv, running.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([x[0] for x in done], pa.int64()), pa.array([x[1] for x in done], pa.string())], ["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(digest, "conv_id bigint, repaired_sha256 string")


def report_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a checksum of the repaired turns for each conv_id of ``conversations``.

    A conversation without rows in ``turns`` has no faults, an empty audit and the checksum of an empty text."""
    plans = stored(plan_repairs(turns))
    repaired = stored(checksums(apply_repairs(turns, plans)))
    every = conversations.select("conv_id").distinct()
    for table in (plans, repaired):
        own = table.withColumnRenamed("conv_id", "its_id")
        every = every.join(own, F.col("conv_id").eqNullSafe(F.col("its_id")), "left").drop("its_id")
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return every.fillna(0, numbers).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
