"""Conversation repair against a search over all strings of edits. All turns are made up for the test."""

import hashlib
import random
import re

from dichot.llm.conversations import apply_repairs, cheapest_edits, plan_repairs, report_repairs

GOOD = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string, place int"


def searched(codes):
    """The cheapest edits by trying every string, cheapest first."""
    best = None
    todo = [(0, "", "", 0)]
    limit = 2 * len(codes)  # deleting every turn is always possible
    while todo:
        cost, audit, roles, place = todo.pop()
        if cost > limit:
            continue
        if place == len(codes) and GOOD.fullmatch(roles):
            best = min(best or (cost, audit), (cost, audit))
            limit = min(limit, cost)
        for role in "ua":
            todo.append((cost + 5, audit + "I", roles + role, place))
        if place < len(codes):
            fault, kind = divmod(codes[place], 4)
            todo.append((cost + 2, audit + "D", roles, place + 1))
            if fault < 2:
                todo.append((cost + 5 * fault, audit + "K", roles + "suao"[kind], place + 1))
                todo += [(cost + 1 + 5 * fault, audit + "R", roles + role, place + 1) for role in "ua"]
    return best


def test_edits_are_the_cheapest_and_first_by_letter():
    rng = random.Random(5)
    for size in range(8):
        for _ in range(40):
            codes = bytes(rng.choice([0, 1, 1, 2, 2, 3, 5, 6, 9, 14]) for _ in range(size))
            assert cheapest_edits(codes) == searched(codes), codes


def test_long_conversations():
    assert cheapest_edits(bytes([1, 2]) * 200_000) == (0, "K" * 400_000)


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 3, "user", "Hi!"), (1, 4, "assistant", "Well"), (1, 9, "assistant", "Yes.\n"),
        (2, None, None, None), (2, None, "user", " \t"), (3, 5, "tool", "Done."), (3, 5, "tool", "Done."), (3, 6, "assistant", "OK."),
        (None, 1, "user", "A?"), (None, 2, "assistant", "B."), (4, 1, "user", "Only this."),
    ]
    turns = spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA).repartition(4)
    plans = plan_repairs(turns)
    found = {r[0]: tuple(r[1:]) for r in plans.collect()}
    assert found == {
        1: (5, 0, 1, 1, 2, 4, "KKDDK"), 2: (0, 2, 0, 0, 1, 4, "DD"), 3: (0, 0, 1, 0, 2, 3, "RDK"), None: (0, 0, 0, 0, 0, 0, "KK"), 4: (0, 0, 0, 0, 0, 2, "D"),
    }
    repaired = {}
    for conv, place, role, text in apply_repairs(turns, plans).collect():
        repaired.setdefault(conv, []).append((place, role, text))
    assert repaired == {
        1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Yes.\n")],
        3: [(0, "user", "Done."), (1, "assistant", "OK.")], None: [(0, "user", "A?"), (1, "assistant", "B.")],
    }
    report = {r["conv_id"]: r for r in report_repairs(turns, turns.select("conv_id").union(spark.range(9, 10))).collect()}
    assert report[3]["repaired_sha256"] == hashlib.sha256(b"user:Done.\nassistant:OK.").hexdigest()
    assert len(report) == 6 and report[9]["audit"] == "" and report[9]["cost"] == 0
    assert report[9]["repaired_sha256"] == report[2]["repaired_sha256"] == hashlib.sha256().hexdigest()


def test_insertions_fill_a_gap(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(1, 10) if i != 4]
    turns = spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA)
    plan = plan_repairs(turns).first()
    codes = bytes(1 if r[2] == "user" else 2 for r in rows)
    assert (plan["cost"], plan["audit"]) == searched(codes) and plan["gaps"] == 1


def test_no_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert plan_repairs(nothing).count() == 0 and report_repairs(nothing, nothing).count() == 0
