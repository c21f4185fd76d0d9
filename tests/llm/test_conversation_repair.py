"""Repairs of made-up conversations against trying out every edit."""

import itertools
import random
import re

from aeromaint.llm import conversation_repair as CR

COLUMNS = "conv_id long, turn long, role string, text string, id int, cost string"


def brute_force(turns, most_inserts=4):
    """The cheapest, then alphabetically first edits among all sequences."""
    best = None
    for inserts in range(most_inserts + 1):
        for kept in itertools.product("DKR", repeat=len(turns)):
            for places in itertools.combinations_with_replacement(range(len(turns) + 1), inserts):
                edits = "".join("I" * places.count(i) + (kept[i] if i < len(turns) else "") for i in range(len(turns) + 1))
                options, cost, i = [""], 0, 0
                for edit in edits:
                    if edit == "I":
                        options, cost = [o + r for o in options for r in "ua"], cost + 2
                        continue
                    turn, i = turns[i], i + 1
                    if edit == "D":
                        cost += 3
                        continue
                    if turn.must_go:
                        options = []
                    cost += 2 * (edit == "R") + turn.cut_off
                    options = [o + r for o in options for r in ("ua" if edit == "R" else turn.initial)]
                if any(re.fullmatch("(s?(ua)+)?", o) for o in options):
                    best = min(best or (cost, edits), (cost, edits))
    return best


def test_cheapest_edits_equal_trying_out_all():
    rng = random.Random(5)
    for _ in range(150):
        turns = [CR.Turn(rng.choice("suuaa "), rng.random() < 0.2, rng.random() < 0.3) for _ in range(rng.randrange(5))]
        assert CR.cheapest_edits(turns) == brute_force(turns), turns


def test_long_conversations_stay_quick():
    rng = random.Random(6)
    turns = [CR.Turn(rng.choice("sua"), rng.random() < 0.2, rng.random() < 0.3) for _ in range(50_000)]
    cost, edits = CR.cheapest_edits(turns)
    assert cost > 0 and len(edits) >= len(turns)


def test_report_and_repair(spark):
    rows = [  # invented chat turns with faults put in on purpose
        (1, 0, "user", "Hello there."), (1, 1, "assistant", "Hi!"), (1, 3, "user", "What is this"), (1, 4, "user", " \n"),
        (2, None, "system", "Be brief."), (2, 7, "user", "Why?"), (2, 7, "user", "Why?"), (2, 9, "assistant", "Because."),
        (3, 0, None, None), (4, 0, "assistant", "First."), (None, 1, "user", "No conversation."),
    ]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], COLUMNS)
    got = {r["conv_id"]: r for r in CR.repair_conversations(frame).collect()}
    summary = {k: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"])
               for k, r in got.items()}
    assert summary == {
        1: (1, 1, 0, 1, 1, 6, "KKDD"),
        2: (1, 0, 1, 0, 1, 3, "KKDK"),
        3: (0, 1, 0, 0, 0, 3, "D"),
        4: (0, 0, 0, 0, 0, 2, "IK"),
        None: (0, 0, 0, 0, 0, 2, "KI"),
    }
    assert [tuple(t) for t in got[4]["turns"]] == [("user", ""), ("assistant", "First.")]
    assert [t["role"] for t in got[2]["turns"]] == ["system", "user", "assistant"]
    assert got[3]["turns"] == []


def test_no_turns(spark):
    assert CR.repair_conversations(spark.createDataFrame([], COLUMNS)).count() == 0
