"""Repaired conversations against trying all edits."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

from pathcast.llm.conversation_repair import repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, place long, later string"
BLANK = re.compile(r"[^\x20\x09-\x0D]")


def fault(rows, i):
    role, text = rows[i]
    letters = BLANK.findall(text)
    if not letters:
        return "blank"
    if (role, text) in rows[:i]:
        return "duplicate"
    return "" if letters[-1] in ".!?" else "truncated"


def cheapest(rows):
    """Cost, edits and lines of the best of all edits with up to two inserted turns in a row."""
    inserts = [(), *((r,) for r in "ua"), *product("ua", repeat=2)]
    options = []
    for i, (role, text) in enumerate(rows):
        own, found = fault(rows, i), [(3, "D", [])]
        if own not in ("blank", "duplicate"):
            extra = own == "truncated"
            found.append((extra, "K", [(role, text)]))
            found += [(2 + extra, "R", [(new, text)]) for new in ("user", "assistant")]
        options.append([(2 * len(new) + cost, "I" * len(new) + edit, [({"u": "user", "a": "assistant"}[r], "") for r in new] + lines) for new in inserts for cost, edit, lines in found])
    options.append([(2 * len(new), "I" * len(new), [({"u": "user", "a": "assistant"}[r], "") for r in new]) for new in inserts])
    best = None
    for chosen in product(*options):
        cost, audit = sum(c[0] for c in chosen), "".join(c[1] for c in chosen)
        if best is None or (cost, audit) < best[:2]:
            lines = [line for c in chosen for line in c[2]]
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in lines)):
                best = (cost, audit, "\n".join(f"{role}:{text}" for role, text in lines))
    return best


def test_repairs_equal_trying_all_edits(spark):
    # Made-up turns: all roles and faults, next to each other in many ways.
    pick = random.Random(4)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", ""], ["Yes.", "no", " \t", "", "Why? \n", "so on.", " "]
    conversations = {i: [(pick.choice(roles), pick.choice(texts)) for _ in range(pick.randrange(1, 4))] for i in range(60)}
    rows = [(i, turn, role, text, 0, "x") for i, own in conversations.items() for turn, (role, text) in enumerate(own)]
    found = {r["conv_id"]: r for r in repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert found.keys() == conversations.keys()
    for i, own in conversations.items():
        cost, audit, lines = cheapest(own)
        row = found[i]
        assert (row["cost"], row["audit"]) == (cost, audit), own
        assert row["repaired_sha256"] == hashlib.sha256(lines.encode()).hexdigest(), own
        faults = [fault(own, k) for k in range(len(own))]
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(own, own[1:])]
        assert row["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)


def test_turns_in_order_with_gaps_nulls_and_repeats(spark):
    # Made-up turns, with a missing number, a null number, role and text, and a repeated row.
    rows = [(1, 5, "assistant", "Fine.", 0, ""), (1, 2, "user", "How are you?", 0, ""), (1, 2, "user", "How are you?", 0, ""), (1, None, "system", "Be kind.", 0, ""), (2, None, None, None, 0, ""), (None, 1, "user", "Hm.", 0, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    edits = defaultdict(list)
    for r in repaired_turns(table).orderBy("place").collect():
        edits[r["conv_id"]].append((r["edit"], r["role"], r["text"], r["fault"]))
    assert edits[1] == [("K", "system", "Be kind.", ""), ("K", "user", "How are you?", ""), ("D", "user", "How are you?", "duplicate"), ("K", "assistant", "Fine.", "")]
    assert edits[2] == [("D", " ", " ", "blank")]
    assert edits[None] == [("K", "user", "Hm.", ""), ("I", "assistant", "", None)]
    gaps = {r["conv_id"]: r["gaps"] for r in repair_report(table).collect()}
    assert gaps == {1: 2, 2: 0, None: 0}


def test_a_very_long_conversation_and_an_empty_table(spark):
    turns = spark.range(40_000).selectExpr("9007199254740993 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
    rows = repair_report(turns).collect()
    assert [(r["conv_id"], r["cost"], r["audit"]) for r in rows] == [(9007199254740993, 0, "K" * 40_000)]
    assert repair_report(turns.limit(0)).count() == repaired_turns(turns.limit(0)).count() == 0
