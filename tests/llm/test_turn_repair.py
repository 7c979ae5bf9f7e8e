"""Conversation repair against a listing of all edits. All turns are made up for the test."""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from parcelstar.llm import turn_repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, fault string"
BLANK = " \t\n\x0b\x0c\r"


def _faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        visible = (text or "").strip(BLANK)
        out.append("blank" if not visible else "duplicate" if (role, text) in seen else
                   "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def _cheapest(turns):
    """Lowest cost, its smallest initials and the repaired lines, by trying everything."""
    best = None
    faults = _faults(turns)
    inserts = ["", "I", "II"]
    # An inserted role is free to be either, so each insertion and each new role branches.
    for edits in itertools.product("DKR", repeat=len(turns)):
        if any(e != "D" and f in ("blank", "duplicate") for e, f in zip(edits, faults, strict=True)):
            continue
        for gaps in itertools.product(inserts, repeat=len(turns) + 1):
            audit = "".join(g + e for g, e in zip(gaps, [*edits, ""], strict=True))
            cost = 5 * audit.count("I") + 2 * audit.count("D") + audit.count("R") + \
                5 * sum(e != "D" and f == "truncated" for e, f in zip(edits, faults, strict=True))
            if best and (cost, audit) >= best[:2]:
                continue
            free, left = audit.count("I") + audit.count("R"), iter(turns)
            steps = [(a, None if a == "I" else next(left)) for a in audit]
            for roles in itertools.product(["user", "assistant"], repeat=free):
                named, lines = iter(roles), []
                for a, turn in steps:
                    if a != "D":
                        lines.append((turn[1] if a == "K" else next(named), turn[2] if turn else ""))
                if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "?" for role, _ in lines)):
                    best = (cost, audit, "\n".join(f"{r}:{t}" for r, t in lines))
    return best


def test_repairs_equal_trying_everything(spark):
    rng = random.Random(3)
    roles, texts = ["user", "assistant", "system", "tool", " "], ["Yes.", "No!", "and", " ", "", "Why? "]
    conversations = {c: sorted((t, rng.choice(roles[:rng.choice([2, 3, 5])]), rng.choice(texts + [f"So {c}{t}."] * 4))
                               for t in rng.choices(range(6), k=rng.randint(1, 4))) for c in range(150)}
    rows = [(c, *turn, None) for c, turns in conversations.items() for turn in turns]
    rng.shuffle(rows)
    got = {r.conv_id: r for r in turn_repair.summarise(turn_repair.repair(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert set(got) == set(conversations)
    for c, turns in conversations.items():
        cost, audit, lines = _cheapest(turns)
        row, faults = got[c], _faults(turns)
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, hashlib.sha256(lines.encode()).hexdigest()), turns
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
        assert row.gaps == turns[-1][0] - turns[0][0] + 1 - len({t for t, *_ in turns})


def test_settled_edits_leave_the_tree():
    repair, most = turn_repair.TurnRepair(), 0
    for i in range(20_000):
        list(repair.add((i, ["user", "assistant", "tool"][i % 7 % 3], f"Turn {i}.", None)))
        most = max(most, len(repair._turns))
    assert most < 30


@pytest.mark.parametrize("roles", [["tool"], ["user"], ["tool", "system"]])
def test_long_stretches_without_a_sound_pair(roles):
    repair, n = turn_repair.TurnRepair(), 20_001
    edits = [e for i in range(n) for e in repair.add((i, roles[i % len(roles)], f"Turn {i}.", None))] + list(repair.end())
    assert len(edits) == n and edits[0][0] == "D"


def test_nulls_and_missing_conversations(spark):
    rows = [(None, None, None, None, "x"), (None, 1, "user", "Hi.", "x"), (1, None, "user", "Hi.", None), (1, 4, "assistant", "Ho.", None),
            (1, 4, "assistant", "Ho.", None), (2, 5, None, "Hm.", None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = turns.select("conv_id").union(spark.range(7, 8).toDF("conv_id"))
    got = {r.conv_id: tuple(r)[1:8] for r in turn_repair.repaired_summary(turns, ids).collect()}
    assert got == {None: (0, 1, 0, 0, 1, 4, "DD"), 1: (0, 0, 1, 0, 1, 2, "KKD"), 2: (0, 0, 0, 0, 0, 2, "D"), 7: (0, 0, 0, 0, 0, 0, "")}
    nothing = turn_repair.repaired_summary(turns.limit(0), turns.where(F.col("conv_id") == 1)).first()
    assert nothing.repaired_sha256 == hashlib.sha256(b"").hexdigest()
