"""Repairs against every possible edit sequence, on conversations made up for the tests."""

import hashlib
import random
from itertools import product

import pytest

from emporium.llm import turn_repair

INSERTS = [[], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]]


def sound(roles):
    initials = "".join(role[:1] for role in roles)
    rest = initials.removeprefix("s")
    return initials == "" or (rest != "" and rest == "ua" * (len(rest) // 2))


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        out.append("blank" if not words else "duplicate" if (role, text) in seen else
                   "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def by_trying_everything(rows):
    found, best = faults(rows), None
    ways = []
    for (role, _), fault in zip(rows, found):
        extra = 3 if fault == "truncated" else 0
        ways.append([(4, "D", None)] + ([] if fault in ("blank", "duplicate") else [
            (extra, "K", role), (3 + extra, "R", "user"), (3 + extra, "R", "assistant")]))
    for gaps in product(INSERTS, repeat=len(rows) + 1):
        added = 3 * sum(map(len, gaps))
        if best and added > best[0]:
            continue
        for edits in product(*ways):
            cost = added + sum(e[0] for e in edits)
            if best and cost > best[0]:
                continue
            turns, audit = [(r, "") for r in gaps[0]], "I" * len(gaps[0])
            for (_, edit, role), (_, text), gap in zip(edits, rows, gaps[1:]):
                turns += ([(role, text)] if role is not None else []) + [(r, "") for r in gap]
                audit += edit + "I" * len(gap)
            if sound([r for r, _ in turns]):
                best = min(best or (cost, audit, turns), (cost, audit, turns))
    return best


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(7)
    roles, texts = ["system", "user", "assistant", "tool", " ", "ü"], ["Yes.", "No!", "and then", " \n", "Why?\n", "…"]
    return {i: [(rng.choice(roles[:3] if i % 3 else roles), rng.choice(texts) + ("" if i % 2 else str(k) + "."))
                for k in range(rng.randint(1, 4))] for i in range(90)}


def test_reports_equal_trying_everything(spark, conversations):
    rows = [(i, turn, role, text, "extra") for i, held in conversations.items() for turn, (role, text) in enumerate(held)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string")
    got = {r.conv_id: r for r in turn_repair.repair_report(turns.repartition(5)).collect()}
    written = {}
    for r in turn_repair.repaired_turns(turns).orderBy("conv_id", "place").collect():
        written.setdefault(r.conv_id, []).append((r.role, r.text))
    assert got.keys() == conversations.keys()
    for i, held in conversations.items():
        cost, audit, repaired = by_trying_everything(held)
        found = faults(held)
        assert (got[i].cost, got[i].audit) == (cost, audit), held
        assert (got[i].blank, got[i].duplicate, got[i].truncated) == tuple(
            found.count(f) for f in ("blank", "duplicate", "truncated"))
        assert written.get(i, []) == repaired
        assert got[i].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
        assert got[i].gaps == 0


def test_a_long_conversation_is_parsed_in_pieces(spark):
    # One conversation holds nearly all rows; its turns skip a number every ten.
    rows = [(1, t + t // 10, "user" if t % 2 else "assistant", f"Turn {t % 700}.") for t in range(3000)]
    rows += [(2, None, None, None), (2, None, "user", "Hi."), (None, 5, "user", "Hi."), (None, 5, "user", "Hi.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    # So few rows would otherwise be read by one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert turn_repair._pieces(turn_repair._ordered(turns, "conv_id")).where("conv = 1").count() > 1
        got = {r.conv_id: r for r in turn_repair.repair_report(turns).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (got[1].gaps, got[1].duplicate, got[1].illegal, got[1].blank) == (299, 2300, 0, 0)
    # 2,300 repeated turns go; the first of the others is the assistant's, so it and the last user turn need a partner.
    assert got[1].cost == 4 * 2300 + 6 and got[1].audit.replace("D", "") == "I" + "K" * 700 + "I"
    assert (got[2].gaps, got[2].blank, got[2].audit, got[2].cost) == (0, 1, "DKI", 7)
    assert (got[None].gaps, got[None].duplicate, got[None].audit) == (0, 1, "KDI")


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_repair.repair_report(empty).count() == turn_repair.repaired_turns(empty).count() == 0
