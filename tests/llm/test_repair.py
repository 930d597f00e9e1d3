"""Conversation repair against all possible edits of small conversations."""

from __future__ import annotations

import random
import re

from shardprofile.llm import repair as r


def all_audits(turns, most_inserts=3):
    """(cost, audit, role initials) of every way to edit ``turns``."""
    found = [(0, "", "")]

    def with_inserts(options):
        every = list(options)
        for _ in range(most_inserts):
            options = [(c + 5, a + "I", i + x) for c, a, i in options for x in "ua" if a.count("I") < most_inserts]
            every += options
        return every

    found = with_inserts(found)
    for initial, must_go, truncated in turns:
        after = [(c + 2, a + "D", i) for c, a, i in found]
        if not must_go:
            stays = 5 if truncated else 0
            after += [(c + stays, a + "K", i + initial) for c, a, i in found]
            after += [(c + stays + 1, a + "R", i + x) for c, a, i in found for x in "ua"]
        found = with_inserts(after)
    return [(c, a) for c, a, i in found if re.fullmatch("(s?(ua)+)?", i)]


def test_audits_are_the_cheapest_and_first_of_all():
    rng = random.Random(4)
    for _ in range(150):
        turns = [(rng.choice("suat"), rng.random() < 0.2, rng.random() < 0.3) for _ in range(rng.randint(0, 4))]
        assert r.cheapest_audit(turns) == min(all_audits(turns, 2)), turns


def plain_search(turns):
    """The same search over whole strings instead of linked nodes."""
    def insert(states):
        for x in "ua":
            for s in [s for s in states if (s, x) in r.AFTER]:
                to = r.AFTER[s, x]
                states[to] = min(states.get(to, (10**9, "")), (states[s][0] + 5, states[s][1] + "I"))
        return states

    best = insert({0: (0, "")})
    for initial, must_go, truncated in turns:
        after = {}
        for s, (c, a) in best.items():
            options = [(s, c + 2, "D")]
            if not must_go:
                stays = 5 * truncated
                options += [(r.AFTER[s, initial], c + stays, "K")] if (s, initial) in r.AFTER else []
                options += [(r.AFTER[s, x], c + stays + 1, "R") for x in "ua" if (s, x) in r.AFTER]
            for to, cost, edit in options:
                after[to] = min(after.get(to, (10**9, "")), (cost, a + edit))
        best = insert(after)
    return min(best[s] for s in r.COMPLETE if s in best)


def test_long_conversations_and_equal_hashes(monkeypatch):
    rng = random.Random(9)
    turns = [(rng.choice("uuaas"), rng.random() < 0.1, rng.random() < 0.1) for _ in range(1500)]
    wanted = plain_search(turns)
    assert r.cheapest_audit(turns) == wanted
    monkeypatch.setattr(r, "MODULUS", 3)  # most beginnings collide, so only the real comparison decides
    assert r.cheapest_audit(turns[:300]) == plain_search(turns[:300])


def test_rows_of_every_conversation(spark):
    rows = [  # made-up chat turns
        (1, 1, "system", "Be kind."), (1, 2, "user", "Hi?"), (1, 2, "user", "Hi?"), (1, 5, "assistant", "Hello"),
        (2, None, None, None), (2, 3, "assistant", "Yes."), (2, 4, "tool", "ok.\n"), (None, 1, "user", "a."), (None, 2, "assistant", "b."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    listed = spark.createDataFrame([(1,), (7,)], "conv_id long")
    got = {x["conv_id"]: x.asDict(recursive=True) for x in r.repair_conversations(turns, listed).collect()}
    assert set(got) == {1, 2, None, 7}
    assert [got[1][k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")] == [2, 0, 1, 1, 1, 6, "RRDD"]
    assert got[2]["audit"] == "DRR" and got[2]["cost"] == 4
    assert got[2]["repaired"] == [{"role": "user", "text": "Yes."}, {"role": "assistant", "text": "ok.\n"}]
    assert got[None]["audit"] == "KK" and got[7]["audit"] == "" and got[7]["repaired"] == [] and got[7]["cost"] == 0
    assert r.repair_digests(turns.limit(0)).count() == 0
    clashing = turns.selectExpr("*", "'own' as is_turn", "'own' as audit")
    assert r.repair_digests(clashing).count() == 3


def test_roles_follow_from_the_audit():
    turns = [("system", "s"), ("user", "x"), ("assistant", "b"), ("assistant", "c")]
    assert r.apply_audit("KDRK", turns) == [("system", "s"), ("user", "b"), ("assistant", "c")]
    assert r.apply_audit("IK", [("assistant", "a")]) == [("user", ""), ("assistant", "a")]
