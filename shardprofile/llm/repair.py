"""Cheapest repair of damaged conversations.

A conversation is sound when its roles read as an optional system turn and
then pairs of user and assistant, and no turn is blank, repeated or cut short.
``repair_conversations`` finds the cheapest edits that make it so.  Per turn it
keeps it, gives it another role or deletes it, and it may insert empty turns
anywhere.  The edits' initials (K, R, D, I) in order are the audit; of equally
cheap audits the first in ASCII order is taken.

The search goes through a conversation once and holds the best audit for each
of the four states that the roles can be in.  Audits are linked nodes that share their
beginnings, so a further edit costs one node.  Two equally cheap audits are
compared where they first differ: rolling hashes and ancestors at distances of
powers of two find that place in logarithmic time, and beginnings whose hashes
agree are compared for real, once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardprofile.llm.batches import ROWS

COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED_COST = 5  # of a truncated turn that stays
USER, ASSISTANT = "user", "assistant"
# States of the roles so far: nothing, a system turn, a user turn last, an assistant turn last.
NOTHING, SYSTEM, ASKED, ANSWERED = range(4)
AFTER = {
    (NOTHING, "s"): SYSTEM, (NOTHING, "u"): ASKED, (SYSTEM, "u"): ASKED, (ANSWERED, "u"): ASKED, (ASKED, "a"): ANSWERED,
}
COMPLETE = (NOTHING, ANSWERED)
LEGAL_PAIRS = ("su", "ua", "au")
BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"
MODULUS, BASE = (1 << 61) - 1, 1_000_003

RESULT = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired array<struct<role: string, text: string>>"
)
REPAIRED = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


class Audit:
    """An audit as a node: its last edit and, by ``ancestors``, all shorter beginnings."""

    __slots__ = ("edit", "length", "hash", "ancestors", "same")

    def __init__(self, before: Audit | None, edit: str):
        self.edit, self.same = edit, self
        if before is None:
            self.length, self.hash, self.ancestors = 0, 0, ()
            return
        self.length = before.length + 1
        self.hash = (before.hash * BASE + ord(edit)) % MODULUS
        ancestors, node, power = [before], before, 0
        while len(node.ancestors) > power:  # the ancestor twice as far is the ancestor's ancestor
            node = node.ancestors[power]
            ancestors.append(node)
            power += 1
        self.ancestors = tuple(ancestors)

    def beginning(self, length: int) -> Audit:
        """The node of the first ``length`` edits."""
        node, rest = self, self.length - length
        while rest:
            power = rest.bit_length() - 1
            node, rest = node.ancestors[power], rest - (1 << power)
        return node

    def edits(self) -> str:
        found, node = [], self
        while node.length:
            found.append(node.edit)
            node = node.ancestors[0]
        return "".join(reversed(found))


def _group(node: Audit) -> Audit:
    """The node that stands for all nodes known to spell the same edits."""
    while node.same is not node:
        node.same = node.same.same
        node = node.same
    return node


def _really_equal(a: Audit, b: Audit) -> bool:
    """Whether two beginnings of one length and hash spell the same edits."""
    met = []
    while _group(a) is not _group(b):
        if a.edit != b.edit:
            return False
        met.append((a, b))
        a, b = a.ancestors[0], b.ancestors[0]
    for a, b in met:
        _group(b).same = _group(a)
    return True


def comes_first(a: Audit, b: Audit) -> bool:
    """Whether audit ``a`` precedes ``b`` in ASCII order."""
    shorter = min(a.length, b.length)
    x, y = a.beginning(shorter), b.beginning(shorter)
    if x.hash == y.hash:
        return a.length < b.length if _really_equal(x, y) else a.edits() < b.edits()
    for power in range(shorter.bit_length() - 1, -1, -1):
        if len(x.ancestors) > power and x.ancestors[power].hash != y.ancestors[power].hash:
            x, y = x.ancestors[power], y.ancestors[power]
    if not _really_equal(x.ancestors[0], y.ancestors[0]):
        return a.edits() < b.edits()
    return x.edit < y.edit


def cheapest_audit(turns: Iterable[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and audit for turns given as (role's initial, must go, truncated)."""
    best: dict[int, tuple[int, Audit]] = {NOTHING: (0, Audit(None, ""))}

    def offer(to: dict, state: int, cost: int, before: Audit, edit: str) -> None:
        known = to.get(state)
        if known is None or cost < known[0]:
            to[state] = (cost, Audit(before, edit))
        elif cost == known[0]:
            node = Audit(before, edit)
            if comes_first(node, known[1]):
                to[state] = (cost, node)

    def insert(states: dict) -> None:
        for initial in "ua":  # a user turn may be followed by an inserted answer
            for state in [s for s in states if (s, initial) in AFTER]:
                cost, audit = states[state]
                offer(states, AFTER[state, initial], cost + COSTS["I"], audit, "I")

    insert(best)
    for initial, must_go, truncated in turns:
        following: dict[int, tuple[int, Audit]] = {}
        stays = TRUNCATED_COST if truncated else 0
        for state, (cost, audit) in best.items():
            offer(following, state, cost + COSTS["D"], audit, "D")
            if must_go:
                continue
            if (state, initial) in AFTER:
                offer(following, AFTER[state, initial], cost + stays + COSTS["K"], audit, "K")
            for other in "ua":
                if (state, other) in AFTER:
                    offer(following, AFTER[state, other], cost + stays + COSTS["R"], audit, "R")
        insert(following)
        best = following
    ends = [best[s] for s in COMPLETE if s in best]
    cost, audit = ends[0]
    for other_cost, other in ends[1:]:
        if other_cost < cost or other_cost == cost and comes_first(other, audit):
            cost, audit = other_cost, other
    return cost, audit.edits()


def apply_audit(audit: str, turns: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The (role, text) turns that are left of ``turns`` after the edits of ``audit``."""
    stay = len(audit) - audit.count("D")
    repaired, rest = [], iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":  # an even number of turns ahead begins a pair
            role = ASSISTANT if (stay - len(repaired)) % 2 else USER
        repaired.append((role, text))
    return repaired


def repair(turns: list[tuple[int | None, str, str]]) -> dict:
    """Faults, cheapest audit and repaired turns of one conversation in order."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    seen, steps = set(), []
    for _, role, text in turns:
        bare = text.rstrip(BLANKS)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        steps.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {turn for turn, _, _ in turns if turn is not None}
    cost, audit = cheapest_audit(steps)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, **faults,
        "illegal": sum(a[0] + b[0] not in LEGAL_PAIRS for a, b in zip(steps, steps[1:])),
        "cost": cost, "audit": audit, "repaired": apply_audit(audit, [t[1:] for t in turns]),
    }


def _repair_sorted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair of each conversation of a partition whose rows come sorted by conversation and turn."""
    found: list[tuple] = []

    def result() -> pa.RecordBatch:
        columns = {"conv_id": pa.array([c for c, _ in found], pa.int64())}
        for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
            columns[name] = pa.array([r[name] for _, r in found], pa.int64())
        columns["audit"] = pa.array([r["audit"] for _, r in found], pa.string())
        columns["repaired"] = pa.array([[{"role": a, "text": b} for a, b in r["repaired"]] for _, r in found], REPAIRED)
        found.clear()
        return pa.RecordBatch.from_pydict(columns)

    current, turns = None, None
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            for row in batch.slice(start, ROWS).to_pylist():
                if turns is None or row["conv_id"] != current:
                    if turns is not None:
                        found.append((current, repair(turns)))
                    current, turns = row["conv_id"], []
                if row["is_turn"]:
                    turns.append((row["turn"], row["role"], row["text"]))
            if len(found) >= ROWS:
                yield result()
    if turns is not None:
        found.append((current, repair(turns)))
    if found:
        yield result()


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text) with its cheapest repair.

    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault: no
    text, role and text of an earlier turn, or an end other than ``.``, ``!`` and
    ``?``.  Blank and duplicate turns must go.  ``illegal`` counts neighbours
    whose roles may not follow each other, ``gaps`` missing turn numbers.
    ``repaired`` holds the turns after the edits of ``audit``.

    Turns come in order of number, nulls first, then role and text.  Null roles
    and texts are empty, rows without conv_id are one conversation, and further
    columns are left out.  Conversations listed in ``conversations`` alone have
    no turns: all counts 0 and an empty audit.  One task holds the turns of one
    conversation at a time, as its result is one row.
    """
    rows = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.lit(True).alias("is_turn"),
    )
    if conversations is not None:
        listed = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
        rows = rows.unionByName(listed.withColumn("is_turn", F.lit(False)), allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_repair_sorted, f"conv_id bigint, {RESULT}")


def repaired_text(repaired: Column) -> Column:
    """Repaired turns as ``role:text``, one after the other on lines of their own."""
    return F.array_join(F.transform(repaired, lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")


def repair_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``repair_conversations`` with the repaired turns as a digest."""
    found = repair_conversations(turns, conversations)
    return found.withColumn("repaired_sha256", F.sha2(repaired_text(F.col("repaired")).cast("binary"), 256)).drop("repaired")
