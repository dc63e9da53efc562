"""Conversation operators against brute force, on made-up turns with odd rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clicktrail.llm import conversation_repair, conversation_trie
from clicktrail.llm.turn_order import joined_digests

SCHEMA = "conv_id long, turn long, role string, text string, number string, chunk int, place int"


def rows_of(conv_id, turns):
    return [(conv_id, turn, role, text, "x", 1, 2) for turn, role, text in turns]


def in_order(turns):
    return sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))


def cheapest(turns):
    """(cost, audit) by trying every edit; the least of equal cost by its letters."""
    followers = {"": "su", "s": "u", "u": "a", "a": "u"}
    found = {}

    def rest(at, last, inserts):
        if at == len(turns):
            done = [(0, "")] if last in ("", "a") else []
        else:
            key = (at, last, inserts)
            if key in found:
                return found[key]
            role, must_go, cut = turns[at]
            done = [(2 + c, "D" + a) for c, a in [rest(at + 1, last, 0)]]
            if not must_go:
                own = role[:1]
                if own and own in followers[last]:
                    c, a = rest(at + 1, own, 0)
                    done.append((5 * cut + c, "K" + a))
                c, a = rest(at + 1, followers[last][-1], 0)
                done.append((1 + 5 * cut + c, "R" + a))
        if inserts < 3:
            c, a = rest(at, followers[last][-1], inserts + 1)
            done.append((5 + c, "I" + a))
        best = min(done) if done else (10**9, "")
        if at < len(turns):
            found[at, last, inserts] = best
        return best

    return rest(0, "", 0)


def mended(turns):
    """What the audit of a conversation's ordered turns should say, and the repaired turns."""
    seen, faults, judged = set(), Counter(), []
    for _, role, text in turns:
        role, text = role or "", text or ""
        words = text.rstrip(" \t\n\r\x0b\x0c")
        blank, duplicate = not words, (role, text) in seen
        cut = not blank and not duplicate and words[-1] not in ".!?"
        seen.add((role, text))
        faults["blank" if blank else "duplicate" if duplicate else "truncated" if cut else ""] += 1
        judged.append((role, blank or duplicate, cut))
    cost, audit = cheapest(judged)
    initials = [(role or "")[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    numbers = [turn for turn, _, _ in turns if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    repaired, last, left = [], "", iter(turns)
    for edit in audit:
        following = "assistant" if last == "user" else "user"
        if edit == "I":
            repaired.append((following, ""))
        else:
            _, role, text = next(left)
            if edit == "D":
                continue
            repaired.append((role if edit == "K" else following, text or ""))
        last = {"s": "system", "u": "user", "a": "assistant"}[repaired[-1][0][0]]
    return (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit), repaired


@pytest.mark.parametrize("chunk_bits", [17, 2])
def test_conversations_are_repaired_at_least_cost(spark, chunk_bits):
    rng = random.Random(chunk_bits)
    made = {}
    for conv_id in range(150):
        roles = rng.choice([["user", "assistant"], ["system", "user", "assistant", "tool", "", None, "u"], ["user"], ["assistant", "user", "user"]])
        texts = ["Yes.", "No!", "cut off", " \n", "", None, "é?\t", *(f"t{i}." for i in range(20))]
        made[conv_id] = [(rng.choice([None, *range(30)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.choice([1, 2, 6, 12, 40]))]
    made[500] = [(7, "user", "same.")] * 60
    rows = [row for conv_id, turns in made.items() for row in rows_of(conv_id, turns)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    audits, repaired = conversation_repair.repair(turns, chunk_bits)
    expected = {conv_id: mended(in_order(turns)) for conv_id, turns in made.items()}
    got = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert got == {conv_id: audit for conv_id, (audit, _) in expected.items()}
    found = {}
    for r in repaired.collect():
        found.setdefault(r.conv_id, []).append((r.role, r.text))
        assert r.place == len(found[r.conv_id]) - 1
    assert found == {conv_id: turns for conv_id, (_, turns) in expected.items() if turns}


def test_no_conversations(spark):
    audits, repaired = conversation_repair.repair(spark.createDataFrame([], SCHEMA))
    assert audits.count() == 0 and repaired.count() == 0


def test_joined_digests(spark):
    rows = [(k, str(i), "é" * (i % 3)) for k in range(5) for i in range(k * 7_000 + 1)]
    made = spark.createDataFrame(rows, "k long, i string, v string").repartition("k").sortWithinPartitions("k", F.col("i").cast("int"))
    for r in joined_digests(made, ("k",), "v", "\n").collect():
        assert r.sha256 == hashlib.sha256("\n".join(v for k, _, v in rows if k == r.k).encode()).hexdigest()



@pytest.mark.parametrize("band", [2, 16])
def test_trie(spark, band):
    rng = random.Random(band)
    made = {c: [(t, rng.choice(["user", None]), rng.choice(["a", "é", None])) for t in range(rng.choice([0, 1, 3, 7, 20]))] for c in range(80)}
    made[90], made[91] = made[3], [(None, "user", "a"), (None, "user", "a"), (0, "user", "b")]
    paths = {c: [(role or "", text or "") for _, role, text in in_order(turns)] for c, turns in made.items()}
    members = {}
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(c)
    below = {node: [other for other in members if other[: len(node)] == node] for node in members}
    expected = set()
    for node, own in members.items():
        children = sum(len(other) == len(node) + 1 for other in below[node])
        leaves = sum(len(below[other]) == 1 for other in below[node])
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below[node] if other)
        expected.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children, leaves, saved))
    turns = spark.createDataFrame([row for c, turns in made.items() for row in rows_of(c, turns)], SCHEMA).repartition(4)
    trie = conversation_trie.build(turns, spark.createDataFrame([(c,) for c in made], "conv_id long"), band)
    names = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")
    rows = [tuple(r) for r in trie.nodes.select(*names).collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    ends = {r.member: (r.conv_id, r.depth) for r in trie.ends.collect()}
    assert ends == {c: (min(members[tuple(path)]), len(path)) for c, path in paths.items()}


def test_trie_without_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    trie = conversation_trie.build(nothing, nothing)
    assert trie.nodes.count() == 0 and trie.ends.count() == 0
