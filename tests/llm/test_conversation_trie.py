"""The trie of conversation beginnings against a plain version. All turns are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from parcelworks.llm.conversation_trie import ordered_turns, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, position string, node long"


def plain(conversations: dict[int, tuple]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved, out = {}, {}, set()
    for turns in sorted(members, key=len, reverse=True):
        own = (len(members[turns]) - 1) * len(turns[-1][1]) if turns else 0
        leaves[turns] = sum(leaves[c] for c in children[turns]) or 1
        saved[turns] = own + sum(saved[c] for c in children[turns])
        ends = ",".join(str(c) for c in sorted(members[turns]) if conversations[c] == turns)
        parent = min(members[turns[:-1]]) if turns else None
        out.add((min(members[turns]), len(turns), parent, len(members[turns]), len(children[turns]), leaves[turns], saved[turns], sha256(ends.encode()).hexdigest()))
    return out


def _conversations(rows) -> dict[int, tuple]:
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: tuple(t[2:] for t in sorted(found)) for c, found in turns.items()}


def _trie(spark, rows) -> set[tuple]:
    found = [tuple(r) for r in prefix_trie(ordered_turns(spark.createDataFrame(rows, SCHEMA))).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_random_conversations_of_all_lengths(spark):
    draw = random.Random(5)
    rows = []
    for conv in range(-20, 60):
        for turn in range(draw.choice([1, 2, 5, 9, 16, 17, 33, 300 if conv % 20 == 0 else 40])):
            rows.append((conv, turn, draw.choice(["user", "user", "assistant"]) if turn < 3 else "user", "ab" * (turn % 4), "x", 1))
    assert _trie(spark, rows) == plain(_conversations(rows))


def test_nulls_ties_and_repeated_rows(spark):
    rows = [
        (1, None, "user", "first", None, None), (1, 0, None, "b", None, None), (1, 0, None, "a", None, None), (1, 0, None, "a", None, None),
        (2, 7, "user", "first", None, None), (2, 8, "", "a", None, None), (3, 1, "user", None, None, None), (None, 1, "user", "first", None, None),
    ]
    assert _trie(spark, rows) == plain(_conversations(rows))
    assert _trie(spark, []) == set()


def test_conversations_without_turns_belong_to_the_root(spark):
    turns = ordered_turns(spark.createDataFrame([(5, 1, "user", "hello", None, None)], SCHEMA))
    found = {tuple(r) for r in prefix_trie(turns, spark.createDataFrame([(5,), (4,), (11,)], "conv_id long")).collect()}
    assert found == plain({4: (), 5: (("user", "hello"),), 11: ()})
    only = prefix_trie(turns.where("false"), spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert {tuple(r) for r in only} == plain({4: ()})


def test_very_many_conversations_that_end_alike(spark):
    rows = spark.range(-10, 9990).selectExpr("id conv_id", "1 turn", "'user' role", "'same' text")
    found = {tuple(r) for r in prefix_trie(ordered_turns(rows)).collect()}
    assert found == plain({c: (("user", "same"),) for c in range(-10, 9990)})
