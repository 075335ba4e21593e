"""The trie of conversation beginnings against a dictionary of all prefixes. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from panelcast.llm.prefix_trie import in_order, prefix_trie

TURNS = "conv_id long, place int, role string, text string, path string"


def brute(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id in sorted(conversations):
        turns = tuple(conversations[conv_id])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
        ends[turns].append(conv_id)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved = {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        below = children[prefix]
        leaves[prefix] = sum(leaves[c] for c in below) or 1
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        saved[prefix] = own + sum(saved[c] for c in below)
    return sorted(
        (
            members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), len(children[p]), leaves[p], saved[p],
            hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest(),
        )
        for p in members
    )


def turns_of(spark, conversations):
    rows = [(c, i, *turn, "x") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    return spark.createDataFrame(rows + [(c, None, None, None, "x") for c, turns in conversations.items() if not turns], TURNS)


@pytest.mark.parametrize("shard", [1, 7, 4096])
def test_trie_equals_dictionary_of_prefixes(spark, shard):
    r = random.Random(shard)
    said = [("user", "hi"), ("assistant", "hi"), ("user", "héllo \U0001f600"), ("", ""), ("u", "ser"), ("us", "er")]
    conversations = {i * 3 - 50: [r.choice(said[: r.choice([1, 6])]) for _ in range(r.randrange(7))] for i in range(200)}
    conversations[10**12] = conversations[-50]
    found = prefix_trie(turns_of(spark, conversations), conversations=shard)
    assert sorted(map(tuple, found.collect())) == brute(conversations)


def test_one_conversation_in_great_number_and_a_long_one(spark):
    conversations = {i: [("user", "again"), ("assistant", "yes")] for i in range(3000)}
    conversations[5000] = [("user", "again")] + [("user", str(i)) for i in range(3000)]
    found = prefix_trie(turns_of(spark, conversations), conversations=100, shard_turns=150)
    assert sorted(map(tuple, found.collect())) == brute(conversations)


def test_turns_are_put_in_order(spark):
    rows = [(1, 2, "b", "y"), (1, None, "a", None), (1, 2, "b", "x"), (1, 1, None, "z"), (None, 1, "a", "lost"), (1, 2, "b", "x")]
    found = in_order(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [tuple(r) for r in found.orderBy("place").collect()] == [
        (1, 0, "a", ""), (1, 1, "", "z"), (1, 2, "b", "x"), (1, 3, "b", "x"), (1, 4, "b", "y")
    ]


def test_no_conversations(spark):
    assert prefix_trie(turns_of(spark, {1: []}).limit(0)).count() == 0
    assert [tuple(r)[:7] for r in prefix_trie(turns_of(spark, {1: []})).collect()] == [(1, 0, None, 1, 0, 1, 0)]
