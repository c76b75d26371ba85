"""The prefix trie against one built in plain Python.  All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from spark_validity.llm import prefix_trie

SCHEMA = "conversation long, turns array<struct<role string, text string>>"


def plain_trie(conversations):
    """All nodes of (key, turns) pairs, with members and subtree sums by enumeration."""
    members, children = defaultdict(list), defaultdict(set)
    for key, turns in conversations:
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((key, len(turns)))
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1]) if node else 0
    rows = []
    for node, inside in members.items():
        ends = ",".join(str(k) for k in sorted(k for k, size in inside if size == len(node)))
        parent = min(members[node[:-1]])[0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(inside)[0], len(node), parent, len(inside), len(children[node]), leaves[node], saved[node], digest))
    return sorted(rows, key=str)


def made_conversations():
    rand = random.Random(2)
    turns = [("user", "ab"), ("user", "é€x"), ("bot", "ab"), ("bot", ""), ("", "")]
    made = [tuple(rand.choice(turns[:3]) for _ in range(rand.randrange(5))) for _ in range(60)]
    deep = tuple(rand.choice(turns) for _ in range(9))
    # long ones: alone, equal, parting late, and one the beginning of another
    made += [deep, deep, deep[:7] + (("user", "other"),) * 3, deep[:5], tuple(reversed(deep)), ()]
    return list(enumerate(made, start=-3))


def test_trie_equals_enumeration(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "LEVELS", 3)
    made = made_conversations()
    trie = prefix_trie.build_trie(spark.createDataFrame(made, SCHEMA).repartition(3))
    assert sorted((tuple(r) for r in trie.collect()), key=str) == plain_trie(made)


@pytest.mark.parametrize("turns", [None, []])
def test_a_conversation_without_turns_ends_at_the_root(spark, turns):
    (root,) = prefix_trie.build_trie(spark.createDataFrame([(7, turns)], SCHEMA)).collect()
    assert tuple(root) == (7, 0, None, 1, 0, 1, 0, hashlib.sha256(b"7").hexdigest())


def test_no_conversations_no_nodes(spark):
    assert prefix_trie.build_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_turns_come_in_order_with_null_first(spark):
    rows = [(1, 2, "bot", "b", 0), (1, None, None, None, 0), (1, 1, "user", "z", 0), (1, 1, "user", "a", 0)]
    turns = spark.createDataFrame(rows, "id long, turn long, role string, text string, conversation long")
    (found,) = prefix_trie.ordered_turns(turns, "id", "turn", "role", "text").collect()
    assert [tuple(t) for t in found["turns"]] == [("", ""), ("user", "a"), ("user", "z"), ("bot", "b")]
