import hashlib
import random

import pytest

from regiolens.llm.prefix_trie import prefix_trie


def _by_brute_force(conversations):
    """All figures of all nodes from {conv_id: [(role, text), ...]}."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    below = {node: [x for x in members if x[:len(node)] == node] for node in members}
    childless = {node for node in members if len(below[node]) == 1}
    return {(min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
             sum(len(x) == len(node) + 1 for x in below[node]), sum(x in childless for x in below[node]),
             sum((len(members[x]) - 1) * len(x[-1][1]) for x in below[node] if x),
             hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node)).encode()).hexdigest())
            for node, convs in members.items()}


@pytest.mark.parametrize("blocks", [1, 9])
def test_equals_brute_force(spark, blocks):
    pick = random.Random(blocks)
    talk = [("user", "hi"), ("assistant", "hällo 🙂"), ("user", ""), ("user", "bye"), ("", "user")]
    conversations = {i: [talk[min(pick.randrange(9), 4)] for _ in range(pick.choice([0, 1, 2, 3, 7, 40]))] for i in range(150)}
    conversations |= {i: [talk[0], talk[1]] for i in range(200, 300)} | {i: [] for i in range(995, 1005)}
    rows = [(conv, None if n == 0 else n, role or None, text or None, n) for conv, turns in conversations.items()
            for n, (role, text) in enumerate(turns)] + [(None, 1, "user", "hi", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth long").repartition(7)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = [tuple(r) for r in prefix_trie(turns, ids, blocks).collect()]
    assert len(found) == len(set(found)) and set(found) == _by_brute_force(conversations)


def test_equal_turn_numbers_and_empty_tables(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "b"), (2, 0, "user", "b"), (2, 0, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert [(r.depth, r.n_convs) for r in prefix_trie(turns).orderBy("depth").collect()] == [(0, 2), (1, 2), (2, 2)]
    assert prefix_trie(turns.limit(0)).count() == 0
    assert [r.n_convs for r in prefix_trie(turns.limit(0), turns).collect()] == [2]
