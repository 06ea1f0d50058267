"""The tree of shared beginnings, compared with one built in memory."""

import hashlib
import random

import pytest

from starloom.llm.prefix_tree import prefix_tree, subtree_totals


def plain_tree(conversations):
    """`conversations`: lists of (role, text) by id."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    kids = {}
    for node in members:
        if node:
            kids.setdefault(node[:-1], []).append(node)

    def under(node):
        leaves, saved = 0, (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        for kid in kids.get(node, []):
            more = under(kid)
            leaves, saved = leaves + more[0], saved + more[1]
        return max(1, leaves), saved

    rows = set()
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(kids.get(node, [])), *under(node),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_equals_a_tree_in_memory(spark, scratch):
    # Conversations made up for the test from a few turns, so that many begin alike.
    rng = random.Random(1)
    said = [("user", "hi"), ("user", "Grüße"), ("assistant", ""), ("", "hi")]
    conversations = {c: [rng.choice(said[:1 + c % 4]) for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))] for c in range(300)}
    conversations[70_000] = conversations[7] = [said[0]] * 60
    conversations[200_000] = [said[0]] * 55
    rows = [(c, i or None, role or None, text or None, 0) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "no conversation", 0)], "conv_id long, turn int, role string, text string, depth int")
    found = prefix_tree(turns, scratch, spark.createDataFrame([(c,) for c in conversations], "conv_id long")).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_tree(conversations)


def test_no_conversations(spark, scratch):
    assert prefix_tree(spark.createDataFrame([], "conv_id long, turn int, role string, text string"), scratch).count() == 0


@pytest.mark.parametrize("parents", [[None], [None, *range(90)], [None] + [0] * 50, [None, 0, 0, *[i // 2 for i in range(3, 120)]]],
                         ids=["root", "chain", "star", "binary"])
def test_subtree_totals(spark, scratch, parents):
    tree = spark.createDataFrame([(i, p, i + 1) for i, p in enumerate(parents)], "id long, parent long, value long")
    leaves, totals = [0] * len(parents), [i + 1 for i in range(len(parents))]
    for i in range(len(parents) - 1, -1, -1):
        leaves[i] = leaves[i] or 1
        if parents[i] is not None:
            leaves[parents[i]] += leaves[i]
            totals[parents[i]] += totals[i]
    assert sorted(map(tuple, subtree_totals(tree, scratch).collect())) == [(i, n, t) for i, (n, t) in enumerate(zip(leaves, totals))]
