import hashlib
import random

import pytest

from basketry.llm.conversations import conversation_tree

FIELDS = "conv_id long, turn int, role string, text string, depth long, first string"


def brute_tree(paths):
    """The tree from {conversation: [(role, text), ...]}, node by node."""
    nodes = {}
    for c, turns in paths.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for node, members in nodes.items():
        below = [n for n in nodes if n[:len(node)] == node]
        children = sum(len(n) == len(node) + 1 for n in below)
        leaves = sum(not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below) for n in below)
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(members) if len(paths[c]) == len(node))
        rows.add((min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), children, leaves, saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("peeled", [1 << 19, 7])
def test_tree_equals_brute_force(spark, peeled):
    rng = random.Random(3)
    paths = {}
    for c in range(90):
        start = rng.choice(list(paths.values()))[:rng.randrange(6)] if paths else []
        paths[c] = start + [(rng.choice(["user", ""]), rng.choice(["é", "b", "", "long text"])) for _ in range(rng.randrange(4))]
    paths |= {100 + i: [("user", "same")] * 40 for i in range(20)} | {200: [("user", "same")] * 39 + [("user", "other")]}
    rows = [(c, i if i else None, role or None, text or None, 1, "x") for c, turns in paths.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in paths], "conv_id long")
    found = [tuple(r) for r in conversation_tree(spark.createDataFrame(rows, FIELDS), ids, peeled).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_tree(paths)


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], FIELDS)
    assert conversation_tree(none).count() == 0
    row = (5, 1, "user", "twice", 1, "x")
    found = conversation_tree(spark.createDataFrame([row, row, (None, 1, "user", "lost", 1, "x")], FIELDS)).collect()
    assert sorted((r.depth, r.n_convs, r.n_leaves) for r in found) == [(0, 1, 1), (1, 1, 1), (2, 1, 1)]
