"""The trie of conversation openings against one built turn by turn, on made-up turns."""

import random
import re

from strata.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def expected(rows, ids=()):
    talks = {i: [] for i in ids if i is not None}
    for conv, turn, role, text in rows:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = {}, {}
    for conv, turns in talks.items():
        path = tuple(t[2:] for t in sorted(turns))
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(conv)
        ends[conv] = path
    kids, nodes = {}, {}
    for path in members:
        if path:
            kids[path[:-1]] = kids.get(path[:-1], 0) + 1
    sums = {p: [0, 0] for p in members}
    for path, convs in members.items():
        saved = (len(convs) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for d in range(len(path) + 1):
            sums[path[:d]][0] += path not in kids
            sums[path[:d]][1] += saved
    for path, convs in members.items():
        last = path[-1] if path else (None, None)
        nodes[min(convs), len(path)] = (min(members[path[:-1]]) if path else None, *last, len(convs), kids.get(path, 0), *sums[path])
    return nodes, {c: (min(members[p]), len(p)) for c, p in ends.items()}


def compare(spark, rows, ids=()):
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    nodes, ends = prefix_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None)
    want_nodes, want_ends = expected(rows, ids)
    got = [tuple(r) for r in nodes.collect()]
    assert len(got) == len(want_nodes) and {r[:2]: r[2:] for r in got} == want_nodes
    assert {r.conv_id: (r.node_conv_id, r.depth) for r in ends.collect()} == want_ends


def test_trie_equals_one_built_by_hand(spark):
    """Shared openings, equal conversations, nulls, ties, repeated rows and ids without turns."""
    pick, rows = random.Random(2), []
    for conv in range(60):
        opening = random.Random(conv % 4)
        shared = [(opening.choice(["user", "system"]), opening.choice(["a b", "c\td e", "", "é"])) for _ in range(12)]
        n = pick.randrange(0, 12)
        rows += [(conv, t, *shared[t]) for t in range(n)]
        rows += [(conv, n + t, "user", pick.choice("xyz")) for t in range(pick.randrange(3))]
    rows += [(3, None, None, "first"), (3, None, "user", None), (5, 1, "user", "tie"), (5, 1, "user", "tie"), (None, 1, "user", "no conversation")]
    compare(spark, rows, [1, 500, None, 501])


def test_long_conversations_take_several_bands_and_blocks(spark):
    talk = [(t, "user", f"w {t}") for t in range(1300)]
    rows = [(c, *t) for c, n in [(1, 1300), (2, 1290), (3, 600), (4, 8), (5, 9)] for t in talk[:n]]
    rows += [(6, *t) for t in talk[:70]] + [(6, 70 + t, "assistant", "other words here") for t in range(30)]
    small = [(c, t, r, x) for c, t, r, x in rows if t < 100]
    compare(spark, small)
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    root = prefix_trie(turns).nodes.where("depth = 0").first()
    assert (root.n_convs, root.n_children, root.n_leaves) == (6, 1, 2)
    assert root.saved_tokens == 2 * (1290 + 600 + 8 + 9 + 70)


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(empty).nodes.count() == 0
    only = prefix_trie(empty, spark.createDataFrame([(4,), (2,)], "conv_id long"))
    assert [tuple(r) for r in only.nodes.collect()] == [(2, 0, None, None, None, 2, 0, 1, 0)]
    assert sorted(map(tuple, only.ends.collect())) == [(2, 2, 0), (4, 2, 0)]
