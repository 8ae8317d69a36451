import hashlib
import random
from collections import defaultdict

import numpy as np

from dwellframe.llm.conversations import prefix_trie, subtree_totals

SCHEMA = "conv_id long, turn int, role string, text string"


def _expected(convs):
    """All nodes from the lists of turns."""
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(convs):
        path = tuple(convs[c])
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
        ends[path].append(c)
    children = defaultdict(int)
    for p in members:
        children[p[:-1]] += bool(p)
    out = set()
    for p, own in members.items():
        under = [q for q in members if q[: len(p)] == p]
        leaves = sum(not children[q] for q in under)
        saved = sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in under if q)
        digest = hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()
        out.add((own[0], len(p), members[p[:-1]][0] if p else None, len(own), children[p], leaves, saved, digest))
    return out


def _rows(convs):
    return [(c, i, role, text) for c, turns in convs.items() for i, (role, text) in enumerate(turns)]


def test_totals_match_summing_every_subtree():
    rnd = random.Random(2)
    for parents in ([-1], [-1, *range(300)], [-1, *[0] * 50], [-1, *(rnd.randrange(i) for i in range(1, 400))], [-1, -1, 0, 1]):
        values = np.array([[rnd.randrange(9), i] for i in range(len(parents))])
        want = values.copy()
        for node in range(len(parents) - 1, -1, -1):
            if parents[node] >= 0:
                want[parents[node]] += want[node]
        assert (subtree_totals(parents, values) == want).all()


def test_matches_comparing_all_beginnings(spark):
    # Made-up turns of a few words, so that many conversations begin alike.
    rnd = random.Random(4)
    turns = [("user", "hé"), ("user", "why"), ("assistant", "so"), ("", ""), ("user", "")]
    convs = {c: [rnd.choice(turns) for _ in range(rnd.randrange(1, 7))] for c in range(-3, 90)}
    convs |= {c: convs[5] for c in (100, 9000, 4_000_000_000)} | {200: [turns[0]] * 60, 201: [turns[0]] * 60 + [turns[1]]}
    frame = spark.createDataFrame(_rows(convs), SCHEMA).repartition(3)
    alone = spark.createDataFrame([(300,), (5,), (301,), (None,)], "conv_id long")
    convs |= {300: [], 301: []}
    want = _expected(convs)
    for task_nodes in (10_000, 8):
        got = [tuple(r) for r in prefix_trie(frame, alone, task_nodes).collect()]
        assert len(got) == len(want) and set(got) == want


def test_odd_rows(spark):
    rows = [(1, None, None, "a"), (1, 2, "user", None), (2, 0, "", "a"), (2, 1, "user", ""), (None, 1, "user", "lost"), (3, 1, "user", "twice"), (3, 1, "user", "twice")]
    frame = spark.createDataFrame([(*r, 7) for r in rows], SCHEMA + ", node int")
    got = {tuple(r) for r in prefix_trie(frame).collect()}
    assert got == _expected({1: [("", "a"), ("user", "")], 2: [("", "a"), ("user", "")], 3: [("user", "twice")] * 2})
    long = "word " * 400_000
    got = prefix_trie(spark.createDataFrame([(1, 0, "user", long), (2, 0, "user", long)], SCHEMA)).where("depth = 1").first()
    assert (got["n_convs"], got["saved_tokens"]) == (2, 2_000_000)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
