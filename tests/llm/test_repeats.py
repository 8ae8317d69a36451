import hashlib
import random

import numpy as np

from dwellframe.llm.repeats import equal_strings, remove_repeated_passages


def test_transform_groups_equal_strings():
    rnd = random.Random(5)
    for letters, depth in (("ab", 6), ("abcdefgh", 4), ("a", 9), ("abc", 50)):
        piece = [rnd.choice(letters) for _ in range(70)]
        text = np.frombuffer("".join(piece + [rnd.choice(letters) for _ in range(200)] + piece).encode(), np.uint8)
        order, groups = equal_strings(text, depth)
        whole = text.tobytes() * 2
        strings = [whole[i : i + depth] for i in order]
        assert strings == sorted(strings)
        assert groups.tolist() == [i for i in range(len(strings)) if not i or strings[i] != strings[i - 1]]


def _expected(rows):
    first = {}
    raw = {k: (t or "").encode() for k, t in rows}
    for k in sorted(raw):
        for i in range(len(raw[k]) - 49):
            first.setdefault(raw[k][i : i + 50], k)
    out = {}
    for k, b in raw.items():
        gone = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - 49):
            if first[b[i : i + 50]] < k:
                gone[i : i + 50] = True
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out[k] = (len(b), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_matches_comparing_all_strings(spark):
    rnd = random.Random(7)

    def prose(n):
        return "".join(rnd.choice(["the ", "of ", "é", "and ", "x", "ing ", "\n", "tion"]) for _ in range(n))

    shared = [prose(k) for k in (12, 20, 40, 90)]
    rows = []
    for k in range(80):
        parts = [prose(rnd.randrange(30))]
        for _ in range(rnd.randrange(4)):
            s = rnd.choice(shared)
            a = rnd.randrange(len(s) // 2)
            parts += [s[a : len(s) - rnd.randrange(5)], prose(rnd.randrange(9))]
        rows.append((k, "".join(parts)))
    rows += [(80, None), (81, ""), (82, "a" * 400), (83, "a" * 49), (84, "b" + "a" * 60), (85, rows[3][1]), (86, rows[3][1]), (-5, shared[3])]
    rnd.shuffle(rows)
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert {r[0]: tuple(r[1:5]) for r in got.collect()} == _expected(rows)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
