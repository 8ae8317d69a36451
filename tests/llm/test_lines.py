import random

from dwellframe.llm.lines import drop_repeated_lines, repeated_lines


def _distance_at_most_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def _expected(rows):
    seen, out = [], set()
    for key, text in sorted((r for r in rows if None not in r), key=lambda r: r[0]):
        for n, line in enumerate(text.split("\n")):
            line = line.strip()
            if not line:
                continue
            if line in seen:
                out.add((key, n, False))
            elif len(line) >= 19 and any(min(len(line), len(x)) >= 20 and _distance_at_most_one(line, x) for x in seen):
                out.add((key, n, True))
            seen.append(line)
    return out


def test_matches_comparing_all_lines(spark):
    rnd = random.Random(3)
    base = ["".join(rnd.choice("abcdé fgh") for _ in range(rnd.choice((8, 20, 21, 33, 64)))).strip() or "x" for _ in range(25)]
    base = [x.ljust(20, "z") if len(x) == 19 else x for x in base]

    def edit(x):
        k = rnd.randrange(len(x))
        return rnd.choice((x, x[:k] + rnd.choice("xyü") + x[k + 1 :], x[:k] + "q" + x[k:], x[:k] + x[k + 1 :]))

    rows = []
    for key in range(60):
        lines = [edit(edit(rnd.choice(base))) if rnd.random() < 0.3 else edit(rnd.choice(base)) for _ in range(rnd.randrange(5))]
        rows.append((key, "\n".join(lines)))
    rows += [(60, None), (None, base[0]), (61, ""), (62, "\n\n  \n"), (63, "  " + base[0] + "\t\n" + base[0])]
    got = {tuple(r) for r in repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
    assert got == _expected(rows)


def test_texts_keep_their_other_lines(spark):
    rows = [(1, "The same long line here.\nown one\n\n", "a"), (2, "The same long line her.\nown two", "b"), (3, None, "c"), (4, "own one", "d")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, __x string"))
    assert got.columns == ["doc_id", "text", "__x", "n_lines_removed"]
    assert {r[0]: (r[1], r[3]) for r in got.collect()} == {1: (rows[0][1], 0), 2: ("own two", 1), 3: (None, 0), 4: ("", 1)}
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
