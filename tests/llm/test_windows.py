import hashlib
import random
import re

from dwellframe.llm.windows import remove_repeated_windows

SCHEMA = "doc_id long, text string"


def _expected(rows):
    """Every window against all that stand before it."""
    seen, out = set(), {}
    for key, text in sorted(r for r in rows if r[0] is not None):
        words = re.findall("[^ \t-\r]+", text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone |= set(range(i, i + 20))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out[key] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    return out


def _texts():
    rnd = random.Random(11)

    def prose(n, letters="abcdefgh"):
        return [rnd.choice(letters) + rnd.choice(("", "é", "x")) for _ in range(n)]

    shared = [prose(n) for n in (19, 20, 21, 30, 120)]
    rows = []
    for k in range(90):
        parts = prose(rnd.randrange(30))
        for _ in range(rnd.randrange(4)):
            s = rnd.choice(shared)
            parts += s[rnd.randrange(3) : len(s) - rnd.randrange(3)] + prose(rnd.randrange(25), "ab")
        rows.append((k, "".join(w + rnd.choice((" ", "\n", "\t ", "\x0b")) for w in parts)))
    same = " ".join(shared[4])
    rows += [(90, None), (91, ""), (92, "a " * 100), (93, "\x00 \x1f b " * 30), (94, " ".join(["a"] * 19)), (95, rows[3][1]), (-7, same), (96, f"  {same}"), (97, same)]
    rnd.shuffle(rows)
    return rows


def test_matches_comparing_all_windows(spark):
    rows = _texts()
    frame = spark.createDataFrame([*rows, (None, rows[0][1])], SCHEMA).repartition(3)
    # With a low limit nearly every repeated gram counts as frequent.
    for frequent in (100_000, 2):
        got = remove_repeated_windows(frame, frequent=frequent)
        assert got.columns == ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"]
        assert {r[0]: tuple(r[1:]) for r in got.collect()} == _expected(rows)


def test_very_long_text(spark):
    rnd = random.Random(1)
    words = [f"w{rnd.randrange(10**6)}" for _ in range(700_000)]
    rows = [(1, " ".join(words)), (2, " ".join(["new", *words[-200_000:], "end"]))]
    got = {r[0]: (r[1], r[2], r[4]) for r in remove_repeated_windows(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (700_000, 0, rows[0][1]), 2: (200_002, 200_000, "new end")}


def test_no_documents(spark):
    assert remove_repeated_windows(spark.createDataFrame([], SCHEMA)).count() == 0
