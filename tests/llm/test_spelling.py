import random

from dwellframe.llm.spelling import count_words, follow_forms, near_words, spelling_variants


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def _expected(counts):
    forms, out = {}, {}
    for w, n in counts.items():
        near = sorted((-m, v) for v, m in counts.items() if _near(w, v))
        usual = near and -near[0][0] >= 2 * n
        forms[w] = near[0][1] if usual else None
        out[w] = [forms[w], None, n, len(near), -near[0][0] if usual else None]
    for w in out:
        root = w
        while forms[root]:
            root = forms[root]
        out[w][1] = root
    return {w: tuple(x) for w, x in out.items()}


def _words(seed, letters, many):
    rnd = random.Random(seed)
    words = {"".join(rnd.choice(letters) for _ in range(rnd.choice((5, 5, 6, 7, 9)))) for _ in range(many)}
    for w in list(words)[: many // 2]:
        k = rnd.randrange(len(w))
        words |= {w[:k] + rnd.choice(letters) + w[k:], w[:k] + rnd.choice(letters) + w[k + 1 :]}
    return {w: rnd.choice((3, 4, 6, 8, 16, 40)) for w in sorted(words)}


def test_matches_comparing_all_words(spark):
    counts = _words(1, "abé", 60) | _words(2, "xyzÿ", 60)
    text = [" ".join([w] * n) for w, n in counts.items()]
    # Rows without words, and words that are too short or too rare.
    rows = [(t,) for t in text] + [(None,), ("",), ("12 !?",), ("abcd abcd abcd",), ("seldom seldom",)]
    for block in (512, 3):
        got = spelling_variants(spark.createDataFrame(rows, "text string").repartition(3), block=block)
        assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        assert {r[0]: tuple(r[1:]) for r in got.collect()} == _expected(counts)


def test_words_of_very_long_and_repeated_texts(spark):
    text = "Élan ÉLAN élan_Word-word " * 20_000 + "x" * 300_000
    got = {r["word"]: r["n"] for r in count_words(spark.createDataFrame([(text,), (text,)], "text string")).collect()}
    assert got == {"Élan": 80_000, "élan": 40_000, "word": 80_000, "x" * 300_000: 2}


def test_forms_are_followed_to_the_last(spark):
    chain = [(f"w{i:03}", f"w{i + 1:03}") for i in range(37)]
    got = follow_forms(spark.createDataFrame(chain, "word string, form string")).collect()
    assert {tuple(r) for r in got} == {(w, "w037") for w, _ in chain}


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert near_words(spark.createDataFrame([("alone", 3)], "word string, n long")).count() == 0
