import random

from dwellframe.llm.near_copies import connected, drop_near_copies, near_copy_classes


def _similarity(a, b):
    x, y = ({tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in (a.split(), b.split()))
    return len(x & y) / max(len(x | y), 1)


def test_classes_are_components_of_similar_texts(spark):
    rnd = random.Random(2)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(5))
    originals = [[word() for _ in range(rnd.choice((30, 150, 400)))] for _ in range(12)]
    texts = []
    for words in originals:
        for _ in range(rnd.randrange(1, 12)):
            copy = list(words)
            for _ in range(rnd.randrange(0, max(2, len(words) // 25))):
                copy[rnd.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [texts[0], texts[0].replace(" ", "\n"), "one two", "one two", "one two three"]
    rnd.shuffle(texts)
    root = list(range(len(texts)))

    def find(i):
        return i if root[i] == i else find(root[i])

    for i in range(len(texts)):
        for j in range(i):
            if texts[i].split() == texts[j].split() or _similarity(texts[i], texts[j]) >= 0.8:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    rows = list(enumerate(texts)) + [(1000, None), (1001, ""), (1002, " \n"), (1003, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = dict(near_copy_classes(docs).collect())
    assert got == {i: find(i) for i in range(len(texts))} | {i: i for i in range(1000, 1004)}
    assert {r[0] for r in drop_near_copies(docs).collect()} == set(got.values())


def _linked(texts):
    """The least index that links of 0.8 join to each text."""
    shingles = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    root = list(range(len(texts)))
    for i, x in enumerate(shingles):
        for j, y in enumerate(shingles[:i]):
            if root[i] != root[j] and len(x & y) >= 0.8 * len(x | y):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return dict(enumerate(root))


def test_copies_without_their_original_and_successive_versions(spark):
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(6))

    def edited(words, n):
        out = list(words)
        for k in rnd.sample(range(len(out)), n):
            out[k] = word()
        return out

    original = [word() for _ in range(300)]
    copies = [edited(original, 4) for _ in range(300)]
    versions = [[word() for _ in range(300)]]
    while len(versions) < 300:
        versions.append(edited(versions[-1], 2))
    rnd.shuffle(versions)
    # Most of these are under 0.8 alike, though all stem from one text.
    altered = [edited(original, rnd.choice((9, 14, 18))) for _ in range(200)]
    altered += [edited(t, 2) for t in altered[:60]]
    for texts, classes in ((copies, 1), (versions, 1), (altered, None)):
        want = _linked(texts)
        assert len(set(want.values())) == classes or classes is None and 100 < len(set(want.values())) < 201
        docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
        assert dict(near_copy_classes(docs).collect()) == want


def test_components_of_a_long_chain(spark):
    links = [(i + 1, i) for i in range(40)] + [(101, 100)]
    got = dict(connected(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(1, 41)} | {101: 100}


def test_empty_table(spark):
    assert near_copy_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
