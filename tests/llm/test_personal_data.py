import random
import re
import time

from dwellframe.llm.personal_data import KINDS, find_personal_data, regular_forms

# All addresses and numbers here are made up for the tests.
PLAIN = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def _luhn(number):
    digits = [int(c) for c in number]
    return sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits[::-1])) % 10 == 0


def _plain_forms(text):
    out = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fine = (
                kind == 0
                or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                or kind == 2 and 12 <= len(digits) <= 19 and _luhn(digits)
                or kind == 3 and 9 <= len(digits) <= 15
            )
            if fine:
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def test_forms_match_the_plain_patterns():
    rnd = random.Random(1)
    parts = ["a", "Z9", "@", ".", "-", "+", " ", "1", "42", "255", "256", "(", ")", "é", "b@c.de", "4111 1111 1111 1111", "+49 (30) 555-0199", "10.0.0.1", "\n"]
    texts = ["".join(rnd.choices(parts, k=rnd.randrange(25))) for _ in range(20_000)]
    texts += ["x" * 200 + "@mail.example.com", "a@b@c.d.e@f.g", "0" * 300, "1.2.3.4.5.6.7.8.9"]
    for text in texts:
        assert regular_forms(text) == _plain_forms(text), text


def _cards(start, count, valid=True):
    """Made-up numbers of sixteen digits that pass the check digit, or miss it by one."""
    out = []
    for n in range(start, start + count):
        body = f"4{n:014d}"
        digit = next(d for d in "0123456789" if _luhn(body + d))
        out.append(body + (digit if valid else str((int(digit) + 1) % 10)))
    return out


def test_discoveries_lead_to_new_patterns(spark):
    texts = [f"mastercard {c}" for c in _cards(0, 100)]
    # Mistyped cards are known by the word before them; they alone show that "visum" follows cards.
    texts += [f"mastercard {c} visum" for c in _cards(500, 15, valid=False)]
    grouped = " ".join(re.findall("....", _cards(900, 1, valid=False)[0]))
    texts += [f"{grouped} visum", "1234 alone"]
    got = {r["doc_id"]: r for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[i]["spans"] for i in range(100, 115)] == ["card:11:27"] * 15
    assert (got[115]["base"], got[115]["spans"]) == ("", "card:0:19")
    assert got[116]["spans"] == ""


def test_long_texts_and_no_documents(spark):
    long = "write to someone@example.com or 12 34 x5 " * 20_000
    docs = spark.createDataFrame([(1, long)], "doc_id long, text string")
    began = time.monotonic()
    assert find_personal_data(docs).first()["n_email"] == 20_000
    assert time.monotonic() - began < 60
    assert find_personal_data(docs.limit(0)).count() == 0


def test_trusted_context_reveals_a_mistyped_number(spark):
    cards = ["4111111111111111", "5500000000000004", "340000000000009", "30000000000004", "6011000000000004", "4012888888881881", "4222222222222", "5105105105105100", "4000056655665556", "2223003122003222"]
    rows = [(k, f"Paid by mastercard {c} today") for k, c in enumerate(cards)]
    rows += [(50, "é mastercard 4111111111111112 again"), (51, "room 1234 and mail x.y@example.com"), (52, None), (53, "")]
    got = {r["doc_id"]: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0]["spans"] == got[0]["base"] == "card:19:35" and [got[0][f"n_{k}"] for k in KINDS] == [0, 0, 1, 0]
    assert (got[50]["base"], got[50]["spans"], got[50]["n_card"]) == ("", "card:13:29", 0)
    assert got[51]["spans"] == "email:19:34" and got[51]["n_email"] == 1
    assert got[52]["spans"] == got[53]["spans"] == ""
    assert len(got) == len(rows)
