import hashlib
import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from dwellframe.llm.tokenizer import decode_texts, default_vocabulary, encode_texts, load_tokenizer

ODD = [
    "",
    "aaaa aaaaa aaaaaaa zzzzzzzzzz uuuuuuuuuuu",
    "ΟΔΥΣΣΕΥΣ ΣΣ İstanbul ǅ ﬁ ß",
    "été a b　c\x85d\x1ce",
    "<|startoftext|>hi<|endoftext|> <|STARTOFTEXT|>",
    "日本語テキスト 12345 ١٢٣ ½ 👩‍👩‍👧",
    "it's I'LL 'tis don't !!! ===== ____",
]


@pytest.fixture(scope="module")
def path():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return default_vocabulary()


def test_ids_and_decoding_match_the_library(path):
    library, own = Tokenizer.from_file(path), load_tokenizer(path)
    rnd = random.Random(1)
    texts = ODD + ["".join(rnd.choices(letters, k=rnd.randrange(30))) for letters in ("ab", "aeinrst.!'0é ") for _ in range(3000)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        raw = own.encode(text)
        assert list(struct.unpack(f"<{len(ids)}I", raw)) == ids, text
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False), text


def test_columns_of_a_table(spark, path):
    docs = spark.createDataFrame([(1, None, "x"), (2, "Hello there", "y")], "doc_id long, text string, n_tokens string")
    got = {r["doc_id"]: r for r in encode_texts(docs, path).collect()}
    assert got[1]["n_tokens"] == 0 and got[1]["ids_sha256"] == hashlib.sha256(b"").hexdigest() and got[1]["token_ids"] == []
    assert got[2]["token_ids"] == Tokenizer.from_file(path).encode("Hello there", add_special_tokens=False).ids
    assert encode_texts(docs.limit(0), path).count() == 0


def test_ids_of_a_table_are_decoded(spark, path):
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in decode_texts(encode_texts(docs, path), path).collect()}
    for i, text in enumerate(ODD):
        want = library.decode(library.encode(text, add_special_tokens=False).ids, skip_special_tokens=False)
        assert got[i]["decoded"] == want
        assert got[i]["decoded_sha256"] == hashlib.sha256(want.encode()).hexdigest()
    none = spark.createDataFrame([(None,)], "token_ids array<int>")
    assert decode_texts(none, path).first()["decoded"] is None


def test_a_very_long_word(path):
    word = "abcdefghij" * 30_000
    library = Tokenizer.from_file(path)
    assert list(memoryview(load_tokenizer(path).encode(word)).cast("I")) == library.encode(word, add_special_tokens=False).ids
