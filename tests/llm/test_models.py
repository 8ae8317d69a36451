import os
import time

import numpy as np
from pyspark.sql import functions as F

from dwellframe.llm.decontaminate import drop_leaks, find_leaks
from dwellframe.llm.html_text import ContentWeights, extract_main_text, fit_content_weights, main_text
from dwellframe.llm.language import ContextTree, LanguageModel, fit_language_model, grams, identify_language
from dwellframe.llm.quality import fit_quality, score_quality


def test_code_lengths_are_those_of_a_distribution():
    data = np.frombuffer(b"the theme then ends; the end", np.uint8)
    codes, counts = np.unique(grams(data, np.array([0, len(data)])), return_counts=True)
    tree = ContextTree(codes, counts.astype(float))
    for context in (b"the", b" en", b"zzz", b"\n\n\n", b"xth"):
        before = int.from_bytes(context, "big") << 8
        bits = tree.bits(np.arange(before, before + 256).astype(np.uint32))
        assert np.isclose(np.exp2(-bits).sum(), 1)


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = docs.where("doc_id % 4 = 2")
    model = fit_language_model(docs.where("doc_id % 4 != 2"))
    right = held_out.select("doc_id", "lang").join(identify_language(held_out, model), "doc_id")
    assert right.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34 !"), (4, "of")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in identify_language(odd, model).collect()}
    assert [got[k]["lang_pred"] for k in (1, 2, 3)] == ["und"] * 3 and got[4]["lang_pred"] in model.langs
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_quality_of_held_out_texts(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.01", f"{t}.parquet")) for t in ("documents", "labels"))
    model = fit_quality(docs, labels.where("doc_id % 3 != 0"))
    scored = score_quality(docs, model).join(labels.where("doc_id % 3 = 0"), "doc_id")
    right = (F.col("quality_score") >= 0.3).cast("int") == F.col("quality")
    assert scored.select(F.avg(right.cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(None, 1), ("", 2), ("a", 3)], "text string, quality_score int")
    got = score_quality(odd, model)
    assert got.columns == ["text", "quality_score"]
    scores = [r["quality_score"] for r in got.collect()]
    assert scores[0] == scores[1] and all(0 <= s <= 1 for s in scores)


# The pages, the shop and the farmer below are made up for the tests.
PAGE = """<html><head><title>Shop</title><script>var a = "<p>no</p>";</script></head><body>
<header><h2>My shop</h2></header><nav><a href=x>Home</a> <a href=y>About</a></nav>
<article><h1>Tea &amp; cake</h1><p>The first long paragraph  has <b>bo</b>ld words in it.
<div class="ad">Buy now</div><p>Short end.</article>
<section class="comments"><p>I don't agree with any of this, and I say so at length.</section><footer>2020</footer></body></html>"""


def test_main_text_of_a_page(spark):
    rows = [(k, "u", PAGE) for k in range(5)] + [(5, None, None), (6, "u", ""), (7, "u", "just a line of text")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r for r in extract_main_text(pages, fit_content_weights(pages)).collect()}
    assert got[0]["text"] == "Tea & cake The first long paragraph has bold words in it. Short end."
    assert [got[k]["text"] for k in (5, 6, 7)] == ["", "", "just a line of text"]
    assert all(r["n_chars"] == len(r["text"]) for r in got.values())


def test_main_text_of_pages_with_and_without_an_article(spark):
    named = "<html><body><div><p>Skip to the content of this page</p></div>" + PAGE.split("<body>")[1]
    plain = "<html><body><div class=menu><a href=x>Home</a></div><div><p>The river rose for three days.</p></div><div>Then it fell.</div><footer>2020</footer></body></html>"
    pages = spark.createDataFrame([(k, "u", plain if k % 4 == 3 else named) for k in range(80)], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in extract_main_text(pages, fit_content_weights(pages)).collect()}
    assert got[0] == "Tea & cake The first long paragraph has bold words in it. Short end."
    assert got[3] == "The river rose for three days. Then it fell."


def test_article_with_a_long_aside_and_telling_class_names(spark):
    parts = ["The soup is made of leeks.", "Serve it with bread.", "Kings liked it too."]
    aside = "<aside>" + "<p>more offers for you today</p>" * 300 + "</aside>"
    page = f"<html><body><nav>Home</nav><article><p>{parts[0]}</p>{aside}<div class='side-dish'>{parts[1]}</div><div class='reply-to-the-king'>{parts[2]}</div><div class='comment-list'><article>I liked it</article></div></article></body></html>"
    pages = spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")
    got = extract_main_text(pages, fit_content_weights(pages)).first()
    assert got["text"] == " ".join(parts)
    assert extract_main_text(pages.limit(0), fit_content_weights(pages.limit(0))).count() == 0


def test_time_of_broken_markup_grows_with_its_length():
    weights = ContentWeights({})
    begin = time.process_time()
    for broken in ("<a ", "<a x='", "<script ", "<!", "<div></p>", "<section></div>", '<a b="c" '):
        main_text(broken * (400_000 // len(broken)), weights)
    assert time.process_time() - begin < 30
    assert main_text('<p title="a > b">one <y two</p> three', weights) == "one <y two three"


def test_an_empty_text_costs_its_neighbours_nothing():
    data = np.frombuffer(b"the theme", np.uint8)
    codes, counts = np.unique(grams(data, np.array([0, 9])), return_counts=True)
    model = LanguageModel({"en": (codes, counts.astype(float))})
    alone = model.code_lengths(data, np.array([0, 9]))
    assert model.code_lengths(data, np.array([0, 0, 9, 9])).tolist() == [[0], alone[0].tolist(), [0]]


def test_models_without_examples(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = identify_language(docs, fit_language_model(docs)).collect()
    assert [(r["lang_pred"], r["score"]) for r in got] == [("und", 0.0)] * 2
    assert [r["quality_score"] for r in score_quality(docs, fit_quality(docs, labels)).collect()] == [0.5, 0.5]
    none = docs.limit(0)
    assert identify_language(none, fit_language_model(none)).count() == 0
    assert score_quality(none, fit_quality(none, labels)).count() == 0


ITEM = "A farmer named John sells 12 apples at the market for 3 dollars each while John keeps 12 pears at home"


def test_leaks_with_other_numbers_and_names(spark):
    changed = ITEM.replace("John", "Mary").replace("12", "45")
    texts = ["Before. " + ITEM + " after", changed, changed.replace("Mary", "Paul", 1), ITEM[:50], None, "", ITEM.upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("item_id", F.lit("x"))
    bench = spark.createDataFrame([(7, ITEM), (8, None), (9, "too short")], "item_id long, text string")
    assert sorted(tuple(r) for r in find_leaks(docs, bench).collect()) == [(0, 7, 1.0, True), (1, 7, 1.0, False)]
    assert sorted(r["doc_id"] for r in drop_leaks(docs, bench).collect()) == [2, 3, 4, 5, 6]
    assert find_leaks(docs, bench.limit(0)).count() == 0 and drop_leaks(docs, bench.limit(0)).count() == 7


def test_leaks_with_other_names_at_the_start_of_sentences(spark):
    item = "John buys 12 apples at the market on the way home from work. John then gives 5 of them to a friend who lives next door. How many apples are left?"
    texts = ["It was late. " + item.replace("John", "Mary") + " Good night.", item, item.replace("John", "Mary", 1), "Then " + item.replace("John", "Mary")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = sorted((r["doc_id"], r["share"], r["same_values"]) for r in find_leaks(docs, bench).collect())
    assert got == [(0, 1.0, False), (1, 1.0, True), (2, 1.0, False), (3, 1.0, False)]
