"""Jobs on a folder of tables: each reads what it needs and runs one operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellframe.llm import decontaminate, html_text, language, lines, near_copies, neighbours, personal_data, quality, repeats, tokenizer, windows


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(parts: int, part: int) -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that stand earlier, equal or with one edit."""
    return lines.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, folder, "pages")
    return html_text.extract_main_text(pages, html_text.fit_content_weights(pages))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter is held out of the training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.fit_language_model(docs.where(~_held_out(4, 2)))
    return language.identify_language(docs, model).withColumn("held_out", _held_out(4, 2))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth is held out of the training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "quality")
    model = quality.fit_quality(docs, labels.where(~_held_out(5, 0)))
    score = F.col("quality_score")
    return quality.score_quality(docs, model).select(
        "doc_id", _held_out(5, 0).alias("held_out"), score.alias("score"), (score >= quality.ACCEPT).cast("int").alias("predicted")
    )


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.withColumn("base", F.sha2("base", 256)).withColumnRenamed("base", "base_sha256")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and their decoding."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return tokenizer.encode_texts(docs, tokenizer.default_vocabulary(), ids=False).drop("text")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every 20th."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def near_copy_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies of every document."""
    return near_copies.near_copy_classes(_table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    return repeats.remove_repeated_passages(_table(spark, folder, "documents")).drop("kept")


def remove_repeated_word_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words that stand earlier."""
    return windows.remove_repeated_windows(_table(spark, folder, "documents")).drop("kept")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers or names."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
