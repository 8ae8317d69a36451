"""Structured Streaming jobs over arriving listing captures and feed documents.

Every job reads a folder of Parquet files as a stream, keeps exactly-once
output through its checkpoint, and can be stopped and restarted at any time:

* ``extract_listings_stream`` — parse each capture (no fitted step) and append
  it to a Parquet table; repeats of one capture (same listing and capture
  time) are dropped with a 7-day watermark, so late rows are still accepted
  while the de-duplication state stays bounded.
* ``district_daily_counts_stream`` — the same de-duplicated captures, summed
  per calendar day and district. Each micro-batch writes its partial sums
  into its own batch folder (replays overwrite that folder); the final table
  is a sum over batches, so no window has to wait for the watermark to close.
* ``feed_ingest_stream`` — parse feed documents per micro-batch into records
  and a quarantine, each written into a batch folder the same way.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellframe.functions.district import add_district
from dwellframe.functions.text import parse_area, parse_price, parse_rooms
from dwellframe.plans.listings import corner_flag
from dwellframe.sources.feed import parse_feed
from dwellframe.session import work_path
from dwellframe.sources.tables import LISTING_FEED_SCHEMA, LISTINGS_RAW_SCHEMA, table_path

LATENESS = "7 days"


def _source(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    """Stream the Parquet files of ``path``: a folder of files, or a single
    file (then its folder is watched for files of that name)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def with_event_time(stream: DataFrame, column: str) -> DataFrame:
    """Watermarks need an instant type: ``__event`` is the wall-clock column
    read in the session time zone (a one-to-one mapping)."""
    return stream.withColumn("__event", F.col(column).cast("timestamp")).withWatermark("__event", LATENESS)


def unique_captures(stream: DataFrame) -> DataFrame:
    """Drop repeats of a capture (listing_id, crawled_at) within the lateness;
    the event time is part of the key, so expired keys leave the state."""
    return with_event_time(stream, "crawled_at").dropDuplicates(["listing_id", "__event"]).drop("__event")


def parsed_captures(captures: DataFrame) -> DataFrame:
    df = add_district(captures, "dia_chi", "Quan")
    return df.select(
        "listing_id",
        "crawled_at",
        parse_price(F.col("gia")).alias("gia"),
        parse_area(F.col("dien_tich")).alias("DienTich_m2"),
        "Quan",
        parse_rooms(F.col("phong_ngu")).alias("phong_ngu"),
        parse_rooms(F.col("phong_tam")).alias("phong_tam"),
        corner_flag(F.col("dac_diem")).alias("CanGoc"),
    )


def extract_listings_stream(
    spark: SparkSession, source: str, output: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Run (or resume) the capture-parsing stream to the end of the available
    files; return the output table."""
    captures = unique_captures(_source(spark, source, LISTINGS_RAW_SCHEMA, files_per_batch))
    writer = parsed_captures(captures).writeStream.format("parquet").option("path", output).outputMode("append")
    _run(writer, checkpoint)
    return spark.read.parquet(output)


def district_daily_counts_stream(
    spark: SparkSession, source: str, output: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Captures, priced captures and mean asking price per day and district."""
    captures = unique_captures(_source(spark, source, LISTINGS_RAW_SCHEMA, files_per_batch))
    parsed = add_district(captures, "dia_chi", "Quan").select(
        F.to_date("crawled_at").alias("day"), "Quan", parse_price(F.col("gia")).alias("price")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("day", "Quan").agg(
            F.count("*").alias("captures"),
            F.count("price").alias("priced"),
            F.sum("price").alias("price_sum"),
        )
        partial.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    _run(parsed.writeStream.foreachBatch(write_batch), checkpoint)
    return daily_counts_table(spark, output)


def daily_counts_table(spark: SparkSession, output: str) -> DataFrame:
    schema = "day date, Quan string, captures bigint, priced bigint, price_sum double, batch long"
    try:
        parts = spark.read.schema(schema).parquet(output)
    except Exception:
        parts = spark.createDataFrame([], schema)
    total = parts.groupBy("day", "Quan").agg(
        F.sum("captures").alias("captures"), F.sum("priced").alias("priced"), F.sum("price_sum").alias("s")
    )
    return total.select(
        "day", "Quan", "captures", "priced", F.try_divide(F.col("s"), F.col("priced")).alias("avg_price")
    )


def feed_ingest_stream(
    spark: SparkSession, source: str, output: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Parse feed documents as they arrive into records and a quarantine."""
    stream = _source(spark, source, LISTING_FEED_SCHEMA, files_per_batch)
    stream = with_event_time(stream, "received_at").drop("__event")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        records, quarantine = parse_feed(batch)
        records.write.mode("overwrite").parquet(f"{output}/records/batch={batch_id}")
        quarantine.write.mode("overwrite").parquet(f"{output}/quarantine/batch={batch_id}")

    _run(stream.writeStream.foreachBatch(write_batch), checkpoint)
    return spark.read.parquet(f"{output}/records").drop("batch")


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_path(spark, "streams", name)
    return f"{base}/table", f"{base}/checkpoint"


def stream_extract_listings_job(spark: SparkSession, folder: str) -> DataFrame:
    output, checkpoint = _paths(spark, "parsed_listings")
    return extract_listings_stream(spark, table_path(folder, "listings_raw"), output, checkpoint)


def stream_district_daily_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    output, checkpoint = _paths(spark, "district_daily_counts")
    return district_daily_counts_stream(spark, table_path(folder, "listings_raw"), output, checkpoint)


def stream_feed_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    output, checkpoint = _paths(spark, "feed_ingest")
    return feed_ingest_stream(spark, table_path(folder, "listing_feed"), output, checkpoint)
