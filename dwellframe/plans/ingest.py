"""Ingest jobs: partner feed parsing with quarantine, results sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellframe.session import work_path
from dwellframe.sources.feed import parse_feed
from dwellframe.sources.tables import read_feed


def scan_listing_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every feed document, write records and quarantine as Parquet,
    return the records as written."""
    records, quarantine = parse_feed(read_feed(spark, folder))
    base = work_path(spark, "listing_feed")
    records.write.parquet(f"{base}/records")
    quarantine.write.parquet(f"{base}/quarantine")
    return spark.read.schema(records.schema).parquet(f"{base}/records")
