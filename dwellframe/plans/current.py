"""The current state of every listing, merged from crawled pages and partner deliveries.

A listing has one version for each time it was captured or delivered. The
table of current listings keeps the newest one whole. Later deliveries are
merged into the stored table, in any order and any number of times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellframe.sources.feed import parse_feed
from dwellframe.sources.tables import LISTING_TEXT_COLUMNS, read_feed, read_listings, stored

# Of two versions, the greater in these columns is newer.
_AGE = ["as_of", "crawled", "feed_id", "rec_no"]


def crawled_versions(raw: DataFrame) -> DataFrame:
    """One version for each capture; at equal times a capture is newer than a delivery."""
    return raw.select(
        "listing_id",
        F.col("crawled_at").alias("as_of"),
        F.lit(True).alias("crawled"),
        F.lit(None).cast("long").alias("feed_id"),
        F.lit(None).cast("int").alias("rec_no"),
        *LISTING_TEXT_COLUMNS,
    )


def delivered_versions(records: DataFrame) -> DataFrame:
    """One version for each partner record that names its listing."""
    return records.where(F.col("id").isNotNull()).select(
        F.col("id").alias("listing_id"),
        F.col("received_at").alias("as_of"),
        F.lit(False).alias("crawled"),
        "feed_id",
        "rec_no",
        *LISTING_TEXT_COLUMNS,
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """The newest version of each listing, with the texts as that version holds them.

    The maximum is taken in part before the shuffle, so a listing with very
    many versions sends one row from each task.
    """
    version = F.struct(*_AGE, *LISTING_TEXT_COLUMNS)
    return versions.groupBy("listing_id").agg(F.max(version).alias("v")).select("listing_id", "v.*")


def merge_versions(current: DataFrame, later: DataFrame) -> DataFrame:
    """``current`` brought up to date with other versions; merging them again changes nothing."""
    return newest_versions(current.unionByName(later))


def current_listings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the newest captures, merge the partner deliveries into them and store the result."""
    captured = stored(newest_versions(crawled_versions(read_listings(spark, folder))), "current_listings")
    records, _ = parse_feed(read_feed(spark, folder))
    merged = stored(merge_versions(captured, delivered_versions(records)), "current_listings")
    source = F.when(F.col("crawled"), "crawl").otherwise("feed").alias("source")
    return merged.select("listing_id", source, "as_of", *LISTING_TEXT_COLUMNS)
