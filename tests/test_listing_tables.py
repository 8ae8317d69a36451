"""Current listings, and the clean table by columns."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from dwellframe.plans import current
from dwellframe.plans.cleaning import clean_from
from dwellframe.sources.tables import LISTING_TEXT_COLUMNS

DAY = datetime(2024, 3, 1)
COLUMNS = ", ".join(f"{c} string" for c in LISTING_TEXT_COLUMNS)


def _texts(price):
    return (price, *[None] * (len(LISTING_TEXT_COLUMNS) - 1))


def _captures(spark, rows):
    rows = [(i, *_texts(p), DAY + timedelta(days=d)) for i, p, d in rows]
    return current.crawled_versions(spark.createDataFrame(rows, f"listing_id long, {COLUMNS}, crawled_at timestamp_ntz"))


def _deliveries(spark, rows):
    rows = [(f, DAY + timedelta(days=d), n, i, *_texts(p)) for f, n, i, p, d in rows]
    schema = f"feed_id long, received_at timestamp_ntz, rec_no int, id long, {COLUMNS}"
    return current.delivered_versions(spark.createDataFrame(rows, schema))


def _prices(df):
    return {r["listing_id"]: (r["crawled"], r["gia"]) for r in df.collect()}


def test_newest_version_wins_whole_in_any_order(spark):
    captures = _captures(spark, [(1, "2 tỷ", 0), (1, None, 2), (1, None, 2), (2, "3 tỷ", 1), (3, " 4 tỷ", 5)])
    deliveries = _deliveries(
        spark,
        [
            (7, 0, 2, "delivered with the capture", 1),
            (8, 0, 3, "older", 4),
            (8, 1, None, "names no listing", 9),
            (9, 0, 4, "first record", 3),
            (9, 1, 4, "second record", 3),
            (5, 4, 4, "smaller delivery", 3),
        ],
    )
    wanted = {1: (True, None), 2: (True, "3 tỷ"), 3: (True, " 4 tỷ"), 4: (False, "second record")}
    merged = current.merge_versions(current.newest_versions(captures), deliveries)
    assert _prices(merged) == wanted
    assert _prices(current.merge_versions(current.newest_versions(deliveries), captures)) == wanted
    assert _prices(current.merge_versions(merged, deliveries)) == wanted
    assert merged.count() == 4


def test_current_listings_have_one_row_each(spark, small_dir):
    df = current.current_listings_job(spark, small_dir)
    r = df.agg(F.count("*").alias("n"), F.countDistinct("listing_id").alias("ids"), F.countDistinct("source").alias("s")).first()
    crawled = spark.read.parquet(f"{small_dir}/listings_raw.parquet").select("listing_id").distinct().count()
    assert r["n"] == r["ids"] > crawled
    assert r["s"] == 2


def test_clean_columns_equal_those_of_the_whole_table(spark, small_dir):
    columns = ["listing_id", "loai", "phong_ngu", "TongPhong", "Log_Gia"]
    part, whole = clean_from(spark, small_dir, *columns), clean_from(spark, small_dir).select(*columns)
    assert part.columns == columns
    assert part.exceptAll(whole).isEmpty() and whole.exceptAll(part).isEmpty()
