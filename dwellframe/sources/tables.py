"""Readers for the listing tables, each under an explicit schema.

Reading with a declared schema (never inferring) keeps every page-text column
a string whatever the file holds, and lets Parquet prune columns and push
filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dwellframe.session import work_path

# The sixteen page-text columns of a crawled listing, in page order.
LISTING_TEXT_COLUMNS = [
    "gia",
    "dien_tich",
    "don_gia",
    "dia_chi",
    "phong_ngu",
    "phong_tam",
    "so_tang",
    "tinh_trang_bds",
    "loai",
    "giay_to",
    "tinh_trang_noi_that",
    "huong_cua_chinh",
    "huong_ban_cong",
    "dac_diem",
    "ma_can_ho",
    "ten_phan_khu",
]

LISTINGS_RAW_SCHEMA = T.StructType(
    [T.StructField("listing_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in LISTING_TEXT_COLUMNS]
    + [T.StructField("crawled_at", T.TimestampNTZType())]
)

LISTING_FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

STAFF_SCHEMA = T.StructType(
    [
        T.StructField("staff_id", T.LongType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("salary", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("joined_date", T.StringType()),
        T.StructField("rank", T.StringType()),
    ]
)

ALIAS_OVERRIDES_SCHEMA = T.StructType(
    [
        T.StructField("alias", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("priority", T.IntegerType()),
    ]
)

SCHEMAS = {
    "listings_raw": LISTINGS_RAW_SCHEMA,
    "listing_feed": LISTING_FEED_SCHEMA,
    "staff": STAFF_SCHEMA,
    "alias_overrides": ALIAS_OVERRIDES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (one Parquet file or folder per table)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stored(df: DataFrame, *name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return what was written."""
    path = work_path(df.sparkSession, *name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_listings(spark: SparkSession, folder: str, require_rows: bool = False) -> DataFrame:
    """Raw listings with every page column as text.

    ``require_rows`` stops with an error when the table is empty, so a
    pipeline never silently produces an empty clean table.
    """
    df = read_table(spark, folder, "listings_raw")
    if require_rows and df.isEmpty():
        raise ValueError(f"no listing rows under {folder}")
    return df


def read_staff(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staff")


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_feed")


def read_alias_overrides(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "alias_overrides")
