"""Row-level jobs over raw listings: one output row per captured page.

Each job reads only the columns it uses (Parquet column pruning) and is a
single narrow stage, so it scales linearly with the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellframe.functions.district import (
    add_district,
    district_lookup_first,
    unplaced,
)
from dwellframe.functions.numeric import safe_div
from dwellframe.functions.text import (
    coerce_numeric,
    parse_area,
    parse_price,
    parse_rooms,
    parse_unit_price,
    split_price_area,
)
from dwellframe.operators import columns as cols
from dwellframe.operators.aliases import add_district_from, merged_alias_table
from dwellframe.operators.features import ordinal_codes
from dwellframe.operators.impute import cross_check_area as _cross_check
from dwellframe.operators.impute import forward_fill, impute_by_identity as _by_identity, impute_constant as _constant
from dwellframe.operators.outliers import outliers_iqr as _iqr
from dwellframe.plans import listings as L
from dwellframe.sources.csv import write_csv
from dwellframe.sources.tables import LISTING_TEXT_COLUMNS, read_alias_overrides, read_listings, stored
from dwellframe.session import work_path


def parse_area_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_listings(spark, folder)
    return raw.select("listing_id", "dien_tich", parse_area(F.col("dien_tich")).alias("area_m2"))


def parse_price_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_listings(spark, folder)
    return raw.select("listing_id", "gia", parse_price(F.col("gia")).alias("price_billion"))


def parse_unit_price_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_listings(spark, folder)
    return raw.select("listing_id", parse_unit_price(F.col("don_gia")).alias("unit_price"))


def split_price_area_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_listings(spark, folder)
    s = split_price_area(F.col("gia"))
    return raw.select("listing_id", s["price"].alias("price_billion"), s["area"].alias("embedded_area"))


def parse_rooms_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_listings(spark, folder)
    return raw.select(
        "listing_id", parse_rooms(F.col("phong_ngu")).alias("beds"), parse_rooms(F.col("phong_tam")).alias("baths")
    )


def district_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_listings(spark, folder)
    return add_district(raw.select("listing_id", "dia_chi"), "dia_chi", "Quan").select("listing_id", "Quan")


def district_waterfall_job(spark: SparkSession, folder: str) -> DataFrame:
    """District of every listing by the default aliases and the override table."""
    raw = read_listings(spark, folder).select("listing_id", "dia_chi")
    aliases = merged_alias_table(read_alias_overrides(spark, folder))
    return add_district_from(raw, "dia_chi", "Quan", aliases).select("listing_id", "Quan")


def district_lookup_first_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_listings(spark, folder)
    return raw.select("listing_id", district_lookup_first(F.col("dia_chi")).alias("Quan"))


def unmatched_listings(raw: DataFrame) -> DataFrame:
    """Listings whose address the packaged district rule sends to 'Khác'."""
    return raw.where(unplaced("dia_chi"))


def unmatched_districts(raw: DataFrame) -> DataFrame:
    """Rows of every distinct unplaced address (null is one), and of all together."""
    per = unmatched_listings(raw).groupBy("dia_chi").agg(F.count("*").alias("n")).checkpoint()
    total = per.agg(F.sum("n")).first()[0] or 0
    return per.withColumn("total_unmatched", F.lit(total).cast("long"))


def unmatched_districts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the unplaced listings as a header CSV folder and count their addresses."""
    raw = read_listings(spark, folder)
    write_csv(unmatched_listings(raw), work_path(spark, "unmatched_districts"))
    return unmatched_districts(raw)


def keyword_category_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_listings(spark, folder)
    return raw.select("listing_id", "loai", L.standard_type(F.col("loai")).alias("Loai_Standard"))


def presence_flag_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_listings(spark, folder)
    return raw.select("listing_id", L.corner_flag(F.col("dac_diem")).alias("CanGoc"))


def map_values_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_listings(spark, folder)
    return raw.select(
        "listing_id", "tinh_trang_noi_that", L.furnishing_label(F.col("tinh_trang_noi_that")).alias("furnishing")
    )


def group_directions_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_listings(spark, folder)
    return raw.select("listing_id", L.direction_group(F.col("huong_ban_cong")).alias("Huong_Group"))


def extract_listing_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean area, price in millions and district, each added when its source exists."""
    raw = read_listings(spark, folder)
    added = {}
    if "dien_tich" in raw.columns:
        added["DienTich_Clean"] = parse_area(F.col("dien_tich"))
    if "gia" in raw.columns:
        added["Gia_Clean"] = parse_price(F.col("gia"), target_unit="triệu")
    if "dia_chi" in raw.columns:
        raw = add_district(raw, "dia_chi", "Quan_Huyen")
    return raw.withColumns(added).select("listing_id", *added.keys(), *(["Quan_Huyen"] if "dia_chi" in raw.columns else []))


def impute_constant_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_listings(spark, folder)
    return _constant(raw, L.FILL_CONSTANTS).select("listing_id", *L.FILL_CONSTANTS.keys())


def impute_ffill_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_listings(spark, folder).select("listing_id", "crawled_at", "huong_cua_chinh")
    out = forward_fill(raw, "huong_cua_chinh", ["crawled_at", "listing_id"], output="door_filled")
    return out.select("listing_id", "crawled_at", "door_filled")


def impute_by_identity_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_listings(spark, folder)
    s = split_price_area(F.col("gia"))
    df = raw.select(
        "listing_id",
        s["price"].alias("p"),
        s["area"].alias("e"),
        parse_unit_price(F.col("don_gia")).alias("unit_price"),
        parse_area(F.col("dien_tich")).alias("area_m2"),
    )
    return _by_identity(df, "p", "unit_price", "area_m2", "e").select("listing_id", "unit_price", "area_m2")


def cross_check_area_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_listings(spark, folder)
    df = raw.select(
        "listing_id",
        parse_area(F.col("dien_tich")).alias("area_m2"),
        parse_price(F.col("gia")).alias("p"),
        parse_unit_price(F.col("don_gia")).alias("u"),
    )
    return _cross_check(df, "area_m2", "p", "u", threshold=10.0).select("listing_id", "area_m2", "repaired")


def _unit_prices(raw: DataFrame) -> DataFrame:
    # The division names its operands several times, so they are parsed in a step of their own.
    parsed = raw.select("listing_id", parse_price(F.col("gia")).alias("p"), parse_area(F.col("dien_tich")).alias("a"))
    return parsed.select("listing_id", safe_div("p", "a").alias("unit_price"))


def outliers_iqr_job(spark: SparkSession, folder: str) -> DataFrame:
    # Written once, as the fences and the filter would each parse the texts again.
    return _iqr(stored(_unit_prices(read_listings(spark, folder)), "unit_prices"), ["unit_price"], 1.5)


def nullify_nonfinite_job(spark: SparkSession, folder: str) -> DataFrame:
    return cols.nullify_nonfinite(_unit_prices(read_listings(spark, folder)))


def unit_price_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_listings(spark, folder)
    g = safe_div(parse_price(F.col("gia")), parse_area(F.col("dien_tich")))
    return raw.select("listing_id", g.alias("Gia_m2"), (g * 1000.0).alias("Gia_m2_trieu"))


def coerce_numeric_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_listings(spark, folder)
    return raw.select("listing_id", "so_tang", coerce_numeric(F.col("so_tang")).alias("floor"))


def _areas(raw: DataFrame) -> DataFrame:
    return raw.select("listing_id", "crawled_at", parse_area(F.col("dien_tich")).alias("area_m2"))


def range_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    df = _areas(read_listings(spark, folder))
    return cols.range_filter_with_count(df, "area_m2", *L.AREA_RANGE)


def range_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    df = _areas(read_listings(spark, folder)).drop("crawled_at")
    return cols.range_violations(df, "area_m2", *L.AREA_RANGE)


def drop_missing_job(spark: SparkSession, folder: str) -> DataFrame:
    return cols.drop_missing(read_listings(spark, folder), ["gia", "dien_tich", "dia_chi"])


def deduplicate_listings_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_listings(spark, folder)
    return cols.deduplicate(
        raw, LISTING_TEXT_COLUMNS, "listing_id", "crawled_at", first_time_col="first_crawled", copies_col="copies"
    )


def encode_ordinal_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_listings(spark, folder)
    return raw.select(
        "listing_id",
        ordinal_codes("tinh_trang_bds", L.HANDOVER_CODES).alias("handover"),
        ordinal_codes("tinh_trang_noi_that", L.FURNISHING_CODES).alias("furnishing"),
        L.type_ordinal("loai").alias("loai"),
        ordinal_codes("giay_to", L.PAPERS_CODES).alias("papers"),
        ordinal_codes("huong_cua_chinh", L.DIRECTION_CODES, L.DIRECTION_UNKNOWN_CODE).alias("door"),
        ordinal_codes("huong_ban_cong", L.DIRECTION_CODES, L.DIRECTION_UNKNOWN_CODE).alias("balcony"),
    )


def demo_text_fill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Area and quoted unit price (millions) from text, gaps filled with means."""
    from dwellframe.operators.impute import impute_mean

    raw = read_listings(spark, folder)
    df = raw.select(
        "listing_id",
        parse_area(F.col("dien_tich")).alias("area_m2"),
        parse_price(F.col("don_gia"), target_unit="triệu").alias("unit_price_mil"),
    )
    return impute_mean(df, ["area_m2", "unit_price_mil"])

