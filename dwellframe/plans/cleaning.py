"""Jobs over the clean listing table.

Each job rebuilds the clean table from raw listings with
:func:`dwellframe.plans.listings.clean_listings` (a narrow plan plus two small
fitted aggregates), so it can run on its own, and names the columns it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellframe.functions.numeric import clip_upper, log1p_safe
from dwellframe.operators import columns as cols
from dwellframe.operators.features import LabelEncoder, OneHotEncoder, fit_standard, ordinal_codes, room_features
from dwellframe.operators.quantiles import exact_quantiles
from dwellframe.plans import listings as L
from dwellframe.session import work_path
from dwellframe.sources.csv import read_csv, write_csv
from dwellframe.sources.tables import read_listings, stored


def clean_from(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The clean table of a folder, or some of its columns; texts behind others are neither read nor parsed."""
    return L.clean_listings(read_listings(spark, folder), columns or L.CLEAN_COLUMNS)


def clean_listings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the clean table, write it as Parquet and return what was written."""
    return stored(clean_from(spark, folder), "clean_listings")


def median_unit_price_by_district(clean: DataFrame) -> DataFrame:
    """Rows and exact median unit price (millions per m²) per district."""
    df = clean.select("Quan", (F.col("Gia_m2") * 1000.0).alias("u"))
    counts = df.groupBy("Quan").agg(F.count("*").alias("n"))
    med = exact_quantiles(df, "u", [0.5], group_cols=["Quan"]).select(
        "Quan", F.col("value").alias("median_unit_price")
    )
    return counts.join(med, on="Quan", how="left").select("Quan", "n", "median_unit_price")


def district_unit_price_median_job(spark: SparkSession, folder: str) -> DataFrame:
    return median_unit_price_by_district(clean_from(spark, folder, "Quan", "Gia_m2"))


def clip_rooms_job(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_from(spark, folder, "listing_id", "phong_ngu", "phong_tam")
    return clean.select(
        "listing_id",
        clip_upper(F.col("phong_ngu"), 4.0).alias("PhongNgu_Clipped"),
        clip_upper(F.col("phong_tam"), 3.0).alias("PhongTam_Clipped"),
    )


def room_features_job(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_from(spark, folder, "listing_id", "phong_ngu", "phong_tam", "DienTich_m2")
    out = room_features(clean, "phong_ngu", "phong_tam", "DienTich_m2", per_bedroom=True)
    return out.select("listing_id", "TongPhong", "DienTich_per_Phong", "TyLe_Ngu_Tam", "DT_per_PN")


def log_transform_job(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_from(spark, folder, "listing_id", "gia", "Gia_m2")
    log_gia = log1p_safe(F.col("gia"))
    return clean.select(
        "listing_id",
        log_gia.alias("Log_Gia"),
        log1p_safe(F.col("Gia_m2") * 1000.0).alias("Log_Gia_m2_trieu"),
        F.expm1(log_gia).alias("Gia_back"),
    )


def select_by_type_job(spark: SparkSession, folder: str) -> DataFrame:
    return cols.select_by_type(clean_from(spark, folder), "numeric")


def trim_strings_job(spark: SparkSession, folder: str) -> DataFrame:
    return cols.trim_strings(clean_from(spark, folder))


def price_segment_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_segments(clean_from(spark, folder, "gia"))


def price_segments(clean: DataFrame) -> DataFrame:
    """Number and share of luxury and mass-market listings above the price floor."""
    clean = clean.where(F.col("gia") >= L.PRICE_FLOOR_BILLION)
    seg = F.when(F.col("gia") >= L.LUXURY_BILLION, F.lit("Luxury_Segment")).otherwise(F.lit("Mass_Market"))
    per = clean.groupBy(seg.alias("Phan_Khuc")).agg(F.count("*").alias("n"))
    total = F.sum("n").over(_whole())
    return per.withColumn("share", F.col("n") / total)


def _whole():
    from pyspark.sql import Window

    # The grouped table has one row per segment (two at most).
    return Window.partitionBy(F.lit(0))


def encode_label_job(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_from(spark, folder, "listing_id", *L.LABEL_CODED)
    enc = LabelEncoder.fit(clean, L.LABEL_CODED, trim=True, null_text="nan")
    return enc.transform(clean).select("listing_id", *L.LABEL_CODED)


def encode_onehot_job(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_from(spark, folder, "listing_id", *L.ONE_HOT)
    enc = OneHotEncoder.fit(clean, L.ONE_HOT, drop_first=True)
    return enc.transform(clean, as_map="dummies")


def model_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the model-ready table, write it as Parquet and return what was written."""
    table, _, _ = L.model_table(clean_from(spark, folder))
    return stored(table, "model_table")


# Columns of the named feature set: numeric (standardised) and one-hot ones.
FEATURE_NUMERIC = ["DienTich_m2", "Gia_m2", "phong_ngu", "phong_tam", "handover", "furnishing", "papers", "CanGoc"]
FEATURE_CATEGORICAL = ["Quan", "loai", "huong_cua_chinh", "huong_ban_cong"]


def feature_frame(clean: DataFrame) -> DataFrame:
    return clean.select(
        "listing_id",
        "DienTich_m2",
        "Gia_m2",
        "phong_ngu",
        "phong_tam",
        ordinal_codes("tinh_trang_bds", L.HANDOVER_CODES).alias("handover"),
        ordinal_codes("tinh_trang_noi_that", L.FURNISHING_CODES).alias("furnishing"),
        ordinal_codes("giay_to", L.PAPERS_CODES).alias("papers"),
        F.when(F.col("CanGoc") == L.CORNER_YES, 1).otherwise(0).alias("CanGoc"),
        *FEATURE_CATEGORICAL,
        F.col("Log_Gia").alias("label"),
    )


def feature_matrix(clean: DataFrame) -> tuple[DataFrame, list[str]]:
    """Standardised numeric features plus a full one-hot of four categories,
    as one ``features`` map, and the ordered feature names."""
    df = feature_frame(clean)
    scaler = fit_standard(df, FEATURE_NUMERIC)
    onehot = OneHotEncoder.fit(df, FEATURE_CATEGORICAL, drop_first=False)
    scaled = scaler.transform(df)
    names = [f"num__{c}" for c in FEATURE_NUMERIC]
    pairs = []
    for c in FEATURE_NUMERIC:
        pairs += [F.lit(f"num__{c}"), F.col(c).cast("double")]
    for key, ind in onehot.indicators():
        names.append(f"cat__{key}")
        pairs += [F.lit(f"cat__{key}"), ind.cast("double")]
    out = scaled.select("listing_id", F.create_map(*pairs).alias("features"), "label")
    return out, names


def feature_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table; the ordered feature names are written beside the models."""
    out, names = feature_matrix(clean_from(spark, folder))
    order = spark.createDataFrame(list(enumerate(names)), "position int, name string")
    order.write.parquet(work_path(spark, "models", "feature_names"))
    return out


def sink_clean_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean table as a header CSV folder and read it back."""
    clean = clean_from(spark, folder)
    path = work_path(spark, "clean_csv", "out")
    write_csv(clean, path)
    return read_csv(spark, path, clean.schema)
