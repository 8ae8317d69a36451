"""The statistics report over the clean listings, one job per table.

``eda_report`` runs them all over one stored copy of the clean table;
each ``*_job`` builds its own table from raw listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellframe.operators import stats as S
from dwellframe.operators.quantiles import exact_quantiles
from dwellframe.plans import listings as L
from dwellframe.plans.cleaning import clean_from, price_segments
from dwellframe.sources.tables import read_listings, stored

FREQUENCY_COLUMNS = [
    "tinh_trang_bds",
    "loai",
    "giay_to",
    "tinh_trang_noi_that",
    "huong_cua_chinh",
    "huong_ban_cong",
    "CanGoc",
    "Quan",
]
PROFILE_COLUMNS = ["gia", "DienTich_m2", "Gia_m2", "phong_ngu", "phong_tam"]
CORRELATION_COLUMNS = ["DienTich_m2", "Gia_m2", "phong_ngu", "phong_tam"]
TARGET_FEATURES = [
    "DienTich_m2",
    "Gia_m2_trieu",
    "Log_Gia_m2_trieu",
    "PhongNgu_Clipped",
    "DT_per_PN",
    "PhongTam_Clipped",
]
ANOVA_FACTORS = [
    "Phan_Khuc",
    "Quan",
    "loai",
    "giay_to",
    "tinh_trang_noi_that",
    "huong_cua_chinh",
    "huong_ban_cong",
    "CanGoc",
    "tinh_trang_bds",
]


def column_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    return S.column_quality(read_listings(spark, folder))


def describe_table_job(spark: SparkSession, folder: str) -> DataFrame:
    return S.describe_table(clean_from(spark, folder), skip=["listing_id"])


def frequency_table_job(spark: SparkSession, folder: str) -> DataFrame:
    return S.frequency_table(clean_from(spark, folder, *FREQUENCY_COLUMNS), FREQUENCY_COLUMNS)


def numeric_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return S.numeric_profile(clean_from(spark, folder, *PROFILE_COLUMNS), PROFILE_COLUMNS)


def histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    return S.histogram(clean_from(spark, folder, "gia"), "gia", 30)


def density_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    return S.density_curve(clean_from(spark, folder, "Log_Gia"), "Log_Gia", 200)


def box_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return S.box_summary(clean_from(spark, folder, "Quan", "Log_Gia"), "Quan", "Log_Gia")


def log_shape_comparison(clean: DataFrame) -> DataFrame:
    """The report's two floors in sequence, with shape before and after log1p."""
    spark = clean.sparkSession
    step1_in = clean.withColumn("u", F.col("Gia_m2") * 1000.0)
    step1 = step1_in.where(F.col("u") >= L.UNIT_PRICE_FLOOR_MILLION)
    step2 = step1.where(F.col("gia") >= L.PRICE_FLOOR_BILLION)
    n0, n1, n2 = (
        clean.count(),
        step1.count(),
        step2.count(),
    )
    s1, s2 = S.shape(step1, "u"), S.shape(step2, "gia")
    rows = [
        ("Gia_m2_trieu", n0, n0 - n1, s1["skew_raw"], s1["kurt_raw"], s1["skew_log"], s1["kurt_log"]),
        ("gia", n1, n1 - n2, s2["skew_raw"], s2["kurt_raw"], s2["skew_log"], s2["kurt_log"]),
    ]
    return spark.createDataFrame(
        rows,
        "column string, rows_in bigint, removed bigint, skew_raw double, kurt_raw double, skew_log double, kurt_log double",
    )


def log_shape_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    return log_shape_comparison(clean_from(spark, folder, "gia", "Gia_m2"))


def correlation_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return S.correlation_matrix(clean_from(spark, folder, *CORRELATION_COLUMNS), CORRELATION_COLUMNS)


def vif_job(spark: SparkSession, folder: str) -> DataFrame:
    return S.vif(clean_from(spark, folder, *CORRELATION_COLUMNS), CORRELATION_COLUMNS)


def target_correlation_job(spark: SparkSession, folder: str) -> DataFrame:
    return S.target_correlation(L.report_frame(clean_from(spark, folder, *PROFILE_COLUMNS, "Log_Gia")), TARGET_FEATURES, "Log_Gia")


def trend_line_job(spark: SparkSession, folder: str) -> DataFrame:
    return S.trend_line(L.report_frame(clean_from(spark, folder, *PROFILE_COLUMNS, "Log_Gia")), TARGET_FEATURES, "Log_Gia")


def anova_oneway_job(spark: SparkSession, folder: str) -> DataFrame:
    return S.anova_oneway(L.report_frame(clean_from(spark, folder)), ANOVA_FACTORS, "Log_Gia")


def welch_ttest_job(spark: SparkSession, folder: str) -> DataFrame:
    return S.welch_ttest(clean_from(spark, folder, "CanGoc", "Log_Gia"), "CanGoc", "Log_Gia", L.CORNER_YES, L.CORNER_UNSPECIFIED)


def corner_premium(clean: DataFrame) -> DataFrame:
    """Do corner units cost more than unspecified ones? Share unspecified,
    gap between the groups' median prices, one-sided Welch test."""
    spark = clean.sparkSession
    df = clean.where(F.col("gia") >= L.PRICE_FLOOR_BILLION).withColumn(
        "CanGoc", F.coalesce(F.col("CanGoc"), F.lit(L.CORNER_UNSPECIFIED))
    )
    schema = (
        "kxd_pct double, n1 bigint, n2 bigint, med1 double, med2 double, gap_pct double, t double, df double"
    )
    total = df.count()
    s = S.welch_stats(df, "CanGoc", "Log_Gia", L.CORNER_YES, L.CORNER_UNSPECIFIED)
    kxd = df.where(F.col("CanGoc") == L.CORNER_UNSPECIFIED).count()
    if total == 0 or s["n1"] == 0 or s["n2"] == 0:
        out = spark.createDataFrame([], schema)
    else:
        meds = {
            r["CanGoc"]: r["value"]
            for r in exact_quantiles(df.where(F.col("CanGoc").isin(L.CORNER_YES, L.CORNER_UNSPECIFIED)),
                                     "Log_Gia", [0.5], group_cols=["CanGoc"]).collect()
        }
        med1, med2 = meds.get(L.CORNER_YES), meds.get(L.CORNER_UNSPECIFIED)
        import math

        e1, e2 = math.expm1(med1), math.expm1(med2)
        gap = 100.0 * (e1 - e2) / e2 if e2 != 0 else None
        w = S.welch_row(s)
        t, dfree = (w["t"], w["df"]) if w else (None, None)
        out = spark.createDataFrame(
            [(100.0 * kxd / total, s["n1"], s["n2"], med1, med2, gap, t, dfree)], schema
        )
    out = out.withColumn("p", S.t_upper_tail(F.col("t"), F.col("df")))
    return out.withColumn("confirmed", F.coalesce((F.col("p") < 0.05) & (F.col("gap_pct") > 0), F.lit(False)))


def corner_premium_job(spark: SparkSession, folder: str) -> DataFrame:
    return corner_premium(clean_from(spark, folder, "CanGoc", "gia", "Log_Gia"))


def direction_premium(clean: DataFrame) -> DataFrame:
    """Do cool-facing balconies cost more than sunny ones? One-sided Welch."""
    df = clean.withColumn("Huong_Group", L.direction_group(F.col("huong_ban_cong")))
    out = S.welch_ttest(df, "Huong_Group", "Log_Gia", "DongNam_Premium", "TayBac_Baseline", min_n=6)
    return out.withColumn("significant", F.col("p") < 0.05)


def direction_premium_job(spark: SparkSession, folder: str) -> DataFrame:
    return direction_premium(clean_from(spark, folder, "huong_ban_cong", "Log_Gia"))


def eda_report(clean: DataFrame) -> dict[str, DataFrame]:
    """Every report table by name; ``clean`` should be a stored table, as each one reads it anew."""
    report = L.report_frame(clean)
    return {
        "numeric_profile": S.numeric_profile(clean, PROFILE_COLUMNS),
        "log_shape_comparison": log_shape_comparison(clean),
        "price_segment": price_segments(clean),
        "frequency_table": S.frequency_table(clean, FREQUENCY_COLUMNS),
        "vif": S.vif(clean, CORRELATION_COLUMNS),
        "correlation_matrix": S.correlation_matrix(clean, CORRELATION_COLUMNS),
        "target_correlation": S.target_correlation(report, TARGET_FEATURES, "Log_Gia"),
        "trend_line": S.trend_line(report, TARGET_FEATURES, "Log_Gia"),
        "anova_oneway": S.anova_oneway(report, ANOVA_FACTORS, "Log_Gia"),
        "corner_premium": corner_premium(clean),
        "direction_premium": direction_premium(clean),
        "histogram": S.histogram(clean, "gia", 30),
        "box_summary": S.box_summary(clean, "Quan", "Log_Gia"),
    }


def eda_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole report as one long table: (table, row, json of the row)."""
    tables = eda_report(stored(clean_from(spark, folder), "clean_listings"))
    out = None
    for name, t in tables.items():
        part = t.select(
            F.lit(name).alias("table"),
            F.to_json(F.struct(*[F.col(f"`{c}`") for c in t.columns])).alias("row"),
        )
        out = part if out is None else out.unionByName(part)
    return out
