"""The listing pipelines: raw pages → clean table → model-ready table.

This module is the only one that knows the listing domain: its column names,
its business constants and the order of the cleaning steps. Every step is a
generic operator from :mod:`dwellframe.operators` or
:mod:`dwellframe.functions`.

Plan shape: extraction is one narrow projection, written with the columns that
are asked for; the fitted steps (modes over
all rows, the unit-price IQR fences over the area-filtered rows, encoder
levels) each run one small aggregate that reads only the columns it needs, and
bring back a few values; the rest is a single fused stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellframe.functions.district import add_district
from dwellframe.functions.numeric import log1p_safe, safe_div
from dwellframe.functions.text import (
    group_values,
    keyword_category,
    map_values,
    parse_area,
    parse_price,
    parse_rooms,
    presence_flag,
)
from dwellframe.operators.features import LabelEncoder, OneHotEncoder, room_features
from dwellframe.operators.columns import range_filter, trim_strings
from dwellframe.operators.impute import impute_constant, impute_mode
from dwellframe.operators.outliers import outliers_iqr
from dwellframe.sources.tables import stored

# Property-type keyword rules, first match wins, and the fallback label.
TYPE_RULES = [
    (["penthouse", "duplex"], "Loại Hạng Sang"),
    (["officetel", "dịch vụ"], "Loại Văn Phòng"),
    (["chung cư", "căn hộ"], "Loại Chung Cư"),
    (["tập thể", "cư xá"], "Loại Tập Thể"),
]
TYPE_OTHER = "Loại Khác"

# Furnishing wordings and their short labels (exact match after trimming).
FURNISHING_LABELS = {
    "Nội thất cao cấp": "Cao cấp",
    "Nội thất đầy đủ": "Đầy đủ",
    "Hoàn thiện cơ bản": "Cơ bản",
    "Bàn giao thô": "Thô",
}

# Balcony directions grouped by sun exposure, and the label for the rest.
DIRECTION_GROUPS = {
    "DongNam_Premium": ["Đông Nam", "Đông", "Nam"],
    "TayBac_Baseline": ["Tây", "Tây Bắc", "Bắc", "Tây Nam"],
}
DIRECTION_OTHER = "Other"

# Corner-unit labels: a note is present / absent.
CORNER_YES, CORNER_UNSPECIFIED = "Phải", "KXĐ"

# Fixed fills for columns whose absence has a business meaning. The legal
# papers filler keeps its leading space, as the listing site writes it.
FILL_CONSTANTS = {
    "tinh_trang_noi_that": "Bàn giao thô",
    "giay_to": " Giấy tờ khác",
    "huong_cua_chinh": "Khác",
    "huong_ban_cong": "Khác",
}
MODE_FILLED = ["tinh_trang_bds", "loai", "phong_ngu", "phong_tam"]

AREA_RANGE = (30.0, 110.0)
UNIT_PRICE_IQR = 1.5
PRICE_FLOOR_BILLION = 0.8
UNIT_PRICE_FLOOR_MILLION = 10.0
LUXURY_BILLION = 10.0

CLEAN_COLUMNS = [
    "listing_id",
    "Quan",
    "loai",
    "giay_to",
    "CanGoc",
    "tinh_trang_bds",
    "tinh_trang_noi_that",
    "huong_cua_chinh",
    "huong_ban_cong",
    "gia",
    "DienTich_m2",
    "Gia_m2",
    "phong_ngu",
    "phong_tam",
    "TongPhong",
    "DienTich_per_Phong",
    "TyLe_Ngu_Tam",
    "Log_Gia",
]

# Model-ready table: label-coded and one-hot columns, and numeric features.
LABEL_CODED = ["tinh_trang_bds", "tinh_trang_noi_that", "huong_cua_chinh", "huong_ban_cong"]
ONE_HOT = ["Quan", "loai", "giay_to", "CanGoc"]
MODEL_NUMERIC = ["DienTich_m2", "phong_ngu", "phong_tam", "TongPhong", "DienTich_per_Phong", "TyLe_Ngu_Tam"]

# Hand-ranked ordinal codes.
HANDOVER_CODES = {"Đã bàn giao": 1, "Chưa bàn giao": 0}
FURNISHING_CODES = {
    "Nội thất cao cấp": 3,
    "Cao cấp": 3,
    "Nội thất đầy đủ": 2,
    "Đầy đủ": 2,
    "Nội thất cơ bản": 1,
    "Hoàn thiện cơ bản": 1,
    "Cơ bản": 1,
    "Bàn giao thô": 0,
    "Thô": 0,
    "Nhà trống": 0,
}
PAPERS_CODES = {
    "Đã có sổ": 2,
    "Sổ hồng": 2,
    "Sổ đỏ": 2,
    "Đang chờ sổ": 1,
    "Đang làm sổ": 1,
    "Giấy tờ khác": 0,
    "Giấy tay": 0,
    "Vi bằng": 0,
    "Hợp đồng mua bán": 0,
}
DIRECTION_CODES = {
    "KXĐ": 0,
    "Đông": 1,
    "Tây": 2,
    "Nam": 3,
    "Bắc": 4,
    "Đông Nam": 5,
    "Đông Bắc": 6,
    "Tây Nam": 7,
    "Tây Bắc": 8,
}
DIRECTION_UNKNOWN_CODE = 9
# Ordinal type rules on lowercased text, first match wins; other text is 0.
TYPE_ORDINAL_RULES = [
    (["penthouse", "duplex"], 3),
    (["officetel", "dịch vụ", "mini"], 1),
    (["chung cư"], 2),
]


def type_ordinal(c) -> F.Column:
    t = F.lower(F.col(c) if isinstance(c, str) else c)
    expr = F.when(t.isNull(), F.lit(None))
    for keywords, code in TYPE_ORDINAL_RULES:
        cond = None
        for kw in keywords:
            cond = t.contains(kw) if cond is None else cond | t.contains(kw)
        expr = expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(0)).cast("int")


def standard_type(c) -> F.Column:
    return keyword_category(c, TYPE_RULES, TYPE_OTHER)


def furnishing_label(c) -> F.Column:
    return map_values(c, FURNISHING_LABELS)


def direction_group(c) -> F.Column:
    return group_values(c, DIRECTION_GROUPS, DIRECTION_OTHER)


def corner_flag(c) -> F.Column:
    return presence_flag(c, CORNER_YES, CORNER_UNSPECIFIED)


PASS_THROUGH_TEXT = [
    "tinh_trang_bds",
    "loai",
    "giay_to",
    "tinh_trang_noi_that",
    "huong_cua_chinh",
    "huong_ban_cong",
]
PARSED_SOURCES = ["gia", "dien_tich", "phong_ngu", "phong_tam", "dac_diem"]


def extract_listing(raw: DataFrame) -> DataFrame:
    """Per-row parsing of one capture: price (billions), area, district,
    rooms and corner flag; the other categorical texts pass through."""
    df = add_district(raw.select("listing_id", "dia_chi", *PASS_THROUGH_TEXT, *PARSED_SOURCES), "dia_chi", "Quan")
    return df.select(
        "listing_id",
        parse_price(F.col("gia")).alias("gia"),
        parse_area(F.col("dien_tich")).alias("DienTich_m2"),
        "Quan",
        parse_rooms(F.col("phong_ngu")).alias("phong_ngu"),
        parse_rooms(F.col("phong_tam")).alias("phong_tam"),
        corner_flag(F.col("dac_diem")).alias("CanGoc"),
        *PASS_THROUGH_TEXT,
    )


# Parsed columns behind each derived column of the clean table.
ROOM_FEATURES = ["TongPhong", "DienTich_per_Phong", "TyLe_Ngu_Tam"]
DERIVED_FROM = {
    "Gia_m2": ["gia", "DienTich_m2"],
    "Log_Gia": ["gia"],
    **{c: ["phong_ngu", "phong_tam", "DienTich_m2"] for c in ROOM_FEATURES},
}


def clean_listings(raw: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """Raw crawled listings → the clean listing table, or some of its columns.

    Steps: extract; fill handover, type and rooms with their modes over all
    rows and the other categories with constants; shorten furnishing labels
    and group types; unit price; keep areas 30–110 m²; drop unit prices
    outside the 1.5-IQR fences of those rows; drop rows without a price; add
    room features and the log price.
    """
    needed = {"gia", "DienTich_m2"}
    for c in columns:
        needed.update(DERIVED_FROM.get(c, [c]))
    # The parsed columns are written once: the fits below, and the caller, then
    # read typed columns instead of running the text parsers again.
    df = stored(extract_listing(raw).select(*sorted(needed)), "parsed_listings")
    if df.isEmpty():
        raise ValueError("the raw listings table has no rows")
    df = impute_mode(df, [c for c in MODE_FILLED if c in needed])
    df = impute_constant(df, {c: v for c, v in FILL_CONSTANTS.items() if c in needed})
    labels = {"tinh_trang_noi_that": furnishing_label, "loai": standard_type}
    df = df.withColumns({c: label(F.col(c)) for c, label in labels.items() if c in needed})
    df = df.withColumn("Gia_m2", safe_div("gia", "DienTich_m2"))
    df = range_filter(df, "DienTich_m2", *AREA_RANGE)
    df = outliers_iqr(df, ["Gia_m2"], UNIT_PRICE_IQR)
    df = df.where(F.col("gia").isNotNull())
    if not set(columns).isdisjoint(ROOM_FEATURES):
        df = room_features(df, "phong_ngu", "phong_tam", "DienTich_m2", per_bedroom=False)
    df = df.withColumn("Log_Gia", log1p_safe(F.col("gia")))
    return df.select(*columns)


def _model_texts(clean: DataFrame) -> DataFrame:
    df = clean.drop("Gia_m2").withColumn("gia", F.col("Log_Gia")).drop("Log_Gia")
    df = trim_strings(df)
    text_cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns({c: F.coalesce(F.col(c), F.lit("nan")) for c in text_cols})


def encode_model_rows(clean: DataFrame, labels: LabelEncoder, onehot: OneHotEncoder) -> DataFrame:
    """Clean rows in the columns of the model table, by encoders fitted before."""
    out = onehot.transform(labels.transform(_model_texts(clean)), as_map="dummies")
    return out.select("listing_id", "gia", *MODEL_NUMERIC, *LABEL_CODED, "dummies")


def labelled_model_rows(clean: DataFrame, labels: LabelEncoder) -> DataFrame:
    """Clean rows as :func:`encode_model_rows` gives them, but with the texts behind the dummies in their place."""
    return labels.transform(_model_texts(clean)).select("listing_id", "gia", *MODEL_NUMERIC, *LABEL_CODED, *ONE_HOT)


def model_table(clean: DataFrame) -> tuple[DataFrame, LabelEncoder, OneHotEncoder]:
    """Clean table → model-ready table, plus the fitted encoders.

    ``gia`` becomes the log price; the target-derived unit price and the
    duplicate log column are dropped; text is stripped, null text becomes
    'nan'; four columns get label codes and four become dummies (first level
    dropped) in one ``dummies`` map.
    """
    df = _model_texts(clean)
    labels = LabelEncoder.fit(df, LABEL_CODED, trim=False, null_text=None)
    onehot = OneHotEncoder.fit(df, ONE_HOT, drop_first=True)
    return encode_model_rows(clean, labels, onehot), labels, onehot


def report_frame(clean: DataFrame) -> DataFrame:
    """The report's analysis rows: unit price ≥ 10 million/m² and price ≥ 0.8
    billion, with the derived columns the statistics use."""
    from dwellframe.functions.numeric import clip_upper

    df = clean.withColumn("Gia_m2_trieu", F.col("Gia_m2") * 1000.0)
    df = df.where((F.col("Gia_m2_trieu") >= UNIT_PRICE_FLOOR_MILLION) & (F.col("gia") >= PRICE_FLOOR_BILLION))
    return df.withColumns(
        {
            "Log_Gia_m2_trieu": log1p_safe(F.col("Gia_m2_trieu")),
            "PhongNgu_Clipped": clip_upper(F.col("phong_ngu"), 4.0),
            "PhongTam_Clipped": clip_upper(F.col("phong_tam"), 3.0),
            "DT_per_PN": F.when(F.col("phong_ngu") == 0, F.lit(0.0)).otherwise(
                safe_div("DienTich_m2", "phong_ngu")
            ),
            "Phan_Khuc": F.when(F.col("gia") >= LUXURY_BILLION, F.lit("Luxury_Segment")).otherwise(
                F.lit("Mass_Market")
            ),
        }
    )
