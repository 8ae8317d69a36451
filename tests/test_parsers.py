"""Golden cases for the text parsers, on rows built here."""

import math

import pytest
from pyspark.sql import functions as F

from dwellframe.functions import district as D
from dwellframe.functions import text as X
from dwellframe.plans import listings as L
from dwellframe.plans import parsing


def _one(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-18)


def test_parse_price(spark):
    cases = {
        "2,5 tỷ": 2.5,
        "850 triệu": 0.85,
        "300": 300.0,
        "301": 0.301,
        "2 tỷ đồng": 2e-9,
        "2 tỷ 500 triệu": 0.002,
        "1.200.000.000 đ": 1.2e-9,
        "Thỏa thuận": None,
        "5.5 Tỷ - 80m2": 5.5,
        "   ": None,
        None: None,
    }
    got = _one(spark, list(cases), X.parse_price)
    for (k, want), g in zip(cases.items(), got):
        assert close(g, want), (k, g, want)


def test_parse_price_in_millions(spark):
    got = _one(spark, ["50,5 tr/m2", "2 tỷ/m2", "25000 nghìn/m2"], lambda c: X.parse_price(c, "triệu"))
    assert [round(v, 9) for v in got] == [50.5, 2000.0, 25.0]


def test_parse_area(spark):
    got = _one(spark, ["68,5 m2", "100m2", "N/A", "6850", "0", "", None, "72 m²"], X.parse_area)
    assert got == [68.5, 100.0, None, 6850.0, 0.0, None, None, 72.0]


def test_parse_unit_price(spark):
    got = _one(spark, ["38,5 triệu/m²", "0,0385 tỷ/m2", "38500 nghìn/m2", None], X.parse_unit_price)
    assert [None if v is None else round(v, 12) for v in got] == [0.0385, 0.0385, 38.5, None]


def test_split_price_area(spark):
    df = spark.createDataFrame([("5.5 Tỷ - 80m2",), ("2,5 tỷ",), (None,)], "v string")
    rows = df.select(X.split_price_area(F.col("v")).alias("s")).select("s.*").collect()
    assert [(r.price, r.area) for r in rows] == [(5.5, 80.0), (2.5, None), (None, None)]


def test_parse_rooms(spark):
    got = _one(spark, ["2 phòng", "Nhiều hơn 10 phòng", "nhiều hơn 6", "studio", " ", None], X.parse_rooms)
    assert got == [2.0, 11.0, 7.0, None, None, None]


def test_keyword_category(spark):
    got = _one(spark, ["Căn hộ dịch vụ", "Căn hộ Duplex", "Căn hộ mini", "Tập thể, cư xá", "Nhà ở xã hội", None],
               L.standard_type)
    assert got == ["Loại Văn Phòng", "Loại Hạng Sang", "Loại Chung Cư", "Loại Tập Thể", "Loại Khác", "Loại Khác"]


def test_presence_map_group(spark):
    assert _one(spark, [None, " ", "Căn góc"], L.corner_flag) == ["KXĐ", "Phải", "Phải"]
    assert _one(spark, ["Nội thất đầy đủ ", "Full nội thất", None], L.furnishing_label) == ["Đầy đủ", None, None]
    assert _one(spark, ["Đông Nam ", "Đông Bắc", "Tây", None], L.direction_group) == [
        "DongNam_Premium", "Other", "TayBac_Baseline", "Other"]


def test_coerce_and_dates(spark):
    assert _one(spark, ["789", "Tầng 12", " 5 ", "", "-3.5"], X.coerce_numeric) == [789.0, None, 5.0, None, -3.5]
    got = _one(spark, ["2023-01-05", "2023-02-30", "25/03/2018", "unknown", "2023-1-5", None], X.iso_date)
    assert [None if g is None else (g.year, g.month, g.day) for g in got] == [(2023, 1, 5), None, None, None, None, None]


ADDRESSES = [
    "Đường A, Phường Tân Phú, Quận 7, Tp Hồ Chí Minh",
    "Đường B, Quận 1, Tp Hồ Chí Minh",
    "Đường C, Quận 9",
    "chung cu go vap",
    "Đường D, Huyện Bến Lức, Long An",
    "Q2",
    None,
]


def test_district_rules(spark):
    seg = _one(spark, ADDRESSES, D.district_segments)
    wf = _one(spark, ADDRESSES, D.district_waterfall)
    lf = _one(spark, ADDRESSES, D.district_lookup_first)
    assert seg == ["Quận Tân Phú", "Khác", "Thành phố Thủ Đức", "Quận Gò Vấp", "Khác", "Khác", "Khác"]
    assert wf == ["Quận 7", "Quận 1", "Thành phố Thủ Đức", "Khác", "Khác", "Quận 2", "Khác"]
    assert lf == ["Quận Tân Phú", "Quận 1", "Thành phố Thủ Đức", "Quận Gò Vấp", "Huyện Bến Lức", "Quận 2", "Khác"]


def test_add_district_matches_column_rule(spark):
    df = spark.createDataFrame([(i, a) for i, a in enumerate(ADDRESSES)], "i int, a string")
    for rule, fn in [("segments", D.district_segments), ("waterfall", D.district_waterfall)]:
        staged = D.add_district(df, "a", "q", rule).orderBy("i").select("q").collect()
        direct = df.orderBy("i").select(fn(F.col("a"))).collect()
        assert [r[0] for r in staged] == [r[0] for r in direct]


def test_alias_overrides_merge_in_place():
    merged = D.merge_aliases(D.DEFAULT_ALIASES, [("tân phú", "X"), ("q.7", "Quận 7")])
    assert dict(merged)["tân phú"] == "X"
    assert [a for a, _ in merged].index("tân phú") == [a for a, _ in D.DEFAULT_ALIASES].index("tân phú")
    assert merged[-1] == ("q.7", "Quận 7")


@pytest.mark.parametrize("text", ["Lotus, q.7 lotus", "Q7"])
def test_waterfall_uses_overrides_as_written(spark, text):
    merged = D.merge_aliases(D.DEFAULT_ALIASES, [("q.7", "Quận 7 (override)"), ("Q7", "never")])
    got = _one(spark, [text], lambda c: D.district_waterfall(c, merged))[0]
    assert got == ("Quận 7 (override)" if "q.7" in text else "Quận 7")


def test_unplaced_addresses_are_those_without_a_district(spark):
    texts = [*ADDRESSES, None, "", " \u00a0", "Đường 3/2, Quận 10", "THỦ ĐỨC", "Nhà Bè, Phường 1, Phường 2, Phường 3, Phường 4", "quận\n2"]
    df = spark.createDataFrame([(t,) for t in texts], "a string")
    rows = df.select("a", D.unplaced("a").alias("u"), (D.district_segments("a") == D.OTHER).alias("other")).collect()
    assert {r["u"] for r in rows} == {True, False}
    assert all(r["u"] == r["other"] for r in rows)


def test_unit_price_outliers_parse_each_text_once(spark, tmp_path):
    price = F.when(F.col("id") == 8, "900 tỷ").when(F.col("id") == 9, "thỏa thuận").otherwise("2 tỷ")
    rows = spark.range(10).select(F.col("id").alias("listing_id"), price.alias("gia"), F.lit("50 m²").alias("dien_tich"))
    rows.write.parquet(str(tmp_path / "listings_raw.parquet"))
    kept = parsing.outliers_iqr_job(spark, str(tmp_path))
    assert {r["listing_id"]: r["unit_price"] for r in kept.collect()} == {**dict.fromkeys(range(8), 0.04), 9: None}
    assert "regexp_extract" not in kept._jdf.queryExecution().optimizedPlan().toString()
