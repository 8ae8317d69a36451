"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each constant is an independent formulation of one job's output over the raw
tables registered as views under their own names; the test suite runs it with
DuckDB and compares it with the Spark job. The expressions are built from the
same business constants as the jobs, so both sides agree on the dictionaries
but not on the code.
"""

from __future__ import annotations

from dwellframe.functions.district import DEFAULT_ALIASES
from dwellframe.functions.text import UNIT_FACTORS_MILLIONS
from dwellframe.plans import listings as L

_WS = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _first_number(x: str) -> str:
    return f"TRY_CAST(NULLIF(replace(regexp_extract({x}, '[0-9]+([.,][0-9]+)?', 0), ',', '.'), '') AS DOUBLE)"


def _price(x: str, target: float = 1000.0) -> str:
    t = f"lower({x})"
    units = sorted(UNIT_FACTORS_MILLIONS.items(), key=lambda kv: len(kv[0]), reverse=True)
    case = " ".join(f"WHEN contains({t}, {_q(k)}) THEN {v!r}" for k, v in units)
    n = _first_number(t)
    return f"({n} * coalesce(CASE {case} END, CASE WHEN {n} <= 300 THEN 1000.0 ELSE 1.0 END) / {target!r})"


def _alias_case(text: str) -> str:
    whens = " ".join(f"WHEN contains({text}, {_q(a)}) THEN {_q(d)}" for a, d in DEFAULT_ALIASES)
    return f"CASE {whens} END"


def _district(x: str) -> str:
    low = f"lower({x})"
    parts = f"string_split({low}, ',')"
    tiers = [f"CASE WHEN len({parts}) > 1 THEN {_alias_case(f'{parts}[-{i}]')} END" for i in (1, 2, 3)]
    tiers.append(_alias_case(low))
    blank = f"({x} IS NULL OR {_strip(x)} = '')"
    return f"CASE WHEN {blank} THEN 'Khác' ELSE coalesce({', '.join(tiers)}, 'Khác') END"


PARSE_AREA_SQL = f"SELECT listing_id, dien_tich, {_first_number('dien_tich')} AS area_m2 FROM listings_raw"

PARSE_PRICE_SQL = f"SELECT listing_id, gia, {_price('gia')} AS price_billion FROM listings_raw"

PARSE_UNIT_PRICE_SQL = f"""
SELECT listing_id,
  CASE WHEN contains(lower({_strip('don_gia')}), 'tỷ') THEN {_first_number(f"lower({_strip('don_gia')})")} * 1000.0
       WHEN contains(lower({_strip('don_gia')}), 'đ') THEN {_first_number(f"lower({_strip('don_gia')})")} / 1000.0
       ELSE {_first_number(f"lower({_strip('don_gia')})")} END / 1000.0 AS unit_price
FROM listings_raw
"""


def _rooms(x: str) -> str:
    t = f"lower({_strip(x)})"
    return (
        f"CASE WHEN contains({t}, 'nhiều hơn 10') THEN 11.0 WHEN contains({t}, 'nhiều hơn 6') THEN 7.0 "
        f"ELSE TRY_CAST(NULLIF(regexp_extract({t}, '[0-9]+', 0), '') AS DOUBLE) END"
    )


PARSE_ROOMS_SQL = f"SELECT listing_id, {_rooms('phong_ngu')} AS beds, {_rooms('phong_tam')} AS baths FROM listings_raw"


def _type_case(x: str) -> str:
    t = f"lower({_strip(x)})"
    whens = []
    for kws, label in L.TYPE_RULES:
        cond = " OR ".join(f"contains({t}, {_q(k)})" for k in kws)
        whens.append(f"WHEN {cond} THEN {_q(label)}")
    return f"CASE WHEN {x} IS NULL OR {_strip(x)} = '' THEN {_q(L.TYPE_OTHER)} {' '.join(whens)} ELSE {_q(L.TYPE_OTHER)} END"


KEYWORD_CATEGORY_SQL = f"SELECT listing_id, loai, {_type_case('loai')} AS Loai_Standard FROM listings_raw"

PRESENCE_FLAG_SQL = "SELECT listing_id, CASE WHEN dac_diem IS NULL THEN 'KXĐ' ELSE 'Phải' END AS CanGoc FROM listings_raw"

MAP_VALUES_SQL = (
    "SELECT listing_id, tinh_trang_noi_that, CASE "
    + " ".join(f"WHEN {_strip('tinh_trang_noi_that')} = {_q(k)} THEN {_q(v)}" for k, v in L.FURNISHING_LABELS.items())
    + " END AS furnishing FROM listings_raw"
)

GROUP_DIRECTIONS_SQL = (
    "SELECT listing_id, CASE "
    + " ".join(
        f"WHEN {_strip('huong_ban_cong')} IN ({', '.join(_q(m) for m in members)}) THEN {_q(label)}"
        for label, members in L.DIRECTION_GROUPS.items()
    )
    + f" ELSE {_q(L.DIRECTION_OTHER)} END AS Huong_Group FROM listings_raw"
)

COERCE_NUMERIC_SQL = f"""
SELECT listing_id, so_tang,
  CASE WHEN regexp_full_match({_strip('so_tang')}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({_strip('so_tang')} AS DOUBLE) END AS floor
FROM listings_raw
"""

DISTRICT_SEGMENTS_SQL = f"SELECT listing_id, {_district('dia_chi')} AS Quan FROM listings_raw"

IMPUTE_MEAN_SQL = "SELECT staff_id, coalesce(age, (SELECT avg(age) FROM staff)) AS age_filled FROM staff"

IMPUTE_MEDIAN_SQL = (
    "SELECT staff_id, coalesce(CAST(salary AS DOUBLE), (SELECT quantile_cont(salary, 0.5) FROM staff)) "
    "AS salary_filled FROM staff"
)

IMPUTE_MODE_SQL = """
SELECT staff_id, coalesce(city, (
  SELECT city FROM staff WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city LIMIT 1
)) AS city_filled FROM staff
"""

SCALE_MINMAX_SQL = """
WITH s AS (SELECT min(age) a0, max(age) a1, min(salary) s0, max(salary) s1 FROM staff)
SELECT staff_id,
  CASE WHEN age IS NULL THEN NULL WHEN a1 = a0 THEN 0.0 ELSE (age - a0) / (a1 - a0) END AS age_mm,
  CASE WHEN salary IS NULL THEN NULL WHEN s1 = s0 THEN 0.0 ELSE (salary - s0) / (s1 - s0) END AS salary_mm
FROM staff, s
"""

SCALE_STANDARD_SQL = """
WITH s AS (SELECT avg(age) am, stddev_pop(age) asd, avg(salary) sm, stddev_pop(salary) ssd FROM staff)
SELECT staff_id,
  CASE WHEN age IS NULL THEN NULL WHEN asd = 0 THEN 0.0 ELSE (age - am) / asd END AS age_z,
  CASE WHEN salary IS NULL THEN NULL WHEN ssd = 0 THEN 0.0 ELSE (salary - sm) / ssd END AS salary_z
FROM staff, s
"""

OUTLIERS_ZSCORE_SQL = """
WITH s AS (SELECT avg(salary) m, stddev_samp(salary) sd FROM staff)
SELECT staff_id, salary FROM staff, s
WHERE salary IS NULL OR sd IS NULL OR sd = 0 OR abs(salary - m) / sd <= 3
"""

DROP_MISSING_SQL = """
SELECT * FROM listings_raw WHERE gia IS NOT NULL AND dien_tich IS NOT NULL AND dia_chi IS NOT NULL
"""

DEDUPLICATE_LISTINGS_SQL = """
SELECT min(listing_id) AS listing_id, gia, dien_tich, don_gia, dia_chi, phong_ngu, phong_tam, so_tang,
  tinh_trang_bds, loai, giay_to, tinh_trang_noi_that, huong_cua_chinh, huong_ban_cong, dac_diem, ma_can_ho,
  ten_phan_khu, min(crawled_at) AS first_crawled, count(*) AS copies
FROM listings_raw
GROUP BY ALL
"""

RANGE_VIOLATIONS_SQL = f"""
WITH a AS (SELECT listing_id, {_first_number('dien_tich')} AS area_m2 FROM listings_raw),
     b AS (SELECT min(area_m2) lo, max(area_m2) hi FROM a)
SELECT listing_id, area_m2, area_m2 < 30 AS below, area_m2 > 110 AS above,
       area_m2 = lo AS is_min, area_m2 = hi AS is_max
FROM a, b
WHERE area_m2 IS NOT NULL AND (area_m2 < 30 OR area_m2 > 110 OR area_m2 = lo OR area_m2 = hi)
"""

DATE_PARTS_SQL = """
WITH d AS (SELECT staff_id, CASE WHEN regexp_full_match(joined_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  THEN CAST(TRY_STRPTIME(joined_date, '%Y-%m-%d') AS TIMESTAMP) END AS joined_at FROM staff)
SELECT staff_id, joined_at, year(joined_at)::INT AS joined_year, month(joined_at)::INT AS joined_month,
  day(joined_at)::INT AS joined_day FROM d
"""

ORACLES = {
    "parse_area": PARSE_AREA_SQL,
    "parse_price": PARSE_PRICE_SQL,
    "parse_unit_price": PARSE_UNIT_PRICE_SQL,
    "parse_rooms": PARSE_ROOMS_SQL,
    "keyword_category": KEYWORD_CATEGORY_SQL,
    "presence_flag": PRESENCE_FLAG_SQL,
    "map_values": MAP_VALUES_SQL,
    "group_directions": GROUP_DIRECTIONS_SQL,
    "coerce_numeric": COERCE_NUMERIC_SQL,
    "district_segments": DISTRICT_SEGMENTS_SQL,
    "impute_mean": IMPUTE_MEAN_SQL,
    "impute_median": IMPUTE_MEDIAN_SQL,
    "impute_mode": IMPUTE_MODE_SQL,
    "scale_minmax": SCALE_MINMAX_SQL,
    "scale_standard": SCALE_STANDARD_SQL,
    "outliers_zscore": OUTLIERS_ZSCORE_SQL,
    "drop_missing": DROP_MISSING_SQL,
    "deduplicate_listings": DEDUPLICATE_LISTINGS_SQL,
    "range_violations": RANGE_VIOLATIONS_SQL,
    "date_parts": DATE_PARTS_SQL,
}


def _mode_of(col: str) -> str:
    return f"(SELECT {col} FROM ex WHERE {col} IS NOT NULL GROUP BY {col} ORDER BY count(*) DESC, {col} LIMIT 1)"


_FURNISHING_CASE = " ".join(f"WHEN {_q(k)} THEN {_q(v)}" for k, v in L.FURNISHING_LABELS.items())

CLEAN_LISTINGS_SQL = f"""
WITH ex AS (
  SELECT listing_id, {_price('gia')} AS gia, {_first_number('dien_tich')} AS DienTich_m2,
         {_district('dia_chi')} AS Quan, {_rooms('phong_ngu')} AS phong_ngu, {_rooms('phong_tam')} AS phong_tam,
         CASE WHEN dac_diem IS NULL THEN 'KXĐ' ELSE 'Phải' END AS CanGoc,
         tinh_trang_bds, loai, giay_to, tinh_trang_noi_that, huong_cua_chinh, huong_ban_cong
  FROM listings_raw),
modes AS (SELECT {_mode_of('tinh_trang_bds')} AS m_bds, {_mode_of('loai')} AS m_loai,
                 {_mode_of('phong_ngu')} AS m_pn, {_mode_of('phong_tam')} AS m_pt),
filled AS (
  SELECT listing_id, gia, DienTich_m2, Quan, coalesce(phong_ngu, m_pn) AS phong_ngu,
         coalesce(phong_tam, m_pt) AS phong_tam, CanGoc, coalesce(tinh_trang_bds, m_bds) AS tinh_trang_bds,
         coalesce(loai, m_loai) AS loai_f, coalesce(giay_to, ' Giấy tờ khác') AS giay_to,
         CASE {_strip("coalesce(tinh_trang_noi_that, 'Bàn giao thô')")} {_FURNISHING_CASE} END AS tinh_trang_noi_that,
         coalesce(huong_cua_chinh, 'Khác') AS huong_cua_chinh, coalesce(huong_ban_cong, 'Khác') AS huong_ban_cong,
         CASE WHEN DienTich_m2 <> 0 THEN gia / DienTich_m2 END AS Gia_m2
  FROM ex, modes),
ranged AS (SELECT * FROM filled WHERE DienTich_m2 BETWEEN 30 AND 110),
q AS (SELECT quantile_cont(Gia_m2, 0.25) AS q1, quantile_cont(Gia_m2, 0.75) AS q3 FROM ranged),
kept AS (
  SELECT ranged.* FROM ranged, q
  WHERE (Gia_m2 IS NULL OR Gia_m2 BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AND gia IS NOT NULL)
SELECT listing_id, Quan, {_type_case('loai_f')} AS loai, giay_to, CanGoc, tinh_trang_bds, tinh_trang_noi_that,
       huong_cua_chinh, huong_ban_cong, gia, DienTich_m2, Gia_m2, phong_ngu, phong_tam,
       phong_ngu + phong_tam AS TongPhong,
       CASE WHEN phong_ngu + 1 <> 0 THEN DienTich_m2 / (phong_ngu + 1) END AS DienTich_per_Phong,
       CASE WHEN phong_tam + 1 <> 0 THEN phong_ngu / (phong_tam + 1) END AS TyLe_Ngu_Tam,
       CASE WHEN gia > -1 THEN ln(1 + gia) END AS Log_Gia
FROM kept
"""

DISTRICT_UNIT_PRICE_MEDIAN_SQL = f"""
WITH clean AS ({CLEAN_LISTINGS_SQL})
SELECT Quan, count(*) AS n, quantile_cont(Gia_m2 * 1000, 0.5) AS median_unit_price FROM clean GROUP BY Quan
"""

PRICE_SEGMENT_SQL = f"""
WITH clean AS ({CLEAN_LISTINGS_SQL}),
seg AS (SELECT CASE WHEN gia >= 10 THEN 'Luxury_Segment' ELSE 'Mass_Market' END AS Phan_Khuc FROM clean WHERE gia >= 0.8)
SELECT Phan_Khuc, count(*) AS n, count(*) / (SELECT count(*) FROM seg) AS share FROM seg GROUP BY Phan_Khuc
"""

ORACLES.update(
    {
        "clean_listings": CLEAN_LISTINGS_SQL,
        "district_unit_price_median": DISTRICT_UNIT_PRICE_MEDIAN_SQL,
        "price_segment": PRICE_SEGMENT_SQL,
    }
)
