"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from dwellframe.plans import cleaning, parsing, staff
from dwellframe.plans.reference_sql import ORACLES

JOBS = {
    "parse_area": parsing.parse_area_job,
    "parse_price": parsing.parse_price_job,
    "parse_unit_price": parsing.parse_unit_price_job,
    "parse_rooms": parsing.parse_rooms_job,
    "keyword_category": parsing.keyword_category_job,
    "presence_flag": parsing.presence_flag_job,
    "map_values": parsing.map_values_job,
    "group_directions": parsing.group_directions_job,
    "coerce_numeric": parsing.coerce_numeric_job,
    "district_segments": parsing.district_segments_job,
    "drop_missing": parsing.drop_missing_job,
    "deduplicate_listings": parsing.deduplicate_listings_job,
    "range_violations": parsing.range_violations_job,
    "impute_mean": staff.impute_mean_job,
    "impute_median": staff.impute_median_job,
    "impute_mode": staff.impute_mode_job,
    "scale_minmax": staff.scale_minmax_job,
    "scale_standard": staff.scale_standard_job,
    "outliers_zscore": staff.outliers_zscore_job,
    "date_parts": staff.date_parts_job,
    "clean_listings": cleaning.clean_listings_job,
    "district_unit_price_median": cleaning.district_unit_price_median_job,
    "price_segment": cleaning.price_segment_job,
}


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        # Ten significant digits, and nothing below 1e-12 (ln(1 + x) against
        # log1p differs there).
        return float(f"{round(v, 12):.10g}")
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat() if hasattr(v, "tzinfo") else v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def _duck(folder, sql):
    con = duckdb.connect()
    for t in ["listings_raw", "staff", "listing_feed", "alias_overrides"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_job_matches_reference(spark, data_root, name, folder_name):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    got = sorted((tuple(_norm(v) for v in r) for r in JOBS[name](spark, folder).collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in _duck(folder, ORACLES[name])), key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g == w, (name, g, w)
