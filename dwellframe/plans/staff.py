"""Generic-table jobs, shown on the staff roster.

These exercise the type-driven operators (fills, scalers, outliers, codes) on
a table that is not about listings at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellframe.functions.text import iso_date, strip_ws
from dwellframe.operators.features import OneHotEncoder, encode_labels, fit_minmax, fit_standard
from dwellframe.operators.impute import impute_mean, impute_median, impute_mode
from dwellframe.operators.outliers import outliers_iqr, outliers_zscore
from dwellframe.sources.tables import read_staff

# Rank codes of the generic demo.
RANK_CODES = {"Fresher": 1, "Junior": 2, "Senior": 3}


def date_parts(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """``<prefix>_at`` timestamp of an exact YYYY-MM-DD date plus year, month, day."""
    ts = iso_date(F.col(column))
    return df.withColumns(
        {
            f"{prefix}_at": ts,
            f"{prefix}_year": F.year(ts),
            f"{prefix}_month": F.month(ts),
            f"{prefix}_day": F.dayofmonth(ts),
        }
    )


def date_parts_job(spark: SparkSession, folder: str) -> DataFrame:
    out = date_parts(read_staff(spark, folder), "joined_date", "joined")
    return out.select("staff_id", "joined_at", "joined_year", "joined_month", "joined_day")


def impute_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    out = impute_mean(read_staff(spark, folder), ["age"], {"age": "age_filled"})
    return out.select("staff_id", "age_filled")


def impute_median_job(spark: SparkSession, folder: str) -> DataFrame:
    out = impute_median(read_staff(spark, folder), ["salary"], {"salary": "salary_filled"})
    return out.select("staff_id", "salary_filled")


def impute_mode_job(spark: SparkSession, folder: str) -> DataFrame:
    out = impute_mode(read_staff(spark, folder), ["city"], {"city": "city_filled"})
    return out.select("staff_id", "city_filled")


def outliers_zscore_job(spark: SparkSession, folder: str) -> DataFrame:
    out = outliers_zscore(read_staff(spark, folder), ["salary"], threshold=3.0)
    return out.select("staff_id", "salary")


def scale_standard_job(spark: SparkSession, folder: str) -> DataFrame:
    staff = read_staff(spark, folder)
    out = fit_standard(staff, ["age", "salary"]).transform(staff, {"age": "age_z", "salary": "salary_z"})
    return out.select("staff_id", "age_z", "salary_z")


def scale_minmax_job(spark: SparkSession, folder: str) -> DataFrame:
    staff = read_staff(spark, folder)
    out = fit_minmax(staff, ["age", "salary"]).transform(staff, {"age": "age_mm", "salary": "salary_mm"})
    return out.select("staff_id", "age_mm", "salary_mm")


def auto_preprocess(df: DataFrame, id_cols: tuple[str, ...] = ()) -> DataFrame:
    """Clean any table by column type: mean fill for numbers, mode fill for
    text, IQR removal column by column, standard scaling, label codes."""
    fields = [f for f in df.schema.fields if f.name not in id_cols]
    numeric = [f.name for f in fields if isinstance(f.dataType, T.NumericType)]
    text = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    df = impute_mean(df, numeric)
    df = impute_mode(df, text)
    df = outliers_iqr(df, numeric, 1.5)
    df = fit_standard(df, numeric).transform(df)
    return encode_labels(df, text)


def auto_preprocess_job(spark: SparkSession, folder: str) -> DataFrame:
    out = auto_preprocess(read_staff(spark, folder), id_cols=("staff_id",))
    return out.select("staff_id", "age", "salary", "city", "joined_date", "rank")


def staff_demo_prep(staff: DataFrame) -> DataFrame:
    """The generic demo's steps in order: date parts, mean age, mode city,
    rank codes, salary IQR removal, min-max scaling, city dummies."""
    df = date_parts(staff, "joined_date", "joined")
    df = impute_mean(df, ["age"])
    df = impute_mode(df, ["city"])
    pairs = []
    for k, v in RANK_CODES.items():
        pairs += [F.lit(k), F.lit(v)]
    df = df.withColumn("rank_code", F.try_element_at(F.create_map(*pairs), strip_ws(F.col("rank"))).cast("int"))
    df = outliers_iqr(df, ["salary"], 1.5)
    df = fit_minmax(df, ["age", "salary"]).transform(df)
    enc = OneHotEncoder.fit(df, ["city"], drop_first=True)
    df = enc.transform(df.select("staff_id", "age", "salary", "joined_year", "joined_month", "rank_code", "city"),
                       as_map="city_dummies")
    return df.select("staff_id", "age", "salary", "joined_year", "joined_month", "rank_code", "city_dummies")


def staff_demo_prep_job(spark: SparkSession, folder: str) -> DataFrame:
    return staff_demo_prep(read_staff(spark, folder))
