"""Derived features, scaling and categorical encoding.

Fitted transforms (scalers, encoders) learn a handful of numbers or a level
list with one aggregate, keep them in a small JSON-serialisable object, and
apply them as a single projection. The objects can be saved next to a model
and reloaded by a later scoring job.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellframe.functions.numeric import finite_or_null, log1p_safe, safe_div
from dwellframe.functions.text import strip_ws

# ---------------------------------------------------------------- derived


def unit_price(df: DataFrame, price: str, area: str, out: str = "Gia_m2", millions_out: str | None = None) -> DataFrame:
    """price / area, null where undefined or infinite; optional ×1000 copy."""
    df = df.withColumn(out, safe_div(price, area))
    if millions_out:
        df = df.withColumn(millions_out, F.col(out) * 1000.0)
    return df


def room_features(df: DataFrame, beds: str, baths: str, area: str, per_bedroom: bool = True) -> DataFrame:
    """Total rooms, area per room, bed-to-bath ratio and (optionally) area
    per bedroom, with a zero-bedroom area per bedroom set to 0."""
    b, t, a = F.col(beds), F.col(baths), F.col(area)
    cols = {
        "TongPhong": b + t,
        "DienTich_per_Phong": safe_div(a, b + 1),
        "TyLe_Ngu_Tam": safe_div(b, t + 1),
    }
    if per_bedroom:
        cols["DT_per_PN"] = F.when(b == 0, F.lit(0.0)).otherwise(safe_div(a, b))
    return df.withColumns(cols)


def log_transform(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """``{source: output}``: output = ln(1 + source), null for x ≤ −1."""
    return df.withColumns({out: log1p_safe(F.col(src)) for src, out in columns.items()})


def price_segment(c, threshold: float = 10.0, high: str = "Luxury_Segment", low: str = "Mass_Market") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c >= threshold, F.lit(high)).when(c.isNotNull(), F.lit(low))


# ---------------------------------------------------------------- scaling


@dataclass
class ScalerParams:
    """Fitted per-column scaling: x' = (x − shift) / scale (scale 0 → 0)."""

    kind: str
    shift: dict[str, float | None] = field(default_factory=dict)
    scale: dict[str, float | None] = field(default_factory=dict)

    def transform(self, df: DataFrame, outputs: Mapping[str, str] | None = None) -> DataFrame:
        outputs = outputs or {}
        cols = {}
        for c, shift in self.shift.items():
            x = F.col(c).cast("double")
            scale = self.scale[c]
            if shift is None:
                cols[outputs.get(c, c)] = F.lit(None).cast("double")
            elif not scale:
                cols[outputs.get(c, c)] = F.when(x.isNotNull(), F.lit(0.0))
            else:
                cols[outputs.get(c, c)] = finite_or_null((x - F.lit(shift)) / F.lit(scale))
        return df.withColumns(cols)

    def to_json(self) -> str:
        return json.dumps(asdict(self), ensure_ascii=False)

    @staticmethod
    def from_json(text: str) -> "ScalerParams":
        return ScalerParams(**json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "params string").coalesce(1).write.mode("overwrite").text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ScalerParams":
        return ScalerParams.from_json(spark.read.text(path).first()[0])


def fit_standard(df: DataFrame, columns: Sequence[str]) -> ScalerParams:
    """Mean and population standard deviation of each column's non-null values."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    r = df.agg(*aggs).first()
    return ScalerParams("standard", {c: r[f"m_{c}"] for c in columns}, {c: r[f"s_{c}"] for c in columns})


def fit_minmax(df: DataFrame, columns: Sequence[str]) -> ScalerParams:
    """Minimum and range of each column's non-null values."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"lo_{c}"), F.max(x).alias(f"hi_{c}")]
    r = df.agg(*aggs).first()
    shift = {c: r[f"lo_{c}"] for c in columns}
    scale = {c: (None if r[f"lo_{c}"] is None else r[f"hi_{c}"] - r[f"lo_{c}"]) for c in columns}
    return ScalerParams("minmax", shift, scale)


def scale_standard(df: DataFrame, columns: Sequence[str], outputs: Mapping[str, str] | None = None) -> DataFrame:
    return fit_standard(df, columns).transform(df, outputs)


def scale_minmax(df: DataFrame, columns: Sequence[str], outputs: Mapping[str, str] | None = None) -> DataFrame:
    return fit_minmax(df, columns).transform(df, outputs)


# ---------------------------------------------------------------- encoding


def _label_text(c: str, trim: bool, null_text: str | None) -> Column:
    x = F.col(c).cast("string")
    if trim:
        x = strip_ws(x)
    if null_text is not None:
        x = F.coalesce(x, F.lit(null_text))
    return x


def fit_levels(
    df: DataFrame, columns: Sequence[str], trim: bool = False, null_text: str | None = None
) -> dict[str, list[str]]:
    """Sorted distinct non-null texts per column (after optional trim and null
    text), from one aggregation over an unpivoted (column, value) view."""
    if not columns:
        return {}
    entries = [F.struct(F.lit(c).alias("col"), _label_text(c, trim, null_text).alias("val")) for c in columns]
    distinct = (
        df.select(F.explode(F.array(*entries)).alias("e"))
        .select("e.*")
        .where(F.col("val").isNotNull())
        .distinct()
    )
    levels: dict[str, list[str]] = {c: [] for c in columns}
    for r in distinct.collect():
        levels[r["col"]].append(r["val"])
    return {c: sorted(v) for c, v in levels.items()}


def encode_labels(df: DataFrame, columns: Sequence[str], trim: bool = True, null_text: str = "nan") -> DataFrame:
    """Replace columns by the positions of their values among the sorted distinct ones.

    For columns with any number of values: those are ranked as a table, range by
    range, and the codes joined back.
    """
    for c in columns:
        text = _label_text(c, trim, null_text)
        # The ranges come from a sample, so they are written once and then stay.
        values = df.select(text.alias("__value")).distinct().repartitionByRange("__value")
        values = values.select("__value", F.spark_partition_id().alias("__range")).checkpoint()
        before, offsets = 0, []
        for r in values.groupBy("__range").count().orderBy("__range").collect():
            offsets.append((r["__range"], before))
            before += r["count"]
        starts = F.broadcast(df.sparkSession.createDataFrame(offsets, "__range int, __before bigint"))
        rank = F.row_number().over(Window.partitionBy("__range").orderBy("__value"))
        codes = values.withColumn("__rank", rank).join(starts, "__range")
        codes = codes.select("__value", (F.col("__before") + F.col("__rank") - 1).cast("int").alias("__code"))
        df = df.withColumn("__value", text).join(codes, "__value", "left").withColumn(c, F.col("__code")).drop("__value", "__code")
    return df


@dataclass
class LabelEncoder:
    """Code = position of the (trimmed, null-as-text) value among sorted levels."""

    levels: dict[str, list[str]]
    trim: bool = True
    null_text: str | None = "nan"

    @staticmethod
    def fit(df: DataFrame, columns: Sequence[str], trim: bool = True, null_text: str | None = "nan") -> "LabelEncoder":
        return LabelEncoder(fit_levels(df, columns, trim, null_text), trim, null_text)

    def transform(self, df: DataFrame) -> DataFrame:
        cols = {}
        for c, lv in self.levels.items():
            pairs = []
            for i, v in enumerate(lv):
                pairs += [F.lit(v), F.lit(i)]
            lookup = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,int>")
            cols[c] = F.try_element_at(lookup, _label_text(c, self.trim, self.null_text)).cast("int")
        return df.withColumns(cols)


@dataclass
class OneHotEncoder:
    """0/1 indicator per level; ``drop_first`` leaves out the smallest level.

    ``as_map`` puts the indicators into one ``map<string,int>`` column (keys
    ``<column>_<value>``) so the schema does not depend on the data;
    otherwise one column per level is appended. Sources are dropped.
    """

    levels: dict[str, list[str]]
    drop_first: bool = True

    @staticmethod
    def fit(df: DataFrame, columns: Sequence[str], drop_first: bool = True) -> "OneHotEncoder":
        return OneHotEncoder(fit_levels(df, columns), drop_first)

    def indicators(self) -> list[tuple[str, Column]]:
        out = []
        for c, lv in self.levels.items():
            kept = lv[1:] if self.drop_first else lv
            for v in kept:
                out.append((f"{c}_{v}", F.coalesce(F.col(c) == F.lit(v), F.lit(False)).cast("int")))
        return out

    def transform(self, df: DataFrame, as_map: str | None = "dummies") -> DataFrame:
        ind = self.indicators()
        rest = [c for c in df.columns if c not in self.levels]
        if as_map:
            pairs = []
            for k, v in ind:
                pairs += [F.lit(k), v]
            m = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,int>")
            return df.select(*rest, m.alias(as_map))
        return df.select(*rest, *[v.alias(k) for k, v in ind])


def ordinal_codes(c, mapping: Mapping[str, int], default: int | None = None) -> Column:
    """Hand-ranked integer code of the trimmed text; unmatched gives ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    code = F.try_element_at(F.create_map(*pairs), strip_ws(F.col(c) if isinstance(c, str) else c))
    return (F.coalesce(code, F.lit(default)) if default is not None else code).cast("int")
