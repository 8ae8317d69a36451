"""Column expressions that turn listing text into typed values.

Every function here takes and returns a ``Column`` built only from Spark's
native expressions, so the parsing runs inside whole-stage code generation on
the executors; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellframe.functions.numeric import as_column

# Characters Python's str.strip() removes, as a Java regex class: ASCII
# whitespace, Unicode space separators, the file/group/record/unit separators
# and NEXT LINE.
WS = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"

# Leftmost number: ASCII digits with an optional '.' or ',' decimal part.
NUMBER_PATTERN = r"[0-9]+([.,][0-9]+)?"

# Price units and their value in millions of VND, in the order the listing
# dictionary gives them.
UNIT_FACTORS_MILLIONS: dict[str, float] = {
    "tỷ": 1000.0,
    "ty": 1000.0,
    "triệu": 1.0,
    "tr": 1.0,
    "nghìn": 0.001,
    "ngàn": 0.001,
    "k": 0.001,
    "đ": 0.000001,
    "vnđ": 0.000001,
    "đồng": 0.000001,
}


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(as_column(c), f"^{WS}+|{WS}+$", "")


def is_blank(c) -> Column:
    """True when the text is null or holds only white space."""
    c = as_column(c)
    return c.isNull() | (strip_ws(c) == "")


def first_number(c) -> Column:
    """The leftmost number in the text, a comma read as the decimal point."""
    raw = F.regexp_extract(as_column(c), NUMBER_PATTERN, 0)
    return F.when(raw != "", F.translate(raw, ",", ".").try_cast("double"))


def first_integer(c) -> Column:
    """The leftmost run of ASCII digits, as a double."""
    raw = F.regexp_extract(as_column(c), "[0-9]+", 0)
    return F.when(raw != "", raw.try_cast("double"))


def parse_area(c, drop_zero: bool = False) -> Column:
    """Floor area in m²: the first number of the text, else null.

    ``drop_zero`` also turns a zero into null, as the exploratory cleaning did.
    """
    v = first_number(c)
    return F.when(v != 0, v) if drop_zero else v


def _units_longest_first(units: Mapping[str, float]) -> list[tuple[str, float]]:
    # Longest key first; equal lengths keep dictionary order (sorted is stable).
    return sorted(units.items(), key=lambda kv: len(kv[0]), reverse=True)


def unit_factor(lowered, units: Mapping[str, float] = UNIT_FACTORS_MILLIONS) -> Column:
    """Factor of the longest unit key found anywhere in ``lowered``; null if none."""
    lowered = as_column(lowered)
    expr = None
    for key, factor in _units_longest_first({k.lower(): v for k, v in units.items()}):
        cond = lowered.contains(key)
        expr = F.when(cond, F.lit(factor)) if expr is None else expr.when(cond, F.lit(factor))
    return expr


def parse_price(
    c,
    target_unit: str = "tỷ",
    bare_threshold: float = 300.0,
    units: Mapping[str, float] = UNIT_FACTORS_MILLIONS,
) -> Column:
    """Asking price converted to ``target_unit``.

    The first number is scaled by the longest unit word found anywhere in the
    lowercased text. A bare number up to ``bare_threshold`` is read as
    billions, a larger one as millions. An unknown target unit has factor 1.
    """
    units = {k.lower(): float(v) for k, v in units.items()}
    lowered = F.lower(as_column(c))
    number = first_number(lowered)
    big = units.get("tỷ", 1000.0)
    mid = units.get("triệu", 1.0)
    bare = F.when(number <= F.lit(bare_threshold), F.lit(big)).otherwise(F.lit(mid))
    factor = F.coalesce(unit_factor(lowered, units), bare)
    target = units.get(target_unit.lower(), 1.0)
    return number * factor / F.lit(target)


def parse_unit_price(c) -> Column:
    """Quoted price per m² in billions: millions by default, 'tỷ' ×1000, 'đ' ÷1000."""
    t = F.lower(strip_ws(c))
    v = first_number(t)
    millions = F.when(t.contains("tỷ"), v * 1000.0).when(t.contains("đ"), v / 1000.0).otherwise(v)
    return millions / 1000.0


def embedded_area_fragment(lowered) -> Column:
    """The first '- <number> m2' fragment of lowercased text, '' if none."""
    return F.regexp_extract(as_column(lowered), f"-{WS}*{NUMBER_PATTERN}{WS}*m2", 0)


def split_price_area(c, target_unit: str = "tỷ") -> Column:
    """Struct(price, area) from price text that may embed the area.

    The area comes from a '- 80m2' fragment; the fragment is removed and the
    rest is priced with :func:`parse_price`.
    """
    lowered = F.lower(as_column(c))
    frag = embedded_area_fragment(lowered)
    has_frag = frag != ""
    rest = strip_ws(F.when(has_frag, F.replace(lowered, frag, F.lit(""))).otherwise(lowered))
    return F.struct(
        parse_price(rest, target_unit).alias("price"),
        F.when(has_frag, first_number(frag)).alias("area"),
    )


def parse_rooms(c) -> Column:
    """Room count: 'nhiều hơn 10' is 11, 'nhiều hơn 6' is 7, else the first integer."""
    t = F.lower(strip_ws(c))
    return (
        F.when(t.contains("nhiều hơn 10"), F.lit(11.0))
        .when(t.contains("nhiều hơn 6"), F.lit(7.0))
        .otherwise(first_integer(t))
    )


def keyword_category(
    c, rules: Sequence[tuple[Sequence[str], str]], default: str
) -> Column:
    """First rule whose keyword occurs in the trimmed, lowercased text wins."""
    c = as_column(c)
    t = F.lower(strip_ws(c))
    expr = F.when(is_blank(c), F.lit(default))
    for keywords, label in rules:
        cond = None
        for kw in keywords:
            hit = t.contains(kw)
            cond = hit if cond is None else (cond | hit)
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def presence_flag(c, true_label: str = "True", false_label: str = "False") -> Column:
    """``false_label`` for null, ``true_label`` for any other value, blank included."""
    return F.when(as_column(c).isNull(), F.lit(false_label)).otherwise(F.lit(true_label))


def map_values(c, mapping: Mapping[str, object]) -> Column:
    """Exact lookup of the trimmed text; unmapped values and null give null."""
    if not mapping:
        return F.lit(None)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), strip_ws(c))


def group_values(c, groups: Mapping[str, Sequence[str]], default: str) -> Column:
    """Label of the first group whose member list holds the trimmed text."""
    t = strip_ws(c)
    expr = None
    for label, members in groups.items():
        cond = t.isin(list(members))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def coerce_numeric(c) -> Column:
    """The number when the trimmed text is a plain decimal number, else null."""
    t = strip_ws(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), t.try_cast("double"))


def iso_date(c) -> Column:
    """Midnight (timestamp_ntz) of an exact, real YYYY-MM-DD date, else null."""
    c = as_column(c)
    parsed = F.try_to_date(c, "yyyy-MM-dd")
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), parsed.cast("timestamp_ntz"))
