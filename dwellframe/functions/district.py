"""District of a free-text address, as native column expressions.

Three rule sets are offered, from the simplest to the most thorough:

* :func:`district_segments` looks for dictionary aliases in the last three
  comma parts, right to left, then in the whole text.
* :func:`district_waterfall` adds numbered districts ("Q.7", "quận 10"),
  prefixed aliases, bare names and user-supplied aliases, tier by tier.
* :func:`district_lookup_first` tries aliases anywhere first, then numbered
  districts, then returns a district-like comma part as written.

Alias lists are ordered Python sequences; they are compiled into ``CASE WHEN``
chains once, when the plan is built. Dictionaries that come as a table, of any
size, are matched by :func:`dwellframe.operators.aliases.add_district_from`.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellframe.functions.numeric import as_column
from dwellframe.functions.text import WS, is_blank, strip_ws

OTHER = "Khác"

# Default district aliases of the metropolitan market, in priority order:
# each accented spelling followed by its unaccented one.
DEFAULT_ALIASES: list[tuple[str, str]] = [
    ("bình chánh", "Huyện Bình Chánh"),
    ("binh chanh", "Huyện Bình Chánh"),
    ("nhà bè", "Huyện Nhà Bè"),
    ("nha be", "Huyện Nhà Bè"),
    ("hóc môn", "Huyện Hóc Môn"),
    ("hoc mon", "Huyện Hóc Môn"),
    ("củ chi", "Huyện Củ Chi"),
    ("cu chi", "Huyện Củ Chi"),
    ("cần giờ", "Huyện Cần Giờ"),
    ("can gio", "Huyện Cần Giờ"),
    ("thủ đức", "Thành phố Thủ Đức"),
    ("thu duc", "Thành phố Thủ Đức"),
    ("quận 2", "Thành phố Thủ Đức"),
    ("quan 2", "Thành phố Thủ Đức"),
    ("quận 9", "Thành phố Thủ Đức"),
    ("quan 9", "Thành phố Thủ Đức"),
    ("tân phú", "Quận Tân Phú"),
    ("tan phu", "Quận Tân Phú"),
    ("bình tân", "Quận Bình Tân"),
    ("binh tan", "Quận Bình Tân"),
    ("phú nhuận", "Quận Phú Nhuận"),
    ("phu nhuan", "Quận Phú Nhuận"),
    ("bình thạnh", "Quận Bình Thạnh"),
    ("binh thanh", "Quận Bình Thạnh"),
    ("tân bình", "Quận Tân Bình"),
    ("tan binh", "Quận Tân Bình"),
    ("gò vấp", "Quận Gò Vấp"),
    ("go vap", "Quận Gò Vấp"),
]

# Prefixes that may stand before an alias in the waterfall's prefix tier.
WATERFALL_PREFIXES = ["quận", "huyện", "thành phố", "tp", "tx"]

# Names the waterfall accepts anywhere, without a prefix, as a last resort.
WATERFALL_BARE_NAMES = ["thủ đức", "thu duc", "nhà bè", "nha be", "cần giờ", "củ chi"]

# Numbered districts in the waterfall: a district word, spaces, one or two
# digits and a word end.
_NUMBERED_WATERFALL = rf"(?:quận|quan|q\. ?|q){WS}*([0-9]{{1,2}})(?![\p{{L}}\p{{N}}_])"
# Numbered districts in the lookup-first rule (no word end required).
_NUMBERED_LOOKUP = rf"(?:quận|q\.?|q){WS}*([0-9]{{1,2}})"


def merge_aliases(
    defaults: Sequence[tuple[str, str]], overrides: Iterable[tuple[str, str]]
) -> list[tuple[str, str]]:
    """Defaults, with an equal alias taking the override's district in place and
    new aliases appended in the given order."""
    merged = dict(defaults)
    for alias, district in overrides:
        merged[alias] = district
    return list(merged.items())


def first_alias(text: Column, aliases: Sequence[tuple[str, str]]) -> Column:
    """District of the first alias (in list order) contained in ``text``; null if none."""
    expr = None
    for alias, district in aliases:
        cond = text.contains(alias)
        expr = F.when(cond, F.lit(district)) if expr is None else expr.when(cond, F.lit(district))
    return expr if expr is not None else F.lit(None).cast("string")


def _numbered(text: Column, pattern: str) -> Column:
    digits = F.regexp_extract(text, pattern, 1)
    n = F.when(digits != "", digits.try_cast("int"))
    return F.when((n >= 1) & (n <= 12), F.concat(F.lit("Quận "), n.cast("string")))


def last_parts(lowered: Column, count: int = 3) -> list[Column]:
    """The last ``count`` comma parts, right to left; null where absent or
    when the text has no comma."""
    parts = F.split(lowered, ",", -1)
    has_comma = F.size(parts) > 1
    return [F.when(has_comma, F.try_element_at(parts, F.lit(-i))) for i in range(1, count + 1)]


def add_district(
    df: DataFrame,
    source: str,
    output: str,
    rule: str = "segments",
    aliases: Sequence[tuple[str, str]] = DEFAULT_ALIASES,
) -> DataFrame:
    """Add ``output`` = district of ``source`` by the named rule
    ('segments', 'waterfall' or 'lookup_first').

    The lowercased text and its last comma parts are projected once into
    helper columns before the alias chains read them, which keeps the
    generated code small enough for whole-stage code generation.
    """
    rules = {
        "segments": district_segments,
        "waterfall": district_waterfall,
        "lookup_first": district_lookup_first,
    }
    if rule not in rules:
        raise ValueError(f"rule must be one of {sorted(rules)}")
    if rule == "lookup_first":
        return df.withColumn(output, district_lookup_first(F.col(source), aliases))
    lowered = F.lower(F.col(source))
    parts = F.split(lowered, ",", -1)
    has_comma = F.size(parts) > 1
    helpers = {"__addr_low": lowered}
    for i in range(1, 4):
        helpers[f"__addr_p{i}"] = F.when(has_comma, F.try_element_at(parts, F.lit(-i)))
    if rule == "waterfall":
        helpers["__addr_full"] = F.concat(F.lit(" "), lowered, F.lit(" "))
    staged = df.withColumns(helpers)
    blank = is_blank(F.col(source))
    low = F.col("__addr_low")
    pieces = [F.col(f"__addr_p{i}") for i in range(1, 4)]
    if rule == "segments":
        value = _segments_from(low, pieces, aliases)
    else:
        value = _waterfall_from(low, pieces, aliases, F.col("__addr_full"))
    out = staged.withColumn(output, F.when(blank, F.lit(OTHER)).otherwise(value))
    return out.drop(*helpers.keys())


def _segments_from(lowered: Column, parts: Sequence[Column], aliases) -> Column:
    tiers = [first_alias(p, aliases) for p in parts]
    tiers.append(first_alias(lowered, aliases))
    return F.coalesce(*tiers, F.lit(OTHER))


def _waterfall_from(lowered: Column, parts: Sequence[Column], aliases, full: Column | None = None) -> Column:
    if full is None:
        full = F.concat(F.lit(" "), lowered, F.lit(" "))
    prefixed = [(f"{pf} {alias}", district) for alias, district in aliases for pf in WATERFALL_PREFIXES]
    in_parts = [first_alias(part, aliases) for part in parts]
    return waterfall_tiers(full, parts, in_parts, first_alias(full, prefixed), dict(aliases))


def waterfall_tiers(
    full: Column, parts: Sequence[Column], in_parts: Sequence[Column], prefixed: Column, lookup: Mapping[str, str]
) -> Column:
    """District by the first tier that has one, given the aliases found in each
    part (``in_parts``) and after a district prefix (``prefixed``)."""
    tiers = []
    for part, found in zip(parts, in_parts, strict=True):
        padded = F.concat(F.lit(" "), strip_ws(part), F.lit(" "))
        tiers += [found, _numbered(padded, _NUMBERED_WATERFALL)]
    bare = [(name, lookup[name]) for name in WATERFALL_BARE_NAMES if name in lookup]
    return F.coalesce(*tiers, _numbered(full, _NUMBERED_WATERFALL), prefixed, first_alias(full, bare), F.lit(OTHER))


def unplaced(c, aliases: Sequence[tuple[str, str]] = DEFAULT_ALIASES) -> Column:
    """Whether :func:`district_segments` finds no district. Parts of a text hold no
    alias that the whole doesn't, so one search of the whole text is enough."""
    c = as_column(c)
    return is_blank(c) | ~F.lower(c).rlike("|".join(re.escape(alias) for alias, _ in aliases))


def district_segments(c, aliases: Sequence[tuple[str, str]] = DEFAULT_ALIASES) -> Column:
    """Aliases in the last three comma parts (right to left), then in the
    whole text, else 'Khác'. Prefer :func:`add_district` on large tables."""
    c = as_column(c)
    lowered = F.lower(c)
    value = _segments_from(lowered, last_parts(lowered), aliases)
    return F.when(is_blank(c), F.lit(OTHER)).otherwise(value)


def district_waterfall(c, aliases: Sequence[tuple[str, str]] = DEFAULT_ALIASES) -> Column:
    """Tiered district rule.

    Per comma part (last three, right to left): an alias, else a numbered
    district. Then on the whole text: a numbered district; an alias after a
    district prefix; a bare well-known name; else 'Khác'.
    """
    c = as_column(c)
    lowered = F.lower(c)
    value = _waterfall_from(lowered, last_parts(lowered), aliases)
    return F.when(is_blank(c), F.lit(OTHER)).otherwise(value)


def district_lookup_first(c, aliases: Sequence[tuple[str, str]] = DEFAULT_ALIASES) -> Column:
    """Alias anywhere; then a numbered district 1–12; then, from the last
    comma part backwards, the first part naming a 'Quận', 'Huyện' or
    'Thành phố' other than 'Hồ Chí Minh', as written; else 'Khác'."""
    c = as_column(c)
    lowered = F.lower(c)
    parts = F.transform(F.split(c, ",", -1), lambda p: strip_ws(p))
    district_like = F.filter(
        parts,
        lambda p: (p.contains("Quận") | p.contains("Huyện") | p.contains("Thành phố"))
        & ~p.contains("Hồ Chí Minh"),
    )
    last_like = F.try_element_at(district_like, F.lit(-1))
    return F.when(c.isNull(), F.lit(OTHER)).otherwise(
        F.coalesce(
            first_alias(lowered, aliases),
            _numbered(lowered, _NUMBERED_LOOKUP),
            last_like,
            F.lit(OTHER),
        )
    )
