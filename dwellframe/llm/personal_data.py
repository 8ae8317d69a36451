"""Personal data in texts: fixed forms, and identifiers that their context gives away.

Email addresses, IP addresses, card and phone numbers of regular form are the
seeds. The words beside them are patterns such as "card" before a number. A
pattern is as trustworthy as the share of its instances that are known to be of
one kind, an unknown instance as its best pattern, and the two are scored in
turn. What trusted patterns point at is reported too, such as a mistyped card
number that follows the same word as others, and counts as known in the next
round, so that the words beside it become patterns as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Least confidence of a trusted pattern or instance, and least number of known instances beside a pattern.
TRUST = 0.8
SUPPORT = 5
ROUNDS = 4

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
#: Groups of digits with single spaces between them, or the rest of a word from its first digit or at sign.
_TOKEN = re.compile(r"[0-9][0-9().-]*(?: [0-9(][0-9().-]*)+(?!\w)|[0-9@]\S*")
_BEFORE = re.compile(r"(?:(\w+)\W+)?(\w+)\W*\Z")
_AFTER = re.compile(r"\W*(\w+)(?:\W+(\w+))?")


def _luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        # The part before the sign is a run of allowed characters that no earlier address holds.
        low = at
        while low > done:
            step = max(done, low - 64)
            m = _LOCAL.search(text[step:low])
            if not m:
                break
            low = step + m.start()
            if m.start():
                break
        m = _DOMAIN.match(text, at + 1) if low < at else None
        if m:
            yield low, m.end()
            done = m.end()
        at = text.find("@", max(done, at + 1))


def regular_forms(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of email, IP, card and phone numbers, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    first = _DIGIT.search(text)
    if first:
        at = first.start()
        for m in _IP.finditer(text, at):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text, at):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text, max(at - 1, 0)):
            if 9 <= len(_DIGIT.findall(m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _instances(text: str, seeds: list[tuple[int, int, int]]) -> list[dict]:
    """The seeds and every other number or word with a digit or at sign, each with
    the one and two words before and after it."""
    spans = [(a, b, k) for a, k, b in seeds]
    covered: list[list[int]] = []
    for a, _, b in seeds:
        if covered and a < covered[-1][1]:
            covered[-1][1] = max(b, covered[-1][1])
        else:
            covered.append([a, b])
    free = at = 0
    for m in _TOKEN.finditer(text):
        a, b = m.span()
        while a > free and not text[a - 1].isspace():
            a -= 1
        free = b
        while a < b and not text[a].isalnum():
            a += 1
        while b > a and not text[b - 1].isalnum():
            b -= 1
        while at < len(covered) and covered[at][1] <= a:
            at += 1
        if a < b and (at == len(covered) or covered[at][0] >= b):
            spans.append((a, b, -1))
    out = []
    for a, b, kind in spans:
        left, right = _BEFORE.search(text[max(0, a - 60) : a]), _AFTER.match(text[b : b + 60])
        beside = []
        if left:
            beside += ["<" + left[2].lower()] + ["<" + f"{left[1]} {left[2]}".lower()] * bool(left[1])
        if right:
            beside += [">" + right[1].lower()] + [">" + f"{right[1]} {right[2]}".lower()] * bool(right[2])
        out.append({"start": a, "end": b, "kind": kind, "value": text[a:b], "beside": beside})
    return out


_SPAN = "struct<start:int,kind:int,end:int>"
_INSTANCE = "struct<start:int,end:int,kind:int,value:string,beside:array<string>>"


def _spelt(spans) -> F.Column:
    """kind:start:end of each span, by start and then kind."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def discover(instances: DataFrame) -> DataFrame:
    """``value`` and ``kind`` of identifiers that trusted patterns point at.

    ``instances`` has ``value``, ``kind`` (-1: unknown) and ``beside``, the
    patterns that an occurrence matches.
    """
    edges = instances.select("value", "kind", F.explode("beside").alias("pattern")).distinct().checkpoint()
    # A pattern of fewer values can't get enough support in any round.
    sizes = edges.groupBy("pattern").agg(F.countDistinct("value").alias("n")).where(F.col("n") >= SUPPORT)
    edges = edges.join(sizes, "pattern").checkpoint()
    seeds = edges.where("kind >= 0").select("value", "kind", F.lit(1.0).alias("trust")).distinct()
    links = edges.select("pattern", "value", "n").distinct()
    unknown = edges.where("kind < 0").select("value", "pattern")
    known, found = seeds, None
    for _ in range(ROUNDS):
        share = F.sum("trust") / (F.first("n") + 1)
        patterns = links.join(known, "value").groupBy("pattern", "kind").agg(F.count("*").alias("support"), share.alias("trust"))
        trusted = patterns.where((F.col("support") >= SUPPORT) & (F.col("trust") >= TRUST)).drop("support")
        found = unknown.join(trusted, "pattern").groupBy("value", "kind").agg(F.max("trust").alias("trust")).checkpoint()
        known = seeds.unionAll(found).groupBy("value", "kind").agg(F.max("trust").alias("trust"))
    best = F.max(F.struct("trust", (-F.col("kind")).alias("minus")))
    return found.groupBy("value").agg(best.alias("best")).select("value", (-F.col("best.minus")).alias("kind"))


def find_personal_data(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Spans of personal data in code points, one row for each row of ``docs``.

    Columns: ``key``, the numbers of regular forms ``n_email``, ``n_ip``,
    ``n_card`` and ``n_phone``, ``base`` with their spans and ``spans`` with
    those that context reveals as well, both as kind:start:end by start. Null
    counts as empty text. ``key`` is unique. The time for a text grows with its
    length; of equally trusted kinds, the first of ``KINDS`` is taken.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "kind", "end")]))
        words = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()), ("value", pa.string()), ("beside", pa.list_(pa.string()))]))
        for batch in batches:
            base, other = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                found = regular_forms(text)
                base.append([{"start": a, "kind": k, "end": b} for a, k, b in found])
                other.append(_instances(text, found) if found or _DIGIT.search(text) else [])
            yield pa.record_batch([batch.column(0), pa.array(base, spans), pa.array(other, words)], [key, "base", "instances"])

    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(key, "text").mapInArrow(scan, f"{key} {kind}, base array<{_SPAN}>, instances array<{_INSTANCE}>").checkpoint()
    instances = found.select(key, F.explode("instances").alias("i")).select(key, "i.*")
    revealed = (
        instances.where("kind < 0")
        .drop("kind")
        .join(discover(instances), "value")
        .groupBy(key)
        .agg(F.collect_list(F.struct(F.col("start"), F.col("kind").cast("int").alias("kind"), F.col("end"))).alias("revealed"))
    )
    kinds = F.col("base.kind")
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    every = F.concat("base", F.coalesce("revealed", F.array().cast(f"array<{_SPAN}>")))
    return found.drop("instances").join(revealed, key, "left").select(key, *counts, _spelt(F.col("base")).alias("base"), _spelt(every).alias("spans"))
