"""Partner feed documents → listing records.

A feed body is one JSON document: a record object, an array of records, or a
column-wise object ``{column: {"0": value, ...}}``. Bodies are read strictly and
once; a value keeps the text it was written with, so ``46.50`` stays ``46.50``.
Documents that are not valid JSON go to a quarantine table with their id and a
reason instead of failing the job.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from dwellframe.sources.tables import LISTING_TEXT_COLUMNS

RECORD_COLUMNS = ["feed_id", "received_at", "rec_no", "id", *LISTING_TEXT_COLUMNS]
_RECORDS = ArrayType(StructType([StructField("id", LongType()), *[StructField(c, StringType()) for c in LISTING_TEXT_COLUMNS]]))
_ARROW_RECORDS = pa.list_(pa.struct([("id", pa.int64()), *[(c, pa.string()) for c in LISTING_TEXT_COLUMNS]]))


class Number(NamedTuple):
    """A JSON number as it was written."""

    text: str
    whole: bool


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(parse_int=lambda t: Number(t, True), parse_float=lambda t: Number(t, False), parse_constant=_refuse)


def _text(value: object) -> str | None:
    """Strings as they are, other values as JSON text, null as none."""
    if value is None:
        return None
    # Half of a surrogate pair has no UTF-8 form.
    return (value if isinstance(value, str) else _json(value)).encode(errors="replace").decode()


def _json(value: object) -> str:
    if isinstance(value, Number):
        return value.text
    if isinstance(value, dict):
        return "{" + ",".join(f"{_json(k)}:{_json(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_json, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def _record(fields: object) -> dict:
    """The id, if it is a whole JSON number of 64 bits, and the texts of a record; an element that isn't an object has none."""
    fields = fields if isinstance(fields, dict) else {}
    number = fields.get("id")
    known = isinstance(number, Number) and number.whole and len(number.text) <= 20 and -(1 << 63) <= int(number.text) < 1 << 63
    return {"id": int(number.text) if known else None} | {c: _text(fields.get(c)) for c in LISTING_TEXT_COLUMNS}


def read_body(body: str | None) -> tuple[list[dict], str | None]:
    """The records of a document, or why it has none. Of a repeated key the last value counts."""
    try:
        found = _DECODER.decode(body or "")
    except (ValueError, RecursionError):
        return [], "not valid JSON"
    if isinstance(found, list):
        return [_record(r) for r in found], None
    if not isinstance(found, dict):
        return [], "not a record or array"
    if not found or not all(isinstance(v, dict) for v in found.values()):
        return [_record(found)], None
    rows: dict[str, dict] = {}
    for column, cells in found.items():
        for row, value in cells.items():
            rows.setdefault(row, {})[column] = value
    return [_record(r) for r in rows.values()], None


def _read_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        read = [read_body(b) for b in batch.column(2).to_pylist()]
        columns = [batch.column(0), batch.column(1), pa.array([r for r, _ in read], _ARROW_RECORDS), pa.array([why for _, why in read], pa.string())]
        yield pa.record_batch(columns, ["feed_id", "received_at", "records", "reason"])


def parse_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine) of a feed table.

    Records: one row per record with ``rec_no`` counting records within the
    document from 0. Quarantine: ``feed_id, received_at, reason`` of bodies
    that are not valid JSON or hold a scalar.
    """
    bodies = feed.select("feed_id", "received_at", "body")
    schema = StructType([*bodies.schema.fields[:2], StructField("records", _RECORDS), StructField("reason", StringType())])
    read = bodies.mapInArrow(_read_bodies, schema)
    records = read.where("reason IS NULL").select("feed_id", "received_at", F.posexplode("records").alias("rec_no", "record"))
    return records.select("feed_id", "received_at", "rec_no", "record.*"), read.where("reason IS NOT NULL").drop("records")
