"""Feed parsing on hand-made documents; streaming counts against a batch count."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from dwellframe.sources.feed import parse_feed, read_body
from dwellframe.sources.tables import LISTING_FEED_SCHEMA, LISTINGS_RAW_SCHEMA
from dwellframe.streaming import listings as streams
from dwellframe.functions.district import district_segments
from dwellframe.functions.text import parse_price


def test_feed_kinds(spark):
    t = dt.datetime(2024, 1, 1)
    # Made-up feed documents, one of each shape, two of them broken on purpose.
    bodies = [
        (1, t, "api", '{"id": 7, "gia": "2 tỷ", "dien_tich": 46.5, "extra": 1, "loai": null}'),
        (2, t, "api", '[{"id": 8, "gia": "3 tỷ"}, {"id": 9, "dia_chi": "Q2"}]'),
        (3, t, "sftp", '{"gia": {"0": "1 tỷ", "1": "2 tỷ"}, "id": {"0": 10, "1": 11}}'),
        (4, t, "api", '{"id": 12, "gia": "4'),
        (5, t, "api", "<html>502</html>"),
        (6, t, "api", "42"),
        (7, t, "api", '{"so_tang": {"0": "2", "1": "5", "2": "7"}, "gia": {"2": "1 tỷ", "3": "9 tỷ"}}'),
        (8, t, "api", '{"id": 1} {"id": 2}'),
        (9, t, "api", '{"id": 1, "id": 1234567890123456789, "gia": "5 tỷ"}'),
    ]
    feed = spark.createDataFrame(bodies, LISTING_FEED_SCHEMA)
    records, quarantine = parse_feed(feed)
    rows = sorted((r.feed_id, r.rec_no, r.id, r.gia, r.dien_tich, r.dia_chi) for r in records.collect())
    assert rows == [
        (1, 0, 7, "2 tỷ", "46.5", None),
        (2, 0, 8, "3 tỷ", None, None),
        (2, 1, 9, None, None, "Q2"),
        (3, 0, 10, "1 tỷ", None, None),
        (3, 1, 11, "2 tỷ", None, None),
        (7, 0, None, None, None, None),
        (7, 1, None, None, None, None),
        (7, 2, None, "1 tỷ", None, None),
        (7, 3, None, "9 tỷ", None, None),
        (9, 0, 1234567890123456789, "5 tỷ", None, None),
    ]
    q = sorted((r.feed_id, r.reason) for r in quarantine.collect())
    assert q == [(4, "not valid JSON"), (5, "not valid JSON"), (6, "not a record or array"), (8, "not valid JSON")]


def test_feed_values_keep_their_text_and_kind():
    # Made-up documents with values that are easily misread.
    def gia(body):
        return [r["gia"] for r in read_body(body)[0]]

    assert gia('{"gia": "{2 tỷ}"}') == ["{2 tỷ}"]
    assert gia('[{"gia": 46.50}, {"gia": 1e3}, {"gia": true}, {"gia": {"a": [1.0, null, "é"]}}, 7]') == ["46.50", "1e3", "true", '{"a":[1.0,null,"é"]}', None]
    assert gia('{"gia": {"b": "1"}, "id": "x"}') == ['{"b":"1"}']
    assert gia("{}") == [None] and gia("[]") == []
    assert gia('{"gia": "\\ud800"}') == ["?"]
    for body in ("{'id': 4}", '{"gia": NaN}', '{"id": 1,}', "", None, "[" * 100_000):
        assert read_body(body) == ([], "not valid JSON")
    ids = [r["id"] for r in read_body('[{"id": 12}, {"id": "12"}, {"id": 12.0}, {"id": 99999999999999999999}, {"id": -3}]')[0]]
    assert ids == [12, None, None, None, -3]


def test_daily_counts_stream_matches_batch(spark, small_dir):
    raw = spark.read.schema(LISTINGS_RAW_SCHEMA).parquet(os.path.join(small_dir, "listings_raw.parquet"))
    src = tempfile.mkdtemp(prefix="daily-src-")
    out = tempfile.mkdtemp(prefix="daily-out-")
    # Two arrivals, the second repeating part of the first.
    raw.where(F.col("listing_id") % 2 == 0).write.mode("overwrite").parquet(os.path.join(src, "a"))
    raw.write.mode("overwrite").parquet(os.path.join(src, "b"))
    got = streams.district_daily_counts_stream(
        spark, os.path.join(src, "*"), os.path.join(out, "t"), os.path.join(out, "ck"), files_per_batch=1
    )
    captures = raw.dropDuplicates(["listing_id", "crawled_at"])
    want = captures.groupBy(F.to_date("crawled_at").alias("day"), district_segments("dia_chi").alias("Quan")).agg(
        F.count("*").alias("captures"), F.count(parse_price("gia")).alias("priced")
    )
    g = sorted((r.day, r.Quan, r.captures, r.priced) for r in got.collect())
    w = sorted((r.day, r.Quan, r.captures, r.priced) for r in want.collect())
    assert g == w
