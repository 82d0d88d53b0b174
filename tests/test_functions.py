"""Column helpers on rows built here, including odd values."""

from __future__ import annotations

from pyspark.sql import functions as F

from ingestflow.functions import (
    concat_null_literal,
    int_to_string,
    latin1_text,
    signed_remainder,
    trace_message,
    utc_day,
    utf8_lossy,
    utf8_safe,
)
from ingestflow.operators.flatmap import words

ODD_BYTES = [
    b"abc", b"\xc3\xa9", b"", b"a\xff", b"\xc3", b"\xe2\x82", b"\xf0\x9f\x98\x80", b"\xed\xa0\x80",
    b"\xc0\xaf", b"\xf5\x80\x80\x80", b"\x80\x80", b"abc\xe2\x28\xa1", b"\xf4\x90\x80\x80", b"\xef\xbb\xbfx",
]


def test_utf8_decodings_match_python(spark):
    df = spark.createDataFrame([(bytearray(b),) for b in ODD_BYTES] + [(None,)], "b binary")
    rows = df.select("b", utf8_lossy("b").alias("lossy"), utf8_safe("b").alias("safe")).collect()
    for r in rows:
        if r.b is None:
            assert r.lossy is None and r.safe is None
            continue
        raw = bytes(r.b)
        assert r.lossy == raw.decode("utf-8", "replace")
        try:
            expected = raw.decode("utf-8")
        except UnicodeDecodeError:
            expected = None
        assert r.safe == expected
        if r.safe is not None:
            assert r.safe.encode("utf-8") == raw


def test_broken_body_examples(spark):
    df = spark.createDataFrame([(bytearray(b"a\xff"),), (bytearray(b""),)], "b binary")
    got = [tuple(r) for r in df.select(utf8_lossy("b"), utf8_safe("b")).collect()]
    assert got == [("a�", None), ("", "")]


def test_latin1_text_is_one_code_point_per_byte(spark):
    raw = bytes(range(256))
    r = spark.createDataFrame([(bytearray(raw),)], "b binary").select(latin1_text("b").alias("t")).first()
    assert [ord(c) for c in r.t] == list(raw)
    assert r.t.encode("latin-1") == raw


def test_signed_remainder_takes_dividend_sign(spark):
    values = [1, -1, 2, 0, -2, 7, -7, -2147483648, 2147483647, None]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = {r.v: r.rem for r in df.select("v", signed_remainder("v", 2).alias("rem")).collect()}
    assert got == {1: 1, -1: -1, 2: 0, 0: 0, -2: 0, 7: 1, -7: -1, -2147483648: 0, 2147483647: 1, None: None}
    assert df.select(signed_remainder("v", 2)).schema.fields[0].dataType.simpleString() == "int"


def test_int_to_string_is_plain_decimal(spark):
    df = spark.createDataFrame([(-2147483648,), (0,), (42,), (-5,), (None,)], "v int")
    assert [r[0] for r in df.select(int_to_string("v")).collect()] == ["-2147483648", "0", "42", "-5", None]


def test_concat_prints_null(spark):
    df = spark.createDataFrame([(1, "b"), (-1, None), (None, None), (3, "")], "v int, l string")
    assert [r[0] for r in df.select(concat_null_literal("v", "l")).collect()] == ["1b", "-1null", "nullnull", "3"]


def test_trace_message(spark):
    df = spark.createDataFrame([(5,), (None,)], "v int")
    got = [r[0] for r in df.select(trace_message("LogAllLabel", "v")).collect()]
    assert got == ["[LogAllLabel] processing 5", "[LogAllLabel] processing null"]


def test_words_split_on_unicode_white_space(spark):
    # Made-up lines for the test: tabs, a no-break space, an ideographic space, a line separator.
    lines = ["a  b\tc", "x y", "東京　大阪", " lead trail ", "", "   ", "one two", "ﬁ café"]
    df = spark.createDataFrame([(s,) for s in lines], "s string")
    got = [r[0] for r in df.select(words("s")).collect()]
    assert got == [s.split() for s in lines]


def test_utc_day_ignores_session_time_zone(spark):
    import datetime as dt

    ts = dt.datetime(2026, 9, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_day("t")).first()[0] == dt.date(2026, 9, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert F is not None
