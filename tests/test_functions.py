"""Column functions on hand-made rows, including the awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

SPARK_ERRORS = (PySparkException, Py4JJavaError)
from pyspark.sql import functions as F

from lodestream.functions import (
    classic_timestamp,
    comma_fields,
    decode_utf8,
    epoch_millis_to_timestamp,
    floor_to_minutes,
    full_name,
    lenient_date,
    space_tokens,
    strict_date,
    strict_long,
    strip_quotes,
    try_long,
    try_strict_date,
    whitespace_tokens,
)
from lodestream.functions.udfs import register_upper, upper_column


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_space_tokens_follow_jvm_split(spark):
    df = one_col(spark, ["a  b ", " a", "", "   ", "a\tb", None])
    got = [r.t for r in df.select(space_tokens("v").alias("t")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a\tb"], None]


def test_comma_fields_and_strip_quotes(spark):
    df = one_col(spark, ['1,"a,b"', "id,name,,", ",x", "", ",,,"])
    fields = [r.f for r in df.select(comma_fields("v").alias("f")).collect()]
    assert fields == [["1", '"a', 'b"'], ["id", "name"], ["", "x"], [""], []]
    stripped = [r.f for r in df.select(comma_fields(strip_quotes("v")).alias("f")).collect()]
    assert stripped[0] == ["1", "a", "b"]


def test_whitespace_tokens_take_runs(spark):
    df = one_col(spark, [" 1  0 5", "12  0 5\r", "a\tb  "])
    got = [r.t for r in df.select(whitespace_tokens("v").alias("t")).collect()]
    assert got == [["1", "0", "5"], ["12", "0", "5"], ["a", "b"]]


def test_full_name_null_in_null_out(spark):
    df = spark.createDataFrame([("Ann", "Lee"), ("Ann", None), (None, "Lee"), ("", "x"), (" é", "ß ")],
                               "f string, l string")
    got = [r.n for r in df.select(full_name("f", "l").alias("n")).collect()]
    assert got == ["Ann Lee", None, None, " x", " é ß "]


def test_dates_strict_tolerant_and_lenient(spark):
    df = one_col(spark, ["2016-02-30", "2016-13-01", "2016-5-1", "2016-05-01", None, "x"])
    tolerant = [r.d for r in df.select(try_strict_date("v").alias("d")).collect()]
    assert tolerant == [None, None, None, dt.date(2016, 5, 1), None, None]
    lenient = [r.d for r in df.select(lenient_date("v").alias("d")).collect()]
    assert lenient == [dt.date(2016, 3, 1), dt.date(2017, 1, 1), dt.date(2016, 5, 1),
                       dt.date(2016, 5, 1), None, None]
    with pytest.raises(SPARK_ERRORS):
        df.select(strict_date("v")).collect()
    ok = one_col(spark, ["2016-05-01", None]).select(strict_date("v").alias("d")).collect()
    assert [r.d for r in ok] == [dt.date(2016, 5, 1), None]


def test_numbers(spark):
    df = one_col(spark, [" 42 ", "-7", "+5", "1O", "id", "99999999999999999999", None])
    got = [r.n for r in df.select(try_long("v").alias("n")).collect()]
    assert got == [42, -7, 5, None, None, None, None]
    with pytest.raises(SPARK_ERRORS):
        df.select(strict_long("v")).collect()


def test_classic_timestamp_is_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 0, 0, 7, 999000),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            ts = spark.sql("SELECT timestamp'2026-03-01 00:00:07.5 UTC' AS t")
            assert ts.select(classic_timestamp("t")).first()[0] == "Sun Mar 01 00:00:07 UTC 2026"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert df.count() == 1


def test_epoch_millis_and_rounding(spark):
    df = one_col(spark, ["1772323891497", "x", None, "-1"])
    rows = df.select(epoch_millis_to_timestamp("v").alias("t")) \
             .select("t", floor_to_minutes("t", 10).alias("r")).collect()
    assert rows[1].t is None and rows[2].t is None
    assert rows[0].r.minute % 10 == 0 and rows[0].r.second == 0 and rows[0].r <= rows[0].t
    # before the epoch still rounds down
    assert rows[3].r == dt.datetime(1969, 12, 31, 23, 50)


def test_decode_replaces_invalid_bytes(spark):
    # made-up bodies for the test, one with a deliberately invalid byte
    df = spark.createDataFrame([(b"ok\xff",), (b"",), (b"\xe2\x82\xac",)], "b binary")
    got = [r.t for r in df.select(decode_utf8("b").alias("t")).collect()]
    assert got == ["ok�", "", "€"]


def test_upper_udf_full_mapping_and_nulls(spark):
    df = one_col(spark, ["straße", "ıi", None, "", "#a1 😀"])
    got = [r.u for r in df.select(upper_column("v").alias("u")).collect()]
    assert got == ["STRASSE", "II", None, "", "#A1 😀"]


def test_upper_udf_registration_keeps_builtin(spark):
    name = register_upper(spark)
    assert spark.sql(f"SELECT {name}('ß') AS u, upper('a') AS b").first() == ("SS", "A")
    with pytest.raises(ValueError):
        register_upper(spark, "upper")


def test_trailing_carriage_return_is_not_a_line_end_for_tokens(spark):
    # Java's `$` also matches before a final line terminator; the splitters must not.
    df = one_col(spark, ["a \r", " \r", "x,\r", "5\n"])
    toks = [r.t for r in df.select(space_tokens("v").alias("t")).collect()]
    assert toks[:2] == [["a", "\r"], ["", "\r"]]
    assert df.select(comma_fields("v").alias("f")).collect()[2].f == ["x", "\r"]
    assert df.select(try_long("v").alias("n")).collect()[3].n is None
    assert one_col(spark, ["2016-5-1\n"]).select(lenient_date("v")).first()[0] is None


def test_hour_floor_is_utc_whatever_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.sql("SELECT timestamp'2026-03-01 10:45:00 UTC' AS t")
        utc_hour = df.select(F.unix_micros(floor_to_minutes("t", 60))).first()[0]
        assert utc_hour == int(dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
