"""Inputs at the edge of what files hold: line ends, damaged bytes, dates, huge and joined records."""

from __future__ import annotations

import os

import datetime as dt

import pytest

from lodestream.functions.dates import epoch_millis_to_timestamp, lenient_date
from lodestream.functions.text import decode_utf8
from lodestream.sources.employee_records import parse_employee_records
from tests.brute import lenient


def test_lenient_dates(spark):
    wanted = {"0000-01-01": None, "0000-13-01": dt.date(1, 1, 1), "0000-1-400": dt.date(1, 2, 3), "2016-99999999-1": None,
              "2016-1-2147483647": None, "0000000000000000002016-02-30": dt.date(2016, 3, 1), "9999-12-32": None,
              "9999-13-0": dt.date(9999, 12, 31), "99999999999999999999-1-1": None, "2016-0-0": dt.date(2015, 11, 30)}
    rows = spark.createDataFrame([(t,) for t in wanted], "t string").select("t", lenient_date("t").alias("d")).collect()
    assert {r.t: r.d for r in rows} == wanted == {t: lenient(t) for t in wanted}


def test_times_out_of_range_are_null(spark):
    texts = ["17723238914970000", "9" * 18, "-" + "9" * 18, "1772323891497", "253402300800000"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(epoch_millis_to_timestamp("t").isNull()).collect()
    assert [r[0] for r in rows] == [True, True, True, False, True]


@pytest.mark.parametrize(("raw", "text"), [
    (b"\xe2\x82", "��"), (b"a\xff\xc3\xa9\xe2\x82\xacz", "a�é€z"), (b"\xf0\x9f\x98\x80\xf0\x9f\x98", "😀���"),
    (b"\xed\xa0\x80\xc0\x80", "�" * 5), (b"plain", "plain"), (b"\x80\xc3\xa9\x80", "�é�")])
def test_every_damaged_byte_shows(spark, raw, text):
    assert spark.createDataFrame([(raw,)], "b binary").select(decode_utf8("b")).first()[0] == text


def test_records_are_one_whole_record(spark):
    # Made-up employee records.
    long = '"' + "x" * 1_000_000 + '"'
    cases = [("csv", f'1,1990-01-01,{long},"a ""b""",M,2020-01-01', None), ("json", '{"emp_no":1} garbage', "malformed"),
             ("json", '{"emp_no":1}{"emp_no":2}', "malformed"), ("json", '{"emp_no":1},{"emp_no":2}', "malformed"),
             ("json", '{"emp_no":1}', None), ("json", '{"emp_no":1', "malformed"), ("json", "[1]", "malformed"), ("json", "", "malformed"),
             ("xml", "<employee/>", "bad_emp_no"), ("xml", "<employee><emp_no>1</emp_no></employee>", None),
             ("xml", "<employee><emp_no>1</emp_no></employee><employee><emp_no>2</emp_no></employee>", "malformed")]
    rows = spark.createDataFrame([("f", f, i, r) for i, (f, r, _) in enumerate(cases)],
                                 "file_path string, format string, line_no long, record string")
    got = {r.line_no: r.reason for r in parse_employee_records(rows).select("line_no", "reason").collect()}
    assert got == {i: reason for i, (_, _, reason) in enumerate(cases)}
