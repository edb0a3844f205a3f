"""Raw employee records: parsing rules, rejection reasons, keyed loads and typed dates."""

from __future__ import annotations

import datetime as dt

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

SPARK_ERRORS = (PySparkException, Py4JJavaError)

from lodestream.plans import ingest
from lodestream.schemas import EMPLOYEE_FILES
from lodestream.sources.employee_records import invalid_records, parse_employee_records
from tests.brute import csv_sixth_field, lenient, padded_date, record_reason
from tests.conftest import assert_same, duck_for

T0 = dt.datetime(2026, 3, 1)

# Made-up landed records for the tests, with the usual defects.
ODD_RECORDS = [
    ("a.csv", "csv", 1, '1,1960-01-01,Ann,"Lee, Jr",F,1990-05-01', T0),
    ("a.csv", "csv", 2, "emp_no,birth_date,first_name,last_name,gender,hire_date", T0),
    ("a.csv", "csv", 3, "", T0),
    ("a.csv", "csv", 4, "2,1960-01-01,Bo,Li,M\r", T0),
    ("a.csv", "csv", 5, "3,1960-02-30,Cy,,M,2019-4-7\r", T0),
    ("a.csv", "csv", 6, "1O01,1960-01-01,Di,Ng,F,1990-01-01", T0),
    ("b.json", "json", 1, '{"last_name":"Zed","emp_no":4,"first_name":null,"hire_date":"2001-01-01"}', T0),
    ("b.json", "json", 2, '{"emp_no":5,"first_name":"Ed"', T0),
    ("b.json", "json", 3, '{"emp_no":"6","birth_date":"1970-13-01"}', T0),
    ("c.xml", "xml", 1, "<employee><emp_no>7</emp_no><last_name/><first_name> A &amp; B</first_name></employee>", T0),
    ("c.xml", "xml", 2, "<employee><emp_no>8</emp_no><first_na", T0),
    ("c.xml", "xml", 3, "<employees>", T0),
    # a later load of employee 1 with a null gender wins over the first load
    ("d.csv", "csv", 1, "1,1960-01-01,Ann,Lee,,1990-05-01", T0 + dt.timedelta(days=1)),
]


@pytest.fixture()
def odd_files(spark):
    return spark.createDataFrame(ODD_RECORDS, EMPLOYEE_FILES)


def test_reasons_on_made_up_records(odd_files):
    got = {(r.file_path, r.line_no): r.reason for r in invalid_records(parse_employee_records(odd_files)).collect()}
    assert got == {("a.csv", 2): "bad_emp_no", ("a.csv", 3): "malformed", ("a.csv", 4): "malformed",
                   ("a.csv", 5): "bad_date", ("a.csv", 6): "bad_emp_no", ("b.json", 2): "malformed",
                   ("b.json", 3): "bad_date", ("c.xml", 2): "malformed", ("c.xml", 3): "malformed"}


def test_values_bind_by_name_and_keep_text(odd_files):
    parsed = {r.emp_no: r for r in parse_employee_records(odd_files).where("reason IS NULL").collect()}
    assert parsed[1].last_name in ("Lee, Jr", "Lee")
    assert parsed[4].last_name == "Zed" and parsed[4].first_name is None and parsed[4].birth_date is None
    assert parsed[7].first_name == " A & B" and parsed[7].last_name is None


def test_keyed_load_latest_wins_and_replay_is_idempotent(spark, odd_files, tmp):
    table = ingest.employee_keyed_table(spark, f"{tmp}/t")
    ingest.load_keyed(spark, odd_files, table, f"{tmp}/q")
    first = sorted(tuple(r) for r in table.read().collect())
    by_id = {r[0]: r for r in first}
    assert by_id[1][4] is None  # the later load's null gender replaced 'F'
    assert set(by_id) == {1, 3, 4, 6, 7}  # bad dates still load; header and short lines do not
    ingest.load_keyed(spark, odd_files, table, f"{tmp}/q")  # replay as a new batch
    assert sorted(tuple(r) for r in table.read().collect()) == first
    quarantine = spark.read.parquet(f"{tmp}/q").select("file_path", "line_no").distinct().count()
    assert quarantine == 7


def test_bounded_load_fails_on_long_values_and_writes_nothing(spark, tmp):
    long_name = "x" * 201
    rows = [("a.csv", "csv", 1, f"1,1960-01-01,{long_name},Lee,F,1990-05-01", T0)]
    table = ingest.bounded_keyed_table(spark, f"{tmp}/t")
    with pytest.raises(SPARK_ERRORS):
        ingest.load_keyed(spark, spark.createDataFrame(rows, EMPLOYEE_FILES), table, f"{tmp}/q", bounded=True)
    assert table.read().count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_table_matches_python_parsers(spark, data_dir, scale, tmp):
    folder = str(data_dir / scale)
    rows = duck_for(folder).execute(
        "SELECT file_path, format, line_no, record, loaded_at FROM employee_files").fetchall()
    expected_bad, latest = [], {}
    for fp, fmt, ln, rec, loaded in rows:
        reason, fields = record_reason(fmt, rec)
        if reason:
            expected_bad.append((fp, ln, fmt, reason))
        if reason in (None, "bad_date"):
            key, order = int(fields["emp_no"]), (loaded, fp, ln)
            if key not in latest or order > latest[key][0]:
                latest[key] = (order, (key, *[fields[f] for f in
                                              ("birth_date", "first_name", "last_name", "gender", "hire_date")]))
    assert_same(ingest.run_validate_employee_records(spark, folder), expected_bad)
    assert_same(ingest.run_files_to_keyed(spark, folder, f"{tmp}/k"), [v[1] for v in latest.values()])
    upper = ingest.run_files_to_keyed_bounded(spark, folder, f"{tmp}/b")
    assert upper.columns == ["EMP_NO", "BIRTH_DATE", "FIRST_NAME", "LAST_NAME", "GENDER", "HIRE_DATE"]
    assert_same(upper, [v[1] for v in latest.values()])
    strings = ingest.run_keyed_read_strings(spark, folder, f"{tmp}/s")
    assert_same(strings, [tuple("" if x is None else str(x) for x in v[1]) for v in latest.values()])


def test_parse_date_forms(spark, sf):
    strict = {(r.file_path, r.line_no): r for r in ingest.run_parse_date(spark, sf).collect()}
    lenient = {(r.file_path, r.line_no): r for r in ingest.run_parse_date_lenient(spark, sf).collect()}
    assert strict.keys() == lenient.keys()
    for k, r in strict.items():
        if r.hire_date is not None:
            assert lenient[k].hire_date == r.hire_date
            assert r.hire_text == r.hire_date.isoformat()
    assert any(r.hire_date is None and r.hire_text for r in strict.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_dates_match_python(spark, data_dir, scale):
    folder = str(data_dir / scale)
    rows = duck_for(folder).execute(
        "SELECT file_path, line_no, record FROM employee_files WHERE format = 'csv'").fetchall()
    strict, loose = [], []
    for fp, ln, rec in rows:
        ok, text = csv_sixth_field(rec)
        if ok:
            strict.append((fp, ln, text, dt.date.fromisoformat(text) if text and padded_date(text) else None))
            loose.append((fp, ln, text, lenient(text)))
    assert_same(ingest.run_parse_date(spark, folder), strict)
    assert_same(ingest.run_parse_date_lenient(spark, folder), loose)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_files_to_table_holds_every_loadable_record(spark, data_dir, scale):
    folder = str(data_dir / scale)
    rows = duck_for(folder).execute("SELECT format, record FROM employee_files").fetchall()
    expected = []
    for fmt, rec in rows:
        reason, fields = record_reason(fmt, rec)
        if reason in (None, "bad_date"):
            expected.append((int(fields["emp_no"]), *[fields[f] for f in
                                                      ("birth_date", "first_name", "last_name", "gender", "hire_date")]))
    assert_same(ingest.run_files_to_table(spark, folder), expected)


def test_whole_table_replay_changes_nothing(spark, sf, tmp):
    from lodestream.plans.tables import read_table
    files = read_table(spark, sf, "employee_files")
    table = ingest.employee_keyed_table(spark, f"{tmp}/t")
    ingest.load_keyed(spark, files, table, f"{tmp}/q")
    first = sorted(tuple(r) for r in table.read().collect())
    ingest.load_keyed(spark, files, table, f"{tmp}/q")       # the same files again, as a new batch
    ingest.load_keyed(spark, files, table, f"{tmp}/q", batch_id=0)  # and a replay of the first batch
    assert sorted(tuple(r) for r in table.read().collect()) == first
    assert table.batch_ids() == [0, 1]
