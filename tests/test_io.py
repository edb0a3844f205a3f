"""Readers and writers: round trips through every format, a database and the catalog."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

SPARK_ERRORS = (PySparkException, Py4JJavaError)
from lodestream.schemas import EMPLOYEES, EMPLOYEES_LOADED, HR_TABLES

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}

# Made-up employees with blanks, commas, quotes, empty strings, nulls and non-ASCII letters.
PEOPLE = [
    (1, dt.date(1960, 1, 2), " Ann", 'Lee, "Jr"', "F", dt.date(1990, 5, 1)),
    (2, None, "Bø", "", "", None),
    (3, dt.date(1955, 12, 31), None, "Straße", None, dt.date(1985, 2, 15)),
]


def people(spark):
    return spark.createDataFrame(PEOPLE, EMPLOYEES)


def as_text(rows):
    return [(r[0], *[None if v is None else str(v) for v in r[1:]]) for r in rows]


def test_conform_binds_by_name(spark):
    from lodestream.operators.transforms import conform
    df = spark.createDataFrame([("1960-01-01", "7", "x")], "birth_date string, emp_no string, extra string")
    out = conform(df, EMPLOYEES_LOADED)
    assert out.columns == EMPLOYEES_LOADED.fieldNames()
    assert tuple(out.first()) == (7, "1960-01-01", None, None, None, None)


def test_from_rows_parses_dates(spark):
    from lodestream.sources.rows import from_rows
    schema = HR_TABLES["salaries"]
    rows = [(1, 100, "2016-01-05", "2016-02-30")]
    with pytest.raises(SPARK_ERRORS):
        from_rows(spark, rows, schema).collect()
    got = from_rows(spark, rows, schema, lenient_dates=True).first()
    assert got.to_date == dt.date(2016, 3, 1) and got.from_date == dt.date(2016, 1, 5)


def test_filters(spark):
    from lodestream.operators.transforms import filter_above, filter_expr
    df = spark.createDataFrame([(1, 70000), (2, 70001), (3, None)], "emp_no long, salary int")
    assert [r.emp_no for r in filter_above(df, "salary", 70000).collect()] == [2]
    other = spark.createDataFrame([(2, "x")], "emp_no long, t string").alias("o")
    joined = df.alias("s").join(other, F.col("s.emp_no") == F.col("o.emp_no"))
    assert filter_expr(joined, "s.salary > 70000").count() == 1
