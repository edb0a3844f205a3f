"""HR joins and counts on small hand-built tables, including the edge cases."""

from __future__ import annotations

import datetime as dt

from lodestream.operators import hr
from lodestream.operators.transforms import stringify_fill
from lodestream.schemas import DEPT_EMP, DEPT_MANAGER, EMPLOYEES, SALARIES, TITLES

D = dt.date(2020, 1, 1)


def employees(spark):
    return spark.createDataFrame([
        (1, D, "Ann", "Lee", "F", D),
        (2, D, "Bo", None, "M", D),     # null last name
        (3, None, " Cy", "Ng ", None, None),
    ], EMPLOYEES)


def test_high_earners_distinct_and_strict_threshold(spark):
    sal = spark.createDataFrame([
        (1, 70000, D, D), (1, 70001, D, D), (1, 70001, dt.date(2021, 1, 1), D),
        (2, 90000, D, D), (3, None, D, D), (99, 99999, D, D),   # 99 has no employee
    ], SALARIES)
    got = sorted(tuple(r) for r in hr.high_earners(employees(spark), sal).collect())
    assert got == [(1, "Ann Lee", 70001), (2, None, 90000)]


def test_employee_titles_left_join(spark):
    titles = spark.createDataFrame([
        (1, "Engineer", D, D), (1, "Engineer", dt.date(2022, 1, 1), D), (3, "Lead", D, D), (7, "Ghost", D, D),
    ], TITLES)
    got = sorted(tuple(r) for r in hr.employee_titles(employees(spark), titles).collect())
    assert got == [(1, "Ann Lee", "Engineer"), (1, "Ann Lee", "Engineer"), (2, None, None), (3, " Cy Ng ", "Lead")]


def test_manager_headcount_drops_empty_departments(spark):
    members = spark.createDataFrame([
        (1, "d001", D, D), (2, "d001", D, D), (3, "D001", D, D), (4, None, D, D),
    ], DEPT_EMP)
    managers = spark.createDataFrame([
        ("d001", 10, D, D), ("d001", 10, D, D), ("d002", 11, D, D), (None, 12, D, D), ("D001", 13, D, D),
    ], DEPT_MANAGER)
    counts = {tuple(r) for r in hr.dept_headcount(members).collect()}
    assert counts == {("d001", 2), ("D001", 1), (None, 1)}
    got = sorted(tuple(r) for r in hr.manager_headcount(managers, members).collect())
    assert got == [(10, "d001", 2), (10, "d001", 2), (13, "D001", 1)]


def test_stringify_fill_nulls_become_empty(spark):
    rows = [tuple(r) for r in stringify_fill(employees(spark)).orderBy("emp_no").collect()]
    assert rows[1] == ("2", "2020-01-01", "Bo", "", "M", "2020-01-01")
    assert rows[2] == ("3", "", " Cy", "Ng ", "", "")
