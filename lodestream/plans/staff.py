"""Staff reports for given days: who works where for what pay, and how pay develops."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lodestream.operators import periods
from lodestream.plans.tables import read_table

DIRECTORY_DAY = dt.date(2026, 3, 1)
TREND_YEARS = range(1986, 2027)


def run_staff_directory(spark: SparkSession, root: str, day: dt.date = DIRECTORY_DAY) -> DataFrame:
    """Every employee with the department, title and salary in force on ``day``."""
    employees, *dated = (read_table(spark, root, name)
                         for name in ("employees", "titles", "salaries", "dept_emp", "departments"))
    return periods.staff_directory(employees, *dated, day)


def run_dept_pay_trend(spark: SparkSession, root: str, years: range = TREND_YEARS) -> DataFrame:
    """Headcount, average and median salary of every department on each 1 January."""
    return periods.dept_pay_trend(read_table(spark, root, "salaries"), read_table(spark, root, "dept_emp"),
                                  [dt.date(year, 1, 1) for year in years])


def run_career_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every span of time in which an employee's department, title and salary stayed the same."""
    return periods.career_timeline(*(read_table(spark, root, name) for name in ("employees", "dept_emp", "titles", "salaries")))


# The same reports in SQL (DuckDB dialect); the tests compare each job with its statement.
LATEST_SQL = """
  SELECT emp_no, {value}, row_number() OVER (
    PARTITION BY emp_no ORDER BY from_date DESC, to_date DESC NULLS FIRST, {value} DESC NULLS LAST) AS n
  FROM {table} WHERE from_date <= DATE '2026-03-01' AND (to_date IS NULL OR to_date > DATE '2026-03-01')
"""

STAFF_DIRECTORY_SQL = f"""
WITH t AS ({LATEST_SQL.format(value="title", table="titles")}),
     s AS ({LATEST_SQL.format(value="salary", table="salaries")}),
     m AS ({LATEST_SQL.format(value="dept_no", table="dept_emp")})
SELECT DISTINCT e.emp_no, e.first_name || ' ' || e.last_name AS full_name, m.dept_no, d.dept_name, t.title, s.salary
FROM employees e
LEFT JOIN t ON t.emp_no = e.emp_no AND t.n = 1
LEFT JOIN s ON s.emp_no = e.emp_no AND s.n = 1
LEFT JOIN m ON m.emp_no = e.emp_no AND m.n = 1
LEFT JOIN departments d ON d.dept_no = m.dept_no
"""

DEPT_PAY_TREND_SQL = """
WITH days AS (SELECT make_date(y, 1, 1) AS day FROM range(1986, 2027) r(y)),
     pay AS (SELECT day, emp_no, salary,
                    row_number() OVER (PARTITION BY day, emp_no ORDER BY from_date DESC, salary DESC) AS n
             FROM days JOIN salaries ON from_date <= day AND (to_date IS NULL OR day < to_date)
             WHERE salary IS NOT NULL),
     members AS (SELECT DISTINCT day, emp_no, dept_no
                 FROM days JOIN dept_emp ON from_date <= day AND (to_date IS NULL OR day < to_date))
SELECT m.day, m.dept_no, count(*) AS employees, avg(p.salary) AS avg_salary, median(p.salary) AS median_salary
FROM members m JOIN pay p ON p.day = m.day AND p.emp_no = m.emp_no AND p.n = 1
GROUP BY m.day, m.dept_no
"""

CAREER_TIMELINE_SQL = """
WITH p AS (SELECT emp_no, from_date, to_date, dept_no AS v, 1 AS kind FROM dept_emp
           UNION ALL SELECT emp_no, from_date, to_date, title, 2 FROM titles
           UNION ALL SELECT emp_no, from_date, to_date, lpad(CAST(salary AS VARCHAR), 12, '0'), 3 FROM salaries),
     days AS (SELECT emp_no, from_date AS day FROM p UNION SELECT emp_no, to_date FROM p),
     held AS (SELECT days.emp_no, day, kind, v, row_number() OVER (
                PARTITION BY days.emp_no, day, kind ORDER BY from_date DESC, to_date DESC NULLS FIRST, v DESC NULLS LAST) AS n
              FROM days JOIN p ON p.emp_no = days.emp_no AND from_date <= day AND (to_date IS NULL OR day < to_date)),
     row_of AS (SELECT emp_no, day, max(v) FILTER (kind = 1 AND n = 1) AS dept_no, max(v) FILTER (kind = 2 AND n = 1) AS title,
                       CAST(max(v) FILTER (kind = 3 AND n = 1) AS INTEGER) AS salary
                FROM days LEFT JOIN held USING (emp_no, day) WHERE day < DATE '9999-01-01' GROUP BY emp_no, day),
     runs AS (SELECT * FROM row_of WINDOW w AS (PARTITION BY emp_no ORDER BY day)
              QUALIFY row_number() OVER w = 1 OR dept_no IS DISTINCT FROM lag(dept_no) OVER w
                OR title IS DISTINCT FROM lag(title) OVER w OR salary IS DISTINCT FROM lag(salary) OVER w)
SELECT emp_no, valid_from, valid_to, dept_no, title, salary
FROM (SELECT emp_no, day AS valid_from, coalesce(lead(day) OVER (PARTITION BY emp_no ORDER BY day), DATE '9999-01-01') AS valid_to,
             dept_no, title, salary FROM runs)
WHERE emp_no IN (SELECT emp_no FROM employees) AND (dept_no IS NOT NULL OR title IS NOT NULL OR salary IS NOT NULL)
"""
