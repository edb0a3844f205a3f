"""HR jobs: joins, counts, projections and the SQL / UDF surface over the HR tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestream.functions.text import full_name
from lodestream.functions.udfs import register_upper, upper_column
from lodestream.operators import hr, transforms
from lodestream.plans.tables import read_table
from lodestream.sinks.files import write_parquet
from lodestream.session import new_work_dir
from lodestream.sources.catalog import sql_view
from lodestream.sources.files import scan_parquet


def run_high_earners(spark: SparkSession, root: str) -> DataFrame:
    """Employees with any salary period above 70000: (emp_no, full_name, salary)."""
    return hr.high_earners(read_table(spark, root, "employees"), read_table(spark, root, "salaries"))


def run_employee_titles(spark: SparkSession, root: str) -> DataFrame:
    """Every employee with each title held, null title when none."""
    return hr.employee_titles(read_table(spark, root, "employees"), read_table(spark, root, "titles"))


def run_dept_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Membership rows per department code."""
    return hr.dept_headcount(read_table(spark, root, "dept_emp"))


def run_manager_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Manager rows with their department's membership count."""
    return hr.manager_headcount(read_table(spark, root, "dept_manager"), read_table(spark, root, "dept_emp"))


def run_sql_view(spark: SparkSession, root: str) -> DataFrame:
    """The manager headcount asked as SQL text over two session views."""
    suffix = uuid.uuid4().hex[:8]
    managers, members = f"managers_{suffix}", f"members_{suffix}"
    return sql_view(spark, {managers: read_table(spark, root, "dept_manager"),
                            members: read_table(spark, root, "dept_emp")},
                    hr.MANAGER_HEADCOUNT_VIEW_SQL.format(managers=managers, members=members))


def run_full_name(spark: SparkSession, root: str) -> DataFrame:
    """(emp_no, full_name) per employee."""
    return read_table(spark, root, "employees").select("emp_no", full_name().alias("full_name"))


def run_cast_columns(spark: SparkSession, root: str) -> DataFrame:
    """Employees with date columns replaced by their yyyy-MM-dd text."""
    return transforms.cast_columns(read_table(spark, root, "employees"), ["birth_date", "hire_date"])


def run_stringify_fill(spark: SparkSession, root: str) -> DataFrame:
    """Employees with every column as text and nulls as empty strings."""
    return transforms.stringify_fill(read_table(spark, root, "employees"))


def run_limit_rows(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The first ``n`` employees by emp_no."""
    return transforms.limit_rows(read_table(spark, root, "employees"), n, ["emp_no"])


def run_udf_sql(spark: SparkSession, root: str) -> DataFrame:
    """Employee last names upper-cased by the registered function, from SQL text."""
    name = register_upper(spark)
    view = f"employees_{uuid.uuid4().hex[:8]}"
    read_table(spark, root, "employees").createOrReplaceTempView(view)
    return spark.sql(f"SELECT emp_no, {name}(last_name) AS last_name_upper FROM {view}")


def run_udf_column(spark: SparkSession, root: str) -> DataFrame:
    """Post text upper-cased by the user function as a column expression."""
    posts = read_table(spark, root, "posts")
    return posts.select("tweet_id", "received_at", upper_column("text").alias("text_upper"))


def run_write_parquet(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write (id, name) employee records as Parquet and return what reading them gives."""
    target = target or new_work_dir(spark, "people")
    people = read_table(spark, root, "employees").select(F.col("emp_no").alias("id"),
                                                          F.col("first_name").alias("name"))
    write_parquet(people, target)
    return scan_parquet(spark, target)


# The same results stated in SQL (DuckDB dialect) over the tables as views named after them;
# the tests compare each job with its statement.
HIGH_EARNERS_SQL = """
SELECT DISTINCT e.emp_no, e.first_name || ' ' || e.last_name AS full_name, s.salary
FROM employees e JOIN salaries s ON e.emp_no = s.emp_no
WHERE s.salary > 70000
"""

EMPLOYEE_TITLES_SQL = """
SELECT e.emp_no, e.first_name || ' ' || e.last_name AS full_name, t.title
FROM employees e LEFT JOIN titles t ON e.emp_no = t.emp_no
"""

DEPT_HEADCOUNT_SQL = "SELECT dept_no, COUNT(*) AS count FROM dept_emp GROUP BY dept_no"

MANAGER_HEADCOUNT_SQL = """
SELECT m.emp_no, m.dept_no, c.count
FROM dept_manager m
JOIN (SELECT dept_no, COUNT(*) AS count FROM dept_emp GROUP BY dept_no) c ON m.dept_no = c.dept_no
"""

FULL_NAME_SQL = "SELECT emp_no, first_name || ' ' || last_name AS full_name FROM employees"

CAST_COLUMNS_SQL = """
SELECT emp_no, strftime(birth_date, '%Y-%m-%d') AS birth_date, first_name, last_name, gender,
       strftime(hire_date, '%Y-%m-%d') AS hire_date
FROM employees
"""

STRINGIFY_FILL_SQL = """
SELECT coalesce(CAST(emp_no AS VARCHAR), '') AS emp_no,
       coalesce(strftime(birth_date, '%Y-%m-%d'), '') AS birth_date,
       coalesce(first_name, '') AS first_name, coalesce(last_name, '') AS last_name,
       coalesce(gender, '') AS gender, coalesce(strftime(hire_date, '%Y-%m-%d'), '') AS hire_date
FROM employees
"""

LIMIT_ROWS_SQL = "SELECT * FROM employees ORDER BY emp_no LIMIT 100"

WRITE_PARQUET_SQL = "SELECT emp_no AS id, first_name AS name FROM employees"
