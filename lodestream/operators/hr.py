"""Join and count queries over the HR schema.

Validity dates are ignored throughout: every salary, title and membership period counts.
No join carries a strategy hint. Adaptive execution measures each side at run time and
broadcasts one only when its actual size is under the broadcast threshold; otherwise the
join is a sort-merge join on the key, with skewed partitions split by AQE.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestream.functions.text import full_name


def high_earners(employees: DataFrame, salaries: DataFrame, threshold: int = 70000) -> DataFrame:
    """Distinct (emp_no, full_name, salary) for salary periods strictly above ``threshold``.

    The threshold filter reaches the Parquet scan. The join shuffles each side once on
    emp_no, and the final ``distinct`` reuses that partitioning (its keys include
    emp_no), so it adds no shuffle. De-duplicating salaries before the join would hash
    them on (emp_no, salary) and force a second shuffle of the salary side.
    """
    pay = salaries.where(F.col("salary") > threshold).select("emp_no", "salary")
    people = employees.select("emp_no", full_name().alias("full_name"))
    return (people.join(pay, "emp_no", "inner")
            .select("emp_no", "full_name", "salary")
            .distinct())


def employee_titles(employees: DataFrame, titles: DataFrame) -> DataFrame:
    """Every employee with each title held, or one row with a null title when none is held."""
    people = employees.select("emp_no", full_name().alias("full_name"))
    held = titles.select("emp_no", "title")
    return people.join(held, "emp_no", "left").select("emp_no", "full_name", "title")


def dept_headcount(dept_emp: DataFrame) -> DataFrame:
    """Membership rows per dept_no as stored (null is its own group).

    A two-phase hash aggregate: each task counts its own rows first, so a department
    holding a third of all rows ships one partial count per task, not its rows.
    """
    return dept_emp.groupBy("dept_no").count()


def manager_headcount(dept_manager: DataFrame, dept_emp: DataFrame) -> DataFrame:
    """Each manager row with the membership count of its department.

    Managers of departments without members, and null or unknown codes, drop out
    (inner equi-join; a null key never matches). Manager rows are not de-duplicated.
    """
    counts = dept_headcount(dept_emp)
    return (dept_manager.select("emp_no", "dept_no")
            .join(counts, "dept_no", "inner")
            .select("emp_no", "dept_no", "count"))


# The same manager headcount asked in SQL text over two session views.
MANAGER_HEADCOUNT_VIEW_SQL = """
SELECT m.emp_no, m.dept_no, c.count
FROM {managers} m
JOIN (SELECT dept_no, COUNT(*) AS count FROM {members} GROUP BY dept_no) c
  ON m.dept_no = c.dept_no
"""


def unknown_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of the HR tables that refer to an employee or department that does not exist:
    ``table_name, emp_no, dept_no, from_date, problem``. A row may have both problems."""
    found = []
    for name in ("salaries", "titles", "dept_emp", "dept_manager"):
        rows = tables[name]
        in_department = "dept_no" in rows.columns
        dept_no = F.col("dept_no") if in_department else F.lit(None).cast("string").alias("dept_no")
        rows = rows.select(F.lit(name).alias("table_name"), "emp_no", dept_no, "from_date")
        found.append(rows.join(tables["employees"], "emp_no", "left_anti").select(
            *rows.columns, F.lit("unknown_employee").alias("problem")))
        if in_department:
            found.append(rows.join(tables["departments"], "dept_no", "left_anti").select(
                *rows.columns, F.lit("unknown_department").alias("problem")))
    return reduce(DataFrame.unionByName, found)
