"""Questions about a day over HR tables whose rows are valid from ``from_date`` up to, but
not including, ``to_date`` (null: without end)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestream.functions.text import full_name
from lodestream.operators.transforms import compute_once


def in_force(day: Column) -> Column:
    """True when a row is valid on ``day``."""
    return (F.col("from_date") <= day) & (F.col("to_date").isNull() | (day < F.col("to_date")))


def latest_in_force(periods: DataFrame, value: str, day: dt.date) -> DataFrame:
    """(emp_no, value) of each employee's row in force on ``day`` with the latest start, then
    the latest end, then the greatest value. Rows are reduced before they are shuffled."""
    order = F.struct("from_date", F.col("to_date").isNull().alias("open"), "to_date", value)
    latest = periods.where(in_force(F.lit(day))).groupBy("emp_no").agg(F.max(order).alias("latest"))
    return latest.select("emp_no", F.col(f"latest.{value}").alias(value))


def staff_directory(employees: DataFrame, titles: DataFrame, salaries: DataFrame, dept_emp: DataFrame,
                    departments: DataFrame, day: dt.date) -> DataFrame:
    """Every employee once, with the department, title and salary in force on ``day`` (null
    when none is). All joins but the last share the partitioning on emp_no."""
    people = employees.select("emp_no", full_name().alias("full_name"))
    for periods, value in ((titles, "title"), (salaries, "salary"), (dept_emp, "dept_no")):
        people = people.join(latest_in_force(periods, value, day), "emp_no", "left")
    names = departments.groupBy("dept_no").agg(F.max("dept_name").alias("dept_name"))
    return (people.distinct().join(names, "dept_no", "left")
            .select("emp_no", "full_name", "dept_no", "dept_name", "title", "salary"))


# Periods without an end are cut off here.
END = dt.date(9999, 1, 1)


def career_timeline(employees: DataFrame, dept_emp: DataFrame, titles: DataFrame, salaries: DataFrame) -> DataFrame:
    """Each longest run of days on which an employee's department, title and salary in force
    stay the same, chosen for every day as ``latest_in_force`` does: ``emp_no, valid_from,
    valid_to`` (the day after) and the three values. Runs without any value are left out.

    One employee's periods are few, so a run is found within the employee's own row.
    """
    careers = employees.select("emp_no").distinct()
    values = {"dept_no": dept_emp, "title": titles, "salary": salaries}
    for value, periods in values.items():
        row = F.struct("from_date", F.col("to_date").isNull().alias("open"), "to_date", value)
        careers = careers.join(periods.where(F.col("from_date") < F.lit(END)).groupBy("emp_no").agg(F.collect_set(row).alias(value)),
                               "emp_no", "left")
    known = {v: F.coalesce(F.col(v), F.array().cast(careers.schema[v].dataType)) for v in values}
    edges = F.flatten(F.array(*[F.transform(rows, lambda p: p[edge]) for rows in known.values() for edge in ("from_date", "to_date")]))
    days = F.array_sort(F.array_distinct(F.filter(edges, lambda d: d < F.lit(END))))

    def on(day: Column) -> Column:
        valid = lambda p: (p["from_date"] <= day) & (p["open"] | (day < p["to_date"]))
        return F.struct(*[F.array_max(F.filter(known[v], valid))[v].alias(v) for v in values])

    spans = compute_once(compute_once(careers, {"days": days}).select("emp_no", *values, "days"),
                         {"spans": F.transform("days", lambda d: F.struct(d.alias("day"), on(d).alias("held")))})
    changed = lambda x, i: (i == 0) | ~x["held"].eqNullSafe(F.get("spans", F.greatest(i - 1, F.lit(0)))["held"])
    runs = compute_once(spans.select("emp_no", "spans"), {"runs": F.filter("spans", changed)})
    return (runs.select("emp_no", "runs", F.posexplode("runs").alias("at", "run"))
            .select("emp_no", F.col("run.day").alias("valid_from"),
                    F.coalesce(F.get("runs", F.col("at") + 1)["day"], F.lit(END)).alias("valid_to"), "run.held.*")
            .dropna("all", subset=list(values)))


def on_days(periods: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Each row once for every one of ``days`` on which it is in force, as column ``day``."""
    valid = F.filter(F.array(*[F.lit(d) for d in days]), in_force)
    return periods.select("*", F.explode(valid).alias("day"))


def dept_pay_trend(salaries: DataFrame, dept_emp: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Employees, average and median salary per day and department.

    A member of several departments counts in each, once. Employees without a salary on a
    day are not counted on it. Joining on (emp_no, day) spreads even a huge department. The
    join is a merge join, as both sides hold many times more rows than their tables' sizes
    suggest: a broadcast would bring one of them whole to the driver.
    """
    pay = (on_days(salaries.where(F.col("salary").isNotNull()), days).groupBy("emp_no", "day")
           .agg(F.max(F.struct("from_date", "salary"))["salary"].alias("salary")))
    members = on_days(dept_emp, days).select("emp_no", "day", "dept_no").distinct()
    return members.join(pay.hint("merge"), ["emp_no", "day"]).groupBy("day", "dept_no").agg(
        F.count(F.lit(1)).alias("employees"), F.avg("salary").alias("avg_salary"),
        F.median("salary").alias("median_salary"))
