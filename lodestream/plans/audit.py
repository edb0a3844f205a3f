"""Checks of loaded data: employee versions over time, differences from the master tables, and
HR rows that refer to nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestream.operators.hr import unknown_references
from lodestream.operators.versions import record_versions, table_differences
from lodestream.plans.ingest import run_files_to_keyed
from lodestream.plans.tables import read_table
from lodestream.schemas import EMPLOYEE_FIELDS
from lodestream.sources.catalog import save_table
from lodestream.sources.employee_records import loadable, parse_employee_records
from lodestream.sources.files import scan_csv_typed


def run_employee_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each employee record in the landed files, with its time span."""
    accepted = loadable(parse_employee_records(read_table(spark, root, "employee_files")))
    return record_versions(accepted, "emp_no", EMPLOYEE_FIELDS[1:], "loaded_at", ["file_path", "line_no"])


def run_reconcile_employees(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the landed employee files into a keyed table and list its differences from the HR
    master."""
    loaded = run_files_to_keyed(spark, root, target)
    return table_differences(read_table(spark, root, "employees"), loaded, "emp_no", EMPLOYEE_FIELDS[1:]).select(
        "emp_no", "field", "problem", "master_value", "loaded_value")


def load_hr_tables(spark: SparkSession, paths: dict[str, str], database: str) -> dict[str, DataFrame]:
    """Load headerless HR files into new tables of ``database``: all of them or none.

    A field that does not parse, in any file, fails the load before the first table is made. If
    a table cannot be written, those that this load has made are dropped again.
    """
    made = []
    try:
        for name, table in scan_csv_typed(spark, paths).items():
            save_table(table, f"{database}.{name}")
            made.append(name)
    except Exception:
        for name in made:
            spark.sql(f"DROP TABLE {database}.{name}")
        raise
    return {name: spark.table(f"{database}.{name}") for name in made}


def check_hr_load(spark: SparkSession, paths: dict[str, str], database: str) -> DataFrame:
    """Load the six HR files as one unit and list rows with an unknown employee or department."""
    return unknown_references(load_hr_tables(spark, paths, database))


# The check of the loaded tables in SQL (DuckDB dialect).
UNKNOWN_REFERENCES_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{table}' AS table_name, emp_no, {dept_no} AS dept_no, from_date, 'unknown_employee' AS problem\n"
     f"FROM {table} WHERE emp_no NOT IN (SELECT emp_no FROM employees)"
     for table, dept_no in (("salaries", "NULL"), ("titles", "NULL"), ("dept_emp", "dept_no"), ("dept_manager", "dept_no"))]
    + [f"SELECT '{table}', emp_no, dept_no, from_date, 'unknown_department'\n"
       f"FROM {table} WHERE dept_no IS NULL OR dept_no NOT IN (SELECT dept_no FROM departments)"
       for table in ("dept_emp", "dept_manager")])
