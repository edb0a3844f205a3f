"""Declared schemas: the HR tables, the raw and keyed employee forms, and the stream records."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The six HR tables, typed. Ids are 64-bit so that sparse id ranges never overflow.
EMPLOYEES = _struct(("emp_no", LongType()), ("birth_date", DateType()), ("first_name", StringType()),
                    ("last_name", StringType()), ("gender", StringType()), ("hire_date", DateType()))
DEPARTMENTS = _struct(("dept_no", StringType()), ("dept_name", StringType()))
DEPT_MANAGER = _struct(("dept_no", StringType()), ("emp_no", LongType()),
                       ("from_date", DateType()), ("to_date", DateType()))
DEPT_EMP = _struct(("emp_no", LongType()), ("dept_no", StringType()),
                   ("from_date", DateType()), ("to_date", DateType()))
SALARIES = _struct(("emp_no", LongType()), ("salary", IntegerType()),
                   ("from_date", DateType()), ("to_date", DateType()))
TITLES = _struct(("emp_no", LongType()), ("title", StringType()),
                 ("from_date", DateType()), ("to_date", DateType()))

HR_TABLES: dict[str, StructType] = {
    "employees": EMPLOYEES,
    "salaries": SALARIES,
    "titles": TITLES,
    "departments": DEPARTMENTS,
    "dept_emp": DEPT_EMP,
    "dept_manager": DEPT_MANAGER,
}

# Employee field names in file (CSV column) order.
EMPLOYEE_FIELDS = ["emp_no", "birth_date", "first_name", "last_name", "gender", "hire_date"]

# Employees as loaded from raw files: numeric key, every other field text as written.
EMPLOYEES_LOADED = _struct(("emp_no", LongType()), *[(f, StringType()) for f in EMPLOYEE_FIELDS[1:]])

# Employees with every field as text (the raw record before validation).
EMPLOYEES_TEXT = _struct(*[(f, StringType()) for f in EMPLOYEE_FIELDS])

# Raw employee records: one line of a landed file.
EMPLOYEE_FILES = _struct(("file_path", StringType()), ("format", StringType()), ("line_no", LongType()),
                         ("record", StringType()), ("loaded_at", TimestampType()))

# vmstat columns in output order. The 16-column (legacy) form lacks the last one, `st`.
# `in` is a reserved word in many stores, so the interrupts column is named `ins`.
VMSTAT_COLUMNS = ["r", "b", "swpd", "free", "buff", "cache", "si", "so", "bi", "bo",
                  "ins", "cs", "us", "sy", "id", "wa", "st"]
VMSTAT_LEGACY_COLUMNS = VMSTAT_COLUMNS[:16]

# Marker words of the two vmstat header lines.
VMSTAT_HEADER_MARKERS = ["memory", "buff"]

METRIC_LINES = _struct(("seq", LongType()), ("topic", StringType()), ("host", StringType()),
                       ("arrived_at", TimestampType()), ("line", StringType()))

# A topic message as a topic source delivers it (value as text).
TOPIC_MESSAGE = _struct(("topic", StringType()), ("partition", IntegerType()), ("offset", LongType()),
                        ("timestamp", TimestampType()), ("key", StringType()), ("value", StringType()))

POSTS = _struct(("tweet_id", LongType()), ("created_at", TimestampType()), ("user_handle", StringType()),
                ("lang", StringType()), ("text", StringType()), ("received_at", TimestampType()))

# A post as stored by the post sinks.
STORED_POST = _struct(("tweet_id", LongType()), ("tweet", StringType()), ("created_at", StringType()))

ENVELOPES = _struct(("event_id", LongType()), ("headers", MapType(StringType(), StringType())),
                    ("body", BinaryType()))

# Web log body fields and transaction body fields.
WEBLOG = _struct(("id", LongType()), ("name", StringType()))
TRANSACTION_FIELDS = ["charges", "date", "priority"]

TOKENS = ArrayType(StringType())
