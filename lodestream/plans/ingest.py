"""Employee ingest jobs: raw CSV / JSON / XML records into keyed, catalog and typed forms."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from lodestream.functions.dates import lenient_date, try_strict_date
from lodestream.operators.transforms import conform, stringify_fill
from lodestream.plans.tables import read_table
from lodestream.schemas import EMPLOYEE_FIELDS, EMPLOYEES_LOADED
from lodestream.session import new_work_dir
from lodestream.sinks.files import write_batch
from lodestream.sinks.keyed import KeyedTable, bounded_guard
from lodestream.sources.catalog import create_database, save_table
from lodestream.sources.employee_records import (
    CSV_FIELD,
    TEXT_SCHEMA,
    invalid_records,
    loadable,
    parse_employee_records,
    quarantined,
)

# Order of loads: a later loaded_at wins, then the later file, then the later line.
LOAD_ORDER = StructType([StructField("loaded_at", TimestampType()), StructField("file_path", StringType()),
                         StructField("line_no", LongType())])
LOAD_ORDER_COLUMNS = ["loaded_at", "file_path", "line_no"]

BOUNDED = StructType([StructField("EMP_NO", LongType())] +
                     [StructField(f.upper(), StringType()) for f in EMPLOYEE_FIELDS[1:]])
BOUNDED_MAX_LENGTH = 200


def employee_keyed_table(spark: SparkSession, path: str) -> KeyedTable:
    """The keyed employee table (key emp_no) at ``path``."""
    return KeyedTable(spark, path, EMPLOYEES_LOADED, "emp_no", LOAD_ORDER)


def bounded_keyed_table(spark: SparkSession, path: str) -> KeyedTable:
    """The keyed employee table with upper-case names and a bounded text width."""
    return KeyedTable(spark, path, BOUNDED, "EMP_NO", LOAD_ORDER)


def load_keyed(spark: SparkSession, files: DataFrame, table: KeyedTable, quarantine_path: str,
               bounded: bool = False, batch_id: int | None = None) -> int:
    """Parse raw records, quarantine rejects and upsert the accepted ones into ``table``.

    Rejects go to ``<quarantine_path>/_batch=<batch>``; loading the same batch again changes
    nothing. The parsed records feed two writes, so they are kept on disk between
    them rather than parsed twice. Returns the batch number written.
    """
    parsed = parse_employee_records(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = loadable(parsed)
        if bounded:
            accepted = accepted.select(*[F.col(f).alias(f.upper()) for f in EMPLOYEE_FIELDS],
                                       *LOAD_ORDER_COLUMNS)
            guard = bounded_guard("EMP_NO", BOUNDED_MAX_LENGTH)
        else:
            guard = None
        batch_id = table.upsert(accepted, LOAD_ORDER_COLUMNS, batch_id=batch_id, guard=guard)
        write_batch(quarantined(parsed), quarantine_path, batch_id)
        return batch_id
    finally:
        parsed.unpersist()


def run_files_to_keyed(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load raw employee records into the keyed table; return its current state."""
    target = target or new_work_dir(spark, "employees-keyed")
    table = employee_keyed_table(spark, f"{target}/table")
    load_keyed(spark, read_table(spark, root, "employee_files"), table, f"{target}/quarantine")
    return table.read()


def run_files_to_keyed_bounded(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load raw employee records into the bounded keyed table; return its current state."""
    target = target or new_work_dir(spark, "employees-bounded")
    table = bounded_keyed_table(spark, f"{target}/table")
    load_keyed(spark, read_table(spark, root, "employee_files"), table, f"{target}/quarantine", bounded=True)
    return table.read()


def run_keyed_read_strings(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Read all columns of the bounded keyed table back as text, nulls as ''. Only a table
    without any batch is loaded first."""
    target = target or new_work_dir(spark, "employees-bounded")
    table = bounded_keyed_table(spark, f"{target}/table")
    if not table.batch_ids():
        load_keyed(spark, read_table(spark, root, "employee_files"), table, f"{target}/quarantine", bounded=True)
    return stringify_fill(table.read([f.name for f in BOUNDED.fields]))


def run_files_to_table(spark: SparkSession, root: str, table: str | None = None,
                       mode: str = "errorifexists") -> DataFrame:
    """Append accepted raw employee records of every format to a managed ORC table."""
    if table is None:
        database = create_database(spark, f"ingest_{uuid.uuid4().hex[:10]}",
                                   new_work_dir(spark, "warehouse"))
        table = f"{database}.employees_loaded"
    parsed = parse_employee_records(read_table(spark, root, "employee_files"))
    save_table(conform(loadable(parsed), EMPLOYEES_LOADED), table, fmt="orc", mode=mode)
    return spark.table(table)


def run_validate_employee_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw records that cannot be loaded as typed rows, with the first failing reason."""
    return invalid_records(parse_employee_records(read_table(spark, root, "employee_files")))


def _csv_hire_text(files: DataFrame) -> DataFrame:
    """CSV records with at least six fields, and their sixth field as ``hire_text``."""
    line = F.regexp_replace("record", "\r\\z", "")
    at_least_six = rf"^{CSV_FIELD}(?:,{CSV_FIELD}){{5,}}\z"
    rec = F.from_csv(line, TEXT_SCHEMA, {"escape": '"'})
    return (files.where((F.col("format") == "csv") & line.rlike(at_least_six))
            .select("file_path", "line_no", rec["hire_date"].alias("hire_text")))


def run_parse_date(spark: SparkSession, root: str) -> DataFrame:
    """Hire date text of CSV records parsed as a strict yyyy-MM-dd date (null when not one)."""
    rows = _csv_hire_text(read_table(spark, root, "employee_files"))
    return rows.withColumn("hire_date", try_strict_date("hire_text"))


def run_parse_date_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Hire date text of CSV records parsed leniently, rolling over months and days."""
    rows = _csv_hire_text(read_table(spark, root, "employee_files"))
    return rows.withColumn("hire_date", lenient_date("hire_text"))
