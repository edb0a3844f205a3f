"""Versions of records, differences between tables, and the load of the HR files as one unit."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from lodestream.operators.versions import record_versions, table_differences
from lodestream.plans import audit, ingest
from lodestream.plans.tables import read_table
from lodestream.schemas import HR_TABLES
from lodestream.sinks.files import write_csv
from tests.conftest import assert_same


def test_versions_begin_where_a_value_changes(spark):
    rows = [(1, 1, 1, "a", None), (1, 1, 1, "a", None),       # delivered twice
            (1, 2, 1, "a", None),                             # continues the version
            (1, 3, 1, "b", None), (1, 3, 2, "a", "x"),        # the later line counts
            (1, 4, 1, "a", None),                             # old values again: a new version
            (2, 9, 1, None, None)]
    records = spark.createDataFrame(rows, "k long, t long, line long, v string, w string")
    got = record_versions(records.repartition(5), "k", ["v", "w"], "t", ["line"])
    assert_same(got, [(1, "a", None, 1, 3), (1, "a", "x", 3, 4), (1, "a", None, 4, None), (2, None, None, 9, None)])


def test_current_versions_are_the_keyed_table(spark, sf, tmp):
    history = audit.run_employee_history(spark, sf)
    current = history.where("valid_to IS NULL").drop("valid_from", "valid_to")
    assert_same(current, [tuple(r) for r in ingest.run_files_to_keyed(spark, sf, tmp + "/keyed").collect()])


def test_differences_are_exact(spark):
    schema = "k long, a string, b string"
    master = spark.createDataFrame([(1, "x", None), (2, "x", ""), (3, "É", "y"), (4, "x", "y")], schema)
    loaded = spark.createDataFrame([(1, "x", None), (2, "X", None), (3, "E", "y "), (5, "x", "y")], schema)
    assert_same(table_differences(master, loaded, "k", ["a", "b"]), [
        (2, "a", "differs", "x", "X"), (2, "b", "differs", "", None), (3, "a", "differs", "É", "E"),
        (3, "b", "differs", "y", "y "), (4, None, "not_loaded", None, None), (5, None, "not_in_master", None, None)])
    assert table_differences(master, master, "k", ["a", "b"]).isEmpty()


def hr_files(spark, source: str, folder: str) -> dict[str, str]:
    for name in HR_TABLES:
        write_csv(read_table(spark, source, name), f"{folder}/{name}")
    return {name: f"{folder}/{name}" for name in HR_TABLES}
