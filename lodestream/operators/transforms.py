"""Projections, type changes, limits and storage of a DataFrame."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType


def project(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Select columns and expressions."""
    return df.select(*cols)


def filter_above(df: DataFrame, column: str, threshold) -> DataFrame:
    """Rows whose ``column`` is strictly above ``threshold`` (null never qualifies)."""
    return df.where(F.col(column) > threshold)


def filter_expr(df: DataFrame, predicate: str, alias: str | None = None) -> DataFrame:
    """Rows matching a SQL-text predicate; with ``alias`` the predicate may qualify
    columns by that name (``m.dept_no = c.dept_no`` after a join of aliased frames)."""
    return (df.alias(alias) if alias else df).filter(predicate)


def cast_columns(df: DataFrame, columns: Iterable[str] | None = None, to: str = "string") -> DataFrame:
    """Replace columns in place by their cast (by default every date column, to text).

    A date becomes ``yyyy-MM-dd``; null stays null; column order is unchanged.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, DateType)]
    return df.withColumns({c: F.col(c).cast(to) for c in columns})


def stringify_fill(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Every (or every listed) column as text, a missing value as the empty string."""
    names = list(columns) if columns is not None else df.columns
    return df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in names])


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind columns by name to a target record: reorder, cast, and add missing ones as null."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def limit_rows(df: DataFrame, n: int, order_by: list[Column | str] | None = None) -> DataFrame:
    """``n`` rows; with an ordering, the first ``n`` by it.

    An ordered limit plans as a top-k (each task keeps its own ``n`` best rows), so it
    never sorts the whole input.
    """
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def preview(df: DataFrame, n: int = 5) -> tuple[DataFrame, str]:
    """At most ``n`` rows of a table or micro-batch, and its schema as text."""
    return df.limit(n), df.schema.simpleString()


def repartition_output(df: DataFrame, n: int | None = None, *cols: str) -> DataFrame:
    """Set the number of output files. One file only when asked; otherwise by key or count."""
    if n is None and not cols:
        return df
    if n is None:
        return df.repartition(*cols)
    return df.repartition(n, *cols) if cols else df.repartition(n)


def persist_result(df: DataFrame, level: StorageLevel = StorageLevel.DISK_ONLY) -> DataFrame:
    """Keep a computed result for reuse by later actions (on disk by default)."""
    return df.persist(level)


def compute_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add computed columns that later filters and projections read, not re-evaluate.

    Catalyst pushes a filter on a derived column below the projection that derives it,
    substituting the expression into the filter; an expensive parse then runs twice per
    row, and once per reference inside the condition. Producing the columns from a
    one-row generator (``inline`` of a one-element array) stops that substitution: the
    columns are computed once, in the generator, and everything above reads them.
    """
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select(*df.columns, F.inline(F.array(row)))
