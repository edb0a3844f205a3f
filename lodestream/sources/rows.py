"""Typed tables from literal rows (small lookup tables built in code)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from lodestream.functions.dates import lenient_date, strict_date


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: StructType,
              lenient_dates: bool = False) -> DataFrame:
    """Build a typed table from literal rows whose date fields are ``yyyy-MM-dd`` text.

    Date columns of ``schema`` are parsed by Spark (strictly by default: an impossible
    date fails; leniently, out-of-range months and days roll over).
    """
    dates = [f.name for f in schema.fields if isinstance(f.dataType, DateType)]
    text_schema = StructType([StructField(f.name, StringType() if f.name in dates else f.dataType, f.nullable)
                              for f in schema.fields])
    raw = spark.createDataFrame(list(rows), text_schema)
    parse = lenient_date if lenient_dates else strict_date
    return raw.withColumns({d: parse(F.col(d)) for d in dates}) if dates else raw
