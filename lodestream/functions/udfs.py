"""The user-defined upper-casing function, as a column expression and as a SQL function.

It is an Arrow-batched pandas UDF (vectorised, no per-row serialisation). Python's
``str.upper`` applies the Unicode default full case mapping, independent of locale:
``ß`` becomes ``SS`` and dotless ``ı`` becomes ``I``. Null stays null.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Name under which the function is registered for SQL; deliberately not a built-in
# name, so registering it never shadows Spark's own ``upper`` in a shared session.
SQL_NAME = "upper_text"


@pandas_udf(StringType())
def upper_text(values: pd.Series) -> pd.Series:
    """Upper-case each string of a batch; nulls pass through."""
    return values.str.upper()


def upper_column(c: Column | str) -> Column:
    """Apply the upper-casing function to a column."""
    return upper_text(F.col(c) if isinstance(c, str) else c)


def register_upper(spark: SparkSession, name: str = SQL_NAME) -> str:
    """Register the function for SQL under ``name`` (refusing built-in names)."""
    if spark.catalog.functionExists(name):
        found = spark.catalog.getFunction(name)
        if found.className and found.className.startswith("org.apache.spark.sql.catalyst"):
            raise ValueError(f"{name!r} is a built-in function; choose another name")
    spark.udf.register(name, upper_text)
    return name
