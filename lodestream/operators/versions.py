"""How keyed records change: their versions over time, and where two tables disagree."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def record_versions(records: DataFrame, key: str, values: Sequence[str], time: str,
                    tie: Sequence[str]) -> DataFrame:
    """Every version of each ``key`` with ``valid_from`` and ``valid_to`` (null: still valid).

    Of the records of one key and ``time``, the one with the greatest ``tie`` columns counts. A
    version begins where any value differs from the record before; values that return after a
    change are a new version. Copies are reduced before the shuffle.
    """
    latest = records.groupBy(key, time).agg(F.max_by(F.struct(*values), F.struct(*tie)).alias("v"))
    by_time = Window.partitionBy(key).orderBy(time)
    # Structs compare null fields as equal; before the first record there is no struct.
    starts = latest.withColumn("before", F.lag("v").over(by_time)).where(~F.col("v").eqNullSafe(F.col("before")))
    return starts.select(key, *[F.col(f"v.{c}").alias(c) for c in values], F.col(time).alias("valid_from"),
                         F.lead(time).over(by_time).alias("valid_to"))


def table_differences(master: DataFrame, loaded: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """``key, field, problem, master_value, loaded_value``: one row per differing field, or one
    without a field for a key that is 'not_loaded' or 'not_in_master'.

    Both tables hold each key once. Values are compared as text, exactly; null equals null only.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(key, F.struct(*[F.col(f).cast("string").alias(f) for f in fields]).alias(name))

    def problem(name: str, field: str | None = None):
        text = F.lit(None).cast("string")
        return F.struct(F.lit(field).cast("string").alias("field"), F.lit(name).alias("problem"),
                        (F.col(f"m.{field}") if field else text).alias("master_value"),
                        (F.col(f"l.{field}") if field else text).alias("loaded_value"))

    differing = [F.when(~F.col(f"m.{f}").eqNullSafe(F.col(f"l.{f}")), problem("differs", f)) for f in fields]
    problems = (F.when(F.col("l").isNull(), F.array(problem("not_loaded")))
                .when(F.col("m").isNull(), F.array(problem("not_in_master")))
                .otherwise(F.array_compact(F.array(*differing))))
    return side(master, "m").join(side(loaded, "l"), key, "full").select(key, F.inline(problems))
