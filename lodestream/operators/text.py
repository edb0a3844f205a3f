"""Line and token operators: substring filters, tokenising and word counts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestream.functions.text import contains_any, space_tokens


def filter_contains(df: DataFrame, substring: str, column: str = "value") -> DataFrame:
    """Rows whose text contains ``substring`` case-sensitively; null text never matches."""
    return df.where(F.col(column).contains(substring))


def drop_headers(df: DataFrame, markers: Iterable[str], column: str = "line") -> DataFrame:
    """Drop rows whose text contains any marker, wherever it occurs; keep all others."""
    return df.where(~F.coalesce(contains_any(column, list(markers)), F.lit(False)))


def tokenize(df: DataFrame, column: str = "text", keep: Iterable[str] = ()) -> DataFrame:
    """One row per space-separated token, with its position from 0 (null text gives none)."""
    return df.select(*keep, F.posexplode(space_tokens(column)).alias("pos", "token"))


def count_tokens(df: DataFrame, column: str = "value", group: Iterable[str] = ()) -> DataFrame:
    """Occurrences of each distinct token (per ``group`` columns, if any).

    Tokens are counted map-side first, so a hot token costs one partial count per task.
    """
    keys = list(group)
    tokens = df.select(*keys, F.explode(space_tokens(column)).alias("word"))
    return tokens.groupBy(*keys, "word").count()


def word_count(lines: DataFrame, substring: str | None, column: str = "value") -> DataFrame:
    """Count every token of the lines containing ``substring`` (all lines when None)."""
    kept = lines if substring is None else filter_contains(lines, substring, column)
    return count_tokens(kept, column)


def row_count(lines: DataFrame) -> DataFrame:
    """Number of input lines, before any filter, as one row ``n``."""
    return lines.agg(F.count(F.lit(1)).alias("n"))
