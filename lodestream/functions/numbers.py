"""Number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE10_INTEGER = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_long(c: Column | str) -> Column:
    """Base-10 integer text (optional sign, surrounding blanks ignored) to bigint, else null.

    Values outside the 64-bit range are null as well.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(BASE10_INTEGER), (t).try_cast("bigint"))


def strict_long(c: Column | str, what: str = "number") -> Column:
    """As ``try_long``, but non-null text that is not such an integer fails the job."""
    col = _col(c)
    parsed = try_long(col)
    return (F.when(col.isNull(), F.lit(None).cast("bigint"))
            .when(parsed.isNotNull(), parsed)
            .otherwise(F.raise_error(F.concat(F.lit(f"invalid {what}: "), col)).cast("bigint")))
