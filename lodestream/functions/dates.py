"""Date and time column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date written exactly as four-digit year, two-digit month and two-digit day.
PADDED_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Three unsigned decimal numbers joined by hyphens, any number of digits.
LOOSE_DATE = r"^([0-9]+)-([0-9]+)-([0-9]+)\z"
# 0001-01-01 and 9999-12-31 as days since 1970-01-01: what dates and timestamps can hold.
DATE_DAYS = (-719_162, 2_932_896)
DAY_MILLIS = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_strict_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; null unless it is a real, zero-padded calendar date."""
    col = _col(c)
    return F.when(col.rlike(PADDED_DATE), F.try_to_date(col, "yyyy-MM-dd"))


def strict_date(c: Column | str, what: str = "date") -> Column:
    """As ``try_strict_date``, but a non-null text that is not such a date fails the job."""
    col = _col(c)
    parsed = try_strict_date(col)
    return (F.when(col.isNull(), F.lit(None).cast("date"))
            .when(parsed.isNotNull(), parsed)
            .otherwise(F.raise_error(F.concat(F.lit(f"invalid {what}: "), col)).cast("date")))


def lenient_date(c: Column | str) -> Column:
    """Y-M-D text read leniently: January 1 of Y, plus (M - 1) months, plus (D - 1) days.

    Out-of-range months and days roll over (``2016-02-30`` is 2016-03-01, ``2016-13-01``
    is 2017-01-01, ``0000-13-01`` is 0001-01-01) and numbers have any number of digits. Any
    other text, and a result outside the years 1 to 9999 that a date can hold, gives null.
    """
    col = _col(c)
    y, m, d = (F.regexp_extract(col, LOOSE_DATE, i).try_cast("bigint") for i in (1, 2, 3))
    # Anything above these bounds ends after the year 9999.
    ok = col.rlike(LOOSE_DATE) & y.between(0, 10_000) & m.between(0, 121_000) & d.between(0, 4_000_000)
    months = F.when(ok, y * 12 + m - 1)
    start = F.make_date(F.floor(months / 12).cast("int"), (F.pmod(months, F.lit(12)) + 1).cast("int"), F.lit(1))
    day = F.unix_date(start).cast("bigint") + d - 1
    return F.when(day.between(*DATE_DAYS), F.date_from_unix_date(day.cast("int")))


def classic_timestamp(c: Column | str) -> Column:
    """An instant as UTC text in the classic form ``Sun Mar 01 00:00:07 UTC 2026``.

    The wall clock is moved from the session zone to UTC first, so the text does not
    depend on ``spark.sql.session.timeZone``. Fractions of a second are dropped.
    """
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(c).cast("timestamp_ntz"))
    return F.date_format(wall, "EEE MMM dd HH:mm:ss 'UTC' yyyy")


def epoch_millis_to_timestamp(c: Column | str) -> Column:
    """Epoch-milliseconds text to a timestamp; null when missing, not an integer, or outside
    the years 1 to 9999."""
    col = F.trim(_col(c))
    millis = F.when(col.rlike(r"^[+-]?[0-9]+\z"), col.try_cast("bigint"))
    first, last = DATE_DAYS
    return F.when(millis.between(first * DAY_MILLIS, (last + 1) * DAY_MILLIS - 1), F.timestamp_millis(millis))


def utc_day(c: Column | str) -> Column:
    """The UTC calendar day of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86_400).cast("int"))


def floor_to_minutes(c: Column | str, minutes: int) -> Column:
    """Round a timestamp down to the latest multiple of ``minutes`` since the epoch (UTC)."""
    step = minutes * 60 * 1_000_000
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))
