"""Raw employee records as landed in CSV, JSON and XML files, one line per row.

Each line is parsed by the reader of its own format (``from_csv``, ``from_json``,
``from_xml``) in one narrow projection, so parsing scales with the input and needs no
shuffle. A record is *complete* when it is one whole record of its format:

* CSV: exactly six fields under standard double-quote rules (a quoted comma stays in
  its field, a doubled quote is a quote); a trailing carriage return is line end.
* JSON: one whole object.
* XML: one whole ``<employee>`` element.

Fields bind by name (CSV by position). Missing keys, JSON nulls, empty CSV fields and
empty elements are null; every other value is kept as text exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestream.functions.dates import try_strict_date
from lodestream.operators.transforms import compute_once
from lodestream.schemas import EMPLOYEE_FIELDS

TEXT_SCHEMA = ", ".join(f"{f} string" for f in EMPLOYEE_FIELDS)
JSON_FIELDS = ", ".join(f"{f}: string" for f in EMPLOYEE_FIELDS)
CORRUPT = "_corrupt_record"

# One CSV field: quoted (doubled quotes inside), unquoted (no comma, not starting with
# a quote) or empty. A complete record is exactly six of them.
CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|)'
CSV_SIX_FIELDS = rf"^{CSV_FIELD}(?:,{CSV_FIELD}){{5}}\z"
# An XML record is exactly one employee element.
XML_ELEMENT = r"(?s)^\s*<employee(?:\s[^>]*)?>.*</employee>\s*\z"
XML_EMPTY_ELEMENT = r"^\s*<employee(?:\s[^>]*)?/>\s*\z"
XML_START = r"<employee[\s/>]"
BASE10 = r"^[+-]?[0-9]+\z"

REASONS = ("malformed", "bad_emp_no", "bad_date")


def _line(record: str) -> Column:
    """The record without a trailing carriage return."""
    return F.regexp_replace(F.col(record), "\r\\z", "")


def parse_employee_records(files: DataFrame, record: str = "record", fmt: str = "format") -> DataFrame:
    """Parse raw records; keep the input columns and add the six fields (emp_no as
    bigint, the rest text), ``emp_no_text`` and ``reason``.

    ``reason`` is null for a loadable record, else the first failing check:
    'malformed' (incomplete in its format), 'bad_emp_no' (emp_no missing or not a
    base-10 integer) or 'bad_date' (a non-null date that is not a real zero-padded
    ``yyyy-MM-dd`` date). Loaders accept records up to the date check: dates stay text.

    Each format's parser runs once per row in its own projection; the unified fields
    are computed once from its result (``compute_once``), so filters on ``reason``
    downstream never re-run a parser.
    """
    keep = list(files.columns)
    kind = F.col(fmt)
    lines = files.select(*keep, _line(record).alias("_line"))
    line = F.col("_line")
    parsed = lines.select(
        *keep, "_line",
        F.when(kind == "csv", F.from_csv(line, TEXT_SCHEMA, {"escape": '"', "mode": "PERMISSIVE"})).alias("_csv"),
        # Read as the only element of an array: text after the object makes it malformed.
        F.when(kind == "json", F.from_json(F.concat(F.lit("["), line, F.lit("]")),
                                           f"array<struct<{JSON_FIELDS}>>")).alias("_array"),
        F.when(kind == "xml", F.from_xml(line, f"{TEXT_SCHEMA}, {CORRUPT} string",
                                         {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"})).alias("_xml"))

    parsed = parsed.withColumn("_json", F.when(F.size("_array") == 1, F.get("_array", F.lit(0))))

    def field(name: str) -> Column:
        return (F.when(kind == "csv", F.col(f"_csv.{name}"))
                .when(kind == "json", F.col(f"_json.{name}"))
                .when(kind == "xml", F.nullif(F.col(f"_xml.{name}"), F.lit(""))))

    complete = (F.when(kind == "csv", line.rlike(CSV_SIX_FIELDS))
                .when(kind == "json", F.col("_json").isNotNull())
                .when(kind == "xml", line.rlike(XML_EMPTY_ELEMENT) | (
                    line.rlike(XML_ELEMENT) & (F.regexp_count(line, F.lit(XML_START)) == 1)
                    & F.col("_xml").isNotNull() & F.col(f"_xml.{CORRUPT}").isNull())))
    unified = {f: field(f) for f in EMPLOYEE_FIELDS}
    unified["_complete"] = F.coalesce(complete, F.lit(False))
    fields = compute_once(parsed.select(*keep, "_line", "_csv", "_json", "_xml"), unified)

    emp_text = F.col("emp_no")
    emp_no = F.when(emp_text.rlike(BASE10), emp_text.try_cast("bigint"))
    bad_date = F.lit(False)
    for d in ("birth_date", "hire_date"):
        bad_date = bad_date | (F.col(d).isNotNull() & try_strict_date(F.col(d)).isNull())
    reason = (F.when(~F.col("_complete"), "malformed")
              .when(emp_no.isNull(), "bad_emp_no")
              .when(bad_date, "bad_date"))
    return fields.select(*keep, emp_no.alias("emp_no"), *EMPLOYEE_FIELDS[1:],
                         emp_text.alias("emp_no_text"), reason.alias("reason"))


def loadable(parsed: DataFrame) -> DataFrame:
    """Records a loader accepts: complete, with an integer emp_no (dates unvalidated)."""
    return parsed.where(F.col("reason").isNull() | (F.col("reason") == "bad_date"))


def quarantined(parsed: DataFrame) -> DataFrame:
    """Records a loader rejects, with where they came from and why."""
    return (parsed.where(F.col("reason").isin("malformed", "bad_emp_no"))
            .select("file_path", "line_no", "format", "reason"))


def invalid_records(parsed: DataFrame) -> DataFrame:
    """Records that cannot be loaded as typed rows (dates checked too), with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_path", "line_no", "format", "reason")
