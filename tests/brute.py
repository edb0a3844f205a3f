"""Plain-Python re-implementations used as independent checks of the Spark jobs."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re
import xml.etree.ElementTree as ET

FIELDS = ["emp_no", "birth_date", "first_name", "last_name", "gender", "hire_date"]


def parse_record(fmt: str, record: str) -> dict | None:
    """One raw employee record by its format's rules; None when incomplete."""
    line = record[:-1] if record.endswith("\r") else record
    if fmt == "csv":
        try:
            rows = list(csv.reader(io.StringIO(line), strict=True))
        except csv.Error:
            return None
        if len(rows) != 1 or len(rows[0]) != 6:
            return None
        return {f: (v if v != "" else None) for f, v in zip(FIELDS, rows[0])}
    if fmt == "json":
        try:
            obj = json.loads(line)
        except ValueError:
            return None
        if not isinstance(obj, dict):
            return None
        return {f: (None if obj.get(f) is None else obj[f] if isinstance(obj[f], str) else json.dumps(obj[f]))
                for f in FIELDS}
    if fmt == "xml":
        try:
            el = ET.fromstring(line)
        except ET.ParseError:
            return None
        if el.tag != "employee":
            return None
        out = dict.fromkeys(FIELDS)
        for child in el:
            if child.tag in out:
                out[child.tag] = child.text if child.text not in (None, "") else None
        return out
    return None


def padded_date(text: str) -> bool:
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return False
    try:
        dt.date.fromisoformat(text)
    except ValueError:
        return False
    return True


def record_reason(fmt: str, record: str) -> tuple[str | None, dict | None]:
    rec = parse_record(fmt, record)
    if rec is None:
        return "malformed", None
    e = rec["emp_no"]
    if e is None or not re.fullmatch(r"[+-]?[0-9]+", e) or not -2**63 <= int(e) < 2**63:
        return "bad_emp_no", rec
    if any(rec[d] is not None and not padded_date(rec[d]) for d in ("birth_date", "hire_date")):
        return "bad_date", rec
    return None, rec


def jvm_space_split(text: str) -> list[str]:
    if text == "":
        return [""]
    if set(text) == {" "}:
        return []
    return text.rstrip(" ").split(" ")


def csv_sixth_field(record: str) -> tuple[bool, str | None]:
    """Whether a CSV line has at least six fields, and its sixth field (empty as None)."""
    line = record[:-1] if record.endswith("\r") else record
    try:
        rows = list(csv.reader(io.StringIO(line), strict=True))
    except csv.Error:
        return False, None
    if len(rows) != 1 or len(rows[0]) < 6:
        return False, None
    return True, rows[0][5] or None


def lenient(text: str | None) -> dt.date | None:
    """January 1 of Y, plus (M - 1) months, plus (D - 1) days, for Y-M-D text."""
    m = re.fullmatch(r"([0-9]+)-([0-9]+)-([0-9]+)", text or "")
    if not m:
        return None
    y, mo, d = (int(g) for g in m.groups())
    # Count from the year 400 on: the calendar repeats every 400 years of 146097 days.
    months = (y + 400) * 12 + (mo - 1)
    if months // 12 > 10_400:
        return None
    cycles, year = divmod(months // 12, 400)
    start = dt.date(400 + year, months % 12 + 1, 1).toordinal() + (cycles - 2) * 146_097
    day = start + d - 1
    return dt.date.fromordinal(day) if 1 <= day <= dt.date.max.toordinal() else None
