"""Text column functions: names, tokenising, field splitting and byte decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """First name, one space, last name, exactly as stored; null when either part is null.

    ``concat`` (not ``concat_ws``) is what gives the null-in, null-out rule.
    """
    return F.concat(_col(first), F.lit(" "), _col(last))


def _split_dropping_trailing(c: Column, sep: str) -> Column:
    """Split at every single ``sep`` the way a JVM ``String.split(sep)`` does.

    An empty string gives one empty field; a string made only of separators gives no
    fields; otherwise trailing separators are dropped and every inner or leading empty
    field is kept.
    """
    only_seps = f"^{sep}+\\z"
    trailing = f"{sep}+\\z"
    return (F.when(c.isNull(), F.lit(None).cast("array<string>"))
            .when(c == "", F.array(F.lit("")))
            .when(c.rlike(only_seps), F.array().cast("array<string>"))
            .otherwise(F.split(F.regexp_replace(c, trailing, ""), sep, -1)))


def space_tokens(c: Column | str) -> Column:
    """Tokens separated by single U+0020 blanks; tabs and other characters stay in tokens.

    ``'a  b '`` gives ``['a', '', 'b']``, ``' a'`` gives ``['', 'a']``, ``''`` gives
    ``['']`` and ``'   '`` gives ``[]``.
    """
    return _split_dropping_trailing(_col(c), " ")


def comma_fields(c: Column | str) -> Column:
    """Fields separated by commas with no quote handling, trailing empty fields dropped."""
    return _split_dropping_trailing(_col(c), ",")


def strip_quotes(c: Column | str) -> Column:
    """Delete every double quote (so ``1,"a,b"`` later splits into three fields)."""
    return F.translate(_col(c), '"', "")


def whitespace_tokens(c: Column | str) -> Column:
    """Maximal runs of non-whitespace characters (blanks, tabs, CR and LF separate)."""
    return F.regexp_extract_all(_col(c), F.lit(r"\S+"), 0)


def _outside_utf8() -> str:
    """Pattern of the bytes, as Latin-1 letters, that belong to no valid UTF-8 sequence."""
    more = "[\\x80-\\xBF]"
    sequences = [["[\\xC2-\\xDF]", more], ["\\xE0", "[\\xA0-\\xBF]", more], ["[\\xE1-\\xEC\\xEE\\xEF]", more, more],
                 ["\\xED", "[\\x80-\\x9F]", more], ["\\xF0", "[\\x90-\\xBF]", more, more],
                 ["[\\xF1-\\xF3]", more, more, more], ["\\xF4", "[\\x80-\\x8F]", more, more]]
    valid = [f"(?<={''.join(s[:i])}){s[i]}(?={''.join(s[i + 1:])})" for s in sequences for i in range(len(s))]
    return f"(?!{'|'.join(valid)})[\\x80-\\xFF]"


OUTSIDE_UTF8 = _outside_utf8()


def decode_utf8(c: Column | str) -> Column:
    """Bytes to text as UTF-8; every byte outside a valid sequence becomes one U+FFFD."""
    text = _col(c).cast("string")
    letters = F.decode(_col(c).cast("binary"), "ISO-8859-1")
    # The three bytes of U+FFFD, written as Latin-1 letters too.
    mended = F.encode(F.regexp_replace(letters, OUTSIDE_UTF8, "\u00ef\u00bf\u00bd"), "ISO-8859-1")
    return F.when(F.is_valid_utf8(text), text).otherwise(mended.cast("string"))


def contains_any(c: Column | str, markers: list[str]) -> Column:
    """True when the text contains any marker as a case-sensitive substring."""
    col = _col(c)
    cond = F.lit(False)
    for m in markers:
        cond = cond | col.contains(m)
    return cond
