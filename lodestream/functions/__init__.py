"""Column expressions. Each returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation on batch and streaming frames alike."""

from lodestream.functions.dates import (
    classic_timestamp,
    epoch_millis_to_timestamp,
    floor_to_minutes,
    lenient_date,
    strict_date,
    try_strict_date,
)
from lodestream.functions.numbers import strict_long, try_long
from lodestream.functions.text import (
    comma_fields,
    contains_any,
    decode_utf8,
    full_name,
    space_tokens,
    strip_quotes,
    whitespace_tokens,
)

__all__ = [
    "classic_timestamp",
    "comma_fields",
    "contains_any",
    "decode_utf8",
    "epoch_millis_to_timestamp",
    "floor_to_minutes",
    "full_name",
    "lenient_date",
    "space_tokens",
    "strict_date",
    "strict_long",
    "strip_quotes",
    "try_long",
    "try_strict_date",
    "whitespace_tokens",
]
