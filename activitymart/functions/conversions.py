"""Convert strings to typed values. Invalid input becomes null regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 timestamps: a date with an optional time of day and an optional UTC offset.
_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_OF_DAY = r"[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
_UTC_TIME = rf"^\s*{_DATE}(?:{_TIME_OF_DAY}Z?)?\s*\z"
_ZONED_TIME = rf"^\s*({_DATE}{_TIME_OF_DAY})([+-](?:[01]\d|2[0-3]):[0-5]\d)\s*\z"
_INTEGER_PATTERN = r"^\s*[+-]?\d+\s*\z"


def as_column(column: Column | str) -> Column:
    """Return a Column given either a Column or its name, as the built-in functions accept both."""
    return F.col(column) if isinstance(column, str) else column


def to_instant(text: Column | str) -> Column:
    """Parse an ISO 8601 string into a UTC ``timestamp_ntz``, assuming UTC if it has no offset.

    The regex checks are needed because a plain cast would also accept ``2024`` or ``12:30`` and
    would interpret strings without an offset in the session time zone.
    """
    text = as_column(text)
    local_time = F.regexp_extract(text, _ZONED_TIME, 1).try_cast("timestamp_ntz")
    offset = F.regexp_extract(text, _ZONED_TIME, 2).try_cast("interval hour to minute")
    utc_time = F.when(text.rlike(_UTC_TIME), text.try_cast("timestamp_ntz"))
    return utc_time.when(text.rlike(_ZONED_TIME), local_time - offset)


def to_whole_number(text: Column | str, data_type: str = "int") -> Column:
    """Parse an optionally signed integer as ``data_type``; null on overflow or for decimals."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def to_label(text: Column | str) -> Column:
    """Trim and lowercase user-entered text (a tag, location or gender); null if blank."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))
