"""Parsers for the legacy feed, which serializes arrays and maps as unquoted strings.

Each converts a string column to the typed column that the current feed provides, using only
built-in expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# How the feed serializes a null column, a null array element and a single comment.
_NULL_COLUMN_MARKER = "NULL"
_NULL_ELEMENT_MARKER = "null"
_COMMENT_ENTRY = r"(?s)\{comment=(.*?), user_id=([^,}]*), timestamp=([^,}]*)\}"

_COMMENT_FIELDS = ("comment", "user_id", "timestamp")
_WHITESPACE = " \t\n\v\f\r"

# Capture a reaction's trimmed kind and value, matching only the last occurrence of each kind.
_REACTION = r"(?>(?:^|,)\s*([^,=:]*?)\s*[=:]\s*([^,]*?)\s*(?=,|\z))"
_LAST_REACTION_PER_KIND = rf"(?s){_REACTION}(?!.*,\s*\1\s*[=:])"
# Patterns for any numeric literal and for a reaction with a non-numeric value.
_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_MALFORMED_REACTION = rf"(?:^|,)[^,=:]*[=:](?!\s*{_NUMBER}\s*(?:,|\z))"


def nullify_missing(text: Column | str) -> Column:
    """Replace the feed's null column marker with null."""
    return F.nullif(text, F.lit(_NULL_COLUMN_MARKER))


def nullify_missing_elements(values: Column) -> Column:
    """Replace the feed's null element markers in an array with nulls."""
    return F.transform(
        values, lambda value: F.when(value != _NULL_ELEMENT_MARKER, value)
    )


def parse_tags(text: Column | str) -> Column:
    """Parse ``[a, b]`` into a non-null array.

    Missing or doubled brackets are accepted, and empty elements are preserved.
    """
    stripped = F.translate(nullify_missing(text), "[]", "")
    tags = F.split(F.btrim(stripped, F.lit(_WHITESPACE)), r"\s*,\s*")
    return F.when(F.trim(stripped) != "", tags).otherwise(F.array())


def parse_reactions(text: Column | str) -> Column:
    """Parse ``{like=3, love: 1}`` into a map from reaction kind to count.

    Entries without ``=`` or ``:`` are skipped, and duplicate keys keep their last value. A number
    that is not a 32-bit integer, or has an exponent, yields a null count. Any non-numeric value
    marks the input as malformed and makes the whole map null, even if its key appears again later.
    """
    stripped = F.btrim(nullify_missing(text), F.lit("{}"))
    kinds, values = (
        F.regexp_extract_all(stripped, F.lit(_LAST_REACTION_PER_KIND), group)
        for group in (1, 2)
    )
    counts = F.map_from_arrays(kinds, values.try_cast("array<int>"))
    return F.when(~stripped.rlike(_MALFORMED_REACTION), counts)


def parse_comments(text: Column | str) -> Column:
    """Parse ``[{comment=..., user_id=..., timestamp=...}, ...]`` into an array of comment structs.

    Entries are matched by field name, so commas and braces inside a comment are preserved. A
    truncated final entry is dropped.
    """
    fields = [
        F.regexp_extract_all(nullify_missing(text), F.lit(_COMMENT_ENTRY), group).alias(
            name
        )
        for group, name in enumerate(_COMMENT_FIELDS, start=1)
    ]
    return F.transform(
        F.arrays_zip(*fields),
        lambda entry: F.struct(
            *(
                F.nullif(entry[name], F.lit(_NULL_ELEMENT_MARKER)).alias(name)
                for name in _COMMENT_FIELDS
            )
        ),
    )


def count_comments(text: Column | str) -> Column:
    """Return the size of ``parse_comments(text)`` without building it; null for missing input."""
    return F.regexp_count(nullify_missing(text), F.lit(_COMMENT_ENTRY))
