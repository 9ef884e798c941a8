"""Strict JSON parsing against an explicit schema."""

import json
import re
import secrets
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from activitymart.functions.conversions import as_column
from activitymart.schema import TEXT, struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unreadable",
}
# The sentinel is random so that input cannot spoof the wrapper it is parsed in.
_RANDOM_SENTINEL = f"_{secrets.token_hex(16)}"
_DECIMAL = r"-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)"


def _string_field_paths(data_type: DataType) -> Iterator[tuple[str | int, ...]]:
    """Yield the path (field names and array indices) to each string in ``data_type``."""
    if data_type == TEXT:
        yield ()
    elif isinstance(data_type, ArrayType):
        yield from ((0, *path) for path in _string_field_paths(data_type.elementType))
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from (
                (field.name, *path) for path in _string_field_paths(field.dataType)
            )


def _quote_decimals(text: Column, string_fields: set[str]) -> Column:
    """Quote decimal literals in the given string fields so that Spark does not reformat them."""
    field_pattern = "|".join(map(re.escape, sorted(string_fields)))
    # Run the cheap numeric lookahead first, since few colons are followed by a number.
    value_pattern = (
        rf':(?=\s*+-?\d++[.eE])(?<="(?:{field_pattern})"\s{{0,8}}:)\s*+({_DECIMAL})'
    )
    return F.regexp_replace(text, value_pattern, ':"$1"')


def parse_json(text: Column | str, data_type: DataType) -> Column:
    """Parse JSON as ``data_type``; null unless it is one complete value that matches the schema.

    By default, ``from_json`` ignores content after the first value, accepts a single object as a
    one-element array and returns partial results on a type mismatch. To prevent this, the input is
    wrapped as the first element of a two-element array under a random key, and the second element
    must parse with its sentinel intact. Trailing content or truncated input fails the sentinel
    check, and the corrupt-record column reports a type mismatch at any depth.

    ``data_type`` must contain at least one string. Numbers in string fields are kept verbatim.
    """
    paths = list(_string_field_paths(data_type))
    if not paths:
        raise ValueError(
            f"{data_type.simpleString()} has no text field to mark its end with."
        )
    sentinel = _RANDOM_SENTINEL
    for segment in reversed(paths[0]):
        sentinel = [sentinel] if segment == 0 else {segment: sentinel}
    string_fields = {path[-1] for path in paths if path and path[-1] != 0}
    prefix = F.lit(f'{{"{_RANDOM_SENTINEL}":[')
    suffix = F.lit(f",{json.dumps(sentinel)}]}}")
    wrapped_json = F.concat(
        prefix, _quote_decimals(as_column(text), string_fields), suffix
    )
    wrapper_schema = struct(
        **{_RANDOM_SENTINEL: ArrayType(data_type)}, _unreadable=TEXT
    )

    def unwrap(parsed: Column) -> Column:
        values = parsed[_RANDOM_SENTINEL]
        parsed_sentinel = F.get(values, 1)
        for segment in paths[0]:
            parsed_sentinel = (
                F.get(parsed_sentinel, 0) if segment == 0 else parsed_sentinel[segment]
            )
        return F.when(
            parsed["_unreadable"].isNull() & (parsed_sentinel == _RANDOM_SENTINEL),
            values[0],
        )

    # Bind the parsed wrapper to a lambda variable so Spark parses it once, not per reference.
    return F.transform(
        F.array(F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)), unwrap
    )[0]
