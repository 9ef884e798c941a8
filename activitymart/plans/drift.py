"""Profile the fields and JSON types in a raw feed to detect drift from the declared schema."""

import json
import logging
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activitymart.operators.copies import deduplicate_by_key
from activitymart.session import add_package_to_worker_path
from activitymart.sources.scratch import materialize_with_metrics
from activitymart.sources.tables import read_table

log = logging.getLogger(__name__)

_FIELD_PROFILE_SCHEMA = (
    "field_path string, json_type string, value_count long, line_count long, "
    "first_exported_at timestamp_ntz"
)
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "integer",
    float: "decimal",
    bool: "boolean",
    type(None): "null",
}
# Sentinel JSON type used to count lines that are not a single JSON object.
_SKIPPED = "skipped"
_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]|\\.)*"?|[][{}])', re.DOTALL)


def _parse_json_fragment(text: str, children: list):
    """Parse JSON, replacing each ``NaN`` placeholder with the next value from ``children``.

    Only the type of a number matters, so numbers are not converted and can be of any length.
    """
    pending = children[::-1]
    number_parsers = {"parse_int": lambda _: 0, "parse_float": lambda _: 0.0}
    return json.loads(text, parse_constant=lambda _: pending.pop(), **number_parsers)


def _parse_json_iteratively(payload: str):
    """Parse JSON without recursion by decoding each array or object at its closing bracket."""
    stack = [([], [])]
    for token in _STRING_OR_BRACKET.split(payload):
        if token in ("[", "{"):
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("]", "}"):
            tokens, children = stack.pop()
            stack[-1][0].append(" NaN ")
            stack[-1][1].append(_parse_json_fragment("".join(tokens), children))
    ((tokens, children),) = stack
    return _parse_json_fragment("".join(tokens), children)


def _parse_json(payload: str):
    """Parse a JSON payload of any nesting depth, returning None if it is malformed."""
    try:
        try:
            return _parse_json_fragment(payload, [])
        except RecursionError:
            return _parse_json_iteratively(payload)
    except (ValueError, IndexError):
        return None


def _iter_field_types(payload: str | None) -> Iterator[tuple[str, str]]:
    root = _parse_json(payload or "")
    if not isinstance(root, dict):
        yield "", _SKIPPED
        return
    stack = list(root.items())
    while stack:
        path, value = stack.pop()
        yield path, _JSON_TYPES[type(value)]
        if isinstance(value, dict):
            stack.extend((f"{path}.{name}", child) for name, child in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", child) for child in value)


def _count_field_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        value_counts, line_counts, first_seen = Counter(), Counter(), {}
        for line in batch.sort_by([("exported_at", "descending")]).to_pylist():
            field_counts = Counter(_iter_field_types(line["payload"]))
            value_counts.update(field_counts)
            line_counts.update(field_counts.keys())
            first_seen.update(dict.fromkeys(field_counts, line["exported_at"]))
        field_stats = [
            {
                # A JSON escape can produce a lone surrogate, which cannot be encoded as UTF-8.
                "field_path": field[0].encode(errors="replace").decode(),
                "json_type": field[1],
                "value_count": count,
                "line_count": line_counts[field],
                "first_exported_at": first_seen[field],
            }
            for field, count in value_counts.items()
        ]
        if field_stats:
            yield pa.RecordBatch.from_pylist(field_stats)


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Return the value count, line count and first export time per field path and JSON type.

    Paths look like ``posts[].tags[]``. Lines that are not a single JSON object are skipped, and
    their count is logged. Spark's VARIANT type limits nesting depth and does not preserve number
    notation, so each Arrow batch is aggregated in Python. Only the partial aggregates and
    redelivered lines are shuffled.
    """
    add_package_to_worker_path()
    is_skipped = F.col("json_type") == _SKIPPED
    field_profile, metrics = materialize_with_metrics(
        deduplicate_by_key(lines, "line_id")
        .select("exported_at", "payload")
        .mapInArrow(_count_field_types, _FIELD_PROFILE_SCHEMA)
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.sum("line_count").alias("line_count"),
            F.min("first_exported_at").alias("first_exported_at"),
        ),
        skipped=F.sum(F.when(is_skipped, F.col("line_count"))),
    )
    if metrics["skipped"]:
        log.warning("Skipped %d lines that are not one JSON object", metrics["skipped"])
    return field_profile.filter(~is_skipped)


def infer_export_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Report the fields and JSON types found in ``export_lines``, including undeclared ones."""
    return profile_json_fields(read_table(spark, folder, "export_lines"))
