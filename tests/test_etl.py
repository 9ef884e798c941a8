"""Test staging, landing, end-to-end runs and failure handling. Malformed inputs are synthetic."""

import json
from collections import defaultdict
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from activitymart.plans.drift import profile_json_fields, infer_export_schema
from activitymart.plans.etl import Run, run_etl
from activitymart.plans.extract import land_documents, land_lines, stage_uploads
from activitymart.plans.upkeep import compact_comments, separate_invalid_facts
from activitymart.schema import COMMENT, RECORD, STAR_TABLES
from activitymart.sources.parquet_table import ParquetWarehouse
from activitymart.sources.tables import read_table
from tests.records import MALFORMED_JSON, make_record
from tests.support import assert_rows, create_df, query, collect_sorted_rows


def create_uploads_df(spark, *rows: tuple[int, str, int, str]):
    """Create an uploads DataFrame from (file ID, object name, day in July, content) tuples."""
    uploads = [
        dict(
            file_id=file_id,
            object_name=name,
            uploaded_at=datetime(2024, 7, day),
            content=content,
        )
        for file_id, name, day, content in rows
    ]
    return create_df(spark, "export_files", uploads)


def row_counts(spark, folder) -> list[int]:
    return [
        read_table(spark, str(folder), table.warehouse_name).count()
        for table in STAR_TABLES
    ]


def test_staging_preserves_latest_upload_per_object_name(spark, tmp_path):
    first_batch = create_uploads_df(
        spark, (1, "a", 2, "old"), (2, "a", 2, "ünï\r\n"), (3, "../b", 2, "")
    )
    stage_uploads(first_batch, str(tmp_path))
    initial_files = set(tmp_path.rglob("*.parquet"))
    staged_df = stage_uploads(first_batch, str(tmp_path))
    assert_rows(
        staged_df.select("object_name", "content"), [("a", "ünï\r\n"), ("../b", "")]
    )
    assert set(tmp_path.rglob("*.parquet")) == initial_files

    second_batch = create_uploads_df(
        spark, (4, "a", 1, "older, but delivered late"), (5, "../b", 3, "new")
    )
    staged_df = stage_uploads(second_batch, str(tmp_path))
    assert_rows(
        staged_df.select("object_name", "content"), [("a", "ünï\r\n"), ("../b", "new")]
    )


def test_typed_records_round_trip_through_json(spark, awkward_folder, tmp_path):
    source_records = query(awkward_folder, "FROM user_records").select(
        RECORD.fieldNames()
    )
    document = json.dumps(source_records.to_pylist(maps_as_pydicts="strict"), indent=1)
    landed_df = land_documents(
        create_uploads_df(spark, (1, "a", 1, document)), str(tmp_path)
    )
    assert_rows(
        landed_df.select(RECORD.fieldNames()), collect_sorted_rows(source_records)
    )


def test_malformed_document_is_quarantined_in_full(spark, tmp_path, caplog):
    truncated_json = json.dumps([make_record(), make_record()])[:-20]
    uploads = create_uploads_df(
        spark, (1, "a", 1, "[{}]"), (2, "b", 1, truncated_json), (3, "c", 1, "[]")
    )
    assert_rows(land_documents(uploads, str(tmp_path)).select("file_id"), [(1,)])
    quarantine_df = spark.read.parquet(str(tmp_path / "status=rejected"))
    assert_rows(quarantine_df.select("file_id", "corrupt_text"), [(2, truncated_json)])
    assert "Quarantined 1 unreadable" in caplog.text


def test_incremental_run_skips_previously_staged_uploads(spark, tmp_path):
    staging_path = str(tmp_path / "staging")
    warehouse = ParquetWarehouse(spark, str(tmp_path))
    old_upload = (1, "a", 1, json.dumps([make_record(user_id="old")]))
    new_upload = (2, "b", 2, json.dumps([make_record(user_id="new")]))
    stage_uploads(create_uploads_df(spark, old_upload), staging_path)
    run = Run("tuesday", str(tmp_path / "runs"))
    run_etl(
        create_uploads_df(spark, old_upload, new_upload),
        staging_path,
        run,
        warehouse,
        only_new=True,
    )
    assert_rows(
        read_table(spark, str(tmp_path), "wh_user").select("user_id"), [("new",)]
    )


def test_recompacting_month_partition_does_not_duplicate_or_drop_rows(
    spark, awkward_folder, tmp_path
):
    comments = read_table(spark, awkward_folder, "wh_comment")
    compact_comments(comments, str(tmp_path))
    compacted_df = compact_comments(
        comments.filter("month(comment_timestamp) = 3"), str(tmp_path)
    )
    assert_rows(
        compacted_df.select(COMMENT.columns), set(collect_sorted_rows(comments))
    )
    assert {"month_key=2024-03", "month_key=unknown"} < {
        path.name for path in tmp_path.iterdir()
    }


def test_valid_and_quarantined_facts_reconcile_with_input(
    spark, awkward_folder, tmp_path
):
    source_df = read_table(spark, awkward_folder, "wh_engagement")
    facts = source_df.union(source_df).union(source_df)
    paths = [str(tmp_path / name) for name in ("clean", "quarantine")]
    separate_invalid_facts(facts, *paths)
    valid_df, quarantine_df = (spark.read.parquet(path) for path in paths)
    assert valid_df.count() + quarantine_df.count() == facts.count()
    assert_rows(
        facts,
        collect_sorted_rows(valid_df)
        + collect_sorted_rows(quarantine_df.select(facts.columns)),
    )
    assert_rows(
        valid_df, {row for row in collect_sorted_rows(facts) if min(row[4:]) >= 0}
    )


def test_field_profile_counts_all_nested_values(spark, folder):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        int: "integer",
        float: "decimal",
    }
    type_names |= {bool: "boolean", type(None): "null"}
    occurrences = defaultdict(list)

    def visit(path: str, value, line_key: tuple) -> None:
        occurrences[path, type_names[type(value)]].append(line_key)
        for name, child in value.items() if isinstance(value, dict) else ():
            visit(f"{path}.{name}", child, line_key)
        for child in value if isinstance(value, list) else ():
            visit(f"{path}[]", child, line_key)

    lines_sql = "SELECT DISTINCT exported_at, line_id, payload FROM export_lines"
    for *line_key, payload in collect_sorted_rows(
        query(folder, f"{lines_sql} WHERE json_valid(payload)")
    ):
        root = json.loads(payload)
        for name, value in root.items() if isinstance(root, dict) else ():
            visit(name, value, tuple(line_key))

    expected = [
        (*key, len(lines), len(set(lines)), min(lines)[0])
        for key, lines in occurrences.items()
    ]
    assert_rows(infer_export_schema(spark, folder), expected)


def create_export_lines_df(spark, payloads):
    lines = [
        dict(line_id=line_id, exported_at=datetime(2024, 7, 1), payload=payload)
        for line_id, payload in enumerate(payloads)
    ]
    return create_df(spark, "export_lines", lines)


def test_field_profile_handles_deep_nesting_and_large_numbers_and_logs_skipped_lines(
    spark, caplog
):
    depth = 12_000
    nested = '{"a":' + "[" * depth + '"]"' + "]" * depth + "}"
    large_numbers = f'{{"b": {"9" * 5000}, "c": 1e{"9" * 5000}}}'
    malformed = [
        nested[:-1],
        nested + "]",
        nested.replace('"]"', "NaN"),
        nested.replace('"]"', "1[]"),
        None,
    ]
    profile_df = profile_json_fields(
        create_export_lines_df(spark, [nested, large_numbers, *malformed])
    )
    assert_rows(
        profile_df.select(F.length("field_path"), "json_type", "line_count"),
        [(1, "integer", 1), (1, "decimal", 1), (1 + 2 * depth, "string", 1)]
        + [(1 + 2 * level, "array", 1) for level in range(depth)],
    )
    assert "Skipped 5 lines" in caplog.text


def test_trailing_record_fragment_is_quarantined(spark, tmp_path):
    landed_df = land_lines(
        create_export_lines_df(spark, MALFORMED_JSON), str(tmp_path / "lines")
    )
    assert_rows(
        landed_df.filter("status = 'malformed'").select("corrupt_text"),
        zip(MALFORMED_JSON),
    )
    documents = create_uploads_df(
        spark, *((i, "torn", 1, text) for i, text in enumerate(MALFORMED_JSON))
    )
    assert land_documents(documents, str(tmp_path / "documents")).isEmpty()
    rejected_df = spark.read.parquet(str(tmp_path / "documents/status=rejected"))
    assert_rows(rejected_df.select("corrupt_text"), zip(MALFORMED_JSON))
