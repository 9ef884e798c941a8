"""Test the CLI from JSON ingestion to reporting. Malformed input and credentials are synthetic."""

import json
import uuid
from datetime import datetime

import pytest

from activitymart.cli import main
from activitymart.sources.tables import read_table
from tests.records import make_comment, make_post, make_record
from tests.support import assert_rows, write_rows


@pytest.fixture
def call(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to the test's temporary directory."""
    return lambda command, *extra_args: main(
        [*command.replace("~", str(tmp_path)).split(), *extra_args], spark
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda table_name, *columns: read_table(
        spark, str(tmp_path / "wh"), table_name
    ).select(*columns)


def write_feed(path, *rows: dict) -> None:
    records = [
        {"record_id": record_id, "exported_at": datetime(2024, 7 + record_id, 1), **row}
        for record_id, row in enumerate(rows)
    ]
    write_rows(path / "part.parquet", "user_records", records)


def test_run_loads_jsonl_into_warehouse_for_reporting(spark, call, tmp_path):
    (tmp_path / "feed.jsonl").write_text(
        f"{json.dumps(make_record(make_post()))}\n\nnot JSON\n"
    )
    call("run ~/feed.jsonl --format jsonl --name monday --work ~/runs --warehouse ~/wh")
    call("job tag_engagement ~/wh --output ~/report")
    report = spark.read.parquet(str(tmp_path / "report"))
    assert_rows(report.select("tag", "total_engagement"), [("tea", 6), ("rain", 6)])
    quarantine = spark.read.parquet(
        str(tmp_path / "runs/monday/landed/status=malformed")
    )
    assert_rows(quarantine.select("corrupt_text"), [("not JSON",)])


def test_catalog_warehouse_supports_repair_publish_and_reporting(spark, call, tmp_path):
    spark.sql("CREATE DATABASE repaired")
    warehouse_args = "--warehouse catalog:repaired --buckets 2"
    posts = (
        make_post(),
        make_post(post_text="edited"),
        make_post(post_id="p2", shares=-1),
        make_post(post_id=None),
    )
    write_feed(tmp_path / "feed", make_record(*posts))
    call(f"load-strictly ~/feed {warehouse_args}")
    assert_rows(spark.table("repaired.wh_post").select("post_id"), [("p1",), ("p2",)])
    assert_rows(spark.table("repaired.rejected_posts").select("post_number"), [(4,)])

    call("transform ~/feed --format user_records --output ~/tables")
    for _ in range(2):
        call(
            f"load ~/tables --mode append --table comment --table engagement {warehouse_args}"
        )
    call(f"repair-facts {warehouse_args}")
    call(f"repair-comments {warehouse_args}")
    assert_rows(
        spark.table("repaired.rejected_facts").select("post_id", "reason"),
        [("p1", "repeated_row"), ("p2", "negative_count"), ("p2", "negative_count")],
    )

    call(f"publish --table comment --output ~/plain {warehouse_args}")
    published = spark.read.parquet(str(tmp_path / "plain/wh_comment.parquet"))
    assert_rows(published.select("post_id"), [("p1",), ("p2",), (None,)])
    call("job tag_engagement catalog:repaired --output ~/report")
    report = spark.read.parquet(str(tmp_path / "report"))
    assert_rows(
        report.select("tag", "posts", "measured_posts"), [("tea", 2, 1), ("rain", 2, 1)]
    )


def test_backfill_upsert_and_maintenance_commands(call, stored, tmp_path, capsys):
    updated_post = make_post(
        shares=50, comments=[make_comment(timestamp="2024-07-01T23:00:00")]
    )
    write_feed(
        tmp_path / "feed",
        make_record(make_post()),
        make_record(updated_post, username="renamed"),
    )
    call("backfill ~/feed --name history --warehouse ~/wh")
    assert_rows(stored("wh_engagement", "no_post_shares"), [(2,)])

    call("upsert ~/feed --warehouse ~/wh")
    assert_rows(stored("wh_engagement", "no_post_shares"), [(50,)])
    assert_rows(stored("wh_user", "username"), [("renamed",)])

    assert_rows(stored("wh_calendar", "hour"), [(0,), (10,), (11,)])
    call("repair-calendar --warehouse ~/wh")
    call("compact --warehouse ~/wh --table calendar")
    call("superseded --warehouse ~/wh --table calendar")
    active_files = stored("wh_calendar", "hour").inputFiles()
    superseded_paths = capsys.readouterr().out.splitlines()
    assert len(superseded_paths) == 2 and not any(
        path in file for path in superseded_paths for file in active_files
    )
    assert_rows(stored("wh_calendar", "hour"), [(0,), (10,), (11,), (23,)])


def test_legacy_feed_loads_available_tables(call, stored, tmp_path):
    row = {
        "post_id": "p1",
        "user_id": "u1",
        "post_tags": "[a, null, b]",
        "post_location": "NULL",
    }
    write_rows(
        tmp_path / "old.parquet", "legacy_posts", [row, {"user_id": "without posts"}]
    )
    call("transform ~/old.parquet --format legacy_posts --output ~/tables")
    call("load ~/tables --warehouse ~/wh --table post")
    assert_rows(stored("wh_post", "*"), [("p1", None, None, ["a", None, "b"])])


def test_stream_processes_available_input_files(call, stored, tmp_path):
    (tmp_path / "inbox").mkdir()
    call("stream load_comments ~/inbox --folder ~/stream --warehouse ~/wh")
    write_feed(tmp_path / "inbox", make_record(make_post(), make_post()))
    call("stream load_comments ~/inbox --folder ~/stream --warehouse ~/wh")
    assert_rows(stored("wh_comment", "comment_text"), [("nice",)])


def test_list_command_describes_jobs_and_streams(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    assert (
        "related_tags: For each tag" in stdout
        and "track_threads (wh_comment): Keep" in stdout
    )


@pytest.mark.parametrize(
    "line, complaint",
    [
        ("run in --name n --work w --warehouse wh", "need --staging"),
        ("load tables --warehouse wh --key users=id", "expected TABLE=VALUE"),
        ("stream match_early_comments one --folder f", "one inbox each"),
        ("stream load_star inbox --folder f", "needs --warehouse"),
        ("job no_such_report wh", "invalid choice"),
    ],
)
def test_invalid_arguments_are_reported_before_spark_starts(capsys, line, complaint):
    with pytest.raises(SystemExit, match="2"):
        main(line.split())
    assert complaint in capsys.readouterr().err
