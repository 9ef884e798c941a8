"""Test stream recovery from worst-case failures, and alerting on late or implausible timestamps."""

import json
from datetime import datetime, timedelta
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from activitymart.catalog import STREAMS
from activitymart.plans.duckdb_sql import LINE_STATUSES, POST_DIM, with_export_lines_cte
from activitymart.sources.catalog_table import CatalogWarehouse
from activitymart.sources.keyed_table import KeyedTable
from activitymart.sources.parquet_table import ParquetWarehouse
from activitymart.sources.tables import copy_tables, read_table, read_tables
from activitymart.streaming import duckdb_sql as sql
from activitymart.streaming.activity import track_threads
from activitymart.streaming.alerts import alert_on_spikes, stream_comment_spike_alerts
from activitymart.streaming.current import track_author_totals
from activitymart.streaming.feeds import replay_table, read_folder_stream
from activitymart.streaming.ingest import load_comments, load_star
from activitymart.streaming.runner import StreamSettings, append_to_table
from tests.records import MALFORMED_JSON, make_post, make_record
from tests.support import assert_matches_sql, assert_rows, write_folder, write_rows

NOON = datetime(2024, 7, 1, 12)
EXPECTED_SQL_BY_JOB = {
    "ingest_posts": sql.INGESTED_POSTS,
    "monitor_quality": sql.DAILY_RULE_COUNTS,
    "track_profiles": sql.CURRENT_PROFILES,
    "track_author_totals": sql.AUTHOR_TOTALS,
    "count_tags_in_windows": sql.SLIDING_TAG_COUNTS,
    "count_hourly_comments": sql.HOURLY_COMMENTS,
    "track_threads": sql.COMMENT_THREADS,
    "match_early_comments": sql.EARLY_COMMENTS,
}


@pytest.fixture
def stream_settings(tmp_path) -> StreamSettings:
    return StreamSettings(str(tmp_path / "stream"), state_partitions=2)


@pytest.fixture
def run_with_a_crash(spark, awkward_folder, tmp_path, stream_settings):
    """Stream the edge-case rows in two batches, simulating a crash between them.

    The first batch is written to the sink, but its checkpoint commit is deleted to force a replay.
    """

    def run(stream_name: str, *args):
        stream = STREAMS[stream_name]
        for batch_index in range(2):
            for commit_file in tmp_path.glob("stream/checkpoint/commits/*"):
                commit_file.unlink()
            for table in stream.reads:
                rows = pq.read_table(f"{awkward_folder}/{table}.parquet").to_pylist()
                write_rows(
                    tmp_path / table / f"{batch_index}.parquet",
                    table,
                    rows[batch_index::2],
                )
            input_dfs = [
                read_folder_stream(spark, str(tmp_path / table), table)
                for table in stream.reads
            ]
            result_df = stream.start(*input_dfs, stream_settings, *args).result()
        return result_df

    return run


@pytest.fixture
def deliver(spark, tmp_path, stream_settings):
    """Write one input file, run the stream on all available data and return its output table."""
    file_ids = count()

    def run(job, table: str, rows: list[dict]):
        write_rows(tmp_path / "inbox" / f"{next(file_ids)}.parquet", table, rows)
        return job(
            read_folder_stream(spark, str(tmp_path / "inbox"), table), stream_settings
        ).result()

    return run


def make_comment_burst(post_id: str, offset_hours: float, size: int = 1) -> list[dict]:
    event_time = NOON + timedelta(hours=offset_hours)
    return [
        dict(post_id=post_id, user_id=f"u{n}", comment_timestamp=event_time)
        for n in range(size)
    ]


@pytest.mark.parametrize("name", EXPECTED_SQL_BY_JOB)
def test_batch_replay_causes_no_data_loss_or_duplicates(
    run_with_a_crash, awkward_folder, name
):
    assert_matches_sql(
        run_with_a_crash(name), awkward_folder, EXPECTED_SQL_BY_JOB[name]
    )


def test_comment_load_is_idempotent_on_replay(
    spark, run_with_a_crash, awkward_folder, tmp_path
):
    warehouse = ParquetWarehouse(spark, str(tmp_path))
    copy_tables(spark, awkward_folder, warehouse)
    loaded_df = run_with_a_crash("load_comments", warehouse)
    appended_df = loaded_df.exceptAll(read_table(spark, awkward_folder, "wh_comment"))
    assert_matches_sql(
        appended_df.drop("comment_text"), awkward_folder, sql.NEW_COMMENT_KEYS
    )


def test_star_load_replay_does_not_duplicate_null_key_or_quarantined_rows(
    spark, run_with_a_crash, awkward_folder, tmp_path
):
    quarantine_df = run_with_a_crash(
        "load_star", ParquetWarehouse(spark, str(tmp_path))
    )
    corrupt_lines_sql = f"SELECT line_id, corrupt_text FROM ({LINE_STATUSES}) WHERE status <> 'accepted'"
    assert_matches_sql(
        quarantine_df.select("line_id", "corrupt_text"),
        awkward_folder,
        corrupt_lines_sql,
    )
    null_key_df = read_table(spark, str(tmp_path), "wh_post").filter("post_id is null")
    assert_matches_sql(
        null_key_df,
        awkward_folder,
        with_export_lines_cte(f"{POST_DIM} WHERE post_id IS NULL"),
    )


def test_author_totals_recover_from_failure_between_upserts(deliver, monkeypatch):
    def make_export(record_id: int, user_id: str, likes: int) -> list[dict]:
        post = make_post(reactions={"like": likes})
        return [
            make_record(post, user_id=user_id, record_id=record_id, exported_at=NOON)
        ]

    original_upsert = KeyedTable.upsert

    def fail_post_upsert(table, *args, **kwargs):
        if table.key == ["post_id"]:
            raise OSError("quota exceeded")
        original_upsert(table, *args, **kwargs)

    deliver(track_author_totals, "user_records", make_export(1, "u1", 9))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="quota"
    ):
        patch.setattr(KeyedTable, "upsert", fail_post_upsert)
        deliver(track_author_totals, "user_records", make_export(3, "u2", 4))
    totals_df = deliver(track_author_totals, "user_records", make_export(2, "u1", 100))
    assert_rows(totals_df, [("u2", 1, 4, 2, 1)])


def test_late_comment_merges_two_threads(deliver):
    assert (
        deliver(
            track_threads,
            "wh_comment",
            make_comment_burst("p", 0) + make_comment_burst("p", 1),
        ).count()
        == 2
    )
    merged_df = deliver(
        track_threads,
        "wh_comment",
        make_comment_burst("p", 0.5) + make_comment_burst("p", 0, size=2),
    )
    assert_rows(merged_df, [("p", NOON, NOON + timedelta(hours=1), 4)])


def test_alerts_once_per_spike_and_drops_late_or_implausible_comments(deliver, caplog):
    two_hour_spike = make_comment_burst("viral", 0, 9) + make_comment_burst(
        "viral", 1, 40
    )
    duplicate_rows = make_comment_burst("copied", 0) * 20
    future_rows = make_comment_burst("clock", 2_000_000, 20)
    deliver(
        alert_on_spikes, "wh_comment", two_hour_spike + duplicate_rows + future_rows
    )
    deliver(alert_on_spikes, "wh_comment", make_comment_burst("calm", 20, 7))
    late_rows = make_comment_burst("late", 5, 50)
    on_time_rows = make_comment_burst("next", 24, 8) + make_comment_burst("calm", 30)
    alerts_df = deliver(alert_on_spikes, "wh_comment", late_rows + on_time_rows)
    assert_rows(
        alerts_df, [("viral", NOON, 9, 2.0), ("next", NOON + timedelta(days=1), 8, 2.0)]
    )
    assert (
        "dropped 20 implausible rows" in caplog.text
        and "dropped 50 late rows" in caplog.text
    )


def test_replay_alerts_on_spike_in_final_hour(spark, tmp_path):
    folder = write_folder(
        tmp_path,
        wh_comment=make_comment_burst("early", 0, 50)
        + make_comment_burst("last", 48, 50),
    )
    alerts_df = stream_comment_spike_alerts(spark, folder)
    assert_rows(
        alerts_df,
        [("early", NOON, 50, 2.0), ("last", NOON + timedelta(days=2), 50, 2.0)],
    )


@pytest.mark.parametrize(
    "batches, texts, likes",
    [([[0, 1, 2, 3, 4]], ["first", "edited"], 7), ([[0, 2], [1, 3, 4]], ["first"], 3)],
)
def test_star_load_keeps_rows_from_first_batch_per_key(
    spark, deliver, tmp_path, batches, texts, likes
):
    versions = make_post(post_text="first"), make_post(
        post_text="edited", reactions={"like": 4}
    )
    payloads = [
        *(json.dumps(make_record(version)) for version in versions),
        *MALFORMED_JSON,
    ]
    job = partial(load_star, warehouse=ParquetWarehouse(spark, str(tmp_path)))
    for batch in batches:
        lines = [
            dict(line_id=line_id, exported_at=NOON, payload=payloads[line_id])
            for line_id in batch
        ]
        quarantine_df = deliver(job, "export_lines", lines)
    assert_rows(quarantine_df.select("corrupt_text"), zip(MALFORMED_JSON))
    posts_df, fact_df = read_tables(spark, str(tmp_path), "wh_post", "wh_engagement")
    assert_rows(posts_df.select("post_text"), zip(texts))
    assert_rows(fact_df.select("like_reaction_count"), [(likes,)])


def test_stream_creates_bucketed_catalog_table(spark, deliver):
    spark.sql("CREATE DATABASE streamed")
    job = partial(
        load_comments, warehouse=CatalogWarehouse(spark, "streamed", buckets=2)
    )
    assert deliver(job, "user_records", [make_record(make_post())]).count() == 1
    (ddl,) = spark.sql("SHOW CREATE TABLE streamed.wh_comment_loads").first()
    assert "CLUSTERED BY (comment_id)" in ddl


def test_replay_table_streams_all_files_in_batches(spark, tmp_path, stream_settings):
    user_ids = [f"u{i}" for i in range(7)]
    for user_id in user_ids:
        write_rows(
            tmp_path / "wh_user.parquet" / f"{user_id}.parquet",
            "wh_user",
            [{"user_id": user_id}],
        )
    stream = append_to_table(
        replay_table(spark, str(tmp_path), "wh_user"), stream_settings, "copy"
    )
    assert_rows(stream.result().select("user_id"), zip(user_ids))
    assert len(stream.table.loads()) == 3
