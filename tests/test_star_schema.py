"""Test the five star schema tables and their checks on small inputs with hand-computed results."""

from datetime import date

import pytest
from activitymart.plans.dimensions import (
    comment_dim,
    latest_user_dim,
    post_dim,
    user_dim,
)
from activitymart.plans.fact import engagement_fact, reaction_fact
from activitymart.plans.flatten import unnest_posts
from activitymart.plans.legacy import build_legacy_fact
from activitymart.plans.transform import build_table, transform
from activitymart.schema import CALENDAR, COMMENT, STAR_TABLES
from tests.records import (
    COMMENTED_AT,
    POSTED_AT,
    SIGNED_UP_AT,
    make_comment,
    make_post,
    make_record,
    create_records_df,
)
from tests.support import assert_rows, create_df, collect_sorted_rows


def test_user_without_posts_appears_only_in_user_dim(spark):
    records_df = create_records_df(
        spark, make_record(), make_record(user_id="u2", posts=None)
    )
    flattened_df = unnest_posts(
        records_df, "user_id", "post_number", "post_id", keep_postless=True
    )
    assert_rows(flattened_df, [("u1", 0, None), ("u2", 0, None)])
    assert [build_table(records_df, table).count() for table in STAR_TABLES] == [
        2,
        0,
        0,
        0,
        0,
    ]


def test_user_dim_keeps_distinct_profiles_and_latest_user_dim_keeps_latest(spark):
    records_df = create_records_df(
        spark, *(make_record(age=age) for age in ("30", " 30", "abc", "27.5", "-1"))
    )
    assert_rows(user_dim(records_df).select("age"), [(30,), (None,), (-1,)])
    assert_rows(latest_user_dim(records_df).select("user_id", "age"), [("u1", -1)])


def test_post_dim_keeps_duplicates_and_drops_only_all_null_rows(spark):
    records_df = create_records_df(
        spark, make_record(make_post(), make_post(), None, {"shares": 1}, {"tags": []})
    )
    complete_row = ("p1", "hello", "harbour", ["tea", "rain"])
    assert_rows(
        post_dim(records_df), [complete_row, complete_row, (None, None, None, [])]
    )


def test_comment_dim_preserves_delimiters_and_keeps_id_across_edits(spark):
    texts = ["nice, one", "a },b $ [c] k=v\n"]
    records_df = create_records_df(
        spark,
        make_record(make_post(comments=[make_comment(comment=text) for text in texts])),
    )
    comments_df = comment_dim(records_df)
    assert_rows(
        comments_df.drop("comment_id"),
        [("p1", text, "u2", COMMENTED_AT) for text in texts],
    )
    assert comments_df.select("comment_id").distinct().count() == 1


def test_calendar_deduplicates_timestamps_and_keeps_one_null_row(spark):
    raw_timestamps = ["2024-09-01T23:30:00-02:00", "2024-09-02 01:30:00", "soon", None]
    posts = [
        make_post(timestamp=text, comments=[make_comment(timestamp=text)])
        for text in raw_timestamps
    ]
    calendar_df = build_table(
        create_records_df(spark, make_record(*posts, date_created=None)), CALENDAR
    )
    expected_row = (date(2024, 9, 2), 2024, 9, 2, 2, "September", 3, 1, 30)
    assert_rows(calendar_df.drop("datetime"), [expected_row, (None,) * 9])


def test_engagement_fact_defaults_missing_counts_to_zero_and_ignores_unknown_reactions(
    spark,
):
    sparse_post = make_post(
        shares=None, tags=None, comments=[], reactions={"sad": -2, "Like": 4, "care": 1}
    )
    expected = ("p1", "u1", POSTED_AT, SIGNED_UP_AT, 0, 0, 0, 0, 0, -2, 0, 0, 0)
    assert_rows(
        engagement_fact(create_records_df(spark, make_record(sparse_post))), [expected]
    )


@pytest.mark.parametrize(
    "other_export, expected",
    [
        ({"reactions": {"love": 1, "like": 3}}, [(3, 1)]),
        ({"reactions": {"like": 4}}, [(7, 1)]),
        ({"comments": [make_comment(user_id="u3"), None]}, [(3, 3)]),
        (
            {"comments": [], "reactions": {"like": 3, "love": 1, "sad": 0}},
            [(3, 1), (3, 0)],
        ),
        ({"tags": ["rain", "tea"]}, [(3, 1), (3, 1)]),
    ],
    ids=["repeat", "more reactions", "next page", "zero is not missing", "other tags"],
)
def test_engagement_fact_handles_two_exports_of_same_post(
    spark, other_export, expected
):
    first_export = make_post(reactions={"like": 3, "love": 1})
    fact_df = engagement_fact(
        create_records_df(
            spark, make_record(first_export), make_record(first_export | other_export)
        )
    )
    assert_rows(fact_df.select("like_reaction_count", "comments_count"), expected)


def test_engagement_fact_includes_unengaged_posts_only_when_requested(spark):
    unengaged_posts = [
        make_post(post_id="a", reactions={}),
        make_post(post_id="b", reactions=None),
        make_post(post_id="c", comments=None),
    ]
    records_df = create_records_df(
        spark,
        make_record(*unengaged_posts, make_post(post_id=None)),
        make_record(make_post(), user_id=None),
    )
    assert engagement_fact(records_df).isEmpty()
    fact_df = engagement_fact(records_df, keep_unengaged=True)
    counts_df = fact_df.select("post_id", "like_reaction_count", "comments_count")
    assert_rows(counts_df, [("a", 0, 1), ("b", 0, 1), ("c", 3, 0)])


def test_legacy_fact_includes_unengaged_posts_only_when_requested(spark):
    unengaged_post = {
        "post_id": "p1",
        "user_id": "u1",
        "post_reaction": "{}",
        "post_comments": "NULL",
    }
    legacy_df = create_df(spark, "legacy_posts", [unengaged_post])
    assert build_legacy_fact(legacy_df).isEmpty()
    assert_rows(
        build_legacy_fact(legacy_df, keep_unengaged=True),
        [("p1", "u1", None, None, *[0] * 9)],
    )


def test_custom_reaction_kinds_are_available_as_columns_or_rows(spark):
    records_df = create_records_df(
        spark, make_record(make_post(reactions={"care": 2, "like": None}))
    )
    assert_rows(
        engagement_fact(records_df, kinds=["care"]).select("care_reaction_count"),
        [(2,)],
    )
    assert_rows(
        reaction_fact(records_df).select("kind", "reaction_count"),
        [("care", 2), ("like", 0)],
    )


def test_transform_writes_requested_file_count_and_overwrites_output(spark, tmp_path):
    comments = [make_comment(user_id=f"u{i}") for i in range(30)]
    records_df = create_records_df(spark, make_record(make_post(comments=comments)))
    output_tables = transform(records_df, str(tmp_path), files=3)
    assert_rows(output_tables[COMMENT], collect_sorted_rows(comment_dim(records_df)))
    assert len(list(tmp_path.glob("comment/*.parquet"))) == 3

    transform(create_records_df(spark), str(tmp_path))
    for table in STAR_TABLES:
        output_df = spark.read.parquet(str(tmp_path / table.name))
        assert output_df.schema == table.schema and output_df.isEmpty()
