"""Check that each approximation is within its stated error bound of the exact result."""

from collections import defaultdict

from activitymart.functions.duckdb_sql import FACT_REACTIONS, label
from activitymart.plans.duckdb_sql import COMMENT_DIM, EXPORTED_POSTS
from activitymart.reports import estimates
from activitymart.reports.duckdb_sql import POST_SUMMARIES
from tests.records import make_post, make_record, create_records_df
from tests.support import create_df, query, collect_sorted_rows, settings


def test_monthly_and_overall_commenter_estimates_are_within_tolerance(spark, folder):
    exact_sql = f"""
        SELECT author_id, period, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest([strftime(comment_timestamp, '%Y-%m'), 'all']) AS period
              FROM wh_comment JOIN ({POST_SUMMARIES}) USING (post_id)
              WHERE user_id IS NOT NULL AND comment_timestamp IS NOT NULL)
        GROUP BY ALL"""
    expected = {
        row[:3]: row[3] for row in collect_sorted_rows(query(folder, exact_sql))
    }
    actual = {
        row[:3]: row[3]
        for row in collect_sorted_rows(
            estimates.approx_unique_commenters(spark, folder)
        )
    }
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[key] - exact) <= 0.05 * exact for key, exact in expected.items()
    )


def test_commenter_sketches_stay_small_and_merge_at_high_cardinality(spark):
    comments = spark.range(300_000).selectExpr(
        "'p' as post_id",
        "string(id % 100000) as user_id",
        "make_timestamp_ntz(2024, 1 + id div 60000, 1, 0, 0, 0) as comment_timestamp",
    )
    facts = create_df(spark, "wh_engagement", [{"post_id": "p", "user_id": "author"}])
    sketches = estimates.commenter_sketches(comments, facts)
    assert all(len(sketch) < 9000 for *_, sketch in collect_sorted_rows(sketches))
    overall = (
        estimates.estimate_commenters(sketches).filter("period_label = 'all'").first()
    )
    assert overall.comment_rows == 300_000 and abs(overall.commenters - 100_000) < 5000


def test_monthly_percentiles_are_observed_values_within_rank_error(spark, folder):
    exact_sql = f"""
        SELECT date_trunc('month', post_timestamp)::DATE, {FACT_REACTIONS}, no_post_shares,
               comments_count
        FROM wh_engagement WHERE post_timestamp IS NOT NULL"""
    values = defaultdict(list)
    for month, *counts in collect_sorted_rows(query(folder, exact_sql)):
        for metric, value in zip(("reactions", "shares", "comments"), counts):
            values[month, metric].append(value)

    actual = collect_sorted_rows(estimates.approx_engagement_quantiles(spark, folder))
    expected_keys = [
        (*key, percentile) for key in values for percentile in (50, 90, 99)
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected_keys)
    for month, metric, percentile, row_count, estimate in actual:
        observed, quantile = values[month, metric], percentile / 100
        assert row_count == len(observed) and estimate in observed
        assert (
            sum(value < estimate for value in observed)
            <= (quantile + 0.002) * row_count + 1
        )
        assert (
            sum(value <= estimate for value in observed)
            >= (quantile - 0.002) * row_count - 1
        )


def assert_heavy_tags(result, tag_counts: dict[str, int]) -> None:
    total = sum(tag_counts.values())
    rows = collect_sorted_rows(result)
    assert {tag for tag, count in tag_counts.items() if count >= 0.005 * total} <= {
        r[0] for r in rows
    }
    for tag, estimate, total_uses in rows:
        assert total_uses == total and tag_counts[tag] >= 0.003 * total
        assert abs(estimate - tag_counts[tag]) <= 0.001 * total


def test_frequent_tags_are_all_found_with_counts_within_tolerance(spark, folder):
    exact_sql = f"""
        SELECT {label("typed")} AS tag, count(*)
        FROM (SELECT unnest(post.tags) AS typed FROM ({EXPORTED_POSTS}))
        WHERE tag IS NOT NULL GROUP BY tag"""
    tag_counts = dict(collect_sorted_rows(query(folder, exact_sql)))
    assert_heavy_tags(estimates.approx_frequent_tags(spark, folder), tag_counts)


def test_frequent_tags_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    tag_expr = "case when id % 3 = 0 then 'hot' when id % 130 = 1 then 'near' else string(id) end as tag"
    tags = spark.range(200_000).selectExpr(tag_expr)
    records = tags.selectExpr("array(struct(array(tag) as tags)) as posts")
    assert_heavy_tags(
        estimates.estimate_frequent_tags(records),
        dict(collect_sorted_rows(tags.groupBy("tag").count())),
    )


def test_frequent_tags_handle_empty_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = estimates.estimate_frequent_tags(
            create_records_df(spark, make_record(make_post(tags=["Tea", "tea "])))
        )
        assert collect_sorted_rows(result) == [("tea", 2, 2)]


def test_comment_filter_has_no_false_negatives_and_few_false_positives(spark, folder):
    exact_sql = f"""
        SELECT comment_id, count(*), comment_id IN (SELECT comment_id FROM wh_comment)
        FROM ({COMMENT_DIM}) GROUP BY comment_id"""
    is_known = {
        row[:2]: row[2] for row in collect_sorted_rows(query(folder, exact_sql))
    }
    result_rows = collect_sorted_rows(
        estimates.approx_known_comment_filter(spark, folder)
    )
    might_contain = {row[:2]: row[2] for row in result_rows}
    assert might_contain.keys() == is_known.keys()
    assert all(might_contain[key] for key in is_known if is_known[key])
    false_positive_flags = [might_contain[key] for key in is_known if not is_known[key]]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5
