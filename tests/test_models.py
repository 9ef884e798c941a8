"""Check that models score the right rows on any input and beat baselines on held-out sample data."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from activitymart.functions.duckdb_sql import FACT_REACTIONS, label
from activitymart.graph.communities import find_initial_communities
from activitymart.graph.duckdb_sql import INTERACTIONS
from activitymart.models import automation, forecasts, recommend, segments, tagging
from activitymart.schema import COUNT_COLUMNS, REACTION_COLUMNS
from activitymart.sources.tables import read_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_df,
    physical_plan,
    query,
    collect_sorted_rows,
)

CUTOFF = datetime(2024, 5, 1)
POST_FEATURES_SQL = f"""
SELECT post_id, min(post_timestamp) AS posted_at, max(no_post_shares) >= 10 AS widely_shared,
       ln(1 + greatest(max({FACT_REACTIONS}), 0)) AS actual
FROM wh_engagement GROUP BY post_id"""
TRAIN_POSTS_SQL = f"FROM ({POST_FEATURES_SQL}) WHERE posted_at < '{CUTOFF}'"
TEST_POSTS_SQL = f"FROM ({POST_FEATURES_SQL}) WHERE posted_at >= '{CUTOFF}'"


@pytest.fixture
def on_sample(folder, sample_folder) -> bool:
    return folder == sample_folder


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_reaction_forecasts_beat_training_mean_baseline(spark, folder, on_sample):
    result = forecasts.predict_post_reactions(spark, folder)
    assert_matches_sql(
        result.drop("predicted"), folder, f"SELECT post_id, actual {TEST_POSTS_SQL}"
    )
    actual, predicted = np.reshape(
        collect_sorted_rows(result.drop("post_id")), (-1, 2)
    ).T
    assert np.isfinite(predicted).all()
    if on_sample:
        ((train_mean,),) = collect_sorted_rows(
            query(folder, f"SELECT avg(actual) {TRAIN_POSTS_SQL}")
        )
        assert np.linalg.norm(actual - predicted) <= 0.8 * np.linalg.norm(
            actual - train_mean
        )


def test_sharing_forecasts_rank_widely_shared_posts_first(spark, folder, on_sample):
    expected_sql = f"""
        SELECT post_id, (SELECT count(DISTINCT (user_id, comment_timestamp)) FROM wh_comment
                         WHERE wh_comment.post_id = new.post_id AND comment_timestamp
                             BETWEEN posted_at AND posted_at + INTERVAL 1 HOUR) AS early_comments,
               widely_shared
        FROM ({TEST_POSTS_SQL}) AS new"""
    result = forecasts.predict_widely_shared(spark, folder)
    assert_matches_sql(result.drop("probability"), folder, expected_sql)
    probs_by_label = group_by_key(
        collect_sorted_rows(result.select("widely_shared", "probability"))
    )
    assert all(0 <= prob <= 1 for prob in probs_by_label[True] + probs_by_label[False])
    if on_sample:
        assert (
            np.greater.outer(probs_by_label[True], probs_by_label[False]).mean() >= 0.8
        )


@pytest.mark.parametrize(
    "forecast, other_table",
    [
        (forecasts.forecast_reactions, "wh_post"),
        (forecasts.forecast_sharing, "wh_comment"),
    ],
)
def test_forecasts_have_no_target_leakage(spark, sample_folder, forecast, other_table):
    facts, other_df = read_tables(spark, sample_folder, "wh_engagement", other_table)
    expected = {
        row[0]: row[-1] for row in collect_sorted_rows(forecast(facts, other_df))
    }
    is_test_post = facts.post_id.isin(list(expected))
    perturbed_counts = {
        name: F.when(is_test_post, 99).otherwise(facts[name]) for name in COUNT_COLUMNS
    }
    actual = {
        row[0]: row[-1]
        for row in collect_sorted_rows(
            forecast(facts.withColumns(perturbed_counts), other_df)
        )
    }
    assert actual == pytest.approx(expected)


def test_segments_cluster_authors_by_reaction_proportions(spark, folder, on_sample):
    sums_sql = ", ".join(
        f"sum(greatest({column}, 0))::BIGINT" for column in REACTION_COLUMNS
    )
    totals = collect_sorted_rows(
        query(folder, f"SELECT user_id, [{sums_sql}] FROM wh_engagement GROUP BY ALL")
    )
    expected = [
        (user, sum(counts), *(n / sum(counts) for n in counts))
        for user, counts in totals
        if sum(counts)
    ]
    result = segments.segment_authors(spark, folder)
    assert_rows(result.drop("segment"), expected)

    def compute_inertia(features: list) -> float:
        return np.var(features, axis=0).sum() * len(features)

    clusters = group_by_key((row[-1], row[2:-1]) for row in collect_sorted_rows(result))
    assert clusters.keys() <= {0, 1, 2, 3}
    if on_sample:
        assert len(clusters) == 4
        assert sum(map(compute_inertia, clusters.values())) <= 0.2 * compute_inertia(
            [row[2:] for row in expected]
        )


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark):
    zero_counts = dict.fromkeys(COUNT_COLUMNS, 0)
    reactions = {"a": {"like_reaction_count": 1}, "b": {"like_reaction_count": 5}}
    reactions["c"] = {"sad_reaction_count": 2}
    facts = [
        {"user_id": user, **zero_counts, **counts} for user, counts in reactions.items()
    ]
    result = segments.author_segments(create_df(spark, "wh_engagement", facts))
    segment_by_user = dict(collect_sorted_rows(result.select("user_id", "segment")))
    assert segment_by_user["a"] == segment_by_user["b"] != segment_by_user["c"]


def test_recommendations_are_top_scoring_unseen_authors(spark, folder, on_sample):
    weights, test_pairs = Counter(), set()
    for user, author, _, timestamp in collect_sorted_rows(query(folder, INTERACTIONS)):
        if timestamp and timestamp < CUTOFF:
            weights[user, author] += 1
        elif timestamp:
            test_pairs.add((user, author))
    seen_by_user = group_by_key(weights)
    audience = Counter(author for _, author in weights)
    edges = [(*pair, weight) for pair, weight in weights.items()]
    edges = spark.createDataFrame(edges, "node string, other string, weight long")
    communities = dict(collect_sorted_rows(find_initial_communities(edges)))
    votes = Counter(
        (communities[user], author)
        for user, author in [*weights, *zip(communities, communities)]
    )

    def score(user: str, author: str) -> float:
        return votes[communities[user], author] + 10 * audience[author] / len(
            seen_by_user
        )

    result = sorted(collect_sorted_rows(recommend.recommend_authors(spark, folder)))
    recommendations = group_by_key((user, rest) for user, *rest in result)
    assert recommendations.keys() <= seen_by_user.keys()
    hits = baseline_hits = 0
    for user in seen_by_user:
        candidates = sorted(
            audience.keys() - {user, *seen_by_user[user]},
            key=lambda a: (-audience[a], a),
        )
        top_scores = sorted(
            (score(user, author) for author in candidates), reverse=True
        )[:10]
        authors = [author for _, author, _ in recommendations[user]]
        assert [rank for rank, _, _ in recommendations[user]] == list(
            range(1, len(top_scores) + 1)
        )
        assert [
            actual_score for _, _, actual_score in recommendations[user]
        ] == pytest.approx(top_scores)
        assert [score(user, author) for author in authors] == pytest.approx(top_scores)
        assert len(set(authors) & set(candidates)) == len(top_scores)
        hits += any((user, author) in test_pairs for author in authors)
        baseline_hits += any((user, author) in test_pairs for author in candidates[:10])
    if on_sample:
        assert hits >= 1.5 * baseline_hits


def test_suggested_tags_depend_on_text_and_beat_popularity_baseline(
    spark, folder, on_sample
):
    def get_post_texts(posts_sql: str) -> dict[str, str]:
        min_text_sql = f"""
            SELECT post_id, min(post_text) FROM wh_post JOIN ({posts_sql}) USING (post_id)
            WHERE post_text IS NOT NULL GROUP BY post_id"""
        return dict(collect_sorted_rows(query(folder, min_text_sql)))

    tags_sql = f"""
        SELECT DISTINCT post_id, {label("typed")} AS tag
        FROM (SELECT post_id, unnest(post_tags) AS typed FROM wh_post) WHERE tag IS NOT NULL"""
    tags = group_by_key(collect_sorted_rows(query(folder, tags_sql)))
    test_texts = get_post_texts(TEST_POSTS_SQL)
    train_tag_counts = Counter(
        tag for post_id in get_post_texts(TRAIN_POSTS_SQL) for tag in tags[post_id]
    )

    result = sorted(collect_sorted_rows(tagging.suggest_post_tags(spark, folder)))
    suggestions = group_by_key((post_id, tag) for post_id, _, tag in result)
    suggestions_by_text = {
        test_texts[post_id]: predicted for post_id, predicted in suggestions.items()
    }
    assert suggestions.keys() == test_texts.keys()
    for post_id, predicted in suggestions.items():
        assert (
            len(train_tag_counts.keys() & predicted)
            == len(predicted)
            == min(3, len(train_tag_counts))
        )
        assert predicted == suggestions_by_text[test_texts[post_id]]
    if on_sample:
        top_tags = {tag for tag, _ in train_tag_counts.most_common(3)}
        hits = sum(
            bool(set(suggestions[post_id]) & set(tags[post_id]))
            for post_id in test_texts
        )
        assert hits >= 2 * sum(
            bool(top_tags & set(tags[post_id])) for post_id in test_texts
        )


def test_word_weights_use_broadcast_join_to_avoid_skew(spark, as_if_large):
    posts = spark.range(400).selectExpr(
        "string(id) as post_id", "concat('t', id div 2) as tag"
    )
    weights = tagging.fit_word_weights(
        posts.selectExpr("post_id", "'the ' || tag as post_text"), posts
    )
    assert "BroadcastHashJoin" in physical_plan(weights)
    assert_rows(weights, [(f"t{i}", f"t{i}", 81_633) for i in range(200)])


def test_every_commenter_gets_a_finite_automation_score(spark, folder):
    scores = dict(
        collect_sorted_rows(
            automation.flag_automated_commenters(spark, folder)["user_id", "score"]
        )
    )
    commenters_sql = "SELECT DISTINCT user_id FROM wh_comment WHERE user_id IS NOT NULL"
    assert_rows(query(folder, commenters_sql), zip(scores))
    assert all(map(math.isfinite, scores.values()))


def test_flags_synthetic_bot_but_not_equally_active_human(spark, sample_folder):
    comments, facts = read_tables(spark, sample_folder, "wh_comment", "wh_engagement")
    post_ids = [
        post_id
        for (post_id,) in collect_sorted_rows(facts.select("post_id").distinct())
    ][:80]
    # Both accounts and their comments are synthetic test data.
    profiles = {
        "bot": ("buy now", timedelta(seconds=4)),
        "person": ("reply {}", timedelta(hours=7)),
    }
    synthetic_comments = [
        {
            "post_id": post_id,
            "user_id": user,
            "comment_text": template.format(i),
            "comment_timestamp": CUTOFF + i * interval,
        }
        for user, (template, interval) in profiles.items()
        for i, post_id in enumerate(post_ids)
    ]
    comments = comments.union(create_df(spark, "wh_comment", synthetic_comments))
    scores = automation.automation_scores(comments, facts)
    flagged = {
        user
        for (user,) in collect_sorted_rows(scores.filter("automated").select("user_id"))
    }
    assert "bot" in flagged and "person" not in flagged and len(flagged) <= 3
