"""Recommend authors to each commenter based on their community and global popularity.

Users tend to comment within small communities, which are detected from the comment graph. An
author's score for a user is the sum of

- one vote per member of the user's community who comments on the author or is the author, and
- a popularity bonus proportional to the fraction of all commenters who comment on the author.

Scores therefore depend on the community rather than the user. There is one ranked list per
community, plus a global list ranked by the bonus alone. A user's best candidates are near the top
of these two lists, so the exact top-k needs no user-user or user-author cross join.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activitymart.graph.communities import find_initial_communities
from activitymart.graph.interactions import PAIR_COLUMNS, comment_edges
from activitymart.models.features import DEFAULT_CUTOFF, is_before
from activitymart.operators.concurrency import run_concurrently
from activitymart.operators.joins import lookup_join
from activitymart.operators.ordered import scan_in_order
from activitymart.operators.ranking import top_per_key
from activitymart.sources.scratch import materialize, materialize_with_metrics
from activitymart.sources.tables import read_tables

# Maximum popularity bonus, in votes, given to an author whom every commenter has commented on.
_FULL_BONUS = 10
_PAGE_SIZE = 16
# Salt tied scores into this many buckets to avoid skew, since most authors have one commenter.
_TIE_SLICES = 256

_COMMUNITY_LIST = "concat('circle of ', `group`)"
_GLOBAL_LIST = "'everybody'"


def _score_candidate_lists(
    edges: DataFrame, communities: DataFrame, num_commenters: int
) -> DataFrame:
    """Return ``list``, ``candidate`` and ``score`` for each community list and the global list."""
    bonus = F.count("*") * _FULL_BONUS / max(num_commenters, 1)
    bonuses = edges.groupBy("candidate").agg(bonus.alias("bonus"))
    comment_votes = lookup_join(edges, communities, ["node"]).select(
        "group", "candidate"
    )
    self_votes = communities.withColumnRenamed("node", "candidate")
    votes = comment_votes.unionByName(self_votes).groupBy("group", "candidate").count()
    community_scores = lookup_join(
        materialize(votes), bonuses, ["candidate"]
    ).selectExpr(f"{_COMMUNITY_LIST} as list", "candidate", "count + bonus as score")
    return community_scores.union(
        bonuses.selectExpr(_GLOBAL_LIST, "candidate", "bonus")
    )


def _paginate(candidate_lists: DataFrame) -> DataFrame:
    """Split each ``list`` into numbered pages of ``entries``, by descending score."""
    tier = F.expr(f"struct(-score, pmod(xxhash64(candidate), {_TIE_SLICES}))")
    tiered = candidate_lists.withColumns({"tier": tier, "one": F.lit(1)})
    ranked = scan_in_order(
        tiered, ["list"], ["tier", "candidate"], tier, totals={"rank": "one"}
    )
    by_page = ranked.groupBy("list", F.expr(f"rank div {_PAGE_SIZE}").alias("page"))
    return by_page.agg(F.collect_list(F.struct("candidate", "score")).alias("entries"))


def recommendations(
    comments: DataFrame,
    facts: DataFrame,
    cutoff: date = DEFAULT_CUTOFF,
    count: int = 10,
) -> DataFrame:
    """Return the top ``count`` authors each commenter had not commented on before ``cutoff``."""
    training = comment_edges(
        comments.filter(is_before("comment_timestamp", cutoff)), facts
    )
    weighted_edges = materialize(
        training.select(*PAIR_COLUMNS, "comments").toDF("node", "other", "weight")
    )
    edges = weighted_edges.selectExpr("node", "other as candidate")
    communities, (users, metrics) = run_concurrently(
        comments.sparkSession,
        lambda: find_initial_communities(weighted_edges),
        lambda: materialize_with_metrics(
            edges.groupBy("node").agg(F.count("*").alias("known"))
        ),
    )
    pages = materialize(
        _paginate(_score_candidate_lists(edges, communities, metrics["rows"]))
    )

    # Fetch enough pages to allow for excluding the user and authors they already commented on.
    required_pages = (
        users.join(communities, "node")
        .selectExpr(
            "node",
            "known",
            f"explode(array({_COMMUNITY_LIST}, {_GLOBAL_LIST})) as list",
        )
        .selectExpr(
            "*", f"explode(sequence(0, (known + {count}) div {_PAGE_SIZE})) as page"
        )
    )
    candidates = (
        lookup_join(required_pages, pages, ["list", "page"])
        .select("node", F.inline("entries"))
        .filter("node <> candidate")
        .groupBy("node", "candidate")
        .agg(F.max("score").alias("score"))
        .join(edges, ["node", "candidate"], "left_anti")
    )
    top_candidates = top_per_key(
        candidates, ["node"], [F.desc("score"), "candidate"], count
    )
    return top_candidates.selectExpr(
        "node as user_id", "place", "candidate as author_id", "score"
    )


def recommend_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend to each commenter ten authors they have not commented on yet."""
    return recommendations(*read_tables(spark, folder, "wh_comment", "wh_engagement"))
