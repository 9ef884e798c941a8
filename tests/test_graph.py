"""Test the graph jobs against SQL and pure Python reference implementations."""

from collections import Counter, defaultdict

from activitymart.graph import duckdb_sql as sql
from activitymart.graph.communities import find_communities, user_communities
from activitymart.graph.components import (
    EDGES_PER_TASK,
    connected_components,
    interaction_components,
    linked_accounts,
)
from activitymart.graph.influence import user_influence_rank
from activitymart.graph.interactions import audience_overlap, interaction_edges
from activitymart.graph.reach import reach_from_top_author, shortest_paths
from tests.support import (
    assert_matches_sql,
    assert_rows,
    query,
    collect_sorted_rows,
    settings,
)


def weighted_edges(folder: str) -> dict[tuple[str, str], int]:
    return {
        (row[0], row[1]): row[2]
        for row in collect_sorted_rows(query(folder, sql.COMMENT_EDGES))
    }


def find_connected_components(edges) -> dict[str, set]:
    component_by_node = {}
    for left, right in edges:
        merged = component_by_node.get(left, {left}) | component_by_node.get(
            right, {right}
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def to_component_rows(component_by_node: dict[str, set]) -> list[tuple]:
    return [
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    ]


def modularity(
    edges: dict[tuple[str, str], int], community_by_node: dict[str, str]
) -> float:
    total_weight = sum(edges.values())
    internal_weight = 0
    strengths = Counter()
    for (left, right), weight in edges.items():
        internal_weight += weight * (
            community_by_node[left] == community_by_node[right]
        )
        strengths[community_by_node[left]] += weight
        strengths[community_by_node[right]] += weight
    return internal_weight / total_weight - sum(
        (s / (2 * total_weight)) ** 2 for s in strengths.values()
    )


def test_edges_match_sql(spark, folder):
    assert_matches_sql(interaction_edges(spark, folder), folder, sql.COMMENT_EDGES)


def test_audience_overlap_matches_sql(spark, folder):
    assert_matches_sql(audience_overlap(spark, folder), folder, sql.SIMILAR_AUTHORS)


def test_influence_matches_twenty_pagerank_iterations(spark, folder):
    edges = weighted_edges(folder)
    users = {user for pair in edges for user in pair}
    out_weights = Counter()
    for (commenter, _), weight in edges.items():
        out_weights[commenter] += weight
    scores = {user: 1 / len(users) for user in users}
    for _ in range(20):
        dangling_mass = sum(
            score for user, score in scores.items() if not out_weights[user]
        )
        contributions = {user: dangling_mass / len(users) for user in users}
        for (commenter, author), weight in edges.items():
            contributions[author] += scores[commenter] * weight / out_weights[commenter]
        scores = {
            user: 0.15 / len(users) + 0.85 * contributions[user] for user in users
        }

    in_degrees = Counter(author for _, author in edges)
    expected = [(user, scores[user], in_degrees[user]) for user in users]
    assert_rows(user_influence_rank(spark, folder), expected)


def test_components_match_reference_implementation(spark, folder):
    expected = to_component_rows(find_connected_components(weighted_edges(folder)))
    assert_rows(interaction_components(spark, folder), expected)


def test_components_handle_long_chains_and_star_graphs(spark):
    chain = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(400)]
    star = [("hub", f"s{i}") for i in range(300)]
    edges = chain + star + [("x", "y"), ("y", "x"), ("alone", "alone")]
    edges_df = spark.createDataFrame(edges, "node string, other string")
    for edges_per_task in "0", "200", "100000":
        with settings(spark, {EDGES_PER_TASK: edges_per_task}):
            assert_rows(
                connected_components(edges_df),
                to_component_rows(find_connected_components(edges)),
            )


def test_accounts_are_linked_by_matching_email_or_username(spark, folder):
    accounts = collect_sorted_rows(
        query(folder, "SELECT user_id, email, username FROM wh_user")
    )
    accounts = [
        (user, *((value or "").strip(" ").lower() for value in values))
        for user, *values in accounts
        if user is not None
    ]
    edges = [
        (left[0], right[0])
        for left in accounts
        for right in accounts
        if left[0] == right[0] or any(a and a == b for a, b in zip(left[1:], right[1:]))
    ]
    assert_rows(
        linked_accounts(spark, folder),
        to_component_rows(find_connected_components(edges)),
    )


def test_reach_matches_breadth_first_search_from_top_author(spark, folder):
    audience = defaultdict(set)
    for commenter, author in weighted_edges(folder):
        audience[author].add(commenter)
    frontier = sorted(audience, key=lambda author: (-len(audience[author]), author))[:1]
    visited = {user: (0, None) for user in frontier}
    while frontier:
        next_frontier = {}
        for author in sorted(frontier):
            for user in audience[author] - visited.keys():
                next_frontier.setdefault(user, (visited[author][0] + 1, author))
        visited.update(next_frontier)
        frontier = list(next_frontier)

    expected = [(user, *path) for user, path in visited.items()]
    assert_rows(reach_from_top_author(spark, folder), expected)


def test_shortest_paths_continues_after_pruning_without_revisiting_nodes(spark):
    cycle = [(node, (node + 1) % 13) for node in range(13)]
    edges_df = spark.createDataFrame(
        cycle + [(7, 2), (11, 10), (20, 3)], "node int, target int"
    )
    result = shortest_paths(edges_df, spark.createDataFrame([(0,)], "node int"))
    assert_rows(
        result, [(0, 0, None)] + [(node, node, node - 1) for node in range(1, 13)]
    )


def test_communities_have_valid_labels_strengths_and_connectivity(
    spark, folder, sample_folder
):
    edges = weighted_edges(folder)
    actual = collect_sorted_rows(user_communities(spark, folder))
    community_by_user = {user: label for user, _, label in actual}
    component_by_user = find_connected_components(edges)

    assert sorted(user for user, _, _ in actual) == sorted(component_by_user)
    for user, strength, label in actual:
        assert strength == sum(weight for pair, weight in edges.items() if user in pair)
        assert (
            label <= user
            and community_by_user[label] == label
            and label in component_by_user[user]
        )
    if folder == sample_folder:
        assert modularity(edges, community_by_user) > 0.55


def test_community_detection_finds_cliques_regardless_of_partitioning(spark):
    cliques = [
        (f"{clique}{a}", f"{clique}{b}", 2)
        for clique in "abcd"
        for a in range(6)
        for b in range(a)
    ]
    bridges = [("a0", "b1", 1), ("b2", "c3", 1), ("c4", "d5", 1)]
    edges_df = spark.createDataFrame(
        cliques + bridges, "node string, other string, weight long"
    )
    expected = [
        (f"{clique}{member}", f"{clique}0") for clique in "abcd" for member in range(6)
    ]
    for num_partitions in (1, 7):
        assert_rows(
            find_communities(edges_df.repartition(num_partitions)).drop("strength"),
            expected,
        )
