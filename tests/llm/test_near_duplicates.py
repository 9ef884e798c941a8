"""Test SetSketch properties, and near-duplicate detection against a brute-force reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from activitymart.llm import linking, setsketch
from activitymart.llm.duckdb_sql import NEAR_DUPLICATE_COMPONENTS
from activitymart.llm.linking import Comparison, Tiling, link_groups, spanning_edges
from activitymart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicate_documents,
)
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    create_documents_df,
    make_edge_case_rows,
    prose,
    read_rows,
    table,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_rows


def expected_component_labels(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def brute_force_near_duplicates(
    rows, shingle_size: int, threshold: Fraction
) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append({b" ".join(words[i : i + shingle_size]) for i in starts})

    def is_similar(first: set, second: set) -> bool:
        overlap = len(first & second)
        return (
            overlap > 0
            and Fraction(overlap, len(first) + len(second) - overlap) >= threshold
        )

    pairs = combinations(range(len(rows)), 2)
    labels = expected_component_labels(
        len(rows),
        ((a, b) for a, b in pairs if is_similar(shingle_sets[a], shingle_sets[b])),
    )
    expected = []
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        member_ids = [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        component_id = min(member_ids, default=None)
        expected.append(
            (
                doc_id,
                len(shingles),
                component_id,
                bool(member_ids) and doc_id == component_id,
            )
        )
    return expected


def apply_random_edits(original: list[str], seed: int, num_edits: int) -> list[str]:
    rng, edited = random.Random(seed), list(original)
    for i in rng.sample(range(len(original)), num_edits):
        edited[i] = f"edit{seed}"
    return edited


def hash_range(start: int, end: int) -> np.ndarray:
    return setsketch.mix_hash64(np.arange(start, end, dtype=np.uint64))


@pytest.mark.parametrize("size", [2, 40, 20_000])
def test_merged_sketches_equal_sketch_of_union(size):
    sketches = map(
        setsketch.sketch, [hash_range(0, size // 2 + 1), hash_range(size // 2, size)]
    )
    assert (setsketch.merge(*sketches) == setsketch.sketch(hash_range(0, size))).all()


@pytest.mark.parametrize(
    "only_first, both, only_second", [(5, 85, 10), (0, 50, 50), (90, 20, 90)]
)
def test_joint_estimate_maximizes_likelihood_and_is_unbiased(
    only_first, both, only_second
):
    union_size = only_first + both + only_second
    estimates = []
    size_ratio = (only_first + both) / (union_size + both)
    grid = np.linspace(
        1e-6, min(size_ratio / (1 - size_ratio), (1 - size_ratio) / size_ratio), 2000
    )
    for start in range(0, 200 * union_size, union_size):
        first = setsketch.sketch(hash_range(start, start + only_first + both))
        second = setsketch.sketch(hash_range(start + only_first, start + union_size))
        sketch_stats = (first > second).sum(), (first < second).sum(), size_ratio
        estimates.append(setsketch.estimate_similarity(*sketch_stats))
        grid_mle = grid[np.argmax(setsketch.log_likelihood(grid, *sketch_stats))]
        assert estimates[-1] == pytest.approx(grid_mle, abs=2e-3)
        assert setsketch.may_reach(both / union_size, *sketch_stats, 1e-5)
        assert not setsketch.may_reach(0.99, *sketch_stats, 1e-5)
    assert np.mean(estimates) == pytest.approx(both / union_size, abs=0.006)


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_spanning_edges_point_to_smallest_node_in_component(edges):
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    labels = enumerate(expected_component_labels(20, edges))
    assert_rows(
        spanning_edges(*endpoints.T),
        [(node, label) for node, label in labels if node != label],
    )


def test_large_groups_preserve_connectivity_with_bounded_tile_size(spark):
    def is_similar(left, right):
        assert max(len(left), len(right)) < 60
        return abs(left["value"].to_numpy()[:, None] - right["value"].to_numpy()) <= 1

    # A large clique, a chain connected to it, a separate chain, and isolated nodes.
    values = [0] * 300 + [*range(1, 20), *range(50, 70), *range(100, 200, 5)]
    nodes_df = table(spark, "node long, value long", enumerate(values))
    members_df = nodes_df.selectExpr("0L as `group`", "node", "8 as bytes")
    candidates_df = nodes_df.filter("value < 150").selectExpr(
        "node", "value % 2 = 0 as can_lead"
    )
    comparison = Comparison(
        nodes_df, is_similar, nodes_df.toDF("node", "weight"), lambda _: candidates_df
    )
    assert_rows(
        link_groups(members_df, comparison, Tiling(first_nodes=20, second_nodes=20)),
        [
            (node, 0 if value < 50 else 319)
            for node, value in enumerate(values)
            if value < 100
        ],
    )


def test_components_match_brute_force_on_edge_cases_and_large_clusters(
    spark, as_if_large
):
    original = generate_words(1, 120)
    chain = [generate_words(2, 120)]
    for seed in range(12):
        chain.append(apply_random_edits(chain[-1], seed, 3))
    cluster = [apply_random_edits(original, seed, seed % 6) for seed in range(120)]
    # 17 of 20 shingles is exactly the 85% threshold; 16 of 19 is just below it.
    threshold_cases = [
        generate_words(3, 22),
        generate_words(3, 19),
        generate_words(4, 21),
        generate_words(4, 18),
    ]
    long_pair = [
        generate_words(5, 50_000),
        apply_random_edits(generate_words(5, 50_000), 1, 1000),
    ]
    texts = [
        " ".join(words) for words in (*cluster, *chain, *threshold_cases, *long_pair)
    ]
    normalization_cases = [
        "\n".join(original).upper(),
        "ONE ",
        "two words",
        "Two\tWords",
        "É",
        "é",
    ]
    rows = make_edge_case_rows([*texts, *normalization_cases])
    docs = with_conflicting_columns(create_documents_df(spark, rows), "kept")
    result_df = find_near_duplicates(docs, SimilarityConfig(3, 0.85), Tiling(16, 32))
    assert_rows(result_df, brute_force_near_duplicates(rows, 3, Fraction(85, 100)))


def test_near_copies_and_templated_pages_scale_linearly(spark, monkeypatch):
    assignment_counts = []

    def spy_link_tiles(assignments_df, comparison, link_tiles=linking._link_tiles):
        assignment_counts.append(assignments_df.count())
        return link_tiles(assignments_df, comparison)

    monkeypatch.setattr(linking, "_link_tiles", spy_link_tiles)
    # Within each group, any two documents are 82% similar, and each is 90% similar to the prefix.
    copies = [
        (doc_id, f"{prose(1, 182)} {prose(doc_id, 20)}") for doc_id in range(10, 410)
    ]
    pages = [
        (doc_id, f"{prose(2, 182)} {prose(doc_id, 20)}") for doc_id in range(1000, 1400)
    ]
    docs = create_documents_df(spark, [*copies, (500, prose(1, 182)), *pages])
    result_df = find_near_duplicates(docs, SimilarityConfig(3, 0.85), Tiling(32, 32))
    assert_rows(
        result_df.select("doc_id", "component_id"),
        [
            (500, 10),
            *((doc_id, 10) for doc_id, _ in copies),
            *((doc_id, doc_id) for doc_id, _ in pages),
        ],
    )
    assert assignment_counts[-1] < 2 * len(pages)


def test_keeps_exactly_one_row_per_component(spark):
    text = prose(1, 200)
    similar_text = " ".join(apply_random_edits(generate_words(1, 200), 1, 2))
    other_text = prose(2)
    expected_rows = [
        (3, text),
        (3, other_text),
        (None, prose(3)),
        (8, None),
        (8, None),
        (9, " "),
    ]
    duplicate_rows = [
        (3, text),
        (4, text),
        (5, similar_text),
        (None, similar_text),
        (None, prose(3)),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*duplicate_rows, *expected_rows])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), expected_rows)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_sample_matches_brute_force(spark, sample_folder):
    rows = read_rows(sample_folder, "documents", "doc_id", "text")
    result_df = near_duplicate_documents(spark, sample_folder)
    assert_rows(result_df, brute_force_near_duplicates(rows, 3, Fraction(85, 100)))
    assert_matches_corpus_sql(result_df, sample_folder, NEAR_DUPLICATE_COMPONENTS)
