"""Test multi-index nearest neighbour search against a brute-force reference."""

import math

import numpy as np

from activitymart.llm.multi_index import Codebooks
from activitymart.llm.neighbours import MultiIndex, nearest_embeddings
from tests.llm.corpus import read_rows, table, with_conflicting_columns
from tests.support import assert_rows, collect_sorted_rows


def brute_force_neighbours(rows, queries, k: int) -> list[tuple]:
    ids = [vec_id for vec_id, _ in rows]
    vectors = np.array([vector for _, vector in rows], np.float32).astype(np.float64)
    expected = []
    for query in queries:
        query_index = rows.index(query)
        scores = np.cumsum(vectors * vectors[query_index], axis=1)[:, -1]
        ranked = sorted(
            (-scores[i], ids[i]) for i in range(len(rows)) if i != query_index
        )
        for rank, (score, vec_id) in enumerate(ranked[:k], start=1):
            expected.append((query[0], rank, vec_id, float(-score)))
    return expected


def compute_recall(actual, expected) -> float:
    pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    return np.mean([(query_id, vec_id) in pairs for query_id, _, vec_id, _ in expected])


def test_traversal_visits_each_cell_once_in_ascending_distance_order():
    rng = np.random.default_rng(1)
    codebooks = Codebooks.fit(rng.normal(size=(200, 7)), 9)
    query = rng.normal(size=7)
    products = (codebooks.first @ query[:4])[:, None] + codebooks.second @ query[4:]
    assert list(codebooks.traverse(query)) == list(np.argsort(-products, axis=None))


def test_exhaustive_search_is_exact_with_ties_and_invalid_rows(spark, as_if_large):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 5)) * rng.uniform(0.1, 5, size=(300, 1))).tolist()
    valid_rows = [*enumerate(vectors + [vectors[0]] * 150), (7, vectors[8])]
    invalid_vectors = [
        None,
        [],
        [0] * 5,
        [1] * 4,
        *([1, 1, 1, 1, x] for x in (None, math.nan, math.inf)),
    ]
    rows = [
        *valid_rows,
        valid_rows[10],
        (None, vectors[1]),
        *zip(range(1000, 2000, 10), invalid_vectors),
    ]
    embeddings = with_conflicting_columns(
        table(spark, "embeddings", rows), "score", "fingerprint"
    )
    neighbours = MultiIndex(embeddings, sample_size=100, shard_entries=40).search(
        embeddings.filter("vec_id % 10 = 0"), 20, recall=1
    )
    assert_rows(
        neighbours,
        brute_force_neighbours(
            valid_rows, [row for row in valid_rows if row[0] % 10 == 0], 20
        ),
    )


def test_clustered_vectors_reach_target_recall_with_small_scan_fraction(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(60, 16))[rng.integers(60, size=6000)]
    vectors += rng.normal(scale=0.2, size=vectors.shape)
    assert Codebooks.fit(vectors, 20).share_for_recall(vectors, 10, 0.97) < 0.2

    rows = list(enumerate(vectors.tolist()))
    embeddings = table(spark, "embeddings", rows)
    index = MultiIndex(embeddings, sample_size=2000, shard_entries=500)
    queries = embeddings.filter("vec_id < 99")
    recall = compute_recall(
        collect_sorted_rows(index.search(queries, 10)),
        brute_force_neighbours(rows, rows[:99], 10),
    )
    assert recall >= 0.9 and math.isclose(index.measure_recall(queries, 10), recall)


def test_search_handles_tiny_and_empty_tables(spark):
    for rows in (
        [(0, [1.0]), (1, [-2.0]), (2, [3.0])],
        [(0, [1.0, 2.0])],
        [(0, None)],
        [],
    ):
        embeddings = table(spark, "embeddings", rows)
        expected = brute_force_neighbours(rows, rows, 20) if len(rows) > 1 else []
        assert_rows(MultiIndex(embeddings).search(embeddings, 20), expected)


def test_recall_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = read_rows(data_dir, "embeddings", "vec_id", "embedding")
    expected = brute_force_neighbours(
        rows, [row for row in rows if row[0] % 20 == 0], 20
    )
    actual = collect_sorted_rows(nearest_embeddings(spark, data_dir))
    assert len(actual) == len(expected) and compute_recall(actual, expected) >= 0.9
