"""Test nearest neighbour search against a brute-force implementation."""

import math

import numpy as np

from cardsieve.llm import queries
from cardsieve.llm.neighbours import nearest_neighbours
from cardsieve.llm.vantage_tree import VantageTree

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(points: np.ndarray, query_ids, k: int = 10) -> list[tuple]:
    results = []
    for query_id in query_ids:
        distances = np.sqrt(((points - points[query_id]) ** 2).sum(axis=1))
        nearest = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(nearest, 1)
        ]
    return results


def test_factor_one_is_exact_with_ties_and_duplicate_vectors(spark):
    points = np.random.default_rng(0).integers(1, 9, (3_000, 3)) / 10
    points[::3] = 0.3
    vectors_df = spark.createDataFrame(list(enumerate(points.tolist())), VECTORS_SCHEMA)
    neighbours_df = nearest_neighbours(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, factor=1, shard_numbers=3_000
    )
    assert sorted(map(tuple, neighbours_df.collect())) == brute_force_knn(
        points, range(0, 3_000, 5)
    )


def test_larger_factor_prunes_more_within_approximation_bound():
    points = np.random.default_rng(1).normal(size=(8_000, 6))
    ids = np.arange(8_000)
    exact_distances = np.array([row[3] for row in brute_force_knn(points, range(100))])
    comparison_ratios = []
    for factor, min_recall in ((1, 1), (1.25, 0.97), (4, 0)):
        tree = VantageTree(ids, points, leaf_size=32)
        scores = tree.search(ids[:100], points[:100], 10, factor)["score"]
        assert np.all(scores <= factor * exact_distances)
        assert (
            np.mean(scores.reshape(-1, 10) <= exact_distances.reshape(-1, 10)[:, -1:])
            >= min_recall
        )
        comparison_ratios.append(tree.compared / (100 * 8_000))
    assert 0.5 > comparison_ratios[0] > comparison_ratios[1] > comparison_ratios[2]


def test_recall_on_sample_data(spark, medium_dir):
    embeddings_df = queries.read_table(spark, medium_dir, "embeddings")
    points = np.array(
        [row.embedding for row in embeddings_df.orderBy("vec_id").collect()]
    )
    expected = {
        (query_id, vec_id): distance
        for query_id, _, vec_id, distance in brute_force_knn(
            points, range(0, len(points), 100)
        )
    }
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in queries.nearest_vectors(spark, medium_dir).collect()
    }
    assert len(actual) == len(expected) and len(
        actual.items() & expected.items()
    ) >= 0.9 * len(expected)


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [4.0, 5.0]),
        (2, [9.0, 9.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = spark.createDataFrame(
        [*rows, *enumerate(invalid_vectors, 3)], VECTORS_SCHEMA
    )
    vectors_df = vectors_df.selectExpr("*", "1 AS rank", "2 AS shard")
    neighbours_df = nearest_neighbours(
        vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (1, 2)"), vectors_df
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 5.0),
    ]
    assert nearest_neighbours(vectors_df, vectors_df.limit(0)).collect() == []
    assert nearest_neighbours(vectors_df.limit(0), vectors_df).collect() == []
