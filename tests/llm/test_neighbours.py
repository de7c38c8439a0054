from math import inf, nan

import numpy as np

from reelmart.llm import neighbours, queries
from reelmart.llm.multi_index import Quantiser
from tests.catalogue import create_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.brute_force import find_nearest_neighbours

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(
    results: list[tuple],
    vectors: dict[int, list[float]],
    query_ids: list[int],
    count: int,
) -> float:
    """Validate the ranks and return recall against brute force. A neighbour counts only if its score is exact."""
    assert [row[:2] for row in results] == [
        (query_id, rank + 1) for query_id in query_ids for rank in range(count)
    ]
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    ground_truth = {
        (query_id, *pair)
        for query_id in query_ids
        for pair in find_nearest_neighbours(vectors, query_id, count)
    }
    return len(
        ground_truth
        & {(query_id, vec_id, score) for query_id, _, vec_id, score in results}
    ) / len(ground_truth)


def test_traverse_visits_each_cell_once_in_ascending_distance_order():
    rng = np.random.default_rng(1)
    quantiser = Quantiser.fit(rng.normal(size=(200, 7)), 6)
    query = rng.normal(size=7)
    first_codebook, second_codebook = quantiser.codebooks
    distances = [
        -query @ np.concatenate([a, b]) for a in first_codebook for b in second_codebook
    ]
    assert list(quantiser.traverse(query)) == np.argsort(distances).tolist()


def test_small_budget_gives_high_recall_on_skewed_clusters_with_varying_norms(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_COMPONENTS", 16 * 400)
    rng = np.random.default_rng(2)
    points = rng.normal(size=(60, 16))[rng.integers(60, size=4500)] + rng.normal(
        0, 0.3, (4500, 16)
    )
    points *= rng.uniform(0.5, 2, (4500, 1))
    points[::3] = points[0] * 3
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_dataframe(spark, vectors.items(), VECTORS_SCHEMA)
    index = neighbours.MultiIndex.build(vectors_df, sample_rows=1500)
    budget = index.calibrate(
        vectors_df.filter("vec_id % 10 = 1"), count=10, recall=0.96
    )
    neighbours_df = index.search(vectors_df.filter("vec_id % 50 = 0"), 10, budget).drop(
        "cell"
    )
    assert (
        compute_recall(
            collect_sorted_rows(neighbours_df), vectors, list(range(0, 4500, 50)), 10
        )
        >= 0.9
    )
    assert budget < 4500 / 2
    shard_sizes = [len(shard.vec_ids) for shard in index.shards.collect()]
    assert sum(shard_sizes) == 4500 and max(shard_sizes) < 500


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_rows = [
        (10, None),
        (11, [0.0, 0.0]),
        (12, [1.0, None]),
        (13, [nan, 1.0]),
        (14, [inf]),
        (15, []),
        (None, [9.0]),
    ]
    vectors_df = create_dataframe(
        spark,
        [(3, [1.0, 0.0]), (3, [1.0, 0.0]), (2, [1.0]), (1, [2.0, 1.0]), *invalid_rows],
        VECTORS_SCHEMA,
    )
    vectors_df = vectors_df.selectExpr("*", "0 AS cell", "0 AS score", "0 AS shard")
    assert collect_sorted_rows(
        neighbours.nearest_neighbours(vectors_df, vectors_df.filter("vec_id <> 3"), 20)
    ) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, 1.0),
    ]
    assert neighbours.nearest_neighbours(vectors_df.limit(0), vectors_df, 20).isEmpty()


def test_nearest_neighbours_query_meets_recall_target(spark, large_dir):
    vectors = {
        row.vec_id: row.embedding
        for row in spark.read.parquet(f"{large_dir}/embeddings.parquet").collect()
    }
    query_ids = sorted(vec_id for vec_id in vectors if vec_id % 20 == 0)
    assert (
        compute_recall(
            collect_sorted_rows(queries.nearest_neighbours(spark, large_dir)),
            vectors,
            query_ids,
            20,
        )
        >= 0.9
    )
