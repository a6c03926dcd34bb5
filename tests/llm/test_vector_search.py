import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flagpost.llm import plans
from flagpost.llm.vector_search import PivotIndex, quantize_embeddings, score_bounds
from tests.llm.corpus import to_sorted_tuples, with_conflicting_columns


def build_index(spark, rows, **options) -> PivotIndex:
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )
    return PivotIndex(quantize_embeddings(embeddings_df, 64), **options)


def find_neighbors_brute_force(rows, query_stride, k):
    vectors = [
        (vec_id, [math.floor(64 * x) for x in embedding]) for vec_id, embedding in rows
    ]
    for query_index, (query_id, query) in enumerate(vectors):
        if query_id % query_stride == 0:
            candidates = vectors[:query_index] + vectors[query_index + 1 :]
            top_k = sorted(
                (-sum(x * y for x, y in zip(query, vector)), vec_id)
                for vec_id, vector in candidates
            )[:k]
            yield from (
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(top_k, 1)
            )


@pytest.mark.parametrize("pivots, cell_rows", [(12, 100), (2, 4096)])
def test_clusters_ties_and_unequal_norms_match_brute_force(
    spark, as_on_a_cluster, pivots, cell_rows
):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(8, 4))[rng.integers(0, 8, 3000)]
    vectors = centroids + rng.normal(size=(3000, 4)) * rng.random((3000, 1)) / 4
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    result_df = build_index(spark, rows, pivots=pivots, cell_rows=cell_rows).neighbours(
        F.col("vec_id") % 20 == 0, 7
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        find_neighbors_brute_force(rows, 20, 7)
    )


def test_score_upper_bounds_hold_and_prune_distant_cluster():
    rng = np.random.default_rng(1)
    pivot = np.array([100.0, 0, 0])
    vectors = (pivot + rng.normal(size=(500, 3)) * 5).astype(int)
    queries = rng.integers(-100, 100, (200, 3))
    distances = np.linalg.norm(vectors - pivot, axis=1)
    cell_stats = distances.min(), distances.max(), (vectors**2).sum(axis=1).max()
    assert (score_bounds(queries, pivot, *cell_stats) >= queries @ vectors.T).all()
    assert score_bounds(np.array([[0, 100, 0]]), pivot, *cell_stats) < 100 * 100 / 3


def test_edge_case_vectors(spark):
    valid_rows = [(0, [1.0, 2.0])] * 2 + [
        (-2, [0.5]),
        (3, []),
        (4, [3e7 + 0.1, 1.0]),
        (5, [3e7 + 0.3, -1.0, 9.0]),
    ]
    invalid_rows = [
        (6, None),
        (8, [None, 1.0]),
        (10, [math.nan]),
        (12, [-math.inf]),
        (None, [1.0, 1.0]),
    ]
    index = build_index(spark, valid_rows + invalid_rows)
    assert to_sorted_tuples(
        index.neighbours(F.col("vec_id") % 2 == 0, 20)
    ) == to_sorted_tuples(find_neighbors_brute_force(valid_rows, 2, 20))
    external_query_df = spark.createDataFrame(
        [(99, [0, 1, 0, 5])], "vec_id long, vector array<long>"
    )
    assert to_sorted_tuples(index.search(external_query_df, 2)) == [
        (99, 1, 0, 128),
        (99, 2, 0, 128),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates(spark, rows):
    assert build_index(spark, rows).neighbours(F.lit(True), 3).count() == 0


def test_plan_matches_brute_force(spark, sample_dir):
    rows = spark.read.parquet(f"{sample_dir}/embeddings.parquet")[
        "vec_id", "embedding"
    ].collect()
    assert to_sorted_tuples(
        plans.nearest_vectors(spark, sample_dir)
    ) == to_sorted_tuples(find_neighbors_brute_force(rows, 20, 20))
