import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from claimcast.llm import jobs, jobs_sql
from claimcast.llm.exact_search import exact_top_k
from claimcast.llm.multi_index import Codebooks, MultiIndex
from tests.llm.support import make_corpus_df, collect_sorted_rows, run_sql, write_tables
from tests.support import assert_same_rows

INVALID_VECTORS = [
    (1000, None),
    (1100, [1.0, None, 0.0, 0.0, 0.0]),
    (1200, [math.nan] * 5),
    (1300, [math.inf] * 5),
    (1400, []),
    (1500, [9.0]),
    (None, [9.0] * 5),
]


def inner_product(left: list[float], right: list[float]) -> float:
    return np.cumsum(np.multiply(left, right))[-1].item()


def quantised_product(left: list[float], right: list[float]) -> int:
    unclamped = sum(
        math.floor(256 * a) * math.floor(256 * b) for a, b in zip(left, right)
    )
    return max(-(2**63), min(unclamped, 2**63 - 1))


def brute_force_knn(
    vectors: dict[int, list], query_stride: int, k: int, score_fn=inner_product
) -> list[tuple]:
    neighbours = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % query_stride == 0):
        scores = [
            (-score_fn(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return neighbours


def generate_skewed_vectors(size: int) -> dict[int, list]:
    points = np.random.default_rng(0).normal(size=(size, 5)).astype(np.float32)
    points[::3] = points[0] * 3
    return dict(enumerate(points.tolist(), -40))


def test_exact_search_matches_sql(spark, large_dir):
    assert_same_rows(
        jobs.exact_neighbours(spark, large_dir),
        run_sql(jobs_sql.EXACT_NEIGHBOURS, large_dir),
    )


def test_exact_search_handles_ties_large_scores_and_invalid_vectors(spark):
    vectors = generate_skewed_vectors(300) | {
        500: [0.0] * 5,
        510: [1_000_000.125] * 5,
        511: [999_999.875] * 5,
    }
    vectors[1600] = [2.0**100] * 5
    df = make_corpus_df(
        spark, "embeddings", [*vectors.items(), (0, vectors[0]), *INVALID_VECTORS]
    )
    actual = exact_top_k(
        df, df.filter(col("vec_id") % 10 == 0), k=7, bins=4096, tile_shape=(16, 64)
    )
    assert collect_sorted_rows(actual) == brute_force_knn(
        vectors, 10, 7, quantised_product
    )


def test_exact_search_supports_full_int64_score_range(spark):
    step, large_value = 1 / 256, 2.0**100
    vectors = dict(
        enumerate(
            [
                [step, step],
                [large_value, -large_value],
                [-large_value, 0.0],
                [1.5 * 2**54, step],
                [-1e-20, 0.0],
                [0.0] * 2,
            ]
        )
    )
    df = make_corpus_df(spark, "embeddings", vectors.items())
    expected = brute_force_knn(vectors, 1, 5, quantised_product)
    assert {-(2**63), 3 * 2**61 + 1, 2**63 - 1} <= {score for *_, score in expected}
    assert collect_sorted_rows(exact_top_k(df, df, bins=2**21)) == expected


def test_index_meets_target_recall_with_exact_scores(spark, large_dir):
    vectors = dict(
        collect_sorted_rows(
            jobs.read_table(spark, large_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    ground_truth = {
        (query, vec_id, score)
        for query, _, vec_id, score in brute_force_knn(vectors, 20, 20)
    }
    result = jobs.approximate_neighbours(spark, large_dir)
    assert result.dtypes[:4] == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    actual = collect_sorted_rows(result, "query_id", "vec_id", "score")
    recall = len(ground_truth.intersection(actual)) / len(ground_truth)
    assert len(actual) == len(ground_truth) and 0.95 <= recall < 1
    assert result.first().sample_recall == pytest.approx(recall)


def test_calibrated_depth_generalises_to_held_out_queries(spark, large_dir):
    df = jobs.read_table(spark, large_dir, "embeddings")
    index = MultiIndex.build(df, sample_rows=1000)
    depth = index.calibrate(df.filter(col("vec_id") % 40 != 0), k=10).depth
    actual = collect_sorted_rows(
        index.search(df.filter(col("vec_id") % 40 == 0), 10, depth),
        "query_id",
        "vec_id",
    )
    ground_truth = {
        (row[0], row[2])
        for row in brute_force_knn(
            dict(collect_sorted_rows(df, "vec_id", "embedding")), 40, 10
        )
    }
    assert index.entries.count() == df.count() > 1.3 * depth
    assert len(ground_truth.intersection(actual)) >= 0.9 * len(ground_truth)


def test_reloaded_index_is_exact_at_full_depth_with_skew_and_invalid_vectors(
    spark, tmp_path
):
    vectors = generate_skewed_vectors(400)
    df = make_corpus_df(
        spark,
        "embeddings",
        [*vectors.items(), (0, vectors[0]), (500, [0.0] * 5), *INVALID_VECTORS],
    )
    MultiIndex.build(df).save(str(tmp_path))
    index = MultiIndex.load(spark, str(tmp_path))
    actual = index.search(
        df.filter(col("vec_id") % 10 == 0), 6, depth=400, tile_shape=(16, 50)
    )
    assert collect_sorted_rows(actual) == brute_force_knn(vectors, 10, 6)


def test_cells_are_traversed_by_summed_distance():
    rng = np.random.default_rng(1)
    first_codebook = rng.normal(size=(9, 2))
    second_codebook = rng.normal(size=(9, 3))
    query = rng.normal(size=5)
    distances = -np.add.outer(
        first_codebook @ query[:2], second_codebook @ query[2:]
    ).ravel()
    assert (
        list(Codebooks(first_codebook, second_codebook).traverse(query))
        == np.argsort(distances).tolist()
    )


@pytest.mark.parametrize("search", [jobs.approximate_neighbours, jobs.exact_neighbours])
def test_search_handles_fewer_than_k_candidates(spark, tmp_path, search):
    data_dir = write_tables(tmp_path, embeddings=[(0, [1.0]), (1, [-1.0]), (2, [0.5])])
    assert collect_sorted_rows(
        search(spark, data_dir), "query_id", "rank", "vec_id"
    ) == [(0, 1, 2), (0, 2, 1)]
