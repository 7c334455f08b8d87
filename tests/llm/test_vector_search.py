import numpy as np

from reelmood.llm.vector_search import build_index, quantize
from tests.llm.support import table, with_conflicting_columns

SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in sorted(query_ids):
        scores = sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], v)), i)
            for i, v in vectors.items()
            if i != query_id
        )
        neighbours += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)
        ]
    return neighbours


def test_search_is_exact_for_clustered_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    points = rng.integers(-300, 300, (12, 6))[
        rng.integers(12, size=1500)
    ] + rng.integers(-9, 9, (1500, 6))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = table(spark, SCHEMA, vectors.items())
    index = build_index(df, sample_size=300, block_rows=64)
    expected = brute_force_knn(vectors, range(0, 1500, 10), 5)
    assert (
        sorted(map(tuple, index.search(df.filter("vec_id % 10 = 0"), 5).collect()))
        == expected
    )
    kth_scores = np.array([score for _, rank, _, score in expected if rank == 5])
    assert (index.annuli.score_bounds(points[::10]) < kth_scores[:, None]).mean() > 0.3


def test_edge_case_vectors(spark):
    large_value = 2_000_000_001
    valid_vectors = {
        1: [1, 2],
        2: [large_value, large_value + 2],
        3: [large_value, large_value + 1],
        4: [],
        5: [3],
        6: [-1, 0, 7],
    }
    ignored_rows = [
        (None, [9, 9]),
        (7, None),
        (8, [1, None]),
        (9, [2**40, 0]),
        (1, [1, 2]),
        (1, [0, 5]),
    ]
    df = with_conflicting_columns(
        table(spark, SCHEMA, [*valid_vectors.items(), *ignored_rows])
    )
    assert sorted(
        map(tuple, build_index(df).search(df, 9).collect())
    ) == brute_force_knn(valid_vectors, valid_vectors, 9)


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = table(
        spark,
        "embedding array<float>",
        [([0.5, -0.001, float("nan"), float("-inf"), None],)],
    )
    assert df.select(quantize("embedding")).first()[0] == [128, -1, None, None, None]


def test_empty_table(spark):
    df = table(spark, SCHEMA, [])
    assert build_index(df).search(df, 5).isEmpty()
