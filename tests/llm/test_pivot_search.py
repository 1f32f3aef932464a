"""Test pruned top-k search against a brute-force reference."""

import numpy as np
import pytest

from fleetpulse.llm.pivot_search import PivotTable, quantize_vectors, search_top_k
from tests.builders import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    rows: list[tuple[int, list[int]]], query_ids: range, k: int
) -> list[tuple]:
    results = []
    for query_id, query in (row for row in rows if row[0] in query_ids):
        scored = sorted(
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], start=1)
        ]
    return results


@pytest.mark.parametrize(
    ("dimensions", "reach"), [(2, 3), (3, 100_000), (40, 50), (3, 10**9)]
)
def test_top_k_is_exact_across_blocks_and_ties(spark, dimensions, reach):
    rows = list(
        enumerate(
            np.random.default_rng(reach)
            .integers(-reach, reach, (400, dimensions))
            .tolist()
        )
    )
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    result_df = search_top_k(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        k=5,
        query_block=25,
        candidate_block=150,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        rows, range(0, 400, 10), 5
    )


def test_bounds_prune_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-100, 100, (20, 32)).repeat(200, axis=0) + rng.integers(
        -3, 3, (4_000, 32)
    )
    table = PivotTable(np.arange(4_000), vectors.astype(float))
    ids, scores = table.search(-1, vectors[7].astype(float), k=10)
    assert (
        ids.tolist() == np.argsort(-(vectors @ vectors[7]), kind="stable")[:10].tolist()
    )
    assert (
        scores.tolist() == (vectors[ids] @ vectors[7]).tolist() and table.scored <= 400
    )


def test_invalid_vectors_are_excluded_and_short_vectors_are_zero_padded(spark):
    invalid_vectors = [None, [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0]]
    rows = [
        (0, [1.0, -0.01]),
        (1, [0.5]),
        (1, [0.5]),
        (1, [0.25]),
        (2, []),
        (None, [9.0]),
        *enumerate(invalid_vectors, start=3),
    ]
    vectors_df = quantize_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>"),
        "embedding",
        scale=64,
    )
    assert collect_sorted_rows(vectors_df.filter("vec_id = 0")) == [(0, [64, -1])]
    assert collect_sorted_rows(
        search_top_k(vectors_df.filter("vec_id % 3 = 0"), vectors_df, k=20)
    ) == [(0, 1, 1, 2_048), (0, 2, 2, 0)]
    assert (
        search_top_k(vectors_df, vectors_df.limit(0), k=20).collect()
        == search_top_k(vectors_df.limit(0), vectors_df, k=20).collect()
        == []
    )
