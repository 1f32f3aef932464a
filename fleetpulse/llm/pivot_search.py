"""Exact top-k inner product search, pruned with a table of distances to pivots.

By the triangle inequality, the distance between a query and a candidate is at least the difference of their
distances to any pivot. Since 2 q.x = |q|^2 + |x|^2 - |q - x|^2, the largest such difference gives an upper bound on
the score. Candidates are scored in descending order of that bound until none of the rest can reach the k-th best score.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.arrays import enumerate_lists
from fleetpulse.llm.tasks import Columns, map_groups, numbers

NUM_PIVOTS = 32
QUERIES_PER_BLOCK = 2_048
CANDIDATES_PER_BLOCK = 8_192

_INT64_INFO = np.iinfo(np.int64)
# Distances are stored as float32. Bounds are relaxed by this relative tolerance, which exceeds the rounding error.
_TOLERANCE = 1e-6


def quantize_vectors(df: DataFrame, column: str, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``vector`` with each component x as floor(scale * x), dropping non-finite vectors."""
    is_finite = F.forall(column, lambda x: F.abs(x.cast("double")) < float("inf"))
    quantized = F.transform(column, lambda x: F.floor(x.cast("double") * scale))
    return df.filter(is_finite).select("vec_id", quantized.alias("vector"))


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block: int = QUERIES_PER_BLOCK,
    candidate_block: int = CANDIDATES_PER_BLOCK,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` candidates, or all if fewer.

    Both inputs need ``vec_id`` and an integer ``vector``. Self-matches are excluded, and ties go to the smaller id.
    Rows with a null id, vector or component are dropped, and duplicate ids keep the lexicographically greatest
    vector. Shorter vectors are zero-padded, and scores are clipped to the int64 range.

    Each (query block, candidate block) pair is searched separately, with a pivot table built for its candidates.
    """
    queries = _clean_vectors(queries)
    candidates = _clean_vectors(candidates)
    num_rows = queries.count() // query_block + 1
    num_cols = candidates.count() // candidate_block + 1
    tiled_queries = queries.withColumns(
        {"asks": F.lit(True), "row": _assign_block(num_rows)}
    ).withColumn("column", _replicate_to_blocks(num_cols))
    tiled_candidates = candidates.withColumns(
        {"asks": F.lit(False), "column": _assign_block(num_cols)}
    ).withColumn("row", _replicate_to_blocks(num_rows))
    schema = "query_id long, vec_id long, score long"
    scores_df = map_groups(
        tiled_queries.unionByName(tiled_candidates),
        ["row", "column"],
        lambda tile: _search_tile(tile, k),
        schema,
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    )
    return scores_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class PivotTable:
    """Index of candidate vectors and their distances to pivots chosen by farthest-first traversal."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, num_pivots: int = NUM_PIVOTS
    ):
        points = vectors.astype(np.float64)
        self._ids = ids
        self._vectors = vectors
        self._norms = np.square(points).sum(axis=1)
        self._pivots = np.zeros((num_pivots, points.shape[1]))
        self._distances = np.zeros((num_pivots, len(points)))
        min_distances = self._norms
        for i in range(num_pivots):
            self._pivots[i] = points[min_distances.argmax()]
            self._distances[i] = np.linalg.norm(points - self._pivots[i], axis=1)
            min_distances = (
                np.minimum(min_distances, self._distances[i])
                if i
                else self._distances[0]
            )
        self._reach, self._distances = self._distances.max(), self._distances.astype(
            np.float32
        )
        self.scored = 0

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` candidates, excluding ``query_id``, in descending score order."""
        upper_bounds = self._ceilings(query.astype(np.float64))
        pending = np.argsort(-upper_bounds)
        pending = pending[self._ids[pending] != query_id]
        ids = scores = np.zeros(0, np.int64)
        batch_size, threshold = 4 * k, -np.inf
        while len(pending) and upper_bounds[pending[0]] >= threshold:
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            batch = batch[upper_bounds[batch] >= threshold]
            batch_scores = _clip_to_int64(self._vectors.take(batch, axis=0) @ query)
            self.scored += len(batch)
            ids = np.append(ids, self._ids[batch[batch_scores >= threshold]])
            scores = np.append(scores, batch_scores[batch_scores >= threshold])
            top_k = np.lexsort((ids, ~scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            threshold = scores[-1] if len(scores) == k else threshold
        return ids, scores

    def _ceilings(self, query: np.ndarray) -> np.ndarray:
        query_distances = np.linalg.norm(self._pivots - query, axis=1)
        diffs = self._distances - query_distances.astype(np.float32)[:, None]
        min_distances = np.abs(diffs, out=diffs).max(axis=0).astype(
            np.float64
        ) - _TOLERANCE * (self._reach + query_distances.max())
        upper_bounds = (
            (1 + _TOLERANCE) * (self._norms + query @ query)
            - np.square(min_distances.clip(0))
        ) / 2
        return upper_bounds.clip(_INT64_INFO.min)


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    return (
        df.filter(is_valid)
        .groupBy("vec_id")
        .agg(F.max(F.col("vector").cast("array<long>")).alias("vector"))
    )


def _assign_block(num_blocks: int) -> Column:
    return F.pmod(F.hash("vec_id"), num_blocks)


def _replicate_to_blocks(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _search_tile(tile: pa.Table, k: int) -> Columns:
    ids = numbers(tile["vec_id"])
    is_query = numbers(tile["asks"])
    vectors = _to_matrix(tile["vector"])
    if is_query.all() or not is_query.any():
        return [[], [], []]
    table = PivotTable(ids[~is_query], vectors[~is_query])
    neighbor_ids, scores = zip(
        *(
            table.search(query_id, query, k)
            for query_id, query in zip(ids[is_query], vectors[is_query])
        )
    )
    return [
        np.repeat(ids[is_query], list(map(len, neighbor_ids))),
        np.concatenate(neighbor_ids),
        np.concatenate(scores),
    ]


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack vectors into a zero-padded matrix, using the fastest dtype that keeps their inner products exact."""
    sizes = numbers(pc.list_value_length(vectors))
    values = numbers(pc.list_flatten(vectors))
    matrix = np.zeros((len(sizes), max(sizes.max(), 1)), np.int64)
    matrix[enumerate_lists(sizes)] = values
    max_sq_norm = np.square(matrix, dtype=np.float64).sum(axis=1).max()
    return matrix.astype(
        np.float32
        if max_sq_norm < 2**24
        else np.float64 if max_sq_norm < 2**52 else object
    )


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(_INT64_INFO.min, _INT64_INFO.max)
        if scores.dtype == object
        else scores
    ).astype(np.int64)
