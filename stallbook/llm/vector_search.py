"""Exact top-k inner product search, using branch and bound over blocks of dimensions.

Queries and candidates are split into blocks of bounded size, and each task searches one tile (a
query block paired with a candidate block). Candidates are stored in columnar layout. After every
few dimensions, a candidate's remaining score is bounded by the product of its remaining norm and
the query's (Cauchy-Schwarz). Candidates that can no longer reach the k-th best score are pruned,
and the rest are compacted.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.llm.workers import ship_library
from stallbook.sources.scratch import pinned

DIMENSIONS_PER_STEP = 16
# The inner product of two vectors with squared norms below this limit fits in int64.
MAX_SQUARED_NORM = 9.2e18
# Only the bounds use floating point. Inflate them by this factor so they hold despite rounding.
_ROUNDING_ALLOWANCE = 1 + 1e-9


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and the integer ``vector`` floor(scale * x) for each valid ``embedding``.

    Rows are dropped if the id or vector is null, a component is null or non-finite, or the norm is
    large enough to overflow an inner product. Rows are deduplicated by id, keeping the
    lexicographically greatest vector.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # A null or non-finite component makes the sum null, infinite or NaN, which all fail the filter.
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return (
        embeddings.filter(
            F.col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_NORM)
        )
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max(F.transform(scaled, lambda x: F.floor(x))).alias("vector"))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    queries_per_task: int = 8192,
    values_per_task: int = 1 << 20,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Both inputs must be in the format returned by ``quantize_embeddings``, and are read twice.
    Self-matches are excluded and ties are broken by the smaller id. If there are fewer than ``k``
    candidates, all are returned. Shorter vectors are zero-padded. The result is empty if either
    input is empty.

    Args:
        queries_per_task: Average number of queries per query block.
        values_per_task: Average number of vector components per candidate block.
    """
    spark = queries.sparkSession
    ship_library(spark.sparkContext)
    num_values = candidates.agg(F.sum(F.size("vector") + 1)).first()[0] or 1
    candidate_blocks = ceil(num_values / values_per_task)
    query_blocks = ceil(max(queries.count(), 1) / queries_per_task)

    def block_id(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))

    def replicate_to_tiles(vectors: DataFrame, copies: int, tile: Column) -> DataFrame:
        replicated = vectors.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        )
        # An explicit count stops AQE from coalescing small but compute-heavy partitions.
        num_partitions = min(
            4 * query_blocks * candidate_blocks,
            64 * spark.sparkContext.defaultParallelism,
        )
        return replicated.select(tile.alias("tile"), "vec_id", "vector").repartition(
            num_partitions, "tile"
        )

    other_block = F.col("other").cast("bigint")
    query_tiles = replicate_to_tiles(
        queries,
        candidate_blocks,
        block_id(query_blocks) * candidate_blocks + other_block,
    )
    candidate_tiles = replicate_to_tiles(
        candidates,
        query_blocks,
        other_block * candidate_blocks + block_id(candidate_blocks),
    )
    top_k_per_tile = (
        query_tiles.toDF("query_tile", "query_id", "query")
        .groupBy("query_tile")
        .cogroup(candidate_tiles.groupBy("tile"))
        .applyInArrow(
            partial(_search_tile, k), "query_id bigint, vec_id bigint, score bigint"
        )
    )
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(window).alias("rank")
    return top_k_per_tile.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def find_neighbors_for_sample(
    embeddings: DataFrame, step: int, k: int = 5
) -> DataFrame:
    """Find the top ``k`` neighbors among all rows for each id divisible by ``step``."""
    vectors = pinned(quantize_embeddings(embeddings))
    return top_inner_products(vectors.filter(F.col("vec_id") % step == 0), vectors, k)


class ColumnarBlock:
    """Candidate vectors in columnar layout, with dimensions sorted by descending sum of squares."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids = ids
        self._order = np.argsort(
            -np.square(vectors, dtype=float).sum(axis=0), kind="stable"
        )
        self._columns = np.ascontiguousarray(vectors.T[self._order])
        self._left = _remaining_norms(self._columns)

    def best(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` candidates, highest score first."""
        indices, scores = self.survivors(query_id, query, k)
        top_k = np.lexsort((self._ids[indices], -scores))[:k]
        return self._ids[indices[top_k]], scores[top_k]

    def survivors(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the candidates that remain after pruning."""
        query = query[self._order]
        query_remaining_norms = (
            _remaining_norms(query[:, None])[:, 0] * _ROUNDING_ALLOWANCE
        )
        indices = np.flatnonzero(self._ids != query_id)
        scores = np.zeros(len(indices), np.int64)
        threshold = np.iinfo(np.int64).min
        for step, start in enumerate(range(0, len(query), DIMENSIONS_PER_STEP)):
            end = start + DIMENSIONS_PER_STEP
            compacted = self._columns[start:end].take(indices, axis=1)
            scores += np.einsum("d,dc->c", query[start:end], compacted)
            if len(indices) > k:
                top_k = np.argpartition(scores, -k)[-k:]
                full_scores = (
                    scores[top_k] + query[end:] @ self._columns[end:, indices[top_k]]
                )
                threshold = max(threshold, full_scores.min())
                max_gain = (
                    query_remaining_norms[step] * self._left[step].take(indices)
                ).astype(np.int64)
                unpruned = np.flatnonzero(scores + max_gain >= threshold)
                indices = indices[unpruned]
                scores = scores[unpruned]
        return indices, scores


def _remaining_norms(columns: np.ndarray) -> np.ndarray:
    """Compute each vector's L2 norm over the dimensions remaining after each step."""
    starts = np.arange(0, len(columns), DIMENSIONS_PER_STEP)
    squared_norms = np.add.reduceat(np.square(columns, dtype=float), starts)
    suffix_sums = np.cumsum(squared_norms[::-1], axis=0)[::-1]
    return np.sqrt(np.vstack([suffix_sums[1:], np.zeros_like(squared_norms[:1])]))


def _search_tile(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    vectors = _to_padded_matrix(
        pa.chunked_array([*queries["query"].chunks, *candidates["vector"].chunks])
    )
    block = ColumnarBlock(candidates["vec_id"].to_numpy(), vectors[len(queries) :])
    results = [np.empty((3, 0), np.int64)]
    for query_id, query in zip(queries["query_id"].to_pylist(), vectors):
        ids, scores = block.best(query_id, query, k)
        results.append(np.stack([np.full_like(ids, query_id), ids, scores]))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), np.hstack(results))))


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert the vectors to a zero-padded matrix with one row per vector."""
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix
