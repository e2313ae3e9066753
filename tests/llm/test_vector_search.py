import numpy as np
import pytest
from pyspark.sql import functions as F

from stallbook.llm.vector_search import (
    ColumnarBlock,
    find_neighbors_for_sample,
    quantize_embeddings,
    top_inner_products,
)
from stallbook.sources.scratch import pinned

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(vectors: np.ndarray, query_id: int, k: int) -> list[tuple]:
    scores = (vectors.astype(object) @ vectors[query_id].astype(object)).tolist()
    neighbor_ids = sorted(
        set(range(len(vectors))) - {query_id}, key=lambda n: (-scores[n], n)
    )
    return [
        (query_id, rank, n, scores[n]) for rank, n in enumerate(neighbor_ids[:k], 1)
    ]


@pytest.mark.parametrize(
    "dimensions, largest", [(1, 3), (17, 1), (64, 80), (40, 400_000_000)]
)
def test_block_search_matches_brute_force(dimensions, largest):
    vectors = np.random.default_rng(3).integers(
        -largest, largest + 1, (300, dimensions)
    )
    vectors[100:200] = vectors[0]
    block = ColumnarBlock(np.arange(300), vectors)
    for query_id in range(0, 300, 13):
        ids, scores = block.best(query_id, vectors[query_id], 5)
        assert list(zip(ids, scores)) == [
            row[2:] for row in brute_force_knn(vectors, query_id, 5)
        ]


def test_tiled_search_matches_brute_force(spark):
    embeddings = np.random.default_rng(4).normal(0, 0.1, (240, 40))
    embeddings[::3] = embeddings[0]
    vectors = pinned(
        quantize_embeddings(
            spark.createDataFrame(list(enumerate(embeddings.tolist())), SCHEMA)
        )
    )
    actual = top_inner_products(
        vectors.filter("vec_id % 20 = 0"), vectors, 5, 2, 1500
    ).collect()
    quantized = np.floor(256 * embeddings).astype(np.int64)
    assert sorted(map(tuple, actual)) == [
        row
        for query_id in range(0, 240, 20)
        for row in brute_force_knn(quantized, query_id, 5)
    ]


def test_invalid_duplicate_and_variable_length_vectors(spark):
    invalid_vectors = [None, [1.0, None], [float("nan")], [float("-inf")], [1e300]]
    rows = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (1, [-0.001]),
        (2, []),
        (None, [9.0, 9.0]),
    ]
    rows += [(3, [1.0, 0.0, 7.0]), (3, [0.5, 9.0])]
    rows += [(50 * (index + 1), vector) for index, vector in enumerate(invalid_vectors)]
    embeddings = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: F.lit("extra") for name in ("vector", "tile", "score", "rank")}
    )
    assert sorted(map(tuple, find_neighbors_for_sample(embeddings, 50).collect())) == [
        (0, 1, 3, 65536),
        (0, 2, 2, 0),
        (0, 3, 1, -256),
    ]


def test_single_vector_has_no_neighbors(spark):
    assert find_neighbors_for_sample(
        spark.createDataFrame([(0, [1.0])], SCHEMA), 50
    ).isEmpty()
