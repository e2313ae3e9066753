"""Connected components for graphs of any size, using graph contraction."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.llm.workers import ship_library
from stallbook.operators.joins import lookup
from stallbook.sources.scratch import pinned

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return the ``component`` of every ``node`` in a pinned (``node``, ``partner``) edge list.

    Each component is identified by one of its nodes. While there are more than ``edges_per_task``
    edges, each node is merged into the partner with the smallest hash among its edges. This
    contracts a star in one round and shrinks any graph by a constant factor. The remaining edges
    are resolved with union-find in a single task.
    """
    if edges.count() <= edges_per_task:
        ship_library(edges.sparkSession.sparkContext)
        remaining_edges = edges.select("node", "partner").repartition(1)
        return pinned(
            remaining_edges.mapInArrow(_union_find, "node bigint, component bigint")
        )

    endpoints = edges.select(
        F.explode(F.array("node", "partner")).alias("node"), "partner"
    )
    min_hash_partner = F.min_by("partner", F.xxhash64(F.lit(seed), "partner"))
    parents = pinned(endpoints.groupBy("node").agg(min_hash_partner.alias("hub")))

    relabeled = lookup(edges, parents.toDF("node", "one"), "node", spread_by="partner")
    relabeled = lookup(
        relabeled,
        parents.toDF("partner", "two"),
        "partner",
        spread_by="node",
        keys_like=edges,
    )
    sorted_endpoints = F.array_sort(
        F.array(
            *(
                F.struct(
                    F.xxhash64(F.lit(seed + 1), column).alias("hash"),
                    F.col(column).alias("id"),
                )
                for column in ("one", "two")
            )
        )
    )["id"]
    contracted = relabeled.filter(F.col("one") != F.col("two")).select(
        sorted_endpoints[1].alias("node"), sorted_endpoints[0].alias("partner")
    )
    parent_components = connected_components(
        pinned(contracted.distinct()), edges_per_task, seed + 1
    )
    labeled_nodes = lookup(
        parents,
        parent_components.toDF("hub", "component"),
        "hub",
        "left",
        spread_by="node",
    )
    return pinned(
        labeled_nodes.select("node", F.coalesce("component", "hub").alias("component"))
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for batch in batches:
        for edge in zip(*(column.to_pylist() for column in batch.columns)):
            min_root, max_root = sorted(map(find_root, edge))
            parents[max_root] = min_root
    nodes = list(parents)
    columns = [
        pa.array(ids, pa.int64()) for ids in (nodes, list(map(find_root, nodes)))
    ]
    yield pa.record_batch(columns, ["node", "component"])
