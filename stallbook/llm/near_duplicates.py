"""Cluster near-duplicates: Order MinHash generates candidates, and banded alignment verifies them.

This avoids all-pairs comparison within a bucket without capping the bucket size:

1. Exact duplicates are collapsed into one node.
2. Each bucket member is aligned with the bucket's most central member. This connects a cluster of
   any size with a linear number of alignments.
3. If a bucket still spans several clusters, edges between its other members may be missing. These
   members are compared only if they share one of their rarest shingles early enough to reach the
   threshold. This prefix filter has no false negatives.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.llm.components import connected_components
from stallbook.llm.corpus import (
    DOCUMENT_KEY,
    document_key_columns,
    temp_column_name,
    sanitized_text,
    with_fields,
    join_annotations,
)
from stallbook.llm.order_minhash import TOLERANCE, WORD_TYPE, OrderMinHash
from stallbook.llm.words import packed_words
from stallbook.llm.workers import make_row_udf
from stallbook.operators.joins import lookup
from stallbook.session import run_concurrently
from stallbook.sources.scratch import pinned


def cluster_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return one row per document with its cluster id (``class_id``) and a ``keep`` flag.

    A cluster is a connected component of near-duplicates. It is identified by its smallest document
    id, and that document is kept. Case and whitespace are ignored, so null, empty and blank texts
    form one cluster. Texts are compared in full, regardless of length.

    Rows with the same id and text are one document, with the row count in ``n_rows``; ``text_hash``
    distinguishes those that share only an id. Null ids sort last. Empty input gives empty output.
    """
    sketch_schema = "fingerprint binary, buckets array<bigint>"
    sketch_udf = make_row_udf(docs.sparkSession, minhash.sketch, sketch_schema)
    keyed_docs = docs.select(*document_key_columns(), "text")
    sketches = pinned(
        with_fields(keyed_docs, sketch_udf(sanitized_text())).drop("text")
    )

    sort_key = F.struct(F.col("doc_id").isNull().alias("has_no_id"), *DOCUMENT_KEY)
    texts = pinned(
        sketches.groupBy("fingerprint")
        .agg(F.min(sort_key).alias("first"), F.first("buckets").alias("buckets"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    clustered = pinned(
        texts.drop("buckets").join(
            _find_duplicate_components(docs, texts, minhash), "node"
        )
    )
    canonical_docs = clustered.groupBy("component").agg(F.min("first").alias("keeper"))
    cluster_mapping = lookup(
        clustered, canonical_docs, "component", spread_by="node"
    ).select("fingerprint", "keeper")
    self_mapping = texts.select("fingerprint", F.col("first").alias("keeper"))
    mapping = pinned(
        cluster_mapping.union(self_mapping)
        .groupBy("fingerprint")
        .agg(F.min("keeper").alias("keeper"))
    )

    documents = sketches.groupBy(*DOCUMENT_KEY, "fingerprint").agg(
        F.count("*").alias("n_rows")
    )
    assignments = lookup(
        documents, mapping, "fingerprint", spread_by="doc_id", keys_like=sketches
    )
    return assignments.select(
        *DOCUMENT_KEY,
        F.col("keeper.doc_id").alias("class_id"),
        (F.col("keeper") == sort_key).alias("keep"),
        "n_rows",
    )


def deduplicate_documents(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep exactly one row per cluster from ``cluster_near_duplicates``, preserving all columns."""
    count_col = temp_column_name()
    canonical = cluster_near_duplicates(docs, minhash).filter("keep")
    canonical = pinned(
        canonical.select(*DOCUMENT_KEY, F.col("n_rows").alias(count_col))
    )
    deduplicated = (
        join_annotations(docs, canonical)
        .filter(F.col(count_col).isNotNull())
        .drop(count_col)
    )
    if canonical.filter(F.col(count_col) > 1).isEmpty():
        return deduplicated
    return deduplicated.dropDuplicates(["doc_id", "text"])


def _find_duplicate_components(
    docs: DataFrame, texts: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has a near-duplicate."""
    bucketed = texts.select("node", F.explode("buckets").alias("bucket"))
    sizes = (
        bucketed.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    # A text whose buckets are all large is central to its cluster.
    centrality = F.sum("size").over(Window.partitionBy("node"))
    members = pinned(
        bucketed.join(pinned(sizes), "bucket").withColumn("centrality", centrality)
    )

    most_central = F.max_by("node", F.struct("centrality", "node"))
    centers = members.groupBy("bucket").agg(most_central.alias("partner"))
    center_pairs = lookup(members, centers, "bucket", spread_by="node").filter(
        "node != partner"
    )
    center_pairs, words = run_concurrently(
        docs.sparkSession,
        lambda: pinned(center_pairs.select("bucket", "size", "node", "partner")),
        lambda: pinned(
            _words(docs, texts.join(members.select("node").distinct(), "node"))
        ),
    )
    edges = pinned(
        _verify_candidate_pairs(
            center_pairs.select("node", "partner").distinct(), words, minhash
        )
    )
    components = connected_components(edges)

    unresolved = _find_unresolved_nodes(center_pairs, components)
    pairs = pinned(_find_cross_cluster_pairs(words.join(unresolved, "node"), minhash))
    if pairs.isEmpty():
        return components
    known_edges = components.toDF("node", "partner").filter("node != partner")
    return connected_components(
        pinned(known_edges.union(_verify_candidate_pairs(pairs, words, minhash)))
    )


def _words(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the ``node`` and packed ``words`` of each given text."""
    nodes = pinned(
        texts.select(*(f"first.{column}" for column in DOCUMENT_KEY), "node")
    )
    pack_udf = make_row_udf(
        docs.sparkSession, partial(packed_words, WORD_TYPE), "binary"
    )
    return (
        join_annotations(docs.select("doc_id", "text"), nodes)
        .filter(F.col("node").isNotNull())
        .select("node", pack_udf(sanitized_text()).alias("words"))
        .dropDuplicates(["node"])
    )


def _verify_candidate_pairs(
    pairs: DataFrame, words: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Keep the (``node``, ``partner``) pairs whose alignment meets the similarity threshold."""
    are_similar_udf = make_row_udf(pairs.sparkSession, minhash.are_similar, "boolean")
    partners = words.toDF("partner", "partner_words")
    joined = lookup(
        pairs.join(words, "node"),
        partners,
        "partner",
        spread_by="node",
        keys_like=pairs,
    )
    return joined.filter(are_similar_udf("words", "partner_words")).select(
        "node", "partner"
    )


def _find_unresolved_nodes(center_pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` of a bucket's non-center members if they span clusters."""
    members = pinned(
        center_pairs.filter("size > 2")
        .join(components, "node", "left")
        .select("bucket", "node", F.coalesce("component", "node").alias("component"))
    )
    is_mixed = F.min("component") != F.max("component")
    mixed = members.groupBy("bucket").agg(is_mixed.alias("is_mixed")).filter("is_mixed")
    return (
        lookup(members, mixed, "bucket", spread_by="node")
        .select("node", "component")
        .distinct()
    )


def _find_cross_cluster_pairs(texts: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return all pairs of ``texts`` from different clusters that pass the prefix filter.

    The shorter text of a pair must satisfy ``room >= length``. Texts that share only boilerplate do
    not, so they are never indexed. The rest are first joined at cluster level, which avoids
    generating pairs within a large cluster.
    """
    probes = pinned(_select_rarest_shingles(texts, minhash))
    index_entries = probes.filter("room >= length").toDF(
        "shingle", "partner", "partner_component", "partner_length", "partner_room"
    )
    join_keys = ["shingle", "partner_component"]
    cluster_bounds = index_entries.groupBy(*join_keys).agg(
        F.min("partner_length").alias("partner_length"),
        F.max("partner_room").alias("partner_room"),
    )
    length_filter = F.expr(
        "partner_length <= least(length, room) AND length <= partner_room"
    )
    candidates = (
        lookup(probes, cluster_bounds, "shingle", spread_by="node")
        .filter(length_filter & (F.col("component") != F.col("partner_component")))
        .select(*join_keys, "node", "length", "room")
    )
    pairs = lookup(
        pinned(candidates), index_entries, join_keys, spread_by="node"
    ).filter(length_filter)
    endpoints = F.greatest("node", "partner").alias("node"), F.least(
        "node", "partner"
    ).alias("partner")
    return pairs.select(*endpoints).distinct()


def _select_rarest_shingles(texts: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return each text's rarest shingles, with its ``node``, ``component``, ``length`` and ``room``.

    Shingles are sorted by ascending frequency. If a shingle is the first that a text shares with a
    partner, only it and later ones can match. ``room`` is the maximum partner length for which
    those shingles can still reach the threshold.
    """
    shingles_udf = make_row_udf(
        texts.sparkSession, minhash.labelled_shingles, "array<bigint>"
    )
    shingles = (
        pinned(texts)
        .select("node", "component", shingles_udf("words").alias("all"))
        .withColumn("length", F.size("all"))
        .select("node", "component", "length", F.explode("all").alias("shingle"))
    )
    shared_shingles = pinned(shingles.groupBy("shingle").count().filter("count > 1"))
    sorted_shingles = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
        "shingle"
    ]
    min_overlap = F.ceil(F.col("length") * minhash.threshold - TOLERANCE)
    prefix = F.slice(
        "shared", 1, F.greatest(F.size("shared") - min_overlap + 1, F.lit(0))
    )
    max_total_length = (
        F.col("n_shared") - F.col("position") + TOLERANCE
    ) / minhash.matched_share
    return (
        shingles.join(shared_shingles, "shingle")
        .repartition("node")
        .groupBy("node", "component", "length")
        .agg(sorted_shingles.alias("shared"))
        .withColumn("n_shared", F.size("shared"))
        .select("*", F.posexplode(prefix).alias("position", "shingle"))
        .withColumn("room", F.floor(max_total_length) - F.col("length"))
        .select("shingle", "node", "component", "length", "room")
    )
