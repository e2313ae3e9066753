import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from stallbook.llm.components import connected_components
from stallbook.llm.near_duplicates import cluster_near_duplicates, deduplicate_documents
from stallbook.llm.order_minhash import WORD_TYPE, OrderMinHash, banded_matches
from stallbook.llm.words import packed_words
from stallbook.sources.scratch import pinned
from tests.llm.texts import (
    assert_extra_columns_preserved,
    make_documents_df,
    apply_random_edits,
    generate_text,
    words,
)


def lcs_length(left: list, right: list) -> int:
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for column, right_item in enumerate(right):
            row.append(
                prev_row[column] + 1
                if right_item == left_item
                else max(prev_row[column + 1], row[-1])
            )
    return row[-1]


def similarity(left_words: list[str], right_words: list[str]) -> Fraction:
    left, right = (
        [hash(tuple(w[n : n + 5])) for n in range(len(w) - 4)]
        for w in (left_words, right_words)
    )
    matches = lcs_length(left, right) if set(left) & set(right) else 0
    return Fraction(matches, max(len(left) + len(right) - matches, 1))


def min_id_per_component(num_nodes: int, edges: list[tuple]) -> dict[int, int]:
    min_ids = dict(enumerate(range(num_nodes)))
    for edge in edges:
        lower, higher = sorted(min_ids[node] for node in edge)
        min_ids = {
            node: lower if label == higher else label for node, label in min_ids.items()
        }
    return min_ids


def test_banded_alignment_is_exact_within_band():
    rng = random.Random(6)
    for _ in range(300):
        left = rng.choices(range(rng.choice([2, 5, 40])), k=rng.randint(1, 60))
        right = apply_random_edits(left, rng.randint(0, 15), rng, range(5))
        expected = lcs_length(left, right)
        sequences = (np.array(left), np.array(right))
        width = rng.choice([1, 7, 4096])
        assert (
            banded_matches(*sequences, max(len(left), len(right)) - expected, width)
            == expected
        )
        assert banded_matches(*sequences, 1, width) <= expected


def test_verification_matches_full_alignment():
    rng, outcomes = random.Random(7), Counter()
    for _ in range(300):
        vocabulary = words(1, rng.choice([2, 200]))
        original = rng.choices(vocabulary, k=rng.randint(6, 90))
        edited = apply_random_edits(original, rng.randint(0, 3), rng, vocabulary)
        packed = (
            packed_words(WORD_TYPE, " ".join(text)) for text in (original, edited)
        )
        is_similar = OrderMinHash().are_similar(*packed)
        assert is_similar == (similarity(original, edited) >= Fraction(4, 5))
        outcomes[is_similar] += 1
    assert min(outcomes[True], outcomes[False]) > 50


def test_sketches_are_sensitive_to_order_and_repetition():
    def compute_collision_rate(left: str, right: str) -> float:
        minhash = OrderMinHash(sketches=400)
        return (minhash.sketch(left)[1] == minhash.sketch(right)[1]).mean()

    first = generate_text(1, 500)
    second = generate_text(2, 500)
    assert compute_collision_rate(f"{first} {second}", f"{first} and {second}") > 0.9
    assert compute_collision_rate(f"{first} {second}", f"{second} {first}") < 0.25
    assert compute_collision_rate(first, f"{first} {first}") < 0.15


@pytest.mark.parametrize("links_per_task", [1000, 25])
def test_connected_components_on_path_star_and_pair_graphs(spark, links_per_task):
    edges = [(n, n + 1) for n in range(60)] + [(n, 100) for n in range(101, 160)]
    edges += [(n, n + 1) for n in range(200, 220, 2)] + [(100, 200), (1, 0)]
    edges_df = pinned(
        spark.createDataFrame(edges, "node bigint, partner bigint").coalesce(2)
    )
    actual = dict(connected_components(edges_df, links_per_task).collect())
    min_ids = min_id_per_component(220, edges)
    assert set(actual) == {node for edge in edges for node in edge}
    assert all(
        min_ids[node] == min_ids[component] for node, component in actual.items()
    )
    assert len(set(actual.values())) == len({min_ids[node] for node in actual})


# With one sample per sketch, most buckets mix several clusters, so edges must be found within them.
@pytest.mark.parametrize(
    "method", [OrderMinHash(), OrderMinHash(samples=1, sketches=8)]
)
def test_clusters_match_brute_force(spark, large_plan, method):
    rng, vocabulary = random.Random(8), words(0, 500)
    texts = [words(1, 60)]
    for _ in range(70):
        texts.append(
            apply_random_edits(
                rng.choice(texts), rng.choice([0, 1, 1, 2]), rng, vocabulary
            )
        )
    texts += [words(2, 45) + words(10 + n, rng.randint(2, 14)) for n in range(25)]
    texts += [words(50 + n, 30) for n in range(10)]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if similarity(texts[a], texts[b]) >= Fraction(4, 5)
    ]

    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, enumerate(map(" ".join, texts))), method
    )
    expected = min_id_per_component(len(texts), edges)
    assert sorted(clusters_df.select("doc_id", "class_id", "keep").collect()) == [
        (doc_id, min_id, doc_id == min_id) for doc_id, min_id in expected.items()
    ]
    assert 20 < len(set(expected.values())) < 80


def test_keeps_one_row_per_cluster_with_edge_cases(spark):
    long_text = generate_text(1, 60_000)
    passages = [generate_text(2, 200), generate_text(3, 200)]
    expected_rows = [
        (1, None),
        (4, "Two words"),
        (6, "two others"),
        (6, generate_text(4, 40)),
        (None, generate_text(5, 40)),
        (7, long_text),
        (9, " ".join(passages)),
        (10, " ".join(reversed(passages))),
        (11, "again " * 3000),
        (13, "again " * 30),
    ]
    duplicate_rows = [
        (2, ""),
        (3, " \n "),
        (5, " two\nWORDS "),
        (4, "Two words"),
        (None, generate_text(4, 41)),
        (None, generate_text(5, 40)),
        (8, f"{long_text[:200_000]} changed {long_text[200_500:]}"),
        (12, "again " * 2900),
    ]
    docs = make_documents_df(spark, duplicate_rows + expected_rows, clashing=True)
    deduplicated_df = deduplicate_documents(docs)
    rows = deduplicated_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected_rows)
    assert deduplicated_df.columns == docs.columns
    assert_extra_columns_preserved(rows)
