import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stallbook.llm.fuzzy_repeats import WORD_TYPE, FuzzySearch
from tests.llm.texts import edit_distances, apply_random_edits
from tests.support import record_calls

SEARCH = FuzzySearch(15, 0.8)


def has_matching_passage(words: list[int], source: list[int]) -> bool:
    """Check by brute force whether a matching passage spans the midpoint of both sequences."""

    def find_alignment_ends(query: list[int], target: list[int]) -> list[tuple]:
        return [
            (i, j, edits)
            for i in range(1, len(query) + 1)
            for j, edits in enumerate(edit_distances(query[:i], target))
            if j and query[i - 1] == target[j - 1]
        ]

    left, right = (
        find_alignment_ends(
            *([word for word in text[side] if word] for text in (words, source))
        )
        for side in (slice(SEARCH.reach - 1, None, -1), slice(SEARCH.reach, None))
    )
    return any(
        min(i + k, j + m) >= SEARCH.min_words
        and 5 * (left_edits + right_edits) <= max(i + k, j + m)
        for i, j, left_edits in [(0, 0, 0), *left]
        for k, m, right_edits in right
    )


def generate_seed_contexts(
    rng: random.Random, count: int, vocabulary: range
) -> list[list[int]]:
    """Generate random contexts around a shared seed. The last two are near-duplicates."""
    contexts = [
        [rng.choices(vocabulary, k=9) for _ in range(2)] for _ in range(count - 1)
    ]
    contexts.append(
        [
            apply_random_edits(side, rng.randint(0, 7), rng, vocabulary)
            for side in contexts[-1]
        ]
    )
    seed = [*range(1, SEARCH.seed_words + 1)]
    padding = [0] * SEARCH.reach
    return [
        (padding + left)[-SEARCH.reach :] + (seed + right + padding)[: SEARCH.reach]
        for left, right in contexts
    ]


def make_open_occurrence(
    doc_id: int, context: list[int], previous_word: int = 0
) -> dict:
    words = np.array(context, WORD_TYPE).tobytes()
    return {
        "doc_id": doc_id,
        "open": True,
        "is_source": True,
        "before": previous_word,
        "words": words,
    }


def test_seed_length_is_derived_from_similarity_threshold():
    assert [
        FuzzySearch(50, threshold).seed_words for threshold in (0.7, 0.8, 0.9, 1)
    ] == [3, 4, 8, 50]


def test_seed_extension_has_no_false_negatives_or_false_positives():
    rng, outcomes = random.Random(15), Counter()
    for _ in range(600):
        source, edited = generate_seed_contexts(
            rng, 2, range(1, rng.choice([4, 10, 1000]))
        )
        passage = SEARCH.passage_through(edited, source, SEARCH.reach, SEARCH.reach)
        assert passage or not has_matching_passage(edited, source)
        if passage:
            segments = (
                edited[passage.x_start : passage.x_end],
                source[passage.y_start : passage.y_end],
            )
            assert edit_distances(*segments)[-1] <= passage.edits
            assert passage.similarity >= 0.8 and len(segments[0]) >= SEARCH.min_words
        outcomes[bool(passage)] += 1
    assert min(outcomes[True], outcomes[False]) >= 50


@pytest.mark.parametrize("count", [2, 10, 70])
def test_filters_do_not_drop_matching_sources(count):
    rng = random.Random(16)
    for _ in range(40):
        rows = generate_seed_contexts(rng, count, range(1, rng.choice([4, 10, 1000])))
        occurrences = [
            {"doc_id": n, "open": n == count - 1, "is_source": True, "before": 0}
            | {"words": np.array(row, WORD_TYPE).tobytes()}
            for n, row in enumerate(rows)
        ]
        first_source = min(
            (source for _, source in SEARCH.matches(occurrences)), default=count - 1
        )
        assert not any(
            has_matching_passage(rows[-1], row) for row in rows[:first_source]
        )


def test_skips_alignment_for_texts_sharing_only_vocabulary(monkeypatch):
    alignments = record_calls(monkeypatch, FuzzySearch, "_share_enough")
    rng = random.Random(17)
    search = FuzzySearch(50, 0.8)
    rows = np.array(
        [rng.choices(range(5, 200), k=2 * search.reach) for _ in range(100)]
    )
    rows[:, search.reach : search.reach + 4] = [1, 2, 3, 4]
    occurrences = [
        {"doc_id": n, "open": True, "is_source": True, "before": 0}
        | {"words": row.astype(WORD_TYPE).tobytes()}
        for n, row in enumerate([*rows, rows[40]])
    ]
    assert search.matches(occurrences) == [(100, 40)]
    assert [len(sources) for *_, sources in alignments] == [1]


def test_avoids_pairwise_comparison_for_short_single_word_runs(monkeypatch):
    comparisons = record_calls(monkeypatch, FuzzySearch, "_hold_enough")
    search, occurrences = FuzzySearch(50, 0.8), []
    for doc_id in range(30):
        text = [100 + doc_id] * 125 + [1] * 30 + [200 + doc_id] * 125
        occurrences += [
            make_open_occurrence(doc_id, text[x : x + 250], text[x + 124])
            for x in range(27)
        ]
    assert search.matches(occurrences) == []
    assert sum(len(sources) for *_, sources in comparisons) < len(occurrences)


def test_skips_tiles_whose_occurrences_share_only_the_seed(monkeypatch):
    search_calls = record_calls(monkeypatch, FuzzySearch, "matches")
    rows = np.random.default_rng(19).integers(5, 5000, (50, 3, 250))
    rows[:, :, 125:129] = [1, 2, 3, 4]
    rows[20, 2, 100:160] = rows[20, 0, 100:160]
    tiles = pa.array(
        [
            [make_open_occurrence(*occurrence) for occurrence in enumerate(tile)]
            for tile in rows
        ]
    )
    assert FuzzySearch(50, 0.8).tile_matches(tiles) == [(62, 60)]
    assert len(search_calls) == 1


@pytest.mark.parametrize("vocabulary", [4, 10, 1000])
def test_tiled_search_finds_same_earliest_source_as_all_pairs_alignment(vocabulary):
    rng, tiles, expected = random.Random(20), [], {}
    for start in range(0, 600, 6):
        rows = generate_seed_contexts(rng, 6, range(1, vocabulary))
        tiles.append(
            [make_open_occurrence(*occurrence) for occurrence in enumerate(rows)]
        )
        for row_idx, row in enumerate(rows):
            for source_idx in reversed(range(row_idx)):
                if SEARCH.passage_through(
                    row, rows[source_idx], SEARCH.reach, SEARCH.reach
                ):
                    expected[start + row_idx] = start + source_idx
    assert expected and dict(reversed(SEARCH.tile_matches(pa.array(tiles)))) == expected
