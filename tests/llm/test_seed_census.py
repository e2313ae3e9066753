import random
from collections import defaultdict

import numpy as np

from stallbook.llm import seed_census
from stallbook.llm.fuzzy_repeats import WORD_TYPE, FuzzySearch

SEARCH = FuzzySearch(50, 0.8)


def test_finds_candidate_seeds_that_can_start_a_match(spark, monkeypatch):
    monkeypatch.setattr(seed_census, "SEEDS_PER_BUCKET", 40)
    rng, rows, occurrences_by_seed = random.Random(18), [], defaultdict(list)
    for _ in range(200):
        words = np.array(rng.choices(range(1, 12), k=rng.randrange(120)), WORD_TYPE)
        rows += [(words.tobytes(), rng.choice([None, [[10, 70]]]))] * rng.randint(1, 3)
    for seed_arrays in filter(None, (SEARCH.seeds(*row) for row in rows)):
        for seed, *occurrence in zip(*(values.tolist() for values in seed_arrays)):
            occurrences_by_seed[seed].append(occurrence)

    expected = set()
    for seed, occurrences in occurrences_by_seed.items():
        is_open, previous_words = zip(*occurrences)
        if (
            len(occurrences) > 1
            and any(is_open)
            and (len(set(previous_words)) > 1 or 0 in previous_words)
        ):
            expected.add(seed % 2**31)
    docs = spark.createDataFrame(rows, "words binary, known array<array<int>>")
    candidates = seed_census.find_candidate_seeds(docs, 12_000, SEARCH).collect()
    assert 100 < len(expected) < len(occurrences_by_seed) / 2
    assert {row.fingerprint for row in candidates} == expected


def test_packs_eight_bytes_per_seed_and_caps_hot_seed_duplicates():
    def count_shuffle_bytes(words: np.ndarray) -> int:
        blocks = seed_census._pack_bucket_blocks(
            [SEARCH.seeds(words.astype(WORD_TYPE).tobytes(), None)], 7
        )
        return sum(map(len, blocks["marks"].to_pylist()))

    assert count_shuffle_bytes(np.arange(1, 1004)) == 8 * 1000
    assert count_shuffle_bytes(np.ones(1003)) == 8 * 2
