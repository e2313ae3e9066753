import random
import time
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pytest

from stallbook.llm import substring_dedup
from stallbook.llm.chaining import (
    Anchor,
    PrefixMaxTree,
    align_chain,
    find_collinear_chains,
)
from stallbook.llm.corpus import read_table
from stallbook.llm.substring_dedup import find_repeated_passages, remove_passages
from tests.llm.texts import (
    assert_extra_columns_preserved,
    make_documents_df,
    edit_distances,
    apply_random_edits,
    generate_text,
    words,
)
from tests.support import SMALL_DATA_DIR, record_calls


def get_covered_words(passages: list) -> dict[int, set[int]]:
    covered = defaultdict(set)
    for passage in passages:
        covered[passage.doc_id].update(range(passage.start_word, passage.end_word))
    return covered


def brute_force_repeated_words(rows: list) -> dict[int, set[int]]:
    """Return each document's word positions covered by a 50-gram seen in an earlier document."""
    first_doc_ids, repeated = {}, defaultdict(set)
    for doc_id, text in sorted(rows):
        tokens = text.lower().split()
        for start in range(len(tokens) - 49):
            if (
                first_doc_ids.setdefault(
                    hash(tuple(tokens[start : start + 50])), doc_id
                )
                != doc_id
            ):
                repeated[doc_id].update(range(start, start + 50))
    return repeated


def test_fenwick_tree_returns_max_of_every_prefix():
    rng = random.Random(9)
    tree = PrefixMaxTree(37, (0,))
    values = [(0,)] * 37
    for _ in range(300):
        position = rng.randrange(37)
        value = (rng.randrange(1000),)
        tree.store(position, value)
        values[position] = max(values[position], value)
        assert [tree.before(n) for n in range(38)] == [
            max([(0,), *values[:n]]) for n in range(38)
        ]


def test_chains_are_collinear_and_split_at_long_gaps():
    main = [Anchor(n, n + 100 + n // 40, 7) for n in range(0, 100, 10)]
    after_gap = [Anchor(400, 500, 7), Anchor(410, 510, 7)]
    crossing = [Anchor(45, 5, 7), Anchor(55, 15, 7), Anchor(65, 25, 7)]
    assert sorted(find_collinear_chains(after_gap + crossing + main, 64)) == [
        main,
        crossing,
        after_gap,
    ]


def test_alignment_never_underestimates_edit_distance():
    rng = random.Random(10)
    for _ in range(150):
        source = list(range(120))
        copy = apply_random_edits(source, rng.randint(0, 25), rng, range(200, 300))
        run_starts = [
            x for x in range(0, len(copy) - 4, 5) if copy[x + 3] - copy[x] == 3
        ]
        chain = [Anchor(x, copy[x], 1) for x in run_starts if copy[x] < 120]
        for alignment in align_chain(chain, copy, source, 0.8):
            spans = (
                copy[alignment.x_start : alignment.x_end],
                source[alignment.y_start : alignment.y_end],
            )
            assert edit_distances(*spans)[-1] <= alignment.edits
            assert alignment.similarity >= 0.8


def test_locates_exact_fuzzy_and_common_passages(spark, either_plan):
    exact = words(1, 50)
    short = words(2, 49)
    fuzzy = words(3, 160)
    common = words(4, 70)
    edited = [
        *fuzzy[:40],
        "new",
        *fuzzy[41:80],
        *words(5, 12),
        *fuzzy[80:120],
        *fuzzy[122:],
    ]
    phrases = [words(6 + n, 20) for n in range(3)]
    combined = [word for phrase in phrases for word in phrase]
    bodies = [
        *phrases,
        exact,
        exact,
        short,
        short,
        fuzzy,
        edited,
        combined,
        combined,
        *[common] * 80,
    ]
    padded = (
        words(100 + n, n) + body + words(300 + n, 40) for n, body in enumerate(bodies)
    )
    rows = list(enumerate(map(" ".join, padded)))
    actual = sorted(
        map(tuple, find_repeated_passages(make_documents_df(spark, rows)).collect())
    )
    assert actual == [
        (4, 4, 54, 3, 3, 53, 1.0),
        (8, 8, 178, 7, 7, 167, (170 - 15) / 170),
        (10, 10, 70, 9, 9, 69, 1.0),
        *((n, n, n + 70, 11, 11, 81, 1.0) for n in range(12, 91)),
    ]


def test_finds_duplicate_when_all_its_fragments_appear_earlier(spark):
    passage = words(1, 65)
    bodies = [passage[start : start + 45] for start in range(0, 21, 4)]
    bodies += [["again"] * 40, passage, passage, ["again"] * 50, ["again"] * 50]
    rows = [
        (n, f"{' '.join(body)} {generate_text(100 + n, 30)}")
        for n, body in enumerate(bodies)
    ]
    covered = get_covered_words(
        find_repeated_passages(make_documents_df(spark, rows)).collect()
    )
    assert covered == {8: set(range(65)), 10: set(range(50))}


def test_finds_shortest_duplicates_despite_earlier_partial_matches(spark):
    bodies = []
    for length in range(50, 65):
        passage = words(length, length)
        parts = [passage[start : start + 49] for start in range(length - 48)]
        joined_parts = [word for part in parts for word in (*part, f"after-{part[0]}")]
        bodies += (
            [*parts, passage, passage]
            if length % 2
            else [joined_parts + passage, passage]
        )
    padded = (
        words(1000 + n, 20) + body + words(2000 + n, 20)
        for n, body in enumerate(bodies)
    )
    rows = list(enumerate(map(" ".join, padded)))
    expected = brute_force_repeated_words(rows)
    assert len(expected) == 15
    assert (
        get_covered_words(
            find_repeated_passages(make_documents_df(spark, rows)).collect()
        )
        == expected
    )


def test_finds_all_fuzzy_duplicates_regardless_of_edit_positions(spark):
    # The passages and their corrupted copies are synthetic.
    rng, bodies = random.Random(14), []
    for seed in range(200):
        source = words(seed, rng.randint(50, 100))
        num_edits = int(len(source) * rng.choice([0.05, 0.1, 0.15, 0.2]))
        inner = apply_random_edits(source[1:-1], num_edits, rng, words(500 + seed, 30))
        bodies += [source, [source[0], *inner, source[-1]]]
    evenly_edited = words(800, 50)
    middle_edited = words(801, 100)
    bodies += [
        evenly_edited,
        ["changed" if n % 5 == 2 else word for n, word in enumerate(evenly_edited)],
    ]
    bodies += [middle_edited, middle_edited[:40] + words(802, 20) + middle_edited[60:]]
    texts = [
        words(1000 + n, 20) + body + words(2000 + n, 20)
        for n, body in enumerate(bodies)
    ]
    expected = {
        2 * n + 1
        for n, pair in enumerate(zip(bodies[::2], bodies[1::2]))
        if len(pair[1]) >= 50 and 5 * edit_distances(*pair)[-1] <= max(map(len, pair))
    }
    actual = find_repeated_passages(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    ).collect()
    assert len(expected) > 190
    assert expected - {passage.doc_id for passage in actual} == set()
    for doc_id, start, end, source_id, source_start, source_end, similarity in actual:
        spans = texts[doc_id][start:end], texts[source_id][source_start:source_end]
        max_length = max(map(len, spans))
        assert source_id == doc_id - 1 and end - start >= 50
        assert (
            0.8 <= similarity <= (max_length - edit_distances(*spans)[-1]) / max_length
        )


def test_finds_fuzzy_duplicate_when_its_seeds_first_appear_in_other_documents(spark):
    # The passage and its corrupted copy are synthetic.
    passage = words(1, 60)
    bodies = [
        passage[:40],
        passage[20:],
        passage,
        [*passage[:30], "changed", *passage[31:]],
    ]
    padded = (
        words(100 + n, 20) + body + words(200 + n, 20) for n, body in enumerate(bodies)
    )
    actual = find_repeated_passages(
        make_documents_df(spark, enumerate(map(" ".join, padded), 1))
    ).collect()
    assert actual == [(4, 20, 80, 3, 20, 80, 59 / 60)]


@pytest.mark.parametrize("places_per_tile", [10_000, 20])
def test_finds_fuzzy_duplicate_despite_many_partial_matches(
    spark, monkeypatch, places_per_tile
):
    monkeypatch.setattr(substring_dedup, "PLACES_PER_TILE", places_per_tile)
    # The passage and its corrupted copy are synthetic.
    passage = words(1, 60)
    copy = ["changed" if n % 7 == 5 else word for n, word in enumerate(passage)]
    bodies = [*[passage[:38], passage[22:]] * 60, passage, copy]
    padded = (
        words(100 + n, 20) + body + words(300 + n, 20) for n, body in enumerate(bodies)
    )
    actual = find_repeated_passages(
        make_documents_df(spark, enumerate(map(" ".join, padded)))
    ).collect()
    assert actual == [(121, 20, 80, 120, 20, 80, 52 / 60)]


def test_short_seeds_unique_to_one_document_are_excluded_from_join(spark, monkeypatch):
    lookup_calls = record_calls(monkeypatch, substring_dedup, "lookup")
    # The passage and its corrupted copy are synthetic.
    passage = words(1, 60)
    copy = ["changed" if n % 7 == 5 else word for n, word in enumerate(passage)]
    texts = map(" ".join, (passage + words(2, 2000), copy + words(3, 2000)))
    actual = find_repeated_passages(
        make_documents_df(spark, enumerate(texts))
    ).collect()
    assert actual == [(1, 0, 60, 0, 0, 60, 52 / 60)]
    (seeds,) = (df for df, _, join_key in lookup_calls if join_key == "seed")
    assert seeds.count() < 200


def test_multi_pass_context_comparison_finds_all_duplicates(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "MIN_WORDS_PER_PASS", 30_000)
    context_calls = record_calls(monkeypatch, substring_dedup, "_surroundings")
    # The passages and their corrupted copies are synthetic.
    texts = []
    for seed in range(20):
        passage = words(seed, 60)
        texts += [
            passage,
            ["changed" if n % 7 == 5 else word for n, word in enumerate(passage)],
        ]
    actual = find_repeated_passages(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    ).collect()
    assert sorted(actual) == [
        (n + 1, 0, 60, n, 0, 60, 52 / 60) for n in range(0, 40, 2)
    ]
    pass_sizes = [occurrences.count() for occurrences, *_ in context_calls]
    assert 2 * max(pass_sizes) < sum(pass_sizes)


@pytest.mark.parametrize("batch_size", [1, 4, 100])
def test_tiles_are_not_split_at_batch_boundaries(monkeypatch, batch_size):
    monkeypatch.setattr(substring_dedup, "TILES_AT_ONCE", 2)
    sizes = {(1, 0): 9, (1, 1): 3, (2, 1): 1, (3, 0): 2, (4, 0): 6}
    tiles = [
        [{"seed": seed, "tile": tile}] * size for (seed, tile), size in sizes.items()
    ]
    batches = pa.Table.from_pylist(sum(tiles, [])).to_batches(batch_size)
    chunks = substring_dedup._iter_complete_tiles(iter(batches))
    assert [tile for chunk in chunks for tile in chunk.to_pylist()] == tiles


def test_shuffle_files_of_completed_steps_are_cleaned_up(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    passages = find_repeated_passages(
        make_documents_df(spark, enumerate([generate_text(1, 60)] * 2))
    )
    # Spark removes shuffle files asynchronously.
    deadline = time.monotonic() + 5
    while (
        leftover_files := list_shuffle_files() - existing_files
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not leftover_files
    assert passages.collect() == [(1, 0, 60, 0, 0, 60, 1.0)]


def test_covers_all_exact_duplicates_in_concatenated_fragments(spark):
    rng, rows = random.Random(13), []
    sources = [
        words(1, 90),
        words(2, 90),
        *(words(2 + n, n) * (90 // n) for n in (1, 2, 5, 9, 15)),
    ]
    for doc_id in range(300):
        fragments = (rng.choice(sources)[rng.randrange(40) :] for _ in range(3))
        tokens = [
            word for fragment in fragments for word in fragment[: rng.randint(30, 58)]
        ]
        rows.append((doc_id, " ".join(tokens)))
    expected = brute_force_repeated_words(rows)
    covered = get_covered_words(
        find_repeated_passages(make_documents_df(spark, rows)).collect()
    )
    assert len(expected) > 100
    assert [
        doc_id for doc_id, repeated in expected.items() if repeated - covered[doc_id]
    ] == []


def test_covers_all_exact_duplicates_in_sample_data(spark):
    docs = read_table(spark, SMALL_DATA_DIR, "documents")
    expected = brute_force_repeated_words(docs.select("doc_id", "text").collect())
    covered = get_covered_words(find_repeated_passages(docs).collect())
    assert expected and all(
        repeated <= covered[doc_id] for doc_id, repeated in expected.items()
    )


def test_removes_passages_from_edge_case_rows(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 50_000)
    before_and_after = [
        (1, None, None),
        (2, "", ""),
        (3, passage, passage),
        (3, passage, passage),
        (4, f"Héllo\tthere\n{passage.upper()}  the  end ", "Héllo\tthere\nthe  end "),
        (None, passage, passage),
        (5, long_text, long_text),
        (6, f"Intro {long_text}", "Intro "),
        (6, f"Intro {long_text}", "Intro "),
        (7, "again " * 700, "again " * 700),
        (8, "again " * 500, ""),
    ]
    docs = make_documents_df(
        spark, [row[:2] for row in before_and_after], clashing=True
    )
    rows = remove_passages(docs, find_repeated_passages(docs)).collect()
    assert sorted(((row.doc_id, row.text) for row in rows), key=repr) == sorted(
        (row[::2] for row in before_and_after), key=repr
    )
    assert_extra_columns_preserved(rows)
