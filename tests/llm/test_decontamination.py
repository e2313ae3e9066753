import random
from collections import Counter

import pytest

from stallbook.llm import qgram_filter
from stallbook.llm.decontamination import (
    find_benchmark_leaks,
    find_leaks,
    drop_contaminated_docs,
)
from stallbook.llm.qgram_filter import EditBudget, QGramIndex, normalize_text
from tests.llm.texts import (
    assert_extra_columns_preserved,
    make_edge_case_rows,
    make_documents_df,
    edit_distances,
    apply_random_edits,
    generate_text,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_best_match(
    item: str, text: str, budget: EditBudget
) -> tuple[int, float] | None:
    """Return the item's minimum edit distance and coverage, or None if no window matches.

    Every window of the item is aligned at every position in the text.
    """
    window_size = min(budget.window, len(item))
    distances = {
        start: min(
            edit_distances(item[start : start + window_size], text, start_anywhere=True)
        )
        for start in range(len(item) - window_size + 1)
    }
    match_starts = [
        start for start in distances if distances[start] <= budget.edits(window_size)
    ]
    covered = {
        pos for start in match_starts for pos in range(start, start + window_size)
    }
    return (min(distances.values()), len(covered) / len(item)) if match_starts else None


@pytest.mark.parametrize("alphabet", ["ab", "abcdefgh"])
@pytest.mark.parametrize("in_parts", [False, True])
def test_qgram_filter_matches_brute_force(monkeypatch, alphabet, in_parts):
    if in_parts:
        monkeypatch.setattr(qgram_filter, "HITS_AT_ONCE", 40)
        monkeypatch.setattr(qgram_filter, "WINDOWS_AT_ONCE", 25)
    rng = random.Random(11)
    budget = EditBudget(24, 0.125, 16)
    outcomes = Counter()
    for _ in range(100):
        items = ["".join(rng.choices(alphabet, k=size)) for size in (20, 24, 34)]
        edited_item = apply_random_edits(
            rng.choice(items), rng.randint(0, 7), rng, alphabet
        )
        padding = [
            "".join(rng.choices(alphabet, k=rng.choice([0, 25]))) for _ in range(2)
        ]
        text = "".join(edited_item).join(padding)
        index = QGramIndex(
            [(n, normalize_text(item)[0]) for n, item in enumerate(items)], budget
        )
        actual = {leak[0]: leak[3:] for leak in find_leaks([index], text)}
        assert [actual.get(n) for n in range(3)] == [
            brute_force_best_match(x, text, budget) for x in items
        ]
        outcomes[bool(actual)] += 1
    assert min(outcomes[True], outcomes[False]) >= 5


@pytest.mark.parametrize("chars_per_block", [1_000_000, 300])
def test_locates_leaks_and_drops_contaminated_docs_with_edge_cases(
    spark, chars_per_block
):
    question = generate_text(1, 40)
    other_item = generate_text(2, 40)
    short_item = "Wie groß ist der Mond wirklich?"
    items = [(1, question), (1, question), (2, other_item), (None, short_item)]
    items += [(4, None), (5, ""), (6, "said")]
    misspelled = "".join("é" if n % 20 == 10 else c for n, c in enumerate(other_item))
    contaminated_rows = [
        (100, f"🙂 Über:  {question}. More"),
        (100, f"🙂 Über:  {question}. More"),
        (None, question.upper().replace(" ", ",\n")),
        (102, f"{generate_text(3, 80_000)} {misspelled}"),
        (103, f"{question[100:180]} WIE GROß ist der Mund, wirklich"),
    ]
    clean_rows = [
        *make_edge_case_rows(),
        (104, f"{question[:50]} {generate_text(4, 20)} {other_item[-50:]}"),
    ]
    docs = make_documents_df(spark, clean_rows + contaminated_rows, True)
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)

    leaks = find_benchmark_leaks(
        docs, benchmark, chars_per_block=chars_per_block
    ).collect()
    assert Counter(
        (leak.doc_id, leak.item_id, leak.edits) for leak in leaks
    ) == Counter(
        [
            (100, 1, 0),
            (100, 1, 0),
            (None, 1, 0),
            (102, 2, 3),
            (103, 1, 0),
            (103, None, 1),
        ]
    )
    assert (100, 1, 9, 9 + len(question), 0, 1.0) in leaks

    result = drop_contaminated_docs(
        docs, benchmark, chars_per_block=chars_per_block
    ).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(clean_rows)
    assert_extra_columns_preserved(result)


def test_benchmark_is_indexed_only_on_executors(spark, monkeypatch, either_plan):
    indexed_on_driver = []
    original_init = QGramIndex.__init__

    def spy_init(index, items, budget):
        indexed_on_driver.extend(items)
        original_init(index, items, budget)

    monkeypatch.setattr(QGramIndex, "__init__", spy_init)
    items = [(n, generate_text(n, 20)) for n in range(30)]
    docs = make_documents_df(spark, items)
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    leaks = find_benchmark_leaks(docs, benchmark, chars_per_block=1000).collect()
    assert sorted(leak[:2] for leak in leaks) == [(n, n) for n in range(30)]
    assert not indexed_on_driver


def test_finds_repetitive_item_in_repetitive_text():
    index = QGramIndex([(1, normalize_text("ha" * 60)[0])], EditBudget())
    assert [leak[3:] for leak in find_leaks([index], "ha" * 20_000)] == [(0, 1.0)]


def test_empty_benchmark_keeps_all_documents(spark):
    docs = make_documents_df(spark, make_edge_case_rows())
    assert drop_contaminated_docs(
        docs, spark.createDataFrame([], ITEMS_SCHEMA)
    ).count() == len(make_edge_case_rows())
