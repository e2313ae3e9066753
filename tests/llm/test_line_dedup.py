import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from stallbook.llm.line_dedup import build_keep_bitmaps, deduplicate_lines
from tests.llm.texts import (
    assert_extra_columns_preserved,
    make_edge_case_rows,
    make_documents_df,
)


def normalize_line(line: str) -> bytes:
    return line.encode().strip().lower()


def brute_force_line_dedup(rows: list[tuple], min_documents: int) -> list[tuple]:
    docs_by_line = defaultdict(set)
    for row in rows:
        for line in (row[1] or "").split("\n"):
            docs_by_line[normalize_line(line)].add(row)
    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            x
            for x in lines
            if not normalize_line(x)
            or len(docs_by_line[normalize_line(x)]) < min_documents
        ]
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return expected


def test_matches_brute_force_with_edge_cases(spark, either_plan):
    rng = random.Random(2)
    common_lines = [
        "Menu",
        " menu\t",
        "MENU\r",
        "menu\xa0",
        "Été",
        "été",
        "ÉTé",
        "",
        "  ",
        "\x0bx\x0c",
    ]
    line_pool = common_lines + [f"line {number}" for number in range(400)]
    rows = make_edge_case_rows() + [
        (
            100 + number,
            "\n".join(rng.choices(line_pool, k=rng.choice([1, 5, 70]))) + "\nfooter",
        )
        for number in range(60)
    ]
    mostly_unique_lines = [f"own {number}" for number in range(20_000)]
    for position in (63, 64, 127, 5_000, 19_999):
        mostly_unique_lines[position] = "FOOTER"
    rows += [
        (None, "footer\nno id"),
        (7, "\n".join(mostly_unique_lines)),
        *[(8, "twice\nfooter")] * 9,
    ]

    result = deduplicate_lines(
        make_documents_df(spark, rows, clashing=True), 4
    ).collect()
    actual = [(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in result]
    assert Counter(actual) == Counter(brute_force_line_dedup(rows, 4))
    assert_extra_columns_preserved(result)


def test_counts_each_line_once_per_document(spark):
    rows = [(1, "a\n" * 30 + "b"), (2, "b"), (3, "B")]
    docs = make_documents_df(spark, rows).withColumn("n_chars", F.lit(-1))
    result = deduplicate_lines(docs, 3, with_counts=False).collect()
    assert sorted(map(tuple, result)) == [
        (1, "a\n" * 29 + "a", 59),
        (2, "", 0),
        (3, "", 0),
    ]


def test_keep_first_retains_first_occurrence(spark):
    rows = [(None, "x\ny"), (5, "y\nX\nx"), (9, "x\nz")]
    result = deduplicate_lines(
        make_documents_df(spark, rows), 2, keep_first=True
    ).collect()
    assert {row.doc_id: row.text for row in result} == {None: "", 5: "y\nX", 9: "z"}


def test_bitmaps_store_only_words_with_dropped_lines(spark):
    lines = [f"own {number}" for number in range(300)]
    lines[130] = "shared"
    docs = make_documents_df(
        spark, [(1, "\n".join(lines)), (2, "shared"), (3, "untouched")]
    )
    bitmaps = {
        row.doc_id: list(map(tuple, row.keep))
        for row in build_keep_bitmaps(docs, 2).collect()
    }
    assert bitmaps == {1: [(2, ~0b100)], 2: [(0, ~0b1)]}
