"""Small test corpora and helpers. All text is synthetic."""

import random
from collections.abc import Sequence
from string import ascii_lowercase

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "It's 12,345.6 o'clock, we'll've  said   \n\n  twice ",
    "naïve Straße İstanbul ǅ e\u0301 ١٢٣ ½ 日本語のテキスト 🙂👩\u200d👩\u200d👧",
    "controls \x00\x1c\x1d\x1e\x1f\x7f\x85\xa0\u2028\u200b\ufeff\ufffd\uffff end",
    "newer than some Unicode tables: a\u0558b 1\U00011de02 \u1c89x \U000323b0\U0010ffff",
    "one<|endoftext|>two <|endoftext|> <|endoftext|><|endoftext|<|endoftext|>",
    "a" * 30_000,
    "ab" * 9_000 + " " * 5_000 + "7" * 3_000 + "!?" * 2_000,
    "word after word, " * 20_000,
]

# Column names the operators use internally, for testing name collisions.
CLASHING_COLUMNS = """
    text_hash node keep lines line position key index bits first bucket buckets words fingerprint
    n_rows seeds seed x count leaks day request verdict path tile other vector kept.dotted
""".split()


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8))) for _ in range(count)
    ]


def generate_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def apply_random_edits(
    items: Sequence, num_edits: int, rng: random.Random, alphabet: Sequence
) -> list:
    """Return a copy of ``items`` with ``num_edits`` random insertions, deletions or substitutions."""
    result = list(items)
    for _ in range(num_edits):
        position = rng.randrange(len(result) + 1)
        num_removed, num_added = rng.choice([(0, 1), (1, 0), (1, 1)])
        result[position : position + num_removed] = rng.choices(alphabet, k=num_added)
    return result


def edit_distances(
    pattern: Sequence, text: Sequence, start_anywhere: bool = False
) -> list[int]:
    """Return the last row of the full Levenshtein distance matrix."""
    row = [0] * (len(text) + 1) if start_anywhere else list(range(len(text) + 1))
    for pattern_item in pattern:
        prev_row, row = row, [row[0] + 1]
        for j, text_item in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_item != pattern_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def make_edge_case_rows(texts: Sequence[str | None] = EDGE_CASE_TEXTS) -> list[tuple]:
    """Return (doc_id, text) rows, plus a duplicate row, a duplicate ID and a null ID."""
    return [*enumerate(texts), (4, texts[4]), (4, texts[5]), (None, texts[6])]


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple], clashing: bool = False
) -> DataFrame:
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    if clashing:
        columns |= {
            name: pa.array([name] * len(rows), pa.string()) for name in CLASHING_COLUMNS
        }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def assert_extra_columns_preserved(rows: Sequence) -> None:
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def run_duckdb_query(sql: str, folder: str, tables: Sequence[str]) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).fetchall()
