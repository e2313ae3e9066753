"""Benchmark decontamination of training data.

Executors normalize the benchmark and write it to the shared folder in blocks of bounded size.
Documents are scanned once per block and never shuffled, and each worker indexes one block at a
time. Most benchmarks fit in a single block. ``EditBudget`` defines what counts as a leak.

Texts and items are searched without truncation. Null and empty values never match, and items are
deduplicated. Each document row is checked independently, including duplicates and rows with null
ids. An empty benchmark flags no documents, and an empty corpus yields no rows.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial
from uuid import uuid4

import numpy as np
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.corpus import temp_column_name, sanitized_text
from stallbook.llm.qgram_filter import EditBudget, QGramIndex, normalize_text
from stallbook.llm.workers import make_row_udf
from stallbook.operators.joins import union_all
from stallbook.operators.windows import OrderedGroups
from stallbook.sources.scratch import pinned, session_folder

# A block's index uses about 45 bytes per character.
CHARS_PER_BLOCK = 2_000_000


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    budget: EditBudget = EditBudget(),
    chars_per_block: int = CHARS_PER_BLOCK,
) -> DataFrame:
    """Return a (``doc_id``, ``item_id``) row for each benchmark ``text`` found in a document.

    ``start_char`` and ``end_char`` (exclusive) are code point offsets spanning the best match of
    each window. ``edits`` is the minimum edit distance across windows, and ``item_share`` is the
    fraction of the item covered by matching windows.
    """
    return union_all(
        docs.select("doc_id", leaks.alias("leaks")).select("doc_id", F.inline("leaks"))
        for leaks in _build_search_expressions(benchmark, budget, chars_per_block)
    )


def drop_contaminated_docs(
    docs: DataFrame,
    benchmark: DataFrame,
    budget: EditBudget = EditBudget(),
    chars_per_block: int = CHARS_PER_BLOCK,
) -> DataFrame:
    """Drop the documents that ``find_benchmark_leaks`` would flag, preserving all columns."""
    leaks_col = temp_column_name()
    for block_index, leaks in enumerate(
        _build_search_expressions(benchmark, budget, chars_per_block)
    ):
        # Materialize between blocks so that an executor does not hold every index at once.
        annotated = (pinned(docs) if block_index else docs).withColumn(leaks_col, leaks)
        docs = annotated.filter(F.size(leaks_col) == 0).drop(leaks_col)
    return docs


def _build_search_expressions(
    benchmark: DataFrame, budget: EditBudget, chars_per_block: int
) -> Iterator[Column]:
    """For each benchmark block, yield an expression that finds leaks in a document's text."""
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    return_type = (
        f"array<struct<item_id {id_type}, start_char int, end_char int, edits int,"
        " item_share double>>"
    )
    for block in _distribute_benchmark_blocks(benchmark, budget, chars_per_block) or [
        None
    ]:
        search = partial(_find_leaks_in_block, block, budget)
        yield make_row_udf(benchmark.sparkSession, search, return_type)(
            sanitized_text()
        )


def _distribute_benchmark_blocks(
    benchmark: DataFrame, budget: EditBudget, chars_per_block: int
) -> list[str]:
    """Write the benchmark as block files, distribute them to executors and return their names.

    Each block holds at most ``chars_per_block`` characters plus one item.
    """
    spark = benchmark.sparkSession
    normalize_udf = make_row_udf(spark, _pack_code_points, "binary")
    num_chars = (F.length("codes") / np.dtype(np.uint32).itemsize).cast("bigint")
    items = pinned(
        benchmark.select("item_id", sanitized_text().alias("text"))
        .distinct()
        .select("item_id", normalize_udf("text").alias("codes"))
        .filter(num_chars >= budget.min_chars)
        .withColumn("row_id", F.monotonically_increasing_id())
    )
    # New executors fetch every file ever added, so these files must outlive any scratch scope.
    path = f"{session_folder(spark).path}/benchmark-{uuid4().hex}"
    blocks = (
        OrderedGroups(items, [], [], "row_id")
        .running_sum(num_chars, "end")
        .groupBy(F.floor((F.col("end") - num_chars) / chars_per_block).alias("block"))
        .agg(F.collect_list(F.struct("item_id", "codes")).alias("items"))
    )
    blocks.write.option("maxRecordsPerFile", 1).parquet(path)
    saved_blocks = spark.read.schema(blocks.schema).parquet(path)
    file_names = sorted(
        name for (name,) in saved_blocks.select("_metadata.file_name").collect()
    )
    for name in file_names:
        spark.sparkContext.addFile(f"{path}/{name}")
    return file_names


def _pack_code_points(text: str) -> bytes:
    return normalize_text(text)[0].astype(np.uint32).tobytes()


def _find_leaks_in_block(
    block: str | None, budget: EditBudget, text: str
) -> list[tuple]:
    return find_leaks(_build_indexes(block, budget), text) if block else []


@lru_cache(maxsize=1)
def _build_indexes(block: str, budget: EditBudget) -> list[QGramIndex]:
    items_by_gram_size = defaultdict(list)
    with pq.ParquetFile(SparkFiles.get(block)) as file:
        (items,) = file.read(use_threads=False)["items"].to_pylist()
    for item in items:
        code_points = np.frombuffer(item["codes"], np.uint32)
        items_by_gram_size[budget.gram_size(len(code_points))].append(
            (item["item_id"], code_points)
        )
    return [QGramIndex(group, budget) for group in items_by_gram_size.values()]


def find_leaks(indexes: list[QGramIndex], text: str) -> list[tuple]:
    """Return the leaks in ``text``, with code point offsets mapped back to the original text."""
    code_points, keep_mask = normalize_text(text)
    leaks = [leak for index in indexes for leak in index.leaks(code_points)]
    original_offsets = keep_mask.nonzero()[0] if leaks else None
    return [
        (
            item_id,
            int(original_offsets[start]),
            int(original_offsets[end - 1]) + 1,
            edits,
            coverage,
        )
        for item_id, start, end, edits, coverage in leaks
    ]
