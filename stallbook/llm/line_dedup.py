"""Remove lines repeated across many documents, such as menus and footers, without Python UDFs.

Only line hashes are range-partitioned and sorted. The result is a compressed bitmap per document
marking the lines to keep; the texts are read again only to apply it.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.llm.corpus import (
    DOCUMENT_KEY,
    document_key_columns,
    temp_column_name,
    join_annotations,
    with_text,
)
from stallbook.operators.joins import lookup
from stallbook.sources.scratch import pinned

WORD_BITS = 64
_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
_LINE_HASH_COLUMNS = ("high", "low")


def deduplicate_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
    with_counts: bool = True,
) -> DataFrame:
    """Remove repeated lines from ``text``, optionally adding ``n_lines`` and ``n_dropped``.

    ``build_keep_bitmaps`` decides which lines to drop. The rest are left unchanged and joined with
    line feeds. All rows are returned, including duplicates, null ids and rows with no text left. A
    null text counts as one empty line and becomes an empty string. Empty input gives empty output.
    """
    bitmaps = pinned(build_keep_bitmaps(docs, min_documents, min_length, keep_first))
    return apply_bitmaps(docs, bitmaps, with_counts)


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a ``keep`` bitmap for each document with dropped lines.

    Lines are compared after trimming ASCII whitespace and lowercasing A to Z. The bitmap is a list
    of indexed 64-bit words; a set bit keeps a line, and all-ones words are omitted. Rows with the
    same id and text count as one document.

    Args:
        min_documents: Drop lines that occur in at least this many documents.
        min_length: Always keep lines with fewer code points than this after trimming.
        keep_first: Keep each line's first occurrence, ordered by id (nulls last) and position.
    """
    lines = pinned(_hash_lines(docs, min_length))
    repeated = _find_first_occurrences(lines).filter(
        F.col("documents") >= min_documents
    )
    dropped = lookup(
        lines, repeated, _LINE_HASH_COLUMNS, spread_by="doc_id", sized_like=lines
    )
    if keep_first:
        dropped = dropped.filter(_place() != F.col("first"))

    index = (F.col("position") / WORD_BITS).cast("int").alias("index")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col("position") % WORD_BITS
    )
    words = dropped.groupBy(*DOCUMENT_KEY, index).agg(
        F.bitwise_not(F.bit_or(bit)).alias("bits")
    )
    bitmap = F.sort_array(F.collect_list(F.struct("index", "bits")))
    return words.groupBy(*DOCUMENT_KEY).agg(bitmap.alias("keep"))


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, with_counts: bool = True
) -> DataFrame:
    """Filter each document's lines by its keep bitmap."""
    bitmap_col = temp_column_name()
    lines_col = temp_column_name()
    kept_col = temp_column_name()

    def should_keep_line(_: Column, position: Column) -> Column:
        word = F.get(F.col(bitmap_col), (position / WORD_BITS).cast("int"))
        return F.coalesce(F.getbit(word, position % WORD_BITS) == 1, F.lit(True))

    annotated = (
        join_annotations(
            docs,
            bitmaps.select(
                *DOCUMENT_KEY, _decompress_bitmap(F.col("keep")).alias(bitmap_col)
            ),
        )
        .withColumn(lines_col, _split_lines())
        .withColumn(kept_col, F.filter(lines_col, should_keep_line))
    )
    counts = {
        "n_lines": F.size(lines_col).cast("bigint"),
        "n_dropped": (F.size(lines_col) - F.size(kept_col)).cast("bigint"),
    }
    cleaned = with_text(annotated, F.array_join(kept_col, "\n"))
    return (cleaned.withColumns(counts) if with_counts else cleaned).drop(
        bitmap_col, lines_col, kept_col
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the document key, position and 128-bit hash of each line meeting ``min_length``."""
    line = F.col("line")
    # Both branches lowercase only A to Z; the first is several times faster.
    key = F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(
        F.translate(line, ascii_uppercase, ascii_lowercase)
    )
    stripped = F.transform(
        _split_lines(), lambda raw: F.btrim(raw, F.lit(_ASCII_WHITESPACE))
    )
    return (
        docs.select(*document_key_columns(), stripped.alias("lines"))
        .select(*DOCUMENT_KEY, F.posexplode_outer("lines").alias("position", "line"))
        .filter(F.length(line) >= min_length)
        .select(*DOCUMENT_KEY, "position", key.alias("key"))
        .withColumns({"high": F.xxhash64("key"), "low": F.xxhash64(F.lit(1), "key")})
        .drop("key")
    )


def _find_first_occurrences(lines: DataFrame) -> DataFrame:
    """Return each line hash's ``first`` occurrence and the number of ``documents`` containing it.

    Range partitioning on the hash plus a per-document salt spreads very common lines over several
    partitions to avoid skew. Each slice is scanned in order, counting each document once.
    """
    n_slices = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    window = Window.partitionBy(*_LINE_HASH_COLUMNS, "slice").orderBy(
        *DOCUMENT_KEY, "position"
    )
    document_key = F.struct(*DOCUMENT_KEY)
    return (
        lines.withColumn("slice", F.pmod(F.hash(*DOCUMENT_KEY), F.lit(n_slices)))
        .repartitionByRange(*_LINE_HASH_COLUMNS, "slice")
        .withColumn(
            "is_first", ~F.lag(document_key).over(window).eqNullSafe(document_key)
        )
        .filter("is_first")
        .groupBy(*_LINE_HASH_COLUMNS)
        .agg(F.count("*").alias("documents"), F.min(_place()).alias("first"))
    )


def _decompress_bitmap(bitmap: Column) -> Column:
    """Expand a compressed bitmap by restoring the omitted all-ones words before each entry."""

    def expand_entry(entry: Column, position: Column) -> Column:
        prev_index = F.coalesce(F.get(bitmap, position - 1)["index"], F.lit(-1))
        ones = F.array_repeat(F.lit(-1).cast("bigint"), entry["index"] - prev_index - 1)
        return F.concat(ones, F.array(entry["bits"]))

    return F.flatten(F.transform(bitmap, expand_entry))


def _split_lines() -> Column:
    return F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\n")


def _place() -> Column:
    return F.struct(
        F.col("doc_id").isNull().alias("has_no_id"), *DOCUMENT_KEY, "position"
    )
