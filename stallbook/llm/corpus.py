"""Helpers for document tables. Operators require only ``doc_id`` and ``text`` columns.

Null text is treated as empty. Ids may be null or duplicated, so a document is identified by its id
and text together. Other columns pass through regardless of name, except that an output column
replaces an input column with the same name.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_KEY = ("doc_id", "text_hash")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def document_key_columns() -> list[Column]:
    """Return the column expressions for ``DOCUMENT_KEY``."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def with_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add a column for each field of a struct, evaluating the struct only once."""
    struct_col = temp_column_name()
    return _flatten_struct(df.withColumn(struct_col, struct_expr), struct_col)


def join_annotations(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join ``annotations`` to ``docs`` on ``DOCUMENT_KEY``, adding the non-key columns.

    Annotations grow with the corpus, so they are never broadcast. A shuffle hash join with the
    annotations as the build side avoids sorting the texts. Pin the annotations first so that Spark
    can split partitions skewed by heavily duplicated rows.
    """
    id_col = temp_column_name()
    hash_col = temp_column_name()
    struct_col = temp_column_name()
    packed = annotations.select(
        F.col("doc_id").alias(id_col),
        F.col("text_hash").alias(hash_col),
        F.struct(*annotations.drop(*DOCUMENT_KEY).columns).alias(struct_col),
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col(id_col)) & (
        F.xxhash64("text") == F.col(hash_col)
    )
    joined = docs.join(packed.hint("shuffle_hash"), join_condition, "left")
    return _flatten_struct(joined.drop(id_col, hash_col), struct_col)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace ``text`` and recompute ``n_chars`` if it exists as an int or bigint column."""
    updated = docs.withColumn("text", text)
    n_chars_type = dict(docs.dtypes).get("n_chars")
    if n_chars_type not in ("int", "bigint"):
        return updated
    return updated.withColumn("n_chars", F.length("text").cast(n_chars_type))


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )
