"""Jobs that run the operators on the tables in a corpus folder, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm import (
    byte_bpe,
    decontamination,
    personal_data,
    substring_dedup,
    toxicity,
)
from stallbook.llm.corpus import read_table
from stallbook.llm.line_dedup import deduplicate_lines
from stallbook.llm.near_duplicates import cluster_near_duplicates
from stallbook.llm.personal_data_rules import RULES
from stallbook.llm.pretokens import vocabulary_path
from stallbook.llm.token_counts import with_token_counts
from stallbook.llm.vector_search import find_neighbors_for_sample

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"


def token_counts(
    spark: SparkSession,
    folder: str,
    *,
    tokenizer_dir: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    tokenizer_file = vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    return with_token_counts(_read_texts(spark, folder), tokenizer_file).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    vocabulary = byte_bpe.Vocabulary.from_file(
        vocabulary_path(RANK_FILE, tokenizer_dir)
    )
    tokens = byte_bpe.with_token_ids(_read_texts(spark, folder), vocabulary).drop(
        "text"
    )
    return byte_bpe.with_round_trip_digests(tokens, vocabulary).drop("token_ids")


def repeated_passages(
    spark: SparkSession, folder: str, *, min_words: int = 50
) -> DataFrame:
    """Find long passages that also occur in an earlier document, exactly or with a few edits."""
    search = substring_dedup.PassageSearch(min_words)
    return substring_dedup.find_repeated_passages(_read_texts(spark, folder), search)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark items in documents, with the location and extent of each overlap."""
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.find_benchmark_leaks(_read_texts(spark, folder), benchmark)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and list offending sentences, holding out 20% of labels."""
    scored = toxicity.with_toxicity(
        _read_texts(spark, folder), toxicity.train_on_corpus(spark, folder)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", toxicity.is_held_out(), "score", predicted, "offending"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: counts and a digest of the base spans, plus a list of all spans."""
    docs = _read_texts(spark, folder)
    annotated = personal_data.with_pii_spans(
        docs, personal_data.train_span_classifier(docs)
    )
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return annotated.select(
        "doc_id",
        *(
            count_base_spans(rule.kind).alias(f"n_{rule.kind}")
            for rule in RULES
            if rule.is_base
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its smallest document id."""
    return cluster_near_duplicates(_read_texts(spark, folder)).select(
        "doc_id", "class_id", "keep"
    )


def nearest_embeddings(
    spark: SparkSession, folder: str, *, step: int = 50, k: int = 5
) -> DataFrame:
    """Find the exact top-k by inner product for embeddings whose id is a multiple of ``step``."""
    return find_neighbors_for_sample(read_table(spark, folder, "embeddings"), step, k)


def line_dedup(
    spark: SparkSession, folder: str, *, min_documents: int = 10
) -> DataFrame:
    """Count each document's boilerplate lines and compute a digest of the text without them."""
    return deduplicate_lines(_read_texts(spark, folder), min_documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
