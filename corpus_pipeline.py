"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes a session, the output of the previous stage, and the corpus directory, which also
contains ``labels`` and ``benchmark``. All stages but the last preserve the input columns.
See each stage's underlying operator for how it handles null, empty, long and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from stallbook.llm import byte_bpe, jobs
from stallbook.llm.corpus import read_table
from stallbook.llm.decontamination import drop_contaminated_docs
from stallbook.llm.line_dedup import deduplicate_lines
from stallbook.llm.near_duplicates import deduplicate_documents
from stallbook.llm.pretokens import vocabulary_path
from stallbook.llm.toxicity import train_on_corpus, drop_toxic_docs
from stallbook.sources.scratch import pinned


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return drop_toxic_docs(docs, train_on_corpus(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents. Documents left empty are retained."""
    return deduplicate_lines(docs, with_counts=False)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of exact or near duplicates."""
    return deduplicate_documents(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a span of text from a benchmark item."""
    return drop_contaminated_docs(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, and add digests of the ids and the decoded text."""
    vocabulary = byte_bpe.Vocabulary.from_file(vocabulary_path(jobs.RANK_FILE))
    tokens = byte_bpe.with_token_ids(docs, vocabulary).drop("text")
    return byte_bpe.with_round_trip_digests(tokens, vocabulary)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results to shared scratch."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = pinned(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
