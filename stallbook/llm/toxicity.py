"""Toxicity classifier trained on document labels, with sentence-level attribution.

A document is modelled as a bag of sentences and is toxic if any sentence is. Sentences are scored
on word and stem features, so an insult has the same weight regardless of document length.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain
from math import exp, expm1, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm.corpus import (
    read_table,
    temp_column_name,
    sanitized_text,
    with_fields,
)
from stallbook.llm.noisy_or import BIAS, fit_noisy_or
from stallbook.llm.workers import Memo, make_row_udf, ship_library
from stallbook.sources.scratch import pinned

THRESHOLD = 0.5
FOLDS = 5
STEM_LENGTHS = (3, 4, 5, 6)
# G statistic at which a feature's regularization penalty is 1; stronger features are penalized less.
UNIT_EVIDENCE = 4.0

_SENTENCE_PATTERN = re.compile(r"\S(?:[^.!?\n。！？]++|[.!?]++(?!\s))*+[.!?。！？]*+")
# In scripts written without spaces, treat each character as a word.
_WORD_PATTERN = re.compile(r"[\u3040-\u9fff]|[^\W\u3040-\u9fff]+")
_RESULT_SCHEMA = (
    "score double, offending array<struct<start_char int, end_char int, score double>>"
)


class ToxicityModel:
    """Noisy-OR model with a leak term and word and stem weights. Stems end in a hyphen."""

    def __init__(self, leak: float, weights: Mapping[str, float]):
        self.leak, self.weights = leak, dict(weights)
        self._token_weights = Memo(self._weigh)

    def assess(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """Return the text's score and (start, end, score) for sentences that reach the threshold."""
        get_weight = self._token_weights.__getitem__
        total_hazard = self.leak
        toxic_spans = []
        for sentence in _SENTENCE_PATTERN.finditer(text):
            hazard = log1p(
                exp(min(sum(map(get_weight, sentence[0].split()), BIAS), 50))
            )
            total_hazard += hazard
            if (score := -expm1(-hazard)) >= THRESHOLD:
                toxic_spans.append((*sentence.span(), score))
        return abs(expm1(-total_hazard)), toxic_spans

    def _weigh(self, token: str) -> float:
        return sum(filter(None, map(self.weights.get, _extract_features(token))))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_features: int = 4_000,
) -> ToxicityModel:
    """Train a model on documents whose ``doc_id`` has a 0 or 1 ``toxic`` label in ``labels``.

    Null labels are ignored. Identical texts are deduplicated and treated as toxic if any copy is
    labelled toxic. If either class has no examples, the model classifies nothing as toxic.

    Args:
        max_examples: Maximum number of labelled documents, sampled uniformly by hash. Only their
            sentences' feature indices are collected to the driver.
        max_features: Maximum number of words and stems, selected by association with the label.
    """
    spark = docs.sparkSession
    sampled_labels = (
        labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int") == 1).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = pinned(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(sanitized_text().alias("text"))
        .agg(F.max("toxic").alias("toxic"))
    )
    n_toxic, n_clean = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    if not (n_toxic and n_clean):
        return ToxicityModel(0.0, {})

    g_stats = dict(
        _select_discriminative_features(examples, n_toxic, n_clean).take(max_features)
    )
    feature_indices = {feature: index for index, feature in enumerate(g_stats)}
    bag_udf = make_row_udf(
        spark,
        _build_feature_bag,
        "array<array<int>>",
        Memo(partial(_get_feature_indices, feature_indices)),
    )
    bags = sorted(examples.select("toxic", bag_udf("text")).collect())
    penalties = (UNIT_EVIDENCE / np.array(list(g_stats.values()))) ** 2
    leak, weights = fit_noisy_or(bags, penalties)
    return ToxicityModel(
        leak, {name: w for name, w in zip(g_stats, weights.tolist()) if w > 0}
    )


def train_on_corpus(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a model on a folder's ``documents`` and ``labels``, excluding the held-out fold."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return train_toxicity(read_table(spark, folder, "documents"), labels)


def is_held_out() -> Column:
    """Return whether ``doc_id`` belongs to the held-out evaluation fold."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    return (fold == 0).alias("held_out")


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each text's toxicity ``score`` (0 to 1) and its ``offending`` sentences.

    Sentence offsets are in code points and end-exclusive. Null and empty texts get the lowest
    possible score. Each row is scored on its text alone, without truncation or a shuffle. Empty
    input returns no rows.
    """
    return with_fields(docs, _predict_toxicity(docs, model))


def drop_toxic_docs(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows of ``docs`` that ``with_toxicity`` scores below the threshold, unchanged."""
    score_col = temp_column_name()
    scored = docs.withColumn(score_col, _predict_toxicity(docs, model)["score"])
    return scored.filter(F.col(score_col) < THRESHOLD).drop(score_col)


def _predict_toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    return make_row_udf(docs.sparkSession, ToxicityModel.assess, _RESULT_SCHEMA, model)(
        sanitized_text()
    )


def _select_discriminative_features(
    examples: DataFrame, n_toxic: int, n_clean: int
) -> DataFrame:
    """Select features at least twice as common in toxic documents, by descending G statistic."""
    ship_library(examples.sparkSession.sparkContext)
    toxic, clean = F.col("toxic"), F.col("clean")
    rate = (toxic + clean) / (n_toxic + n_clean)
    cells = [
        (toxic, rate * n_toxic),
        (clean, rate * n_clean),
        (n_toxic - toxic, (1 - rate) * n_toxic),
        (n_clean - clean, (1 - rate) * n_clean),
    ]
    terms = (
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)
        for observed, expected in cells
    )
    return (
        examples.mapInArrow(
            _count_document_frequencies, "feature string, toxic bigint, clean bigint"
        )
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((toxic >= 2) & (toxic / n_toxic >= 2 * clean / n_clean))
        .select("feature", (2 * sum(terms)).alias("evidence"))
        .orderBy(F.desc("evidence"), "feature")
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean documents that contain each feature, per batch."""
    for batch in batches:
        get_features = Memo(_extract_features, capacity=100_000).__getitem__
        toxic, clean = Counter(), Counter()
        for text, is_toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            doc_features = set(
                chain.from_iterable(map(get_features, set(text.as_py().split())))
            )
            (toxic if is_toxic else clean).update(doc_features)
        names = list(toxic.keys() | clean.keys())
        counts = (
            pa.array([freq.get(n, 0) for n in names], pa.int64())
            for freq in (toxic, clean)
        )
        columns = [pa.array(names, pa.string()), *counts]
        yield pa.record_batch(columns, ["feature", "toxic", "clean"])


def _build_feature_bag(numbers_of: Memo, text: str) -> list[list[int]]:
    sentence_counts = Counter(
        tuple(
            sorted(chain.from_iterable(map(numbers_of.__getitem__, sentence.split())))
        )
        for sentence in _SENTENCE_PATTERN.findall(text)
    )
    return [[count, *indices] for indices, count in sentence_counts.items()]


def _get_feature_indices(numbers: Mapping[str, int], token: str) -> tuple[int, ...]:
    return tuple(
        numbers[feature] for feature in _extract_features(token) if feature in numbers
    )


def _extract_features(token: str) -> list[str]:
    words = _WORD_PATTERN.findall(token.lower())
    return words + [
        word[:n] + "-" for word in words for n in STEM_LENGTHS if n <= len(word)
    ]
