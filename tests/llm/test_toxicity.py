import random
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from stallbook.llm import jobs
from stallbook.llm.corpus import read_table
from stallbook.llm.toxicity import (
    train_on_corpus,
    train_toxicity,
    with_toxicity,
    drop_toxic_docs,
)
from tests.llm.texts import (
    assert_extra_columns_preserved,
    make_edge_case_rows,
    make_documents_df,
    words,
)
from tests.support import DATA_DIR, TINY_DATA_DIR

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Made-up insults.
INSULTS = ["grobble", "snarkwit"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(12)
    vocabulary = words(0, 150)
    rows = []
    labels = []
    for doc_id in range(100, 400):
        sentences = [rng.choices(vocabulary, k=8) for _ in range(rng.randint(1, 9))]
        if doc_id % 4 == 0:
            rng.choice(sentences)[3] = rng.choice(INSULTS)
        rows.append(
            (doc_id, " ".join(" ".join(sentence) + "." for sentence in sentences))
        )
        labels.append((doc_id, int(doc_id % 4 == 0)))
    labels += [(0, 1), (1, 0), (4, None), (None, 1), (11, 0), (100, 1), (999, 1)]
    docs = make_documents_df(spark, rows + make_edge_case_rows(), clashing=True)
    return train_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_model_trained_on_document_labels_locates_toxic_sentences(spark, model):
    text = "Fine 🙂 day. You GROBBLE, you!\nVersion 1.5 is out. Such snarkwits"
    row = with_toxicity(make_documents_df(spark, [(1, text)]), model).first()
    assert [text[start:end] for start, end, _ in row.offending] == [
        "You GROBBLE, you!",
        "Such snarkwits",
    ]
    first_score, second_score = (sentence.score for sentence in row.offending)
    assert row.score == pytest.approx(
        1 - (1 - first_score) * (1 - second_score), abs=0.01
    )


def test_document_length_causes_no_false_negatives_or_positives(spark, model):
    long_text = "Nothing to see here. " * 30_000
    clean_rows = [*make_edge_case_rows(), (50, long_text)]
    docs = make_documents_df(
        spark,
        [*clean_rows, (51, f"{long_text}What a grobble."), (None, "grobble")],
        True,
    )
    actual = drop_toxic_docs(docs.withColumn("score", F.lit("mine")), model).collect()
    assert [(row.doc_id, row.text, row.score) for row in actual] == [
        (*r, "mine") for r in clean_rows
    ]
    assert_extra_columns_preserved(actual)
    assert all(0 <= row.score <= 1 for row in with_toxicity(docs, model).collect())


def test_score_is_near_zero_without_toxic_training_examples(spark):
    docs = make_documents_df(spark, [(1, "grobble")])
    negatives_only_model = train_toxicity(
        docs, spark.createDataFrame([(1, 0)], LABELS_SCHEMA)
    )
    assert with_toxicity(docs, negatives_only_model).first().score < 0.01


def test_held_out_recall_and_precision_meet_thresholds(spark):
    folder = str(DATA_DIR / "sf0.1")
    scores = jobs.toxicity_scores(spark, folder).join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    rows = scores.collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    true_positives = sum(row.predicted and row.toxic for row in held_out)
    assert true_positives / sum(row.toxic for row in held_out) > 0.85
    assert true_positives / sum(row.predicted for row in held_out) > 0.9


def test_held_out_labels_do_not_affect_training(spark, tmp_path):
    read_table(spark, TINY_DATA_DIR, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels = (
        read_table(spark, TINY_DATA_DIR, "labels").select("doc_id", "toxic").collect()
    )
    flipped = [
        (doc_id, toxic ^ (crc32(str(doc_id).encode()) % 5 == 0))
        for doc_id, toxic in labels
    ]
    spark.createDataFrame(flipped, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    baseline, retrained = (
        train_on_corpus(spark, folder) for folder in (TINY_DATA_DIR, str(tmp_path))
    )
    assert baseline.weights and (baseline.leak, baseline.weights) == (
        retrained.leak,
        retrained.weights,
    )
