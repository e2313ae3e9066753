"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are fake."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from stallbook.llm import jobs
from stallbook.llm.corpus import read_table
from stallbook.llm.personal_data import (
    redact_pii,
    train_span_classifier,
    with_pii_spans,
)
from stallbook.llm.weak_supervision import estimate_reliabilities, fit_weak_model
from tests.llm.texts import (
    assert_extra_columns_preserved,
    make_edge_case_rows,
    make_documents_df,
)
from tests.support import SMALL_DATA_DIR


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def is_card(text: str) -> bool:
    luhn_digits = (
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(text)))
    )
    return 12 <= len(extract_digits(text)) <= 19 and sum(luhn_digits) % 10 == 0


BASELINE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: max(map(float, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_baseline_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASELINE_DETECTORS.items()
        if text and (kind != "email" or "@" in text)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_recovers_reliabilities_without_labels():
    rng = np.random.default_rng(13)
    true_reliabilities = np.array([0.95, 0.6, 0.85, 0.7])
    labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(rng.random((40_000, 4)) < true_reliabilities, labels, -labels)
    patterns = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    assert estimate_reliabilities(*patterns, np.full(4, 0.75)) == pytest.approx(
        true_reliabilities, abs=0.02
    )


def test_classifier_learns_features_unused_by_labeling_functions():
    features = np.array([[1, 0, 1], [0, 1, 0], [0, 0, 0]], float)
    model = fit_weak_model(features, np.array([50.0, 50.0, 500.0]), np.array([0.9]))
    assert model.weights[2] > 0.5
    assert model.bias < -2 < 0 < model.bias + model.weights[0] + model.weights[2]


def test_base_spans_match_regex_baseline(spark):
    rng = random.Random(14)
    fragments = [
        *"@.-+ ()_é🙂\n",
        *(
            "a",
            "x@y.z",
            "b.c",
            "1",
            "007",
            "255",
            "256",
            "10.0.0.1",
            "4111 1111 1111 1111",
        ),
        *("+1 (555) 010-0199", "000000000000", "+49"),
    ]
    rows = make_edge_case_rows() + [
        (100 + n, "".join(rng.choices(fragments, k=rng.randint(1, 25))))
        for n in range(600)
    ]
    rows += [
        (1, "1 " * 50_000),
        (2, "a@b" + ".c" * 20_000),
        (3, "to a@b.c, 1.2.3.4; " * 5_000),
    ]
    docs = make_documents_df(spark, rows, clashing=True)
    result = with_pii_spans(docs, train_span_classifier(docs)).collect()
    assert [[span[:3] for span in row.spans if span.is_base] for row in result] == [
        find_baseline_spans(text) for _, text in rows
    ]
    assert_extra_columns_preserved(result)


def test_redacts_weakly_labeled_spans_without_false_positives(spark):
    expected_redactions = {
        "Dear Zelda Quorn, 🙂 write to z@q.example.": "Dear [name], 🙂 write to [email].",
        "We met Maria Garcia in Green Valley.": "We met [name] in Green Valley.",
        "She lives at 12 Mill Pond Road now": "She lives at [street_address] now",
        "Tel: 030 555 0100, or (202) 555-0143": "Tel: [local_phone], or [local_phone]",
        "SSN 000-12-3456, born on 1990-02-03": "SSN [national_id], born on [birth_date]",
        "Pay GB82 WEST 1234 5698 7654 32 today": "Pay [bank_account] today",
        "password=notreal123": "password=[credential]",
        "or jo [at] post [dot] test": "or [spelled_email]",
        "+4222222222222 or +1 (202) 555-0143!": "[phone] or [phone]!",
    }
    non_pii_texts = [
        None,
        "",
        "The Smith Institute opened; see Creative Commons.",
        "Order 030 555 0100 was released 2020-02-03 as build 1.2.3.999 of commit abcdef123456",
        "Code GB00 WEST 1234 5698 7654 32 is wrong",
    ]
    docs = make_documents_df(spark, enumerate([*expected_redactions, *non_pii_texts]))
    result = redact_pii(with_pii_spans(docs, train_span_classifier(docs)))
    assert [row.text for row in result.collect()] == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]


def test_job_reports_base_spans_for_sample_data(spark):
    texts = dict(
        read_table(spark, SMALL_DATA_DIR, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = jobs.personal_data_spans(spark, SMALL_DATA_DIR).collect()
    assert len(rows) == len(texts) and any(row.n_card for row in rows)
    for row in rows:
        spans = find_baseline_spans(texts[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in BASELINE_DETECTORS
        )
        extra_spans = set(row.spans.split(",")) - {"", *serialized_spans}
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert all(span.startswith("credential:") for span in extra_spans)
