"""PII detection and redaction using weak supervision, without Python UDFs.

Patterns generate candidate spans, and regex, checksum, gazetteer and context labelers vote on them.
Spark counts each combination of votes and context features across the corpus. These counts are used
to estimate labeler accuracies, and the resulting soft labels train one span classifier per PII
kind. The classifier is a column expression, so inference needs no shuffle and supports streaming.
"""

from collections.abc import Callable, Mapping
from itertools import groupby
from operator import add, attrgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.corpus import sanitized_text, with_text
from stallbook.llm.personal_data_rules import RULES, Rule
from stallbook.llm.weak_supervision import WeakModel, fit_weak_model

# Prior accuracy of each labeler, before fitting to the corpus.
LABELERS = {"regex": 0.75, "checksum": 0.95, "gazetteer": 0.8, "context": 0.85}
# Classifier features in addition to the votes, as (match part, regex) pairs.
CONTEXT_FEATURES = (
    ("before", r"[:=] ?[\"']?\z"),
    ("before", r"(?:^|[.!?] |\n)\z"),
    ("value", r"^.{20}"),
    ("value", r"\W"),
    ("after", r"^(?:[.,;!?\"')]|$)"),
)
CONTEXT_CHARS = 40

_NUM_FEATURES = 2 * len(LABELERS) + len(CONTEXT_FEATURES)
_CANDIDATES_SCHEMA = (
    "array<struct<start int, rule int, end int, is_base boolean, signs string>>"
)

SpanClassifier = Mapping[str, WeakModel]


def train_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Train one model per PII kind from the labeler votes on all candidate spans in ``docs``.

    The driver collects at most one row per feature combination, or 2,592 per kind. A kind with no
    candidates (for example, on empty input) falls back to the prior accuracies.
    """
    candidates = docs.select(
        F.inline_outer(_evaluate_once(sanitized_text(), _candidates))
    )
    feature_counts = sorted(
        candidates.groupBy("rule", "signs").count().dropna().collect()
    )
    priors = np.array(list(LABELERS.values()))
    models = {}
    for i, rule in enumerate(RULES):
        counts = [
            (bits, count)
            for rule_index, bits, count in feature_counts
            if rule_index == i
        ]
        features = np.array([list(bits) for bits, _ in counts], float).reshape(
            -1, _NUM_FEATURES
        )
        models[rule.kind] = fit_weak_model(
            features, np.array([n for _, n in counts], float), priors
        )
    return models


def with_pii_spans(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add a ``spans`` array column of ``(kind, start, end, is_base, score)`` structs.

    Emails, IP addresses, card numbers and phone numbers that pass validation are base spans and are
    always included. The classifier adds spans of other kinds unless they are contained in an
    earlier span. Offsets are in code points with an exclusive end. Spans are sorted by start
    offset, then by position in ``RULES``.

    Null and empty texts have no spans. Each row is scanned independently and in full, even if it is
    very long, duplicated or missing an id. Empty input produces empty output.
    """
    kinds = F.lit([rule.kind for rule in RULES])
    base_rule_indices = [i for i, rule in enumerate(RULES) if rule.is_base]
    models = [
        [classifier[rule.kind].bias, *classifier[rule.kind].weights] for rule in RULES
    ]
    coefficients = F.from_json(F.lit(str(models)), "array<array<double>>")

    def score_span(span: Column) -> Column:
        features = F.split(F.concat(F.lit("1"), span["signs"]), "").cast(
            "array<double>"
        )
        terms = F.zip_with(
            features, coefficients[span["rule"]], lambda x, weight: x * weight
        )
        logit = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        return span.withField("score", 1 / (1 + F.exp(-logit)))

    def is_accepted(span: Column) -> Column:
        return span["is_base"] | (
            ~span["rule"].isin(base_rule_indices) & (span["score"] > 0.5)
        )

    def drop_nested(spans: Column) -> Column:
        def filter_by_end(max_ends: Column) -> Column:
            return F.filter(
                spans, lambda span, i: span["is_base"] | (span["end"] > max_ends[i])
            )

        return _evaluate_once(_reach(spans), filter_by_end)

    def format_span(span: Column) -> Column:
        fields = (
            span[name].alias(name) for name in ("start", "end", "is_base", "score")
        )
        return F.struct(kinds[span["rule"]].alias("kind"), *fields)

    accepted = F.filter(
        F.transform(_evaluate_once(sanitized_text(), _candidates), score_span),
        is_accepted,
    )
    return docs.withColumn(
        "spans",
        F.transform(_evaluate_once(F.sort_array(accepted), drop_nested), format_span),
    )


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace each span found by ``with_pii_spans`` with a tag such as ``[email]``.

    Overlapping spans are merged under the first span's tag. Texts without spans, including nulls,
    are left unchanged.
    """
    spans = F.col("spans")

    def redact_text(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def redact_span(span: Column, i: Column) -> Column:
            tag = F.concat(F.lit("["), span["kind"], F.lit("]"))
            prev_end, start = max_ends[i], span["start"]
            return F.when(start >= prev_end, F.concat(slice_text(prev_end, start), tag))

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, redact_span), ""), suffix)

    inputs = F.struct(
        F.split(sanitized_text(), "").alias("characters"), _reach(spans).alias("reach")
    )
    masked = _evaluate_once(
        inputs, lambda args: redact_text(args["characters"], args["reach"])
    )
    return with_text(
        docs, F.when(F.size(spans) > 0, masked).otherwise(F.col("text"))
    ).drop("spans")


def _candidates(text: Column) -> Column:
    """Extract candidate spans for all rules, evaluating each distinct trigger only once."""
    span_arrays = []
    get_trigger = attrgetter("trigger")
    for trigger, rules in groupby(sorted(RULES, key=get_trigger), get_trigger):
        spans = F.concat(*(_extract_candidate_spans(text, rule) for rule in rules))
        span_arrays.append(
            F.when(text.rlike(trigger), spans).otherwise(
                F.array().cast(_CANDIDATES_SCHEMA)
            )
        )
    return F.concat(*span_arrays)


def _extract_candidate_spans(text: Column, rule: Rule) -> Column:
    """Extract candidate spans for one rule, deriving offsets from the match and gap lengths."""

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(value: Column, i: Column) -> Column:
            before = F.right(gaps[i], F.lit(CONTEXT_CHARS))
            after = F.left(gaps[i + 1], F.lit(1))
            is_valid = rule.check(value) if rule.check else F.lit(None).cast("boolean")
            return F.struct(
                (ends[i] - F.length(value)).alias("start"),
                F.lit(RULES.index(rule)).alias("rule"),
                ends[i].alias("end"),
                (F.lit(rule.is_base) & F.coalesce(is_valid, F.lit(True))).alias(
                    "is_base"
                ),
                _encode_features(
                    rule, is_valid, before=before, value=value, after=after
                ).alias("signs"),
            )

        return F.transform(matches, build_span)

    def matches_to_spans(matches: Column) -> Column:
        def locate_matches(gaps: Column) -> Column:
            lengths = F.transform(
                matches, lambda value, i: F.length(gaps[i]) + F.length(value)
            )
            return _evaluate_once(
                _prefix_scan(lengths, add),
                lambda ends: build_spans(matches, gaps, ends),
            )

        spans = _evaluate_once(F.split(text, rule.pattern), locate_matches)
        return F.when(F.size(matches) > 0, spans).otherwise(
            F.array().cast(_CANDIDATES_SCHEMA)
        )

    return _evaluate_once(
        F.regexp_extract_all(text, F.lit(rule.pattern), 0), matches_to_spans
    )


def _encode_features(rule: Rule, is_valid: Column, **parts: Column) -> Column:
    """Encode the positive votes, negative votes and context features as a string of 0s and 1s."""

    def build_keyword_regex(words: str) -> str:
        return rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"

    def vote(
        part: str, positive_words: str, negative_words: str, suffix: str = ""
    ) -> Column:
        def contains_any(words: str) -> Column:
            return (
                parts[part].rlike(build_keyword_regex(words) + suffix)
                if words
                else F.lit(False)
            )

        return F.when(contains_any(negative_words), False).when(
            contains_any(positive_words), True
        )

    votes = F.array(
        F.when(parts["value"].rlike(rule.shape or "(?!)"), True),
        is_valid,
        vote("value", rule.known, rule.impersonal),
        vote("before", rule.cues, rule.counter_cues, suffix=r"\W*+(?:\w++\W++){0,2}\z"),
    )
    context_flags = F.array(
        *(parts[part].rlike(pattern) for part, pattern in CONTEXT_FEATURES)
    )
    features = _evaluate_once(
        votes, lambda arr: F.concat(arr, F.transform(arr, lambda v: ~v), context_flags)
    )
    return F.array_join(features.cast("array<int>").cast("array<string>"), "", "0")


def _reach(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, then the overall maximum."""
    return _prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a running sum or maximum over a non-empty array in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: F.coalesce(combine(x, F.get(acc, i - stride)), x)
        )

    steps = F.sequence(F.lit(0), F.log2(F.size(values)).cast("int"))
    return F.aggregate(steps, values.cast("array<int>"), scan_step)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced inside a loop."""
    return F.transform(F.array(value), func)[0]
