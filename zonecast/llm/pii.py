"""Weakly supervised PII detection and redaction, using only built-in DataFrame functions.

Regex, gazetteer and context labelers vote on candidate spans. Spark counts each vote pattern across
the corpus. From that small table, expectation-maximization (EM) estimates each labeler's reliability,
and the resulting soft labels are used to train the final classifier.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    exp,
    get,
    greatest,
    inline,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    zeroifnull,
    zip_with,
)

from zonecast.functions.numeric import array_literal
from zonecast.llm.execution import stage
from zonecast.llm.linear import fit_logistic, sigmoid, with_intercept
from zonecast.llm.pii_labelers import (
    CONTEXT_TRAITS,
    FINDERS,
    PRIOR_RELIABILITY,
    SPAN_TRAITS,
    bind_once,
    find_candidate_spans,
    prefix_scan,
)

KINDS = tuple(dict.fromkeys(finder.kind for finder in FINDERS))
_N_FEATURES = len(PRIOR_RELIABILITY) + len(SPAN_TRAITS) + len(CONTEXT_TRAITS)
# The prior's weight is a pseudo-count of votes. Reliability is clipped so no labeler is worse than chance or perfect.
_PRIOR_VOTES = 20
_RELIABILITY_RANGE = (0.55, 0.98)
_EM_STEPS = 100
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def _log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _previous_or_zero(values: Column, index: Column) -> Column:
    return zeroifnull(get(values, index - 1))


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def estimate_reliability(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, using EM on vote patterns and their counts."""
    reliability = prior = np.array(list(PRIOR_RELIABILITY.values()))
    # Ignore patterns with a single vote, which carry no information about labeler agreement.
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    for _ in range(_EM_STEPS):
        pii_probability = sigmoid(votes @ _log_odds(reliability))[:, None]
        correct_votes = counts @ (
            (votes > 0) * pii_probability + (votes < 0) * (1 - pii_probability)
        )
        total_votes = counts @ (votes != 0)
        reliability = np.clip(
            (correct_votes + _PRIOR_VOTES * prior) / (total_votes + _PRIOR_VOTES),
            *_RELIABILITY_RANGE,
        )
    return reliability


@dataclass(frozen=True)
class SpanClassifier:
    """Labeler reliabilities and logistic regression coefficients (features, then intercept) for each finder."""

    reliability: list[dict[str, float]]
    coefficients: list[list[float]]

    def spans(self, candidates: Column, min_score: float = 0.5) -> Column:
        """Return the candidates classified as PII, sorted by start and kind: ``start, end, kind, is_base, score``.

        Base spans are always kept. Other spans must score above ``min_score`` and not be nested in another span.
        """
        coefficients = array_literal(self.coefficients, "array<array<double>>")
        kinds = array_literal(KINDS, "array<string>")
        kind_indices = array_literal(
            [KINDS.index(finder.kind) for finder in FINDERS], "array<int>"
        )

        def score_span(span: Column) -> Column:
            terms = zip_with(
                array_append(span["features"], 1),
                coefficients[span["finder"]],
                lambda x, w: x * w,
            )
            score = 1 / (
                1 + exp(-aggregate(terms, lit(0.0), lambda acc, term: acc + term))
            )
            kind = kind_indices[span["finder"]]
            return _struct(
                start=span["start"],
                reach=-span["end"],
                is_added=~span["is_base"],
                kind=kind,
                score=score,
            )

        def drop_nested_spans(spans: Column) -> Column:
            def filter_spans(max_ends: Column) -> Column:
                return F.filter(
                    spans,
                    lambda span, i: ~span["is_added"]
                    | (-span["reach"] > _previous_or_zero(max_ends, i)),
                )

            return bind_once(
                prefix_scan(transform(spans, lambda span: -span["reach"]), greatest),
                filter_spans,
            )

        def compare_spans(left: Column, right: Column) -> Column:
            start_diff = left["start"] - right["start"]
            return when(start_diff != 0, start_diff).otherwise(
                left["kind"] - right["kind"]
            )

        def format_span(span: Column) -> Column:
            kind = kinds[span["kind"]]
            is_base = ~span["is_added"]
            return _struct(
                start=span["start"],
                end=-span["reach"],
                kind=kind,
                is_base=is_base,
                score=span["score"],
            )

        accepted = F.filter(
            transform(candidates, score_span),
            lambda span: ~span["is_added"] | (span["score"] > min_score),
        )
        return transform(
            array_sort(
                bind_once(sort_array(accepted), drop_nested_spans), compare_spans
            ),
            format_span,
        )


def fit_span_classifier(candidates_df: DataFrame) -> SpanClassifier:
    """Fit a classifier on the ``candidates`` column without labeled data.

    Only one row per finder and feature pattern is collected, so driver memory is bounded for any corpus size.
    """
    pattern_counts = sorted(
        candidates_df.select(inline("candidates"))
        .groupBy("finder", "features")
        .count()
        .collect()
    )
    reliabilities, coefficients = [], []
    for finder_index in range(len(FINDERS)):
        table = np.array(
            [
                [*features, n]
                for finder, features, n in pattern_counts
                if finder == finder_index
            ],
            float,
        )
        table = table.reshape(-1, _N_FEATURES + 1)
        features, counts, votes = (
            with_intercept(table[:, :-1]),
            table[:, -1],
            table[:, : len(PRIOR_RELIABILITY)],
        )
        reliability = estimate_reliability(votes, counts)
        soft_labels = sigmoid(votes @ _log_odds(reliability))
        weights = counts * votes.any(axis=1)
        # The prior relies on votes alone; its negative intercept leaves spans with no votes unredacted.
        prior = np.concatenate(
            [_log_odds(reliability), np.zeros(_N_FEATURES - len(reliability)), [-0.5]]
        )
        coefficients.append(
            fit_logistic(features, soft_labels, weights, 1.0, prior).tolist()
        )
        reliabilities.append(
            dict(zip(PRIOR_RELIABILITY, reliability.tolist(), strict=True))
        )
    return SpanClassifier(reliabilities, coefficients)


def _with_spans(
    docs: DataFrame, passthrough_col: Column, classifier: SpanClassifier | None
) -> DataFrame:
    candidates_df = docs.select(
        passthrough_col, find_candidate_spans(col("text")).alias("candidates")
    )
    if classifier is None:
        candidates_df = stage(candidates_df)
        classifier = fit_span_classifier(candidates_df)
    return candidates_df.withColumn("spans", classifier.spans(col("candidates"))).drop(
        "candidates"
    )


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Return ``doc_id`` and :meth:`SpanClassifier.spans` for each row, fitting a classifier if none is given.

    Texts are scanned once and never shuffled. Null or empty text has no spans. Duplicate rows and rows
    with a null id are included. Other columns are ignored, and empty input returns no rows.
    """
    return _with_spans(docs, col("doc_id"), classifier)


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a tag such as ``[EMAIL]``. Overlapping spans are merged under the first span's tag."""

    def replace_spans(utf32: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            tag = when(
                span["start"] >= _previous_or_zero(max_ends, i),
                concat(lit("["), upper(span["kind"]), lit("]")),
            )
            prefix = encode(concat_ws("", lit(_BYTE_ORDER_MARK), tag), "UTF-32")
            end_byte = coalesce(get(spans, i + 1)["start"] * 4, octet_length(utf32))
            return decode(
                concat(
                    prefix,
                    substring(utf32, max_ends[i] * 4 + 1, end_byte - max_ends[i] * 4),
                ),
                "UTF-32",
            )

        return concat(
            F.left(text, spans[0]["start"]),
            array_join(transform(spans, build_segment), ""),
        )

    # UTF-32 is fixed-width, so the cost of a slice depends only on its length. Decoding strips one byte order mark.
    max_ends = prefix_scan(transform(spans, lambda span: span["end"]), greatest)
    redacted_text = bind_once(
        encode(text, "UTF-32"),
        lambda utf32: bind_once(max_ends, lambda ends: replace_spans(utf32, ends)),
    )
    return when(size(spans) > 0, redacted_text).otherwise(text)


def redact_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Redact ``text`` with :func:`redact_spans`, preserving all rows and columns. Null text stays null."""
    spans_df = _with_spans(docs, struct("*").alias("row"), classifier)
    redacted_row = col("row").withField(
        "text",
        bind_once(col("spans"), lambda spans: redact_spans(col("row.text"), spans)),
    )
    return spans_df.select(redacted_row.alias("row")).select("row.*")
