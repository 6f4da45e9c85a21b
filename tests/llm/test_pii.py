"""Tests for PII detection against reference regexes. All names, numbers, addresses and keys are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import make_documents_df, read_parquet_rows
from zonecast.llm.pii import (
    estimate_reliability,
    find_personal_data,
    fit_span_classifier,
    redact_personal_data,
)
from zonecast.llm.pii_labelers import BASE_KINDS, find_candidate_spans
from zonecast.llm.queries import personal_data_spans


def extract_digits(span: str) -> list[int]:
    return [int(character) for character in span if character.isdigit()]


def is_card(span: str) -> bool:
    digits = extract_digits(span)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 9 <= len(extract_digits(span)) <= 15,
    ),
}


def reference_base_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, match.start(), match.end())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_regexes_on_random_and_edge_case_texts():
    fragments = [*"@.. -+()_\n", "a", "b.c", "x@y.z", "😀", "é"]
    fragments += ["1", "25", "007", "256", "1.2.3.4", "4111 1111 1111 1111", "+49 30"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    texts += [None, "", "a@b.c_d@e.f", "1 " * 100_000, "a" * 300_000 + " @"]
    texts += ["a@b" + ".c" * 50_000, "😀 x@y.z " * 20_000]
    rows = [*enumerate(texts), (None, texts[0]), (0, texts[0])]
    actual = find_personal_data(make_documents_df(rows)).collect()
    expected = {
        text: reference_base_spans(text)
        for text in texts
        if text != "a" * 300_000 + " @"
    }
    assert len(actual) == len(rows)
    for row in actual:
        spans = [
            (span.kind, span.start, span.end) for span in row.spans if span.is_base
        ]
        assert spans == expected.get(texts[row.doc_id or 0], [])


REDACTIONS = {
    "😀 Write to ann@example.org, or to bob [at] example [dot] com.": "😀 Write to [EMAIL], or to [EMAIL].",
    "Call +1 (202) 555-0143 or phone (202) 555-0199 today": "Call [PHONE] or phone [PHONE] today",
    "Dear Alice Example, you live at 12 Madeup Street.": "Dear [PERSON], you live at [ADDRESS].",
    "SSN 123-45-6789, IBAN DE89 3704 0044 0532 0130 00": "SSN [NATIONAL_ID], IBAN [IBAN]",
    'token = "0a1b2c3d4e5f6a7b8c9d0e1f" on host 192.0.2.1': 'token = "[SECRET]" on host [IP]',
    'password=made4test and DB_PASSWD: "n0t-real"': 'password=[SECRET] and DB_PASSWD: "[SECRET]"',
    "my visa card 4111 1111 1111 1112 has a typo": "my visa card [CARD] has a typo",
    "4111111111111111@example.org\N{ZERO WIDTH NO-BREAK SPACE}!": "[EMAIL]\N{ZERO WIDTH NO-BREAK SPACE}!",
}
NON_PII_TEXTS = (
    None,
    "",
    "Password: required, as in password=${PASSWORD_2} or password=********",
    "The Grand Canyon had 4 733 705 visitors in 2023.",
    "Order number 9000 0000 0000 0002, version 10.300.1.2",
    "commit 0a1b2c3d4e5f6a7b8c9d0e1f, look at example.com dot dot",
)


def test_redacts_extended_spans_and_preserves_non_pii():
    texts = [*REDACTIONS, *NON_PII_TEXTS]
    redacted_df = redact_personal_data(make_documents_df(enumerate(texts)))
    assert redacted_df.columns == make_documents_df([]).columns
    assert [row.text for row in sorted(redacted_df.collect())] == [
        REDACTIONS.get(text, text) for text in texts
    ]


def test_estimates_labeler_reliability_without_ground_truth():
    rng = np.random.default_rng(0)
    true_reliability = np.array([0.95, 0.6, 0.85, 0.7, 0.9])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = (
        labels
        * np.where(rng.random((50_000, 5)) < true_reliability, 1, -1)
        * (rng.random((50_000, 5)) < 0.7)
    )
    assert estimate_reliability(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(true_reliability, abs=0.02)


def test_classifier_fit_on_empty_input_detects_spans_without_udfs_or_shuffle(
    spark, sample_dir
):
    classifier = fit_span_classifier(
        make_documents_df([]).select(
            find_candidate_spans(col("text")).alias("candidates")
        )
    )
    spans_df = find_personal_data(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), classifier
    )
    assert any(row.spans for row in spans_df.collect())
    assert not re.search(
        "Python|Arrow|Exchange",
        spans_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_query_counts_and_hashes_base_spans(spark, corpus_dir):
    rows_by_doc = {
        row.doc_id: row for row in personal_data_spans(spark, corpus_dir).collect()
    }
    for document in read_parquet_rows(corpus_dir, "documents"):
        row, spans = rows_by_doc[document["doc_id"]], reference_base_spans(
            document["text"]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", document["text"])
