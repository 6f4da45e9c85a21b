"""Test language identification on held-out text and edge cases. The languages are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    make_documents_df,
    random_words,
    read_parquet_rows,
    text_of,
    with_conflicting_columns,
)
from tests.rows import make_df, values
from zonecast.llm.language import (
    LanguageFilterConfig,
    fit_language_filters,
    identify_languages,
    filter_by_language,
)
from zonecast.llm.queries import document_languages

LANGUAGES = [f"l{i}" for i in range(11)]


def generate_text(language: str, n_words: int, seed: object) -> str:
    rng = random.Random(language)
    syllables = " ".join(
        rng.choice("bdfgklmnprstvzßñ") + rng.choice("aeiouéü") for _ in range(10)
    )
    return text_of(random_words(n_words, seed, syllables))


def make_labelled_df(rows):
    return with_conflicting_columns(make_df("text string, lang string", rows))


@pytest.fixture(scope="module")
def training():
    rows = [
        (generate_text(lang, 200, seed), lang)
        for lang in LANGUAGES
        for seed in range(5)
    ]
    row_with_quote = (
        generate_text("l0", 2000, "own") + " " + generate_text("l1", 60, "quoted"),
        "l0",
    )
    return make_labelled_df(
        [
            *rows,
            row_with_quote,
            (None, "l2"),
            ("", "l3"),
            ("ignored", None),
            ("ignored", "und"),
        ]
    )


@pytest.fixture(scope="module")
def filters(training):
    return fit_language_filters(training)


def test_distinguishes_more_than_eight_languages(filters):
    docs = make_documents_df(
        enumerate(
            generate_text(lang, 12, "new").upper().replace("SS", "ß")
            for lang in LANGUAGES
        )
    )
    predictions = sorted(identify_languages(docs, filters).collect())
    assert [row.lang_pred for row in predictions] == LANGUAGES
    assert min(row.score for row in predictions) > 0.8


def test_foreign_quotation_does_not_contaminate_language_filter(filters):
    (scores,) = filters.shares(pa.array([generate_text("l1", 60, "quoted")]))
    assert (
        scores[filters.languages.index("l0")]
        < 0.6
        < scores[filters.languages.index("l1")]
    )


def test_scores_are_corrected_for_false_positives(training):
    saturated_filters = fit_language_filters(
        training, LanguageFilterConfig(slot_bits=12, min_rate_ratio=0)
    )
    foreign_text = "".join(
        random.Random(0).choices(
            "αβγδεζηθικλμνξοπρστυφχψωабвгдежзийклмнопрстуфхцчшщ", k=50_000
        )
    )
    assert saturated_filters.false_positive_rates.min() > 0.1
    assert np.abs(saturated_filters.shares(pa.array([foreign_text]))).max() < 0.05


def test_handles_edge_case_rows(filters):
    long_text = generate_text("l4", 20_000, 1) + " " + generate_text("l5", 60_000, 2)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (4, long_text),
        (5, "漢字だけ"),
        *[(None, generate_text("l6", 9, 3))] * 2,
    ]
    predictions = identify_languages(make_documents_df(rows), filters).collect()
    assert [row.lang_pred for row in predictions if row.doc_id != 5] == [
        "und",
        "und",
        "und",
        "l5",
        "l6",
        "l6",
    ]
    assert [row.score for row in predictions if row.doc_id in (1, 2, 3, 5)] == [
        0,
        0,
        0,
        0,
    ]
    filtered_df = filter_by_language(make_documents_df(rows), filters)
    assert (filtered_df.columns, values(filtered_df, "doc_id")) == (
        make_documents_df([]).columns,
        [None, None, 4],
    )
    assert values(
        filter_by_language(make_documents_df(rows), filters, languages=["l5"]), "doc_id"
    ) == [4]


def test_handles_empty_inputs(filters):
    assert identify_languages(make_documents_df([]), filters).isEmpty()
    assert identify_languages(
        make_documents_df([(1, "text")]), fit_language_filters(make_labelled_df([]))
    ).collect() == [(1, "und", 0)]


def test_unlabelled_corpus_drops_only_documents_without_letters():
    empty_filters = fit_language_filters(make_labelled_df([("some text", None)]))
    docs = make_documents_df([(1, "some text"), (2, "漢字"), (3, "12 + 3"), (4, None)])
    assert values(filter_by_language(docs, empty_filters), "doc_id") == [1, 2]
    assert filter_by_language(docs, empty_filters, languages=["l0"]).isEmpty()


def test_accuracy_on_held_out_documents(spark, corpus_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(corpus_dir, "documents")
    }
    predictions = document_languages(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )
