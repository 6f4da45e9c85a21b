"""Tests for the string kernel and toxicity scoring on unseen texts. The insults and obfuscations are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents_df,
    random_words,
    read_parquet_rows,
    text_of,
    with_conflicting_columns,
)
from tests.rows import make_df
from zonecast.llm.queries import toxicity_scores
from zonecast.llm.string_kernel import DECAY, DEGREE, MAX_GAPS, LandmarkIndex
from zonecast.llm.toxicity import fit_toxicity_model, score_toxicity

INSULTS = ("nitwit", "blockhead", "numbskull")


def reference_kernel(left: str, right: str) -> float:
    def extract_features(word: str) -> Counter:
        weights = Counter()
        for positions in combinations(range(len(word) + 2), 3):
            if (gaps := positions[2] - positions[0] - 2) <= MAX_GAPS:
                weights["".join(f"^{word}$"[i] for i in positions)] += DECAY**gaps
        return weights

    def dot(a: str, b: str) -> float:
        return sum(
            weight * extract_features(b)[key]
            for key, weight in extract_features(a).items()
        )

    return (
        (dot(left, right) / (dot(left, left) * dot(right, right)) ** 0.5) ** DEGREE
        if left
        else 0
    )


def make_text_with_word(word: str, seed: object) -> str:
    return f"{text_of(random_words(9, (seed, 1)))}. {text_of(random_words(3, (seed, 2)), [word], random_words(4, (seed, 3)))}."


def make_labels_df(rows):
    return with_conflicting_columns(make_df("doc_id long, toxic int", rows))


def score_texts(texts, model) -> list[float]:
    return [
        row.score
        for row in sorted(
            score_toxicity(make_documents_df(enumerate(texts)), model).collect()
        )
    ]


@pytest.fixture(scope="module")
def model():
    words = [*INSULTS, "blockade", "number", "with", "skull", "head"]
    rows = [
        (doc_id, make_text_with_word(words[doc_id % 8], doc_id))
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 8 < 3)) for doc_id in range(400)]
    edge_case_rows = [
        (500, None),
        (501, ""),
        (None, "nitwit"),
        rows[0],
        (502, "unlabelled"),
    ]
    edge_case_labels = [(500, 0), (501, 1), (None, 1), (0, 0), (502, None), (999, 1)]
    return fit_toxicity_model(
        make_documents_df([*rows, *edge_case_rows]),
        make_labels_df([*labels, *edge_case_labels]),
    )


def test_kernel_and_nystrom_features_match_reference_kernel():
    landmarks = LandmarkIndex(["nitwit", "banana", "é漢", "a"])
    words = ["nitxwit", "ananas", "é漢", "a", "", "nitwit"]
    expected = [
        [reference_kernel(word, landmark) for landmark in landmarks.words]
        for word in words
    ]
    assert landmarks.kernel(words) == pytest.approx(np.array(expected))
    word_features, landmark_features = (
        landmarks.kernel(batch) @ landmarks.nystrom_basis()
        for batch in (words, landmarks.words)
    )
    assert word_features @ landmark_features.T == pytest.approx(np.array(expected))


def test_detects_plain_and_obfuscated_insults(model):
    obfuscations = [
        "NITWIT!!",
        "n i t w i t",
        "n.i.t.w.i.t",
        "block*head",
        "blockqhead",
        "numbsskull",
        "nittwit",
    ]
    assert (
        min(
            score_texts(
                [make_text_with_word(word, word) for word in (*INSULTS, *obfuscations)],
                model,
            )
        )
        > 0.5
    )


def test_similar_benign_words_and_empty_texts_are_not_toxic(model):
    texts = [
        None,
        "",
        "\n\n",
        "123 !!!",
        *(
            make_text_with_word(word, word)
            for word in ("blockade", "numbers", "within", "skull")
        ),
    ]
    assert max(score_texts(texts, model)) < 0.5


def test_detects_insult_at_end_of_long_text(model):
    clean_text = text_of(random_words(100_000, "long"))
    clean_score, toxic_score = score_texts(
        [clean_text, f"{clean_text} you nitwit"], model
    )
    assert clean_score < 0.5 < toxic_score


def test_scoring_preserves_row_count(model):
    assert (
        score_toxicity(
            make_documents_df([(None, "a"), (1, "b"), (1, "b")]), model
        ).count()
        == 3
    )
    assert score_toxicity(make_documents_df([]), model).isEmpty()


def test_model_fit_on_empty_input_predicts_non_toxic():
    assert (
        max(
            score_texts(
                ["nitwit", None],
                fit_toxicity_model(make_documents_df([]), make_labels_df([])),
            )
        )
        < 0.5
    )


def test_held_out_auc_and_accuracy_exceed_thresholds(spark, corpus_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_parquet_rows(corpus_dir, "labels")
    }
    held_out_rows = [
        row
        for row in toxicity_scores(spark, corpus_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    toxic_scores, clean_scores = (
        np.array([row.score for row in held_out_rows if labels[row.doc_id] == label])
        for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.8
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.9
