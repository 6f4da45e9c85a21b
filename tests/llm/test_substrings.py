"""Tests for substring deduplication against a brute-force lookup of all sliding windows."""

from __future__ import annotations

import random

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    random_words,
    run_reference_sql,
    text_of,
    words_of,
)
from zonecast.llm.queries import (
    DOCUMENTS_WITHOUT_REPEATS_SQL,
    documents_without_repeats,
)
from zonecast.llm.substrings import (
    SubstringDedupConfig,
    remove_repeated_spans,
    repeated_spans,
)


def brute_force_remove_repeats(
    texts: dict[int, str | None], window_size: int
) -> list[tuple]:
    seen, result = set(), []
    for doc_id in sorted(texts):
        words = words_of(texts[doc_id])
        windows = [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        removed_positions = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen
            for offset in range(window_size)
        }
        deduplicated_text = text_of(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), deduplicated_text))
        seen.update(windows)
    return result


@pytest.mark.parametrize(
    "edge_bits", [64, 11], ids=["full fingerprints", "colliding fingerprints"]
)
def test_matches_brute_force_on_graph_with_branches_and_cycles(edge_bits):
    rng = random.Random(0)
    passages = [random_words(size, size) for size in (7, 8, 9, 20, 40)] + [
        ["x"] * 30,
        ["p", "q"] * 15,
    ]
    texts = {
        doc_id: text_of(rng.choices("abc", k=rng.randrange(60)))
        for doc_id in range(-20, 40)
    }
    for doc_id in range(40, 100):
        parts = [part[rng.randrange(3) :] for part in rng.sample(passages, 3)]
        texts[doc_id] = text_of(
            *(part + random_words(rng.randrange(3), rng.random()) for part in parts)
        )
    actual = remove_repeated_spans(
        make_documents_df(texts.items()), SubstringDedupConfig(8, edge_bits)
    ).collect()
    assert sorted(actual) == brute_force_remove_repeats(texts, 8)


def test_shared_passage_yields_single_span_with_source_reference():
    passage = random_words(300, "passage")
    texts = [
        (
            doc_id,
            text_of(
                random_words(10 * doc_id, doc_id), passage, random_words(70, -doc_id)
            ),
        )
        for doc_id in (1, 2, 3)
    ]
    assert sorted(repeated_spans(make_documents_df(texts)).collect()) == [
        (2, 20, 320, 1, 10),
        (3, 30, 330, 1, 10),
    ]


def test_handles_edge_case_rows():
    long_doc = random_words(60_000, "long")
    passage = random_words(50, "passage")
    texts = {
        1: None,
        2: "",
        3: " \n",
        4: text_of(passage, passage),
        5: "\t\r\n".join(passage),
    }
    texts |= {
        6: text_of(passage[:49]),
        7: text_of(passage).upper(),
        8: text_of(long_doc),
    }
    texts |= {2**62: text_of(long_doc[:30_000], ["é\xa0😀"], long_doc[30_000:])}
    rows = [*texts.items(), (5, texts[5]), (7, ""), (None, text_of(passage))]
    assert sorted(
        remove_repeated_spans(make_documents_df(rows)).collect()
    ) == brute_force_remove_repeats(texts, 50)


def test_empty_input_returns_no_rows():
    assert remove_repeated_spans(make_documents_df([])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    actual = documents_without_repeats(spark, sample_dir).toArrow()
    assert_same_rows(
        actual, run_reference_sql(sample_dir, DOCUMENTS_WITHOUT_REPEATS_SQL)
    )
