"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    random_words,
    reference_connected_components,
    run_reference_sql,
    text_of,
    words_of,
)
from tests.rows import make_df, values
from zonecast.llm import near_duplicates
from zonecast.llm.near_duplicates import (
    CirculantMinHash,
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from zonecast.llm.queries import NEAR_DUPLICATE_DOCUMENTS_SQL, near_duplicate_documents


def brute_force_groups(texts: dict[int, str | None], width: int = 5) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = words_of((text or "").encode().lower().decode())
        shingles[doc_id] = {
            tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
        } - {()}
    edges = [
        (left, right)
        for left, right in combinations(shingles, 2)
        if shingles[left]
        and 100 * len(shingles[left] & shingles[right])
        >= 80 * len(shingles[left] | shingles[right])
    ]
    return sorted(
        (doc, len(shingles[doc]), root, doc == root)
        for doc, root in reference_connected_components(shingles, edges).items()
    )


def replace_random_words(words: list[str], n_edits: int, seed: object) -> list[str]:
    positions = random.Random(str(seed)).sample(range(len(words)), n_edits)
    return [f"edit{seed}" if i in positions else word for i, word in enumerate(words)]


def test_signature_is_minimum_per_shift_and_estimates_jaccard():
    minhash = CirculantMinHash(SimilarityConfig(universe_bits=16))
    shingles = np.random.default_rng(0).integers(0, 2**63, 1500).astype(np.uint64)
    positions = minhash.scatter[shingles % 2**16]
    assert minhash.signature(shingles).tolist() == [
        np.roll(minhash.circulant, -k)[positions].min() for k in range(160)
    ]
    assert (
        0.48
        < np.mean(
            minhash.signature(shingles[:1200]) == minhash.signature(shingles[300:])
        )
        < 0.72
    )


def test_groups_match_brute_force_near_similarity_threshold():
    base_words = random_words(150, "base")
    chain_words = random_words(400, "chain")
    template = random_words(100, "template")
    texts = [
        text_of(replace_random_words(base_words, 1 + seed % 5, seed))
        for seed in range(120)
    ]
    texts += [text_of(chain_words[start : start + 100]) for start in range(0, 150, 10)]
    texts += [
        text_of(template, random_words(8 + seed % 25, seed)) for seed in range(90)
    ]
    texts += [
        text_of(random_words(n, seed))
        for n, seed in ((44, "at 80%"), (54, "at 80%"), (44, "below"), (55, "below"))
    ]
    random.Random(0).shuffle(texts := texts + [texts[0]] * 100)
    actual = near_duplicate_groups(
        make_documents_df(enumerate(texts)), SimilarityConfig(block_shingles=3000)
    ).collect()
    assert sorted(actual) == brute_force_groups(dict(enumerate(texts)))


def test_prunes_candidates_that_only_share_a_quoted_passage():
    quoting_docs = [
        (doc, doc, [*range(70), *range(100 * doc, 100 * doc + 30)])
        for doc in range(1, 50)
    ]
    candidates_df = make_df(
        "doc_id long, group long, shingles array<long>",
        [*quoting_docs, (50, 50, quoting_docs[0][2][:95])],
    )
    assert values(
        near_duplicates._prune_candidates(candidates_df, SimilarityConfig()), "doc_id"
    ) == [1, 50]


def test_handles_edge_case_rows():
    long_doc = random_words(100_000, "long")
    texts = {
        1: None,
        2: None,
        3: "",
        4: " \t\n",
        5: "A b",
        6: "a\x0bB ",
        7: "É b",
        8: "é b",
        9: "a\xa0b",
    }
    texts |= {
        -3: "x " * 99,
        10: "x x x x x",
        11: "x x x x",
        2**62: text_of(long_doc),
        12: text_of(replace_random_words(long_doc, 50, 1)),
    }
    rows = [*texts.items(), (5, "A b"), (None, "A b")]
    expected = brute_force_groups(texts)
    assert sorted(near_duplicate_groups(make_documents_df(rows)).collect()) == sorted(
        [*expected, (5, 1, 5, True)]
    )
    deduplicated_df = drop_near_duplicates(make_documents_df(rows))
    assert deduplicated_df.columns == make_documents_df([]).columns
    assert values(deduplicated_df, "doc_id") == [
        doc_id for doc_id, _, _, is_kept in expected if is_kept
    ]


def test_empty_input_returns_no_rows():
    assert near_duplicate_groups(make_documents_df([])).isEmpty()


def test_query_matches_reference_sql(spark, corpus_dir):
    actual = near_duplicate_documents(spark, corpus_dir).toArrow()
    assert_same_rows(
        actual, run_reference_sql(corpus_dir, NEAR_DUPLICATE_DOCUMENTS_SQL)
    )
