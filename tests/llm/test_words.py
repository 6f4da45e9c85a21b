"""Tests for word fingerprints and token IDs against plain Python and the reference tokenizer."""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import token_ids, vocabulary_file, words_of
from zonecast.llm.execution import get_or_build_cached, iter_slices
from zonecast.llm.tokens import DEFAULT_VOCABULARY, Encoder
from zonecast.llm.words import WordCache, TokenizedTexts

TEXT_FRAGMENTS = [*"aBé漢7'.! \n\t\xa0\0😀", "'s", "  ", "<|endoftext|>", "x" * 8]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    max_size=6,
)


@cache
def encoder(name: str) -> Encoder:
    return Encoder(vocabulary_file(name).read_text(encoding="utf-8"))


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None, database=None)
def test_hashed_shingle_overlap_matches_word_ngram_overlap(texts, width):
    actual = [
        set(shingles.tolist())
        for shingles in TokenizedTexts(pa.array(texts, pa.string())).shingle_sets(width)
    ]
    word_lists = map(words_of, texts)
    expected = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)}
        - {()}
        for words in word_lists
    ]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
@given(texts=TEXTS)
@settings(deadline=None, database=None, max_examples=300)
def test_encoder_matches_reference_tokenizer(name, texts):
    assert [encoder(name).encode(text or "").tolist() for text in texts] == [
        token_ids(text, name) for text in texts
    ]


def test_encoder_and_tokenizer_agree_on_unicode_character_classes():
    assert encoder(DEFAULT_VOCABULARY).ranked is not None
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    text = "".join(
        f"{chr(code_point)}'s\n\n{chr(code_point)}" for code_point in code_points
    )
    assert np.array_equal(encoder(DEFAULT_VOCABULARY).encode(text), token_ids(text))


@pytest.mark.parametrize("unit", ["ab", " \xa0", "!\x1c"])
def test_encodes_long_run_of_repeated_characters(unit):
    text = f"one {unit * 100_000} two"
    assert np.array_equal(encoder(DEFAULT_VOCABULARY).encode(text), token_ids(text))


def test_encoder_respects_merge_order_when_it_differs_from_id_order():
    tokenizer_config = json.loads(vocabulary_file().read_text(encoding="utf-8"))
    tokenizer_config["model"]["merges"].reverse()
    vocabulary = json.dumps(tokenizer_config)
    text = "another thing altogether"
    assert (
        Encoder(vocabulary).encode(text).tolist()
        == Tokenizer.from_str(vocabulary).encode(text).ids
    )


def test_full_cache_evicts_newest_words_and_returns_correct_values():
    cache_misses = []
    length_cache = WordCache(
        lambda words: cache_misses.extend(words) or list(map(len, words)), max_bytes=300
    )
    assert [
        length_cache(pa.array(words)) for words in (["a", "bb"], ["ccc"], ["a", "ccc"])
    ] == [[1, 2], [3], [1, 3]]
    assert cache_misses == ["a", "bb", "ccc", "ccc"]


def test_worker_cache_retains_only_latest_entry():
    build_calls = []

    def build(name: str) -> str:
        build_calls.append(name)
        return name.upper()

    assert [get_or_build_cached(build, name) for name in "aaba"] == list("AABA")
    assert build_calls == list("aba")


def test_slices_cover_all_texts_without_splitting_any():
    assert list(iter_slices(pa.array(["aaa", None, "b" * 20, "c", "d"]), 4)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]
    assert not list(iter_slices(pa.array([], pa.string())))
