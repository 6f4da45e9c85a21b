"""Vectorized tokenization and 64-bit hashing of words and word n-grams for batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Lookup tables of word separator bytes. Bytes of non-ASCII characters are never separators.
WHITE_SPACE = bytes(byte == 0x20 or 0x09 <= byte <= 0x0D for byte in range(256))
WHITE_SPACE_AND_PUNCTUATION = bytes(
    byte < 0x80 and not chr(byte).isalnum() for byte in range(256)
)

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN, _MIX_A, _MIX_B = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

Value = TypeVar("Value")


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values in place."""
    values ^= values >> 30
    values *= _MIX_A
    values ^= values >> 27
    values *= _MIX_B
    values ^= values >> 31
    return values


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine the hashes of two consecutive sequences into one order-dependent hash."""
    return mix_hash(first * GOLDEN + second)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Sorting is faster than hashing when nearly all are unique."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + count - 1``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_ids_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def encode_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts, and their start offsets followed by the final end offset."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def sliding_window_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each window of ``width`` values by repeated doubling. ``combine`` merges two windows, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


class TokenizedTexts:
    """A batch of texts as one flat word sequence. Text ``i`` spans word indices ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        # Padding separates the texts and keeps eight-byte reads of the last word in bounds.
        padded = pc.binary_join_element_wise(
            "", texts.cast(pa.string()).fill_null(""), " " * 7, " "
        )
        self._data, offsets = encode_utf8(padded)
        is_separator = np.frombuffer(self._data.tobytes().translate(separators), bool)
        boundaries = np.flatnonzero(is_separator[1:] != is_separator[:-1]) + 1
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        self.bounds = np.searchsorted(self._starts, offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed over all of its bytes."""
        if not len(self._starts):
            return np.empty(0, np.uint64)
        chunks = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))

        def hash_chunks(offsets: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = (ends - offsets).view(np.uint64)
            return mix_hash(
                mix_hash(chunks[offsets] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining
            )

        hashes = hash_chunks(self._starts, self._ends)
        long_word_idx = np.flatnonzero(self._ends - self._starts > 8)
        n_extra = (self._ends[long_word_idx] - self._starts[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(
                self._starts[word_idx] + 8 * concat_ranges(1, n_extra),
                self._ends[word_idx],
            ),
        )
        return hashes

    def grams(self, width: int) -> np.ndarray:
        """Hash every n-gram of ``width`` words, including those that cross text boundaries."""
        return sliding_window_reduce(self.hashes, width, chain)

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A non-empty text under ``width`` words has one shingle."""
        ngrams_by_size = {
            size: self.grams(size)
            for size in np.unique(np.clip(self.counts, 1, width)).tolist()
        }
        shingles = []
        for start, count in zip(self.bounds.tolist(), self.counts.tolist()):
            size = min(max(count, 1), width)
            shingles.append(
                distinct(ngrams_by_size[size][start : start + count - size + 1])
            )
        return shingles


class WordCache(Generic[Value]):
    """Memory-bounded cache for an expensive per-word function.

    Frequent words tend to be seen first, so a full cache evicts the newest quarter of its entries.
    """

    _WORDS_PER_CALL = 1024

    def __init__(
        self, compute: Callable[[list[str]], Sequence[Value]], max_bytes: int = 68 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._known: dict[str, Value] = {}
        self._bytes = 0

    @staticmethod
    def _bytes_of(words: list[str]) -> int:
        return 130 * len(words) + 3 * sum(map(len, words))

    def __call__(self, words: pa.Array) -> list[Value]:
        while self._bytes > self._max_bytes:
            self._bytes -= self._bytes_of(
                [self._known.popitem()[0] for _ in range(len(self._known) // 4 + 1)]
            )
        words = words.to_numpy(zero_copy_only=False).tolist()
        misses = [word for word in words if word not in self._known]
        for start in range(0, len(misses), self._WORDS_PER_CALL):
            batch = misses[start : start + self._WORDS_PER_CALL]
            self._known.update(zip(batch, self._compute(batch), strict=True))
        self._bytes += self._bytes_of(misses)
        return list(map(self._known.__getitem__, words))
