"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between words and a fixed set of landmark words."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np

from zonecast.llm.words import (
    GOLDEN,
    counts_to_offsets,
    run_ids_from_lengths,
    concat_ranges,
)

# Subsequences have three characters and skip up to MAX_GAPS others. Each skip multiplies the weight by DECAY.
MAX_GAPS, DECAY = 2, 0.8
# The normalised kernel is raised to this power to downweight words that only share a syllable.
DEGREE = 3
_CODE_BITS = 20


def subsequence_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised feature vectors as sparse COO arrays: word index, subsequence hash and weight."""
    padded = [f"^{word}$" for word in words]
    chars = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(np.uint64)
    char_to_word = run_ids_from_lengths(
        np.fromiter(map(len, padded), np.int64, len(padded))
    ).view(np.uint64)
    packed = []
    for middle, last in combinations(range(1, 3 + MAX_GAPS), 2):
        starts = np.flatnonzero(char_to_word[:-last] == char_to_word[last:])
        hashes = (
            (chars[starts] * GOLDEN + chars[starts + middle]) * GOLDEN
            + chars[starts + last]
        ) * GOLDEN
        packed.append(
            (char_to_word[starts] << _CODE_BITS | hashes >> (64 - _CODE_BITS)) << 8
            | (last - 2)
        )
    packed = np.sort(np.concatenate(packed)).view(np.int64)
    run_starts = np.flatnonzero(np.diff(packed >> 8, prepend=-1))
    weights = np.add.reduceat(
        (DECAY ** np.arange(MAX_GAPS + 1))[packed & 0xFF], run_starts
    )
    word_idx = packed[run_starts] >> (8 + _CODE_BITS)
    hashes = packed[run_starts] >> 8 & ((1 << _CODE_BITS) - 1)
    return (
        word_idx,
        hashes,
        weights / np.sqrt(np.bincount(word_idx, weights**2))[word_idx],
    )


class LandmarkIndex:
    """An inverted index from subsequences to the landmark words that contain them."""

    def __init__(self, words: Sequence[str]):
        self.words = tuple(words)
        landmark_idx, hashes, weights = subsequence_features(self.words)
        order = np.argsort(hashes, kind="stable")
        self._landmark = landmark_idx[order]
        self._weight = weights[order]
        self._offsets = counts_to_offsets(
            np.bincount(hashes, minlength=1 << _CODE_BITS)
        ).astype(np.int32)

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        """Compute the word-by-landmark kernel matrix: 1 for identical words, 0 if they share no subsequence."""
        word_idx, hashes, weights = subsequence_features(words)
        starts = self._offsets[hashes]
        counts = self._offsets[hashes + 1] - starts
        postings = concat_ranges(starts, counts)
        n_landmarks = len(self.words)
        flat_idx = np.repeat(word_idx * n_landmarks, counts) + self._landmark[postings]
        products = np.bincount(
            flat_idx,
            np.repeat(weights, counts) * self._weight[postings],
            len(words) * n_landmarks,
        )
        kernel_values = products.astype(float)
        for _ in range(DEGREE - 1):
            kernel_values *= products
        return kernel_values.reshape(len(words), n_landmarks)

    def nystrom_basis(self) -> np.ndarray:
        """Return the projection from kernel values to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(self.words))
        above_tolerance = eigenvalues > 1e-6
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
