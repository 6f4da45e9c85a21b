"""Detect short benchmark items in long documents using size-partitioned MinHash containment search.

An item's Jaccard similarity with a long document is close to 0 even if it is quoted in full. Items are
therefore partitioned by size, and for each partition a document is sketched in blocks no larger than
that partition's items. If a fraction t of an item is present, each of its MinHash values matches some block
with probability at least t / 2, regardless of document length. Candidates are verified against the full document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, octet_length, pmod, struct, xxhash64

from zonecast.llm.execution import Columns, null_to_empty, stage, apply_text_udf
from zonecast.llm.words import (
    WHITE_SPACE_AND_PUNCTUATION,
    TokenizedTexts,
    distinct,
    counts_to_offsets,
    concat_ranges,
)

_MATCHES_SCHEMA = (
    "items array<struct<item_id: long, n_shared: long, n_item_shingles: long>>"
)
# Blocks contain up to 2^10 shingles. Each step sketches a whole number of blocks.
_TOP_LEVEL, _SHINGLES_PER_STEP = 10, 1 << 12


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings for containment search.

    A document is contaminated if it contains at least ``min_percent`` of an item's distinct shingles.
    With 32 hashes, the false negative rate at exactly 80% containment is below one in ten million. The
    benchmark is broadcast in shards of about ``shard_bytes`` of text, and the corpus is scanned once per shard.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_hashes: int = 32
    shard_bytes: int = 16 << 20
    seed: int = 0


def _split_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.utf8_lower(texts), WHITE_SPACE_AND_PUNCTUATION)


class _SizeClassIndex:
    """MinHash index for the items in one size class, with a bitmap prefilter that rejects most non-matches."""

    def __init__(self, items: np.ndarray, signatures: np.ndarray):
        order = np.argsort(signatures, axis=None)
        self._values = signatures.ravel()[order]
        self._items = items[order // signatures.shape[1]]
        self._is_listed = np.zeros(64 << min(signatures.size.bit_length(), 18), bool)
        self._is_listed[self._values & (len(self._is_listed) - 1)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of positions in ``values`` and the items whose signatures contain that value."""
        positions = np.flatnonzero(
            self._is_listed.take(values & (len(self._is_listed) - 1))
        )
        starts, ends = (
            np.searchsorted(self._values, values[positions], side)
            for side in ("left", "right")
        )
        return (
            np.repeat(positions, ends - starts),
            self._items[concat_ranges(starts, ends - starts)],
        )


class ItemIndex:
    """Index of one benchmark shard: sketches by shingle width and size class, plus full sets for verification."""

    def __init__(self, items: pa.Table, config: ContainmentConfig):
        self._min_percent = config.min_percent
        self._ids = items["item_id"].to_pylist()
        rng = np.random.RandomState(config.seed)
        self._multipliers = (
            rng.randint(1 << 32, size=(config.n_hashes, 1), dtype=np.uint32) | 1
        )
        words = _split_words(items["text"].combine_chunks())
        shingle_sets = words.shingle_sets(config.shingle_words)
        self._sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        self._shingles, self._offsets = np.concatenate(
            [np.empty(0, np.uint64), *shingle_sets]
        ), counts_to_offsets(self._sizes)

        widths = np.minimum(words.counts, config.shingle_words)
        levels = np.minimum(np.log2(np.maximum(self._sizes, 1)).astype(int), _TOP_LEVEL)
        self._partitions: dict[int, dict[int, _SizeClassIndex]] = {}
        for width, level in set(
            zip(widths[widths > 0].tolist(), levels[widths > 0].tolist())
        ):
            members = np.flatnonzero((widths == width) & (levels == level))
            signatures = np.array(
                [self._hashed(shingle_sets[item]).min(axis=1) for item in members]
            )
            self._partitions.setdefault(width, {})[level] = _SizeClassIndex(
                members, signatures
            )

    def _hashed(self, shingles: np.ndarray) -> np.ndarray:
        return self._multipliers * shingles.astype(np.uint32)

    def _candidates(
        self, ngrams: np.ndarray, partitions: dict[int, _SizeClassIndex]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield positions in ``ngrams`` and the items with a matching MinHash value. Block size doubles per level."""
        for start in range(0, len(ngrams), _SHINGLES_PER_STEP):
            chunk = ngrams[start : start + _SHINGLES_PER_STEP]
            minima = hashes = self._hashed(
                np.append(
                    chunk, np.repeat(chunk[-1], -len(chunk) % (1 << max(partitions)))
                )
            )
            for level in range(max(partitions) + 1):
                if level:
                    minima = np.minimum(minima[:, 0::2], minima[:, 1::2])
                if level in partitions:
                    blocks, items = partitions[level].find(minima.ravel())
                    min_positions = (blocks << level) + hashes.reshape(-1, 1 << level)[
                        blocks
                    ].argmin(axis=1)
                    yield start + np.minimum(
                        min_positions % hashes.shape[1], len(chunk) - 1
                    ), items

    def matches(self, texts: pa.Array) -> Columns:
        """Return the benchmark items contained in each text."""
        words = _split_words(texts)
        results = [[] for _ in range(len(texts))]
        for width, partitions in self._partitions.items():
            ngrams, candidates = words.grams(width), {}
            for positions, items in self._candidates(ngrams, partitions):
                for text_idx, item in zip(
                    (np.searchsorted(words.bounds, positions, "right") - 1).tolist(),
                    items.tolist(),
                ):
                    candidates.setdefault(text_idx, set()).add(item)
            for text_idx, items in candidates.items():
                if words.counts[text_idx] >= width:
                    doc_shingles = distinct(
                        ngrams[
                            words.bounds[text_idx] : words.bounds[text_idx + 1]
                            - width
                            + 1
                        ]
                    )
                    results[text_idx] += self._verified(
                        doc_shingles, np.array(sorted(items))
                    )
        return [results]

    def _verified(self, doc_shingles: np.ndarray, items: np.ndarray) -> list[tuple]:
        sizes = self._sizes[items]
        item_shingles = self._shingles[concat_ranges(self._offsets[items], sizes)]
        is_shared = (
            doc_shingles.take(np.searchsorted(doc_shingles, item_shingles), mode="clip")
            == item_shingles
        )
        n_shared = np.add.reduceat(
            is_shared, counts_to_offsets(sizes)[:-1], dtype=np.int64
        )
        contained = np.flatnonzero(100 * n_shared >= self._min_percent * sizes)
        return [(self._ids[items[i]], n_shared[i], sizes[i]) for i in contained]


def _build_shard_match_exprs(
    items: DataFrame, config: ContainmentConfig
) -> Iterator[Column]:
    """Yield one expression per benchmark shard that finds the items contained in a row's ``text``."""
    items = stage(
        items.select(col("item_id").cast("long"), null_to_empty("text")).distinct()
    )
    n_bytes = (
        items.agg(F.sum(octet_length("text") + 4 * config.n_hashes)).first()[0] or 1
    )
    n_shards = math.ceil(n_bytes / config.shard_bytes)

    def build_match_expr(shard: DataFrame) -> Column:
        index = items.sparkSession.sparkContext.broadcast(
            ItemIndex(shard.toArrow(), config)
        )
        return apply_text_udf(
            col("text"), lambda texts: index.value.matches(texts), _MATCHES_SCHEMA
        )

    for shard_id in range(n_shards):
        yield build_match_expr(
            items.filter(pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard_id)
        )


def find_contamination(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Return one row per document-item match: ``doc_id, item_id, n_shared, n_item_shingles, containment``.

    ``items`` must have ``item_id`` and ``text`` columns. Matching ignores case and ASCII punctuation, and
    an item shorter than one shingle must appear in full. The corpus is never shuffled.

    Texts and items that are null or contain no words never match. Every row of ``docs`` is searched,
    including duplicates and rows with a null id, while items are deduplicated. Other columns are ignored.
    The result is empty if either input is empty.
    """
    shard_matches = [
        stage(
            docs.select("doc_id", match_expr.alias("found")).select(
                "doc_id", inline("found.items")
            )
        )
        for match_expr in _build_shard_match_exprs(items, config)
    ]
    return reduce(DataFrame.unionByName, shard_matches).withColumn(
        "containment", col("n_shared") / col("n_item_shingles")
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, preserving all columns."""
    for shard_id, match_expr in enumerate(_build_shard_match_exprs(items, config)):
        # Stage between shards so that each task holds only one shard in memory.
        annotated = (stage(docs) if shard_id else docs).select(
            struct("*").alias("row"), match_expr.alias("found")
        )
        docs = annotated.filter("size(found.items) = 0").select("row.*")
    return docs
