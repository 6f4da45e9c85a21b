"""Language identification with bit-sliced Bloom filters of character n-grams.

All languages share the filter's slots, and each slot holds one bit per language. ANDing an n-gram's slots
gives a bitmask of the languages that contain it, so lookup cost is nearly independent of the language count.
"""

from __future__ import annotations

import sys
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    desc,
    explode,
    expr,
    get,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from zonecast.errors import DataError
from zonecast.functions.numeric import array_literal
from zonecast.llm.execution import Columns, map_texts, stage, apply_text_udf
from zonecast.llm.words import GOLDEN

UNDETERMINED = "und"
MAX_LANGUAGES = 256
_LETTERS_PER_STEP, _SPACE = 1 << 16, ord(" ")
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageFilterConfig:
    """Settings for training the language filters.

    Each language is trained on up to roughly ``documents_per_language`` distinct, untruncated texts.
    An n-gram is added to a language's filter if its relative frequency is at least ``min_rate_ratio`` times
    its maximum across languages. This excludes foreign-language quotations in the training data.
    """

    orders: tuple[int, ...] = (2, 3, 4, 5)
    slot_bits: int = 22
    documents_per_language: int = 3000
    min_rate_ratio: float = 0.25

    @property
    def slot_shifts(self) -> tuple[int, int]:
        """Bit shifts that extract an n-gram's two slot indices from the two highest bit fields of its hash."""
        return 64 - self.slot_bits, 64 - 2 * self.slot_bits


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and all other characters to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalpha() else _SPACE for char in characters),
        np.uint32,
    )


def _ngrams(
    texts: pa.Array, orders: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and n-gram hashes in bounded chunks. Runs of non-letters collapse to a single space."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    letters = _build_lowercase_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    text_ids = np.repeat(np.arange(len(padded), dtype=np.int32), list(map(len, padded)))
    keep_mask = np.concatenate(
        [
            [True],
            (letters[1:] != _SPACE)
            | (letters[:-1] != _SPACE)
            | (text_ids[1:] != text_ids[:-1]),
        ]
    )
    letters = letters[keep_mask]
    text_ids = text_ids[keep_mask]
    for start in range(0, len(letters), _LETTERS_PER_STEP):
        hashes = np.zeros(_LETTERS_PER_STEP, np.uint64)
        for order in range(1, max(orders) + 1):
            ngram_ends = slice(start + order - 1, start + order - 1 + _LETTERS_PER_STEP)
            hashes = (hashes[: len(letters[ngram_ends])] + letters[ngram_ends]) * GOLDEN
            if order in orders:
                is_same_text = (
                    text_ids[start : start + len(hashes)] == text_ids[ngram_ends]
                )
                yield text_ids[ngram_ends][is_same_text], hashes[is_same_text]


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters. Language ``i`` is stored in bit ``i % 8`` of ``masks[i // 8, slot]``."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray
    settings: LanguageFilterConfig

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return the fraction of each text's n-grams found in each language's filter, corrected for false positives.

        Returns NaN for texts with no letters.
        """
        hits = np.zeros((len(self.masks), len(texts), 8))
        totals = np.zeros((len(texts), 1))
        slot_mask = self.masks.shape[1] - 1
        for text_ids, hashes in _ngrams(texts, self.settings.orders):
            if not len(text_ids):
                continue
            start = text_ids[0]
            n_texts = text_ids[-1] - text_ids[0] + 1
            slots = [
                (hashes >> shift).view(np.int64) & slot_mask
                for shift in self.settings.slot_shifts
            ]
            for plane, plane_hits in zip(self.masks, hits, strict=True):
                hit_masks = reduce(np.bitwise_and, map(plane.take, slots))
                mask_counts = np.bincount(
                    (text_ids - start) * 256 + hit_masks, minlength=n_texts * 256
                ).reshape(-1, 256)
                plane_hits[start : start + n_texts] += mask_counts @ _BITS_OF_BYTE
            totals[start : start + n_texts] += mask_counts.sum(axis=1, keepdims=True)
        with np.errstate(invalid="ignore"):
            hit_rates = np.hstack(hits)[:, : len(self.languages)] / totals
        return (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates)

    def decide(self, texts: pa.Array) -> Columns:
        """Return each text's top language and its score. Ties go to the language with more training documents."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        scores = self.shares(texts)
        best_idx = np.where(
            np.isnan(scores[:, 0]), len(self.languages), scores.argmax(axis=1)
        )
        return pa.array([*self.languages, UNDETERMINED]).take(best_idx), np.nan_to_num(
            scores.max(axis=1)
        ).clip(0, 1)

    def predict(self, text: Column) -> Column:
        """Return a struct column of ``lang_pred`` and ``score``.

        Broadcasts the filters, which take 4 MB per eight languages by default.
        """
        filters_bc = SparkSession.active().sparkContext.broadcast(self)
        return apply_text_udf(
            text,
            lambda texts: filters_bc.value.decide(texts),
            "lang_pred string, score double",
        )


def _count_ngrams(sample: DataFrame, orders: tuple[int, ...]) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Columns:
        language_ids = batch["language"].to_numpy()
        keys = ["language", "gram"]
        tables = [
            pa.table([language_ids[idx], hashes.view(np.int64)], keys)
            for idx, hashes in _ngrams(batch["text"], orders)
        ]
        counts = (
            pa.concat_tables(tables)
            .group_by(keys, use_threads=False)
            .aggregate([([], "count_all")])
        )
        return [counts[name].combine_chunks() for name in (*keys, "count_all")]

    counts = map_texts(
        sample, count_batch, "language int, gram long, n long", slice_bytes=1 << 20
    )
    return counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))


def _build_masks(
    counts: DataFrame, n_languages: int, settings: LanguageFilterConfig
) -> np.ndarray:
    """Build the Bloom filter bitmasks from n-gram counts.

    Bits are ORed on the executors, eight slots per row, so only the filter itself is collected to the driver.
    """
    n_slots = 1 << settings.slot_bits
    totals = broadcast(counts.groupBy("language").agg(F.sum("n").alias("total")))
    rates = counts.join(totals, "language").withColumn("rate", col("n") / col("total"))
    rates = rates.filter(col("rate") >= 1 / n_slots).withColumn(
        "top", F.max("rate").over(Window.partitionBy("gram"))
    )
    slots = array(
        *(
            shiftrightunsigned("gram", shift).bitwiseAND(n_slots - 1)
            for shift in settings.slot_shifts
        )
    )
    mask_words = (
        rates.filter(col("rate") >= settings.min_rate_ratio * col("top"))
        .select("language", explode(slots).alias("slot"))
        .groupBy(expr("language div 8 AS plane"), expr("slot div 8 AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(slot % 8 * 8 + language % 8))) AS bits"))
        .toArrow()
    )
    masks = np.zeros(((n_languages + 7) // 8, n_slots // 8), "<i8")
    masks[mask_words["plane"].to_numpy(), mask_words["word"].to_numpy()] = mask_words[
        "bits"
    ].to_numpy()
    return masks.view(np.uint8)


def fit_language_filters(
    labelled: DataFrame, settings: LanguageFilterConfig = LanguageFilterConfig()
) -> LanguageFilters:
    """Fit language filters on ``text`` and ``lang``, ignoring rows where either is null or the label is ``und``."""
    labelled = labelled.select("text", "lang").filter(col("lang") != UNDETERMINED)
    doc_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise DataError(f"lang has more than {MAX_LANGUAGES} values")
    languages = tuple(language for language, _ in doc_counts)
    language_id = (
        array_position(array_literal(languages, "array<string>"), col("lang")).cast(
            "int"
        )
        - 1
    )
    n_documents = get(
        array_literal([count for _, count in doc_counts], "array<long>"), language_id
    )
    sample = labelled.filter(
        pmod(xxhash64("text"), n_documents) < settings.documents_per_language
    )
    ngram_counts = stage(
        _count_ngrams(
            sample.select("text", language_id.alias("language")).distinct(),
            settings.orders,
        )
    )
    masks = _build_masks(ngram_counts, len(languages), settings)
    n_set_bits = np.array(
        [
            np.count_nonzero(masks[index // 8] & (1 << index % 8))
            for index in range(len(languages))
        ]
    )
    return LanguageFilters(
        languages,
        masks,
        (n_set_bits / (masks.shape[1] + 1)) ** len(settings.slot_shifts),
        settings,
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict each document's language, returning ``doc_id``, ``lang_pred`` and ``score``.

    Predictions depend only on the full text and require no shuffle. Texts that are null or contain no
    letters get ``und`` with score 0, as do all texts if the filters have no languages. Every row is scored,
    including duplicates and rows with a null id. Other columns are ignored. Empty input produces an empty result.
    """
    return docs.select("doc_id", filters.predict(col("text")).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    min_score: float = 0.2,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` with a score of at least ``min_score``, preserving all columns.

    ``languages`` defaults to all trained languages. If it is omitted and the filters have no languages,
    no prediction is possible, so only texts with no letters are dropped.
    """
    if languages is None and not filters.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    allowed = list(filters.languages if languages is None else languages)
    scored = docs.select(
        struct("*").alias("row"), filters.predict(col("text")).alias("found")
    )
    return scored.filter(
        col("found.lang_pred").isin(allowed) & (col("found.score") >= min_score)
    ).select("row.*")
