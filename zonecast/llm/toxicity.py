"""Toxicity scoring using a support vector machine with a subsequence string kernel and Nystrom landmarks.

The kernel of two sentences is the sum of the subsequence kernels of their words, so a sentence's margin
is a sum over its words, and each distinct word is evaluated once. Labels are at document level: all
sentences of a clean document are clean, while a toxic one is represented by its highest-scoring sentences.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    ln,
    log1p,
    lower,
    pmod,
    regexp_replace,
    row_number,
    split,
    xxhash64,
)

from zonecast.llm.execution import (
    Columns,
    map_texts,
    null_to_empty,
    get_or_build_cached,
    stage,
)
from zonecast.llm.linear import fit_logistic, fit_svm, sigmoid, with_intercept
from zonecast.llm.string_kernel import LandmarkIndex
from zonecast.llm.words import (
    WordCache,
    counts_to_offsets,
    run_ids_from_lengths,
    concat_ranges,
)

# Maximum words per sentence. Longer sentences are split.
_SENTENCE_WORDS = 32
# Limits per training document: landmark candidates, sentences if it is toxic, and sentences if it is clean.
_WORDS_NOMINATED = 5
_TOXIC_SENTENCES = 6
_CLEAN_SENTENCES = 2
_SLICE_BYTES, _SENTENCES_PER_STEP = 2 << 20, 128


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Settings for training the toxicity model.

    Training samples at most ``documents_per_class`` documents from each class. Each is augmented with an
    obfuscated copy, weighted by ``disguise_weight``, that has a letter inserted into its words. ``passes``
    is the number of rounds of selecting sentences with the current model and refitting.
    """

    documents_per_class: int = 2000
    toxic_landmarks: int = 192
    clean_landmarks: int = 128
    disguise_weight: float = 0.25
    ridge: float = 1.0
    passes: int = 2


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted SVM and calibration parameters.

    A sentence's margin is ``bias`` plus, for each word and landmark, their kernel times the landmark's weight.
    ``calibration`` maps a document's highest margin and its density of toxic sentences to a probability.
    """

    landmarks: tuple[str, ...] = ()
    weights: tuple[float, ...] = ()
    bias: float = -1.0
    calibration: tuple[float, float, float] = (2.0, 0.0, 0.0)


def _word_scorer(
    landmark_words: tuple[str, ...], weights: tuple[float, ...]
) -> WordCache[float]:
    landmarks = LandmarkIndex(landmark_words)
    return WordCache(
        lambda words: (landmarks.kernel(words) @ np.array(weights)).tolist()
    )


def _normalize_text(text: Column) -> Column:
    """Lowercase, put one sentence per line, strip non-letters from words and join spaced-out letters."""
    lines = regexp_replace(lower(text), r"[.!?]\s", "\n")
    return regexp_replace(
        lines, r"[^\p{L}\s]++| (?=\p{L}(?!\p{L}))(?<=(?<!\S)\p{L} )", ""
    )


def _obfuscate_text(text: Column) -> Column:
    """Insert an ``x`` into every word of four or more letters, at an offset derived from the text's hash."""
    offset = (pmod(xxhash64(text), lit(3)) + 1).cast("string")
    return regexp_replace(
        text, concat(lit(r"(?<!\S)(?=\S{4})\S{"), offset, lit("}")), lit("$0x")
    )


class _Sentences:
    """Scored sentences of normalised texts. The sentences of text ``i`` are at ``bounds[i]:bounds[i + 1]``.

    A sentence's margin is the sum of its word scores (``suspicion``) plus the model's ``bias``.
    """

    def __init__(self, texts: pa.Array, model: ToxicityModel):
        lines = pc.split_pattern(texts, "\n")
        words = pc.ascii_split_whitespace(lines.flatten())
        line_starts = words.offsets.to_numpy()
        line_bounds = lines.offsets.to_numpy()
        sentences_per_line = -(-np.diff(line_starts) // _SENTENCE_WORDS)
        starts = np.repeat(
            line_starts[:-1], sentences_per_line
        ) + _SENTENCE_WORDS * concat_ranges(0, sentences_per_line)
        self.words = pa.ListArray.from_arrays(
            np.append(starts, line_starts[-1]), words.flatten()
        )
        self.bounds = counts_to_offsets(sentences_per_line)[line_bounds]
        self.n_words = np.diff(line_starts[line_bounds])
        encoded = words.flatten().dictionary_encode()
        scores = np.array(
            get_or_build_cached(_word_scorer, model.landmarks, model.weights)(
                encoded.dictionary
            )
        )
        self.suspicion = np.add.reduceat(scores[encoded.indices.to_numpy()], starts)
        self.bias = model.bias

    def evidence(self) -> np.ndarray:
        """Return the calibration features for each text."""
        max_margin = np.maximum.reduceat(self.suspicion, self.bounds[:-1]) + self.bias
        n_toxic = np.add.reduceat(
            np.clip(self.suspicion / max(1 - self.bias, 1), 0, 1), self.bounds[:-1]
        )
        return with_intercept(
            np.column_stack(
                [np.tanh(max_margin), np.log1p(100 * n_toxic / self.n_words)]
            )
        )

    def most_suspect(
        self, is_toxic: np.ndarray, max_toxic: int
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the text indices and words of the highest-scoring sentences to train on.

        In a toxic text, each sentence after the top one must exceed a third of the top score.
        """
        doc_idx = run_ids_from_lengths(np.diff(self.bounds))
        rank = concat_ranges(0, np.diff(self.bounds))
        order = np.lexsort([-self.suspicion, doc_idx])
        is_eligible = (rank == 0) | (
            3 * self.suspicion[order] > self.suspicion[order][self.bounds[doc_idx]]
        )
        selected = order[
            np.where(
                is_toxic[doc_idx],
                is_eligible & (rank < max_toxic),
                rank < _CLEAN_SENTENCES,
            )
        ]
        return doc_idx[selected], self.words.take(selected)


def _sample_by_class(
    docs: DataFrame, labels: DataFrame, config: ToxicityTrainingConfig
) -> DataFrame:
    """Sample distinct normalised texts by ``is_toxic``, with a ``prior`` weight that corrects for the sampling rate."""
    labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("is_toxic"))
    )
    labels = stage(labels.join(docs.select("doc_id"), "doc_id", "semi"))
    class_counts = dict(labels.groupBy("is_toxic").count().collect())
    max_per_class = config.documents_per_class
    toxic, clean = (
        labels.filter(col("is_toxic") == is_toxic)
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_class)
        .withColumn(
            "prior", lit(max(1.0, class_counts.get(is_toxic, 0) / max_per_class))
        )
        for is_toxic in (True, False)
    )
    texts = docs.select("doc_id", null_to_empty("text")).join(
        broadcast(toxic.union(clean)), "doc_id"
    )
    return stage(
        texts.select(
            _normalize_text(col("text")).alias("text"), "is_toxic", "prior"
        ).distinct()
    )


def _fit_initial_model(
    sample: DataFrame, config: ToxicityTrainingConfig
) -> ToxicityModel:
    """Build an initial model from the words most associated with the toxic class.

    Each toxic document votes for its top few words, and those with the most votes become landmarks.
    Voting prevents the vocabulary of one heavily duplicated document from supplying every landmark.
    """
    n_toxic, n_documents = sample.agg(count_if("is_toxic"), count("*")).first()
    if n_toxic in (0, n_documents):
        return ToxicityModel()
    word = explode(array_distinct(split("text", r"\s"))).alias("word")
    words = (
        sample.withColumn("doc", xxhash64("text"))
        .select("doc", "is_toxic", word)
        .filter("word != ''")
    )
    toxic_count = count_if("is_toxic")
    clean_count = count_if(~col("is_toxic"))
    association = log1p(toxic_count) * ln(
        toxic_count / n_toxic * (n_documents - n_toxic + 1) / (clean_count + 1)
    )
    word_scores = (
        words.groupBy("word").agg(association.alias("lean")).filter("lean > 0")
    )
    candidates = (
        words.filter("is_toxic")
        .join(word_scores, "word")
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy("doc").orderBy(desc("lean"), "word")),
        )
        .filter(col("rank") <= _WORDS_NOMINATED)
    )
    votes = (
        candidates.groupBy("word", "lean")
        .count()
        .orderBy(desc("count"), desc("lean"), "word")
    )
    top_words = votes.take(config.toxic_landmarks)
    return ToxicityModel(
        tuple(row["word"] for row in top_words), tuple(row["lean"] for row in top_words)
    )


def _label_sentences(
    sample: DataFrame, model: ToxicityModel, max_toxic: int
) -> pa.Table:
    def select_sentences(batch: pa.RecordBatch) -> Columns:
        doc_idx, words = _Sentences(batch["text"], model).most_suspect(
            np.asarray(batch["is_toxic"]), max_toxic
        )
        return (
            pc.binary_join(words, " "),
            batch["is_toxic"].take(doc_idx),
            batch["weight"].take(doc_idx),
        )

    return map_texts(
        sample,
        select_sentences,
        "sentence string, is_toxic boolean, weight double",
        _SLICE_BYTES,
    ).toArrow()


def _fit_kernel_svm(
    sentences: pa.Table, initial: ToxicityModel, config: ToxicityTrainingConfig
) -> ToxicityModel:
    """Extend the toxic landmarks with the most similar clean words, then fit the SVM in the Nystrom basis."""
    examples = sorted(set(zip(*sentences.to_pydict().values())))
    clean_freq = Counter(
        " ".join(
            text for text, is_toxic, weight in examples if not is_toxic and weight == 1
        ).split()
    )
    candidates = sorted(set(clean_freq) - set(initial.landmarks))
    scores = dict(
        zip(
            candidates,
            _word_scorer(initial.landmarks, initial.weights)(
                pa.array(candidates, pa.string())
            ),
        )
    )
    hard_negatives = sorted(
        candidates, key=lambda word: -scores[word] * clean_freq[word]
    )[: config.clean_landmarks]
    landmarks = LandmarkIndex([*initial.landmarks, *hard_negatives])
    basis = landmarks.nystrom_basis()

    features = np.ones((len(examples), basis.shape[1] + 1))
    for start in range(0, len(examples), _SENTENCES_PER_STEP):
        tokenized = [
            text.split(" ")
            for text, _, _ in examples[start : start + _SENTENCES_PER_STEP]
        ]
        word_kernel = landmarks.kernel([word for words in tokenized for word in words])
        sentence_kernel = np.add.reduceat(
            word_kernel, counts_to_offsets(list(map(len, tokenized)))[:-1]
        )
        features[start : start + len(tokenized), :-1] = sentence_kernel @ basis
    _, is_toxic, weights = zip(*examples)
    coefficients = fit_svm(
        features, np.where(is_toxic, 1.0, -1.0), np.array(weights), config.ridge
    )
    return ToxicityModel(
        landmarks.words,
        tuple((basis @ coefficients[:-1]).tolist()),
        float(coefficients[-1]),
    )


def _calibrate_model(sample: DataFrame, model: ToxicityModel) -> ToxicityModel:
    def extract_features(batch: pa.RecordBatch) -> Columns:
        weights = pc.multiply(batch["weight"], batch["prior"])
        return (
            *_Sentences(batch["text"], model).evidence().T,
            batch["is_toxic"].cast(pa.float64()),
            weights,
        )

    schema = "highest double, density double, one double, toxic double, weight double"
    examples = np.array(
        sorted(
            map(
                tuple,
                map_texts(sample, extract_features, schema, _SLICE_BYTES).collect(),
            )
        )
    )
    coefficients = fit_logistic(
        examples[:, :3],
        examples[:, 3],
        examples[:, 4],
        0.5,
        np.array(model.calibration),
    )
    return replace(model, calibration=tuple(coefficients.tolist()))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on the texts in ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Conflicting labels resolve to 1. If either class has no examples, the model predicts every text as clean.
    """
    sample = _sample_by_class(docs, labels, config)
    model = initial_model = _fit_initial_model(sample, config)
    if not model.landmarks:
        return model
    obfuscated = sample.withColumns(
        {"text": _obfuscate_text(col("text")), "weight": lit(config.disguise_weight)}
    )
    sample = sample.withColumn("weight", lit(1.0)).unionByName(obfuscated)
    previous_negatives = []
    for _ in range(config.passes):
        # The initial model is too inaccurate to select more than the top sentence of each toxic document.
        sentences = _label_sentences(
            sample, model, 1 if model is initial_model else _TOXIC_SENTENCES
        )
        model = _fit_kernel_svm(
            pa.concat_tables([sentences, *previous_negatives]), initial_model, config
        )
        previous_negatives.append(sentences.filter(pc.invert(sentences["is_toxic"])))
    return _calibrate_model(sample, model)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the text is toxic based on all its sentences.

    Requires no shuffle. Null or empty text scores the same as text with no toxic signal. Every row is
    scored, including duplicates and null ids. Other columns are ignored, and empty input returns no rows.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], sigmoid(
            _Sentences(batch["text"], model).evidence() @ np.array(model.calibration)
        )

    texts = docs.select(
        col("doc_id").cast("long"), _normalize_text(null_to_empty("text")).alias("text")
    )
    return map_texts(texts, score_batch, "doc_id long, score double", _SLICE_BYTES)
