"""Exact substring deduplication across documents, using a compacted de Bruijn graph of word k-mers.

Each window of k words is an edge of the graph. Minimizers first filter the corpus to candidate regions
whose windows may occur in another document. Their repeated edges are merged into nonbranching paths, and
the words at each occurrence of a path are then verified against those at its source.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    inline,
    lead,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
)

from zonecast.llm.execution import (
    Columns,
    map_texts,
    bloom_prefilter,
    stage,
    select_texts,
)
from zonecast.llm.words import (
    WORD_PATTERN,
    TokenizedTexts,
    run_ids_from_lengths,
    concat_ranges,
    sliding_window_reduce,
)
from zonecast.operators.lookup import find_hot_keys, skew_join
from zonecast.operators.ordering import latest_per_key


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for substring deduplication.

    ``window`` is the minimum length of a repeated span in words. Lowering ``edge_bits`` causes more
    hash collisions and verification work but does not change the results.
    """

    window: int = 50
    edge_bits: int = 64


def _join_and_deduplicate_texts(
    texts: DataFrame, per_document: DataFrame, how: str
) -> DataFrame:
    return latest_per_key(
        texts.join(per_document.hint("merge"), "doc_id", how), ["doc_id"], "text"
    )


def _with_words(df: DataFrame) -> DataFrame:
    """Add a ``words`` column, using ``explode`` so Spark cannot inline the split into lambdas and repeat it."""
    return df.withColumn(
        "words", explode(array(regexp_extract_all("text", lit(WORD_PATTERN), 0)))
    )


def _is_in_several_documents() -> Column:
    return (F.min("doc_id") < F.max("doc_id")).alias("is_repeated")


def _minimizer_runs(texts: DataFrame, window: int) -> DataFrame:
    """Find runs of consecutive windows with the same minimizer.

    A window's minimizer is the smallest hash of its shorter n-grams, so equal windows have equal minimizers.
    """
    ngram_size = max(1, 2 * window // 5)

    def find_runs(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"])
        n_windows = np.maximum(words.counts - window + 1, 0)
        doc_idx = run_ids_from_lengths(n_windows)
        pos = concat_ranges(0, n_windows)
        minimizers = sliding_window_reduce(
            words.grams(ngram_size), window - ngram_size + 1, np.minimum
        )[words.bounds[doc_idx] + pos]
        run_starts = np.flatnonzero((pos == 0) | (minimizers != np.roll(minimizers, 1)))
        lengths = np.diff(run_starts, append=len(minimizers))
        return (
            minimizers[run_starts].view(np.int64),
            batch["doc_id"].take(doc_idx[run_starts]),
            pos[run_starts],
            lengths,
        )

    return map_texts(
        texts, find_runs, "minimizer long, doc_id long, start int, length int"
    )


def _find_candidate_documents(texts: DataFrame, window: int) -> DataFrame:
    """Return documents that share a minimizer with another document, with the matching ``runs`` of windows."""
    runs = stage(_minimizer_runs(texts, window))
    shared = runs.groupBy("minimizer").agg(
        count("*").alias("count"), _is_in_several_documents()
    )
    shared = stage(shared.filter("is_repeated").drop("is_repeated"))
    runs = skew_join(
        bloom_prefilter(runs, shared, "minimizer"),
        shared,
        ["minimizer"],
        hot=find_hot_keys(shared, ["minimizer"]),
    )
    runs_by_doc = stage(
        runs.groupBy("doc_id").agg(
            collect_list(struct("start", "length")).alias("runs")
        )
    )
    return stage(
        _join_and_deduplicate_texts(
            bloom_prefilter(texts, runs_by_doc, "doc_id"), runs_by_doc, "inner"
        )
    )


def _edge_occurrences(candidates: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    """Return one edge per candidate window with its predecessor, which is null at the start of a region."""

    def extract_edges(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"])
        runs = batch["runs"].flatten()
        run_starts = runs.field("start").to_numpy()
        lengths = runs.field("length").to_numpy()
        doc_idx = run_ids_from_lengths(batch["runs"].value_lengths().to_numpy())
        lengths = np.clip(
            words.counts[doc_idx] - config.window + 1 - run_starts, 0, lengths
        )
        is_candidate = np.zeros(words.bounds[-1], bool)
        is_candidate[concat_ranges(words.bounds[doc_idx] + run_starts, lengths)] = True
        word_idx = np.flatnonzero(is_candidate)
        doc_idx = run_ids_from_lengths(words.counts)[word_idx]
        start = word_idx - words.bounds[doc_idx]
        edge = (words.grams(config.window)[word_idx] >> (64 - config.edge_bits)).view(
            np.int64
        )
        previous = pa.array(
            np.roll(edge, 1), mask=(start == 0) | ~is_candidate[word_idx - 1]
        )
        return edge, previous, batch["doc_id"].take(doc_idx), start

    return map_texts(
        candidates, extract_edges, "edge long, previous long, doc_id long, start int"
    )


def _paths(occurrences: DataFrame) -> DataFrame:
    """Return maximal nonbranching paths of repeated edges: first ``edge``, ``n_edges`` and occurrence ``count``.

    An edge extends another if that is its only predecessor and both have the same count. Such edges
    always occur together, so a path is contiguous at the first occurrence of its edges. Interior nodes
    match in the full outer join and are dropped. Ordering the rest by position pairs each path's start
    with its end.
    """
    has_single_predecessor = (count("previous") == count("*")) & (
        F.min("previous") == F.max("previous")
    )
    edges = occurrences.groupBy("edge").agg(
        F.min(struct("doc_id", "start")).alias("source"),
        count("*").alias("count"),
        when(has_single_predecessor, F.min("previous")).alias("previous"),
        _is_in_several_documents(),
    )
    edges = stage(
        edges.filter("is_repeated").select("edge", "previous", "count", "source.*")
    )
    edge_ends = edges.selectExpr(
        "edge AS link", "count", "doc_id", "start + 1 AS start", "true AS is_left"
    )
    edge_starts = edges.selectExpr(
        "previous AS link", "count", "doc_id", "start", "edge"
    )
    nodes = edge_ends.join(edge_starts, ["link", "count", "doc_id", "start"], "full")
    position_window = Window.partitionBy("doc_id").orderBy(
        "start", asc_nulls_first("edge")
    )
    endpoints = nodes.filter("is_left IS NULL OR edge IS NULL")
    endpoints = endpoints.withColumn(
        "n_edges", lead("start").over(position_window) - col("start")
    )
    return stage(
        endpoints.filter("edge IS NOT NULL").select("edge", "n_edges", "count")
    )


def _with_span_digest(spans: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add a ``digest`` column with the SHA-256 of the words that each span covers in its document."""

    def with_digest(span: Column) -> Column:
        words = F.slice("words", span["start"] + 1, span["end"] - span["start"])
        return span.withField("digest", unhex(sha2(array_join(words, " "), 256)))

    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("edge", "start", "end")).alias("spans")
    )
    docs = _with_words(candidates.join(spans_by_doc, "doc_id"))
    return stage(docs.select("doc_id", inline(transform("spans", with_digest))))


def _find_span_sources(spans: DataFrame, key: str) -> DataFrame:
    source = F.min(struct("doc_id", "start")).alias("source")
    is_verified = (F.min("digest") == F.max("digest")).alias("is_verified")
    return stage(spans.groupBy(key).agg(source, is_verified))


def _repeated_spans(texts: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    candidates = _find_candidate_documents(texts, config.window)
    occurrences = _edge_occurrences(candidates, config)
    paths = _paths(occurrences)
    hot_keys = find_hot_keys(paths, ["edge"])
    spans = skew_join(
        bloom_prefilter(occurrences.drop("previous"), paths, "edge"),
        paths,
        ["edge"],
        hot=hot_keys,
    )
    spans = _with_span_digest(
        spans.withColumn("end", col("start") + col("n_edges") + config.window - 1),
        candidates,
    )
    sources = _find_span_sources(spans, "edge")
    spans = skew_join(spans, sources, ["edge"], hot=hot_keys)
    verified = spans.filter("is_verified")

    if not sources.filter("NOT is_verified").isEmpty():
        # Hash collision: split the affected paths into windows and match each one by the digest of its words.
        start = explode(sequence("start", col("end") - config.window))
        windows = spans.filter("NOT is_verified").select(
            "edge", "doc_id", start.alias("start")
        )
        windows = _with_span_digest(
            windows.withColumn("end", col("start") + config.window), candidates
        )
        verified = verified.unionByName(
            skew_join(windows, _find_span_sources(windows, "digest"), ["digest"])
        )
    return verified.filter("doc_id > source.doc_id").selectExpr(
        "doc_id",
        "start",
        "end",
        "source.doc_id AS source_doc_id",
        "source.start AS source_start",
    )


def repeated_spans(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Find spans of words that also occur in a document with a smaller ``doc_id``.

    Returns ``doc_id, start, end, source_doc_id, source_start``. Positions are zero-based word offsets
    and ``end`` is exclusive. The spans may overlap, and together they cover exactly the windows that also
    occur in a document with a smaller id. Nulls and duplicate ids are handled as in
    :func:`remove_repeated_spans`.
    """
    return _repeated_spans(select_texts(docs).filter("doc_id IS NOT NULL"), config)


def remove_repeated_spans(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove repeated spans and return ``doc_id``, ``n_words``, ``n_removed`` and ``text`` for each document.

    Words are split on ASCII whitespace and compared without normalisation. The output ``text`` is the
    remaining words joined by single spaces. Windows are matched against the original input, so the first
    document to contain a passage keeps it, even if it repeats within that document.

    Null text is treated as empty. Rows with a null ``doc_id`` are dropped, and rows with the same id are
    deduplicated by keeping the greatest text. Other columns are ignored, and empty input returns no rows.
    """
    texts = select_texts(docs).filter("doc_id IS NOT NULL")
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = _repeated_spans(texts, config).withColumn(
        "covered", zeroifnull(F.max("end").over(preceding_rows))
    )
    gap = when(col("start") > col("covered"), struct("covered", "start"))
    gaps = spans.groupBy("doc_id").agg(
        sort_array(collect_list(gap)).alias("gaps"), F.max("end").alias("last")
    )

    tail = array(
        struct(zeroifnull("last").alias("covered"), size("words").alias("start"))
    )
    word_slices = transform(
        coalesce(concat("gaps", tail), tail),
        lambda gap: F.slice("words", gap["covered"] + 1, gap["start"] - gap["covered"]),
    )
    deduped = _with_words(_join_and_deduplicate_texts(texts, gaps, "left")).withColumn(
        "kept", flatten(word_slices)
    )
    return deduped.selectExpr(
        "doc_id",
        "bigint(size(words)) AS n_words",
        "bigint(size(words) - size(kept)) AS n_removed",
        "array_join(kept, ' ') AS text",
    )
