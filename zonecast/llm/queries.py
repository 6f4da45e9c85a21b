"""Queries that run each corpus operator with its production settings on a directory of Parquet tables.

The queries reduce large outputs to counts and digests, so that two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from zonecast.llm import warc
from zonecast.llm.decontamination import find_contamination
from zonecast.llm.embedding_duplicates import embedding_duplicate_groups
from zonecast.llm.language import fit_language_filters, identify_languages
from zonecast.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from zonecast.llm.packing import pack_documents, explode_pieces
from zonecast.llm.pii import find_personal_data
from zonecast.llm.pii_labelers import BASE_KINDS
from zonecast.llm.substrings import remove_repeated_spans
from zonecast.llm.toxicity import fit_toxicity_model, score_toxicity
from zonecast.session import create_scratch_folder
from zonecast.sources.tables import read_as_delivered


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = explode_pieces(
        pack_documents(read_as_delivered(spark, data_dir, "documents"))
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to deduplicated WARC archives, read them back and return each page's record metadata."""
    path = create_scratch_folder(spark, "warc").child("archives").path
    warc.write_archives(
        warc.page_captures(read_as_delivered(spark, data_dir, "pages")), path
    )
    records = warc.resolve_revisits(warc.read_archives(spark, path), with_payload=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 80%."""
    return near_duplicate_groups(
        read_as_delivered(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4),
    )


NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i : i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and group, using a cosine similarity threshold of 0.9."""
    return embedding_duplicate_groups(read_as_delivered(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on two thirds and holding out the rest for evaluation."""
    docs = read_as_delivered(spark, data_dir, "documents")
    held_out = _is_in_fold(1, 3)
    predictions = identify_languages(docs, fit_language_filters(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's base PII spans, plus all its spans as ``kind:start:end``."""

    def format_spans(spans: str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detections = find_personal_data(read_as_delivered(spark, data_dir, "documents"))
    return detections.withColumn(
        "base", F.filter("spans", lambda span: span["is_base"])
    ).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, training on four fifths of the labels and holding out the rest."""
    docs = read_as_delivered(spark, data_dir, "documents")
    held_out = _is_in_fold(0, 5)
    model = fit_toxicity_model(
        docs, read_as_delivered(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents to benchmark items when they contain at least 80% of the item's five-word shingles."""
    docs, items = (
        read_as_delivered(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items)


CONTAMINATED_DOCUMENTS_SQL = r"""
WITH items AS (
    SELECT item_id, regexp_extract_all(lower(text), '[0-9a-z\x{80}-\x{10FFFF}]+') AS words,
        least(len(words), 5) AS width
    FROM (SELECT DISTINCT item_id, text FROM benchmark) WHERE len(words) > 0
), wanted AS (
    SELECT DISTINCT item_id, unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS shingle
    FROM items
), texts AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[0-9a-z\x{80}-\x{10FFFF}]+') AS words,
        unnest((SELECT list(DISTINCT width) FROM items)) AS width
    FROM documents
), held AS (
    SELECT DISTINCT doc_id, unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS shingle
    FROM texts
), sizes AS (SELECT item_id, count(*) AS n_item_shingles FROM wanted GROUP BY item_id)
SELECT doc_id, item_id, count(*) AS n_shared, n_item_shingles, count(*) / n_item_shingles AS containment
FROM held JOIN wanted USING (shingle) JOIN sizes USING (item_id)
GROUP BY doc_id, item_id, n_item_shingles HAVING 100 * count(*) >= 80 * n_item_shingles
"""


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows that occur in an earlier document, and return word counts and a digest of the rest."""
    deduped = remove_repeated_spans(read_as_delivered(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


DOCUMENTS_WITHOUT_REPEATS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(range(1, len(words) + 1)) AS place, unnest(words) AS word,
        unnest([array_to_string(words[i : i + 49], ' ') FOR i IN range(1, len(words) - 48)]) AS passage
    FROM split
), judged AS (
    SELECT doc_id, place, word, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_repeat
    FROM placed
), covered AS (
    SELECT doc_id, place, word,
        bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS is_removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
