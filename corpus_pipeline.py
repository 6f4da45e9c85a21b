"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages
except the last preserve the input columns. See each operator's docstring for edge case handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from zonecast.llm.decontamination import drop_contaminated
from zonecast.llm.execution import stage
from zonecast.llm.language import fit_language_filters, filter_by_language
from zonecast.llm.near_duplicates import drop_near_duplicates
from zonecast.llm.packing import pack_documents, pad_sequences
from zonecast.llm.pii import redact_personal_data
from zonecast.sources.tables import read_as_delivered


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language filters on the ``lang`` labels and drop documents that match no language or have no letters."""
    return filter_by_language(docs, fit_language_filters(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_as_delivered(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` if the column exists."""
    docs = redact_personal_data(docs)
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into padded 2048-token sequences, returning one row per sequence with its document pieces."""
    return pad_sequences(pack_documents(docs)).withColumn(
        "doc_ids", col("pieces.doc_id")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_as_delivered(spark, sf_dir, "documents")
    for stage_index, (_, transform) in enumerate(STAGES):
        docs = transform(spark, stage(docs) if stage_index else docs, sf_dir)
    return docs
