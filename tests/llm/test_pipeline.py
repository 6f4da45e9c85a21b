"""Tests that each pipeline stage takes effect and preserves clean documents. The email address is synthetic."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import random_words, text_of, token_ids, with_conflicting_columns
from tests.rows import make_df, values
from zonecast.llm.execution import stage
from zonecast.llm.packing import explode_pieces
from zonecast.llm.tokens import TOKEN_DTYPE

BENCHMARK_ITEM = random_words(30, "item")
CLEAN_DOCS = {
    doc_id: text_of(random_words(200 * doc_id, doc_id)) for doc_id in range(1, 12)
}
DIRTY_DOCS = {
    20: None,
    21: "",
    22: "1234 5678",
    23: "совсем другой язык",
    30: CLEAN_DOCS[1],
    31: f"{CLEAN_DOCS[2]} bade",
    40: text_of(random_words(300, 40), BENCHMARK_ITEM),
    50: f"{text_of(random_words(50, 50))} ann@example.org",
}


def write_tables(spark, data_dir, rows):
    docs_df = make_df("doc_id long, text string, lang string", rows)
    docs_df = docs_df.selectExpr("*", "'web' source", "bigint(len(text)) n_chars")
    with_conflicting_columns(docs_df).write.parquet(f"{data_dir}/documents.parquet")
    make_df("item_id long, text string", [(1, text_of(BENCHMARK_ITEM))]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    rows = [
        (doc_id, text, None if doc_id == 23 else "xx")
        for doc_id, text in (CLEAN_DOCS | DIRTY_DOCS).items()
    ]
    docs_df = input_df = write_tables(
        spark,
        tmp_path,
        [*rows, rows[4], (None, text_of(random_words(9, "no id")), "xx")],
    )
    dropped_by_stage = {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        ids_before = set(values(docs_df, "doc_id"))
        docs_df = stage(transform(spark, docs_df, str(tmp_path)))
        dropped_by_stage[name] = ids_before - set(values(docs_df, "doc_id"))
        assert docs_df.dtypes == input_df.dtypes
    assert list(dropped_by_stage.values()) == [
        {20, 21, 22, 23},
        {None, 30, 31},
        {40},
        set(),
    ]

    expected = CLEAN_DOCS | {50: DIRTY_DOCS[50].replace("ann@example.org", "[EMAIL]")}
    assert values(docs_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    ]
    tokens_by_doc = defaultdict(list)
    for piece in (
        explode_pieces(corpus_pipeline.pack(spark, docs_df, str(tmp_path)))
        .orderBy("start")
        .collect()
    ):
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, TOKEN_DTYPE).tolist()
    assert tokens_by_doc == {
        doc_id: [*token_ids(text), 1] for doc_id, text in expected.items()
    }


@pytest.mark.parametrize("doc_ids", [[], [7]], ids=["no document", "one document"])
def test_end_to_end_run_returns_padded_sequences(spark, tmp_path, doc_ids):
    write_tables(spark, tmp_path, [(doc_id, CLEAN_DOCS[1], "xx") for doc_id in doc_ids])
    sequences = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [(row.doc_ids, len(row.ids)) for row in sequences] == [
        ([doc_id], 2048 * 4) for doc_id in doc_ids
    ]
