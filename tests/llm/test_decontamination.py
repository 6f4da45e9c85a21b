"""Test containment search against a brute-force shingle intersection of all document and benchmark item pairs."""

from __future__ import annotations

import re

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    random_words,
    run_reference_sql,
    text_of,
    with_conflicting_columns,
)
from tests.rows import make_df, values
from zonecast.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_contamination,
)
from zonecast.llm.queries import CONTAMINATED_DOCUMENTS_SQL, contaminated_documents

MATCH_COLUMNS = ("doc_id", "item_id", "n_shared", "n_item_shingles")


def make_items_df(rows):
    return with_conflicting_columns(make_df("item_id long, text string", rows))


def shingles(text: str, width: int) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


@pytest.mark.parametrize(
    "shard_bytes", [1 << 20, 12_000], ids=["one shard", "several shards"]
)
def test_detects_exact_truncated_split_and_reformatted_items_of_all_sizes(shard_bytes):
    items = [
        random_words(size, ("item", size))
        for size in (3, 5, 6, 9, 14, 24, 54, 104, 300, 3000)
    ]
    texts = [text_of(random_words(100_000, "long"), items[4])]
    for item in items:
        prefix = random_words(200, item[0])
        suffix = random_words(200, item[1])
        cutoff = (len(item) - 4) * 4 // 5 + 4
        texts += [
            text_of(item),
            text_of(prefix, item, suffix),
            ", ".join([*prefix, *item]).upper(),
        ]
        texts += [
            text_of(prefix, item[:cutoff], suffix),
            text_of(prefix, item[: cutoff - 1], suffix),
        ]
        texts += [
            text_of(item[: len(item) // 2], prefix, item[len(item) // 2 :]),
            text_of(item[:2]),
            text_of(item[2:]),
        ]
    shingles_by_width = {
        width: [shingles(text, width) for text in texts] for width in (3, 5)
    }
    expected = sorted(
        (doc_id, item_id, len(item_shingles & doc_shingles), len(item_shingles))
        for item_id, item in enumerate(items)
        for item_shingles in [shingles(text_of(item), min(len(item), 5))]
        for doc_id, doc_shingles in enumerate(shingles_by_width[min(len(item), 5)])
        if 100 * len(item_shingles & doc_shingles) >= 80 * len(item_shingles)
    )
    tables = make_documents_df(enumerate(texts)), make_items_df(
        enumerate(map(text_of, items))
    )
    assert (
        values(
            find_contamination(*tables, ContainmentConfig(shard_bytes=shard_bytes)),
            *MATCH_COLUMNS,
        )
        == expected
    )
    clean_df = drop_contaminated(*tables, ContainmentConfig(shard_bytes=shard_bytes))
    assert values(clean_df, "doc_id") == sorted(
        set(range(len(texts))) - {row[0] for row in expected}
    )


def test_handles_null_empty_and_duplicate_rows():
    item = "Élan one two three four five"
    docs = make_documents_df(
        [
            (1, None),
            (2, ""),
            (3, "?!"),
            (4, item.lower()),
            (4, item.lower()),
            (None, item),
        ]
    )
    items = make_items_df(
        [(1, None), (2, ""), (3, "..."), (4, item), (4, item), (None, item)]
    )
    actual = values(find_contamination(docs, items), "doc_id", "item_id")
    assert actual == [(None, None), (None, 4), (4, None), (4, None), (4, 4), (4, 4)]
    clean_df = drop_contaminated(docs, items)
    assert (clean_df.columns, values(clean_df, "doc_id")) == (docs.columns, [1, 2, 3])


def test_handles_empty_inputs():
    assert find_contamination(
        make_documents_df([]), make_items_df([(1, "a b")])
    ).isEmpty()
    assert values(
        drop_contaminated(make_documents_df([(1, "a b")]), make_items_df([])), "doc_id"
    ) == [1]


def test_query_matches_reference_sql(spark, corpus_dir):
    actual = contaminated_documents(spark, corpus_dir).toArrow()
    assert actual.num_rows
    assert_same_rows(actual, run_reference_sql(corpus_dir, CONTAMINATED_DOCUMENTS_SQL))
