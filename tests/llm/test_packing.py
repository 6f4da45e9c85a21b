"""Tests that sequence packing preserves all tokens and limits padding and open windows."""

from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np

from tests.llm.corpus import (
    make_documents_df,
    random_words,
    read_parquet_rows,
    text_of,
    token_ids,
)
from tests.rows import make_df, values
from zonecast.llm.packing import (
    BestFitPacker,
    PackingConfig,
    Piece,
    pack_documents,
    pad_sequences,
    explode_pieces,
)
from zonecast.llm.queries import packed_pieces
from zonecast.llm.tokens import TOKEN_DTYPE


def pack_lengths(packing: PackingConfig, *lengths: int) -> tuple[list, list]:
    """Pack pieces of the given lengths and return the piece lengths per window as (closed, open)."""
    packer = BestFitPacker(packing)
    closed = list(
        packer.place(
            Piece(0, 0, length, np.zeros(length, TOKEN_DTYPE)) for length in lengths
        )
    )
    return tuple(
        [[len(piece.ids) for piece in window.pieces] for window in windows]
        for windows in (closed, packer.open)
    )


def test_places_piece_in_best_fit_window():
    assert pack_lengths(PackingConfig(10, open_windows=3), 6, 7, 5, 2) == (
        [],
        [[7, 2], [6], [5]],
    )


def test_closes_fullest_window_when_piece_does_not_fit():
    assert pack_lengths(PackingConfig(10, open_windows=2, max_padding=2), 6, 8, 5) == (
        [[8]],
        [[6], [5]],
    )


def test_splits_piece_to_avoid_exceeding_max_padding():
    assert pack_lengths(PackingConfig(10, open_windows=2, max_padding=1), 6, 8, 5) == (
        [[8, 2]],
        [[6, 3]],
    )


def test_long_document_fills_whole_sequences_first():
    assert pack_lengths(PackingConfig(10), 4, 23) == ([[10], [10]], [[4, 3]])


def test_edge_case_rows_round_trip_without_token_loss():
    texts = {
        1: None,
        2: "",
        3: "é漢😀 <|endoftext|>\r\n",
        4: text_of(random_words(30_000, 4)),
        None: "no id",
    }
    texts |= {
        doc_id: text_of(random_words(doc_id % 23, doc_id)) for doc_id in range(10, 200)
    }
    sequences_df = pack_documents(
        make_documents_df([*texts.items(), (2, "")]).repartition(40),
        PackingConfig(64, 4, max_padding=2),
    )
    tokens_by_doc = defaultdict(list)
    for piece in sorted(
        explode_pieces(sequences_df).collect(), key=lambda piece: piece.start
    ):
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, TOKEN_DTYPE).tolist()
    assert tokens_by_doc == {
        doc_id: [*token_ids(text), 1] for doc_id, text in texts.items()
    } | {2: [1, 1]}
    sizes = dict(values(sequences_df, "sequence_id", "n_tokens"))
    assert sum(sizes.values()) == sum(map(len, tokens_by_doc.values()))
    assert max(sizes.values()) == 64
    assert sum(size < 62 for size in sizes.values()) <= 2


def test_empty_input_returns_no_sequences():
    assert pack_documents(make_documents_df([])).isEmpty()


def test_pads_sequences_unless_length_is_power_of_two():
    sequences_df = make_df(
        "n_tokens long, ids binary",
        [(n, np.full(n, 9, TOKEN_DTYPE).tobytes()) for n in (3, 4)],
    )
    padded = values(
        pad_sequences(sequences_df, PackingConfig(8, pad_id=300)), "n_tokens", "ids"
    )
    assert [np.frombuffer(ids, TOKEN_DTYPE).tolist() for _, ids in padded] == [
        [9] * 3 + [300] * 5,
        [9] * 4,
    ]


def test_query_covers_all_tokens_without_gaps(spark, sample_dir):
    pieces = packed_pieces(spark, sample_dir).toPandas()
    for row in read_parquet_rows(sample_dir, "documents"):
        ids, doc_pieces = (
            np.array([*token_ids(row["text"]), 1], TOKEN_DTYPE),
            pieces[pieces.doc_id == row["doc_id"]],
        )
        doc_pieces = doc_pieces.sort_values("start")
        assert [*doc_pieces.start, len(ids)] == list(
            accumulate(doc_pieces.length, initial=0)
        )
        assert list(doc_pieces.ids_crc32) == [
            zlib.crc32(ids[start : start + n])
            for start, n in zip(doc_pieces.start, doc_pieces.length)
        ]
        assert set(doc_pieces.doc_tokens) == {len(ids)}
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        *offsets, total = accumulate(sequence.length, initial=0)
        assert (list(sequence.offset), total <= 2048) == (offsets, True)
    assert pieces.length.sum() > 0.98 * 2048 * pieces.sequence_id.nunique()
