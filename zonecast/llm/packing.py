"""Pack tokenized documents into training sequences using bounded-space best-fit bin packing."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from itertools import accumulate, count, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    floor,
    inline,
    lit,
    rpad,
    shiftright,
    substring,
    transform,
    when,
)

from zonecast.llm.execution import (
    Columns,
    arrow_schema,
    map_groups,
    get_or_build_cached,
    iter_rows,
    stage,
    select_texts,
)
from zonecast.llm.tokens import TOKEN_DTYPE, Encoder, broadcast_vocabulary
from zonecast.session import ship_package

SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary,"
    " pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)
# Number of low bits in a sequence id used for the per-partition counter. The high bits hold the partition id.
_COUNTER_BITS = 32
# Fan-in of each merge round, in input partitions. Each merge group leaves at most one window open.
_PARTITIONS_PER_MERGE = 8, 4096
_SEQUENCES_PER_BATCH = 512
_FLAGGED_SEQUENCE_SCHEMA = f"{SEQUENCE_SCHEMA}, is_open boolean"


@dataclass(frozen=True)
class PackingConfig:
    """``max_padding`` caps the unused space in a closed window; larger gaps are filled by splitting a document."""

    length: int = 2048
    open_windows: int = 64
    max_padding: int = 16
    end_id: int = 1
    pad_id: int = 0


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, index: int) -> tuple[Piece, Piece]:
        """Split into the first ``index`` tokens and the remainder."""
        return self._replace(ids=self.ids[:index].copy()), self._replace(
            start=self.start + index, ids=self.ids[index:]
        )


@dataclass
class Window:
    """A sequence being packed, with capacity for ``room`` more tokens."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def fill(self, piece: Piece) -> Piece:
        """Append as much of the piece as fits and return the remainder."""
        head, remainder = piece.cut(self.room)
        self.pieces.append(head)
        self.room -= len(head.ids)
        return remainder


class BestFitPacker:
    """Online bin packer that keeps at most ``open_windows`` windows open."""

    def __init__(self, packing: PackingConfig):
        self.packing = packing
        self.open: list[Window] = []

    def place(self, pieces: Iterable[Piece]) -> Iterator[Window]:
        """Pack pieces by best fit and yield closed windows, evicting the fullest when more space is needed."""
        free_space = attrgetter("room")
        for piece in pieces:
            while len(piece.ids):
                best_fit_index = bisect_left(self.open, len(piece.ids), key=free_space)
                if best_fit_index < len(self.open):
                    window = self.open.pop(best_fit_index)
                elif (
                    len(piece.ids) >= self.packing.length
                    or len(self.open) < self.packing.open_windows
                ):
                    window = Window(self.packing.length)
                else:
                    window = self.open.pop(0)
                    if window.room <= self.packing.max_padding:
                        yield window
                        continue
                piece = window.fill(piece)
                if window.room:
                    insort(self.open, window, key=free_space)
                else:
                    yield window


def _sequence_columns(
    closed_windows: list[Window],
    open_windows: list[Window],
    sequence_ids: Iterator[int],
) -> Columns:
    def build_piece_metadata(window: Window) -> list[tuple]:
        offsets = accumulate((len(piece.ids) for piece in window.pieces), initial=0)
        return [
            (p.doc_id, p.start, len(p.ids), p.doc_tokens, offset)
            for p, offset in zip(window.pieces, offsets)
        ]

    windows = closed_windows + open_windows
    is_open = [False] * len(closed_windows) + [True] * len(open_windows)
    token_buffers = [
        b"".join(piece.ids for piece in window.pieces) for window in windows
    ]
    token_counts = [len(buffer) // TOKEN_DTYPE.itemsize for buffer in token_buffers]
    return [
        list(islice(sequence_ids, len(windows))),
        token_counts,
        token_buffers,
        list(map(build_piece_metadata, windows)),
        is_open,
    ]


def _merge_open_windows(leftovers: pa.Table, packing: PackingConfig) -> Columns:
    """Repack open windows using best-fit decreasing, then pack any that remain open sequentially."""
    pieces = [
        Piece(
            p["doc_id"],
            p["start"],
            p["doc_tokens"],
            np.frombuffer(row["ids"], TOKEN_DTYPE)[p["offset"] :][: p["length"]],
        )
        for row in leftovers.sort_by("sequence_id").to_pylist()
        for p in row["pieces"]
    ]
    best_fit_packer = BestFitPacker(packing)
    sequential_packer = BestFitPacker(replace(packing, open_windows=1))
    windows = list(
        best_fit_packer.place(sorted(pieces, key=lambda piece: -len(piece.ids)))
    )
    windows += sequential_packer.place(
        piece for window in best_fit_packer.open for piece in window.pieces
    )
    # Open windows are the last sequences of their partitions, so the ids following the highest one are unused.
    return _sequence_columns(
        windows,
        sequential_packer.open,
        count(max(leftovers["sequence_id"].to_pylist()) + 1),
    )


def pack_documents(
    docs: DataFrame,
    packing: PackingConfig = PackingConfig(),
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Return one ``SEQUENCE_SCHEMA`` row per sequence, with little-endian 32-bit token ids and their source pieces.

    Each document is tokenized and terminated with ``end_id``; every token belongs to exactly one piece.
    Each partition is packed in a single streaming pass. Only the windows still open at the end of
    a partition are shuffled, to be merged with those of other partitions.

    Null or empty text yields only ``end_id``. Every row is packed, including duplicates and rows with a
    null ``doc_id``. Other columns are ignored, and empty input returns no sequences.
    """
    ship_package(docs.sparkSession)
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_path)
    schema = arrow_schema(_FLAGGED_SEQUENCE_SCHEMA)
    end_token = np.array([packing.end_id], TOKEN_DTYPE)

    def tokenize_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = get_or_build_cached(Encoder, vocabulary.value)
        for row in iter_rows(batches):
            token_ids = np.concatenate([encoder.encode(row["text"]), end_token])
            yield Piece(row["doc_id"], 0, len(token_ids), token_ids)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(packing)
        sequence_ids = count(TaskContext.get().partitionId() << _COUNTER_BITS)
        closed_windows = packer.place(tokenize_documents(batches))
        while windows := list(islice(closed_windows, _SEQUENCES_PER_BATCH)):
            yield pa.record_batch(
                _sequence_columns(windows, [], sequence_ids), schema=schema
            )
        yield pa.record_batch(
            _sequence_columns([], packer.open, sequence_ids), schema=schema
        )

    sequences = stage(
        select_texts(docs).mapInArrow(pack_partition, _FLAGGED_SEQUENCE_SCHEMA)
    )
    closed_dfs = []
    for fan_in in _PARTITIONS_PER_MERGE:
        closed_dfs.append(sequences.filter("NOT is_open"))
        merge_key = floor(shiftright("sequence_id", _COUNTER_BITS) / fan_in)
        leftovers = sequences.filter("is_open").withColumn("merge", merge_key)
        sequences = stage(
            map_groups(
                leftovers,
                ["merge"],
                partial(_merge_open_windows, packing=packing),
                _FLAGGED_SEQUENCE_SCHEMA,
            )
        )
    return reduce(DataFrame.unionByName, closed_dfs, sequences).drop("is_open")


def pad_sequences(
    sequences: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Right-pad ``ids`` to the full length. Sequences with a power-of-two length are batched without padding."""
    pad_bytes = np.array([packing.pad_id], TOKEN_DTYPE).tobytes()
    padded = rpad("ids", packing.length * TOKEN_DTYPE.itemsize, lit(pad_bytes))
    return sequences.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and its slice of the sequence's ``ids``."""

    def with_token_ids(piece: Column) -> Column:
        token_ids = substring(
            "ids",
            piece["offset"] * TOKEN_DTYPE.itemsize + 1,
            piece["length"] * TOKEN_DTYPE.itemsize,
        )
        return piece.withField("ids", token_ids)

    return sequences.select("sequence_id", inline(transform("pieces", with_token_ids)))
