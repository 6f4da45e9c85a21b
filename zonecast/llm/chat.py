"""Format conversations into training windows that fit a token budget."""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from zonecast.llm import chat_template
from zonecast.llm.execution import (
    arrow_schema,
    null_to_empty,
    get_or_build_cached,
    iter_rows,
    stage,
)
from zonecast.llm.tokens import Encoder, broadcast_vocabulary
from zonecast.operators.lookup import find_hot_keys, skew_join
from zonecast.operators.ordering import with_range_blocks, sum_before
from zonecast.session import ship_package

WINDOW_SCHEMA = (
    "conv_id long, first_turn long, n_repeated int, text string, loss_spans array<struct<start: long, end: long>>,"
    " input_ids array<int>, loss_mask array<boolean>, over_budget boolean, n_windows int"
)
DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,"
    " n_windows long"
)
_TURN_ORDER = ("is_unnumbered", "turn", "role", "text")
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class TokenBudget:
    """Per-window limits: ``max_tokens`` in total, with repeated history capped by ``history_turns`` and ``history_tokens``.

    A new window starts every ``section_turns`` turns, so very long conversations can be split across tasks.
    """

    max_tokens: int = 2048
    history_turns: int = 4
    history_tokens: int = 512
    section_turns: int = 1024

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError("history_turns must be at least 0 and below section_turns")


class _Turn(NamedTuple):
    role: str
    is_copy: bool
    # None for every turn of a single-section conversation.
    is_first: bool | None
    parts: tuple[str, str, str]
    ids: list[np.ndarray]


def choose_spans(
    token_counts: list[int],
    first_new: int,
    has_system: bool,
    capacity: int,
    budget: TokenBudget,
) -> Iterator[tuple]:
    """Yield turn indices for each window: the start of its history, the start of its new turns and its exclusive end.

    ``token_counts`` has one entry per turn, with the system turn, if any, at index 0. A window always includes
    one new turn, then as much history as the budget allows, then as many additional new turns as fit.
    """
    prefix_sums = list(accumulate(token_counts, initial=0))
    start = first_new
    while start < len(token_counts):
        available = capacity - (token_counts[0] if has_system and start else 0)
        history_start = bisect_left(
            prefix_sums,
            prefix_sums[start]
            - min(budget.history_tokens, available - token_counts[start]),
        )
        history_start = min(
            start, max(history_start, start - budget.history_turns, int(has_system))
        )
        end = max(
            start + 1,
            bisect_right(prefix_sums, prefix_sums[history_start] + available) - 1,
        )
        yield history_start, start, end
        start = end


def _build_section_windows(
    conv_id: int,
    section: int,
    turns: list[_Turn],
    bos_ids: np.ndarray,
    budget: TokenBudget,
) -> Iterator:
    token_counts = [sum(map(len, turn.ids)) for turn in turns]
    first_new = sum(turn.is_copy for turn in turns)
    has_system = turns[0].role == "system" and (section == 0 or turns[0].is_first)
    spans = list(
        choose_spans(
            token_counts,
            first_new,
            has_system,
            budget.max_tokens - len(bos_ids),
            budget,
        )
    )
    n_windows = len(spans) if turns[0].is_first is None else None
    for history_start, start, end in spans:
        context_turns = (turns[:1] if has_system and start else []) + turns[
            history_start:start
        ]
        parts, token_ids, is_target = [chat_template.BEGIN], [bos_ids], [False]
        for index, turn in enumerate(context_turns + turns[start:end]):
            parts += turn.parts
            token_ids += turn.ids
            is_target += [
                False,
                turn.role == "assistant" and index >= len(context_turns),
                False,
            ]
        end_offsets = accumulate(map(len, parts))
        loss_spans = [
            (offset - len(part), offset)
            for part, offset, target in zip(parts, end_offsets, is_target)
            if target
        ]
        loss_mask = np.repeat(is_target, list(map(len, token_ids)))
        first_turn = section * budget.section_turns + start - first_new
        input_ids = np.concatenate(token_ids).astype(np.int32)
        over_budget = len(loss_mask) > budget.max_tokens
        text = "".join(parts)
        yield conv_id, first_turn, len(
            context_turns
        ), text, loss_spans, input_ids, loss_mask, over_budget, n_windows


def _encode_turns(
    batches: Iterable[pa.RecordBatch], encoder: Encoder
) -> Iterator[tuple[tuple, _Turn]]:
    for row in iter_rows(batches):
        parts = chat_template.render(row["role"], row["text"])
        turn = _Turn(
            row["role"],
            row["is_copy"],
            row["is_first"],
            parts,
            list(map(encoder.encode, parts)),
        )
        yield (row["conv_id"], row["section"]), turn


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)


def _split_into_sections(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Split conversations into bounded sections, replicating the system turn and preceding history into each."""
    long_convs = stage(
        turns.groupBy("conv_id").count().filter(col("count") > budget.section_turns)
    )
    unsplit = turns.selectExpr(
        "*", "0L AS section", "false AS is_copy", "boolean(null) AS is_first"
    )
    if long_convs.isEmpty():
        return unsplit
    with_counts = stage(
        skew_join(
            unsplit,
            long_convs,
            ["conv_id"],
            "left",
            find_hot_keys(long_convs, ["conv_id"]),
        )
    )
    blocks = with_range_blocks(
        with_counts.filter("count IS NOT NULL"), "conv_id", *_TURN_ORDER
    )
    indexed = sum_before(blocks, ["conv_id"], _TURN_ORDER, lit(1), "position")
    is_first = col("position") == 0
    last_position = col("count") - 1
    context_end = when(is_first & (col("role") == "system"), last_position).otherwise(
        least(col("position") + budget.history_turns, last_position)
    )
    base_section = floor(col("position") / budget.section_turns)
    exploded = indexed.withColumn(
        "section",
        explode(sequence(base_section, floor(context_end / budget.section_turns))),
    )
    exploded = exploded.withColumns(
        {"is_copy": col("section") > base_section, "is_first": is_first}
    )
    return (
        with_counts.filter("count IS NULL")
        .drop("count")
        .unionByName(exploded.select(unsplit.columns))
    )


def format_conversations(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows into training windows matching ``WINDOW_SCHEMA``.

    Conversations are split at turn boundaries using prefix sums of token counts. Each window after the first
    begins with ``n_repeated`` context turns: the initial system turn, if any, and recent history.
    ``first_turn`` is the zero-based index of its first new turn. ``loss_spans`` (code point offsets into
    ``text``) and ``loss_mask`` (per token) cover only new assistant messages, so each is trained on once.
    A turn too long for any window is not truncated, and its window is flagged ``over_budget``.
    ``n_windows`` is the conversation's window count, or null if it spans multiple sections.

    A null role or text is treated as an empty string. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` are dropped.
    Other columns are ignored, and empty input produces no windows.
    """
    ship_package(turns.sparkSession)
    vocabulary = broadcast_vocabulary(turns.sparkSession, vocabulary_path)
    schema = arrow_schema(WINDOW_SCHEMA)

    def build_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = get_or_build_cached(Encoder, vocabulary.value)
        bos_ids = encoder.encode(chat_template.BEGIN)
        for key, section in groupby(_encode_turns(batches, encoder), itemgetter(0)):
            yield from _build_section_windows(
                *key, [turn for _, turn in section], bos_ids, budget
            )

    is_unnumbered = isnull("turn").alias("is_unnumbered")
    turns = turns.select(
        col("conv_id").cast("long"),
        is_unnumbered,
        "turn",
        null_to_empty("role"),
        null_to_empty("text"),
    )
    sections = _split_into_sections(
        turns.filter("conv_id IS NOT NULL"), budget
    ).repartition("conv_id", "section")
    sorted_turns = sections.sortWithinPartitions(
        "conv_id", "section", desc("is_first"), desc("is_copy"), *_TURN_ORDER
    )
    return sorted_turns.mapInArrow(
        lambda batches: _to_record_batches(build_windows(batches), schema),
        WINDOW_SCHEMA,
    )


def _compute_digest(conv_id: int, windows: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for window in windows:
        for role, text in chat_template.parse(window["text"])[window["n_repeated"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in window["loss_spans"]:
            target = chat_template.unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            loss_chars += len(target)
        formatted_chars += len(window["text"])
        n_windows += 1
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_windows,
    )


def _digest_complete_conversations(windows: Iterable[dict]) -> Iterator[tuple]:
    """Yield a digest for each conversation that is complete and contiguous in this partition; pass other windows through."""
    for (conv_id, n_windows), group in groupby(
        windows, itemgetter("conv_id", "n_windows")
    ):
        buffered = list(islice(group, (n_windows or 0) + 1))
        if len(buffered) == n_windows:
            yield _compute_digest(
                conv_id, sorted(buffered, key=itemgetter("first_turn"))
            ), None
        else:
            yield from ((None, window) for window in chain(buffered, group))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Parse formatted windows into ``DIGEST_SCHEMA`` rows to verify that no turn or target was lost, changed or duplicated.

    Windows may be in any order. Only conversations that cannot be hashed within their partition are shuffled.
    Partial SHA-256 hashes cannot be merged, so a single task reads each of those, one window at a time.
    """
    ship_package(windows.sparkSession)
    texts = windows.select(
        "conv_id", "first_turn", "n_repeated", "text", "loss_spans", "n_windows"
    )
    partial_ddl = (
        f"digest struct<{DIGEST_SCHEMA}>, window {texts.schema.simpleString()}"
    )
    schema = arrow_schema(DIGEST_SCHEMA)
    partial_schema = arrow_schema(partial_ddl)

    def digest_map_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _digest_complete_conversations(iter_rows(batches)), partial_schema
        )

    def digest_reduce_side(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        conversations = groupby(iter_rows(batches), itemgetter("conv_id"))
        return _to_record_batches(
            (_compute_digest(*conversation) for conversation in conversations), schema
        )

    partial_results = stage(texts.mapInArrow(digest_map_side, partial_ddl))
    shuffled_windows = (
        partial_results.filter("digest IS NULL")
        .select("window.*")
        .repartition("conv_id")
    )
    shuffled_digests = shuffled_windows.sortWithinPartitions(
        "conv_id", "first_turn"
    ).mapInArrow(digest_reduce_side, DIGEST_SCHEMA)
    return (
        partial_results.filter("digest IS NOT NULL")
        .select("digest.*")
        .unionByName(shuffled_digests)
    )
