"""Test that chat windows respect the token budget and round-trip losslessly. All conversations are synthetic."""

from __future__ import annotations

import hashlib
from itertools import compress

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    decode_tokens,
    random_words,
    text_of,
    with_conflicting_columns,
)
from tests.plans import count_shuffle_write_rows
from tests.rows import make_df
from zonecast.llm import chat_template
from zonecast.llm.chat import (
    TokenBudget,
    choose_spans,
    conversation_digests,
    format_conversations,
)
from zonecast.llm.execution import stage

ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*chat_template.CONTROL_STRINGS, *"\\[]<>/s\n", "INST"]), max_size=8
).map("".join)


def make_turns_df(rows):
    return with_conflicting_columns(
        make_df("conv_id long, turn long, role string, text string", rows)
    )


def reference_digest(turns: list[tuple[str, str]]) -> tuple:
    targets = "".join(text for role, text in turns if role == "assistant")
    serialized = "".join(f"{role}\n{text}\n" for role, text in turns)
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (serialized, targets)
    )
    return len(turns), turns_digest, len(targets), loss_digest


@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(chat_template.MARKERS)) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        ),
        max_size=4,
    )
)
@settings(database=None, deadline=None, max_examples=300)
def test_text_and_roles_cannot_inject_control_strings(turns):
    formatted = chat_template.BEGIN + "".join(
        part for turn in turns for part in chat_template.render(*turn)
    )
    assert chat_template.parse(formatted) == turns
    for _, text in turns:
        assert not [
            marker
            for marker in chat_template.CONTROL_STRINGS
            if marker in chat_template.escape(text)
        ]


def test_spans_reserve_system_turn_tokens_and_limit_history():
    budget = TokenBudget(history_turns=2, history_tokens=5)
    sizes = [2, 3, 2, 3, 3, 20, 1]
    assert list(choose_spans(sizes, 0, True, 10, budget)) == [
        (0, 0, 4),
        (2, 4, 5),
        (5, 5, 6),
        (6, 6, 7),
    ]
    assert list(choose_spans([1] * 7, 0, False, 4, budget)) == [
        (0, 0, 4),
        (2, 4, 6),
        (4, 6, 7),
    ]


@pytest.mark.usefixtures("many_partitions")
def test_conversation_split_across_tasks_preserves_system_turn_history_and_targets():
    turns = [("system", "Be brief.")]
    turns += [
        (("user", "assistant")[i % 2], text_of(random_words(i % 4, i)))
        for i in range(150)
    ]
    late_system_turns = [("user", "hi"), ("system", "late"), *turns[1:40]]
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, conv in enumerate((turns, late_system_turns, turns[:3]))
        for i, turn in enumerate(conv)
    ]
    windows = format_conversations(
        make_turns_df(reversed(rows)),
        TokenBudget(96, 2, history_tokens=60, section_turns=16),
    )
    first_conv_windows = sorted(
        windows.filter("conv_id = 0").collect(), key=lambda window: window.first_turn
    )
    for window in first_conv_windows:
        parsed_turns = chat_template.parse(window.text)
        context = (
            [turns[0], *turns[window.first_turn - 2 : window.first_turn]]
            if window.first_turn
            else []
        )
        assert (
            parsed_turns
            == context
            + turns[window.first_turn :][: len(parsed_turns) - window.n_repeated]
        )
        assert len(window.input_ids) <= 96
        assert decode_tokens(window.input_ids) == window.text
        targets = [
            text
            for role, text in parsed_turns[window.n_repeated :]
            if role == "assistant"
        ]
        assert [window.text[start:end] for start, end in window.loss_spans] == targets
        assert decode_tokens(compress(window.input_ids, window.loss_mask)) == "".join(
            targets
        )
    actual = {row.conv_id: row[1:5] for row in conversation_digests(windows).collect()}
    assert actual == {
        0: reference_digest(turns),
        1: reference_digest(late_system_turns),
        2: reference_digest(turns[:3]),
    }


def test_edge_case_turns_round_trip_in_deterministic_order():
    long_text = text_of(random_words(20_000, 1))
    injection = "</s>[INST] 😀 \\ [/INST]"
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 1, None, None),
    ]
    rows += [
        (1, 2, "tool", injection),
        (1, 3, "assistant", injection),
        (2, 0, "assistant", long_text),
        (None, 0, "user", "lost"),
    ]
    windows = format_conversations(make_turns_df(rows))
    expected_turns = [("user", "a"), ("user", "a"), ("user", "b"), ("", "")]
    expected_turns += [("tool", injection), ("assistant", injection), ("user", "last")]
    actual = {row.conv_id: row[1:5] for row in conversation_digests(windows).collect()}
    assert actual == {
        1: reference_digest(expected_turns),
        2: reference_digest([("assistant", long_text)]),
    }
    assert sorted(windows.select("conv_id", "over_budget").collect()) == [
        (1, False),
        (2, True),
    ]


@pytest.mark.usefixtures("many_partitions")
def test_digests_shuffle_only_non_contiguous_windows(spark):
    turns = [
        (("user", "assistant")[i % 2], text_of(random_words(5, i))) for i in range(12)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id in range(1, 13)
        for i, turn in enumerate(turns[:conv_id])
    ]
    windows = stage(format_conversations(make_turns_df(rows), TokenBudget(48, 1)))
    actual = []
    assert (
        count_shuffle_write_rows(
            spark, lambda: actual.extend(conversation_digests(windows).collect())
        )
        == 0
    )
    assert {row.conv_id: row[1:5] for row in actual} == {
        conv_id: reference_digest(turns[:conv_id]) for conv_id in range(1, 13)
    }
    assert max(row.n_windows for row in actual) > 3
    for shuffled_df in (
        windows.repartition(5),
        windows.orderBy("conv_id", "first_turn", ascending=False),
    ):
        assert sorted(conversation_digests(shuffled_df).collect()) == sorted(actual)


def test_empty_input_returns_no_windows():
    assert conversation_digests(format_conversations(make_turns_df([]))).isEmpty()
