"""Test that chat windows respect the token budget and parse back to the input turns. All turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from pumpcast.llm import chat
from tests.llm.corpora import create_corpus, uses_python_udf, with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"


def decode_windows(turns_df, **options):
    """Return each conversation's windows in order, with their parsed ``turns`` and loss ``targets``."""
    text = col("text")
    windows_df = chat.format_windows(turns_df, **options).withColumns(
        {
            "turns": chat.parse_turns(text),
            "targets": chat.loss_texts(text, col("loss_spans")),
        }
    )
    assert not uses_python_udf(windows_df)
    by_conversation = defaultdict(list)
    for window in sorted(windows_df.collect(), key=lambda window: window.token_offset):
        by_conversation[window.conv_id].append(window)
    return by_conversation


def assert_windows_match_turns(windows, expected_turns):
    assert [
        tuple(turn) for window in windows for turn in window.turns[window.n_repeated :]
    ] == expected_turns
    targets = [text for window in windows for text in window.targets]
    assert targets == [text for role, text in expected_turns if role == "assistant"]


def test_short_conversation_fits_in_one_window(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hello?"),
        ("assistant", "Hi </s>"),
        ("tool", "42"),
    ]
    (window,) = decode_windows(
        create_corpus(spark, [(1, i, *turn) for i, turn in enumerate(turns)], SCHEMA)
    )[1]
    assert window.text == (
        r"<s><<SYS>>Be brief.<</SYS>>[INST]Hello?[/INST][REPLY]Hi <\/s></s>[ROLE]tool[SAYS]42[/ROLE]"
    )
    assert [
        window.text[start : start + length] for start, length in window.loss_spans
    ] == [r"Hi <\/s>"]
    assert_windows_match_turns([window], turns)


def test_escapes_control_markers_in_text_and_roles(spark):
    rng = random.Random(1)
    fragments = [
        *chat.CONTROL_STRINGS,
        *"\\<[]>/s\n😀$",
        "INST]",
        "SYS>>",
        "\\\\",
        "[\\INST]",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = [
        [(rng.choice([*chat.MARKERS, random_text()]), random_text()) for _ in range(4)]
        for _ in range(500)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    windows = decode_windows(create_corpus(spark, rows, SCHEMA))
    for conv_id, turns in enumerate(conversations):
        assert_windows_match_turns(windows[conv_id], turns)


@pytest.mark.parametrize("history", [0, 16])
def test_splits_long_conversations_into_windows_within_budget(
    spark, monkeypatch, history
):
    monkeypatch.setattr(chat, "SECTION_TURNS", 7)
    rng = random.Random(2)
    budget = 64
    conversations = []
    for conv_id in range(80):
        lengths = rng.choices(
            [0, 1, 3, 6, 12, 30, 90], [2, 3, 3, 3, 2, 1, 0.3], k=rng.randrange(1, 60)
        )
        turns = [
            (("user", "assistant")[i % 2], f"t{i} " * length)
            for i, length in enumerate(lengths)
        ]
        conversations.append(
            [("system", "rule " * rng.randrange(20))] * (conv_id % 2) + turns
        )
    rows = [
        (conv_id, 3 * i - 9, *turn)
        for conv_id, conv in enumerate(conversations)
        for i, turn in enumerate(conv)
    ]
    rng.shuffle(rows)
    windows = decode_windows(
        create_corpus(spark, rows, SCHEMA), budget=budget, history=history
    )

    def count_tokens(turns):
        return sum(len(text.split()) + 2 for _, text in turns)

    for conv_id, conv in enumerate(conversations):
        assert_windows_match_turns(windows[conv_id], conv)
        system, n_seen = conv[: conv_id % 2], 0
        for window in windows[conv_id]:
            turns = list(map(tuple, window.turns))
            new_turns = turns[window.n_repeated :]
            assert window.n_tokens == 1 + count_tokens(
                turns
            ) and window.token_offset == count_tokens(conv[:n_seen])
            assert window.n_tokens <= budget or len(turns) == len(system) + 1
            if n_seen:
                context = conv[len(system) : n_seen]
                limit = min(history, budget - 1 - count_tokens(system + new_turns))
                while context and count_tokens(context) > limit:
                    context.pop(0)
                assert turns[: window.n_repeated] == system + context
            n_seen += len(new_turns)


def test_handles_edge_case_rows(spark):
    long_text = "on and " * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
    ]
    rows += [(None, 0, "assistant", "twice")] * 2 + [
        (2, 0, "system", long_text),
        (2, 1, "assistant", long_text),
    ]
    rows += [(2, 2, "assistant", ""), (3, 0, "system", "alone")]
    windows = decode_windows(
        with_conflicting_columns(
            create_corpus(spark, rows, SCHEMA), "start", "slot", "system", "tokens"
        )
    )
    assert_windows_match_turns(
        windows[1], [("", ""), ("user", "a"), ("user", "b"), ("user", "last")]
    )
    assert_windows_match_turns(windows[None], [("assistant", "twice")] * 2)
    assert_windows_match_turns(
        windows[2], [("system", long_text), ("assistant", long_text), ("assistant", "")]
    )
    assert_windows_match_turns(windows[3], [("system", "alone")])
    assert decode_windows(create_corpus(spark, [], SCHEMA)) == {}


def test_format_conversations_preserves_window_order(spark, monkeypatch):
    monkeypatch.setattr(chat, "SECTION_TURNS", 16)
    rows = [
        (conv_id, i, ("user", "assistant")[i % 2], f"t{i} " * 5)
        for conv_id, n_turns in [(1, 1), (2, 16), (3, 50), (None, 20)]
        for i in range(n_turns)
    ]
    rows += [(4, None, None, None)] * 2
    turns_df = with_conflicting_columns(
        create_corpus(spark, rows, SCHEMA), "section", "view"
    )
    options = {"budget": 32, "history": 8}
    windows = decode_windows(turns_df, **options)
    conversations_df = chat.format_conversations(turns_df, col("text"), **options)
    assert not uses_python_udf(conversations_df)
    assert sorted(conversations_df.collect(), key=str) == sorted(
        (
            (conv_id, [window.text for window in conv_windows])
            for conv_id, conv_windows in windows.items()
        ),
        key=str,
    )
    assert (
        chat.format_conversations(
            create_corpus(spark, [], SCHEMA), col("text")
        ).collect()
        == []
    )


def test_rejects_history_too_large_for_budget(spark):
    with pytest.raises(ValueError, match="quarter"):
        chat.format_windows(create_corpus(spark, [], SCHEMA), budget=100, history=50)
