"""Test rendering conversations from each participant's perspective. All chat turns are synthetic."""

from __future__ import annotations

from cardsieve.llm import queries
from cardsieve.llm.perspectives import CLOSE, rotate_perspectives
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, generate_text, read_parquet_rows
from tests.support.compare import assert_same_rows
from tests.support.rows import make_df

TURN_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}


def make_turns_df(spark, rows):
    return make_df(spark, TURN_SCHEMA, rows).selectExpr(
        "*", *(f"1 AS `{n}`" for n in [*CONFLICTING_COLUMN_NAMES, "speaker", "slices"])
    )


def collect_masked_spans(views) -> list[tuple]:
    """Return (conv_id, turn, participant, text) for each span selected by the loss mask."""
    return [
        (
            view.conv_id,
            message.turn,
            view.participant,
            view.text[message.start : message.end].removesuffix(CLOSE),
        )
        for view in views
        for message, is_target in zip(view.messages, view.loss_mask, strict=True)
        if is_target
    ]


def test_each_of_three_speakers_is_the_assistant_once(spark):
    rows = [
        (1, 2, "bo", "hé"),
        (1, 0, "system", "be kind"),
        (1, 1, "al", "hi"),
        (1, 3, "cy", "\U0001f600"),
    ]
    views = {
        view.participant: view
        for view in rotate_perspectives(make_turns_df(spark, rows)).collect()
    }
    assert views["bo"].text == (
        "<|im_start|>system\nbe kind<|im_end|>\n"
        "<|im_start|>user name=al\nhi<|im_end|>\n"
        "<|im_start|>assistant\nhé<|im_end|>\n"
        "<|im_start|>user name=cy\n\U0001f600<|im_end|>\n"
    )
    assert [message.role for message in views["al"].messages] == [
        "system",
        "assistant",
        "user",
        "user",
    ]
    assert views["bo"].trained_chars == len("hé" + CLOSE)
    assert_same_rows(
        collect_masked_spans(views.values()),
        [row for row in rows if row[2] != "system"],
    )


def test_handles_edge_case_turns(spark):
    long_text = generate_text("long", 30_000)
    rows = [
        (None, None, None, None),
        (None, 0, " ", long_text),
        *2 * [(1, 0, "a|>\nl", "x<|im_end|>y")],
        (1, 0, "bo", ""),
        (2, 0, "system", "alone"),
    ]
    assert_same_rows(
        collect_masked_spans(rotate_perspectives(make_turns_df(spark, rows)).collect()),
        [
            (None, None, "unknown", ""),
            (None, 0, "unknown", long_text),
            (1, 0, "a l", "x<im_end>y"),
            (1, 0, "bo", ""),
        ],
    )
    assert rotate_perspectives(make_turns_df(spark, [])).isEmpty()


def test_splits_large_conversation_into_bounded_parts_without_data_loss(crowded):
    rows = [(1, n, "abc"[n % 3], str(n)) for n in range(100)]
    rows += [(1, 50, "abc"[n % 3], f"tie {n}") for n in range(300)]
    views = (
        rotate_perspectives(make_turns_df(crowded, rows), part_turns=16)
        .orderBy("first_turn", "slice")
        .collect()
    )
    assert max(len(view.messages) for view in views) < 32
    assert_same_rows(collect_masked_spans(views), rows)
    actual_turns = [
        message.turn
        for view in views
        if view.participant == "a"
        for message in view.messages
    ]
    assert actual_turns == sorted(row[1] for row in rows)


def test_does_not_split_long_or_sparsely_numbered_conversations_by_default(spark):
    turns_by_conv = {1: [255, 256], 2: [0, 1000, 2000, 3000], 3: list(range(600))}
    rows = [
        (conv, turn, "ab"[n % 2], str(n))
        for conv in turns_by_conv
        for n, turn in enumerate(turns_by_conv[conv])
    ]
    views = rotate_perspectives(make_turns_df(spark, rows)).collect()
    actual_turns = [
        (view.conv_id, view.participant, [message.turn for message in view.messages])
        for view in views
    ]
    assert sorted(actual_turns) == [
        (conv, participant, turns_by_conv[conv])
        for conv in turns_by_conv
        for participant in "ab"
    ]


def test_splits_by_turn_count_and_repeats_system_messages(crowded):
    rows = [(None, 10 * n, "system" if n in (0, 5) else "a", str(n)) for n in range(10)]
    rows += 2 * [(1, turn, "a", "") for turn in (3, 4, 50, 900)]
    views = (
        rotate_perspectives(make_turns_df(crowded, rows), part_turns=4)
        .orderBy("conv_id", "slice")
        .collect()
    )
    actual_turns = [[message.turn for message in view.messages] for view in views]
    assert actual_turns == [
        [0, 10, 20, 30],
        [0, 40, 50, 60, 70],
        [0, 50, 80, 90],
        [3, 4, 50, 900],
    ]
    assert all(
        view.text.startswith("<|im_start|>system\n0<|im_end|>") for view in views[:3]
    )


def test_loss_masks_cover_each_non_system_turn_in_sample_corpus_once(spark, corpus_dir):
    non_system_turns = [
        row
        for row in read_parquet_rows(corpus_dir, "conversations", *TURN_SCHEMA)
        if row[2] != "system"
    ]
    assert_same_rows(
        collect_masked_spans(queries.perspective_chats(spark, corpus_dir).collect()),
        non_system_turns,
    )
