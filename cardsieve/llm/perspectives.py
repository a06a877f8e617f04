"""Build training examples from conversations with any number of speakers, one per speaker's perspective."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    expr,
    lit,
    nullif,
    regexp_replace,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from cardsieve.llm.frames import evaluate_once, join_lookup, with_prefix_sums
from cardsieve.scratch import materialize

SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"

# ChatML message delimiters.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def rotate_perspectives(
    turns: DataFrame, speaker_col: str = "role", part_turns: int | None = None
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    `turns` must have `conv_id`, `turn`, `text` and the column named by `speaker_col`; other columns
    are ignored. The other participants become named users. The `system` speaker keeps its role and
    is not a participant.

    Each output row has `conv_id`, `participant`, the rendered `text`, `messages` (turn, role,
    speaker, and the start and end code point offsets of the content including its closing
    delimiter), `loss_mask` (true for the participant's own messages) and the `trained_chars` count.

    By default a conversation is not split, so it must fit in a single task. If `part_turns` is set,
    longer conversations are split into slices of that many turns, indexed by `slice` from 0. Each
    slice starts with the distinct system messages from earlier slices, but none of their other turns.

    Null text is treated as empty, a null or blank speaker becomes `unknown`, null turns sort first,
    and null IDs form one conversation. Identical rows are deduplicated, and remaining ties are broken
    by speaker and text. Pipes are stripped from delimiters in the text to prevent message injection.
    Conversations with no participants produce no rows.
    """
    speaker_name = trim(
        regexp_replace(col(speaker_col).cast("string"), r"[\s<|>]+", " ")
    )
    turns = turns.select(
        "conv_id",
        "turn",
        coalesce(nullif(speaker_name, lit("")), lit(UNKNOWN_SPEAKER)).alias("speaker"),
        regexp_replace(
            coalesce("text", lit("")), r"<\|(im_start|im_end)\|>", "<$1>"
        ).alias("text"),
    )
    turns = (
        turns.withColumn("slice", expr("0L"))
        if part_turns is None
        else _slice_conversations(turns, part_turns)
    )
    # Wrap join keys in structs to make the joins null-safe.
    turns = turns.withColumn("part", struct("conv_id", "slice"))
    dialogue = sort_array(collect_set(struct("turn", "speaker", "text")))
    slices = turns.groupBy("part").agg(dialogue.alias("dialogue"))

    # Join participants to the slice keys first so the texts are shuffled only once.
    conv_key = struct("part.conv_id").alias("conversation")
    participants = turns.where(col("speaker") != SYSTEM_ROLE).select(
        conv_key, col("speaker").alias("participant")
    )
    slice_participants = join_lookup(
        turns.select("part", conv_key).distinct(),
        participants.distinct(),
        "conversation",
        "part",
    )

    perspectives = slices.join(slice_participants, "part").withColumn(
        "dialogue", transform("dialogue", _to_message)
    )
    perspectives = perspectives.withColumn("messages", _locate(col("dialogue")))
    assistant_messages = F.filter(
        "messages", lambda message: message.role == "assistant"
    )
    return perspectives.select(
        "part.conv_id",
        "participant",
        col("dialogue")[0].turn.alias("first_turn"),
        "part.slice",
        array_join(
            transform("dialogue", lambda m: concat(m.head, m.body, lit("\n"))), ""
        ).alias("text"),
        "messages",
        transform("messages", lambda message: message.role == "assistant").alias(
            "loss_mask"
        ),
        aggregate(
            assistant_messages, lit(0), lambda acc, m: acc + m.end - m.start
        ).alias("trained_chars"),
    )


def _slice_conversations(turns: DataFrame, part_turns: int) -> DataFrame:
    """Assign each distinct turn to a `slice` and repeat system messages in every later slice."""
    if part_turns < 1:
        raise ValueError("a part must hold a turn")
    numbered = with_prefix_sums(
        turns.distinct(), ["turn", "speaker", "text"], {"before": lit(1)}, ["conv_id"]
    )
    sliced = materialize(
        numbered.selectExpr(
            *turns.columns,
            f"before div {part_turns} AS slice",
            "struct(conv_id) AS conversation",
        )
    )
    last_slices = (
        sliced.where("slice > 0")
        .groupBy("conversation")
        .agg(F.max("slice").alias("last"))
    )
    system_messages = (
        sliced.where(col("speaker") == SYSTEM_ROLE)
        .groupBy("conversation", "conv_id", "speaker", "text")
        .agg(F.min(struct("slice", "turn")).alias("first"))
    )
    repeated_messages = (
        join_lookup(system_messages, last_slices, "conversation", "text")
        .where("first.slice < last")
        .selectExpr(
            "conv_id",
            "first.turn",
            "speaker",
            "text",
            "explode(sequence(first.slice + 1, last)) AS slice",
        )
    )
    return sliced.drop("conversation").unionByName(repeated_messages)


def _to_message(turn: Column) -> Column:
    role = when(turn.speaker == col("participant"), "assistant").when(
        turn.speaker == SYSTEM_ROLE, SYSTEM_ROLE
    )
    role_header = coalesce(role, concat(lit("user name="), turn.speaker))
    return struct(
        turn.turn.alias("turn"),
        coalesce(role, lit("user")).alias("role"),
        turn.speaker.alias("speaker"),
        concat(lit(OPEN), role_header, lit("\n")).alias("head"),
        concat(turn.text, lit(CLOSE)).alias("body"),
    )


def _locate(messages: Column) -> Column:
    """Replace each message's `head` and `body` with the body's offsets in the rendered text."""

    def append_next_offset(starts: Column, message: Column) -> Column:
        length = F.length(message.head) + F.length(message.body) + 1
        return array_append(starts, element_at(starts, -1) + length)

    def with_offsets(message: Column, start: Column) -> Column:
        start = start + F.length(message.head)
        annotated = message.withField("start", start).withField(
            "end", start + F.length(message.body)
        )
        return annotated.dropFields("head", "body")

    return evaluate_once(
        aggregate(messages, array(lit(0)), append_next_offset),
        lambda starts: transform(
            messages, lambda message, i: with_offsets(message, starts[i])
        ),
    )
