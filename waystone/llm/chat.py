"""Turning a conversation of any number of speakers into one training example per speaker.

Each participant in turn becomes the assistant. Everyone else becomes a user with a name, and the loss mask
covers only what the assistant says. Examples are written in ChatML, with built-in functions only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    isnull,
    length,
    lit,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from waystone.operators.columns import computed_once, alias_columns
from waystone.operators.ordering import with_sequence_numbers
from waystone.operators.skew import find_hot_keys

# The ChatML markers around a message.
MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"


def rotate_perspectives(
    turns: DataFrame,
    narrators: Sequence[str] = ("system",),
    max_turns: int | None = None,
) -> DataFrame:
    """One row per conversation and participant, from rows of `conv_id`, `turn`, `role` (the speaker) and `text`.

    Returns `conv_id`, `part`, `speaker`, `n_turns`, `messages` (role, name, content), the rendered `text`, and
    its mask in three forms: `loss_spans` (start and exclusive end, in code points from 0), `loss_mask` (a 0 or 1
    per code point) and `loss_chars`. The mask covers the speaker's contents and their end markers. Turns of
    `narrators` stay system messages and get no example.

    A conversation is rendered whole, as part 0, so every reply follows all that was said before it and one row
    holds it all. A caller who sets `max_turns` gets consecutive parts of that many turns instead, each for those
    who speak in it. Such a part has nothing of the earlier ones, not even their system messages.

    Exact repeats of a row count once. Turns with equal numbers go by speaker and text, and those without a number
    come last. A null speaker is `unknown`, a null text is empty, and rows without `conv_id` form one conversation.
    Texts are never shortened, but markers inside them are broken up so that no text can forge a turn. Other
    columns are ignored, and no rows give no examples.
    """
    if max_turns is not None and max_turns < 1:
        raise ValueError("max_turns must be positive")
    parts = _split_conversations(turns, narrators, max_turns)
    participants = expr(
        "array_distinct(filter(turns, turn -> NOT turn.narrates).speaker)"
    )
    views = parts.select("*", explode(participants).alias("speaker"))
    views = computed_once(
        views,
        messages=transform("turns", lambda turn: _build_message(turn, col("speaker"))),
    )
    views = computed_once(
        views.drop("turns"), segments=flatten(transform("messages", _build_segments))
    )
    views = computed_once(views, loss_spans=_compute_loss_spans(col("segments")))
    return views.selectExpr(
        "conversation.conv_id",
        "part",
        "speaker",
        "size(messages) AS n_turns",
        "messages",
        "array_join(segments.text, '') AS text",
        "loss_spans",
        "array_join(transform(segments, s -> repeat(IF(s.trained, '1', '0'), length(s.text))), '') AS loss_mask",
        "aggregate(loss_spans, 0L, (total, span) -> total + span.end - span.start) AS loss_chars",
    )


def _split_conversations(
    turns: DataFrame, narrators: Sequence[str], max_turns: int | None
) -> DataFrame:
    """The ordered `turns` of each `conversation` and `part`."""
    turns = turns.select(
        struct("conv_id").alias("conversation"),
        isnull("turn").alias("unnumbered"),
        "turn",
        coalesce("role", lit(UNKNOWN_SPEAKER)).alias("speaker"),
        coalesce("text", lit("")).alias("text"),
    )
    order = ["unnumbered", "turn", "speaker", "text"]
    numbered = with_sequence_numbers(
        turns.distinct(),
        ["conversation"],
        order,
        hot=find_hot_keys(turns, ["conversation"]),
    )
    turn = struct(
        "sequence_no",
        "speaker",
        *alias_columns(
            narrates=col("speaker").isin(*narrators),
            content=_sanitize_special_tokens(col("text")),
        ),
    )
    part = expr(
        "0L" if max_turns is None else f"(sequence_no - 1) div {max_turns}"
    ).alias("part")
    return numbered.groupBy("conversation", part).agg(
        sort_array(collect_list(turn)).alias("turns")
    )


def _sanitize_special_tokens(text: Column) -> Column:
    for marker in (MESSAGE_START, MESSAGE_END):
        text = replace(text, lit(marker), lit(marker.replace("<|", "< |")))
    return text


def _build_message(turn: Column, assistant: Column) -> Column:
    """A turn as one speaker sees it."""
    role = (
        when(turn["narrates"], "system")
        .when(turn["speaker"] == assistant, "assistant")
        .otherwise("user")
    )
    return struct(
        *alias_columns(
            role=role,
            name=when(role == "user", turn["speaker"]),
            content=turn["content"],
        )
    )


def _build_segments(message: Column) -> Column:
    """A message's header, body and final line break, and whether each is trained on."""
    name = concat(
        lit("name="),
        regexp_replace(_sanitize_special_tokens(message["name"]), r"(?U)\s", "_"),
    )
    header = concat(
        lit(MESSAGE_START), concat_ws(" ", message["role"], name), lit("\n")
    )
    body = concat(message["content"], lit(MESSAGE_END))
    segments = (
        (header, lit(False)),
        (body, message["role"] == "assistant"),
        (lit("\n"), lit(False)),
    )
    return array(
        *(
            struct(*alias_columns(text=text, trained=trained))
            for text, trained in segments
        )
    )


def _compute_loss_spans(segments: Column) -> Column:
    """Where the trained segments lie once all are joined."""

    def advance(so_far: Column, segment: Column) -> Column:
        end = so_far["end"] + length(segment["text"])
        extended = array_append(
            so_far["spans"], struct(*alias_columns(start=so_far["end"], end=end))
        )
        return struct(
            *alias_columns(
                end=end,
                spans=when(segment["trained"], extended).otherwise(so_far["spans"]),
            )
        )

    nothing = expr(
        "named_struct('end', 0L, 'spans', CAST(array() AS ARRAY<STRUCT<start: BIGINT, end: BIGINT>>))"
    )
    return aggregate(segments, nothing, advance)["spans"]
