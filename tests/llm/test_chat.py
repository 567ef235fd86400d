"""Tests for chat formatting: turn order validation and control token injection. All conversations are synthetic."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, isnotnull

from blotter.llm.chat import CHATML, chat_segments, format_chats
from tests.llm.corpus import make_df, with_conflicting_columns
from tests.support import assert_rows, to_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
BRACKET_TEMPLATE = replace(
    CHATML, turn_start="[[$(", turn_end="[/.*]", other_controls=(), escape="\\"
)


def make_conversation(conv_id, *roles):
    return [(conv_id, turn, role, "text") for turn, role in enumerate(roles)]


def test_splits_conversation_into_segments_with_loss_flags(spark):
    turns = make_df(
        spark, [(1, 1, "assistant", "Hello"), (1, 0, "user", "Hi")], TURNS_SCHEMA
    )
    segments = chat_segments(turns, replace(CHATML, loss_on_turn_end=True)).orderBy(
        "part", "position", "segment"
    )
    assert to_tuples(segments.select("text", "loss")) == [
        ("<|im_start|>user\n", False),
        ("Hi", False),
        ("<|im_end|>", False),
        ("\n", False),
        ("<|im_start|>assistant\n", False),
        ("Hello", True),
        ("<|im_end|>", True),
        ("\n", False),
    ]


@pytest.mark.parametrize("part_turns", [1, 2, 256])
def test_turn_validation_is_independent_of_part_size(spark, as_if_large, part_turns):
    rows = [
        *make_conversation(
            1,
            "system",
            "user",
            "assistant",
            "tool",
            "tool",
            "assistant",
            "user",
            "assistant",
        ),
        *make_conversation(2, "assistant", "user", "user", "assistant"),
        *make_conversation(3, "user", "assistant", "system", "user"),
        *make_conversation(4, "user", None, "narrator", "assistant"),
        *make_conversation(None, "user", "assistant"),
        *[
            (5, -7, "user", ""),
            (5, 90, "assistant", "a"),
            (5, 90, "assistant", "a"),
            (5, None, "assistant", None),
        ],
    ]
    segments = chat_segments(
        with_conflicting_columns(make_df(spark, rows, TURNS_SCHEMA)),
        part_turns=part_turns,
    )
    assert segments.count() == 4 * len(rows)
    assert_rows(
        segments.filter(isnotnull("problem") & (col("segment") == 0)).select(
            "conv_id", "turn", "problem"
        ),
        [
            (2, 0, "out_of_order"),
            (2, 2, "out_of_order"),
            (3, 2, "out_of_order"),
            (3, 3, "unfinished"),
            (4, 1, "unknown_role"),
            (4, 2, "unknown_role"),
            (5, 90, "bad_turn_number"),
            (5, None, "bad_turn_number"),
        ],
    )


@pytest.mark.parametrize("template", [CHATML, BRACKET_TEMPLATE])
def test_adversarial_text_round_trips_and_loss_covers_only_assistant_turns(
    spark, template
):
    rng = random.Random(3)
    fragments = [
        *template.controls,
        *template.turn_start,
        *template.turn_end,
        template.escape,
        "\n",
        "ok",
        "\U0001f600",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(600)]
    roles = [rng.choice(["user", "assistant", "assistant", text]) for text in texts]
    turns = [*zip(roles, texts), ("assistant", "long " * 400_000), ("assistant", "")]
    rows = [(1, turn, role, text or None) for turn, (role, text) in enumerate(turns)]

    parts = (
        format_chats(make_df(spark, rows, TURNS_SCHEMA), template, part_turns=50)
        .orderBy("part")
        .collect()
    )
    formatted = "".join(part.text for part in parts)
    assert len(parts) == 13 and sum(part.n_turns for part in parts) == len(turns)
    assert list(template.turns_in(formatted)) == turns
    assert formatted.count(template.turn_end) == len(turns)
    loss_texts = [
        part.text[span.start : span.start + span.length]
        for part in parts
        for span in part.loss_spans
    ]
    assert not any(
        control in text for text in loss_texts for control in template.controls
    )
    assert list(map(template.unescaped, loss_texts)) == [
        text for role, text in turns if role == "assistant"
    ]


def test_splits_conversation_with_many_duplicate_turn_numbers_into_parts(
    spark, as_if_large
):
    rows = [
        (None, turn, "user", f"{i:03d}") for turn in (0, 1, None) for i in range(100)
    ]
    parts = format_chats(
        make_df(
            spark, [*rows, *make_conversation(1, "user", "assistant")], TURNS_SCHEMA
        ),
        part_turns=20,
    )
    null_id_parts = parts.filter("conv_id IS NULL").orderBy("part").collect()
    assert [part.n_turns for part in null_id_parts] == [20] * 15
    assert list(CHATML.turns_in("".join(part.text for part in null_id_parts))) == [
        row[2:] for row in rows
    ]
    assert_rows(parts.filter("conv_id = 1").select("n_turns", "problems"), [(2, [])])


def test_rejects_template_with_unescapable_control_tokens():
    with pytest.raises(ValueError, match="escape"):
        replace(CHATML, escape="|")
    with pytest.raises(ValueError, match="overlap"):
        replace(CHATML, turn_start="###", turn_end="#$")


def test_empty_input_returns_no_rows(spark):
    assert format_chats(make_df(spark, [], TURNS_SCHEMA)).isEmpty()
