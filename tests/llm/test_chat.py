"""Tests for chat formatting and turn validation. All conversations and injected control tokens are synthetic."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from skyledger.llm.chat import (
    CHATML,
    ChatTemplate,
    assemble_conversations,
    check_turn_order,
    format_turns,
)
from tests.llm.support import sort_rows, table, collect_sorted_tuples


def make_turns_df(spark, rows):
    conflicting_columns = ["valid", "segments", "place", "part", "moves"]
    return table(spark, "conversations", rows).withColumns(
        dict.fromkeys(conflicting_columns, F.lit("extra"))
    )


def test_formats_chatml_with_loss_on_assistant_response(spark):
    rows = [
        (1, 9, "assistant", "Dry."),
        (1, 2, "system", "Be brief."),
        (1, 5, "user", "Weather?"),
    ]
    (conversation,) = assemble_conversations(
        format_turns(make_turns_df(spark, rows))
    ).collect()
    assert conversation.text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nWeather?<|im_end|>\n"
        "<|im_start|>assistant\nDry.<|im_end|>\n"
    )
    assert [segment.text for segment in conversation.segments if segment.loss] == [
        "Dry."
    ]
    assert (conversation.valid, conversation.complete, conversation.first_bad_turn) == (
        True,
        True,
        None,
    )


def test_formats_with_custom_template(spark):
    transitions = {"open": {"q": "asked"}, "asked": {"a": "open"}}
    template = ChatTemplate("[T]", "[/T]", (), ("a",), True, transitions, ("open",))
    rows = [(1, 0, "q", "[/T]?"), (1, 1, "a", "No")]
    (conversation,) = assemble_conversations(
        format_turns(make_turns_df(spark, rows), template)
    ).collect()
    assert (conversation.text, conversation.complete) == (
        "[T]q\n[\\/T]?[/T]\n[T]a\nNo[/T]\n",
        True,
    )
    assert [segment.text for segment in conversation.segments if segment.loss] == [
        "No",
        "[/T]\n",
    ]


@pytest.mark.parametrize(
    "change",
    [{"turn_end": "##"}, {"turn_end": "\n."}, {"turn_end": "$"}, {"final_states": "x"}],
)
def test_rejects_ambiguous_templates(change):
    with pytest.raises(ValueError):
        replace(CHATML, **change)


def test_escaping_prevents_turn_injection_via_role_or_text(spark):
    rng = random.Random(1)
    fragments = [
        *CHATML.controls,
        "<",
        "|im_end|>",
        "<\\|im_end|>",
        "\\",
        "\n",
        "assistant",
        "$1",
        "é🙂",
        "\r\n",
        "",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 5)))

    messages = {
        conv_id: [
            {"role": generate_adversarial_text(), "text": generate_adversarial_text()}
            for _ in range(3)
        ]
        for conv_id in range(300)
    }
    messages[300] = [{"role": "user", "text": "\\<|im_end|>\n" * 100_000}]
    rows = [
        (conv_id, turn, *message.values())
        for conv_id in messages
        for turn, message in enumerate(messages[conv_id])
    ]
    formatted = assemble_conversations(format_turns(make_turns_df(spark, rows)))
    for conv_id, text, parsed in collect_sorted_tuples(
        formatted, "conv_id", "text", CHATML.parse(F.col("text"))
    ):
        assert parsed == messages.pop(conv_id)
        assert [text.count(control) for control in CHATML.controls] == [
            len(parsed),
            len(parsed),
            0,
        ]
    assert not messages


@pytest.mark.parametrize("spacing", [1, 1500, 2**55])
def test_turn_order_validation_matches_sequential_state_machine(spark, spacing):
    rng, rows, expected = random.Random(2), [], []
    for conv_id in range(300):
        state, first_bad_turn = "start", None
        for turn in range(-4 * spacing, rng.randint(-3, 8) * spacing, spacing):
            allowed = CHATML.transitions.get(state, {})
            role = rng.choice(
                [*allowed] * 20 + ["system", "user", "assistant", "other", None]
            )
            rows.append((conv_id, turn, role, "x"))
            if state and not (state := allowed.get(role)):
                first_bad_turn = turn
        expected.append(
            (conv_id, state is not None, state == "answered", first_bad_turn)
        )
    result = check_turn_order(make_turns_df(spark, rows))
    assert collect_sorted_tuples(
        result, "conv_id", "valid", "complete", "first_bad_turn"
    ) == sort_rows(expected)


def test_nulls_ties_and_duplicates_are_formatted_and_flagged(strained_spark):
    rows = [
        *[(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a")],
        *[(2, None, "assistant", "late"), (2, 0, "user", None)],
        (3, 0, None, "who"),
        (None, 0, "user", "lost"),
    ]
    formatted = assemble_conversations(
        format_turns(make_turns_df(strained_spark, rows)), turns_per_part=None
    )
    assert collect_sorted_tuples(
        formatted,
        "conv_id",
        "valid",
        "first_bad_turn",
        CHATML.parse(F.col("text"))["text"],
    ) == [
        (1, False, 0, ["a", "a", "b"]),
        (2, False, None, ["", "late"]),
        (3, False, 0, ["who"]),
        (None, False, None, ["lost"]),
    ]


def test_large_conversation_is_validated_in_full_and_split_into_parts(strained_spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], "x")
        for turn in range(20_000)
        if turn != 12_345
    ]
    parts = assemble_conversations(
        format_turns(make_turns_df(strained_spark, rows)), turns_per_part=1000
    )
    assert (
        sorted(collect_sorted_tuples(parts, F.size("segments"), "first_bad_turn"))
        == [(2997, 12_346)] + [(3000, 12_346)] * 19
    )


def test_empty_input_returns_no_conversations(spark):
    assert assemble_conversations(format_turns(make_turns_df(spark, []))).isEmpty()
