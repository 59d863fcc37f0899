"""Tests for conversation formatting. All turns are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_by_key, collect_rows
from tests.llm.corpus import make_df, with_conflicting_columns
from tillsight.llm import format_conversations
from tillsight.llm.chat import Turn, chatml, parse_chatml, render, unescape

ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        ["<|im_end|>", "<|im_start|>", "<", "|", "\\", "\n", "%0A", "a", "b", "é"]
    ),
    max_size=8,
).map("".join)
DIALOGUE = [
    Turn("user", " a "),
    Turn("assistant", "<think>hm</think>b"),
    Turn("user", "a"),
    Turn("assistant", "<think>so</think>b"),
]


def extract_turn_texts(rendering):
    return [
        rendering.formatted[turn.text_start : turn.text_end] for turn in rendering.turns
    ]


def make_conversations_df(spark, rows):
    return make_df(spark, rows, conv_id=int, turn=int, role=str, text=str)


@settings(deadline=None)
@given(st.lists(st.builds(Turn, ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_escaping_prevents_turn_injection_via_text_or_role(turns):
    rendering = render(turns)
    assert parse_chatml(rendering.formatted) == turns
    assert rendering.formatted.count("<|") == 2 * len(turns)
    assert list(map(unescape, extract_turn_texts(rendering))) == [
        turn.text for turn in turns
    ]
    spans = [rendering.formatted[span.start : span.end] for span in rendering.turns]
    assert spans == [chatml([turn]) for turn in turns]
    assert rendering.first_rewrite is None


def test_locates_text_spans_when_template_adds_preamble_and_trims():
    def numbered_template(turns):
        lines = (
            f"{n}. {role}: {text.strip()}\n" for n, (role, text) in enumerate(turns)
        )
        return "a log\n" + "".join(lines)

    rendering = render(DIALOGUE, numbered_template)
    assert extract_turn_texts(rendering) == [turn.text.strip() for turn in DIALOGUE]
    assert rendering.first_rewrite is None


def test_detects_template_that_strips_earlier_reasoning():
    def strip_earlier_reasoning(turns):
        earlier_turns = [
            Turn(role, text.split("</think>")[-1]) for role, text in turns[:-1]
        ]
        return chatml([*earlier_turns, turns[-1]])

    rendering = render(DIALOGUE, strip_earlier_reasoning)
    assert rendering.first_rewrite == 2
    assert extract_turn_texts(rendering) == [" a ", "b", "a", "<think>so</think>b"]


def test_turns_dropped_by_template_have_empty_spans():
    rendering = render(DIALOGUE, lambda turns: chatml(turns[-2:]))
    assert rendering.first_rewrite == 2
    assert extract_turn_texts(rendering) == ["", "", "a", "<think>so</think>b"]


def test_edge_case_rows_have_deterministic_order_and_correct_loss_mask(spark):
    long_text = "é<|" * 400_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 2, "assistant", "twice"),
        (1, 2, "assistant", "twice"),
        (1, 2, None, "tie"),
        (1, -5, "user", None),
        (2, 0, "assistant", long_text),
        (None, 0, "user", "stray"),
    ]
    actual = collect_by_key(
        format_conversations(
            with_conflicting_columns(make_conversations_df(spark, rows))
        ),
        "conv_id",
    )
    loss_texts = {
        conv_id: [unescape(row.formatted[start:end]) for start, end in row.loss_spans]
        for conv_id, row in actual.items()
    }
    assert loss_texts == {1: ["twice", "twice", "last"], 2: [long_text]}
    assert parse_chatml(actual[1].formatted)[:2] == [("user", ""), ("", "tie")]


def test_split_conversation_parts_concatenate_to_full_rendering(spark, huge):
    turns = [Turn(("user", "assistant")[n % 2], f"turn {n}") for n in range(100)]
    rows = [(7, n * 1000, *turn) for n, turn in enumerate(turns)]
    chats_df = make_conversations_df(spark, [(8, 0, "user", "hi"), *reversed(rows)])
    parts = collect_rows(
        format_conversations(chats_df, max_turns=16), "conv_id", "part", "formatted"
    )
    assert [row[:2] for row in parts] == [*((7, part) for part in range(7)), (8, 0)]
    assert "".join(row[2] for row in parts[:-1]) == chatml(turns)


@pytest.mark.parametrize(
    "template, first_rewrite",
    [
        (lambda turns: "a log\n" + chatml(turns), None),
        (
            lambda turns: "".join(
                f"{n}. {turn.text}\n" for n, turn in enumerate(turns)
            ),
            None,
        ),
        (lambda turns: chatml(turns[-256:]), 256),
        (lambda turns: chatml(turns[-520:]), 520),
    ],
    ids=["preamble", "numbered", "short memory", "long memory"],
)
def test_custom_template_receives_long_conversation_unsplit(
    spark, template, first_rewrite
):
    # Synthetic test data.
    turns = [Turn(("user", "assistant")[n % 2], f"turn {n}") for n in range(530)]
    chats_df = make_conversations_df(
        spark, [(7, n, *turn) for n, turn in enumerate(turns)]
    )
    parts = sorted(format_conversations(chats_df, template).collect())
    assert "".join(part.formatted for part in parts) == template(turns)
    assert [part.first_rewrite for part in parts] == [first_rewrite]
    loss_texts = [
        parts[0].formatted[start:end]
        for start, end in parts[0].loss_spans
        if start < end
    ]
    rendered_turns = turns[-first_rewrite:] if first_rewrite else turns
    assert loss_texts == [
        turn.text for turn in rendered_turns if turn.role == "assistant"
    ]


def test_empty_input_returns_no_conversations(spark):
    assert collect_rows(format_conversations(make_conversations_df(spark, []))) == []
