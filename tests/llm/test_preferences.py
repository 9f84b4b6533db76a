"""Tests for preference pair formatting: shared prompts, completions and loss masks.

All chat turns in this module are synthetic.
"""

from random import Random

import pytest

from dimhist.llm.preferences import (
    ChatTemplate,
    format_message_lists,
    format_preferences,
    format_turns,
)
from tests.helpers import create_df, collect_dicts
from tests.llm.corpus import with_conflicting_columns

SIDES = ("chosen", "rejected")
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def turns(spark, rows):
    return with_conflicting_columns(create_df(spark, TURNS_SCHEMA, rows))


def get_conversation(rows: list[tuple], conv_id: int | None) -> list[tuple[str, str]]:
    conv_turns = (row[1:] for row in rows if row[0] == conv_id)
    distinct_turns = {
        (n is None, n or 0, role or "unknown", text or "")
        for n, role, text in conv_turns
    }
    return [turn[2:] for turn in sorted(distinct_turns)]


def render_chatml(conversation: list[tuple[str, str]]) -> str:
    return "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in conversation
    )


def get_loss_mask_texts(row: dict, side: str) -> list[str]:
    return [row[side][span["start"] : span["stop"]] for span in row[f"{side}_mask"]]


def test_common_prefix_is_rendered_once_as_prompt(spark):
    prefix = [(7, 0, "user", "Hi"), (7, 1, "bot", "Hello"), (7, 2, "user", "2+2?")]
    chosen = turns(
        spark, [*prefix, (7, 3, "bot", "4 🙂"), (7, 4, "user", "Ta"), (7, 5, "bot", "")]
    )
    rejected = turns(spark, [*prefix, (7, 3, "bot", "5"), (7, 4, "user", "Ta")])
    template = ChatTemplate(
        opening="[", after_role="] ", closing="$", trained_role="bot"
    )

    pairs = format_preferences(chosen, rejected, template=template)

    assert collect_dicts(pairs) == [
        {
            "id": 7,
            "part": 0,
            "prompt_turns": 3,
            "prompt": "[user] Hi$\n[bot] Hello$\n[user] 2+2?$\n",
            "chosen": "[bot] 4 🙂$\n[user] Ta$\n[bot] $\n",
            "rejected": "[bot] 5$\n[user] Ta$\n",
            "chosen_mask": [{"start": 6, "stop": 10}, {"start": 28, "stop": 29}],
            "rejected_mask": [{"start": 6, "stop": 8}],
        }
    ]


@pytest.mark.parametrize("turns_per_row", [1024, 4])
def test_matches_brute_force_on_edge_cases(strained_spark, turns_per_row):
    rng = Random(0)
    roles = ["user", "assistant", "assistant", None]
    texts = ["a", "é🙂", "", None, "<|im_end|>"]
    chosen = [
        (conv_id, rng.choice([n] * 9 + [None, 0]), rng.choice(roles), rng.choice(texts))
        for conv_id in [None, *range(40)]
        for n in range(150 if conv_id == 5 else rng.randint(1, 9))
    ]
    rejected = [
        (*row[:3], "other") if rng.random() < 0.05 else row
        for row in chosen
        if rng.random() < 0.97
    ]
    chosen += [*chosen[:20], (100, 0, "assistant", "long " * 200_000)]
    rejected += [(101, 0, "assistant", "only rejected")]
    input_dfs = (turns(strained_spark, rows) for rows in (chosen, rejected))

    actual = collect_dicts(
        format_preferences(*input_dfs, turns_per_row=turns_per_row).orderBy("part")
    )

    assert {row["id"] for row in actual} == {row[0] for row in chosen + rejected}
    for conv_id in {row["id"] for row in actual}:
        parts = [row for row in actual if row["id"] == conv_id]
        left, right = get_conversation(chosen, conv_id), get_conversation(
            rejected, conv_id
        )
        prefix_length = max(
            n for n in range(min(len(left), len(right)) + 1) if left[:n] == right[:n]
        )
        assert len(parts) == -(-max(len(left), len(right)) // turns_per_row)
        assert sum(row["prompt_turns"] for row in parts) == prefix_length
        assert "".join(row["prompt"] for row in parts) == render_chatml(
            left[:prefix_length]
        )
        for side, completion in zip(
            SIDES, (left[prefix_length:], right[prefix_length:]), strict=True
        ):
            answers = [
                f"{text}<|im_end|>" for role, text in completion if role == "assistant"
            ]
            assert "".join(row[side] for row in parts) == render_chatml(completion)
            assert [
                span for row in parts for span in get_loss_mask_texts(row, side)
            ] == answers


def test_format_turns_accepts_chosen_and_rejected_in_one_table(spark):
    question = [(1, 0, "user", "2+2?", is_chosen) for is_chosen in (True, True, False)]
    answers = [(1, 1, "assistant", "4", True), (1, 1, "assistant", "5", None)]
    turns_df = with_conflicting_columns(
        create_df(spark, f"{TURNS_SCHEMA}, won boolean", question + answers)
    )

    (pair,) = collect_dicts(format_turns(turns_df.coalesce(1), is_chosen="won"))

    assert pair["prompt"] == render_chatml([("user", "2+2?")])
    assert [get_loss_mask_texts(pair, side) for side in SIDES] == [
        ["4<|im_end|>"],
        ["5<|im_end|>"],
    ]


def test_format_message_lists_returns_one_row_per_input_row(spark):
    question = ("user", "2+2?")
    correct = ("assistant", "4")
    wrong = ("assistant", "5")
    valid_row = (1, [question, correct], [question, wrong])
    rows = [
        valid_row,
        valid_row,
        (2, [None, correct], [(None, "")]),
        (3, None, [wrong]),
        (None, [], None),
    ]
    messages_type = "array<struct<role: string, content: string>>"
    pairs = create_df(
        spark, f"conv_id long, chosen {messages_type}, rejected {messages_type}", rows
    )

    actual = collect_dicts(format_message_lists(pairs, text="content").orderBy("id"))

    assert [
        (row["id"], row["prompt"], row["chosen"], row["rejected"]) for row in actual
    ] == [
        (None, "", "", ""),
        *[
            (
                1,
                render_chatml([question]),
                render_chatml([correct]),
                render_chatml([wrong]),
            )
        ]
        * 2,
        (2, render_chatml([("unknown", "")]), render_chatml([correct]), ""),
        (3, "", "", render_chatml([wrong])),
    ]
    assert get_loss_mask_texts(actual[1], "chosen") == ["4<|im_end|>"]
    assert format_message_lists(pairs.limit(0), text="content").isEmpty()


def test_empty_input_returns_no_pairs(spark):
    assert format_preferences(turns(spark, []), turns(spark, [])).isEmpty()
