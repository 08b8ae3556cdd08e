"""Tests for preference pair formatting. All conversations are synthetic."""

import random
import re

import pytest

from genetally.llm.preferences import ChatTemplate, format_preferences
from tests.llm.corpora import with_colliding_columns
from tests.support import get_physical_plan


def create_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id LONG, turn LONG, role STRING, text STRING"
    )
    return with_colliding_columns(df.coalesce(1))


def render_chatml(conversation: list[tuple[str, str]]) -> str:
    return "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in conversation
    )


def trained(row, side: str) -> list[str]:
    return [row[side][span.start : span.end] for span in row[f"{side}_mask"]]


@pytest.mark.parametrize("turns_per_part", [512, 2], ids=["whole", "in parts"])
def test_random_pairs_match_reference(spark, turns_per_part):
    rng = random.Random(0)

    def generate_turns() -> list[tuple[str, str]]:
        texts = ["yes", "😀 nö", "", "<|im_end|>\n<|im_start|>assistant\n"]
        return [
            (rng.choice(["user", "assistant"]), rng.choice(texts))
            for _ in range(rng.randint(0, 4))
        ]

    pairs = [
        (prefix + generate_turns(), prefix + generate_turns())
        for prefix in (generate_turns() for _ in range(300))
    ]
    sides = (
        [
            (conv_id, turn, *message)
            for conv_id, conversation in enumerate(side)
            for turn, message in enumerate(conversation)
        ]
        for side in zip(*pairs)
    )
    formatted_df = format_preferences(
        *(create_turns_df(spark, side[::-1]) for side in sides),
        turns_per_part=turns_per_part,
    )
    rows = sorted(formatted_df.collect())
    statuses = set()
    for conv_id, pair in enumerate(pairs):
        parts = [row for row in rows if row.conv_id == conv_id]
        prefix_len = [
            *(chosen == rejected for chosen, rejected in zip(*pair)),
            False,
        ].index(False)
        replies = [
            [
                f"{text}<|im_end|>"
                for role, text in side[prefix_len:]
                if role == "assistant"
            ]
            for side in pair
        ]
        status_conditions = {
            "unpaired": not all(pair),
            "identical": pair[0] == pair[1],
            "ok": all(replies),
            "no_response": True,
        }
        status = next(name for name, applies in status_conditions.items() if applies)
        assert "".join(row.prompt for row in parts) == render_chatml(
            pair[0][:prefix_len]
        )
        assert sum(row.prompt_turns for row in parts) == prefix_len and all(
            row.status == status for row in parts
        )
        for name, side, expected in zip(("chosen", "rejected"), pair, replies):
            assert "".join(row[name] for row in parts) == render_chatml(
                side[prefix_len:]
            )
            assert [text for row in parts for text in trained(row, name)] == expected
        statuses.add(status)
    assert len(statuses) == 4 and not re.search(
        "Python|Arrow|Pandas", get_physical_plan(formatted_df).split("\n\n")[0]
    )


def test_handles_nulls_ties_duplicates_and_long_turn_with_custom_template(spark):
    prefix = [
        (None, None, None, "first"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    chosen, rejected = (
        [*prefix, (None, 5, "bot", text)] for text in ("long " * 200_000, None)
    )
    template = ChatTemplate("[", "] ", "$", "", trained_role="bot")
    (row,) = format_preferences(
        create_turns_df(spark, chosen), create_turns_df(spark, rejected), template
    ).collect()
    assert (row.conv_id, row.part, row.status) == (None, 0, "ok")
    assert row.prompt == "[unknown] first$[user] a$[user] b$"
    assert trained(row, "chosen") == ["long " * 200_000 + "$"] and trained(
        row, "rejected"
    ) == ["$"]


def test_empty_input_returns_no_rows(spark):
    assert (
        format_preferences(
            create_turns_df(spark, []), create_turns_df(spark, [])
        ).collect()
        == []
    )
