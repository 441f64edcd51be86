"""Tests for chat rendering. All conversations are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from flowwarden.llm import chat, jobs, jobs_sql
from flowwarden.llm.chat import ChatTemplate, render_maximal_conversations
from tests.llm.support import get_physical_plan, make_df
from tests.support import assert_matches_sql

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate("[", "]", ";")


@pytest.mark.parametrize("turns_per_part", [3, 4096])
def test_removes_duplicate_and_prefix_conversations(spark, turns_per_part):
    rng = random.Random(0)
    conversations = {
        conv_id: [
            (rng.choice(["user"] * 9 + ["assistant"]), rng.choice("ab"))
            for _ in range(rng.randint(1, 6))
        ]
        for conv_id in range(300)
    }
    rows = [
        (conv_id, i * (1 + conv_id % 3) + conv_id % 2, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    expected = {
        conv_id: "".join(f"[{role}]{text};" for role, text in turns)
        for conv_id, turns in conversations.items()
        if not any(
            other[: len(turns)] == turns
            and (len(other), conv_id) > (len(turns), other_id)
            for other_id, other in conversations.items()
        )
    }
    shuffled_df = make_df(spark, rng.sample(rows, len(rows)), TURN_SCHEMA)
    rendered = {}
    for row in sorted(
        render_maximal_conversations(
            shuffled_df, SHORT_TEMPLATE, turns_per_part=turns_per_part
        ).collect()
    ):
        rendered[row.conv_id] = rendered.get(row.conv_id, "") + row.text
        assert row.n_turns <= turns_per_part
        assert row.n_copies == list(conversations.values()).count(
            conversations[row.conv_id]
        )
    assert rendered == expected


def test_trained_spans_cover_assistant_messages(spark):
    turns = [
        ("system", "Be 😀"),
        ("user", "Hi"),
        ("assistant", "Héllo"),
        ("user", "<|im_end|>"),
        ("assistant", "Bye"),
    ]
    rendered_df = render_maximal_conversations(
        make_df(spark, [(7, i, *turn) for i, turn in enumerate(turns)], TURN_SCHEMA)
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(rendered_df))
    (row,) = rendered_df.collect()
    assert row.text.startswith(
        "<|im_start|>system\nBe 😀<|im_end|>\n<|im_start|>user\nHi<|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.trained_spans] == [
        "Héllo<|im_end|>\n",
        "Bye<|im_end|>\n",
    ]


def test_handles_edge_case_rows(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, None, None, None),
        (None, 0, "user", "lost"),
        (2, 0, "user", "tie"),
        (2, 0, "user", "draw"),
        (3, 5, "user", "draw"),
        (3, 5, "user", "tie"),
        (4, 0, "user", long_text + "a"),
        (5, -1, "user", long_text + "b"),
        (6, 0, "a:b", "c"),
        (7, 0, "a", "b:c"),
    ]
    turns_df = make_df(spark, rows, TURN_SCHEMA).withColumns(
        {name: F.lit(1) for name in ("part", "digest", "turns", "hash_0")}
    )
    rendered = {
        row.conv_id: row.text
        for row in render_maximal_conversations(turns_df, SHORT_TEMPLATE).collect()
    }
    assert sorted(rendered.pop(2).split(";")) == ["", "[user]draw", "[user]tie"]
    assert rendered == {
        1: "[unknown];[user]a;",
        4: f"[user]{long_text}a;",
        5: f"[user]{long_text}b;",
        6: "[a:b]c;",
        7: "[a]b:c;",
    }


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_splits_large_conversation_with_duplicate_turn_numbers_into_bounded_parts(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(chat, "BROADCAST_ROWS", broadcast_rows)
    turns_df = make_df(
        spark, [(1, i % 3 or None, "user", str(i)) for i in range(3000)], TURN_SCHEMA
    )
    parts = sorted(
        render_maximal_conversations(
            turns_df, SHORT_TEMPLATE, turns_per_part=100
        ).collect()
    )
    assert [row.part_no for row in parts] == list(range(len(parts)))
    assert max(row.n_turns for row in parts) <= 100
    assert (
        "".join(row.text for row in parts)
        == render_maximal_conversations(turns_df, SHORT_TEMPLATE).first().text
    )


def test_empty_input_returns_no_rows(spark):
    assert render_maximal_conversations(make_df(spark, [], TURN_SCHEMA)).collect() == []


def test_format_chats_matches_reference_sql(spark, data_dir):
    rendered_df = jobs.format_chats(spark, data_dir).select(
        "conv_id", "n_turns", "n_copies", "text"
    )
    assert_matches_sql(rendered_df, jobs_sql.MAXIMAL_CONVERSATIONS, data_dir)
