"""Tests for chat formatting. All conversations are synthetic."""

import random
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from holdfast.errors import SettingsError
from holdfast.llm.chat import (
    DEFAULT_TEMPLATE,
    RoleState,
    ChatTemplate,
    format_conversations,
    loss_text,
    parse_turns,
    turn_segments,
    validate_turns,
)
from holdfast.llm.queries import read_corpus_table
from tests.llm.samples import create_corpus_df, get_physical_plan, generate_text
from tests.support import data_dir

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TAGGED_TEMPLATE = ChatTemplate(
    states={
        "user": RoleState("<|u|>", ("assistant",)),
        "assistant": RoleState("<|a|>", ("user",), loss=True, final=True),
    },
    first_roles=("user",),
    footer="<|end|>",
    other_role=("<|role|>", "<|says|>"),
    controls=("<|",),
    escape_character="~",
)


def test_formats_segments_with_loss_flags(spark):
    turns_df = create_corpus_df(
        spark,
        [(1, 1, "assistant", r"\### Assistant: </turn> ok"), (1, 0, "user", "Hi")],
        TURNS_SCHEMA,
    )
    row = format_conversations(turns_df).first()
    assert (
        row.valid
        and row.formatted
        == "### User: Hi</turn>\n### Assistant: \\0\\1 Assistant: \\2 ok</turn>\n"
    )
    assert [segment.loss for segment in row.segments] == [
        False,
        False,
        False,
        False,
        True,
        False,
    ]
    footer_loss_row = format_conversations(
        turns_df, replace(DEFAULT_TEMPLATE, loss_on_footer=True)
    ).first()
    assert [segment.loss for segment in footer_loss_row.segments] == [
        False,
        False,
        False,
        False,
        True,
        True,
    ]


@pytest.mark.parametrize(
    "template", [DEFAULT_TEMPLATE, TAGGED_TEMPLATE], ids=["default", "tagged"]
)
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        "\\",
        "0",
        "1",
        "2",
        "#",
        "###",
        "</turn>",
        "</turn",
        "\n",
        " ",
        ": ",
        "User",
        "😀",
    ]
    fragments += ["<", "|", "~", "<|end|>"]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "Assistant",
        None,
        "",
        "a ###: b",
        "#",
        "</turn>\n",
        "<",
    ]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(6)]),
            rng.choice(roles),
            "".join(text),
        )
        for text in (rng.choices(fragments, k=rng.randint(0, 8)) for _ in range(600))
    ]
    rows += [
        *rows[:20],
        (50, 0, "assistant", None),
        (51, 0, "assistant", generate_text(40_000, 1)),
    ]
    expected = {}
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        expected.setdefault(conv_id, []).append((role or "", text or ""))

    parsed_df = format_conversations(
        create_corpus_df(spark, rows, TURNS_SCHEMA), template
    ).select(
        "conv_id",
        parse_turns(F.col("formatted"), template),
        loss_text(F.col("segments"), template),
    )
    assert {
        conv_id: (list(map(tuple, turns)), target_text)
        for conv_id, turns, target_text in parsed_df.collect()
    } == {
        conv_id: (turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in expected.items()
    }


def test_state_machine_validates_turn_order_across_tasks(spark, as_if_large):
    role_by_code = {
        "s": "system",
        "u": "user",
        "a": "assistant",
        "t": "tool",
        "x": "narrator",
        "n": None,
    }
    expected = {
        "suatta": (0, None, True, True),
        "uau": (0, None, False, False),
        "aua": (1, 0, True, False),
        "uuasua": (2, 10, True, False),
        "uxa": (2, 10, True, False),
        "un": (1, 10, False, False),
        "ua" * 2000: (0, None, True, True),
    }
    rows = [
        (i, 10 * turn, role_by_code[code], "")
        for i, codes in enumerate(expected)
        for turn, code in enumerate(codes)
    ]
    rows += [
        (None, 0, "user", ""),
        (None, 1, "assistant", ""),
        (None, 1, "user", ""),
        (None, None, "assistant", ""),
    ]
    actual = {
        row.conv_id: tuple(row)[1:]
        for row in validate_turns(create_corpus_df(spark, rows, TURNS_SCHEMA)).collect()
    }
    assert actual == dict(enumerate(expected.values())) | {None: (2, 1, True, False)}


def test_segments_avoid_shuffle_and_formatting_avoids_python_udfs(spark):
    turns_df = read_corpus_table(spark, data_dir("sf0.001"), "conversations")
    assert "Exchange" not in get_physical_plan(turn_segments(turns_df))
    assert not re.search(
        "Python|Arrow|Pandas", get_physical_plan(format_conversations(turns_df))
    )


@pytest.mark.parametrize(
    "change",
    [{"footer": "\n"}, {"other_role": ("### ", " ###: ")}, {"escape_character": "#"}],
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(SettingsError):
        replace(DEFAULT_TEMPLATE, **change)


def test_empty_input_returns_empty_result(spark):
    assert format_conversations(create_corpus_df(spark, [], TURNS_SCHEMA)).isEmpty()
