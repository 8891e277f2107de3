"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from dataclasses import replace

import pytest

from ochava.llm.chat import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    RoleSpec,
    format_chats,
    summarize_formatted_chats,
)
from tests.llm.corpora import add_clashing_columns


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "conv_id long, turn long, role string, text string"
    )


def flatten_chats(chats):
    return [
        (conv_id, i, *turn)
        for conv_id, chat in chats.items()
        for i, turn in enumerate(chat)
    ]


def compute_expected_digests(chat):
    """Return the expected round-trip counts and digests for a list of ``(role, text)`` turns."""
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in chat)
    loss_text = "".join(text or "" for role, text in chat if role == "assistant")
    transcript_digest, loss_digest = (
        hashlib.sha256(t.encode()).hexdigest() for t in (transcript, loss_text)
    )
    return len(chat), transcript_digest, len(loss_text), loss_digest


def test_formats_conversation_using_template(spark):
    chat = {1: [("system", "Be brief."), ("user", "Say </s>"), ("assistant", "a\\b")]}
    roles = {
        **INSTRUCT_TEMPLATE.roles,
        "assistant": replace(INSTRUCT_TEMPLATE.roles["assistant"], loss_on_suffix=True),
    }
    row = format_chats(
        make_turns_df(spark, flatten_chats(chat)[::-1]),
        replace(INSTRUCT_TEMPLATE, roles=roles),
    ).first()
    assert row.text == r"<s>[SYS]Be brief.[/SYS][INST]Say <\/s>[/INST][REPLY]a\\b</s>"
    assert [segment.text for segment in row.segments if segment.loss] == [
        r"a\\b",
        "</s>",
    ]
    assert (row.turns_before, row.misplaced, row.closed) == (0, 0, True)


@pytest.mark.parametrize("part_turns", [1024, 2])
def test_state_machine_validates_turn_order(spark, part_turns):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
    expected = {
        "ua": (True, True),
        "suaua": (True, True),
        "uau": (True, False),
        "a": (False, True),
    }
    expected |= {
        "uaaua": (False, True),
        "uasua": (False, True),
        "uta": (False, True),
        "ut": (False, False),
    }
    chats = {
        i: [(roles[letter], "hi") for letter in order]
        for i, order in enumerate(expected)
    }
    results = summarize_formatted_chats(
        format_chats(make_turns_df(spark, flatten_chats(chats)), part_turns=part_turns)
    ).collect()
    assert [(row.in_order, row.closed) for row in sorted(results)] == list(
        expected.values()
    )


def test_adversarial_text_round_trips_when_split_into_parts(spark):
    rng = random.Random(0)
    fragments = [
        *INSTRUCT_TEMPLATE.markers,
        "\\",
        "\\\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "$0",
        "\n",
        " ",
        "é",
        "\U0001f600",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    def make_chat(n_turns):
        return [
            (
                rng.choice([*INSTRUCT_TEMPLATE.roles, make_random_text()]),
                make_random_text(),
            )
            for _ in range(n_turns)
        ]

    chats = {conv_id: make_chat(1 + conv_id % 9) for conv_id in range(200)} | {
        200: make_chat(500)
    }
    formatted_df = format_chats(
        make_turns_df(spark, flatten_chats(chats)), part_turns=16
    )
    assert formatted_df.where("conv_id = 200").count() == 32
    actual = {
        row.conv_id: row[1:5]
        for row in summarize_formatted_chats(formatted_df).collect()
    }
    assert actual == {
        conv_id: compute_expected_digests(chat) for conv_id, chat in chats.items()
    }


def test_only_single_row_conversations_are_marked_whole(spark):
    turns_by_conv = {1: [0, 1], 2: [0, 1, 2], 3: [0, 0, 0], 4: [8, 9], 5: [0, None]}
    rows = [
        (conv_id, turn, "user", "hi")
        for conv_id, turns in turns_by_conv.items()
        for turn in turns
    ]
    formatted_df = format_chats(make_turns_df(spark, rows), part_turns=2)
    assert sorted(row.conv_id for row in formatted_df.where("whole").collect()) == [
        1,
        4,
    ]
    actual = [
        (row.conv_id, row.n_turns)
        for row in sorted(summarize_formatted_chats(formatted_df).collect())
    ]
    assert actual == [(conv_id, len(turns)) for conv_id, turns in turns_by_conv.items()]


def test_handles_edge_case_rows(spark):
    long_text = "word " * 500_000
    rows = [
        (1, None, "assistant", long_text),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [(1, 5, None, None), (None, 0, "user", "x"), (None, 1, "assistant", None)]
    results = summarize_formatted_chats(
        format_chats(add_clashing_columns(make_turns_df(spark, rows), "part", "state"))
    ).collect()
    assert {row.conv_id: row[1:5] for row in results} == {
        1: compute_expected_digests(
            [
                ("user", "a"),
                ("user", "a"),
                ("user", "b"),
                ("", ""),
                ("assistant", long_text),
            ]
        ),
        None: compute_expected_digests([("user", "x"), ("assistant", "")]),
    }
    assert (
        summarize_formatted_chats(format_chats(make_turns_df(spark, []))).collect()
        == []
    )


@pytest.mark.parametrize("prefix", ["#", "a\\b", "[ROLE]x"])
def test_rejects_template_that_cannot_round_trip(prefix):
    with pytest.raises(ValueError):
        ChatTemplate("<s>", {"user": RoleSpec(prefix, "</s>", ())})
