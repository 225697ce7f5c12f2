"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import itertools

import pytest
from pyspark.sql.functions import col

from forecourt.llm.chat import ChatTemplate, format_conversations, format_turns
from forecourt.llm.queries import chat_digests
from forecourt.workspace import materialize
from tests.llm import corpus
from tests.support import collect_by_key, get_executed_plan, collect_tuples

CHATML = ChatTemplate(opening="<|im_start|>", closing="<|im_end|>", learn_to_stop=True)


def create_turns(spark, rows):
    return corpus.table(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def test_segments_and_loss_flags(spark):
    turns_df = create_turns(
        spark, [(1, 1, "assistant", "b<|im_end|>"), (1, 0, "user", "a\\")]
    )
    row = format_conversations(
        corpus.with_conflicting_columns(turns_df), CHATML
    ).first()
    assert (
        row.text
        == "<|im_start|>user\na\\0<|im_end|>\n<|im_start|>assistant\nb\\2<|im_end|>\n"
    )
    assert [segment.text for segment in row.segments if segment.loss] == [
        "b\\2",
        "<|im_end|>",
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), CHATML])
def test_round_trip_preserves_any_role_and_text(spark, template):
    parts = [
        "\\",
        "0",
        "1",
        "\n",
        template.opening,
        template.closing,
        template.closing[:3],
        "",
    ]
    texts = [
        "".join(combination) for combination in itertools.product(parts, repeat=3)
    ] + corpus.EDGE_CASE_TEXTS
    rows = [(n % 7, n, texts[-n], text) for n, text in enumerate(texts)]
    formatted_df = format_conversations(create_turns(spark, rows), template)
    for conv_id, turns in formatted_df.select(
        "conv_id", template.parse(col("text"))
    ).collect():
        expected = [
            (role or "", text or "") for c, _, role, text in rows if c == conv_id
        ]
        assert [tuple(turn) for turn in turns] == expected


def test_state_machine_flags_out_of_order_turns(spark):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "-": None}
    expected = {
        "suaua": (True, None, True),
        "uau": (True, None, False),
        "au": (False, 1, False),
        "uua": (False, 2, True),
        "uasua": (False, 3, True),
        "uta": (False, 2, True),
        "-ua": (False, 1, True),
    }
    rows = [
        (n, t, roles[r], "")
        for n, role_codes in enumerate(expected)
        for t, r in enumerate(role_codes)
    ]
    result_df = format_conversations(create_turns(spark, rows))
    actual = collect_by_key(
        result_df, "conv_id", "in_order", "first_error", "is_complete"
    )
    assert actual == dict(enumerate(expected.values()))


def test_state_persists_across_pages_of_long_conversation(spark):
    rows = [
        (1, n - 3000, ("user", "assistant")[n % 2], "")
        for n in range(9000)
        if n != 4024
    ]
    actual = sorted(
        collect_tuples(
            format_turns(create_turns(spark, rows)).select("position", "in_order")
        )
    )
    assert actual == [(position, position != 4025) for position in range(1, 9000)]


def test_digests_handle_nulls_ties_and_duplicates_without_python_udfs(spark):
    rows = [
        (None, None, "assistant", "é</turn>"),
        (None, 5, "user", "b"),
        (None, 5, "user", None),
    ]
    digests_df = chat_digests(materialize(create_turns(spark, rows + rows[:1])))
    serialized_turns = "user\n\nuser\nb\n" + "assistant\né</turn>\n" * 2
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized_turns, "é</turn>" * 2)
    )
    assert collect_tuples(digests_df)[0][:5] == (None, 4, turns_digest, 16, loss_digest)
    assert not any(
        keyword in get_executed_plan(digests_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    assert chat_digests(create_turns(spark, [])).isEmpty()


@pytest.mark.parametrize("closing", ["###", "<turn>/", "\\end"])
def test_rejects_ambiguous_markers(closing):
    with pytest.raises(ValueError, match="markers"):
        ChatTemplate(closing=closing)
