"""Tests for chat formatting. All conversations are synthetic."""

from hashlib import sha256
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linemill.llm.chat import ChatTemplate, format_conversations, loss_mask
from linemill.llm.chat_audit import audit_conversations
from linemill.llm.tokens import load_encoding
from linemill.session import settings as session_settings
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_rows, frame

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate()
INJECTION_FRAGMENTS = [
    *TEMPLATE.controls,
    "\\",
    "<",
    "|",
    "<|",
    "end|>",
    "<\\|end|>",
    "\n",
    " ",
    "😀",
]
INJECTION_TEXT = st.lists(st.sampled_from(INJECTION_FRAGMENTS), max_size=6).map("".join)


@pytest.fixture(scope="module")
def encoding():
    return load_encoding(markers=TEMPLATE.markers)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(INJECTION_TEXT, INJECTION_TEXT), max_size=4))
def test_render_prevents_control_token_injection(turns):
    rendered, _ = TEMPLATE.render(turns)
    assert TEMPLATE.parse(rendered) == turns
    assert [rendered.count(control) for control in TEMPLATE.controls] == [
        len(turns)
    ] * 3 + [0]


def test_loss_mask_marks_tokens_overlapping_a_span():
    offsets = np.array([0, 2, 3, 4, 6, 8, 10])
    assert loss_mask(offsets, [(2, 5), (7, 7), (9, 10)]).tolist() == [0, 1, 1, 1, 0, 1]


@pytest.mark.parametrize(
    ("learn_end", "learnt"), [(False, " Hi 😀"), (True, " Hi 😀<|end|>")]
)
def test_formats_text_input_ids_and_loss_mask(spark, encoding, learn_end, learnt):
    turns_df = frame(
        spark,
        TURNS_SCHEMA,
        [(1, 5, "assistant", " Hi 😀"), (1, 2, "user", "a<|end|>\\")],
    )
    [row] = format_conversations(
        turns_df, ChatTemplate(learn_end=learn_end), encoding
    ).collect()
    user_turn = r"<|turn|>user<|text|>a<\|end|>\\<|end|>"
    assert row.text == f"{user_turn}<|turn|>assistant<|text|> Hi 😀<|end|>"
    assert (
        row.input_ids == encoding.encode(row.text, allowed_special="all")
        and row.part is None
    )
    loss_token_ids = list(compress(row.input_ids, row.loss_mask))
    assert encoding.decode(loss_token_ids) == learnt


def expected_digests(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return conv_id, len(turns), turns_digest, len(loss_text), loss_digest


def select_audit_digests(formatted_df, encoding):
    audit_df = audit_conversations(formatted_df, TEMPLATE, encoding)
    return audit_df.select(
        "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    )


def test_edge_case_rows_round_trip(spark, encoding):
    texts = [*EDGE_CASE_TEXTS, *INJECTION_FRAGMENTS]
    input_rows = [(1, turn, "assistant", text) for turn, text in enumerate(texts)]
    input_rows += [(2, None, "user", "last"), (2, 0, "user", "b"), (2, 0, "user", "b")]
    input_rows += [(2, 0, None, "c"), (2, 0, "user", "a"), (None, 0, "assistant", "x")]
    turns_df = with_conflicting_columns(
        frame(spark, TURNS_SCHEMA, input_rows[::-1]), "part", "size", "key"
    )
    expected = [
        expected_digests(1, [("assistant", text or "") for text in texts]),
        expected_digests(
            2,
            [("", "c"), ("user", "a"), ("user", "b"), ("user", "b"), ("user", "last")],
        ),
        expected_digests(None, [("assistant", "x")]),
    ]
    assert_rows(
        select_audit_digests(
            format_conversations(turns_df, TEMPLATE, encoding), encoding
        ),
        expected,
    )
    assert_rows(
        select_audit_digests(
            format_conversations(turns_df.limit(0), TEMPLATE, encoding), encoding
        ),
        [],
    )


def test_oversized_conversation_is_split_losslessly(spark, encoding, as_if_large):
    messages = [
        (("user", "assistant")[turn % 2], f"line {turn}") for turn in range(300)
    ]
    turns_df = frame(
        spark,
        TURNS_SCHEMA,
        [(None, 10 * turn, *message) for turn, message in enumerate(messages)],
    )
    [unsplit] = format_conversations(turns_df, TEMPLATE, encoding).collect()
    formatted_df = format_conversations(turns_df, TEMPLATE, encoding, max_bytes=1000)
    parts = formatted_df.orderBy("part").collect()
    assert len(parts) > 10 and "".join(part.text for part in parts) == unsplit.text
    for column in ("input_ids", "loss_mask"):
        assert [value for part in parts for value in part[column]] == unsplit[column]
    assert_rows(
        select_audit_digests(formatted_df, encoding), [expected_digests(None, messages)]
    )


@pytest.mark.parametrize("numbers", [[*range(299), 2**62], [7] * 300, [None] * 300])
def test_parts_respect_max_bytes_for_any_turn_numbering(
    spark, encoding, as_if_large, numbers
):
    messages = [("assistant", f"line {i // 2:03}") for i in range(300)]
    input_rows = [(5, turn, *message) for turn, message in zip(numbers, messages)]
    input_rows += [
        (conv_id, turn, "user", "short") for conv_id in (4, 6) for turn in range(9)
    ]
    turns_df = frame(spark, TURNS_SCHEMA, input_rows[::-1])
    formatted_df = format_conversations(turns_df, TEMPLATE, encoding, max_bytes=1000)
    parts = formatted_df.selectExpr(
        "conv_id", "part", "text", "spark_partition_id() task"
    ).collect()
    assert max(len(part.text) for part in parts) <= 1000
    assert sorted(part.conv_id for part in parts if part.part is None) == [4, 6]
    assert len({part.task for part in parts if part.conv_id == 5}) == 3
    assert_rows(
        select_audit_digests(formatted_df.filter("conv_id = 5"), encoding),
        [expected_digests(5, messages)],
    )


def test_parts_are_independent_of_partition_count(spark, encoding, as_if_large):
    messages = [("user", "word " * (turn * 37 % 11) ** 2) for turn in range(120)]
    input_rows = [
        (conv_id, i // 3, *message)
        for conv_id in (None, 1)
        for i, message in enumerate(messages)
    ]
    results = []
    for n_partitions in (1, 7):
        with session_settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            turns_df = frame(spark, TURNS_SCHEMA, input_rows * 2).repartition(
                n_partitions
            )
            formatted_df = format_conversations(
                turns_df, TEMPLATE, encoding, max_bytes=800
            )
            results.append(formatted_df.orderBy("conv_id", "part").collect())
    assert results[0] == results[1] and len(results[0]) > 100
    assert max(len(part.text) for part in results[0]) <= 800
