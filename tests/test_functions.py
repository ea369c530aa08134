"""Test column expressions against plain Python reference implementations."""

import math
import re
from datetime import date, timedelta
from itertools import permutations, product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linemill.functions import dates, numbers, strings
from linemill.operators.aggregates import group_sums
from tests.awkward_tables import EDGE_CASE_DATES, EDGE_CASE_FIELDS
from tests.support import frame, rows, settings

NUMERIC_STRINGS = [
    *EDGE_CASE_FIELDS,
    *(str(bound + offset) for bound in (2**63, -(2**63)) for offset in (-1, 0)),
    *(
        pattern.format(chr(code))
        for code in range(0x100)
        for pattern in ("{}1", "1{}", "1{}1")
    ),
    *("0" * 40 + "1", "-1e999", "1e-999", "--1", "+ 1", "."),
]


def evaluate_expression(spark, expression, texts) -> dict:
    df = frame(spark, "text string", [(text,) for text in texts])
    return dict(rows(df.select("text", expression(F.col("text")))))


def enumerate_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


@pytest.mark.parametrize("delimiter", ["|", " ", ",", "::"])
def test_split_matches_python(spark, delimiter):
    texts = enumerate_strings("ab" + delimiter[0], 6)
    tokens = evaluate_expression(
        spark, lambda text: strings.split_tokens(text, delimiter), texts
    )
    fields = evaluate_expression(
        spark, lambda text: strings.split_fields(text, delimiter), texts
    )
    for text in texts:
        parts = text.split(delimiter)
        assert tokens[text] == [part for part in parts if part]
        while text and parts and not parts[-1]:
            parts.pop()
        assert fields[text] == parts


def test_split_lines_handles_lf_crlf_and_cr(spark):
    texts = enumerate_strings("a\r\n\x0b", 5)
    expected = {
        text: [line.decode() for line in text.encode().splitlines()] for text in texts
    }
    assert evaluate_expression(spark, strings.split_lines, texts) == expected


def test_split_words_splits_on_only_five_whitespace_characters(spark):
    words = evaluate_expression(
        spark, strings.split_words, [f"a{chr(code)}b" for code in range(0x100)]
    )
    assert {text[1] for text, tokens in words.items() if tokens == ["a", "b"]} == set(
        " \t\n\r\f"
    )


def test_trim_strips_spaces_and_control_characters_but_not_del_or_nbsp(spark):
    texts = enumerate_strings("a \x00\x1f\x7f\xa0", 3)
    expected = {text: text.strip(" \x00\x1f") for text in texts}
    assert evaluate_expression(spark, strings.trim_padding, texts) == expected


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("padded", [True, False])
def test_number_parsing_matches_grammar(spark, padded, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        integers = evaluate_expression(
            spark, lambda text: numbers.parse_integer(text, padded), NUMERIC_STRINGS
        )
        decimals = evaluate_expression(
            spark, lambda text: numbers.parse_decimal(text, padded), NUMERIC_STRINGS
        )
    for text in NUMERIC_STRINGS:
        literal = text.strip(strings.PADDING) if padded else text
        is_integer = (
            re.fullmatch(r"[+-]?[0-9]+", literal) and -(2**63) <= int(literal) < 2**63
        )
        assert integers[text] == (int(literal) if is_integer else None), text
        decimal_match = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", literal
        )
        is_decimal = decimal_match and math.isfinite(float(literal))
        assert decimals[text] == (float(literal) if is_decimal else None), text


@pytest.mark.parametrize("order", ["mdy", "dmy"])
def test_out_of_range_months_and_days_roll_over(spark, order):
    parts = {
        f"{a}/{b}/{y}": (a, b, y)
        for a, b, y in product(range(100), range(100), [1600, 2023])
    }
    parsed = evaluate_expression(
        spark, lambda text: dates.parse_date(text, order), parts
    )
    is_valid = evaluate_expression(
        spark, lambda text: dates.is_calendar_date(text, order), parts
    )
    for text, (a, b, year) in parts.items():
        month, day = (a, b) if order == "mdy" else (b, a)
        years, months = divmod(month - 1, 12)
        expected = date(year + years, months + 1, 1) + timedelta(days=day - 1)
        assert parsed[text] == expected
        assert is_valid[text] == (expected.timetuple()[:3] == (year, month, day))


def test_unparseable_dates_get_empty_weekday_label(spark):
    labels = evaluate_expression(
        spark, lambda text: dates.weekday_label(dates.parse_date(text)), EDGE_CASE_DATES
    )
    invalid_year = {"1/1/1599", "1/1/3000", "1/1/20245", "1/2/24"}
    invalid_format = {"001/2/2024", "1/ 2/2024", "1-2-2024"}
    assert {
        text for text, label in labels.items() if label == ""
    } == invalid_year | invalid_format
    assert labels["2/30/2023"] == "THR"


def test_unknown_date_order_is_rejected(spark):
    with pytest.raises(ValueError, match="order"):
        dates.parse_date(F.col("text"), "ymd")


def test_render_formats_null_as_empty_field(spark):
    df = frame(spark, "a string, b bigint, c double", [("100%", None, 4.0)])
    assert rows(df.select(strings.render("{{{a}|{b}|{c}}}"))) == [("{100%||4.0}",)]


def test_sum_within_int64_range_is_exact_for_any_row_order(spark):
    int64_max, int64_min = 2**63 - 1, -(2**63)
    cases = [
        (int64_max, 5, -5),
        (int64_min, -1, 1),
        (int64_max, int64_max, int64_min),
        (2**32, -1, None),
        (-7, 3, 2**31),
    ]
    groups = [order for case in cases for order in permutations(case)]
    input_rows = [(key, amount) for key, group in enumerate(groups) for amount in group]
    amounts_df = frame(
        spark, "key int, amount bigint", [*input_rows, (-1, None)]
    ).coalesce(1)
    totals = {key: sum(filter(None, group)) for key, group in enumerate(groups)}
    assert dict(rows(group_sums(amounts_df, ["key"]))) == {**totals, -1: None}


@pytest.mark.parametrize("amounts", [(2**63 - 1, 1), (-(2**63), -1)])
def test_sum_raises_on_int64_overflow(spark, amounts):
    with pytest.raises(PySparkException, match="(?i)overflow"):
        group_sums(frame(spark, "amount bigint", zip(amounts)), []).collect()
