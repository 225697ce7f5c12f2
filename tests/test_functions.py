"""Tests for text, number, date and payload expressions. All passwords are fake."""

from __future__ import annotations

import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, regexp_replace, sort_array

from forecourt.functions import dates, formats, parsing, text
from forecourt.functions.passwords import broken_password_rules
from forecourt.operators.payloads import parse_payload
from tests.sample import TODAY
from tests.support import collect_tuples, values

NBSP = "\N{NO-BREAK SPACE}"


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a helper that applies a column function and maps each input to its result."""

    def run(column_func, inputs) -> dict:
        df = spark.createDataFrame(pa.table({"given": list(inputs)}))
        return dict(
            zip(
                inputs,
                values(df.select(column_func(F.col("given")).alias("got")), "got"),
            )
        )

    return run


def test_trimming_removes_only_leading_and_trailing_unicode_whitespace(evaluate):
    cases = {
        f"\t a  b{NBSP}\n": "a  b",
        "\N{IDEOGRAPHIC SPACE}": "",
        "": "",
        None: None,
    }
    assert evaluate(text.trimmed, cases) == cases


def test_folded_key_equality_matches_sort_collation(spark):
    letters = [
        chr(n) for n in (*range(0x41, 0x7B), *range(0xC0, 0x180)) if chr(n).isalpha()
    ]
    words = [
        *letters,
        "ss",
        "ae",
        "oe",
        "ij",
        "e\u0301",
        "कुल",
        "कल",
        "กิน",
        "กน",
        "ά",
        "α",
    ]
    df = spark.createDataFrame(pa.table({"word": words}))

    def group_words(key_func) -> list:
        members = sort_array(collect_list("word")).alias("members")
        return sorted(values(df.groupBy(key_func("word")).agg(members), "members"))

    assert group_words(text.folded) == group_words(text.alphabetical)


def test_whitespace_characters_match_regex_character_class(spark):
    all_chars = "".join(map(chr, range(1, 0xD800)))
    whitespace_col = regexp_replace(lit(all_chars), f"[^{text.WHITE_SPACE_CLASS}]", "")
    assert collect_tuples(spark.range(1).select(whitespace_col)) == [
        (text.WHITE_SPACE,)
    ]


def test_folding_normalizes_only_case_and_accents(evaluate):
    cases = {
        "ÉlVar": "elvar",
        "e\N{COMBINING ACUTE ACCENT}": "e",
        "ΟΔΌΣ": "οδοσ",
        "İ": "i",
        f" a{NBSP}": f" a{NBSP}",
        "🚙": "🚙",
        None: None,
    }
    assert evaluate(text.folded, cases) == cases


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            "int",
            {
                "2147483647.4": 2**31 - 1,
                "2147483647.5": None,
                "-0.5": -1,
                "-0.4": 0,
                ".5": 1,
            },
        ),
        ("int", {"5.": 5, f"{NBSP}+07\n": 7, "1.85e4": 18500, "0" * 500 + "3": 3}),
        ("int", {"1e-999999999": 0, "0e999999999": 0, "1e999999999999": None}),
        (
            "int",
            dict.fromkeys(
                ["", ".", "1,000", "0x1F", "NaN", "Infinity", "1d", "1 2", "٣"]
            ),
        ),
        (
            "bigint",
            {str(2**63 - 1): 2**63 - 1, str(2**63): None, str(-(2**63)): -(2**63)},
        ),
        (
            "decimal(10,2)",
            {"0.005": Decimal("0.01"), "99999999.995": None, "0.004" + "9" * 60: 0},
        ),
    ],
)
def test_numbers_are_parsed_exactly(evaluate, kind, cases):
    assert evaluate(lambda col: parsing.parse_number(col, kind), cases) == cases


@settings(max_examples=5, deadline=None, database=None)
@given(st.sets(st.text("0123456789.-+e ", max_size=12), min_size=60))
def test_money_parsing_matches_python_decimal(evaluate, inputs):
    def parse_with_decimal(value: str) -> Decimal | None:
        if (
            not re.fullmatch(parsing.NUMBER_PATTERN, value.strip())
            or abs(float(value)) > 1e9
        ):
            return None
        with localcontext(rounding=ROUND_HALF_UP):
            rounded = (
                Decimal(value).quantize(Decimal("0.01")) if float(value) else Decimal(0)
            )
        return rounded if abs(rounded) < 10**8 else None

    actual = evaluate(lambda col: parsing.parse_number(col, "decimal(10,2)"), inputs)
    assert actual == {value: parse_with_decimal(value) for value in inputs}


def test_parses_absolute_and_relative_dates(evaluate):
    cases = {
        "2024-02-29": date(2024, 2, 29),
        "month_start+31": date(2025, 6, 1),
        "today-0020": date(2025, 4, 30),
        **dict.fromkeys(
            ["2025-02-29", "2025-5-1", " 2025-05-01", "2025-05-01\n", "0000-01-01"]
        ),
        **dict.fromkeys(["today-12345", "today+1", "today-", "", None]),
    }
    assert evaluate(lambda col: parsing.parse_date(col, TODAY), cases) == cases


def test_utc_date_and_hour_ignore_session_time_zone(evaluate):
    late = datetime(2025, 5, 1, 23, 59, 59, tzinfo=UTC)
    early = datetime(1969, 12, 31, 5, tzinfo=UTC)
    assert evaluate(dates.utc_date, [late, early]) == {
        late: late.date(),
        early: early.date(),
    }
    assert evaluate(dates.utc_hour, [late]) == {late: late.replace(minute=0, second=0)}


def test_display_formats(evaluate):
    amounts = {Decimal("21999.50"): "$21,999.50", Decimal("-5.00"): "-$5.00", None: "—"}
    assert evaluate(formats.money_text, amounts) == amounts
    days = {date(2025, 5, 3): "5/3/2025", None: "—"}
    assert evaluate(formats.date_text, days) == days
    months = {5: "May 2025", 12: "December 2025", None: "—"}
    assert (
        evaluate(lambda month: formats.month_label(lit(2025), month), months) == months
    )


def test_enforced_and_documented_password_rules(evaluate):
    enforced_cases = {
        "abcdef1!": [],
        "abcdef1é": [],
        "Ab1!": ["chk_password_len"],
        "Abcdefg1": ["chk_password_spec"],
        "Abcdefg!": ["chk_password_digit"],
        "1234567!": ["chk_password_upper", "chk_password_lower"],
        None: [],
    }
    assert evaluate(broken_password_rules, enforced_cases) == enforced_cases
    documented_cases = {"abcdef1!": ["chk_password_upper"], "Abcdef1!": []}
    assert (
        evaluate(lambda col: broken_password_rules(col, True), documented_cases)
        == documented_cases
    )


def test_payload_must_be_single_complete_json_object(spark):
    # The corrupt payloads are synthetic test data.
    corrupt = [
        None,
        "",
        "null",
        "7",
        '"x"',
        '[{"A":1}]',
        '{"A":1',
        "{'A':1}",
        '{"A":NaN}',
    ]
    corrupt += ['{"A":1} x', '{"A":1}]', '{"A":1},{"A":2}', '{"A":1},{"_end":0}]']
    valid = {
        "{}": None,
        ' {"A":12}\n': "12",
        '{"a":"x"}': None,
        '{"B":[1],"A":"\\""}': '"',
    }
    requests_df = spark.createDataFrame(pa.table({"payload": [*corrupt, *valid]}))
    assert collect_tuples(parse_payload(requests_df, {"A": "a"})) == [
        *((payload, True, None) for payload in corrupt),
        *((payload, False, field_value) for payload, field_value in valid.items()),
    ]
