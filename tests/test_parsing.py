"""Tests for line classification. The malformed lines are synthetic test data."""

from __future__ import annotations

import json
import random
import re
from decimal import Decimal

import pytest

from roompulse.operators.observations import classify_lines, split_lines
from tests.builders import make_df

HEAT_CASES = {
    "12": 12,
    '"12"': 12,
    '"1,200"': 1200,
    "12.9": 12,
    "-12.9": -12,
    '"-0.5"': 0,
    "1e3": 1000,
    "12345678.9": 12345678,
    "3000000000": 3_000_000_000,
    "9223372036854775807.9": 2**63 - 1,
    "-9223372036854775808": -(2**63),
    '"0.9999999999999999999999"': 0,
    '".9999999999999999999"': 0,
    "9.9999999999999999999999e-1": 0,
    "9.223372036854775807e18": 2**63 - 1,
    "1e-99999999999": 0,
    '"1,234.5"': 1234,
    "9223372036854775808": None,
    "1e400": None,
    '""': None,
    '"1.2万"': None,
    '"NaN"': None,
    '"12\\n"': None,
    '"１２"': None,
    "null": None,
    "true": None,
    "[1,2]": None,
    '{"hot":1}': None,
}

LINE_CASES = {
    "": ("blank", None, None, None),
    " \t ": ("blank", None, None, None),
    '{"hot":1,"name":"\\u718a ","cate":7}': ("valid", "7", "熊 ", 1),
    ' {"cate":"","hot":1} ': ("valid", "", None, 1),
    '{"cate":true,"name":[1, 2],"hot":1}': ("valid", "true", "[1,2]", 1),
    '{"cate":12345678.5,"name":1.50,"hot":1}': ("valid", "12345678.5", "1.50", 1),
    '{"x":"\\"7","cate":-0,"name":1e400,"hot":1}': ("valid", "-0", "1e400", 1),
    '{"cate":{"k":[1.50,"2.0"]},"name":"1.50","hot":1}': (
        "valid",
        '{"k":[1.50,"2.0"]}',
        "1.50",
        1,
    ),
    '{"cate":"a","hot":1,"badge":{"name":"b","hot":9}}': ("valid", "a", None, 1),
    '{"cate":"a","badge":{"hot":9}}': ("bad_hot", None, None, None),
    '{"cate":null,"hot":"x"}': ("no_cate", None, None, None),
    '{"Cate":"a","hot":1}': ("no_cate", None, None, None),
    "{}": ("no_cate", None, None, None),
}

VALID_JSON = '{"cate":"a","hot":1}'
MALFORMED_LINES = [
    "not json",
    "null",
    "7",
    '""',
    "[]",
    f"[{VALID_JSON}]",
    VALID_JSON[:-1],
    f"{VALID_JSON} x",
    f"{VALID_JSON}{VALID_JSON}",
    f"{VALID_JSON},{VALID_JSON}",
    f"{VALID_JSON},",
    f"{VALID_JSON}]}}",
    f'{VALID_JSON}],"more":[{VALID_JSON}',
    f'{VALID_JSON}],"line_values":[{VALID_JSON}',
    VALID_JSON + ',{"name":"__end_of_line"}',
    VALID_JSON + ',{"name":"__end_of_line"}]} junk',
    "{'cate':'a','hot':1}",
    '{"cate":"a","hot":NaN}',
    '{"cate":"a","hot":01}',
    '{"cate":"a","name":"\\x","hot":1}',
    '{"cate":"a","hot":1,}',
]


def with_heat(hot: str) -> str:
    return f'{{"cate":"a","hot":{hot}}}'


def classify(spark, lines):
    rows = classify_lines(
        make_df(spark, [(line,) for line in lines], "line string")
    ).collect()
    return {row.line: tuple(row[1:]) for row in rows}


@pytest.fixture(scope="module")
def verdicts(spark):
    return classify(spark, [*map(with_heat, HEAT_CASES), *LINE_CASES, *MALFORMED_LINES])


@pytest.mark.parametrize(("text", "value"), HEAT_CASES.items())
def test_heat_is_a_number_or_numeric_string_within_64_bits(verdicts, text, value):
    expected = (
        ("bad_hot", None, None, None) if value is None else ("valid", "a", None, value)
    )
    assert verdicts[with_heat(text)] == expected


@pytest.mark.parametrize(("line", "wanted"), LINE_CASES.items())
def test_only_top_level_fields_are_extracted(verdicts, line, wanted):
    assert verdicts[line] == wanted


@pytest.mark.parametrize("line", MALFORMED_LINES)
def test_line_is_malformed_unless_single_valid_json_object(verdicts, line):
    assert verdicts[line] == ("malformed", None, None, None)


def test_number_formatting_is_preserved_in_very_long_line(spark):
    padding = json.dumps({"title": '\\"1' * 50_000, "list": ["x"] * 50_000})
    line = padding[:-1] + ',"cate":1.0,"hot":2.5}'
    assert classify(spark, [line]) == {line: ("valid", "1.0", None, 2)}


def get_expected_status(line: str) -> str:
    if not line.strip(" \t"):
        return "blank"
    try:
        fields = json.loads(line, parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return "malformed"
    if not isinstance(fields, dict):
        return "malformed"
    if fields.get("cate") is None:
        return "no_cate"
    hot = fields.get("hot")
    if isinstance(hot, str) and re.fullmatch(
        r"-?(\d+\.?\d*|\.\d+)", hot.replace(",", "")
    ):
        hot = Decimal(hot.replace(",", ""))
    return "valid" if isinstance(hot, Decimal) and abs(hot) < 2**63 else "bad_hot"


def test_fuzzed_line_classification_matches_strict_parser(spark):
    rng = random.Random(3)
    seed_lines = [
        '{"cate":"a","name":"b\\u718a","hot":12.5,"badge":{"hot":[1,null]}}',
        '{"hot":"1,200","cate":{"x":[true]},"name":7}',
    ]

    def make_fuzzed_line() -> str:
        text = rng.choice(seed_lines)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(text) + 1)
            replacement = rng.choice(["", *'{}[]",:\\ 0.-x\t'])
            text = text[:offset] + replacement + text[offset + rng.randint(0, 2) :]
        return text

    actual = classify(spark, {make_fuzzed_line() for _ in range(20_000)})
    assert [
        line
        for line, (status, *_) in actual.items()
        if status != get_expected_status(line)
    ] == []


def test_split_lines_handles_lf_and_crlf(spark):
    df = make_df(
        spark, [(1, "a\r\nb\n\n \nc\n"), (2, ""), (3, None)], "file bigint, line string"
    )
    assert [tuple(row) for row in split_lines(df).collect()] == [
        (1, "a"),
        (1, "b"),
        (1, "c"),
    ]
