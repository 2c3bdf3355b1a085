"""Tests for extracting values from JSON strings. All documents are synthetic, and some are intentionally malformed."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import explode

from siltline.functions import json_values as js
from siltline.functions.times import format_millis, millis_to_utc_date
from siltline.operators.flatten import Extract, extract_columns
from tests.comparing import assert_rows, create_df

VALID_OBJECTS = (
    '{"a": 1}',
    ' \n{"a": 1}\t',
    '{"a": 0, "a": 1}',
    '{"b": {"a": 2}, "A": 3, "a": 1}',
    '{"\\u0061": 1}',
)
INVALID_OBJECTS = (
    *(
        None,
        "",
        " ",
        "null",
        "1",
        '"{}"',
        "[]",
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1} x',
        '{"a": 1}]',
    ),
    *(
        '{"a": 1}, {"a": 1}',
        '{"a": 1}{"a": 1}',
        "{'a': 1}",
        "{a: 1}",
        '{"a": 01}',
        '{"a": 1,}',
        '{"b": NaN, "a": 1}',
    ),
    *(
        '{"a": 1}]}',
        '{"a": 1, "b": "line\nbreak"}',
        '{"a": 1, "b": "\\x"}',
        '{"a": 1, "b": [1,]}',
    ),
    *('{"a": 1}, "end_5b0e7c19"', '{"a": 1}, {"end_5b0e7c19": true}'),
)

CONVERSION_CASES = {
    "string": {
        '"é\\n"': "é\n",
        '""': "",
        "1": None,
        "true": None,
        "{}": None,
        "null": None,
    },
    "integer": {
        "-5": -5,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "5.0": None,
        "5e0": None,
        '"5"': None,
    },
    "number": {"5": 5.0, "1.25e2": 125.0, "0.1": 0.1, '"5"': None, "true": None},
    "boolean": {"true": True, '"true"': None, "1": None},
    "identifier": {
        '"007"': "007",
        "77000050000000361": "77000050000000361",
        "9" * 25: "9" * 25,
        "10.0": None,
    },
    "whole_number_text": {
        "9.99001234567E11": "999001234567",
        "12.9": "12",
        '"0099"': "99",
        **dict.fromkeys(
            [
                '"+99"',
                '" 99"',
                '"99\\n"',
                '""',
                '"1e3"',
                f'"{2**63}"',
                "1e30",
                "true",
                "[1]",
            ]
        ),
    },
    "epoch_instant": {
        "-1": datetime(1969, 12, 31, 23, 59, 59, 999_000),
        "1.5": None,
        str(2**62): None,
    },
    "iso_instant": {
        '"2025-03-01T10:00:00.5Z"': datetime(2025, 3, 1, 10, 0, 0, 500_000),
        '"2025-03-01T10:00:00"': datetime(2025, 3, 1, 10),
        '"2025-03-01T10:00+07:00"': datetime(2025, 3, 1, 3),
        '"2025-03-01T10:00:00-0330"': datetime(2025, 3, 1, 13, 30),
        **dict.fromkeys(
            ['"2025-02-30T10:00:00Z"', '"2025"', '"now"', '""', "1740823200"]
        ),
    },
}


@pytest.mark.parametrize("only", [(), ("a",)])
def test_filter_keeps_only_single_valid_json_objects(spark, only):
    raw_df = create_df(
        spark, "text string", [(text,) for text in VALID_OBJECTS + INVALID_OBJECTS]
    )
    documents_df = js.filter_json_objects(raw_df, "document", "text", only)
    assert_rows(
        documents_df.select("text", js.integer_at("document", "a")),
        [(text, 1) for text in VALID_OBJECTS],
    )


@pytest.mark.parametrize("conversion", CONVERSION_CASES)
def test_conversions_return_null_for_invalid_values(spark, conversion):
    cases = CONVERSION_CASES[conversion]
    df = create_df(
        spark,
        "spelled string, text string",
        [(value, f'{{"a": [{{"$b": {value}}}]}}') for value in cases],
    )
    assert_rows(
        extract_columns(
            df, "text", [Extract("value", "a[0].$b", conversion)], ["spelled"]
        ),
        cases.items(),
    )


def test_string_map_keeps_nested_json_and_last_value_of_duplicate_keys(spark):
    text = '{"a": 1, "nested": {"z": [1, null], "y": "é"}, "none": null, "a": "last"}'
    df = js.with_string_map(
        create_df(spark, "text string", [(text,)]), "fields", "text"
    )
    assert_rows(
        df.select(explode("fields")),
        [("a", "last"), ("nested", '{"z":[1,null],"y":"é"}'), ("none", None)],
    )


def test_long_strings_are_not_truncated(spark):
    note = 'é😀"\n' * 300_000
    df = js.with_string_fields(
        create_df(spark, "text string", [(json.dumps({"note": note}),)]), "text", "note"
    )
    assert_rows(df, [(note,)], "note")


def test_dates_and_partition_keys_ignore_session_time_zone(spark):
    millis_df = create_df(spark, "ms bigint", [(-1,), (0,), (17 * 3_600_000,), (None,)])
    expected = [
        (date(1969, 12, 31), "1970/01/01"),
        (date(1970, 1, 1), "1970/01/01"),
        (date(1970, 1, 1), "1970/01/02"),
        (None, None),
    ]
    assert_rows(
        millis_df.select(
            millis_to_utc_date("ms"), format_millis("ms", "yyyy/MM/dd", "Asia/Jakarta")
        ),
        expected,
    )
