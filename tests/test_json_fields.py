from datetime import UTC, date, datetime

import pytest

from chainkpi.functions import json_fields as kinds
from chainkpi.functions.json_fields import (
    Field,
    parse_variant,
    parse_list,
    parse_object,
)
from tests.support import make_df, collect_rows

# Per field type: valid JSON values mapped to their parsed results, and values that make the record malformed.
VALUES_BY_TYPE = {
    "NUMBER": (
        {"5": 5.0, "-1.5e2": -150.0, "99999999999999999999": 1e20},
        ['"5"', '"NaN"', '""', "true", "[1]"],
    ),
    "INTEGER": (
        {"5": 5, "-9223372036854775808": -(2**63)},
        ["5.0", "5e0", "9223372036854775808", '"5"', "false"],
    ),
    "TEXT": (
        {'"5"': "5", '""': "", '"null"': "null", '"\\u00e9\\n"': "é\n"},
        ["5", "true", "{}", "[]"],
    ),
    "NUMBER_OR_TEXT": (
        {"12": "12", "12.70": "12.7", '"n/a"': "n/a"},
        ["true", "{}", "[1]"],
    ),
    "DATE": (
        {'"2024-02-29"': date(2024, 2, 29)},
        ['"2023-02-29"', '"2024-2-9"', '"2024-02-29 "', "20240229"],
    ),
    "ISO_TIME": (
        {'"2024-01-02T03:04:05Z"': datetime(2024, 1, 2, 3, 4, 5, tzinfo=UTC)},
        [
            '"2024-02-30T10:00:00Z"',
            '"2024-01-02T03:04:05"',
            '"2024-01-02T24:00:00Z"',
            '"yesterday"',
        ],
    ),
    "EPOCH_SECONDS": (
        {
            "1700000000.123": datetime(2023, 11, 14, 22, 13, 20, 123_000, tzinfo=UTC),
            "0.9999999": datetime(1970, 1, 1, 0, 0, 0, 999_999, tzinfo=UTC),
            "253402300799": datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC),
        },
        ["-1", "1700000000123", "1e300", '"1700000000"'],
    ),
}


def texts(spark, values):
    return make_df(spark, "text string", [(value,) for value in values])


@pytest.mark.parametrize("as_entry", [False, True])
@pytest.mark.parametrize("kind", VALUES_BY_TYPE)
def test_fields_are_parsed_with_strict_types(spark, kind, as_entry):
    valid, invalid = VALUES_BY_TYPE[kind]
    expected = {
        f'{{"a": {value}, "other": []}}': (result, True)
        for value, result in {**valid, "null": None}.items()
    }
    expected |= {f'{{"a": {value}}}': (None, False) for value in invalid} | {
        '{"A": []}': (None, True)
    }
    df = texts(spark, expected)
    fields = [Field("a", "a", getattr(kinds, kind))]
    if as_entry:
        parsed = parse_variant(
            df.selectExpr("text", "parse_json(text) AS entry"), "entry", fields
        )
    else:
        parsed = parse_object(df, "text", fields)
    assert {
        text: (a, ok)
        for text, a, ok in collect_rows(parsed.select("text", "a", "well_formed"))
    } == expected


def test_parse_object_requires_exactly_one_valid_json_object(spark):
    # Synthetic malformed inputs.
    invalid = [
        None,
        "",
        "null",
        "5",
        '"x"',
        "[]",
        '[{"a": 1}]',
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
    ]
    invalid += [
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '{"a": 1}}',
        '{"a": 1}]}',
        '{"a": 1,}',
    ]
    invalid += ['{"a": 1}],"closed":true} junk']
    valid = ["{}", ' {"a": 1}\n']
    parsed = parse_object(
        texts(spark, invalid + valid), "text", [Field("a", "a", kinds.NUMBER)]
    )
    assert dict(collect_rows(parsed, "text", "well_formed")) == {
        text: text in valid for text in invalid + valid
    }


def test_parse_list_accepts_any_element_type(spark):
    parsed = parse_list(
        texts(spark, ['[1, null, {"a": []}]', "[]", '{"a": 1}', "[1", None]),
        "text",
        "entries",
    )
    sizes = parsed.filter("well_formed").selectExpr("size(entries)")
    assert collect_rows(sizes) == [(0,), (3,)]


def test_parse_variant_distinguishes_missing_fields_from_nulls(spark):
    expected = {
        '{"p": {"x": 1}}': (True, True),
        '{"p": {"x": null}}': (True, True),
        '{"p": {}}': (True, False),
        '{"p": null}': (True, False),
        '{"p": 5}': (False, False),
        "null": (False, False),
        '"{}"': (False, False),
    }
    entries = texts(spark, expected).selectExpr("text", "parse_json(text) AS entry")
    parsed = parse_variant(
        entries,
        "entry",
        [Field("p", "p", kinds.OBJECT), Field("p.x", "x", kinds.INTEGER)],
    )
    actual = collect_rows(parsed.select("text", "well_formed", "complete"))
    assert {text: (ok, complete) for text, ok, complete in actual} == expected
