"""Edge-case tests for column expressions. The malformed JSON is synthetic."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql.functions import array_size, col, explode, lit, parse_json

from grandstand.functions import baseball, calendar, json_values, numeric
from grandstand.functions.json_values import Field
from tests.support import parse_date, parse_datetime


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, schema, *rows):
        df = spark.createDataFrame(
            [row if isinstance(row, tuple) else (row,) for row in rows], schema
        )
        return [
            row[0]
            for row in json_values.allow_duplicate_json_keys(df)
            .select(expression)
            .collect()
        ]

    return evaluate_expression


def test_row_mean_skips_nulls(evaluate):
    rows = [(1.0, 4.0), (None, 4.0), (None, None)]
    assert evaluate(numeric.row_mean(["a", "b"]), "a double, b double", *rows) == [
        2.5,
        4.0,
        None,
    ]


def test_nan_becomes_null(evaluate):
    assert evaluate(numeric.nan_to_null("a"), "a double", math.nan, 0.0, None) == [
        None,
        0.0,
        None,
    ]


def test_sum_or_zero_returns_zero_for_all_nulls(evaluate):
    assert evaluate(numeric.sum_or_zero("a"), "a int", None, None) == [0]


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([(1.0, 6.0), (2.0, 4.0), (3.0, 2.0)], -1.0),
        ([(1.0, 0.7), (2.0, 0.7), (3.0, 0.7)], None),
        ([(1.0, 0.1 + 0.2), (2.0, 0.3)], None),
        ([(1.0, 2.0)], None),
    ],
    ids=["opposed", "constant", "constant but for the last bit", "single pair"],
)
def test_pearson_is_null_when_undefined(evaluate, pairs, expected):
    assert evaluate(numeric.pearson("a", "b"), "a double, b double", *pairs) == [
        pytest.approx(expected)
    ]


def test_innings_count_outs_as_thirds(evaluate):
    actual = evaluate(
        baseball.innings_as_fraction(),
        "innings_pitched double",
        5.2,
        0.1,
        9.0,
        math.nan,
        None,
    )
    assert actual == pytest.approx([5 + 2 / 3, 1 / 3, 9, None, None])


def test_game_score_is_null_when_any_input_is_null(evaluate):
    schema = ", ".join(f"{event} int" for event in baseball.GAME_SCORE_POINTS)
    rows = [(27, 10, 1, 3, 2, 1), (27, 10, None, 3, 2, 1), (2**31 - 1, 0, 0, 0, 0, 0)]
    assert evaluate(baseball.pitching_game_score(), schema, *rows) == [
        84,
        None,
        2**32 + 38,
    ]


def test_no_hitter_requires_starter_with_nine_hitless_innings(evaluate):
    schema = "games_started_pitching int, innings_pitched double, hits_pitching int"
    rows = [
        (1, 9.0, 0),
        (1, 8.2, 0),
        (0, 9.0, 0),
        (1, 9.0, 1),
        (1, math.nan, 0),
        (1, 9.0, None),
    ]
    assert evaluate(baseball.no_hitter(), schema, *rows) == [1, 0, 0, 0, 0, 0]


def test_streak_length_accepts_only_prefix_followed_by_ascii_digits(evaluate):
    codes = ["W3", "W012", "L3", "w3", "W", "W3 ", "W3\n", "W\u0663", "W-1", "", None]
    assert evaluate(baseball.streak_length("W"), "streak_code string", *codes) == [
        3.0,
        12.0,
        *[None] * 9,
    ]


def test_parse_compact_date_accepts_only_valid_yyyymmdd(evaluate):
    date_strings = [
        "20200229",
        "20210229",
        "2020-02-29",
        "2020229",
        "20200229 ",
        "20200229\n",
        "00000101",
        "",
        None,
    ]
    assert evaluate(
        calendar.parse_compact_date(col("a")), "a string", *date_strings
    ) == [parse_date("2020-02-29"), *[None] * 8]


def test_whole_years_between_truncates_toward_zero(evaluate):
    dates = map(parse_date, ["2021-12-31", "2022-01-01", "2020-01-03", "2020-01-02"])
    assert evaluate(
        calendar.whole_years_between(lit(parse_date("2021-01-01")), "a"),
        "a date",
        *dates,
    ) == [0, 1, 0, -1]


def test_explode_date_range_skips_reversed_and_open_ended_ranges(evaluate):
    start_date = parse_date("2020-02-28")
    end_date = parse_date("2020-02-29")
    date_col = calendar.explode_date_range(lit(start_date), col("a"))
    assert evaluate(date_col, "a date", end_date, parse_date("2020-02-01"), None) == [
        start_date,
        end_date,
    ]


def test_is_in_dates_matches_dates_and_compact_strings(evaluate):
    dates = [parse_date("2020-02-28"), parse_date("2020-02-29")]
    assert evaluate(calendar.is_in_dates("a", dates[1:]), "a date", *dates) == [
        False,
        True,
    ]
    assert evaluate(
        calendar.is_in_dates("a", dates, compact=True),
        "a string",
        "20200229",
        "2020-02-29",
    ) == [True, False]
    assert evaluate(calendar.is_in_dates("a", []), "a date", *dates) == [False, False]


def test_parse_object_requires_exactly_one_json_object(evaluate):
    valid = ["{}", ' {"a": [1]}\n']
    invalid = [
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        '{"a": ',
        "{'a': 1}",
        "[{}]",
        "null",
        "7",
        "",
        None,
    ]
    valid += [
        '{"a": 1, "a": 2}',
        '{"a": [{"b": 1, "b": 2}]}',
        '{"a": %s}' % ("9" * 2000),
    ]
    invalid += ['{"a":1},[]] junk', '{}, "value": {}', '{}, "b": null} junk']
    parsed = evaluate(
        json_values.parse_object(col("a")).isNotNull(), "a string", *valid, *invalid
    )
    assert parsed == [True] * len(valid) + [False] * len(invalid)


def test_parse_objects_accepts_only_arrays_of_objects(evaluate):
    valid = {"[]": 0, ' [{}, {"a": "x"}] ': 2}
    invalid = [
        "[{}, 1]",
        "[{}, null]",
        "[[{}]]",
        "{}",
        "[{}",
        "[{}] []",
        "[{}],[]",
        '["{}"]',
        "null",
        "",
        None,
    ]
    invalid += ['[{"a":1}],[]] junk', '[{}], "b": []']
    sizes = evaluate(
        array_size(json_values.parse_objects("a", "struct<a: int>")),
        "a string",
        *valid,
        *invalid,
    )
    assert sizes == [*valid.values(), *[None] * len(invalid)]


def corrupted_variants(text: str) -> list[str]:
    """Return every truncation of the text, plus copies with each character in turn deleted or replaced."""
    replacements = ["", *'{}[],:"\\ 0\n']
    splits = [(text[:i], text[i + 1 :]) for i in range(len(text))]
    return [prefix for prefix, _ in splits] + [
        prefix + replacement + suffix
        for prefix, suffix in splits
        for replacement in replacements
    ]


def loaded(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return None


def test_corrupted_json_validity_matches_python_parser(evaluate):
    document = '{"a": [10, {"b": "x"}], "c": -1.5e1, "d": null}'
    json_strings = corrupted_variants(document) + corrupted_variants(
        f"[{document}, {{}}]"
    )
    python_values = list(map(loaded, json_strings))
    parsed_as_object = evaluate(
        json_values.parse_object(col("a")).isNotNull(), "a string", *json_strings
    )
    parsed_as_array = evaluate(
        json_values.parse_objects("a", "struct<a: int, c: double>").isNotNull(),
        "a string",
        *json_strings,
    )
    assert dict(zip(json_strings, parsed_as_object)) == {
        text: isinstance(value, dict)
        for text, value in zip(json_strings, python_values)
    }
    assert (
        evaluate(
            json_values.parse_object(col("a"), only=["c"]).isNotNull(),
            "a string",
            *json_strings,
        )
        == parsed_as_object
    )
    assert dict(zip(json_strings, parsed_as_array)) == {
        text: isinstance(value, list)
        and all(isinstance(element, dict) for element in value)
        for text, value in zip(json_strings, python_values)
    }


@pytest.mark.parametrize(
    "read, expected",
    [
        (json_values.as_integer, [7, -7, None, None, None, None, None, None]),
        (json_values.as_integer_or_digits, [7, -7, None, 7, None, None, None, None]),
        (json_values.as_number, [7.0, -7.0, 2.5, None, None, None, None, None]),
        (json_values.as_text, [None, None, None, "007", "-7", None, None, None]),
    ],
)
def test_value_accessors_respect_json_types(evaluate, read, expected):
    json_strings = ["7", "-7", "2.5", '"007"', '"-7"', "true", "[7]", "null"]
    assert evaluate(read(parse_json("a")), "a string", *json_strings) == expected


def test_type_mismatch_nulls_only_the_affected_field(spark):
    fields = {
        "n": Field("n", "int"),
        "text": Field("t"),
        "at": Field("at", "timestamp_ntz"),
    }
    payload = """[
        {"n": 1, "t": "x", "at": "2022-05-01T19:05:00Z"},
        {"n": "1", "t": 5, "at": "soon"},
        {"n": {"n": 2, "t": "inner"}, "t": "y", "N": 3},
        {"n": 4294967296, "t": ["z"], "at": 5}
    ]"""
    records_df = spark.range(1).select(
        explode(json_values.parse_records(lit(payload), fields)).alias("record")
    )
    actual = records_df.select(
        *json_values.record_columns(col("record"), fields)
    ).collect()
    assert actual == [
        (1, "x", parse_datetime("2022-05-01T19:05")),
        (None, None, None),
        (None, "y", None),
        (None, None, None),
    ]
