"""Edge-case tests for column expressions. The malformed strings are synthetic."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from catalake.functions import documents, lists, numbers, text, times
from tests.samples import frame


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, settings):
    """Return a function that asserts an expression's output for each input, with ANSI mode on and off."""
    settings({"spark.sql.ansi.enabled": request.param})

    def assert_outputs(expression, data_type, cases):
        input_df = frame(spark, {"value": data_type}, [(value,) for value, _ in cases])
        results = (
            input_df.select(expression(F.col("value"))).toArrow().column(0).to_pylist()
        )
        assert list(zip((value for value, _ in cases), results, strict=True)) == cases

    return assert_outputs


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def test_timestamps_without_offset_are_parsed_as_utc(check):
    cases = [
        ("2025-01-02T03:04:05Z", utc(2025, 1, 2, 3, 4, 5)),
        ("2025-01-02T03:04:05", utc(2025, 1, 2, 3, 4, 5)),
        ("2025-01-02T03:04:05.25", utc(2025, 1, 2, 3, 4, 5, 250_000)),
        ("2025-01-02T03:04:05.123456789+05:30", utc(2025, 1, 1, 21, 34, 5, 123_456)),
        ("2024-12-31T23:30:00-01:00", utc(2025, 1, 1, 0, 30)),
        ("2024-02-29", utc(2024, 2, 29)),
    ]
    check(times.parse_instant, "string", cases)


def test_invalid_timestamps_parse_to_null(check):
    invalid = [
        None,
        "",
        "n/a",
        "2025",
        "12:00",
        "31/01/2025",
        "2025-13-01",
        "2025-02-30",
        "2025-01-01T25:00:00Z",
    ]
    nearly_valid = [
        " 2025-01-01",
        "2025-01-01\n",
        "2025-1-1",
        "2025-01-01T00:00:00Europe/Rome",
    ]
    check(
        times.parse_instant,
        "string",
        [(value, None) for value in invalid + nearly_valid],
    )


def test_timestamp_truncation_uses_utc_not_session_time_zone(check):
    sunday_night = utc(2025, 3, 2, 23, 59, 59)
    before_epoch = utc(1969, 12, 31, 23, 59, 59, 500_000)
    check(
        times.utc_date,
        "timestamp",
        [(sunday_night, date(2025, 3, 2)), (before_epoch, date(1969, 12, 31))],
    )
    check(times.utc_hour, "timestamp", [(sunday_night, utc(2025, 3, 2, 23))])
    check(
        times.utc_week,
        "timestamp",
        [(sunday_night, date(2025, 2, 24)), (utc(2025, 3, 3), date(2025, 3, 3))],
    )


def test_utc_now_returns_current_utc_time(spark):
    timestamp = spark.range(1).select(times.utc_now()).first()[0]
    assert abs(timestamp.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(
        minutes=10
    )


def test_strip_latex_unwraps_commands_once_and_removes_formulas(check):
    cases = [
        ("A \\textbf{Bold} title $\\mathcal{X}$ x", "A Bold title  x"),
        ("\\a{\\b{nested}}", "\\b{nested}"),
        (" $over\ntwo lines$ costs $5 ", "costs $5"),
        ("\tuntouched\t", "\tuntouched\t"),
    ]
    check(text.strip_latex, "string", cases)


def test_normalize_name_only_trims_spaces_and_lowercases(check):
    check(
        text.normalize_name,
        "string",
        [(" PyThon ", "python"), ("\tÉA b", "\téa b"), (None, None)],
    )


def test_map_by_name_falls_back_to_default(check):
    check(
        lambda name: text.map_by_name(name, {"a": "A"}, name),
        "string",
        [("a", "A"), ("b", "b"), (None, None)],
    )


def test_list_functions_handle_nulls_and_duplicates(check):
    tags = ["b", None, "x:1", "a", "b", "X:2", "x:"]
    check(lists.list_length, "array<string>", [(tags, 7), (None, 0)])
    check(
        lists.sorted_set,
        "array<string>",
        [(["b", None, "😀", "～", "B", "b"], ["B", "b", "～", "😀"])],
    )
    check(
        lambda items: lists.remove_prefixed_elements(items, ["x:", "a"]),
        "array<string>",
        [(tags, ["b", "b", "X:2"])],
    )
    check(
        lambda items: lists.extract_prefixed_values(items, "x:"),
        "array<string>",
        [(tags, ["1", ""]), ([], [])],
    )


def test_ratios_round_half_up_exactly(check):
    check(
        lambda value: numbers.rounded_ratio(value, F.lit(1000), 2),
        "bigint",
        [(1005, 1.01), (285, 0.29), (4, 0.0)],
    )
    check(
        lambda value: numbers.percentage(F.lit(1), value, 1),
        "bigint",
        [(16, 6.3), (3, 33.3), (0, None)],
    )
    check(
        lambda value: numbers.percentage(value, value, 2),
        "bigint",
        [(2**63 - 1, 100.0)],
    )


def test_truncated_ratio_is_exact_beyond_double_precision(check):
    cases = [(11, 2), (-11, -2), (2**62 + 5, 2**60 + 1)]
    check(lambda value: numbers.truncated_ratio(value, F.lit(4)), "bigint", cases)


def test_is_json_object_requires_single_well_formed_object(check):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}', '{"text": "}, {"}']
    invalid = [
        "",
        " ",
        "null",
        "1",
        '"{}"',
        "[]",
        "[{}]",
        "{",
        '{"a": 1',
        "{}{}",
        "{},{}",
        "{} x",
        "{}]",
        "<html>",
    ]
    nonstandard = [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        "{a: 1}",
        '{"a": 01}',
        '{"a": "line\nbreak"}',
    ]
    cases = [(body, True) for body in valid] + [
        (body, False) for body in [None, *invalid, *nonstandard]
    ]
    check(documents.is_json_object, "string", cases)


def test_infers_json_field_types(check):
    types = {
        "null": "null",
        "true": "boolean",
        "1.5": "number",
        '"12"': "string",
        "[1]": "array",
        '{"a":1}': "object",
    }
    cases = [
        (f'{{"a": {value}}}', json_type)
        for value, json_type in (types | {r'"\": {"': "string"}).items()
    ]
    check(
        lambda record: documents.infer_field_types(record)[0]["json_type"],
        "string",
        cases,
    )


def test_has_content_requires_object_with_truthy_value(check):
    falsy = ["null", "0", "0.00", "-0.0", "0e5", "false", '""', "[ ]", "{ }"]
    truthy = [
        "1",
        "0.01",
        "true",
        '"0"',
        '"false"',
        '" "',
        '"\\"\\""',
        "[null]",
        "[[]]",
        '{"a": null}',
    ]
    cases = [
        (f'{{"a\\": 1": null,\n "b" : {value} }}', value in truthy)
        for value in falsy + truthy
    ]
    wide_object = "{" + ",".join(f'"{i}": 0' for i in range(20_000)) + "}"
    check(
        documents.has_content,
        "string",
        [*cases, (wide_object, False), ("{}", False), ("[1]", False), (None, False)],
    )
