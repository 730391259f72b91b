"""Test JSON validation and typed parsing with synthetic payloads, most deliberately malformed."""

import json
import re

import pytest
from pyspark.sql import functions as F

from docktide.functions.strict_json import parse_json, with_typed_json
from docktide.operators.feed_health import station_field_types
from docktide.operators.responses import validate_payloads
from docktide.sources.schemas import DOCUMENT_SCHEMAS, INFO_ENTRY_SCHEMA
from tests.builders import response, responses, table

# HOLDER and ITEMS are placeholders for the outer and inner keys in the path to a feed's array.
EXPECTED_ERRORS = {
    '{"HOLDER": {"ITEMS": [null]}}': None,
    ' \r\n\t{"HOLDER": {"ITEMS": [1]}}\n': None,
    '{"HOLDER": 1, "HOLDER": {"ITEMS": [1]}}': None,
    '{"HOLDER": {"ITEMS": [1]}, "HOLDER": 1}': "HOLDER_not_object",
    "": "not_json",
    " ": "not_json",
    '{"HOLDER": {"ITEMS": [1]}': "not_json",
    '{"HOLDER": {"ITEMS": [1]}} x': "not_json",
    '{"HOLDER": {"ITEMS": [1]}}]': "not_json",
    '{"HOLDER": {"ITEMS": [1]}}, 0': "not_json",
    '{"HOLDER": {"ITEMS": [1]}}, 0]': "not_json",
    '\ufeff{"HOLDER": {"ITEMS": [1]}}': "not_json",
    '{"HOLDER": {"ITEMS": [1,]}}': "not_json",
    '{"HOLDER": {"ITEMS": [NaN]}}': "not_json",
    '{"HOLDER": {"ITEMS": [01]}}': "not_json",
    '{"HOLDER": {"ITEMS": ["a\nb"]}}': "not_json",
    "{'HOLDER': {'ITEMS': [1]}}": "not_json",
    "null": "null_payload",
    '[{"HOLDER": {"ITEMS": [1]}}]': "not_object",
    '"{}"': "not_object",
    '{"Data": {}, "Hourly": {}}': "no_HOLDER",
    '{"HOLDER": null}': "HOLDER_not_object",
    '{"HOLDER": []}': "HOLDER_not_object",
    '{"HOLDER": {}, "ITEMS": [1]}': "no_ITEMS",
    '{"HOLDER": {"ITEMS": null}}': "ITEMS_not_list",
    '{"HOLDER": {"ITEMS": "[1]"}}': "ITEMS_not_list",
    '{"HOLDER": {"ITEMS": {"0": 1}}}': "ITEMS_not_list",
    '{"HOLDER": {"ITEMS": []}}': "EMPTY",
}


def get_validation_errors(spark, rows) -> list:
    return [
        row.fault
        for row in validate_payloads(responses(spark, rows))
        .sort("response_id")
        .collect()
    ]


@pytest.mark.parametrize(
    "kind, holder, items, empty",
    [
        ("status", "data", "stations", "zero_stations"),
        ("weather", "hourly", "time", "zero_hours"),
    ],
)
def test_reports_first_failed_validation_rule(spark, kind, holder, items, empty):
    def render(template):
        replacements = {"HOLDER": holder, "ITEMS": items, "EMPTY": empty}
        return template and re.sub(
            "|".join(replacements), lambda match: replacements[match[0]], template
        )

    rows = [
        response(response_id, kind, body=render(body))
        for response_id, body in enumerate(EXPECTED_ERRORS)
    ]
    assert dict(zip(EXPECTED_ERRORS, get_validation_errors(spark, rows))) == {
        body: render(error) for body, error in EXPECTED_ERRORS.items()
    }


def test_transport_errors_take_precedence_over_payload_validation(spark):
    rows = [
        response(1, "info", http_status=None),
        response(2, "info", http_status=400),
        response(3, "info", http_status=399),
        response(4, "info", body=None),
    ]
    assert get_validation_errors(spark, rows) == [
        "no_answer",
        "http_error",
        None,
        "not_json",
    ]


def test_json_validity_matches_python_for_truncations_and_deletions(spark):
    valid_json = '{"a": [1, -2.5e3, "x\\u00e9\\"", true], "b": {"c": null}}'
    prefixes = [valid_json[:end] for end in range(len(valid_json) + 1)]
    payloads = prefixes + [
        prefix + valid_json[len(prefix) + 1 :] for prefix in prefixes
    ]
    parsed_df, root = parse_json(
        table(spark, "text string", [(t,) for t in payloads]), F.col("text")
    )
    for text, is_invalid in parsed_df.select("text", root.is_absent()).collect():
        if is_invalid:
            pytest.raises(ValueError, json.loads, text)
        else:
            json.loads(text)


def test_type_mismatch_nulls_only_affected_field(spark):
    expected_by_json = {
        '{"station_id": 1, "capacity": "20", "lat": 48, "name": "\\u00e9"}': (
            1,
            None,
            48.0,
            "é",
        ),
        '{"station_id": 1.0, "capacity": 1e1, "lat": 4.5e1, "name": 7}': (
            None,
            None,
            45.0,
            None,
        ),
        '{"station_id": 9223372036854775808, "capacity": -0, "lat": true}': (
            None,
            0,
            None,
            None,
        ),
        '{"Station_id": 1, "capacity": 1, "capacity": 2, "name": ""}': (
            None,
            2,
            None,
            "",
        ),
        "[1]": (None, None, None, None),
    }
    parsed_df, root = parse_json(
        table(spark, "text string", [(t,) for t in expected_by_json]), F.col("text")
    )
    typed_df = parsed_df.select(
        "text", root.read(INFO_ENTRY_SCHEMA).alias("entry")
    ).select("text", "entry.*")
    assert {
        text: tuple(values) for text, *values in typed_df.drop("lon").collect()
    } == expected_by_json


@pytest.mark.parametrize(
    "kind, template",
    [
        (
            "info",
            '{"metadata": <{}>, "data": {"data": {"stations": <[<{}>, {"lon": 2}]>}}}',
        ),
        (
            "info",
            '{"data": {"data": {"stations": [{"capacity": <1>, "lat": <1>, "name": <"">}]}}}',
        ),
        (
            "weather",
            '{"hourly": {"time": [<"a">, "b"], "temperature_2m": [<1>, 2], "time": <[]>}}',
        ),
        (
            "weather",
            '{"hourly": {"time": [<"a">, "b"], "weather_code": [<1>, 2]}, "other": <1>}',
        ),
    ],
)
def test_fast_parser_matches_strict_parser(spark, kind, template):
    """Replace each value in angle brackets, one at a time, with values of every other type."""
    values = [
        "null",
        "true",
        "7",
        "-0",
        "1.5",
        "1.0",
        "1e2",
        "1e999",
        "9" * 30,
        "NaN",
        "'a'",
    ]
    values += [
        '""',
        '"7"',
        '"NaN"',
        '"a\\n7"',
        "[]",
        "[1]",
        '["a"]',
        "{}",
        '{"lat": 1}',
    ]
    payloads = [
        re.sub("[<>]", "", template[: match.start()] + value + template[match.end() :])
        for pattern in ("<[^<>]*>", r"<\[<.*\]>")
        for match in re.finditer(pattern, template)
        for value in values
    ]
    schema = DOCUMENT_SCHEMAS[kind]
    df = table(spark, "text string", [(text,) for text in payloads + values])
    parsed_df, root = parse_json(
        with_typed_json(df, F.col("text"), schema), F.col("text")
    )
    fast_col = F.struct(*schema.names)
    strict_col = F.struct(*(root[field.name].read(field.dataType) for field in schema))
    for text, fast_result, strict_result in parsed_df.select(
        "text", fast_col, strict_col
    ).collect():
        assert fast_result == strict_result, text


def test_schema_drift_detects_integers_by_literal_syntax(spark):
    literals = ["1", "-0", "9" * 45, "1.0", "1e2", f'"{"9" * 45}"']
    entries = ", ".join(f'{{"a.b": null, "a.b": {literal}}}' for literal in literals)
    status_response = response(
        1, "status", body=f'{{"data": {{"stations": [{entries}, null, [1]]}}}}'
    )
    field_types = station_field_types(
        responses(spark, [status_response, status_response])
    ).collect()
    assert {(row.field, row.json_type, row.entry_count) for row in field_types} == {
        ("a.b", "integer", 3),
        ("a.b", "number", 2),
        ("a.b", "string", 1),
    }
