"""Tests for run timestamp parsing, forecast time labels and path helpers."""

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from docktide.functions import clock, paths
from tests.builders import table

SESSION_ZONES = ["UTC", "Europe/Paris", "America/New_York", "Asia/Kolkata"]

VALID_TIMESTAMPS = [
    "2026-10-24",
    "2026-10-24 14:05",
    "2026-10-24T14:05Z",
    "2026-10-24T14:05-00:30",
    "2026-10-24T14:00:00+02:00",
    "2026-10-24T14:00:07.5",
    "2026-10-24T14:00:07.000+18:00",
    "2026-10-24T23:59:59.999999-18:00",
    "2026-03-29T02:30:00",
    "2026-03-08T02:30:00",
    "2024-02-29T00:00",
    "1969-12-31T23:59:59.25",
]

INVALID_TIMESTAMPS = [
    *[None, "", "now", "2026", "20261024", "2026-1-4", "2026-02-29", "0000-01-01"],
    *[
        " 2026-10-24",
        "2026-10-24\n",
        "2026-10-24Z",
        "2026-10-24T14",
        "2026-10-24t14:00",
    ],
    *["2026-10-24T24:00", "2026-10-24T14:00:60", "2026-10-24T14:00:00.1234567"],
    *[
        "2026-10-24T14:00+0200",
        "2026-10-24T14:00+18:01",
        "2026-10-24T14:00 UTC",
        "２０２６-10-24",
    ],
]


def evaluate(spark, values, *columns, data_type="string") -> list[tuple]:
    df = table(spark, f"value {data_type}", [(value,) for value in values])
    result_df = df.select(
        [column.alias(f"c{index}") for index, column in enumerate(columns)]
    )
    return list(zip(*result_df.toArrow().to_pydict().values()))


def time_parsing_columns():
    functions = (clock.instant, clock.normalized, clock.stamp, clock.offset_minutes)
    return [
        clock.is_valid_timestamp("value"),
        *(function("value") for function in functions),
    ]


@pytest.mark.parametrize("zone", SESSION_ZONES)
def test_timestamp_parsing_matches_python_in_any_session_timezone(
    spark, set_conf, zone
):
    set_conf("spark.sql.session.timeZone", zone)
    expected = [
        (
            True,
            dt.replace(tzinfo=dt.tzinfo or UTC),
            dt.isoformat(),
            f"{dt:%Y%m%dT%H%M%S}Z",
            dt.utcoffset() // timedelta(minutes=1) if dt.tzinfo else None,
        )
        for dt in map(datetime.fromisoformat, VALID_TIMESTAMPS)
    ]
    assert evaluate(spark, VALID_TIMESTAMPS, *time_parsing_columns()) == expected


def test_invalid_timestamps_return_null(spark):
    assert set(evaluate(spark, INVALID_TIMESTAMPS, *time_parsing_columns())) == {
        (False, *[None] * 4)
    }


def test_naive_zone_applies_only_without_an_offset(spark):
    timestamps = ["2026-08-19T14:00", "2026-08-19T14:00Z"]
    instants = evaluate(spark, timestamps, clock.instant("value", "Europe/Paris"))
    assert [instant.astimezone(UTC).hour for (instant,) in instants] == [12, 14]


@pytest.mark.parametrize("zone", SESSION_ZONES)
def test_parses_forecast_labels_across_dst_transitions(spark, set_conf, zone):
    set_conf("spark.sql.session.timeZone", zone)
    expected_utc_hours = {
        "2026-10-25T01:59": "2026-10-24T23:00:00",
        "2026-10-25T02:30": "2026-10-25T00:00:00",
        "2026-10-25T03:00": "2026-10-25T02:00:00",
        "2026-03-29T01:00": "2026-03-29T00:00:00",
        "2026-03-29T02:00": "2026-03-29T01:00:00",
        "2026-03-29T03:00": "2026-03-29T01:00:00",
        "2026-03-29 03:00": None,
        "2026-03-29T03:00:00": None,
        "2026-02-30T03:00": None,
    }
    actual = evaluate(
        spark, expected_utc_hours, clock.format_local_time(clock.label_hour("value"))
    )
    assert [hour for (hour,) in actual] == list(expected_utc_hours.values())


def test_local_date_parts_match_python(spark):
    timestamps = [
        datetime(2026, 10, 23, 20, tzinfo=UTC) + timedelta(hours=n) for n in range(60)
    ]
    extractors = (clock.date_in, clock.hour_in, clock.weekday_in, clock.is_weekend_in)
    columns = [extractor("value", clock.LOCAL_ZONE) for extractor in extractors]
    local_times = [
        timestamp.astimezone(ZoneInfo(clock.LOCAL_ZONE)) for timestamp in timestamps
    ]
    assert evaluate(spark, timestamps, *columns, data_type="timestamp") == [
        (dt.date(), dt.hour, dt.isoweekday(), dt.isoweekday() > 5) for dt in local_times
    ]


def test_extracts_first_timestamp_from_path(spark):
    expected_by_path = {
        "raw/snapshot_20261024T140000Z.json": "20261024T140000Z",
        "snapshot_99999999T999999Z.json.d/snapshot_20261024T140000Z.json": "99999999T999999Z",
        "snapshot_20261024T140000Zxjson": None,
        "status.json": None,
    }
    actual = evaluate(spark, expected_by_path, paths.extract_path_timestamp("value"))
    assert [timestamp for (timestamp,) in actual] == list(expected_by_path.values())


def test_object_keys_and_partition_paths_ignore_utc_offset(spark):
    key = paths.object_key(F.lit("info"), clock.stamp("value"))
    partition_path = paths.folder_path(paths.run_time_partition_values("value"))
    expected_partition = "year=2026/month=08/day=09/hour=00"
    actual = evaluate(
        spark, ["2026-08-09T00:00+02:00", "2026-08-09"], key, partition_path
    )
    assert set(actual) == {
        (
            f"raw/info/{expected_partition}/snapshot_20260809T000000Z.json",
            expected_partition,
        )
    }


def test_object_store_scheme_is_normalized(spark):
    actual = evaluate(spark, ["s3://b/k", "s3a://b/k"], paths.hadoop_path("value"))
    assert set(actual) == {("s3a://b/k",)}
