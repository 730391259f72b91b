"""Test joining readings to station and weather data, using runs small enough to verify by hand."""

from datetime import UTC, datetime

import pytest

from docktide.operators import flatten
from docktide.operators.enrich import JoinOptions, enrich_landed, join_coverage
from docktide.sources import schemas
from docktide.sources.tables import union_all
from docktide.sources.weather_codes import builtin_codes
from tests import builders as b
from tests.builders import HOUR, NOON
from tests.comparing import assert_rows_equal, rows_of


def enrich(spark, files, **join_options):
    return enrich_landed(
        b.landed(spark, files), builtin_codes(spark), JoinOptions(**join_options)
    )


def test_returns_one_row_per_status_entry(spark):
    files = [
        b.status([b.status_entry(1), b.status_entry(3)]),
        b.info([b.info_entry(1), b.info_entry(4)]),
        b.weather(),
    ]
    null_station_info = dict.fromkeys(flatten.DESCRIPTION_COLUMNS)
    expected = [
        b.reading(1, temperature=14.0),
        b.reading(3, temperature=14.0, **null_station_info),
    ]
    enriched_df = enrich(spark, files).select(schemas.READINGS_SCHEMA.names)
    assert enriched_df.dtypes == b.readings(spark, []).dtypes
    assert_rows_equal(enriched_df, b.readings(spark, expected))


@pytest.mark.parametrize(
    "collected_at, matching, label_hour",
    [
        ("2026-08-19T14:34:00+02:00", {}, 14),
        ("2026-08-19T14:34:00+02:00", {"weather_zone": "UTC"}, 12),
        ("2026-08-19T14:34:00", {}, 16),
        ("2026-08-19T14:34:00", {"naive_zone": "Europe/Paris"}, 14),
        ("2026-08-19T22:30:00Z", {}, None),
    ],
)
def test_timezones_determine_joined_forecast_hour(
    spark, collected_at, matching, label_hour
):
    files = [b.status([b.status_entry(1)], collected_at=collected_at), *b.run()[1:]]
    assert [row.temperature for row in enrich(spark, files, **matching).collect()] == [
        label_hour
    ]


@pytest.mark.parametrize(
    "zone, days",
    [("Europe/Paris", [(3, 28), (10, 24)]), ("Australia/Adelaide", [(4, 4), (10, 3)])],
)
def test_finds_all_matching_forecasts_across_dst_transitions(spark, zone, days):
    start_times = [datetime(2026, *day, tzinfo=UTC) for day in days]
    hours = [start + offset * HOUR for start in start_times for offset in range(48)]
    labels = [
        f"{hour:%Y-%m-%dT%H}:{minute}"
        for hour in hours
        for minute in ("00", "30", "59")
    ]
    hourly_forecast = {"time": labels, "temperature_2m": [], "weather_code": []}
    schema = schemas.struct(
        hour_match=schemas.INSTANT, hourly=schemas.HOURLY_FORECAST_SCHEMA
    )
    runs_df = b.table(spark, schema, [(hour, hourly_forecast) for hour in hours])

    exploded_df = flatten.explode_forecast_hours(
        runs_df.withColumnRenamed("hour_match", "run"), ["run"], zone
    )
    assert_rows_equal(
        flatten.with_matching_forecast(runs_df, zone)
        .select("hour_match", "weather_time")
        .dropna(),
        exploded_df.filter("hour_match = run").select("hour_match", "weather_time"),
    )


def test_duplicate_join_keys_fan_out_unless_disabled(spark):
    hourly_forecast = {
        "time": ["2026-08-19T14:00"] * 2,
        "temperature_2m": [1.0],
        "weather_code": [3, 42],
    }
    files = [
        b.status([b.status_entry(1)]),
        b.info([b.info_entry(1, name="first"), b.info_entry(1, name=None)]),
        b.weather(hourly_forecast),
    ]
    columns = ["name", "temperature", "weather_code", "weather_description"]
    assert rows_of(enrich(spark, files).select(columns)) == [
        (None, None, 42, None),
        (None, 1.0, 3, "Couvert"),
        ("first", None, 42, None),
        ("first", 1.0, 3, "Couvert"),
    ]
    assert rows_of(enrich(spark, files, fan_out=False).select(columns)) == [
        (None, None, 42, None)
    ]


def test_join_coverage_distinguishes_unmatched_stations_from_null_coordinates(spark):
    files = [
        b.status([b.status_entry(1), b.status_entry(None), None]),
        b.info([b.info_entry(1, lat=None), b.info_entry(None)]),
        b.weather(b.forecast_lists() | {"weather_code": None}),
    ]
    (report,) = join_coverage(enrich(spark, files)).collect()
    assert (report.row_count, report.null_lat_rows, report.no_station_rows) == (3, 3, 2)
    assert report.no_weather_rows == 3


def test_batch_enrichment_matches_per_run_enrichment(spark):
    next_hour = NOON + HOUR
    runs = [
        b.run(),
        [
            b.status([b.status_entry(1)], next_hour),
            b.info([], next_hour),
            b.weather(at=next_hour),
        ],
        b.run(bikes=9, network_id=2, file_id=1),
    ]
    batch_df = enrich(spark, [file for files in runs for file in files])
    assert_rows_equal(batch_df, union_all(enrich(spark, files) for files in runs))
