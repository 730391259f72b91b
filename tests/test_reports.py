"""Test each report on small inputs against manually calculated results."""

from datetime import UTC, date, datetime

import pytest

from docktide.models import baselines, sensitivity
from docktide.operators import (
    availability,
    feed_health,
    file_checks,
    history_checks,
    runs,
    series,
    stations,
    weather,
)
from docktide.operators.hourly_values import station_hours
from docktide.sources.weather_codes import builtin_codes
from tests import builders as b
from tests.builders import HOUR, NOON
from tests.comparing import rows_of

# NOON (UTC) is 14:00 on a Wednesday in Paris. LONG_DAY is the 25-hour day on which DST ends.
TODAY = NOON.date()
LONG_DAY = date(2026, 10, 25)
LONG_DAY_START = datetime(2026, 10, 24, 22, tzinfo=UTC)


def hours_after_noon(hours: float) -> datetime:
    return NOON + hours * HOUR


def stamp(hours: float) -> str:
    return b.format_stamp(hours_after_noon(hours))


def counts(bikes: dict | list, station_id=1, **overrides) -> list[dict]:
    """Build a station's readings from bike counts indexed by hour offset from noon."""
    hourly_counts = bikes.items() if isinstance(bikes, dict) else enumerate(bikes)
    return [
        b.reading(station_id, hours_after_noon(hour), count, **overrides)
        for hour, count in hourly_counts
    ]


def collect_report_rows(report_df, *columns) -> list[tuple]:
    return rows_of(
        report_df.select(*columns) if columns else report_df.drop("network_id")
    )


@pytest.fixture
def readings(spark):
    return lambda rows: b.readings(spark, rows)


@pytest.fixture
def hours(readings):
    return lambda rows: station_hours(readings(rows))


def test_forward_fill_stops_after_three_hours_or_at_last_reading(hours):
    filled_df = series.forward_fill_gaps(hours(counts({0: 4, 6: 9})))
    assert collect_report_rows(filled_df) == [
        *((1, hours_after_noon(age), 4, age) for age in range(4)),
        (1, hours_after_noon(6), 9, 0),
    ]


def test_missing_hour_ends_stockout_episode(hours):
    episodes_df = series.find_empty_periods(hours(counts({0: 0, 1: 0, 3: 0, 4: 7})))
    assert collect_report_rows(episodes_df) == [
        (1, hours_after_noon(0), hours_after_noon(1), 2, None),
        (1, hours_after_noon(3), hours_after_noon(3), 1, 7),
    ]


def test_unchanged_periods_report_closed_hours_separately(readings):
    rows = counts([3] * 12) + counts([3] * 11, 2) + counts([0] * 12, 3)
    rows += counts([8] * 13, 4, is_renting=0)
    assert collect_report_rows(series.find_unchanged_periods(readings(rows))) == [
        (1, hours_after_noon(0), hours_after_noon(11), 12, 3, 0),
        (4, hours_after_noon(0), hours_after_noon(12), 13, 8, 13),
    ]


def test_lost_pickups_exclude_spikes_and_closed_stations(readings):
    rows = counts({0: 9, 1: 3, 24: 0, 25: 0})
    counts_with_spike = {-24: 127, -23: 1, 0: 5, 1: 3, 24: 0, 25: 0, 26: 0}
    rows += counts(counts_with_spike, 2, num_docks_available=9)
    rows += counts(counts_with_spike, 3, num_docks_available=9, capacity=None)
    rows += counts({0: 19, 1: 0}, 4) + counts({24: 0, 25: 0}, 4, is_installed=0)
    assert collect_report_rows(series.lost_pickups(readings(rows))) == [
        (1, 1, 0, 0, 0, 6.0, 6.0),
        (2, 2, 1, 0, 1, 2.0, 2.0),
        (3, 2, 1, 0, 1, 2.0, 2.0),
    ]


def test_daily_flows_skip_gaps_and_group_by_local_date(hours):
    flows_df = series.compute_daily_flows(
        hours(counts({0: 5, 1: 8, 2: 2, 9: 20, 10: 19}))
    )
    assert collect_report_rows(flows_df) == [
        (1, TODAY, 2, 3, 6, 6),
        (1, date(2026, 8, 20), 1, 0, 1, 1),
    ]


def test_hourly_profiles_separate_weekdays_and_weekends(hours):
    profiles_df = series.compute_hourly_profiles(
        hours(counts({-24: 0, 0: 1, 24: 4, 48: 15, 72: 7}))
    )
    assert collect_report_rows(profiles_df) == [
        (1, False, 14, 4, 5.0, 2.5, 0.25),
        (1, True, 14, 1, 7.0, 7.0, 0.0),
    ]


def test_turnover_buckets_round_negative_temperatures_down(spark, readings):
    rows = counts([4, 0], temperature=-0.5) + counts([1, 3], 2, temperature=-0.5)
    turnover_df = series.aggregate_turnover_by_weather(
        readings(rows), builtin_codes(spark)
    )
    assert collect_report_rows(turnover_df) == [("Couvert", -5, 2, 3.0, 0.5)]


def test_lag_features_offset_by_hours_not_rows(readings):
    features_df = series.build_lag_features(
        readings(counts({-168: 1, -24: 2, -2: 4, 0: 8, 1: 9}))
    )
    assert collect_report_rows(features_df.filter("bikes = 8")) == [
        (1, NOON, 8, None, 2, 1, 6.0, 14, 3, 20.0, 3, 9)
    ]


def test_hourly_network_totals_use_latest_snapshot(readings):
    rows = (
        counts({0: 9}, 3)
        + counts({0.5: 0})
        + counts({0.5: 20}, 2) * 2
        + counts({0.5: 7}, None)
    )
    totals_df = availability.hourly_network_totals(readings(rows))
    assert collect_report_rows(totals_df) == [(NOON, stamp(0.5), 2, 20, 20, 1, 1, 20.0)]


def test_daily_service_counts_25_hours_when_dst_ends(readings):
    bikes = [0, 0, 0, 20, *[5] * 21]
    rows = [
        b.reading(1, LONG_DAY_START + hour * HOUR, count)
        for hour, count in enumerate(bikes)
    ]
    rows.append(b.reading(1, LONG_DAY_START + 24.5 * HOUR, is_renting=None))
    assert collect_report_rows(availability.daily_service(readings(rows))) == [
        (1, LONG_DAY, 25, 1, 3, 1, 0.8)
    ]


def test_unusable_docks_exclude_occupied_and_available_docks(readings):
    rows = counts([5, 9, 30], num_docks_available=5) + counts([5], 2)
    assert collect_report_rows(availability.unusable_docks(readings(rows))) == [
        (1, TODAY, 3, 20, 0, 10, 16 / 60)
    ]


def test_emptiest_stations_break_ties_by_lowest_id(readings):
    rows = counts([0, 5], 3) + counts({0: 0, 0.5: 0}, 2) + counts([0, 0, 1, 1], 4)
    ranked_df = availability.emptiest_stations(
        readings(rows + counts([0] * 9, is_renting=0)), top=2
    )
    assert collect_report_rows(ranked_df) == [(1, 4, 2, 4, 0.5), (2, 2, 1, 1, 1.0)]


def test_grid_cells_round_down_and_skip_placeholder_coordinates(readings):
    rows = counts([5], lat=-0.001, lon=1.0) + counts([10], 2, lat=-0.002, lon=1.001)
    cells_df = availability.cell_occupancy(
        readings(rows + counts([20], 3, lat=0.0, lon=0.0))
    )
    assert collect_report_rows(cells_df) == [(-1, 128, 14, 2, 2, 0.375)]


def test_implausible_readings_are_counted_by_type(readings):
    anomalies = [{"num_docks_available": docks} for docks in (None, -1, 2**63 - 1)]
    anomalies += [{"is_renting": 2}, {"lat": 91.0}]
    rows = [b.reading(n, **overrides) for n, overrides in enumerate(anomalies)] + [
        b.reading(None)
    ]
    report_df = history_checks.implausible_counts(readings(rows + [b.reading(9)] * 3))
    assert collect_report_rows(report_df) == [(TODAY, 9, 1, 1, 1, 1, 1, 1, 2)]


def test_hourly_gaps_are_detected_per_network(readings):
    rows = counts({0: 1, 1: 1, 5: 1}) + counts({3: 1}, network_id=2)
    assert collect_report_rows(history_checks.hourly_gaps(readings(rows))) == [
        (hours_after_noon(2), hours_after_noon(4), 3)
    ]


def test_each_naive_baseline_is_evaluated_only_where_it_has_predictions(hours):
    errors_df = baselines.compute_naive_errors(
        hours(counts({-48: 2, -24: 6, -1: 9, 0: 10, 1: 17})), NOON
    )
    assert collect_report_rows(errors_df) == [
        ("hour_mean", 1, 6.0, 6.0),
        ("last_day", 1, 4.0, 4.0),
        ("last_hour", 2, 4.0, 5.0),
    ]


def test_smoothing_fits_level_and_hourly_seasonal_terms(hours):
    smoothed_df = baselines.seasonal_smoothing(
        hours(counts({0: 4, 1: 12, 24: 2}) + counts([7], 2))
    )
    assert collect_report_rows(smoothed_df) == [
        (1, 3, hours_after_noon(24), 5.0, 9.0, 6.0),
        (2, 1, NOON, 7.0, 7.0, None),
    ]


def test_weather_sensitivity_is_exact_or_null_if_singular(readings):
    # Turnover is 1 + 0.25 * temperature, minus 2 when it rains.
    observations = [(0, 0.0, 3), (3, 8.0, 3), (8, 16.0, 3), (11, 16.0, 61)]
    rows = [
        b.reading(
            1,
            hours_after_noon(hour),
            bikes,
            temperature=temperature,
            weather_code=code,
            network_id=network_id,
        )
        for network_id, num_hours in ((1, 4), (2, 3))
        for hour, (bikes, temperature, code) in enumerate(observations[:num_hours])
    ]
    coefficients_df = sensitivity.fit_weather_coefficients(
        series.compute_hourly_turnover(readings(rows))
    )
    assert rows_of(coefficients_df) == [
        (1, 3, 1.0, 0.25, -2.0),
        (2, 2, None, None, None),
    ]


def test_reverted_description_creates_new_version_but_missing_entry_does_not(spark):
    capacities_by_hour = {0: [20], 1: [], 30: [20], 31: [20, 25], 32: [20]}
    files = [
        b.info([b.info_entry(1, capacity=c) for c in capacities], hours_after_noon(h))
        for h, capacities in capacities_by_hour.items()
    ]
    versions_df = stations.build_description_versions(b.landed(spark, files).info)
    assert collect_report_rows(
        versions_df, "version", "capacity", "valid_from", "last_seen", "valid_to"
    ) == [
        (1, 20, stamp(0), stamp(30), stamp(31)),
        (2, 25, stamp(31), stamp(31), stamp(32)),
        (3, 20, stamp(32), stamp(32), None),
    ]


def test_roster_changes_are_detected_across_empty_files_and_days(spark):
    rosters = {0: [1, 2], 1: [], 50: [2, 3, 3, None], 51: [None]}
    files = [
        b.info([*map(b.info_entry, ids)], hours_after_noon(hour))
        for hour, ids in rosters.items()
    ]
    files.append(b.info([b.info_entry(9)], hours_after_noon(1), file_id=1))
    assert collect_report_rows(
        stations.detect_roster_changes(b.landed(spark, files).info)
    ) == [
        (stamp(50), 1, "removed", stamp(0)),
        (stamp(50), 3, "added", stamp(0)),
        (stamp(51), 2, "removed", stamp(50)),
        (stamp(51), 3, "removed", stamp(50)),
    ]


def test_readings_join_latest_description_as_of_snapshot(spark):
    files = [
        b.status([b.status_entry(1)], hours_after_noon(hour)) for hour in (0, 1, 40)
    ]
    files += [
        b.info([b.info_entry(1, capacity=hour)], hours_after_noon(hour))
        for hour in (1, 41)
    ]
    enriched_df = stations.with_latest_description(*b.landed(spark, files)[:2])
    expected = [(stamp(0), None), (stamp(1), 1), (stamp(40), 1)]
    assert collect_report_rows(enriched_df, "snapshot_id", "capacity") == expected


def test_detects_unmatched_stations_and_duplicate_keys(spark):
    entries = [b.info_entry(2), b.info_entry(3), b.info_entry(3)]
    landed = b.landed(spark, [b.run()[0], b.info(entries, file_id=7)])
    assert collect_report_rows(
        file_checks.find_unmatched_stations(landed.status, landed.info)
    ) == [
        (1, "status_only", 1, stamp(0), stamp(0)),
        (3, "info_only", 1, stamp(0), stamp(0)),
    ]
    assert collect_report_rows(
        file_checks.find_duplicate_keys(landed.info, landed.weather)
    ) == [("info", 7, "3", 2)]


def test_backlog_flags_ready_runs(spark, readings):
    landed = b.landed(
        spark,
        b.run()
        + b.run(hours_after_noon(1))
        + b.run(hours_after_noon(2))[:2]
        + b.run(hours_after_noon(3))[1:],
    )
    backlog_df = runs.find_unprocessed_snapshots(landed, readings([b.reading()]))
    assert collect_report_rows(backlog_df, "snapshot_id", "ready") == [
        (stamp(1), True),
        (stamp(2), False),
    ]


def test_stale_feed_detection_ignores_entry_order(spark):
    base_entries = [b.status_entry(1), b.status_entry(2)]
    entries_by_hour = {
        10: base_entries,
        11: base_entries[::-1],
        12: [],
        13: base_entries * 2,
        14: base_entries[:1],
        15: base_entries,
    }
    status_df = b.landed(
        spark,
        [
            b.status(entries, hours_after_noon(hour))
            for hour, entries in entries_by_hour.items()
        ],
    ).status
    assert collect_report_rows(feed_health.find_stale_periods(status_df)) == [
        (stamp(10), stamp(13), 3)
    ]


def test_landing_delay_uses_first_write_of_each_file(spark):
    files = [
        b.status([], file_id=1),
        b.status([], file_id=2, landed_at=hours_after_noon(9)),
    ]
    status_df = b.landed(
        spark,
        [*files, b.status([], hours_after_noon(1), landed_at=hours_after_noon(4))],
    ).status
    assert collect_report_rows(feed_health.daily_landing_delays(status_df)) == [
        (TODAY, 2, 1, 120.0, 180.0)
    ]


def test_failure_counts_as_recovered_only_after_later_success(spark):
    responses = [b.response(1, "status", http_status=503)] * 2
    responses += [b.response(2, "status"), b.response(3, "status", body="{}")]
    report_df = feed_health.daily_reliability(b.responses(spark, responses))
    assert collect_report_rows(report_df) == [("status", TODAY, 3, 1, 1, 1)]


def test_weather_reports_compare_with_latest_forecast_and_count_codes(spark):
    def build_forecast(hour, temperature, code):
        hourly = {
            "time": ["2026-08-19T20:00"],
            "temperature_2m": [temperature],
            "weather_code": [code],
        }
        return b.weather(hourly, hours_after_noon(hour))

    weather_df = b.landed(
        spark,
        [
            build_forecast(0, 10.0, 3),
            build_forecast(2, 14.0, 7),
            build_forecast(3, 13.0, 7),
        ],
    ).weather
    assert collect_report_rows(weather.compute_revisions_by_lead_time(weather_df)) == [
        (3, 1, 1.0, 0),
        (5, 1, 3.0, 1),
    ]
    frequencies_df = weather.count_weather_codes(weather_df, builtin_codes(spark))
    assert collect_report_rows(frequencies_df) == [(3, "Couvert", 1), (7, None, 2)]
