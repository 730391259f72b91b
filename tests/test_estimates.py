"""Test that sketch-based estimates stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from docktide.operators.availability import (
    active_station_totals,
    daily_station_sketches,
)
from docktide.plans import availability
from tests.comparing import rows_of, run_statement

EXACT_STATION_COUNTS_SQL = """
    SELECT network_id, day, count(*), count(DISTINCT station)
    FROM (SELECT *, (network_id, station_id) AS station, hour_match::DATE AS day
          FROM processed_readings WHERE station_id IS NOT NULL AND is_renting = 1)
    GROUP BY CUBE (network_id, day)
"""


def test_active_station_estimates_are_within_tolerance(spark, messy_data):
    estimated = rows_of(availability.approx_active_stations(spark, messy_data))
    exact = rows_of(run_statement(messy_data, EXACT_STATION_COUNTS_SQL))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.05
    )


def test_high_cardinality_sketches_merge_without_double_counting(spark):
    readings_df = spark.range(300_000).selectExpr(
        "id % 2 AS network_id",
        "id DIV 2 % 50000 AS station_id",
        "timestamp_seconds(id) AS hour_match",
        "1 AS is_renting",
    )
    totals_df = active_station_totals(daily_station_sketches(readings_df))
    grand_total = totals_df.where("network_id IS NULL AND day IS NULL").first()
    assert grand_total.station_estimate == pytest.approx(100_000, rel=0.03)


@pytest.mark.parametrize("data", ["sample_data", "messy_data"])
def test_occupancy_quantiles_are_within_rank_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    readings_pdf = pd.read_parquet(f"{data_dir}/processed_readings.parquet")
    bikes = readings_pdf.num_bikes_available
    docks = readings_pdf.num_docks_available
    occupancy = (bikes / (bikes + docks))[(bikes >= 0) & (docks >= 0)].dropna()
    groups = occupancy.groupby(
        [readings_pdf.network_id, readings_pdf.weather_description.fillna("")]
    )

    estimates = rows_of(availability.approx_occupancy_quantiles(spark, data_dir))
    assert len(estimates) == groups.ngroups
    for network_id, weather, count, *quantiles in estimates:
        sorted_values = np.sort(groups.get_group((network_id, weather or "")))
        assert count == len(sorted_values)
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            ranks = np.flatnonzero(sorted_values == value) + 1
            assert np.abs(ranks - probability * count).min() <= 0.01 * count + 1
