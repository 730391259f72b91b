"""Test that hourly station aggregation is consistent across ID formats and count ranges."""

from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from docktide.operators.hourly_values import station_hours
from tests import builders as b
from tests.builders import HOUR
from tests.comparing import rows_of

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
STAMPS = [
    "00000000T000000Z",
    "20261024T235959Z",
    "20261025T000000Z",
    "99999999T999999Z",
]
COUNTS = [None, -1, 0, 1, 30, 2**16 - 1]


@pytest.mark.parametrize(
    "ids, counts",
    [
        (STAMPS, COUNTS),
        (STAMPS, [*COUNTS, 2**16]),
        ([*STAMPS, "20261025T000000Z\n"], COUNTS),
        ([*STAMPS, "", "manual"], [*COUNTS, 2**63 - 1]),
    ],
)
def test_selects_max_valid_count_from_latest_snapshot(spark, ids, counts):
    rng = Random(6)
    rows = [
        b.reading(
            rng.choice([None, -1, 2**62]),
            EPOCH + rng.randrange(-40, 40) * HOUR,
            snapshot_id=rng.choice(ids),
            num_bikes_available=rng.choice(counts),
            capacity=rng.randrange(9),
        )
        for _ in range(800)
    ]
    rows_by_station_hour = {}
    for row in rows:
        if row["station_id"] is not None and row["num_bikes_available"] not in (
            None,
            -1,
        ):
            rows_by_station_hour.setdefault(
                (row["station_id"], row["hour_match"]), []
            ).append(row)
    expected = [
        (
            *key,
            max((row["snapshot_id"], row["num_bikes_available"]) for row in group)[1],
            max(row["capacity"] for row in group),
        )
        for key, group in rows_by_station_hour.items()
    ]
    hourly_df = station_hours(b.readings(spark, rows), size=F.col("capacity"))
    assert rows_of(
        hourly_df.select("station_id", "hour_match", "bikes", "size")
    ) == sorted(expected)


def test_station_hours_is_lazily_evaluated(spark):
    error_col = F.raise_error("A row was read").cast("string")
    assert station_hours(
        b.readings(spark, [b.reading()]).withColumn("snapshot_id", error_col)
    ).columns
