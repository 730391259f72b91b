"""Test that block-partitioned operators match a sequential scan of each key."""

from itertools import groupby
from random import Random

from docktide.functions.paths import stamp_day
from docktide.operators.ordering import collapse_unchanged_periods, with_preceding_max
from tests.builders import table
from tests.comparing import rows_of

SCHEMA = "key bigint, snapshot_id string, value bigint"


def generate_timelines() -> dict[int, list[tuple[str, int]]]:
    """Generate a time series per key, varying the change rate and the number of rows per day."""
    rng = Random(3)
    return {
        key: [
            (f"202610{day:02}T{hour:02}0000Z", int(rng.random() < key / 40) * day % 4)
            for day in range(1, 9)
            for hour in range(rng.choice([0, 1, 2, 6]))
        ]
        for key in range(40)
    }


def build_timeline_table(spark):
    return table(
        spark,
        SCHEMA,
        [(k, *row) for k, rows in generate_timelines().items() for row in rows],
    )


def test_unchanged_periods_span_day_boundaries(spark):
    expected = []
    for key, rows in generate_timelines().items():
        for value, period_rows in groupby(rows, lambda row: row[1]):
            ids = [snapshot_id for snapshot_id, _ in period_rows]
            expected.append((key, value, ids[0], ids[-1], len(ids)))
    assert rows_of(
        collapse_unchanged_periods(build_timeline_table(spark), ["key"], "value")
    ) == sorted(expected)


def test_preceding_max_spans_day_boundaries(spark):
    expected = [
        (key, *row, max((value for _, value in rows[:index]), default=None))
        for key, rows in generate_timelines().items()
        for index, row in enumerate(rows)
    ]
    result_df = with_preceding_max(
        build_timeline_table(spark),
        "before",
        "value",
        ["key"],
        ["snapshot_id"],
        stamp_day("snapshot_id"),
    )
    assert rows_of(result_df) == expected
