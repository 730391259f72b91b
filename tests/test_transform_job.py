"""Tests that each snapshot is written to history exactly once from every transform entry point."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from docktide.functions.paths import HOUR_PARTITION_COLUMNS
from docktide.jobs import gates
from docktide.jobs.transform import TransformCall, Transform
from docktide.plans.enrichment import backfill_date_range
from docktide.sources import history
from docktide.sources.documents import read_file_tree
from docktide.sources.outputs import InvalidInputError
from docktide.sources.schemas import TRANSFORM_CALLS_SCHEMA
from docktide.sources.warehouse import WAREHOUSE_SETTING
from tests import builders as b
from tests.builders import HOUR, NOON, STAMP
from tests.comparing import rows_of
from tests.crashes import stop_at_move

DAY = timedelta(days=1)


def bikes_by_snapshot(warehouse) -> list[tuple]:
    grouped = warehouse.history.readings().groupBy("network_id", "snapshot_id")
    return rows_of(grouped.sum("num_bikes_available"))


def test_deduplicates_on_network_and_snapshot_id(spark, warehouse):
    # Stored in another day's partition, so checking only the run's own partition would miss it.
    warehouse.history.load(
        b.readings(spark, [b.reading(at=NOON - DAY, snapshot_id=STAMP)])
    )
    half_past_noon = NOON + HOUR / 2
    writes = b.run() + b.run(half_past_noon) + b.run(network_id=2, file_id=1)
    Transform(warehouse).landed_runs(b.landed(spark, writes))
    expected = [(1, STAMP, 5), (1, b.format_stamp(half_past_noon), 10), (2, STAMP, 10)]
    assert bikes_by_snapshot(warehouse) == expected


def test_restart_leaves_no_duplicate_or_partial_snapshots(spark, warehouse):
    transform = Transform(warehouse)
    run_times = [NOON + offset * HOUR for offset in range(3)]
    warehouse.history.load(b.readings(spark, [b.reading(bikes=10)]))
    landed_df = b.landed(spark, [write for ts in run_times for write in b.run(ts)])
    with stop_at_move(1, of="hour=14"):
        transform.landed_runs(landed_df)
    assert len(bikes_by_snapshot(warehouse)) == 2
    transform.landed_runs(landed_df)
    assert bikes_by_snapshot(warehouse) == [
        (1, b.format_stamp(ts), 10) for ts in run_times
    ]


def test_holds_invalid_runs_and_quarantines_invalid_files(spark, warehouse):
    usable_run = [b.status([b.status_entry(1), None]), *b.run()[1:]]
    bad_time_run = [
        b.status([b.status_entry(1)], NOON + HOUR, "soon"),
        *b.run(NOON + HOUR)[1:],
    ]
    landed_df = b.landed(spark, usable_run + bad_time_run + b.run(NOON + 2 * HOUR)[:1])

    with pytest.raises(InvalidInputError, match="unreadable time"):
        Transform(warehouse, strict=True).landed_runs(landed_df)
    assert not Path(warehouse.root).exists()

    held_df = (
        Transform(warehouse).landed_runs(landed_df).held.select("reason", "missing")
    )
    assert rows_of(held_df) == [("bad_time", ""), ("incomplete", "info,weather")]
    assert rows_of(warehouse.history.readings().select("station_id")) == [(None,), (1,)]
    quarantine_df = spark.read.parquet(warehouse.quarantine_path("files"))
    assert rows_of(quarantine_df.select("fault")) == [
        ("bad_time",),
        ("null_station_id",),
    ]


def test_skips_run_without_stations_until_refetched(spark, warehouse, monkeypatch):
    writes = [b.status([], file_id=1), *b.run()[1:]]
    Transform(warehouse).landed_runs(b.landed(spark, writes))

    with monkeypatch.context() as patch:
        patch.setattr(
            gates, "gate_files", lambda *_: pytest.fail("Files were checked again")
        )
        held_df = Transform(warehouse).landed_runs(b.landed(spark, writes)).held
    assert rows_of(held_df.select("reason")) == [("no_stations",)]

    assert (
        Transform(warehouse)
        .landed_runs(b.landed(spark, writes + b.run()[:1]))
        .held.isEmpty()
    )
    assert bikes_by_snapshot(warehouse) == [(1, STAMP, 10)]


def test_backfill_filters_by_run_stamp_and_partitions_by_local_time(
    spark, warehouse, tmp_path
):
    local_time_status = b.status(
        [b.status_entry(1)], collected_at="2026-08-19T08:00:00-04:00"
    )
    writes = [*b.run(NOON - DAY), local_time_status, *b.run()[1:], *b.run(NOON + DAY)]
    b.save_as_files(tmp_path, writes)
    landed_df = read_file_tree(spark, str(tmp_path), network_id=1)
    for start_day, end_day in [(20, 20), (19, 20)]:
        Transform(warehouse).backfill(
            landed_df, date(2026, 8, start_day), date(2026, 8, end_day)
        )
    assert rows_of(
        warehouse.history.read().select(*HOUR_PARTITION_COLUMNS, "weather_time")
    ) == [
        ("2026", "08", "19", "08", "2026-08-19T14:00"),
        *[("2026", "08", "20", "12", "2026-08-20T14:00")] * 2,
    ]
    with pytest.raises(ValueError, match="after the last day"):
        Transform(warehouse).backfill(landed_df, date(2026, 8, 20), date(2026, 8, 19))


def test_calls_with_explicit_file_paths_report_outcomes(spark, warehouse, tmp_path):
    unstamped = b.status(
        [b.status_entry(1)], NOON, "2026-08-19T15:04:05.6+02:00", path="now"
    )
    store = tmp_path / "a store"
    status, info, weather, manual = b.save_as_files(store, [*b.run(), unstamped])
    # Intentionally truncated JSON.
    (store / "cut").write_text('{"data": [1,')
    (store / "empty").touch()
    paths = [
        status,
        status,
        manual,
        *(str(store / name) for name in ("cut", "empty", "absent")),
    ]

    report_df = Transform(warehouse).files(
        [TransformCall(1, path, info, weather) for path in paths]
    )
    assert [
        row.failure or row.outcome for row in report_df.sort("call_id").collect()
    ] == [
        *["written", "skipped", "written"],
        *["no_stations", "absent_file", "absent_file"],
    ]
    assert bikes_by_snapshot(warehouse) == [(1, STAMP, 10), (1, "20260819T150405Z", 5)]


def test_call_accepts_s3_and_s3a_schemes():
    call = TransformCall(1, "s3://store/a", "s3a://store/b", "s3://store/c")
    assert [call.file("status"), call.file("info")] == [
        (1, "s3a://store/a"),
        (1, "s3a://store/b"),
    ]


def test_snapshot_id_ranges_match_only_candidates_across_many_days(spark):
    df = b.readings(spark, [b.reading(day, NOON + day * DAY) for day in range(300)])
    in_ranges = history.in_snapshot_id_ranges(
        history.compute_snapshot_id_ranges(df.filter("station_id % 2 = 0"))
    )
    assert rows_of(df.filter(in_ranges).select("station_id")) == [
        (n,) for n in range(0, 300, 2)
    ]


def test_quarantines_invalid_files_regardless_of_file_id(spark, warehouse):
    writes = b.run(file_id=10) + [
        b.status([], file_id=5),
        b.status([], file_id=20, path="manual"),
    ]
    for late_writes in (
        [],
        [b.info(None, file_id=1), b.status([], NOON - DAY, file_id=2)],
    ):
        Transform(warehouse).landed_runs(b.landed(spark, writes + late_writes))
    quarantine_df = spark.read.parquet(warehouse.quarantine_path("files"))
    assert rows_of(quarantine_df.select("file_id")) == [(1,), (2,), (5,), (20,)]


def test_held_run_stays_in_report_until_stored(spark, warehouse):
    def transform_and_get_held_runs(writes):
        held_df = Transform(warehouse).landed_runs(b.landed(spark, writes)).held
        return rows_of(held_df.select("snapshot_id", "missing"))

    assert transform_and_get_held_runs(b.run()[:1]) == [(STAMP, "info,weather")]
    assert transform_and_get_held_runs(b.run(NOON + DAY)) == [(STAMP, "info,weather")]
    assert transform_and_get_held_runs(b.run()) == []


def test_transform_prunes_partitions_for_other_days(spark, warehouse):
    warehouse.history.load(b.readings(spark, [b.reading(at=NOON - DAY), b.reading()]))
    root = Path(warehouse.history.root.path)
    old_files = [
        *root.glob("*/*/day=18/*/*.parquet"),
        *root.glob("*/stamp_day=20260818/*.parquet"),
    ]
    assert len(old_files) == 2
    for file in old_files:
        # Intentionally corrupt the file so that any attempt to read it fails.
        file.write_text("not Parquet")
    result = Transform(warehouse).landed_runs(
        b.landed(spark, b.run() + b.run(NOON + HOUR))
    )
    assert rows_of(result.stored.select("hour")) == [("13",)]


def test_externally_written_history_is_cataloged_once(spark, warehouse):
    df = history.with_hour_partitions(
        b.readings(spark, [b.reading(), b.reading(snapshot_id="")])
    )
    df.write.partitionBy(*HOUR_PARTITION_COLUMNS).parquet(warehouse.history.root.path)
    assert Transform(warehouse).landed_runs(b.landed(spark, b.run())).stored.isEmpty()
    snapshots_df = warehouse.history.stored_snapshots(df)
    assert rows_of(snapshots_df) == [(1, ""), (1, STAMP)]
    assert all(history.CATALOG_FOLDER in file for file in snapshots_df.inputFiles())


def test_dry_run_reads_pending_commit_without_moving_files(spark, warehouse):
    with stop_at_move(1, of="cleared.draft"):
        warehouse.history.load(b.readings(spark, [b.reading()]))
    files_before = set(Path(warehouse.root).rglob("*"))
    call = {"call_id": 1, "network_id": 1} | {
        f"{w['kind']}_path": w["path"] for w in b.run()
    }
    calls_df = b.table(spark, TRANSFORM_CALLS_SCHEMA, [call])
    assert (
        Transform(warehouse).decide(calls_df, b.landed(spark, b.run())).first().outcome
        == "skipped"
    )
    assert set(Path(warehouse.root).rglob("*")) == files_before


def test_backfill_returns_only_appended_rows(spark, sample_data, warehouse, set_conf):
    set_conf(WAREHOUSE_SETTING, warehouse.root)
    start_date = date(2026, 10, 24)
    end_date = date(2026, 10, 25)
    assert not backfill_date_range(spark, sample_data, start_date, start_date).isEmpty()
    appended_df = backfill_date_range(spark, sample_data, start_date, end_date)
    assert rows_of(appended_df.selectExpr("left(snapshot_id, 8)").distinct()) == [
        ("20261025",)
    ]
    assert backfill_date_range(spark, sample_data, start_date, end_date).isEmpty()
