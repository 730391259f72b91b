"""Test that streaming output is unaffected by micro-batch boundaries and crashes."""

import pytest

from docktide.jobs.transform import Transform
from docktide.models.next_hour import BikesModel
from docktide.plans import catalog
from docktide.sources.documents import read_file_tree
from docktide.sources.tables import read_landed, read_readings, stream_table
from docktide.streaming import ingestion, monitors, scoring
from tests import builders as b
from tests import messy
from tests.builders import HOUR, NOON
from tests.comparing import assert_rows_equal, rows_of
from tests.crashes import stop_at_move, stop_before_batch_is_logged


def run_with_interruptions(run_stream, data_dir):
    """Stream the messy data in two parts, injecting two crashes while the second is written."""
    tables = messy.generate_tables()
    messy.write_table_slices(tables, data_dir, part=0, parts=2)
    run_stream()
    messy.write_table_slices(tables, data_dir, part=1, parts=2)
    with stop_at_move(3):
        run_stream()
    with stop_before_batch_is_logged():
        run_stream()
    return run_stream()


def test_streaming_forecasts_match_batch_forecasts(
    spark, messy_data, warehouse, tmp_path
):
    scoring.train_live_model(read_readings(spark, messy_data), warehouse)

    def run_stream():
        status_stream = stream_table(spark, str(tmp_path), "status_snapshots")
        return scoring.score_arrivals(status_stream, warehouse).read().drop("day")

    streamed_df = run_with_interruptions(run_stream, tmp_path)
    model = BikesModel.load(spark, warehouse.model_path(scoring.LIVE_MODEL))
    assert_rows_equal(
        streamed_df, scoring.score_files(read_landed(spark, messy_data).status, model)
    )


def test_empty_since_keeps_first_zero_timestamp_across_batches(
    spark, warehouse, tmp_path
):
    hours_and_bikes = [(0, 3), (2, 0), (1, 8), (5, 0)]
    files = [
        b.status([b.status_entry(1, bikes)], NOON + hours * HOUR, file_id=file_id)
        for file_id, (hours, bikes) in enumerate(hours_and_bikes)
    ]
    status_table = b.landed(spark, files).status.toArrow()
    for part in range(2):
        messy.write_table_slices(
            {"status_snapshots": status_table}, tmp_path, part, parts=2
        )
        status_stream = stream_table(
            spark, str(tmp_path), "status_snapshots", files_per_batch=1
        )
        monitor_df = monitors.watch_empty_stations(status_stream, warehouse).read()
    state_df = monitor_df.select("observed_at", "bikes", "empty_since", "stale_count")
    assert rows_of(state_df) == [(NOON + 5 * HOUR, 0, NOON + 2 * HOUR, 1)]


def test_json_run_is_ingested_only_after_all_file_types_arrive(
    spark, warehouse, tmp_path
):
    def run_stream() -> int:
        file_stream = read_file_tree(spark, str(tmp_path), network_id=1, streaming=True)
        ingestion.enrich_arrivals(file_stream, Transform(warehouse))
        return warehouse.history.read().count()

    b.save_as_files(tmp_path, b.run()[:2])
    assert run_stream() == 0
    b.save_as_files(tmp_path, b.run()[2:])
    assert [run_stream(), run_stream()] == [2, 2]
    arrived_files_df = spark.read.parquet(warehouse.table_path("arrived_files"))
    assert (
        rows_of(arrived_files_df.select("status", "info", "weather"))
        == [(None, None, None)] * 3
    )
