"""Tests for table maintenance: snapshot replacement, weather repair, compaction and upserts."""

from pathlib import Path

from docktide.jobs import current_state, maintenance
from docktide.jobs.transform import Transform
from docktide.operators.weather import WEATHER_COLUMNS
from docktide.plans.history import compact_processed_table, preview_processed_rows
from docktide.sources.history import with_hour_partitions
from docktide.sources.schemas import READINGS_SCHEMA
from docktide.sources.tables import read_codes, read_landed
from docktide.sources.warehouse import WAREHOUSE_SETTING
from tests import builders as b
from tests import messy
from tests.builders import HOUR, NOON, STAMP
from tests.comparing import assert_matches_sql, rows_of
from tests.crashes import stop_at_move

NO_WEATHER = dict.fromkeys(WEATHER_COLUMNS)


def list_hour_files(history, hour) -> list[Path]:
    return list(
        Path(history.root.path).glob(f"year=*/month=*/day=*/hour={hour}/*.parquet")
    )


def test_replace_overwrites_only_refetched_snapshots_and_recovers_from_crash(
    spark, warehouse
):
    history = warehouse.history
    existing_rows = [
        b.reading(),
        b.reading(),
        b.reading(network_id=2),
        b.reading(at=NOON + HOUR),
    ]
    history.load(b.readings(spark, existing_rows))
    files_before = list_hour_files(history, 13)
    shifted_run = [
        b.status([b.status_entry(1, 9)], collected_at="2026-08-19T14:00+02:00"),
        *b.run()[1:],
    ]
    empty_run = [b.status([], NOON + HOUR), *b.run(NOON + HOUR)[1:]]
    landed = b.landed(spark, shifted_run + empty_run + b.run(NOON + 5 * HOUR))

    with stop_at_move(4):
        maintenance.replace_snapshots(landed, Transform(warehouse))
    assert rows_of(maintenance.replace_snapshots(landed, Transform(warehouse))) == [
        (1, STAMP)
    ]
    result_df = history.read().select("network_id", "hour", "num_bikes_available")
    assert rows_of(result_df) == [(1, "13", 5), (1, "14", 9), (2, "12", 5)]
    assert list_hour_files(history, 13) == files_before


def test_weather_repair_does_not_fill_from_imputed_rows(spark, warehouse):
    history = warehouse.history
    gaps = [b.reading(at=NOON + hours * HOUR, **NO_WEATHER) for hours in (-1, 3, 4)]
    history.load(
        b.readings(spark, [b.reading(), *gaps, b.reading(network_id=2, **NO_WEATHER)])
    )
    files_before = list_hour_files(history, 12)
    for _ in range(2):
        maintenance.repair_weather(history)
        assert rows_of(history.read().select("hour", "temperature", "donor_hour")) == [
            ("11", None, None),
            ("12", None, None),
            ("12", 20.0, None),
            ("15", 20.0, NOON),
            ("16", None, None),
        ]
    assert list_hour_files(history, 12) == files_before


def test_in_place_compaction_recovers_from_crash_without_data_loss(spark, warehouse):
    history = warehouse.history
    next_day_row = b.reading(at=NOON + 23 * HOUR)
    for rows in (
        [b.reading(None), b.reading(1)],
        [b.reading(None), b.reading(1, name="")],
    ):
        history.append(with_hour_partitions(b.readings(spark, [*rows, next_day_row])))
    with stop_at_move(3):
        maintenance.compact_days(history, NOON.date(), NOON.date())
    maintenance.compact_days(history, NOON.date(), NOON.date())
    assert rows_of(history.read().groupBy("day").count()) == [("19", 3), ("20", 2)]
    assert len(list_hour_files(history, 12)) == 1


def test_compaction_supports_same_source_and_target(spark, warehouse, set_conf):
    set_conf(WAREHOUSE_SETTING, warehouse.root)
    warehouse.history.load(b.readings(spark, [b.reading(), b.reading(), b.reading(2)]))
    for rows_before in (3, 2):
        report_df = compact_processed_table(spark, warehouse.root)
        assert rows_of(report_df.select("rows_before", "rows_after")) == [
            (rows_before, 2)
        ]


def test_read_days_prunes_other_partitions(spark, warehouse):
    history = warehouse.history
    history.load(b.readings(spark, [b.reading(), b.reading(at=NOON + 23 * HOUR)]))
    (input_file,) = history.read_days(NOON.date(), NOON.date()).inputFiles()
    assert "day=19/hour=12" in input_file


def test_weather_upsert_is_order_independent_and_idempotent(
    spark, messy_data, warehouse
):
    forecasts_df = read_landed(spark, messy_data).weather
    codes_df = read_codes(spark, messy_data)
    for batch_filter in ("file_id % 3 = 1", "file_id % 3 != 1", "file_id < 60"):
        table = current_state.merge_hourly_weather(
            forecasts_df.filter(batch_filter), codes_df, warehouse
        )
    assert_matches_sql(table.read().drop("day"), "upsert_hourly_weather", messy_data)


def test_preview_returns_stored_rows_without_truncating_values(spark, tmp_path):
    readings = b.arrow_table(
        READINGS_SCHEMA, [b.reading(None), b.reading(1, name=" long\n" * 500)] * 6
    )
    messy.write_table_slices({"processed_readings": readings}, tmp_path)
    assert preview_processed_rows(spark, str(tmp_path)).count() == 10
    assert rows_of(preview_processed_rows(spark, str(tmp_path), rows=99)) == rows_of(
        readings
    )
