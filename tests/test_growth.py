"""Test that shuffles, writes and per-task memory scale as the history table grows."""

import io
import re
from contextlib import redirect_stdout
from pathlib import Path
from threading import Lock

import pytest

from docktide import partitioning, session
from docktide.jobs import maintenance
from docktide.jobs.transform import Transform
from docktide.models import intervals, next_hour
from docktide.models.profiles import fit_profiles
from docktide.models.regression import NormalEquations
from docktide.operators.series import build_lag_features
from docktide.operators.weather import WEATHER_COLUMNS
from docktide.plans import catalog
from docktide.plans.forecasting import CUTOFF
from docktide.sources.history import History
from docktide.sources.schemas import (
    READINGS_SCHEMA,
    SNAPSHOT_SCHEMAS,
    TRANSFORM_CALLS_SCHEMA,
    WEATHER_CODES_SCHEMA,
)
from docktide.sources.tables import read_readings
from docktide.sources.warehouse import WAREHOUSE_SETTING
from tests import builders as b
from tests import messy
from tests.builders import HOUR, NOON
from tests.comparing import rows_of

_stdout_lock = Lock()


def get_query_plan(df) -> str:
    with _stdout_lock, redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange", plan))


def get_fixed_shuffle_sizes(plan: str) -> list[int]:
    """Return the partition counts of shuffles that AQE will not coalesce."""
    return [*map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan))]


def moves_only_profiles(plan: str) -> bool:
    above_first_scan, _ = plan.split("FileScan", maxsplit=1)
    return "SortMergeJoin" in above_first_scan and count_shuffles(above_first_scan) == 0


def file_count(history, hour) -> int:
    return len([*Path(history.root.path).glob(f"year=*/*/*/hour={hour}/*.parquet")])


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 20)


@pytest.fixture(scope="module")
def hundred_readings(tmp_path_factory):
    rows = [
        b.reading(station, CUTOFF + hour * HOUR, (station + hour) % 4)
        for station in range(10)
        for hour in range(-7, 3)
    ]
    data_dir = tmp_path_factory.mktemp("hundred")
    messy.write_table_slices(
        {"processed_readings": b.arrow_table(READINGS_SCHEMA, rows)}, data_dir
    )
    return str(data_dir)


@pytest.fixture
def no_broadcasts(set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def writes(monkeypatch):
    """Record the query plan and row count of each write to a history table."""
    recorded_writes = []
    original_to_files = History._to_files

    def spy_to_files(history, df):
        recorded_writes.append((get_query_plan(df), df.count()))
        return original_to_files(history, df)

    monkeypatch.setattr(History, "_to_files", spy_to_files)
    return recorded_writes


def test_compaction_shuffles_once_and_splits_skewed_partition(
    spark, warehouse, writes, small_tasks
):
    rows = [b.reading(None, NOON + minute * HOUR / 60) for minute in (*range(30), 60)]
    duplicated_df = b.readings(spark, rows * 2)
    maintenance.compact_into(duplicated_df, warehouse.history)
    assert [count_shuffles(plan) for plan, _ in writes] == [1]
    assert rows_of(warehouse.history.readings()) == rows_of(duplicated_df.distinct())
    assert [file_count(warehouse.history, hour) for hour in (12, 13)] == [3, 1]


def test_repair_shuffles_only_rows_missing_weather(spark, warehouse, writes):
    no_weather_row = b.reading(9, **dict.fromkeys(WEATHER_COLUMNS))
    warehouse.history.load(
        b.readings(spark, [*map(b.reading, range(5)), no_weather_row, no_weather_row])
    )
    writes.clear()
    maintenance.repair_weather(warehouse.history)
    assert sorted((count_shuffles(plan) > 0, count) for plan, count in writes) == [
        (False, 5),
        (True, 2),
    ]
    repaired_df = warehouse.history.read().select("temperature", "donor_hour")
    assert rows_of(repaired_df) == [(20.0, None)] * 5 + [(20.0, NOON)] * 2


def test_semi_join_prefilters_before_shuffle_and_returns_exact_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(session, "BROADCAST_ROWS", 1)
    df = b.table(
        spark, "id bigint, body string", [(n, "text") for n in (None, *range(500))]
    )
    matched_df = session.semi_join_on_keys(
        df, b.table(spark, "id bigint", [(None,), (3,), (3,), (700,)])
    )
    assert re.search(
        r"\bExchange.*\n.*BroadcastHashJoin.*LeftSemi", get_query_plan(matched_df)
    )
    assert rows_of(matched_df) == [(None, "text"), (3, "text")]


def test_load_sorts_by_station_before_shuffle(spark, warehouse, writes):
    readings_df = b.readings(
        spark, [b.reading(n, NOON + k * HOUR) for k in range(8) for n in (1, 1, 2)]
    )
    warehouse.history.load(readings_df)
    ((plan, _),) = writes
    _, below_shuffle = re.split(r"\bExchange", plan)
    assert re.search(r"Sort \[network_id[^,]*, station_id", below_shuffle)
    assert rows_of(warehouse.history.readings()) == rows_of(readings_df)
    assert {file_count(warehouse.history, hour) for hour in range(12, 20)} == {1}


def test_backtest_fits_profiles_without_shuffle(spark, hundred_readings, small_tasks):
    initial_tables = spark.catalog.listTables()
    timeline_df = next_hour.build_station_timeline(
        read_readings(spark, hundred_readings)
    )
    profiles_df = fit_profiles(
        timeline_df.filter(timeline_df.hour_match < CUTOFF), next_hour.MEASURES
    )
    assert count_shuffles(get_query_plan(profiles_df)) == 0
    assert rows_of(profiles_df.select("of_station.bikes_count")) == [(7,)] * 10
    assert spark.catalog.listTables() == initial_tables


def test_transform_returns_only_its_own_rows_without_join(
    spark, warehouse, set_conf, tmp_path
):
    set_conf(WAREHOUSE_SETTING, warehouse.root)
    for bikes, run_time in [(3, NOON), (4, NOON + HOUR / 2)]:
        files = {file["kind"]: file for file in b.run(run_time, bikes)}
        input_paths = {f"{kind}_path": file["path"] for kind, file in files.items()}
        tables = {
            "transform_calls": (
                TRANSFORM_CALLS_SCHEMA,
                [input_paths | {"call_id": 7, "network_id": 1}],
            ),
            "processed_readings": (READINGS_SCHEMA, [b.reading(network_id=2)]),
            "weather_codes": (WEATHER_CODES_SCHEMA, [{"weather_code": 3}]),
            **{
                f"{kind}_snapshots": (SNAPSHOT_SCHEMAS[kind], [file])
                for kind, file in files.items()
            },
        }
        data_dir = tmp_path / str(bikes)
        data_dir.mkdir()
        messy.write_table_slices(
            {name: b.arrow_table(*table) for name, table in tables.items()}, data_dir
        )
        written_df = catalog()["transform_given_paths"](spark, str(data_dir))
        assert not re.search("Join|Exchange", get_query_plan(written_df))
        assert (
            rows_of(written_df.select("call_id", "num_bikes_available"))
            == [(7, bikes)] * 2
        )


def test_network_totals_scale_partitions_with_row_count(
    spark, hundred_readings, small_tasks
):
    totals_df = catalog()["network_hourly_availability"](spark, hundred_readings)
    assert get_fixed_shuffle_sizes(get_query_plan(totals_df)) == [
        5
    ] and "Join" not in get_query_plan(totals_df)
    assert rows_of(totals_df.select("station_count")) == [(10,)] * 10


def test_intervals_reuse_timeline_files_and_compute_quantiles_once(
    spark, hundred_readings
):
    timeline_df = next_hour.build_station_timeline(
        read_readings(spark, hundred_readings)
    )
    forecasts_df = intervals.forecast_with_intervals(
        timeline_df, CUTOFF, calibration=2 * HOUR
    )
    assert set(forecasts_df.inputFiles()) == set(timeline_df.inputFiles())
    assert "percentile_approx" not in get_query_plan(forecasts_df)


def test_stockout_prediction_shuffles_only_profiles(
    spark, hundred_readings, no_broadcasts
):
    assert moves_only_profiles(
        get_query_plan(catalog()["predict_stockout_risk"](spark, hundred_readings))
    )


def test_saved_model_inference_shuffles_only_profiles(
    spark, hundred_readings, no_broadcasts
):
    forecasts_df = catalog()["forecast_bikes_next_hour"](spark, hundred_readings)
    assert moves_only_profiles(get_query_plan(forecasts_df))


def test_initial_training_shuffles_only_profiles(
    spark, hundred_readings, no_broadcasts, monkeypatch
):
    plans, build_equations = [], NormalEquations.of

    def spy_build_equations(df, *columns):
        plans.append(get_query_plan(df))
        return build_equations(df, *columns)

    monkeypatch.setattr(NormalEquations, "of", spy_build_equations)
    assert catalog()["forecast_coming_hour"](spark, hundred_readings).count() == 10
    assert [*map(moves_only_profiles, plans)] == [True]


def test_lag_features_scale_partitions_with_row_count(
    spark, hundred_readings, small_tasks
):
    assert get_fixed_shuffle_sizes(
        get_query_plan(build_lag_features(read_readings(spark, hundred_readings)))
    ) == [5]


def test_readings_use_small_input_splits_regardless_of_session_config(
    spark, set_conf, tmp_path
):
    set_conf("spark.sql.files.maxPartitionBytes", "128m")
    set_conf("spark.sql.files.minPartitionNum", "1")
    source_df = spark.range(800_000, numPartitions=4).selectExpr(
        "xxhash64(id) AS station_id"
    )
    source_df.write.parquet(str(tmp_path / "processed_readings.parquet"))
    readings_df = read_readings(spark, str(tmp_path))
    partition_sizes_df = (
        readings_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert rows_of(partition_sizes_df.select("count")) == [(200_000,)] * 4
    assert readings_df.sparkSession is spark
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "128m"


def test_hourly_series_uses_one_shuffle_sized_by_row_count(
    spark, hundred_readings, small_tasks
):
    plan = get_query_plan(catalog()["hourly_station_series"](spark, hundred_readings))
    assert (count_shuffles(plan), get_fixed_shuffle_sizes(plan)) == (1, [5])


def test_smoothing_uses_one_shuffle_sized_by_row_count(
    spark, hundred_readings, small_tasks
):
    plan = get_query_plan(catalog()["smooth_station_series"](spark, hundred_readings))
    assert (count_shuffles(plan), get_fixed_shuffle_sizes(plan)) == (1, [5])


def test_enriched_rows_are_written_without_shuffle_after_explode(
    spark, warehouse, writes, small_tasks
):
    run_times = [
        NOON - 2 * HOUR,
        NOON - 1.5 * HOUR,
        *(NOON + n * HOUR / 60 for n in range(15)),
    ]
    Transform(warehouse).landed_runs(
        b.landed(spark, [file for run_time in run_times for file in b.run(run_time)])
    )
    ((plan, count),) = writes
    post_explode_plan, _ = plan.split("Generate posexplode(concat(")
    assert (count_shuffles(post_explode_plan), count) == (0, 34)
    assert [file_count(warehouse.history, hour) for hour in (10, 12)] == [1, 3]
