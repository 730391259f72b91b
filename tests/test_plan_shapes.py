"""Tests for physical plan properties that determine whether queries scale on a large cluster."""

import re

import pytest

from docktide import session
from docktide.operators.runs import filter_by_file_id_range, assemble_runs
from docktide.operators.stations import detect_roster_changes
from docktide.plans import catalog
from docktide.sources.tables import read_landed, spread
from tests import builders as b
from tests.builders import HOUR, NOON, STAMP


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "5000")

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def query_plan(spark, sample_data, plan_of):
    return lambda name: plan_of(catalog()[name](spark, sample_data))


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("flatten_status", 0),
        ("flatten_station_info", 0),
        ("flatten_forecast_hours", 0),
        ("snapshot_ids_and_hours", 0),
        ("pair_run_files", 1),
        ("station_daily_service", 1),
        ("stockout_episodes", 2),
        ("station_daily_flows", 2),
        ("estimate_lost_pickups", 2),
    ],
)
def test_shuffle_count(query_plan, name, shuffles):
    assert len(re.findall(r"\bExchange", query_plan(name))) == shuffles


def test_transform_broadcasts_only_lookup_table(query_plan):
    assert re.findall(
        r"Broadcast\w+Join \[(\w+)", query_plan("enrich_on_utc_labels")
    ) == ["weather_code"]


def test_exploded_entries_are_matched_without_shuffle(query_plan):
    post_explode_plan, _ = query_plan("enrich_on_utc_labels").split(
        "Generate posexplode(concat("
    )
    assert "Window" in post_explode_plan and "Exchange" not in post_explode_plan


def test_smoothing_uses_no_python_udfs(query_plan):
    assert not re.search("Python|Arrow|Pandas", query_plan("smooth_station_series"))


def test_roster_changes_avoid_partition_skew_for_frequently_polled_network(
    spark, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "12")
    files = [
        b.info([b.info_entry(n)], NOON + (n / 60 - 12) * HOUR) for n in range(1440)
    ]
    changes_df = detect_roster_changes(b.landed(spark, files).info).selectExpr(
        "spark_partition_id() AS task"
    )
    row_counts = [count for _, count in changes_df.groupBy("task").count().collect()]
    assert (
        len(row_counts) == 12
        and sum(row_counts) == 2 * 1439
        and max(row_counts) < 2 * min(row_counts)
    )


def test_file_pairing_prunes_payload_columns(query_plan):
    assert not re.search("stations|hourly", query_plan("pair_run_files"))


def test_stockout_episodes_filter_and_partially_aggregate_before_first_shuffle(
    query_plan,
):
    pre_shuffle_plan = query_plan("stockout_episodes").split("Exchange")[-1]
    assert "partial_max" in pre_shuffle_plan
    assert "GreaterThanOrEqual(num_bikes_available,0)" in pre_shuffle_plan


def test_stored_snapshot_lookup_uses_predicate_pushdown_and_column_pruning(
    spark, warehouse, plan_of
):
    readings_df = b.readings(spark, [b.reading()])
    warehouse.history.load(readings_df)
    plan = plan_of(warehouse.history.stored_snapshots(readings_df))
    assert f"LessThanOrEqual(snapshot_id,{STAMP})" in plan
    assert "ReadSchema: struct<network_id:bigint,snapshot_id:string>" in plan


def test_file_id_range_filter_is_pushed_down(spark, sample_data, plan_of):
    runs_df = assemble_runs(b.landed(spark, b.run(file_id=42)))
    for files_df in filter_by_file_id_range(runs_df, read_landed(spark, sample_data)):
        assert "LessThanOrEqual(file_id,42)" in plan_of(files_df)


@pytest.mark.parametrize(
    "rows, join", [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_threshold(
    spark, monkeypatch, plan_of, rows, join
):
    monkeypatch.setattr(session, "BROADCAST_ROWS", 10)
    assert join in plan_of(
        spark.range(5).join(session.broadcast_if_small(spark.range(rows)), "id")
    )


def test_only_scans_with_few_splits_are_repartitioned(spark, plan_of):
    assert "Exchange" in plan_of(spread(spark.range(100, numPartitions=1)))
    assert "Exchange" not in plan_of(spread(spark.range(100, numPartitions=50)))
