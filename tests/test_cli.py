"""Test the CLI commands as a scheduler would invoke them."""

import json
from pathlib import Path

import pytest

from docktide.cli import main
from docktide.jobs.extract import extract
from docktide.plans import catalog
from docktide.sources.schemas import KINDS
from tests import builders as b
from tests.builders import NOON
from tests.comparing import rows_of


@pytest.fixture
def docktide(warehouse):
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.root])


def path_options(paths) -> list[str]:
    return [
        f"--{kind}-path={path}"
        for kind, path in zip(("status", "info", "weather"), paths)
    ]


def test_all_queries_are_listed_and_documented(capsys):
    assert main(["list"]) == 0
    listed_queries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_queries.keys() == catalog().keys()
    docs = (Path(__file__).parents[1] / "docs/queries.md").read_text(encoding="utf-8")
    assert [name for name in listed_queries if f"`{name}`" not in docs] == []


@pytest.mark.parametrize(
    "words",
    [
        ["extract", "alerts", "--data=d"],
        ["transform", "--status-path=s", "--info-path=i"],
    ],
)
def test_rejects_unknown_selectors_and_missing_paths(docktide, words):
    with pytest.raises(SystemExit, match="2"):
        docktide(*words)


@pytest.mark.parametrize("source", ["--data", "--store"])
def test_stream_fails_on_missing_source_directory(docktide, tmp_path, source):
    assert docktide("stream", "runs", source, tmp_path / "mistyped") == 1


def test_land_ingests_only_valid_payloads(docktide, warehouse, tmp_path, capsys):
    payload_path = tmp_path / "download.json"
    payload_path.touch()
    assert docktide("land", "status", payload_path) == 1
    assert "not_json" in capsys.readouterr().err

    payload_path.write_text(json.dumps(b.payload("status"), indent=2))
    assert docktide("land", "status", payload_path, "--date", NOON.isoformat()) == 0
    assert "info,weather" in capsys.readouterr().out
    assert rows_of(warehouse.raw.read().select("object_key")) == [
        (b.build_object_key("status", NOON),)
    ]


def test_backfill_loads_json_files_from_first_day(docktide, warehouse, tmp_path):
    b.save_as_files(tmp_path, b.run(NOON - 24 * b.HOUR) + b.run())
    options = ["--store", tmp_path, "--network-id=9", "--weather-zone=UTC"]
    assert docktide("backfill", "--first-day=2026-08-19", *options) == 0
    stored_df = warehouse.history.readings().select(
        "network_id", "snapshot_id", "temperature"
    )
    assert rows_of(stored_df) == [(9, b.STAMP, 12.0)] * 2


def test_imported_history_supports_transform_and_query(
    spark, docktide, warehouse, tmp_path, capsys
):
    readings_df = b.readings(spark, [b.reading()])
    legacy_df = readings_df.drop("network_id").withColumnRenamed("weather_time", "hour")
    legacy_df.write.parquet(str(tmp_path / "old/year=2026/month=08/day=19/hour=12"))
    assert docktide("import-history", tmp_path / "old") == 0

    status, info, weather = b.save_as_files(tmp_path, b.run())
    assert docktide("transform", *path_options([status, info, weather])) == 0
    assert "skipped" in capsys.readouterr().out
    assert (
        docktide("transform", *path_options([status, info, tmp_path / "absent"])) == 1
    )
    assert rows_of(warehouse.history.readings()) == rows_of(readings_df)

    assert main(["query", "preview_processed_rows", "--data", warehouse.root]) == 0
    output = capsys.readouterr().out
    assert "weather_time: string" in output and "2026-08-19T14:00" in output


@pytest.mark.parametrize(
    "command",
    [
        ["backfill"],
        ["stream", "enrich"],
        ["transform", *path_options(b.build_object_key(kind, NOON) for kind in KINDS)],
    ],
)
def test_transform_commands_read_extract_output(spark, docktide, warehouse, command):
    extract(
        b.responses(spark, [b.response(n, kind) for n, kind in enumerate(KINDS)]),
        warehouse,
    )
    assert docktide(*command) == 0
    expected_df = b.readings(spark, [b.reading(temperature=14.0)])
    assert rows_of(warehouse.history.readings()) == rows_of(expected_df)

    extract(b.responses(spark, [b.response(9, "status", bikes=7)]), warehouse)
    assert docktide(*command) == 0
    assert rows_of(warehouse.history.readings()) == rows_of(expected_df)
    assert docktide("replace") == 0
    assert rows_of(warehouse.history.readings().select("num_bikes_available")) == [(7,)]


def test_backfill_rejects_unknown_raw_layout(docktide, tmp_path, capsys):
    (tmp_path / "raw/2026-08-19").mkdir(parents=True)
    assert docktide("backfill", "--store", tmp_path) == 1
    assert "layout" in capsys.readouterr().err
