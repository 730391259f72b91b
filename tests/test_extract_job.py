"""Tests for feed response ingestion and the hourly job built on it."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from docktide.jobs import hourly
from docktide.jobs.extract import extract
from docktide.jobs.gates import gate_files, gate_responses
from docktide.jobs.hourly import run_hourly
from docktide.jobs.transform import Transform
from docktide.operators.responses import select_responses
from docktide.sources.outputs import InvalidInputError
from tests import builders as b
from tests.builders import HOUR, NOON, STAMP
from tests.comparing import rows_of


def documents(warehouse, kind, hour=12) -> list[dict]:
    partition_dir = Path(
        warehouse.root, f"raw/kind={kind}/year=2026/month=08/day=19/hour={hour}"
    )
    lines = [
        line
        for file in partition_dir.glob("part-*")
        for line in file.read_text().splitlines()
    ]
    return sorted(
        map(json.loads, lines), key=lambda document: document["_landing"]["response_id"]
    )


def test_selectors_filter_responses_by_kind(spark):
    responses_df = b.responses(
        spark, [b.response(1, kind) for kind in ("status", "info", "weather")]
    )
    kinds_by_selector = {
        selector: [
            row.kind for row in select_responses(responses_df, selector).collect()
        ]
        for selector in ("info", "both", "all")
    }
    assert kinds_by_selector["info"] == ["info"]
    assert kinds_by_selector["both"] == ["status", "info"]
    assert kinds_by_selector["all"] == ["status", "info", "weather"]
    with pytest.raises(ValueError, match="Unknown selector"):
        select_responses(responses_df, "Status")


def test_writes_full_payloads_as_json_lines(spark, warehouse):
    pretty_json = json.dumps(b.payload("status"), indent=2).replace("\n", "\r\n")
    rows = [
        b.response(
            1, "status", body=pretty_json, logical_date="2026-08-19 12:00+02:00"
        ),
        b.response(2, "weather", logical_date=None),
    ]
    extract(b.responses(spark, rows), warehouse)

    (status,), (weather,) = documents(warehouse, "status"), documents(
        warehouse, "weather", 13
    )
    assert status.pop("_landing")["object_key"] == b.build_object_key("status", NOON)
    assert weather.pop("_landing")["object_key"] == b.build_object_key(
        "weather", NOON + HOUR
    )
    metadata = {"collected_at": "2026-08-19T12:00:00+02:00", "record_count": 1}
    assert status == {"metadata": metadata, "data": b.payload("status")}
    assert weather == b.payload("weather")


def test_only_newer_valid_response_replaces_document(spark, warehouse):
    run_times = [NOON + timedelta(minutes=minute) for minute in range(3)]
    rejected = b.response(30, "status", run_times[2], http_status=503)
    first_batch = [
        b.response(10 + n, "status", run_time) for n, run_time in enumerate(run_times)
    ] + [rejected] * 2
    second_batch = [
        b.response(20, "status", run_times[0]),
        b.response(5, "status", run_times[1]),
        rejected,
    ]
    second_batch += [
        b.response(31, "alerts"),
        b.response(32, "info", logical_date="soon"),
    ]
    for batch in (first_batch, second_batch):
        extract(b.responses(spark, batch), warehouse)

    assert [d["_landing"]["response_id"] for d in documents(warehouse, "status")] == [
        11,
        12,
        20,
    ]
    quarantined_df = spark.read.parquet(warehouse.quarantine_path("responses"))
    assert rows_of(quarantined_df.select("response_id", "fault")) == [
        (30, "http_error"),
        (31, "unknown_kind"),
        (32, "bad_logical_date"),
    ]


def test_empty_raw_store_is_readable(spark, warehouse):
    extract(b.responses(spark, [b.response(1, "status", http_status=503)]), warehouse)
    assert warehouse.raw.read().collect() == []


def test_strict_validation_fails_before_writing(spark, warehouse):
    responses_df = b.responses(
        spark, [b.response(1, "status"), b.response(2, "info", body="{}")]
    )
    for job in (extract, gate_responses):
        with pytest.raises(InvalidInputError, match="no_data"):
            job(responses_df, warehouse, strict=True)
    with pytest.raises(InvalidInputError, match="no_stations"):
        gate_files(b.landed(spark, [b.status([])]), warehouse, strict=True)
    assert not Path(warehouse.root).exists()
    assert gate_files(b.landed(spark, b.run()), warehouse, strict=True).read().isEmpty()


def test_retry_completes_pending_run_after_crash_before_transform(spark, warehouse):
    transform = Transform(warehouse)
    first_batch = [
        b.response(1, "status"),
        b.response(2, "info"),
        b.response(3, "weather", body=""),
    ]
    pending_df = run_hourly(b.responses(spark, first_batch), transform)
    assert rows_of(pending_df.select("snapshot_id", "missing")) == [(STAMP, "weather")]
    assert warehouse.history.read().isEmpty()

    retry_df = b.responses(spark, [b.response(4, "weather")])
    extract(retry_df, warehouse)
    expected = rows_of(b.readings(spark, [b.reading(temperature=14.0)]))
    for _ in range(2):
        assert run_hourly(retry_df, transform).isEmpty()
        assert rows_of(warehouse.history.readings()) == expected


def test_hourly_job_parses_only_unprocessed_runs(spark, warehouse, monkeypatch):
    warehouse.history.load(b.readings(spark, [b.reading()]))
    parser_inputs, as_landed = [], hourly.as_landed
    monkeypatch.setattr(
        hourly,
        "as_landed",
        lambda lines: parser_inputs.append(lines) or as_landed(lines),
    )
    responses = [b.response(1, "status"), b.response(2, "status", network_id=2)]
    run_hourly(b.responses(spark, responses), Transform(warehouse))
    assert rows_of(parser_inputs[0].select("network_id")) == [(2,)]
