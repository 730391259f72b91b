"""Tests for document partitioning during enrichment and compression of quarantined documents."""

import re

from docktide import partitioning
from docktide.jobs.gates import gate_files
from docktide.operators.enrich import enrich_runs
from docktide.operators.runs import FILE_ID_COLUMNS, assemble_runs
from docktide.sources.weather_codes import builtin_codes
from tests import builders as b
from tests.builders import HOUR, NOON
from tests.comparing import rows_of


def test_status_arrays_are_shuffled_once(spark, monkeypatch, capsys):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 20)
    landed_df = b.landed(
        spark, [file for k in range(8) for file in b.run(NOON + k * HOUR)]
    )
    enriched_df = enrich_runs(
        assemble_runs(landed_df), landed_df, builtin_codes(spark), by_hours=True
    )
    enriched_df.explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput.*\bstatus#", capsys.readouterr().out)) == 1
    )
    assert enriched_df.count() == 16


def test_status_file_joins_once_to_each_referencing_run(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 20)
    run_times = [NOON, NOON + HOUR / 2, NOON - 7 * HOUR, NOON - 48 * HOUR]
    files = [
        file
        for n, run_time in enumerate(run_times)
        for file in b.run(run_time, bikes=n, file_id=n)
    ]
    file_id_ddl = ", ".join(f"{name} bigint" for name in FILE_ID_COLUMNS)
    runs_df = b.table(
        spark,
        f"network_id bigint, snapshot_id string, collected_at string, {file_id_ddl}",
        [
            (1, f"{status_id}-{info_id}", NOON.isoformat(), status_id, info_id, 0)
            for status_id in (0, 2, 99)
            for info_id in range(4)
        ],
    )
    inputs = runs_df, b.landed(spark, files), builtin_codes(spark)
    partitioned_rows = rows_of(enrich_runs(*inputs, by_hours=True))
    assert len(partitioned_rows) == 16 and partitioned_rows == rows_of(
        enrich_runs(*inputs)
    )


def test_invalid_documents_are_quarantined_intact_with_zstd(spark, warehouse):
    invalid_file = b.status([b.status_entry(None), b.status_entry(7)])
    quarantined_df = gate_files(b.landed(spark, [invalid_file]), warehouse).read()
    assert [name.endswith(".zstd.parquet") for name in quarantined_df.inputFiles()] == [
        True
    ]
    assert '"station_id":7' in quarantined_df.first().document
