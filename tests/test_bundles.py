"""Test that readings are shuffled to writer tasks in compressed bundles and arrive unchanged."""

import re

import pyarrow as pa

from docktide import bundles
from docktide.sources.history import History
from docktide.sources.schemas import READINGS_SCHEMA
from tests import builders as b
from tests.builders import HOUR, NOON
from tests.comparing import rows_of


def test_load_shuffles_bundles_instead_of_rows(spark, warehouse, monkeypatch, capsys):
    original_to_files = History._to_files

    def explain_and_write(history, df):
        df.collect()
        df.explain("formatted")
        return original_to_files(history, df)

    monkeypatch.setattr(History, "_to_files", explain_and_write)
    readings_df = b.readings(
        spark, [b.reading(n, NOON + k * HOUR) for k in range(8) for n in range(50)]
    )
    warehouse.history.load(readings_df.coalesce(1))
    assert re.findall(
        r"ShuffleQueryStage.*rowCount=(\d+)", capsys.readouterr().out
    ) == ["1"]
    assert rows_of(warehouse.history.readings()) == rows_of(readings_df)


def test_edge_case_and_duplicate_rows_reach_target_partition_unchanged(spark):
    # Synthetic edge-case names and coordinates.
    edge_case_rows = [
        b.reading(2**40, name="", lat=float("inf"), weather_description=None),
        b.reading(None, name="é \0" * 5000, lat=-1e308, weather_description=None),
        {},
    ]
    tasks_df = b.table(spark, "task int", [(3,), (0,), (2,)])
    readings_df = b.readings(spark, edge_case_rows * 2).crossJoin(tasks_df)
    shuffled_df = bundles.shuffle_compressed(readings_df, 5, "task")
    assert rows_of(shuffled_df) == rows_of(readings_df)
    assert shuffled_df.filter("task != spark_partition_id()").isEmpty()
    assert bundles.shuffle_compressed(readings_df.limit(0), 5, "task").count() == 0


def test_bundles_are_compressed_and_flushed_at_buffer_limit(monkeypatch):
    readings = [
        b.reading(n, NOON + k * HOUR, n * k % 20) for n in range(500) for k in range(6)
    ]
    table = b.arrow_table(READINGS_SCHEMA, readings).append_column(
        "task", pa.repeat(0, len(readings))
    )
    batches = table.to_batches(max_chunksize=1000)
    monkeypatch.setattr(bundles, "GATHERED_BYTES", 1.5 * batches[0].nbytes)
    serialized = list(bundles._serialize_bundles(batches, "task"))
    assert len(serialized) == 2
    assert sum(batch.nbytes for batch in serialized) < 10 * len(readings)
    assert pa.Table.from_batches(bundles._deserialize_bundles(serialized)).equals(table)
