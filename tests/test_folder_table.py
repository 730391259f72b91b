"""Tests for partitioned table appends, upserts and crash recovery."""

from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from docktide.sources import schemas
from docktide.sources.filesystem import Location
from docktide.sources.folder_table import PartitionedTable
from docktide.sources.outputs import new_version_path, publish, read_published
from docktide.sources.schemas import LONG, TEXT
from tests import builders
from tests.comparing import rows_of
from tests.crashes import stop_at_move

SCHEMA = schemas.struct(key=LONG, version=LONG, day=TEXT)


@pytest.fixture
def table(spark, tmp_path):
    return PartitionedTable(spark, str(tmp_path / "a table"), SCHEMA, ["day"], ["key"])


@pytest.fixture
def rows(spark):
    return lambda *values: builders.table(spark, SCHEMA, list(values))


def list_parquet_files(table, subdir) -> set[Path]:
    return set(Path(table.root.path, subdir).rglob("*.parquet"))


def test_missing_or_empty_root_reads_as_empty_table(table, rows):
    assert table.read().schema == SCHEMA
    assert table.read().isEmpty()
    table.append(rows())
    assert table.read().isEmpty()
    assert table.read(["day=01"]).isEmpty()


def test_corrupt_file_raises_instead_of_reading_as_empty(table, rows):
    table.append(rows((1, 1, "01")))
    # Corrupted on purpose.
    Path(table.root.path, "day=01", "broken.parquet").write_text("not Parquet")
    with pytest.raises(Exception, match="broken.parquet"):
        table.append_missing(rows((1, 1, "01")))


def test_append_missing_skips_existing_keys(table, rows):
    table.append_missing(rows((1, 1, "01"), (1, 1, "01")))
    table.append_missing(rows((1, 2, "01"), (2, 2, "01")))
    assert rows_of(table.read()) == [(1, 1, "01"), (1, 1, "01"), (2, 2, "01")]


def test_upsert_keeps_highest_version_without_rewriting_other_partitions(table, rows):
    table.upsert(rows((1, 5, "01"), (2, 5, "01"), (3, 5, "02")), ["version"])
    original_files = list_parquet_files(table, "day=02")
    table.upsert(rows((1, 6, "01"), (3, 4, "02"), (4, 1, "02")), ["version"])
    assert rows_of(table.read()) == [
        (1, 6, "01"),
        (2, 5, "01"),
        (3, 5, "02"),
        (4, 1, "02"),
    ]
    assert original_files < list_parquet_files(table, "day=02")


def test_replace_archives_superseded_files_and_clears_staging(table, rows):
    table.append(rows((1, 1, "01")))
    (old_file,) = list_parquet_files(table, "day=01")
    table.replace(rows((1, 2, "02")), ["day=01"])
    assert rows_of(table.read()) == [(1, 2, "02")]
    assert [file.name for file in list_parquet_files(table, "_superseded")] == [
        old_file.name
    ]
    assert not list_parquet_files(table, "_staged")


@pytest.mark.parametrize("move", range(1, 9))
def test_replace_is_atomic_after_recovery_from_any_crash_point(table, rows, move):
    initial_rows = [(1, 1, "01"), (2, 1, "01"), (3, 1, "02")]
    updates = [(1, 2, "01"), (4, 2, "02"), (4, 2, "03")]
    table.append(rows(*initial_rows))
    with stop_at_move(move):
        table.replace(rows(*updates), ["day=01"])
    table.recover()
    table.recover()
    # The first file move is the commit point.
    assert rows_of(table.read()) == (
        initial_rows if move == 1 else sorted(initial_rows[1:] + updates)
    )


def test_staged_files_are_moved_concurrently(table, rows, monkeypatch):
    days = [f"{day:02}" for day in range(8)]
    table.append(rows(*((1, 1, day) for day in days)))
    original_move_to = Location.move_to
    barrier = Barrier(len(days), timeout=30)

    def move_after_barrier(source, target):
        if source.name.endswith(".parquet"):
            barrier.wait()
        return original_move_to(source, target)

    monkeypatch.setattr(Location, "move_to", move_after_barrier)
    table.append(rows(*((2, 1, day) for day in days)))
    assert table.read().count() == 16


def test_only_large_partitions_are_split_into_multiple_files(spark, table, set_conf):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    day = F.when(F.col("id") % 1000 == 0, "02").otherwise("01").alias("day")
    set_conf("spark.sql.shuffle.partitions", "50")
    large_df = spark.range(40_000, numPartitions=4)
    table.append(
        large_df.select(F.lit(1).alias("key"), F.xxhash64("id").alias("version"), day)
    )
    assert (
        len(list_parquet_files(table, "day=01")),
        len(list_parquet_files(table, "day=02")),
    ) == (4, 1)


def test_read_published_returns_latest_complete_version(spark, rows, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_published(spark, root)
    publish(rows((1, 1, "01")), root)
    publish(rows((1, 2, "01")), root)
    Location(spark, f"{new_version_path(root)}/unfinished").write_lines([])
    assert rows_of(read_published(spark, root)) == [(1, 2, "01")]
