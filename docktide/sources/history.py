"""The processed history: enriched readings in Parquet, partitioned by year, month, day and hour."""

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.functions.paths import (
    HOUR_PARTITION_COLUMNS,
    run_time_partition_values,
    stamp_day,
)
from docktide.partitioning import WriteLayout, hour_block, polling_salt
from docktide.session import materialize
from docktide.sources import schemas
from docktide.sources.filesystem import Location, filter_existing
from docktide.sources.folder_table import VISIBLE_FILE_GLOB, PartitionedTable
from docktide.sources.schemas import SNAPSHOT_KEY, STATION_KEY
from docktide.sources.tables import (
    HISTORY_SPLIT_BYTES,
    empty_table,
    read_in_small_splits,
)

# Partition columns are strings to preserve leading zeros. ``donor_hour`` is set only in rows
# whose weather was repaired, and is absent from newly appended files.
HISTORY_SCHEMA = schemas.struct(
    schemas.READINGS_SCHEMA,
    donor_hour=schemas.INSTANT,
    **dict.fromkeys(HOUR_PARTITION_COLUMNS, schemas.TEXT),
)

# Optional lineage columns: the job start and call that wrote a row. Only ``read_of_start`` returns
# them; other reads and rewrites drop them.
ORIGIN_SCHEMA = schemas.struct(start_id=schemas.TEXT, call_id=schemas.LONG)

# The catalog is stored under the history root. The underscore hides it from readers of the history.
CATALOG_FOLDER = "_snapshots"
CATALOG_SCHEMA = schemas.struct(
    **{
        name: HISTORY_SCHEMA[name].dataType
        for name in (*SNAPSHOT_KEY, *HOUR_PARTITION_COLUMNS)
    }
)

# Columns that vary within a snapshot, ordered from least to most frequently changing over time.
STATION_COLUMNS = (
    *("station_id", "capacity", "lat", "lon", "name"),
    *(
        "is_installed",
        "is_renting",
        "is_returning",
        "num_bikes_available",
        "num_docks_available",
    ),
)


def with_hour_partitions(readings_df: DataFrame) -> DataFrame:
    """Add partition columns from the wall-clock time in ``collected_at``, else from the UTC hour."""
    valid_collected_at = F.when(
        clock.is_valid_timestamp("collected_at"), F.col("collected_at")
    )
    timestamped_df = readings_df.withColumn(
        "_time", F.coalesce(valid_collected_at, clock.format_local_time("hour_match"))
    )
    return timestamped_df.withColumns(run_time_partition_values("_time")).drop("_time")


def list_day_partitions(start_date: date, end_date: date) -> list[str]:
    """Return the daily partition paths for an inclusive date range."""
    days = (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [f"year={day.year:04}/month={day.month:02}/day={day.day:02}" for day in days]


class History(PartitionedTable):
    """The readings table for all networks. Each snapshot is written exactly once and in full.

    A snapshot's timestamp may not match its partition, so commits also record each snapshot's
    partitions in a narrow catalog, partitioned by snapshot date. Lookups read only the catalog.

    ``archive`` holds readings stored elsewhere. Its snapshots also count as already stored.
    """

    # Names and coordinates make up most of an hourly file, and Snappy compresses them poorly.
    write_options = {"compression": "zstd"}

    def __init__(
        self, spark: SparkSession, root: str, archive: DataFrame | None = None
    ):
        super().__init__(
            spark, root, HISTORY_SCHEMA, HOUR_PARTITION_COLUMNS, SNAPSHOT_KEY
        )
        self.archive = archive

    def readings(self) -> DataFrame:
        """Return the stored readings without the partition columns."""
        return self.read().select(schemas.READINGS_SCHEMA.names)

    def read_days(self, start_date: date, end_date: date) -> DataFrame:
        """Read the partitions in an inclusive date range without listing or opening any others."""
        return self.read(list_day_partitions(start_date, end_date))

    def read_of_start(self, start_id: str, partitions: Sequence[str]) -> DataFrame:
        """Read the rows that ``start_id`` wrote to ``partitions``, with ``ORIGIN_SCHEMA`` columns."""
        schema = schemas.struct(ORIGIN_SCHEMA, HISTORY_SCHEMA)
        lineage_table = PartitionedTable(
            self.spark, self.root.path, schema, HOUR_PARTITION_COLUMNS, SNAPSHOT_KEY
        )
        return lineage_table.read(partitions).filter(F.col("start_id") == start_id)

    def load(self, readings_df: DataFrame) -> None:
        """Append readings to their hourly partitions, skipping snapshots that are already there."""
        self.append_missing(with_hour_partitions(readings_df))

    def is_new(self) -> bool:
        """Return whether there is neither an archive nor a table root. Reads no data."""
        return self.archive is None and not self.root.exists()

    def append_snapshots(self, rows: DataFrame, places: DataFrame) -> None:
        """Append rows already repartitioned by hour. ``places`` holds their catalog entries."""
        self.recover()
        self._commit_dealt(rows, places, superseding=[])

    def write(self, rows: DataFrame, superseding: Sequence[str]) -> None:
        counts_df = _count_by_snapshot_partition(rows)
        block = hour_block(*map(F.col, HOUR_PARTITION_COLUMNS))
        repartitioned_df = WriteLayout.of(counts_df, block, "count").deal_bundled(
            rows, block, polling_salt("snapshot_id"), order=STATION_KEY
        )
        self._commit_dealt(repartitioned_df, counts_df, superseding)

    def update(
        self,
        partitions: Sequence[str],
        condition: Column,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite ``partitions``, applying ``transform`` to the rows that match ``condition``.

        Rows must keep their snapshot key and partition. Other rows are copied without a shuffle.
        """
        if not partitions:
            return
        existing_df = read_in_small_splits(
            self.spark,
            lambda session: History(session, self.root.path).read(partitions),
            HISTORY_SPLIT_BYTES,
        )
        updated_df = transform(existing_df.filter(condition))
        unchanged_df = existing_df.filter(~condition.eqNullSafe(True))
        self._commit(
            [
                partial(self._save, updated_df),
                partial(self._save_as_dealt, unchanged_df),
            ],
            partitions,
        )

    def write_distinct(self, rows: DataFrame, superseding: Sequence[str]) -> None:
        """Like ``write``, but compact into few files and deduplicate within each write task."""
        counts_df = _count_by_snapshot_partition(rows)
        partition_key = F.concat_ws("/", *HOUR_PARTITION_COLUMNS)
        layout = WriteLayout.of(counts_df, partition_key, "count")
        deduplicated_df = layout.deal(
            _shared_columns_first(rows), partition_key, F.hash(*SNAPSHOT_KEY)
        ).distinct()
        self._commit_dealt(deduplicated_df, counts_df, superseding)

    def recover(self) -> None:
        """Complete pending commits, and backfill the catalog once for an externally written table."""
        super().recover()
        if self._lacks_catalog():
            self._commit([partial(_save_catalog, self.read())], superseding=[])

    def places_of(self, candidates_df: DataFrame) -> DataFrame:
        """Return snapshot keys with their current and past partitions, at least for the candidates."""
        return self._places(compute_snapshot_id_ranges(candidates_df))

    def stored_snapshots(self, candidates_df: DataFrame) -> DataFrame:
        """Return stored and archived snapshot keys, including at least those in ``candidates_df``.

        Fully staged commits count as stored. This method does not move any files.
        """
        id_ranges = compute_snapshot_id_ranges(candidates_df)
        keys_df = self._places(id_ranges).select(SNAPSHOT_KEY)
        if self.archive is not None:
            keys_df = keys_df.unionByName(
                self.archive.select(SNAPSHOT_KEY).filter(
                    in_snapshot_id_ranges(id_ranges)
                )
            )
        return keys_df.distinct()

    def _commit_dealt(
        self, rows: DataFrame, places: DataFrame, superseding: Sequence[str]
    ) -> None:
        writers = [partial(self._save_as_dealt, rows), partial(_save_catalog, places)]
        self._commit(writers, superseding)

    def _to_files(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            [
                name
                for name in HISTORY_SCHEMA.names + ORIGIN_SCHEMA.names
                if name in rows.columns
            ]
        )

    def _places(self, id_ranges: Sequence[tuple[str, str, str]]) -> DataFrame:
        staged_catalogs = [
            catalog
            for staging_dir in self._pending()
            for catalog in staging_dir.find(f"*/{CATALOG_FOLDER}")
        ]
        if not staged_catalogs and self._lacks_catalog():
            return (
                self.read()
                .select(CATALOG_SCHEMA.names)
                .filter(in_snapshot_id_ranges(id_ranges))
            )
        catalogs = [self.root / CATALOG_FOLDER, *staged_catalogs]
        day_dirs = filter_existing(
            catalog / f"stamp_day={day}"
            for catalog in catalogs
            for day, *_ in id_ranges
        )
        if not day_dirs:
            return empty_table(self.spark, CATALOG_SCHEMA)
        reader = self.spark.read.schema(CATALOG_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(day_dir.path for day_dir in day_dirs)).filter(
            in_snapshot_id_ranges(id_ranges)
        )

    def _lacks_catalog(self) -> bool:
        return not (self.root / CATALOG_FOLDER).exists() and bool(
            self.root.find(VISIBLE_FILE_GLOB)
        )


def compute_snapshot_id_ranges(candidates_df: DataFrame) -> list[tuple[str, str, str]]:
    """Return each snapshot date in ``candidates_df`` with its minimum and maximum ``snapshot_id``.

    Ranges are per day so that one run delayed by months doesn't force a scan of everything since.
    """
    bounds = F.min("snapshot_id"), F.max("snapshot_id")
    return candidates_df.groupBy(_catalog_day_column()).agg(*bounds).collect()


def in_snapshot_id_ranges(id_ranges: Sequence[tuple[str, str, str]]) -> Column:
    """Build a predicate for ``snapshot_id`` in any of ``id_ranges`` that pushes down to Parquet."""
    if len(id_ranges) > 1:
        return in_snapshot_id_ranges(id_ranges[::2]) | in_snapshot_id_ranges(
            id_ranges[1::2]
        )
    return (
        F.col("snapshot_id").between(*id_ranges[0][1:]) if id_ranges else F.lit(False)
    )


def _count_by_snapshot_partition(rows: DataFrame) -> DataFrame:
    return materialize(rows.groupBy(CATALOG_SCHEMA.names).count())


def _shared_columns_first(rows: DataFrame) -> DataFrame:
    """Group snapshot-level columns first so that their repeated values compress well in a shuffle."""
    return rows.select(*rows.drop(*STATION_COLUMNS).columns, *STATION_COLUMNS)


def _catalog_day_column() -> Column:
    day = stamp_day("snapshot_id")
    return F.when(day.rlike(r"\d{8}"), day).otherwise("other").alias("stamp_day")


def _save_catalog(places: DataFrame, folder: Location) -> None:
    entries_df = (
        places.select(CATALOG_SCHEMA.names)
        .distinct()
        .select("*", _catalog_day_column())
    )
    sorted_df = entries_df.hint("rebalance", "stamp_day").sortWithinPartitions(
        "stamp_day", "snapshot_id"
    )
    sorted_df.write.partitionBy("stamp_day").parquet((folder / CATALOG_FOLDER).path)


def read_single_network_history(
    spark: SparkSession, root: str, network_id: int
) -> DataFrame:
    """Read a history that has no ``network_id`` column and stores ``weather_time`` as ``hour``.

    Partition discovery is deliberately disabled, since ``hour=`` would overwrite that column.
    """
    column_mapping = {"weather_time": "hour"}
    source_schema = schemas.struct(
        **{
            column_mapping.get(f.name, f.name): f.dataType
            for f in schemas.READINGS_SCHEMA
        }
    )
    source_df = (
        spark.read.schema(source_schema)
        .option("recursiveFileLookup", True)
        .parquet(root)
    )
    readings_df = source_df.toDF(*schemas.READINGS_SCHEMA.names)
    return readings_df.withColumn("network_id", F.lit(network_id).cast("bigint"))
