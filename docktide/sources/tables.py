"""Readers for a data directory with one Parquet file or directory ``<name>.parquet`` per table."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docktide.sources import schemas
from docktide.sources.filesystem import Location
from docktide.threads import run_concurrently

HISTORY_FOLDER = "processed"

# About 500,000 readings or entries, at 4 bytes per row when stations repeat within a file.
SPLIT_BYTES = 2 * 2**20

# Stations rarely repeat within an hourly partition, so history rows compress less well.
HISTORY_SPLIT_BYTES = 8 * 2**20


class Landed(NamedTuple):
    """Landed raw status, info and weather documents, with one row per file write."""

    status: DataFrame
    info: DataFrame
    weather: DataFrame

    @classmethod
    def of(cls, read_kind: Callable[[str], DataFrame]) -> "Landed":
        return cls(*map(read_kind, schemas.KINDS))

    def by_kind(self) -> Iterator[tuple[str, DataFrame]]:
        return zip(schemas.KINDS, self)

    def stored_by(self, materialize: Callable[[DataFrame], DataFrame]) -> "Landed":
        """Materialize all three kinds concurrently so that later passes don't parse them again."""
        return Landed(
            *run_concurrently(
                self.status.sparkSession, *(partial(materialize, df) for df in self)
            )
        )


def read_in_small_splits(
    spark: SparkSession,
    scan: Callable[[SparkSession], DataFrame],
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Run ``scan`` with input splits small enough for a task to sort in memory.

    A scan takes its split size from the session that created it. This one is created in a copy of
    ``spark`` to leave the caller's config unchanged, and the union rebinds the result to ``spark``.
    """
    scan_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        # Settings outside the spark.* namespace, such as credentials, are meant for the file system.
        if scan_session.conf.isModifiable(name) or not name.startswith("spark."):
            scan_session.conf.set(name, value)
    scan_session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    scan_session.conf.set("spark.sql.files.openCostInBytes", "512k")
    df = scan(scan_session)
    return empty_table(spark, df.schema).union(df)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's Parquet files, oldest first. The table may have no files yet."""
    if not Location(spark, data_dir).exists():
        raise FileNotFoundError(f"The data folder {data_dir} doesn't exist")
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the processed readings in ``data_dir``, or its history if it is a warehouse root."""
    history = Location(spark, f"{data_dir}/{HISTORY_FOLDER}")
    if not history.exists():
        return read_in_small_splits(
            spark, lambda session: read_table(session, data_dir, "processed_readings")
        )

    def scan_history(session: SparkSession) -> DataFrame:
        return session.read.schema(schemas.READINGS_SCHEMA).parquet(history.path)

    return read_in_small_splits(spark, scan_history, HISTORY_SPLIT_BYTES).select(
        schemas.READINGS_SCHEMA.names
    )


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "feed_responses"))


def read_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_codes")


def read_landed(spark: SparkSession, data_dir: str) -> Landed:
    def read_kind(kind: str) -> DataFrame:
        return read_in_small_splits(
            spark, lambda session: read_table(session, data_dir, f"{kind}_snapshots")
        )

    return Landed.of(read_kind)


def stream_landed(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> Landed:
    return Landed.of(
        lambda kind: stream_table(spark, data_dir, f"{kind}_snapshots", files_per_batch)
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few splits. Large scans are left unchanged.

    Intended for CPU-heavy rows: a few megabytes of Parquet can take a minute of JSON parsing.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
