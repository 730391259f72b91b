"""Spark session setup and helpers for storing intermediate results in a shared directory."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.sources.filesystem import Location
from docktide.sources.tables import read_in_small_splits

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Tens of megabytes for rows with a few numeric columns.
BROADCAST_ROWS = 500_000

# AQE coalesces small shuffle partitions but rarely splits large ones, so start high.
CLUSTER_SHUFFLE_PARTITIONS = 2000

# Spark's default limit on the number of buckets per table.
MAX_BUCKETS = 100_000

TASK_COUNTS = (
    "spark.sql.shuffle.partitions",
    # By default, partition discovery starts one task per hourly partition, up to 10,000.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)

STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site costs several calls to the JVM per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One job generates more classes than the default cache holds, and streaming reruns it often.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Readings and documents compress about 50x in Parquet. With the defaults, input splits would
    # hold too many rows and Spark would broadcast tables that are too large.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.sources.fileCompressionFactor": "4",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_contexts_with_library = WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the jobs' Spark session. Deployment SQL settings override the defaults."""
    builder = SparkSession.builder.appName("docktide")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    sc = spark.sparkContext
    num_partitions = (
        sc.defaultParallelism if _is_local(spark) else CLUSTER_SHUFFLE_PARTITIONS
    )
    for name, value in (
        SQL_DEFAULTS | dict.fromkeys(TASK_COUNTS, str(num_partitions))
    ).items():
        spark.conf.set(name, sc.getConf().get(name, value))
    sc.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set by ``spark.checkpoint.dir``.

    Falls back to a temporary directory only in local mode.
    """
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured_dir:
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="docktide-"))
    return sc.getCheckpointDir()


def generate_unique_name() -> str:
    """Generate a unique directory name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/docktide/{prefix}-{generate_unique_name()}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


def materialize(rows: DataFrame, small_splits: bool = False) -> DataFrame:
    """Write ``rows`` to temporary Parquet files, deleted on application exit, and read them back.

    Prefer this to ``checkpoint`` for large datasets, where later reads benefit from column pruning,
    and in loops, where Spark can plan from file sizes instead of estimates that grow with each join.
    Set ``small_splits`` for readings and documents that are later sorted in the scan stage.
    """
    scratch_dir = Location(rows.sparkSession, scratch_folder(rows.sparkSession, "rows"))
    materialized_df = _write_and_read_back(rows, scratch_dir.path, small_splits)
    scratch_dir.remove_at_exit()
    return materialized_df


def materialize_by(rows: DataFrame, key: Sequence[str], buckets: int) -> DataFrame:
    """Materialize ``rows`` bucketed by ``key`` so that windows and joins on it avoid a shuffle.

    Writes one file per bucket if the input partitioning matches the bucketing.
    """
    spark = rows.sparkSession
    table_name = f"docktide_{uuid.uuid4().hex}"
    scratch_dir = Location(spark, scratch_folder(spark, "rows"))
    rows.write.bucketBy(buckets, *key).saveAsTable(
        table_name, "parquet", path=scratch_dir.absolute()
    )
    scratch_dir.remove_at_exit()
    try:
        return spark.table(table_name)
    finally:
        # Bucketing requires a table. It is external, so dropping it once resolved keeps the files.
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize`` whose files are deleted when the context exits."""
    scratch_dir = Location(spark, scratch_folder(spark, "workspace"))
    try:
        yield lambda rows: _write_and_read_back(
            rows, (scratch_dir / generate_unique_name()).path
        )
    finally:
        scratch_dir.remove()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if a narrow, materialized DataFrame is small, else a sort-merge join."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df.hint("merge")


def semi_join_on_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Apply a null-safe semi join, tuned for wide rows that rarely match materialized ``keys_df``.

    Key hashes are broadcast as a Bloom filter of at most ``BROADCAST_ROWS`` bitmasks, regardless of
    the number of keys. It drops most unmatched rows before the exact join shuffles them.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    word_index = F.pmod(F.shiftright(key_hash, 6), BROADCAST_ROWS)
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, 64).cast("int")
    )
    bitmasks_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit).alias("_mask")
    )
    might_match = (word_index == F.col("_word")) & (bit.bitwiseAND(F.col("_mask")) != 0)
    join_keys_df = keys_df.toDF(*(f"_{name}" for name in keys_df.columns))
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"_{name}")) for name in keys_df.columns
    ]
    candidates_df = rows.join(F.broadcast(bitmasks_df), might_match, "left_semi")
    return candidates_df.join(join_keys_df.hint("merge"), join_conditions, "left_semi")


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so Python tasks can import it without installing it."""
    if spark.sparkContext in _contexts_with_library:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_module_sources(
            resources.files(__package__), __package__
        ):
            archive.writestr(name, source)
    zip_location = Location(spark, f"{scratch_folder(spark, 'library')}.zip")
    zip_location.write_bytes(zip_buffer.getvalue())
    zip_location.remove_at_exit()
    spark.sparkContext.addPyFile(zip_location.uri())
    _contexts_with_library.add(spark.sparkContext)


def _iter_module_sources(
    package_dir: Traversable, name: str
) -> Iterator[tuple[str, bytes]]:
    for child in package_dir.iterdir():
        if child.is_dir():
            yield from _iter_module_sources(child, f"{name}/{child.name}")
        elif child.name.endswith(".py"):
            yield f"{name}/{child.name}", child.read_bytes()


def _write_and_read_back(
    rows: DataFrame, path: str, small_splits: bool = False
) -> DataFrame:
    def read_parquet(spark: SparkSession) -> DataFrame:
        return spark.read.schema(rows.schema).parquet(path)

    rows.write.parquet(path)
    return (
        read_in_small_splits(rows.sparkSession, read_parquet)
        if small_splits
        else read_parquet(rows.sparkSession)
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
