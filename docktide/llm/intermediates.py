"""Compact intermediate tables to avoid the small files problem.

Deduplication writes dozens of narrow tables. Unless Spark coalesces small shuffle partitions, each
is written as one file per partition regardless of its row count. Every file costs object store
requests or, on a local disk, subprocesses to set its permissions.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from docktide.session import workspace

INPUT_BYTES_PER_FILE = 4_000_000

_AQE_COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)


def compact_partitions(rows: DataFrame) -> DataFrame:
    """Reduce the partition count of ``rows`` if its inputs are small and AQE coalescing is off.

    Upstream stages still run at full parallelism. A retried task must produce identical rows for
    the repartition to be deterministic, so sort any collected arrays.
    """
    spark = rows.sparkSession
    if all(spark.conf.get(name).lower() == "true" for name in _AQE_COALESCE_SETTINGS):
        return rows
    min_files = math.ceil(_input_bytes(rows) / INPUT_BYTES_PER_FILE)
    num_partitions = max(min_files, spark.sparkContext.defaultParallelism)
    is_small = num_partitions < int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(num_partitions) if is_small else rows


@contextmanager
def compact_workspace(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``workspace`` that applies ``compact_partitions`` to each table before writing it."""
    with workspace(spark) as store:
        yield lambda rows: store(compact_partitions(rows))


def _input_bytes(rows: DataFrame) -> int:
    """Sum the input table sizes, since Spark's output size estimate multiplies at each join."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
