"""Repartitioning helpers that size shuffles by row count.

A reading takes a few bytes on disk but a few hundred in memory. With size-based partitioning or a
fixed partition count, tasks therefore run out of memory as the history grows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.bundles import shuffle_compressed

# About 200 MB when sorting readings with all their columns.
ROWS_PER_TASK = 500_000

# Below this row count, a separate task isn't worth the overhead, even if a core is idle.
MIN_ROWS_PER_TASK = 20_000

# A task that writes several hours receives each station's info once instead of once per hour.
# The trade-off is that each folder of a large block gets up to this many times as many files.
HOURS_PER_BLOCK = 6

TASK_COLUMN = "_task"

_BLOCK_ASSIGNMENT_SCHEMA = pa.schema(
    {"_block": pa.string(), "_first": pa.int32(), "_width": pa.int32()}
)


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count needed to stay within ``ROWS_PER_TASK`` and use the available cores."""
    parallelism = min(
        ceil(row_count / MIN_ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return max(ceil(row_count / ROWS_PER_TASK), parallelism, 1)


def repartition_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count ``rows`` to choose the number of partitions, then repartition by ``key``."""
    return rows.repartition(compute_task_count(rows.sparkSession, rows.count()), *key)


def hour_block(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """Return the key of the block of consecutive hours that contains an hourly partition."""
    return F.concat_ws(
        "/", year, month, day, F.floor(hour.try_cast("int") / HOURS_PER_BLOCK)
    )


def polling_salt(stamp: Column | str) -> Column:
    """Return a salt that co-locates a network's hourly runs and splits sub-hourly ones by minute."""
    return F.hash("network_id", F.substring(stamp, 12, 2))


@dataclass(frozen=True)
class WriteLayout:
    """Assignment of write tasks to *blocks*, each one output partition or a few adjacent ones.

    Small blocks share a task, and a large block is split across several by a hash-based *salt*.
    Unlike a rebalance, this co-locates a block's rows that share a salt, so they can be grouped or
    joined in the task that writes them, without another shuffle.
    """

    places: DataFrame
    tasks: int

    @classmethod
    def of(cls, counts: DataFrame, block: Column, count_column: str) -> Self:
        """Build a layout from the row counts in ``counts``. ``block`` must be a non-null string."""
        spark = counts.sparkSession
        block_sizes = dict(counts.groupBy(block).agg(F.sum(count_column)).collect())
        total_rows = sum(block_sizes.values())
        target_rows = total_rows / compute_task_count(spark, total_rows)
        assignments, task_id, task_rows = [], 0, 0
        for block_key, block_rows in sorted(block_sizes.items()):
            if task_rows and (
                task_rows >= target_rows or task_rows + block_rows > ROWS_PER_TASK
            ):
                task_id, task_rows = task_id + 1, 0
            salt_buckets = max(ceil(block_rows / ROWS_PER_TASK), 1)
            assignments.append(
                {"_block": block_key, "_first": task_id, "_width": salt_buckets}
            )
            task_id = task_id + salt_buckets - 1
            task_rows = task_rows + block_rows
        return cls(
            spark.createDataFrame(
                pa.Table.from_pylist(assignments, _BLOCK_ASSIGNMENT_SCHEMA)
            ),
            task_id + 1,
        )

    def deal(
        self, rows: DataFrame, block: Column, salt: Column, order: Sequence[str] = ()
    ) -> DataFrame:
        """Shuffle ``rows`` by ``TASK_COLUMN``. Pre-sorting by ``order`` can improve compression."""
        assigned = self._with_task(rows, block, salt)
        if order:
            # Spark drops a sort that only projections separate from a shuffle, hence the explode.
            assigned = assigned.sortWithinPartitions(*order).withColumn(
                TASK_COLUMN, F.explode(F.array(TASK_COLUMN))
            )
        return assigned.repartitionById(self.tasks, TASK_COLUMN)

    def deal_bundled(
        self, rows: DataFrame, block: Column, salt: Column, order: Sequence[str]
    ) -> DataFrame:
        """Like ``deal``, with a compressed shuffle, for rows not grouped or joined downstream."""
        assigned = self._with_task(rows, block, salt).sortWithinPartitions(*order)
        return shuffle_compressed(assigned, self.tasks, TASK_COLUMN)

    def _with_task(self, rows: DataFrame, block: Column, salt: Column) -> DataFrame:
        task_id = F.coalesce(
            F.col("_first") + F.pmod(salt, "_width"), F.pmod(salt, self.tasks)
        )
        assigned = rows.join(F.broadcast(self.places), block == F.col("_block"), "left")
        return assigned.select(task_id.alias(TASK_COLUMN), *rows.columns)
