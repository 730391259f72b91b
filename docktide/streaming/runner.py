"""Helpers to run a stream and merge its micro-batches into a state table exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.sources.folder_table import PartitionedTable


def process_available_batches(
    stream: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` on each micro-batch available since the last checkpoint, then stop.

    An interrupted batch is replayed with the same rows and the same batch id.
    """
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def union_with_stored_state(
    updates: DataFrame, state_table: PartitionedTable
) -> DataFrame:
    """Union ``updates`` with the stored rows for the same keys. Only stored rows have a ``batch_id``."""
    keys = updates.select(state_table.key).distinct()
    stored_rows = state_table.read_beside(updates).join(
        keys, state_table.key, "left_semi"
    )
    return updates.unionByName(stored_rows, allowMissingColumns=True)


def upsert_state(
    updates: DataFrame, state_table: PartitionedTable, batch_id: int
) -> None:
    """Upsert ``updates`` into the state table. Keys already updated by this batch are left unchanged."""
    state_table.upsert(
        updates.withColumn("batch_id", F.lit(batch_id).cast("bigint")), ["batch_id"]
    )
