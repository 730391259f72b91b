"""Shuffle wide, repetitive rows as compressed Arrow batches.

Each reading repeats its station's metadata and its snapshot's timestamps and weather. These values
compress very well in a columnar format, whereas a row-based shuffle serializes every copy.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from docktide.session import distribute_package

# Bytes of input a task buffers before splitting it by target partition.
GATHERED_BYTES = 32 * 2**20

_CODEC = "zstd"


def shuffle_compressed(rows: DataFrame, num_partitions: int, task: str) -> DataFrame:
    """Repartition like ``rows.repartitionById(num_partitions, task)``, shuffling fewer bytes.

    ``task`` names the partition id column, which must not contain nulls. Spark doesn't know the
    output partitioning, so a downstream join or window would trigger another shuffle.
    """
    distribute_package(rows.sparkSession)
    bundles = rows.mapInArrow(
        lambda batches: _serialize_bundles(batches, task), "task int, bundle binary"
    )
    return bundles.repartitionById(num_partitions, "task").mapInArrow(
        _deserialize_bundles, rows.schema
    )


def _serialize_bundles(
    batches: Iterable[pa.RecordBatch], task: str
) -> Iterator[pa.RecordBatch]:
    for table in _coalesce_batches(batches):
        sorted_table = table.sort_by(task)
        offset = 0
        bundles = []
        partition_ids, counts = sorted_table[task].value_counts().flatten()
        for count in counts.to_pylist():
            bundles.append(_serialize_compressed(sorted_table.slice(offset, count)))
            offset += count
        yield pa.record_batch(
            {"task": partition_ids, "bundle": pa.array(bundles, pa.binary())}
        )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= GATHERED_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _serialize_compressed(rows: pa.Table) -> bytes:
    columns = [
        c.dictionary_encode() if pa.types.is_string(c.type) else c for c in rows.columns
    ]
    encoded = pa.table(columns, rows.column_names)
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, _CODEC) as stream:
        with pa.ipc.new_stream(stream, encoded.schema) as writer:
            writer.write_table(encoded)
    return sink.getvalue().to_pybytes()


def _deserialize_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bundle in batch["bundle"]:
            for encoded in pa.ipc.open_stream(
                pa.input_stream(bundle.as_buffer(), _CODEC)
            ):
                yield pa.record_batch(
                    [*map(_decode_dictionary, encoded.columns)], encoded.column_names
                )


def _decode_dictionary(column: pa.Array) -> pa.Array:
    return column.dictionary_decode() if pa.types.is_dictionary(column.type) else column
