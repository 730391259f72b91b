"""Fault injection helpers that crash a job at its most vulnerable points."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql.streaming import DataStreamWriter

from docktide.sources.filesystem import Location

CRASH_MESSAGE = "stopped by the test"


@contextmanager
def stop_at_move(move_number: int, of: str = "") -> Iterator[None]:
    """Inject and expect a crash just before the ``move_number``-th move of a path ending in ``of``."""
    original_move_to = Location.move_to
    move_counter = count(1)

    def move_or_crash(source: Location, target: Location) -> list:
        if source.path.endswith(of) and next(move_counter) == move_number:
            raise RuntimeError(CRASH_MESSAGE)
        return original_move_to(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=CRASH_MESSAGE
    ):
        patch.setattr(Location, "move_to", move_or_crash)
        yield


@contextmanager
def stop_before_batch_is_logged() -> Iterator[None]:
    """Inject and expect a crash after a batch is written but before it is committed to the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def patched_foreach_batch(
        writer: DataStreamWriter, process_batch
    ) -> DataStreamWriter:
        def process_and_crash(batch, batch_id):
            process_batch(batch, batch_id)
            raise RuntimeError(CRASH_MESSAGE)

        return original_foreach_batch(writer, process_and_crash)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=CRASH_MESSAGE
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)
        yield
