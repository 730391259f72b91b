"""Streaming versions of the extract and transform jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.functions.paths import stamp_day
from docktide.jobs.extract import extract
from docktide.jobs.transform import Transform
from docktide.operators.responses import select_responses
from docktide.operators.runs import (
    RUN_COLUMNS,
    hold_reason,
    assemble_runs,
    filter_timestamped_files,
)
from docktide.session import (
    broadcast_if_small,
    checkpoint,
    semi_join_on_keys,
    materialize,
)
from docktide.sources.history import compute_snapshot_id_ranges, in_snapshot_id_ranges
from docktide.sources.schemas import (
    DOCUMENT_SCHEMAS,
    FILE_WRITE_SCHEMA,
    KINDS,
    SNAPSHOT_KEY,
)
from docktide.sources.tables import Landed, spread, union_all
from docktide.sources.warehouse import Warehouse
from docktide.streaming.runner import process_available_batches


def land_responses(
    responses: DataFrame, warehouse: Warehouse, selector: str = "all"
) -> None:
    """Validate and land a stream of responses, which may arrive in any order."""
    process_available_batches(
        select_responses(responses, selector),
        warehouse.stream_path(f"land_{selector}"),
        lambda batch, _: extract(spread(batch), warehouse, selector),
    )


def enrich_arrivals(streams: Landed, transform: Transform) -> None:
    """Store each run once all three kinds have arrived, using the first write of each kind.

    Arrivals are tracked in a state table partitioned by kind and day. It buffers the documents of
    incomplete runs. For complete runs it keeps only the metadata needed to prevent a later write
    from being treated as the first.
    """
    warehouse = transform.warehouse
    arrivals = _union_landed_files(streams)
    partition_columns = ["kind", "day"]
    key = [*SNAPSHOT_KEY, "kind"]
    state_table = warehouse.table(
        "arrived_files", arrivals.schema, partition_columns, key
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        new_files = materialize(batch, small_splits=True)
        partitions = (
            new_files.select("day")
            .distinct()
            .withColumn("kind", F.explode(F.lit(list(KINDS))))
        )
        stored_files = state_table.read_beside(partitions).filter(
            in_snapshot_id_ranges(compute_snapshot_id_ranges(new_files))
        )
        landed = _split_by_kind(
            stored_files.join(new_files, ["kind", "file_id"], "left_anti").unionByName(
                new_files
            )
        )
        assembled_runs = assemble_runs(landed, first_writes=True).filter("complete")
        complete_runs = assembled_runs.select(
            *RUN_COLUMNS, hold_reason().alias("reason")
        )
        runs = checkpoint(complete_runs.join(new_files, SNAPSHOT_KEY, "left_semi"))
        transform.store(transform.unstored(runs.filter("reason IS NULL")), landed)

        # Update the state last so that no document is evicted before its run is stored.
        complete_keys = broadcast_if_small(
            runs.select(*SNAPSHOT_KEY, F.lit(True).alias("done"))
        )
        pending_keys = checkpoint(
            new_files.select(SNAPSHOT_KEY).join(
                complete_keys, SNAPSHOT_KEY, "left_anti"
            )
        )
        metadata_rows = new_files.drop(*KINDS).join(
            complete_keys, SNAPSHOT_KEY, "left_semi"
        )
        state_table.append_missing(
            union_all([semi_join_on_keys(new_files, pending_keys), metadata_rows])
        )
        documents_if_pending = {
            kind: F.when(F.isnull("done"), F.col(kind)) for kind in KINDS
        }
        buffered_files = stored_files.filter(
            " OR ".join(f"{kind} IS NOT NULL" for kind in KINDS)
        )
        cleared_files = buffered_files.join(complete_keys, SNAPSHOT_KEY).withColumns(
            documents_if_pending
        )
        if affected_partitions := state_table.folders_of(cleared_files):
            state_table.replace(cleared_files, affected_partitions)

    process_available_batches(
        arrivals, warehouse.stream_path("enrich_arrivals"), process_batch
    )


def _union_landed_files(landed: Landed) -> DataFrame:
    """Union the timestamped writes of all kinds, with each document in a column named after its kind."""
    dfs = [
        filter_timestamped_files(files).select(
            *FILE_WRITE_SCHEMA.names,
            "snapshot_id",
            F.lit(kind).alias("kind"),
            stamp_day("snapshot_id").alias("day"),
            F.struct(*DOCUMENT_SCHEMAS[kind].names).alias(kind),
        )
        for kind, files in landed.by_kind()
    ]
    return union_all(dfs)


def _split_by_kind(files: DataFrame) -> Landed:
    return Landed.of(
        lambda kind: files.filter(F.col("kind") == kind).select(
            *FILE_WRITE_SCHEMA.names, f"{kind}.*"
        )
    )
