"""Scheduled hourly job: extract all three feeds, then transform the runs that are now complete."""

from pyspark.sql import DataFrame

from docktide.functions.paths import extract_path_timestamp
from docktide.jobs.extract import extract
from docktide.jobs.transform import Transform
from docktide.session import broadcast_if_small, checkpoint
from docktide.sources.raw_store import (
    expand_partitions_to_all_kinds,
    as_landed,
    with_raw_partitions,
)
from docktide.sources.schemas import SNAPSHOT_KEY


def run_hourly(responses: DataFrame, transform: Transform) -> DataFrame:
    """Land ``responses``, transform the affected hours, and return the runs still pending.

    The transform reads from the raw store, so a retried feed completes a run whose other feeds
    landed earlier. The affected hours come from all valid responses, including previously landed
    ones, so a restart after landing resumes the same work. No other raw partitions are read, and
    documents of already stored runs aren't parsed.
    """
    raw_store = transform.warehouse.raw
    validation_results = extract(
        responses, transform.warehouse, "all", transform.strict
    )
    partitions = raw_store.folders_of(
        with_raw_partitions(validation_results.filter("fault IS NULL"))
    )
    raw_df = raw_store.read(expand_partitions_to_all_kinds(partitions)).withColumn(
        "snapshot_id", extract_path_timestamp("object_key")
    )
    if not transform.warehouse.history.is_new():
        new_snapshots = transform.unstored(raw_df.select(SNAPSHOT_KEY).distinct())
        raw_df = raw_df.join(
            broadcast_if_small(new_snapshots), SNAPSHOT_KEY, "left_semi"
        )
    return transform.landed_runs(as_landed(raw_df).stored_by(checkpoint)).held
