"""Group landed files into runs.

These operators use only a few metadata columns per file. The result is a list of *runs*:
``network_id``, ``snapshot_id``, ``collected_at`` and one ``<kind>_file_id`` per kind. Station lists
are read downstream, and only for the runs that remain after filtering.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions import clock, paths
from docktide.operators.ordering import max_row_per_key
from docktide.sources.schemas import KINDS, SNAPSHOT_KEY, STATIONS_FIELD_PATH
from docktide.sources.tables import Landed, union_all

FILE_ID_COLUMNS = tuple(f"{kind}_file_id" for kind in KINDS)
ARRIVAL_COLUMNS = tuple(f"{kind}_landed_at" for kind in KINDS)
STATUS_METADATA_COLUMNS = ("path", "collected_at", "entry_count")
RUN_COLUMNS = (*SNAPSHOT_KEY, "collected_at", *FILE_ID_COLUMNS)


def entry_count() -> Column:
    """Return the length of a document's station list, or 0 if missing. Reads only the ids."""
    return F.coalesce(F.array_size(f"{STATIONS_FIELD_PATH}.station_id"), F.lit(0)).cast(
        "bigint"
    )


def filter_timestamped_files(snapshots: DataFrame) -> DataFrame:
    """Keep files whose path contains a timestamp, and add that timestamp as ``snapshot_id``."""
    timestamped = snapshots.filter(F.col("path").rlike(paths.SNAPSHOT_FILENAME_PATTERN))
    return timestamped.withColumn("snapshot_id", paths.extract_path_timestamp("path"))


def get_latest_writes(snapshots: DataFrame) -> DataFrame:
    """Return the timestamped file with the highest ``file_id`` for each snapshot."""
    return max_row_per_key(
        filter_timestamped_files(snapshots), SNAPSHOT_KEY, ["file_id"]
    )


def filter_by_date_range(landed: Landed, start_date: date, end_date: date) -> Landed:
    """Keep files whose path timestamp is dated from ``start_date`` to ``end_date``, inclusive."""
    if start_date > end_date:
        raise ValueError(
            f"The first day, {start_date}, is after the last day, {end_date}"
        )
    file_date = paths.stamp_day(paths.extract_path_timestamp("path"))
    in_range = file_date.between(
        paths.format_compact_date(start_date), paths.format_compact_date(end_date)
    )
    return Landed(*(snapshots.filter(in_range) for snapshots in landed))


def filter_by_file_id_range(runs: DataFrame, landed: Landed) -> Landed:
    """For each kind, keep files between the minimum and maximum id referenced by ``runs``.

    Ids increase over time and the filter is pushed down to Parquet, so a small batch of runs
    avoids scanning the full history.
    """
    bounds = runs.agg(
        *(F.array(F.min(name), F.max(name)) for name in FILE_ID_COLUMNS)
    ).first()
    range_filters = (
        F.col("file_id").between(min_id, max_id) for min_id, max_id in bounds
    )
    return Landed(
        *(files.filter(in_range) for files, in_range in zip(landed, range_filters))
    )


def build_file_index(landed: Landed) -> DataFrame:
    """Build an index of timestamped files by ``kind``, without their documents.

    Status files also populate ``STATUS_METADATA_COLUMNS``.
    """
    status_metadata = [
        "path",
        "metadata.collected_at",
        entry_count().alias("entry_count"),
    ]
    index_dfs = [
        filter_timestamped_files(snapshots).select(
            F.lit(kind).alias("kind"),
            *SNAPSHOT_KEY,
            "file_id",
            "landed_at",
            *(status_metadata if kind == "status" else []),
        )
        for kind, snapshots in landed.by_kind()
    ]
    return union_all(index_dfs)


def _column_for_kind(kind: str, column: str) -> Column:
    return F.when(F.col("kind") == kind, F.col(column))


def first_arrival_aggregates() -> list[Column]:
    """Return aggregates for each kind's earliest ``landed_at`` over a run's file index rows."""
    return [
        F.min(_column_for_kind(kind, "landed_at")).alias(name)
        for kind, name in zip(KINDS, ARRIVAL_COLUMNS)
    ]


def assemble_runs(landed: Landed, first_writes: bool = False) -> DataFrame:
    """Return each kind's latest (or first) write and first arrival per network and snapshot."""
    agg_fn, agg_by_fn = (F.min, F.min_by) if first_writes else (F.max, F.max_by)
    runs = (
        build_file_index(landed)
        .groupBy(SNAPSHOT_KEY)
        .agg(
            *(
                agg_fn(_column_for_kind(kind, "file_id")).alias(f"{kind}_file_id")
                for kind in KINDS
            ),
            *first_arrival_aggregates(),
            *(
                agg_by_fn(name, _column_for_kind("status", "file_id")).alias(name)
                for name in STATUS_METADATA_COLUMNS
            ),
            F.count("*").alias("write_count"),
        )
    )
    is_complete = F.expr(
        " AND ".join(f"{file_id} IS NOT NULL" for file_id in FILE_ID_COLUMNS)
    )
    return runs.withColumns(
        {
            "complete": is_complete,
            "ready_at": F.when(is_complete, F.greatest(*ARRIVAL_COLUMNS)),
        }
    )


def missing_kinds() -> Column:
    """Return a comma-separated list of the file kinds missing from a run."""
    return F.concat_ws(
        ",", *(F.when(F.isnull(f"{kind}_file_id"), kind) for kind in KINDS)
    )


def hold_reason() -> Column:
    """Return the reason an assembled run would produce no rows, or null if it produces any."""
    return (
        F.when(~F.col("complete"), "incomplete")
        .when(~clock.is_valid_timestamp("collected_at"), "bad_time")
        .when(F.col("entry_count") == 0, "no_stations")
    )


def find_unprocessed_snapshots(landed: Landed, readings: DataFrame) -> DataFrame:
    """Find status snapshots not in ``readings``, marked ``ready`` if both other files exist."""
    runs = assemble_runs(landed).join(
        readings.select(SNAPSHOT_KEY).distinct(), SNAPSHOT_KEY, "anti"
    )
    return runs.filter("status_file_id IS NOT NULL").selectExpr(
        *SNAPSHOT_KEY, "path AS status_path", "entry_count", "complete AS ready"
    )


def resolve_snapshot_ids(status: DataFrame) -> DataFrame:
    """Derive each status write's snapshot id, id source, partition path and collection hour."""
    timestamps = status.select(
        "file_id", "network_id", "path", "metadata.collected_at"
    ).withColumns(
        {
            "from_path": paths.extract_path_timestamp("path"),
            "from_time": clock.stamp("collected_at"),
        }
    )
    id_source = F.when(F.isnotnull("from_path"), "path").when(
        F.isnotnull("from_time"), "collected_at"
    )
    return timestamps.select(
        "file_id",
        "network_id",
        F.coalesce("from_path", "from_time").alias("snapshot_id"),
        id_source.alias("id_source"),
        paths.folder_path(paths.timestamp_partition_values("from_time")).alias(
            "folder"
        ),
        clock.floor_to_hour(clock.instant("collected_at")).alias("hour_match"),
        clock.offset_minutes("collected_at").alias("offset_minutes"),
    )


def resolve_calls(calls: DataFrame, landed: Landed) -> DataFrame:
    """Resolve each call's three paths to a run, with ``call_id`` and a nullable ``failure``.

    The snapshot id is the status path's timestamp, falling back to the run's wall-clock time.
    """
    resolved = calls.withColumns(
        {f"{kind}_path": paths.hadoop_path(f"{kind}_path") for kind in KINDS}
    )
    status_metadata = [
        F.max_by("metadata.collected_at", "file_id").alias("collected_at"),
        F.max_by(entry_count(), "file_id").alias("entry_count"),
    ]
    for kind, snapshots in landed.by_kind():
        latest_files = snapshots.groupBy(
            "network_id", F.col("path").alias(f"{kind}_path")
        ).agg(
            F.max("file_id").alias(f"{kind}_file_id"),
            *(status_metadata if kind == "status" else []),
        )
        resolved = resolved.join(latest_files, ["network_id", f"{kind}_path"], "left")
    failure = (
        F.when(missing_kinds() != "", "absent_file")
        .when(F.col("entry_count") == 0, "no_stations")
        .when(~clock.is_valid_timestamp("collected_at"), "bad_time")
    )
    snapshot_id = F.coalesce(
        paths.extract_path_timestamp("status_path"), clock.stamp("collected_at")
    )
    return resolved.withColumn("snapshot_id", snapshot_id).select(
        "call_id", *RUN_COLUMNS, failure.alias("failure")
    )


def assign_call_outcomes(resolved: DataFrame, stored_snapshots: DataFrame) -> DataFrame:
    """Add each call's ``outcome``: ``failed``, ``written``, or ``skipped`` if already stored.

    Calls are applied in ``call_id`` order, so a snapshot is written by its first valid call.
    """
    calls_to_write = (
        resolved.filter("failure IS NULL")
        .groupBy(SNAPSHOT_KEY)
        .agg(F.min("call_id").alias("call_id"))
        .join(stored_snapshots, SNAPSHOT_KEY, "left_anti")
        .select("call_id", F.lit(True).alias("writes"))
    )
    outcome = F.when(F.col("writes"), "written").when(F.isnull("failure"), "skipped")
    flagged = resolved.join(calls_to_write, "call_id", "left")
    return flagged.withColumn("outcome", outcome.otherwise("failed")).drop("writes")
