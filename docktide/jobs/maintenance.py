"""History maintenance jobs. Each job rewrites only the hourly partitions in which rows change."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.functions.paths import HOUR_PARTITION_COLUMNS
from docktide.jobs.transform import Transform
from docktide.operators.runs import RUN_COLUMNS, assemble_runs
from docktide.operators.weather import find_weather_donors, impute_missing_weather
from docktide.session import checkpoint
from docktide.sources.history import History, with_hour_partitions
from docktide.sources.schemas import NETWORK_HOUR_KEY, SNAPSHOT_KEY
from docktide.sources.tables import Landed


def replace_snapshots(landed: Landed, transform: Transform) -> DataFrame:
    """Reprocess stored snapshots from their current raw files and return the replaced keys.

    Snapshots whose files are incomplete or yield no rows are left unchanged. No new snapshots are
    inserted.
    """
    history = transform.warehouse.history
    history.recover()
    runs = checkpoint(assemble_runs(landed).filter("complete").select(*RUN_COLUMNS))
    old_partitions = checkpoint(
        history.places_of(runs).join(runs, SNAPSHOT_KEY, "left_semi")
    )
    new_df = checkpoint(
        transform.rows_of(runs.join(old_partitions, SNAPSHOT_KEY, "left_semi"), landed)
    )
    replaced_keys = new_df.select(SNAPSHOT_KEY).distinct()
    # A refetched file may have a different timestamp, moving its snapshot to another partition.
    stale_partitions = old_partitions.join(replaced_keys, SNAPSHOT_KEY, "left_semi")
    history.replace(new_df, history.folders_of(stale_partitions))
    return replaced_keys


def repair_weather(history: History, max_age_hours: int = 3) -> None:
    """Forward-fill readings that matched no forecast with their network's most recent weather.

    Imputed rows record their donor's hour, which also prevents them from being used as donors.
    """
    history.recover()
    stored_df = history.read()
    is_missing = F.isnull("weather_time")
    gaps = (
        stored_df.filter(is_missing)
        .select(*NETWORK_HOUR_KEY, *HOUR_PARTITION_COLUMNS)
        .distinct()
    )
    updates = checkpoint(
        gaps.join(find_weather_donors(stored_df, max_age_hours), NETWORK_HOUR_KEY)
    )
    partitions = history.folders_of(updates)
    donors = updates.drop(*HOUR_PARTITION_COLUMNS).dropDuplicates(NETWORK_HOUR_KEY)
    history.update(
        partitions, is_missing, lambda df: impute_missing_weather(df, donors)
    )


def compact_days(history: History, start_date: date, end_date: date) -> None:
    """Compact the files in a date range in place, dropping duplicate rows."""
    history.recover()
    stored_df = history.read_days(start_date, end_date)
    history.write_distinct(stored_df, superseding=history.folders_of(stored_df))


def compact_into(readings: DataFrame, history: History) -> None:
    """Deduplicate and compact ``readings`` into ``history``, which may also be their source.

    Snapshots already in the history are compacted in place rather than inserted again.
    """
    df = with_hour_partitions(readings)
    join_keys = [*SNAPSHOT_KEY, *HOUR_PARTITION_COLUMNS]
    stored_df = history.read_beside(df)
    new_df = df.join(stored_df.select(join_keys).distinct(), join_keys, "left_anti")
    merged_df = stored_df.unionByName(new_df, allowMissingColumns=True)
    history.write_distinct(merged_df, superseding=history.folders_of(stored_df))
