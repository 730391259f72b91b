"""Core transform: enrich each status entry with station information and hourly weather.

Multiple runs are enriched in one batch. A run's three documents are joined on their file ids, so
runs are independent and a large network is spread over as many tasks as it has runs. Entries are
then matched within their run's partition, so exploded rows are never shuffled.

Documents compress about 50x in Parquet, so Spark would underestimate their size and broadcast
them. The join hints in this module prevent that.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktide.functions import clock, paths
from docktide.operators import flatten
from docktide.operators.runs import RUN_COLUMNS, entry_count, assemble_runs
from docktide.partitioning import TASK_COLUMN, WriteLayout, hour_block, polling_salt
from docktide.session import checkpoint, semi_join_on_keys, materialize
from docktide.sources.schemas import (
    INFO_ENTRY_SCHEMA,
    READINGS_SCHEMA,
    SNAPSHOT_KEY,
    STATIONS_FIELD_PATH,
    STATUS_ENTRY_SCHEMA,
)
from docktide.sources.tables import Landed, union_all

# Columns that determine which partition a run or document is assigned to.
PARTITION_KEY = ["block", "lane"]


@dataclass(frozen=True)
class JoinOptions:
    """Options for joining readings with station information and forecasts.

    Attributes:
        weather_zone: Time zone used to interpret forecast time labels. Passing the session time
            zone is equivalent to a plain ``to_timestamp`` of the labels.
        naive_zone: Time zone assumed when ``collected_at`` has no offset.
        fan_out: If true, duplicate station descriptions or forecast hours produce one row per
            match, as in a plain left join. Otherwise only the last match in the array is used.
    """

    weather_zone: str = clock.LOCAL_ZONE
    naive_zone: str = "UTC"
    fan_out: bool = True


def enrich_landed(
    landed: Landed, weather_codes: DataFrame, options: JoinOptions = JoinOptions()
) -> DataFrame:
    """Enrich every run whose three documents have landed, using the latest write of each."""
    runs = checkpoint(assemble_runs(landed).filter("complete").select(*RUN_COLUMNS))
    return enrich_runs(runs, landed, weather_codes, options)


def enrich_runs(
    runs: DataFrame,
    landed: Landed,
    weather_codes: DataFrame,
    options: JoinOptions = JoinOptions(),
    by_hours: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the readings of ``runs``, plus ``position`` in the status array and ``has_station``.

    Station and weather columns are null where there is no match. Runs without a valid
    ``collected_at`` are dropped. A run's ``keep`` columns are passed through to its rows.

    With ``by_hours``, runs from adjacent hours share a task, so the output can be written to hourly
    partitions without another shuffle. This requires an extra pass to count the entries.
    """
    hour_match = clock.floor_to_hour(clock.instant("collected_at", options.naive_zone))
    runs_with_hour = runs.select(*RUN_COLUMNS, *keep, hour_match.alias("hour_match"))
    runs_with_hour = runs_with_hour.filter(clock.is_valid_timestamp("collected_at"))
    if by_hours:
        # Info documents are the largest, so each run takes its info document's partition key.
        partition_keys = (
            _with_partition_key(landed, "info")
            .select("info_file_id", *PARTITION_KEY)
            .distinct()
        )
        runs_with_hour = materialize(
            runs_with_hour.join(partition_keys, "info_file_id")
        )

    # Weather is constant within a run, so join it before exploding the station arrays.
    forecasts = flatten.with_matching_forecast(
        _join_document(runs_with_hour, landed, "weather", "hourly"),
        options.weather_zone,
        only_last=not options.fan_out,
    )
    with_weather = flatten.with_weather_description(forecasts, weather_codes)
    if by_hours:
        documents = _join_copartitioned_lists(
            with_weather, landed, _assign_run_partitions(runs_with_hour, landed)
        )
    else:
        with_status = _join_document(
            with_weather, landed, "status", _field_lists("status")
        )
        documents = _join_document(with_status, landed, "info", _field_lists("info"))
    enriched = _join_status_with_info(documents, options.fan_out)
    return enriched.select(*READINGS_SCHEMA.names, "position", "has_station", *keep)


def join_coverage(enriched: DataFrame) -> DataFrame:
    """Count each run's enriched rows with no station or weather match, or with null values."""
    return enriched.groupBy(SNAPSHOT_KEY).agg(
        F.count("*").alias("row_count"),
        F.max("position").cast("bigint").alias("status_entries"),
        F.expr("count_if(lat IS NULL) AS null_lat_rows"),
        F.expr("count_if(NOT has_station) AS no_station_rows"),
        F.expr("count_if(temperature IS NULL) AS null_temperature_rows"),
        F.expr("count_if(weather_time IS NULL) AS no_weather_rows"),
        F.count_if(F.isnotnull("weather_code") & F.isnull("weather_description")).alias(
            "unknown_code_rows"
        ),
    )


def _join_document(
    runs: DataFrame, landed: Landed, kind: str, payload_col: Column | str
) -> DataFrame:
    join_key = f"{kind}_file_id"
    documents = getattr(landed, kind).select(
        F.col("file_id").alias(join_key), payload_col
    )
    return runs.hint("shuffle_hash").join(documents, join_key)


def _field_lists(kind: str) -> Column:
    """Convert a document's entries to a struct of arrays, which compresses better in a shuffle."""
    fields = (STATUS_ENTRY_SCHEMA if kind == "status" else INFO_ENTRY_SCHEMA).names
    return F.struct(
        *(F.col(f"{STATIONS_FIELD_PATH}.{name}").alias(name) for name in fields)
    ).alias(kind)


def _with_partition_key(landed: Landed, kind: str) -> DataFrame:
    """Return status or info documents with a ``PARTITION_KEY`` from their own time and network."""
    timestamp = F.coalesce(
        clock.stamp("metadata.collected_at"),
        paths.extract_path_timestamp("path"),
        F.date_format("landed_at", "yyyyMMdd'T'HHmmss'Z'"),
    )
    documents = getattr(landed, kind).withColumn("stamp", timestamp)
    return documents.select(
        F.col("file_id").alias(f"{kind}_file_id"),
        hour_block(**paths.timestamp_partition_values("stamp")).alias("block"),
        polling_salt("stamp").alias("lane"),
        entry_count().alias("entries"),
        _field_lists(kind),
    )


def _with_source_partition(status: DataFrame) -> DataFrame:
    return status.withColumn("own_place", F.struct(*PARTITION_KEY)).drop(*PARTITION_KEY)


def _is_cross_partition() -> Column:
    return F.col("own_place") != F.struct(*PARTITION_KEY)


def _assign_run_partitions(runs: DataFrame, landed: Landed) -> DataFrame:
    """Return each run's ``PARTITION_KEY`` and its number of status ``entries``.

    ``is_apart`` is true if the run's status document has a different partition key.
    """
    documents = _with_source_partition(_with_partition_key(landed, "status"))
    joined = runs.hint("shuffle_hash").join(documents, "status_file_id")
    run_partitions = joined.select(
        "status_file_id",
        *PARTITION_KEY,
        "entries",
        _is_cross_partition().alias("is_apart"),
    )
    return materialize(run_partitions)


def _replicate_status(run_partitions: DataFrame, landed: Landed) -> DataFrame:
    """Return each status document, plus a replica for every other partition that needs it."""
    status = _with_partition_key(landed, "status")
    targets = run_partitions.filter("is_apart").select("status_file_id", *PARTITION_KEY)
    if targets.isEmpty():
        return status
    to_replicate = _with_source_partition(
        semi_join_on_keys(status, targets.select("status_file_id"))
    )
    replicas = (
        targets.distinct()
        .hint("shuffle_hash")
        .join(to_replicate, "status_file_id")
        .filter(_is_cross_partition())
    )
    return status.unionByName(replicas.drop("own_place"))


def _join_copartitioned_lists(
    runs: DataFrame, landed: Landed, run_partitions: DataFrame
) -> DataFrame:
    """Join runs with their ``status`` and ``info`` arrays, shuffled directly to the run's task."""
    info = _with_partition_key(landed, "info")
    counts = union_all(df.select("block", "entries") for df in (run_partitions, info))
    layout = WriteLayout.of(counts, F.col("block"), "entries")
    partition_cols = [*map(F.col, PARTITION_KEY)]
    status = layout.deal(
        _replicate_status(run_partitions, landed).drop("entries"),
        *partition_cols,
        order=["lane"],
    )
    info = layout.deal(info, *partition_cols, order=["lane"]).select(
        TASK_COLUMN, "info_file_id", "info"
    )
    partitioned_runs = layout.deal(runs, *partition_cols).hint("shuffle_hash")
    # An inner join here would make Spark shuffle again for the next join. Runs without a status
    # array still produce no readings.
    with_status = partitioned_runs.join(
        status, [TASK_COLUMN, "status_file_id", *PARTITION_KEY], "left"
    )
    return with_status.hint("shuffle_hash").join(info, [TASK_COLUMN, "info_file_id"])


def _join_status_with_info(documents: DataFrame, fan_out: bool) -> DataFrame:
    """Left join each row's ``status`` array with its ``info`` array using a window over both.

    The window's partition key includes the documents' join key, so no shuffle is needed.
    """
    station_ids = F.concat(
        *(F.coalesce(f"{kind}.station_id", F.array()) for kind in ("status", "info"))
    )
    index = F.col("index")
    status_count = F.coalesce(F.array_size("status.station_id"), F.lit(0))
    info = {
        name: F.get(f"info.{name}", index - status_count)
        for name in INFO_ENTRY_SCHEMA.names
    }
    entry = F.struct(
        *(
            F.get(f"status.{name}", index).alias(name)
            for name in STATUS_ENTRY_SCHEMA.names
        )
    )
    description = F.struct(
        index, *(info[name].alias(name) for name in flatten.DESCRIPTION_COLUMNS)
    )
    entries = documents.select(
        "*", F.posexplode(station_ids).alias("index", "station_id")
    ).withColumns(
        {
            "position": F.when(index < status_count, index + 1),
            "entry": entry,
            "description": F.when(info["station_id"].isNotNull(), description),
        }
    )
    join_keys = [
        name for name in ("info_file_id", TASK_COLUMN) if name in documents.columns
    ]
    station_window = Window.partitionBy(
        *join_keys, "station_id", *SNAPSHOT_KEY, "forecast_number"
    )
    if fan_out:
        matches = F.collect_list("description").over(station_window)
    else:
        matches = F.array(F.max("description").over(station_window))
    return (
        entries.drop("status", "info")
        .withColumn("matches", matches)
        .filter("position IS NOT NULL")
        .withColumn("match", F.explode_outer("matches"))
        .withColumns(
            {
                **{
                    name: F.col("entry")[field]
                    for name, field in flatten.STATUS_COLUMNS.items()
                },
                **{name: F.col("match")[name] for name in flatten.DESCRIPTION_COLUMNS},
                "has_station": F.isnotnull("match"),
            }
        )
    )
