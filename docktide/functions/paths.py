"""Snapshot timestamps and the partition paths and object keys derived from them."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_PARTITION_COLUMNS = ("year", "month", "day", "hour")

# Matches a raw filename and captures its snapshot timestamp.
SNAPSHOT_FILENAME_PATTERN = r"snapshot_(\d{8}T\d{6}Z)\.json"

# Schedulers pass s3:// URIs, but Hadoop's connector expects s3a://.
GIVEN_SCHEME, HADOOP_SCHEME = "s3://", "s3a://"


def extract_path_timestamp(path: Column | str) -> Column:
    """Return the ``YYYYMMDDTHHMMSSZ`` timestamp in a raw filename, or null if it has none."""
    return F.nullif(F.regexp_extract(path, SNAPSHOT_FILENAME_PATTERN, 1), F.lit(""))


def stamp_day(timestamp: Column | str) -> Column:
    """Return the ``YYYYMMDD`` prefix of a snapshot timestamp, which preserves sort order."""
    return F.substring(timestamp, 1, 8)


def format_compact_date(day: date) -> str:
    """Format a date as ``YYYYMMDD`` to match the snapshot timestamp prefix."""
    return day.isoformat().replace("-", "")


def timestamp_partition_values(timestamp: Column | str) -> dict[str, Column]:
    """Return the zero-padded year, month, day and hour of a snapshot timestamp."""
    return {
        "year": F.substring(timestamp, 1, 4),
        "month": F.substring(timestamp, 5, 2),
        "day": F.substring(timestamp, 7, 2),
        "hour": F.substring(timestamp, 10, 2),
    }


def run_time_partition_values(run_time: Column | str) -> dict[str, Column]:
    """Return the partition values of a validated run time. Date-only values default to midnight."""
    return {
        "year": F.substring(run_time, 1, 4),
        "month": F.substring(run_time, 6, 2),
        "day": F.substring(run_time, 9, 2),
        "hour": F.lpad(F.substring(run_time, 12, 2), 2, "0"),
    }


def folder_path(partition_values: Mapping[str, Column]) -> Column:
    """Return a Hive-style ``name=value/name=value`` path, or null if any value is null."""
    parts = []
    for name, value in partition_values.items():
        parts += [F.lit(f"/{name}=" if parts else f"{name}="), value.cast("string")]
    return F.concat(*parts)


def object_key(kind: Column | str, timestamp: Column | str) -> Column:
    """Build the object key of a raw document within its network's store."""
    return F.concat(
        F.lit("raw/"),
        kind,
        F.lit("/"),
        folder_path(timestamp_partition_values(timestamp)),
        F.lit("/snapshot_"),
        timestamp,
        F.lit(".json"),
    )


def hadoop_path(path: Column | str) -> Column:
    """Replace the ``s3://`` scheme with the ``s3a://`` scheme that Hadoop expects."""
    return F.replace(path, F.lit(GIVEN_SCHEME), F.lit(HADOOP_SCHEME))
