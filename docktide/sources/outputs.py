"""Outputs outside the main stores: published tables and reports, and quarantined input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from docktide.functions import clock
from docktide.session import generate_unique_name
from docktide.sources.filesystem import Location
from docktide.sources.folder_table import PartitionedTable


class InvalidInputError(Exception):
    """Raised for invalid input, such as rows that a job would quarantine outside strict mode."""


class QuarantineTable(PartitionedTable):
    """Stores invalid input. It is mostly JSON text, which zstd compresses far better than Snappy."""

    write_options = {"compression": "zstd"}


def new_version_path(root: str) -> str:
    """Return a unique version path under ``root`` that sorts after earlier versions."""
    return f"{root}/version={generate_unique_name()}"


def find_latest_version(spark: SparkSession, root: str) -> str:
    """Return the path of the latest version under ``root`` that has a ``_SUCCESS`` marker."""
    success_markers = Location(spark, root).find("version=*/_SUCCESS")
    if not success_markers:
        raise FileNotFoundError(f"Nothing has been published under {root}")
    return success_markers[-1].parent.path


def publish(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as a new version of the table at ``root`` and read it back.

    Earlier versions are retained so that readers never see a partially replaced table.
    """
    version_path = new_version_path(root)
    df.write.parquet(version_path)
    return df.sparkSession.read.schema(df.schema).parquet(version_path)


def read_published(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(find_latest_version(spark, root))


def raise_if_invalid(invalid_df: DataFrame, description: str) -> None:
    """Raise ``InvalidInputError`` with a few sample rows if ``invalid_df`` is not empty."""
    sample_rows = invalid_df.take(3)
    if sample_rows:
        raise InvalidInputError(
            f"Found {description}, such as {[row.asDict() for row in sample_rows]}"
        )


def quarantine(
    invalid_df: DataFrame, root: str, key: Sequence[str], arrival_column: str
) -> PartitionedTable:
    """Idempotently append invalid rows, partitioned by the UTC date of ``arrival_column``."""
    quarantine_df = invalid_df.withColumn("day", clock.date_in(arrival_column, "UTC"))
    table = QuarantineTable(
        invalid_df.sparkSession, root, quarantine_df.schema, ["day"], key
    )
    table.append_missing(quarantine_df)
    return table
