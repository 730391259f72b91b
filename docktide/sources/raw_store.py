"""The landing zone: accepted documents stored as JSON Lines, partitioned by kind and hour.

One object per document would create billions of small files, so each hour's documents share files.
Each line is a document in the format consumers expect, plus a trailing ``_landing`` metadata field
that records the document's network and object key.
"""

import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.functions.paths import (
    HOUR_PARTITION_COLUMNS,
    format_compact_date,
    timestamp_partition_values,
    extract_path_timestamp,
)
from docktide.sources import schemas
from docktide.sources.documents import parse_documents, read_file_tree
from docktide.sources.folder_table import VISIBLE_FILE_GLOB, PartitionedTable
from docktide.sources.outputs import InvalidInputError
from docktide.sources.schemas import INSTANT, LONG, TEXT
from docktide.sources.tables import Landed

RAW_PARTITION_COLUMNS = ("kind", *HOUR_PARTITION_COLUMNS)

LANDING_SCHEMA = schemas.struct(
    network_id=LONG, object_key=TEXT, response_id=LONG, fetched_at=INSTANT
)
_LANDING_MEMBER = ',"_landing":'
_LANDING_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_OBJECT_KEY_PATTERN = re.compile(r"raw/(\w+/year=\d+/month=\d+/day=\d+/hour=\d+)/[^/]+")


class RawStore(PartitionedTable):
    """Stores the document with the highest ``response_id`` for each network and object key."""

    file_format = "text"

    def __init__(self, spark: SparkSession, root: str):
        line_schema = schemas.struct(
            value=TEXT, **dict.fromkeys(RAW_PARTITION_COLUMNS, TEXT)
        )
        super().__init__(
            spark,
            root,
            line_schema,
            RAW_PARTITION_COLUMNS,
            ["network_id", "object_key"],
        )

    def land(self, documents_df: DataFrame) -> None:
        """Upsert documents: one row per key with ``kind``, ``document`` and ``LANDING_SCHEMA`` fields."""
        metadata_json = F.to_json(
            F.struct(*LANDING_SCHEMA.names), _LANDING_JSON_OPTIONS
        )
        document_prefix = F.left("document", F.length("document") - 1)
        json_line = F.concat(
            document_prefix, F.lit(_LANDING_MEMBER), metadata_json, F.lit("}")
        )
        lines_df = with_raw_partitions(documents_df).withColumn("value", json_line)
        self.upsert(
            lines_df.select("value", *RAW_PARTITION_COLUMNS, *LANDING_SCHEMA.names),
            ["response_id"],
        )

    def read_days(self, start_date: date, end_date: date) -> DataFrame:
        """Read the documents in an inclusive date range, pruning all other partitions."""
        day = F.concat("year", "month", "day")
        return self.read().filter(
            day.between(format_compact_date(start_date), format_compact_date(end_date))
        )

    def read_keys(self, keys: Iterable[tuple[int, str]]) -> DataFrame:
        """Read documents by ``(network_id, object_key)``, skipping missing or malformed keys."""
        valid_keys = {
            (network_id, key)
            for network_id, key in keys
            if _OBJECT_KEY_PATTERN.fullmatch(key)
        }
        partitions = {
            f"kind={_OBJECT_KEY_PATTERN.fullmatch(key)[1]}" for _, key in valid_keys
        }
        keys_df = self.spark.createDataFrame(
            sorted(valid_keys), "network_id bigint, object_key string"
        )
        return self.read(partitions).join(keys_df, self.key, "left_semi")

    def stream(self) -> DataFrame:
        """Stream documents as they land. Rewriting a partition redelivers its unchanged documents."""
        # A file is missing only if it was superseded, in which case another file holds its lines.
        reader = self.spark.readStream.option("ignoreMissingFiles", True)
        lines_df = self._from_files(
            reader.text(self.root.path, recursiveFileLookup=True)
        )
        return lines_df.withColumn("kind", F.split("object_key", "/")[1])

    def _from_files(self, df: DataFrame) -> DataFrame:
        # Extract the key from the trailing metadata to avoid parsing the whole document.
        suffix = F.substring_index("value", _LANDING_MEMBER, -1)
        metadata = F.from_json(
            F.left(suffix, F.length(suffix) - 1), LANDING_SCHEMA, _LANDING_JSON_OPTIONS
        )
        return df.select("*", F.inline(F.array(metadata)))


def with_raw_partitions(documents_df: DataFrame) -> DataFrame:
    """Add the hourly partition columns derived from the timestamp in ``object_key``."""
    return documents_df.withColumns(
        timestamp_partition_values(extract_path_timestamp("object_key"))
    )


def expand_partitions_to_all_kinds(partitions: Iterable[str]) -> list[str]:
    """Return the raw partition paths of all three kinds for the hours in ``partitions``."""
    hour_paths = {path.partition("/")[2] for path in partitions}
    return sorted(
        f"kind={kind}/{hour_path}" for kind in schemas.KINDS for hour_path in hour_paths
    )


def as_landed(lines_df: DataFrame) -> Landed:
    """Parse ``RawStore`` rows into the snapshot schemas that the transform expects."""
    raw_df = lines_df.withColumnsRenamed(
        {"response_id": "file_id", "object_key": "path", "fetched_at": "landed_at"}
    )
    return Landed.of(
        lambda kind: parse_documents(raw_df.filter(F.col("kind") == kind), kind)
    )


def read_store(
    spark: SparkSession,
    store_path: str,
    network_id: int,
    streaming: bool = False,
    date_range: tuple[date, date] = (date.min, date.max),
) -> Landed:
    """Read ``<store_path>/raw`` as either a ``RawStore`` or a tree of one network's JSON files.

    ``date_range`` applies only to batch reads of a ``RawStore``. An unrecognized layout raises
    ``InvalidInputError``, since an empty result would look like success.
    """
    raw_store = RawStore(spark, f"{store_path}/raw")
    entry_names = {entry.name for entry in raw_store.root.find(VISIBLE_FILE_GLOB)}
    is_file_tree = not entry_names.isdisjoint(schemas.KINDS)
    is_raw_store = not entry_names.isdisjoint(f"kind={kind}" for kind in schemas.KINDS)
    if entry_names and is_file_tree == is_raw_store:
        raise InvalidInputError(
            f"The layout of {raw_store.root.path} is unknown: it holds {sorted(entry_names)[:6]}"
        )
    if is_raw_store or (not entry_names and (raw_store.root / "_staged").exists()):
        return as_landed(
            raw_store.stream() if streaming else raw_store.read_days(*date_range)
        )
    return read_file_tree(spark, store_path, network_id, streaming)
