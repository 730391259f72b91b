"""Readers that parse raw JSON documents into the snapshot table schemas."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.functions.strict_json import with_typed_json
from docktide.sources import schemas
from docktide.sources.filesystem import Location
from docktide.sources.tables import Landed, empty_table
from docktide.threads import parallel_map


def parse_documents(raw_df: DataFrame, kind: str) -> DataFrame:
    """Parse the JSON in ``value``. Malformed JSON produces a row with a null document."""
    parsed_df = with_typed_json(raw_df, F.col("value"), schemas.DOCUMENT_SCHEMAS[kind])
    return parsed_df.select(schemas.SNAPSHOT_SCHEMAS[kind].names)


def read_file_tree(
    spark: SparkSession, store_path: str, network_id: int, streaming: bool = False
) -> Landed:
    """Read one network's files under ``<store_path>/raw/<kind>``, one document per file.

    The directory for a kind may be missing if none of its documents have landed yet.
    """

    def read_kind(kind: str) -> DataFrame:
        if not streaming and not Location(spark, f"{store_path}/raw/{kind}").exists():
            return empty_table(spark, schemas.SNAPSHOT_SCHEMAS[kind])
        reader = spark.readStream if streaming else spark.read
        # Unlike a literal path, a glob is allowed to match nothing when a stream starts.
        text_df = reader.text(
            f"{store_path}/raw/{{{kind}}}", wholetext=True, recursiveFileLookup=True
        )
        return parse_documents(
            _to_file_writes(text_df).withColumn(
                "network_id", _bigint_literal(network_id)
            ),
            kind,
        )

    if not Location(spark, f"{store_path}/raw").exists():
        raise FileNotFoundError(f"There is no folder named raw in {store_path}")
    return Landed.of(read_kind)


def read_payload(
    spark: SparkSession,
    path: str,
    kind: str,
    network_id: int,
    logical_date: str | None = None,
) -> DataFrame:
    """Read a downloaded file as one feed response, using its modification time as ``fetched_at``.

    That time is also the ``response_id``, so a later download for a run replaces an earlier one.
    """
    # Spark skips empty files. The global aggregate still emits a row, which validation rejects.
    payload_df = _to_file_writes(spark.read.text(path, wholetext=True)).agg(
        F.max("value").alias("body"),
        F.coalesce(F.max("landed_at"), F.current_timestamp()).alias("fetched_at"),
    )
    metadata_columns = {
        "response_id": F.unix_micros("fetched_at"),
        "network_id": _bigint_literal(network_id),
        "kind": F.lit(kind),
        "logical_date": F.lit(logical_date).cast("string"),
        "http_status": F.lit(200),
    }
    return payload_df.withColumns(metadata_columns).select(
        schemas.FEED_RESPONSES_SCHEMA.names
    )


def read_named_files(
    spark: SparkSession, kind: str, network_paths: Iterable[tuple[int, str]]
) -> DataFrame:
    """Read documents by ``(network_id, path)``, keeping paths as given and skipping missing files."""

    def resolve_file(network_path: tuple[int, str]) -> tuple[int, str, str] | None:
        location = Location(spark, network_path[1])
        return (*network_path, location.uri()) if location.exists() else None

    existing_files = [*filter(None, parallel_map(resolve_file, set(network_paths)))]
    if not existing_files:
        return empty_table(spark, schemas.SNAPSHOT_SCHEMAS[kind])
    paths_df = spark.createDataFrame(
        existing_files, "network_id bigint, given_path string, path string"
    )
    paths_by_uri = {uri: path for _, path, uri in existing_files}
    text_df = _to_file_writes(
        spark.read.text(list(paths_by_uri.values()), wholetext=True)
    )
    raw_df = text_df.join(
        paths_df.withColumn("path", _normalize_uri("path")), "path"
    ).withColumns(
        {"file_id": F.xxhash64("network_id", "given_path"), "path": F.col("given_path")}
    )
    return parse_documents(raw_df, kind)


def _to_file_writes(text_df: DataFrame) -> DataFrame:
    """Add file metadata. A file holds only its latest write, so a path hash identifies that write."""
    return text_df.select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        _normalize_uri("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        "value",
    )


def _normalize_uri(uri_column: str) -> Column:
    """Normalize ``file:///a`` to ``file:/a``, since Hadoop uses both for URIs without a host."""
    return F.regexp_replace(uri_column, r"^(\w+):///", "$1:/")


def _bigint_literal(value: int) -> Column:
    return F.lit(value).cast("bigint")
