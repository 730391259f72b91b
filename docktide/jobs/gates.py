"""Data quality gates. Each quarantines invalid input with a reason, or raises in strict mode."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.operators.file_checks import find_invalid_files
from docktide.operators.responses import validate_payloads, get_invalid_responses
from docktide.session import checkpoint
from docktide.sources.filesystem import Location
from docktide.sources.folder_table import PartitionedTable
from docktide.sources.outputs import raise_if_invalid, quarantine
from docktide.sources.tables import Landed, union_all
from docktide.sources.warehouse import Warehouse


def gate_responses(
    responses: DataFrame, warehouse: Warehouse, strict: bool = False
) -> PartitionedTable:
    """Validate the transport status and structure of responses; return the quarantine table."""
    validation_results = validate_payloads(responses)
    if strict:
        fail_on_invalid_responses(validation_results)
    return quarantine_responses(validation_results, warehouse)


def fail_on_invalid_responses(validation_results: DataFrame) -> None:
    invalid_df = get_invalid_responses(validation_results).select(
        "response_id", "kind", "fault"
    )
    raise_if_invalid(invalid_df, "faulty responses")


def quarantine_responses(
    validation_results: DataFrame, warehouse: Warehouse
) -> PartitionedTable:
    """Quarantine responses that have a ``fault``, including their bodies, without duplicates."""
    invalid_df = get_invalid_responses(validation_results)
    return quarantine(
        invalid_df,
        warehouse.quarantine_path("responses"),
        ["response_id"],
        "fetched_at",
    )


def gate_files(
    landed: Landed, warehouse: Warehouse, strict: bool = False
) -> PartitionedTable:
    """Validate every version of the landed files; return the quarantine table."""
    invalid_df = find_invalid_files(landed)
    if strict:
        raise_if_invalid(invalid_df.select("kind", "path", "fault"), "faulty files")
    return quarantine(
        invalid_df, warehouse.quarantine_path("files"), ["kind", "file_id"], "landed_at"
    )


def validate_new_files(landed: Landed, warehouse: Warehouse) -> None:
    """Run ``gate_files`` incrementally, skipping previously validated documents.

    Progress is tracked as one digest of file ids per kind and landing hour. An hour is validated
    whenever its digest is new, so ids and files may arrive in any order.
    """
    hour = clock.to_epoch_hour("landed_at").alias("hour")
    file_versions = union_all(
        files.select(F.lit(kind).alias("kind"), hour, "file_id", "landed_at")
        for kind, files in landed.by_kind()
    )
    digests = file_versions.groupBy("kind", "hour").agg(
        F.bit_xor(F.xxhash64("file_id", "landed_at")).alias("digest"),
        F.min("file_id").alias("least"),
        F.max("file_id").alias("greatest"),
    )
    digest_log = Location(warehouse.spark, warehouse.table_path("checked_files"))
    if digest_log.exists():
        stored_digests = warehouse.spark.read.schema(digests.schema).parquet(
            digest_log.path
        )
        digests = checkpoint(digests.join(stored_digests, digests.columns, "left_anti"))
        id_ranges = (
            digests.groupBy("kind")
            .agg(F.array(F.min("least"), F.max("greatest")))
            .collect()
        )
        if not id_ranges:
            return
        landed = _filter_by_landing_hours(landed, digests, dict(id_ranges))
    gate_files(landed, warehouse)
    # A plain append is safe: losing a digest only causes its hour to be revalidated.
    digests.write.parquet(digest_log.path, mode="append")


def _filter_by_landing_hours(
    landed: Landed, hours: DataFrame, id_ranges: dict[str, list[int]]
) -> Landed:
    """Return the files that landed in ``hours``, using ``id_ranges`` for Parquet data skipping."""

    def filter_files(kind: str) -> DataFrame:
        candidates = getattr(landed, kind).filter(
            F.col("file_id").between(*id_ranges.get(kind, (1, 0)))
        )
        kind_hours = hours.filter(F.col("kind") == kind)
        return candidates.join(
            kind_hours, clock.to_epoch_hour("landed_at") == F.col("hour"), "left_semi"
        )

    return Landed.of(filter_files)
