"""Feed health metrics: failed fetches, late-arriving files, schema drift and stale content."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.functions.strict_json import json_type, parse_json, truncate_long_numbers
from docktide.operators.ordering import collapse_unchanged_periods
from docktide.operators.responses import (
    MIN_HTTP_ERROR_STATUS,
    STATION_KINDS,
    TRANSPORT_ERRORS,
    validate_payloads,
    filter_by_kinds,
)
from docktide.operators.runs import entry_count, get_latest_writes
from docktide.session import checkpoint
from docktide.sources.schemas import KINDS, STATIONS_FIELD_PATH, STATUS_ENTRY_SCHEMA


def daily_reliability(responses: DataFrame) -> DataFrame:
    """Count attempts, failures and failures recovered by a retry, per network, feed and UTC day."""
    fetch_key = ["network_id", "kind", "logical_date"]
    day = clock.date_in("fetched_at", "UTC").alias("day")
    # Both sides of the join below use the validation results. Checkpoint to parse bodies only once.
    attempts = checkpoint(
        validate_payloads(filter_by_kinds(responses, KINDS))
        .select("response_id", *fetch_key, day, "fault")
        .distinct()
    )
    successes = (
        attempts.filter("fault IS NULL")
        .groupBy(fetch_key)
        .agg(F.max("response_id").alias("last_success"))
    )
    is_transport_error = F.col("fault").isin(*TRANSPORT_ERRORS)
    return (
        attempts.join(successes, fetch_key, "left")
        .groupBy("network_id", "kind", "day")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(is_transport_error).alias("transport_failures"),
            F.count_if(~is_transport_error).alias("payload_failures"),
            F.expr(
                "count_if(fault IS NOT NULL AND last_success > response_id) AS recovered"
            ),
        )
    )


def daily_landing_delays(
    status: DataFrame, late_threshold_minutes: int = 120
) -> DataFrame:
    """Summarise the delay until each status file's first write, per network and UTC run date.

    A scheduled run starts an hour after its logical time, so by default a file is late once the
    next run is due.
    """
    first_writes = status.groupBy(
        "network_id", "path", clock.instant("metadata.collected_at").alias("run_at")
    ).agg(F.min_by("landed_at", "file_id").alias("landed_at"))
    delay_minutes = (F.unix_micros("landed_at") - F.unix_micros("run_at")) / 60e6
    return (
        first_writes.filter("run_at IS NOT NULL")
        .groupBy("network_id", clock.date_in("run_at", "UTC").alias("day"))
        .agg(
            F.count("*").alias("file_count"),
            F.count_if(delay_minutes > late_threshold_minutes).alias("late_files"),
            F.avg(delay_minutes).alias("mean_minutes"),
            F.max(delay_minutes).alias("longest_minutes"),
        )
    )


def station_field_types(responses: DataFrame) -> DataFrame:
    """Profile station fields by JSON type, with entry and network counts and first/last seen."""
    ok_responses = filter_by_kinds(responses, STATION_KINDS).filter(
        F.col("http_status") < MIN_HTTP_ERROR_STATUS
    )
    parsed, payload = parse_json(ok_responses, truncate_long_numbers(F.col("body")))
    entries = payload["data"]["stations"].cast("array<map<string, variant>>")
    response_cols = ["response_id", "network_id", "kind", "fetched_at"]
    per_response = (
        parsed.select(*response_cols, F.explode(entries).alias("entry"))
        .select(*response_cols, F.explode("entry").alias("field", "value"))
        .groupBy(*response_cols, "field", json_type(F.col("value")).alias("json_type"))
        .agg(F.count("*").alias("logged"))
    )
    # Duplicate responses inflate the counts above. Divide by the number of copies, since
    # deduplicating first would shuffle the response bodies.
    duplicates = (
        ok_responses.groupBy("response_id")
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return (
        per_response.join(duplicates, "response_id", "left")
        .groupBy("kind", "field", "json_type")
        .agg(
            F.expr("sum(logged DIV coalesce(copies, 1)) AS entry_count"),
            F.count_distinct("network_id").alias("network_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def find_stale_periods(status: DataFrame, min_snapshots: int = 3) -> DataFrame:
    """Find periods of consecutive snapshots in which a network served the same set of entries.

    Each array is reduced to a SHA-256 hash of its sorted, distinct entries before any shuffle.
    """

    def serialize_entry(entry: Column) -> Column:
        return F.array_join(
            F.array(*map(entry.getField, STATUS_ENTRY_SCHEMA.names)), ",", ""
        )

    entries = F.transform(STATIONS_FIELD_PATH, serialize_entry)
    content_hash = F.sha2(
        F.array_join(F.sort_array(F.array_distinct(entries)), ";"), 256
    )
    digests = status.select(
        "file_id",
        "network_id",
        "path",
        F.when(entry_count() > 0, content_hash).alias("content"),
    )
    non_empty = get_latest_writes(digests).filter("content IS NOT NULL")
    periods = collapse_unchanged_periods(non_empty, ["network_id"], "content")
    return periods.filter(F.col("snapshot_count") >= min_snapshots).drop("content")
