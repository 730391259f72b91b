"""Validate feed responses, derive run times and object keys, and build the landing documents."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions import clock, paths
from docktide.functions.strict_json import JsonValue, parse_json
from docktide.operators.ordering import max_row_per_key
from docktide.sources.schemas import FEED_RESPONSES_SCHEMA, KINDS

STATION_KINDS = ("status", "info")

SELECTORS = {
    "status": ("status",),
    "info": ("info",),
    "weather": ("weather",),
    "both": STATION_KINDS,
    "all": KINDS,
}

TRANSPORT_ERRORS = ("no_answer", "http_error")
MIN_HTTP_ERROR_STATUS = 400


class PayloadShape(NamedTuple):
    """Expected payload structure: ``payload[holder][items]`` must be a non-empty list."""

    holder: str
    items: str
    empty_fault: str

    def item_count(self, payload: JsonValue) -> Column:
        return payload[self.holder][self.items].length()

    def first_fault(self, payload: JsonValue) -> Column:
        """Return the error code for a payload with no items, checking the outermost level first."""
        container = payload[self.holder]
        items = container[self.items]
        return (
            F.when(payload.is_absent(), "not_json")
            .when(payload.is_null(), "null_payload")
            .when(~payload.is_object(), "not_object")
            .when(container.is_absent(), f"no_{self.holder}")
            .when(~container.is_object(), f"{self.holder}_not_object")
            .when(items.is_absent(), f"no_{self.items}")
            .when(items.length().isNull(), f"{self.items}_not_list")
            .otherwise(self.empty_fault)
        )


STATION_SHAPE = PayloadShape("data", "stations", "zero_stations")
WEATHER_SHAPE = PayloadShape("hourly", "time", "zero_hours")


def filter_by_kinds(responses: DataFrame, kinds: Sequence[str]) -> DataFrame:
    return responses.filter(F.col("kind").isin(*kinds))


def select_responses(responses: DataFrame, selector: str) -> DataFrame:
    """Filter responses by selector. ``all`` keeps unknown kinds so validation can reject them."""
    if selector not in SELECTORS:
        raise ValueError(
            f"Unknown selector {selector!r}; choose from {', '.join(SELECTORS)}"
        )
    return (
        responses
        if selector == "all"
        else filter_by_kinds(responses, SELECTORS[selector])
    )


def validate_payloads(responses: DataFrame) -> DataFrame:
    """Add ``item_count`` and ``fault``, the first transport or structure error (null if valid)."""
    parsed, payload = parse_json(responses, F.col("body"))
    is_weather = F.col("kind") == "weather"
    item_count = F.when(is_weather, WEATHER_SHAPE.item_count(payload)).otherwise(
        STATION_SHAPE.item_count(payload)
    )
    error_code = (
        F.when(F.isnull("http_status"), "no_answer")
        .when(F.col("http_status") >= MIN_HTTP_ERROR_STATUS, "http_error")
        .when(item_count > 0, None)
        .when(is_weather, WEATHER_SHAPE.first_fault(payload))
        .otherwise(STATION_SHAPE.first_fault(payload))
    )
    return parsed.select(
        *responses.columns, item_count.alias("item_count"), error_code.alias("fault")
    )


def validate_for_landing(responses: DataFrame) -> DataFrame:
    """Validate responses, adding ``fault``, ``collected_at`` and the target ``object_key``.

    The run time is the logical date, falling back to the fetch time in UTC.
    """
    run_time = F.coalesce("logical_date", clock.format_local_time("fetched_at"))
    with_run_time = validate_payloads(responses).withColumn("run_time", run_time)
    with_timestamps = with_run_time.withColumns(
        {"collected_at": clock.normalized("run_time"), "stamp": clock.stamp("run_time")}
    )
    error_code = F.coalesce(
        F.when(~F.col("kind").isin(*KINDS), "unknown_kind"),
        "fault",
        F.when(F.isnull("stamp"), "bad_logical_date"),
    )
    result_columns = {
        "object_key": paths.object_key("kind", "stamp"),
        "fault": error_code,
    }
    return with_timestamps.withColumns(result_columns).drop("run_time", "stamp")


def get_invalid_responses(validated: DataFrame) -> DataFrame:
    """Return the distinct responses that failed validation, with their ``fault``."""
    invalid = validated.filter("fault IS NOT NULL").select(
        *FEED_RESPONSES_SCHEMA.names, "fault"
    )
    return invalid.distinct()


def prepare_landing_documents(validated: DataFrame) -> DataFrame:
    """Return the latest valid response per network and object key as single-line JSON."""
    accepted = validated.filter("fault IS NULL")
    latest = max_row_per_key(accepted, ["network_id", "object_key"], ["response_id"])
    # Safe to replace: in valid JSON, unescaped line breaks and tabs only occur between tokens.
    payload = F.col("body")
    for character in "\r\n\t":
        payload = F.replace(payload, F.lit(character), F.lit(" "))
    document = F.when(F.col("kind") == "weather", F.trim(payload)).otherwise(
        wrap_in_envelope(payload)
    )
    return latest.select(
        "network_id",
        "object_key",
        "response_id",
        "fetched_at",
        "kind",
        document.alias("document"),
    )


def wrap_in_envelope(payload: Column) -> Column:
    """Wrap the raw payload in the snapshot envelope without parsing it, preserving every field."""
    metadata = F.to_json(
        F.struct("collected_at", F.col("item_count").alias("record_count"))
    )
    return F.concat(
        F.lit('{"metadata":'), metadata, F.lit(',"data":'), payload, F.lit("}")
    )


def summarize_documents(lines: DataFrame) -> DataFrame:
    """Extract the document metadata and array lengths from each line of a raw store."""
    parsed, document = parse_json(lines, F.col("value"))
    item_count = F.when(
        F.col("kind") == "weather", WEATHER_SHAPE.item_count(document)
    ).otherwise(STATION_SHAPE.item_count(document["data"]))
    return parsed.select(
        "network_id",
        "object_key",
        "response_id",
        "kind",
        item_count.alias("item_count"),
        document["metadata"]["collected_at"].cast("string").alias("collected_at"),
        document["metadata"]["record_count"].cast("bigint").alias("record_count"),
        document["hourly"]["temperature_2m"].length().alias("temperature_count"),
    )
