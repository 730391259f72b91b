"""Extract job: validate feed responses and land the valid ones as raw JSON documents."""

from pyspark.sql import DataFrame

from docktide.jobs.gates import fail_on_invalid_responses, quarantine_responses
from docktide.operators.responses import (
    prepare_landing_documents,
    validate_for_landing,
    select_responses,
)
from docktide.session import checkpoint
from docktide.sources.warehouse import Warehouse
from docktide.threads import run_concurrently


def extract(
    responses: DataFrame,
    warehouse: Warehouse,
    selector: str = "all",
    strict: bool = False,
) -> DataFrame:
    """Land responses from the selected feeds and return the validation result for each.

    An existing object key is overwritten only by a response with a higher id, so reruns and late
    or rejected responses cannot overwrite newer data.

    Args:
        responses: Logged feed responses, see ``schemas.FEED_RESPONSES_SCHEMA``.
        warehouse: Destination for the documents and for rejected responses with their reasons.
        selector: ``status``, ``info``, ``weather``, ``both`` (the two station feeds) or ``all``.
        strict: Fail before landing anything if a response is rejected.
    """
    validation_results = checkpoint(
        validate_for_landing(select_responses(responses, selector))
    )
    if strict:
        fail_on_invalid_responses(validation_results)
    run_concurrently(
        warehouse.spark,
        lambda: quarantine_responses(validation_results, warehouse),
        lambda: warehouse.raw.land(prepare_landing_documents(validation_results)),
    )
    return validation_results.select(
        "response_id", "network_id", "kind", "object_key", "fault"
    )
