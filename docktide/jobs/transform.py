"""The transform job: enrich landed runs and append each snapshot to the history exactly once."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.functions.paths import (
    GIVEN_SCHEME,
    HADOOP_SCHEME,
    run_time_partition_values,
)
from docktide.jobs.gates import validate_new_files
from docktide.operators import runs as run_lists
from docktide.operators.enrich import JoinOptions, enrich_runs
from docktide.operators.ordering import max_row_per_key
from docktide.session import checkpoint
from docktide.sources.documents import read_named_files
from docktide.sources.history import ORIGIN_SCHEMA
from docktide.sources.outputs import raise_if_invalid, publish, read_published
from docktide.sources.raw_store import as_landed
from docktide.sources.schemas import (
    KINDS,
    READINGS_SCHEMA,
    SNAPSHOT_KEY,
    TRANSFORM_CALLS_SCHEMA,
)
from docktide.sources.tables import Landed
from docktide.sources.warehouse import Warehouse
from docktide.sources.weather_codes import builtin_codes
from docktide.threads import run_concurrently

HELD_RUNS = "held_runs"
CALL_REPORT_COLUMNS = ("call_id", *SNAPSHOT_KEY, "outcome", "failure")


class TransformCall(NamedTuple):
    """The three input paths of one run: JSON files, or object keys reported by the extract job.

    ``s3://`` and ``s3a://`` paths are both accepted.
    """

    network_id: int
    status_path: str
    info_path: str
    weather_path: str

    def file(self, kind: str) -> tuple[int, str]:
        return self.network_id, getattr(self, f"{kind}_path").replace(
            GIVEN_SCHEME, HADOOP_SCHEME
        )


class TransformResult(NamedTuple):
    """The runs ``stored`` by one invocation, with their partition values, and all ``held`` runs."""

    stored: DataFrame
    held: DataFrame


@dataclass(frozen=True)
class Transform:
    """Entry points for the transform job. They select runs differently but share one write path.

    Attributes:
        warehouse: Storage for the history and the reports.
        codes: Weather code lookup table. Defaults to the built-in one.
        matching: Join options for time zones and duplicate keys.
        strict: Fail before writing anything if a run has an unparseable timestamp or a call fails.
    """

    warehouse: Warehouse
    codes: DataFrame | None = None
    matching: JoinOptions = JoinOptions()
    strict: bool = False

    def landed_runs(self, landed: Landed) -> TransformResult:
        """Store every new, ready run in ``landed`` and report the held runs.

        Each file write is validated once. Invalid files are reported, but their usable rows are
        kept. A run is held if it is missing a document kind, has no parseable timestamp or has no
        stations. It stays in the report until a later invocation finds it fixed.
        """
        assembled_df = run_lists.assemble_runs(landed).select(
            *run_lists.RUN_COLUMNS, run_lists.hold_reason().alias("reason")
        )
        runs = self.unstored(self._with_earlier_held(assembled_df))
        if self.strict:
            invalid_time_df = runs.filter("is_current AND reason = 'bad_time'")
            raise_if_invalid(invalid_time_df, "runs with an unreadable time")
        ready_df = runs.filter("reason IS NULL")
        held_df = max_row_per_key(runs, SNAPSHOT_KEY, ["is_current"]).filter(
            "reason IS NOT NULL"
        )
        report = held_df.select(
            *assembled_df.columns, run_lists.missing_kinds().alias("missing")
        )
        *_, published_report = run_concurrently(
            self.warehouse.spark,
            lambda: self.store(ready_df, landed),
            lambda: validate_new_files(landed, self.warehouse),
            lambda: publish(report, self.warehouse.report_path(HELD_RUNS)),
        )
        return TransformResult(_places(ready_df), published_report)

    def backfill(
        self, landed: Landed, start_date: date, end_date: date
    ) -> TransformResult:
        """Apply ``landed_runs`` to the runs dated from ``start_date`` to ``end_date``."""
        return self.landed_runs(
            run_lists.filter_by_date_range(landed, start_date, end_date)
        )

    def calls(
        self, calls: DataFrame, landed: Landed, start_id: str | None = None
    ) -> DataFrame:
        """Process calls that each specify three paths, and return a report of their outcomes.

        If given, ``start_id`` is stored on each row with its call ID for ``History.read_of_start``.
        """
        self.warehouse.history.recover()
        outcomes = self.decide(calls, landed)
        report = outcomes.select(*CALL_REPORT_COLUMNS)
        if self.strict:
            raise_if_invalid(report.filter("outcome = 'failed'"), "calls that fail")
        to_write_df = outcomes.filter("outcome = 'written'").withColumn(
            "start_id", F.lit(start_id)
        )
        self.store(to_write_df, landed, keep=ORIGIN_SCHEMA.names if start_id else ())
        return publish(report, self.warehouse.report_path("calls"))

    def decide(self, calls: DataFrame, landed: Landed) -> DataFrame:
        """Resolve each call to a run and its expected ``outcome``, without moving any files."""
        history = self.warehouse.history
        resolved = checkpoint(run_lists.resolve_calls(calls, landed))
        return checkpoint(
            run_lists.assign_call_outcomes(resolved, history.stored_snapshots(resolved))
        )

    def files(self, calls: Sequence[TransformCall]) -> DataFrame:
        """Read the referenced documents and run ``calls``. Calls are numbered in order from 1."""
        spark = self.warehouse.spark
        records = [
            {"call_id": call_id, **call._asdict()}
            for call_id, call in enumerate(calls, 1)
        ]
        from_files = Landed.of(
            lambda kind: read_named_files(spark, kind, (c.file(kind) for c in calls))
        )
        from_keys = as_landed(
            self.warehouse.raw.read_keys(c.file(k) for c in calls for k in KINDS)
        )
        landed = Landed(
            *(file_df.union(key_df) for file_df, key_df in zip(from_files, from_keys))
        )
        calls_df = spark.createDataFrame(records, TRANSFORM_CALLS_SCHEMA)
        return self.calls(calls_df, landed.stored_by(checkpoint))

    def unstored(self, runs: DataFrame) -> DataFrame:
        """Return the runs not yet in the history, checkpointed so appends can't change them."""
        history = self.warehouse.history
        history.recover()
        runs = checkpoint(runs)
        if history.is_new():
            return runs
        return checkpoint(
            runs.join(history.stored_snapshots(runs), SNAPSHOT_KEY, "left_anti")
        )

    def rows_of(
        self, runs: DataFrame, landed: Landed, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Build the enriched history rows for ``runs``, including their partition columns."""
        codes = builtin_codes(runs.sparkSession) if self.codes is None else self.codes
        files = run_lists.filter_by_file_id_range(runs, landed)
        enriched = enrich_runs(
            runs, files, codes, self.matching, by_hours=True, keep=keep
        )
        return enriched.select(*READINGS_SCHEMA.names, *keep).withColumns(
            run_time_partition_values("collected_at")
        )

    def store(self, runs: DataFrame, landed: Landed, keep: Sequence[str] = ()) -> None:
        """Append ``runs`` to the history. Each needs a valid timestamp and at least one entry."""
        if not runs.isEmpty():
            self.warehouse.history.append_snapshots(
                self.rows_of(runs, landed, keep), _places(runs)
            )

    def _with_earlier_held(self, runs: DataFrame) -> DataFrame:
        """Add the runs held by the previous invocation. Only these have ``is_current`` false."""
        current_df = runs.withColumn("is_current", F.lit(True))
        try:
            held_df = read_published(
                runs.sparkSession, self.warehouse.report_path(HELD_RUNS)
            )
        except FileNotFoundError:
            return current_df
        return current_df.union(held_df.select(*runs.columns, F.lit(False)))


def _places(runs: DataFrame) -> DataFrame:
    partition_cols = (
        value.alias(name)
        for name, value in run_time_partition_values("collected_at").items()
    )
    return runs.select(*SNAPSHOT_KEY, *partition_cols)
