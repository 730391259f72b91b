"""Restart-safe appends and upserts on plain partitioned files. Assumes a single writer."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docktide.functions.paths import folder_path
from docktide.session import checkpoint, materialize, generate_unique_name
from docktide.sources.filesystem import Location, filter_existing, merge_all
from docktide.sources.tables import empty_table
from docktide.threads import run_concurrently

# Spark's file listing treats names starting with an underscore or a dot as hidden.
VISIBLE_FILE_GLOB = "[!_.]*"


class PartitionedTable:
    """A table with Hive-style ``name=value`` partitions that any Spark job can read from its root.

    ``key`` identifies the rows that are written, skipped or replaced as a unit, such as a snapshot.

    A plain append or overwrite that fails mid-commit leaves partial output, and a restart would
    treat a partial snapshot as complete. Each change is therefore fully written to ``_staged``
    before being moved into place, and ``recover`` can resume that move. Superseded partitions are
    retained under ``_superseded``; stored data is never deleted.
    """

    file_format = "parquet"
    write_options: Mapping[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition_columns: Sequence[str],
        key: Sequence[str],
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self.schema = schema
        self.folder_columns = list(partition_columns)
        self.key = list(key)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing the others.

        A missing or empty root or partition yields no rows. Any other error propagates, because
        treating it as an empty table would cause duplicate writes.
        """
        locations = (
            [self.root]
            if partitions is None
            else [self.root / name for name in partitions]
        )
        paths = [location.path for location in filter_existing(locations)]
        if not paths or not self.root.find(VISIBLE_FILE_GLOB):
            return self._from_files(empty_table(self.spark, self.schema))
        reader = self.spark.read.schema(self.schema).option("basePath", self.root.path)
        return self._from_files(reader.format(self.file_format).load(paths))

    def folder_name(self) -> Column:
        """Return each row's partition path relative to the root. Filters on it prune partitions."""
        return folder_path({column: F.col(column) for column in self.folder_columns})

    def folders_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted, distinct partition paths of ``rows``."""
        paths_df = (
            rows.select(self.folder_columns).distinct().select(self.folder_name())
        )
        return sorted(row[0] for row in paths_df.collect())

    def read_beside(self, rows: DataFrame) -> DataFrame:
        """Recover pending commits, then read the partitions that ``rows`` map to. Writer only."""
        self.recover()
        return self.read(self.folders_of(rows) if self.root.exists() else [])

    def append(self, rows: DataFrame) -> None:
        self.recover()
        self.write(rows, superseding=[])

    def append_missing(self, rows: DataFrame) -> None:
        """Append the rows whose key does not already exist in their partition."""
        if self.root.exists():
            rows = materialize(rows)
            join_keys = [*dict.fromkeys(self.key + self.folder_columns)]
            rows = rows.join(
                self.read_beside(rows).select(join_keys).distinct(),
                join_keys,
                "left_anti",
            )
        self.append(rows)

    def upsert(self, rows: DataFrame, version: Sequence[str]) -> None:
        """Insert new keys, and replace those whose stored ``version`` columns sort lower.

        Keys must be unique in ``rows`` and always map to the same partition. Equal and older
        versions are ignored, so upserts are idempotent and can run in any order. Only partitions
        with a replaced key are rewritten.
        """
        if not self.root.exists():
            self.append(rows)
            return
        rows = checkpoint(rows)
        existing_df = self.read_beside(rows).select(
            *self.key, F.struct(*version).alias("_stored")
        )
        is_new = F.col("_stored").isNull()
        joined_df = rows.join(existing_df, self.key, "left")
        changes_df = checkpoint(
            joined_df.filter(is_new | (F.struct(*version) > F.col("_stored")))
        )
        self.replace(
            changes_df.drop("_stored"), self.folders_of(changes_df.filter(~is_new))
        )

    def replace(self, rows: DataFrame, partitions: Sequence[str]) -> None:
        """Write ``rows``, replacing existing rows with the same keys in ``partitions``."""
        unchanged_df = self.read(partitions).join(
            rows.select(self.key).distinct(), self.key, "left_anti"
        )
        self.write(
            unchanged_df.unionByName(rows, allowMissingColumns=True),
            superseding=partitions,
        )

    def write(self, rows: DataFrame, superseding: Sequence[str]) -> None:
        """Write ``rows``, which may come from this table, replacing the ``superseding`` partitions."""
        self._commit([partial(self._save, rows)], superseding)

    def recover(self) -> None:
        """Complete any commit interrupted after staging. Writers call this before reading."""
        for staging_dir in self._pending():
            self._move_in(staging_dir)

    def _pending(self) -> list[Location]:
        return [marker.parent for marker in self.root.find("_staged/*/written")]

    def _save(self, rows: DataFrame, output_dir: Location) -> None:
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        self._save_as_dealt(rows.hint("rebalance", *self.folder_columns), output_dir)

    def _save_as_dealt(self, rows: DataFrame, output_dir: Location) -> None:
        """Write without a shuffle. Each task adds a file to every partition it has rows for."""
        # Sorting makes Parquet's min/max statistics on the key selective.
        output_df = self._to_files(
            rows.sortWithinPartitions(*self.folder_columns, *self.key)
        )
        writer = output_df.write.options(**self.write_options).partitionBy(
            self.folder_columns
        )
        writer.save(output_dir.path, self.file_format)

    def _commit(
        self, writers: Sequence[Callable[[Location], None]], superseding: Sequence[str]
    ) -> None:
        """Stage each writer's output concurrently, then merge it all into the root as one commit."""
        staging_dir = self.root / f"_staged/{generate_unique_name()}"
        run_concurrently(
            self.spark,
            *(
                partial(writer, staging_dir / f"rows{i}")
                for i, writer in enumerate(writers)
            ),
        )
        (staging_dir / "written").write_lines(superseding)
        self._move_in(staging_dir)
        staging_dir.remove()

    def _move_in(self, staging_dir: Location) -> None:
        if not (staging_dir / "cleared").exists():
            backup_dir = self.root / f"_superseded/{staging_dir.name}"
            targets = {
                self.root / name: backup_dir / name
                for name in (staging_dir / "written").read_lines()
            }
            merge_all((source, targets[source]) for source in filter_existing(targets))
            # After this marker the partitions hold new files, which a retry must leave in place.
            (staging_dir / "cleared").write_lines([])
        # Merge one writer's output at a time so that moves don't race to create a directory.
        for output_dir in staging_dir.find("rows*"):
            sources = [
                source for source in output_dir.find("*") if source.name != "_SUCCESS"
            ]
            merge_all((source, self.root / source.name) for source in sources)
        (staging_dir / "written").move_to(staging_dir / "finished")

    def _to_files(self, rows: DataFrame) -> DataFrame:
        return rows.select([name for name in self.schema.names if name in rows.columns])

    def _from_files(self, df: DataFrame) -> DataFrame:
        return df
