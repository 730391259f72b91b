"""Storage layout for a deployment's stores, tables, reports, models and stream checkpoints."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docktide.session import scratch_folder
from docktide.sources.folder_table import PartitionedTable
from docktide.sources.history import History
from docktide.sources.raw_store import RawStore
from docktide.sources.tables import HISTORY_FOLDER

WAREHOUSE_SETTING = "spark.docktide.warehouse"


@dataclass(frozen=True)
class Warehouse:
    """The directory layout under ``root``. Jobs that share a warehouse see each other's results.

    ``archive`` holds processed readings that are stored elsewhere and must not be written again.
    """

    spark: SparkSession
    root: str
    archive: DataFrame | None = None

    @classmethod
    def of(cls, spark: SparkSession, archive: DataFrame | None = None) -> "Warehouse":
        """Return the session's configured warehouse, or a new one in the shared scratch directory."""
        root = spark.conf.get(WAREHOUSE_SETTING, None) or scratch_folder(
            spark, "warehouse"
        )
        return cls(spark, root, archive)

    @property
    def raw(self) -> RawStore:
        return RawStore(self.spark, f"{self.root}/raw")

    @property
    def history(self) -> History:
        return History(self.spark, f"{self.root}/{HISTORY_FOLDER}", self.archive)

    def table(
        self,
        name: str,
        schema: StructType,
        partition_columns: Sequence[str],
        key: Sequence[str],
    ) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self.table_path(name), schema, partition_columns, key
        )

    def table_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def report_path(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def quarantine_path(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def model_path(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def stream_path(self, name: str) -> str:
        return f"{self.root}/streams/{name}"
