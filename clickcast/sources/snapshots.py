"""A copy-on-write Parquet table that supports merges with concurrent readers.

Plain Parquet cannot overwrite files that a job is reading. A merge therefore writes the changed
partitions to a new folder, then commits a small versioned manifest of all partition paths.
Readers see the previous snapshot until that manifest exists.
"""

import uuid
from collections.abc import Collection
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.sources.files import Journal, SharedPath
from clickcast.sources.tables import records_to_df


class SnapshotTable:
    """The latest committed snapshot of a table. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._root = SharedPath(spark, folder)
        self._schema = schema
        self._journal = Journal(self._root / "commits")

    @property
    def version(self) -> int:
        return self._journal.version

    @property
    def notes(self) -> dict[str, Any]:
        return self._journal.state.get("notes", {})

    @property
    def _folders(self) -> dict[str, str]:
        return self._journal.state.get("partitions", {})

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        paths = [
            f"{self._root}/{folder}"
            for name, folder in self._folders.items()
            if partitions is None or name in partitions
        ]
        if not paths:
            return records_to_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def replace_all(self, rows: DataFrame) -> None:
        self.replace(list(self._folders), rows, F.lit("all"))

    def replace(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        partition_expr: Column,
        notes: dict[str, Any] | None = None,
    ) -> None:
        """Overwrite the given partitions with ``rows`` and record ``notes`` in one atomic commit."""
        version_dir = f"data/{self.version + 1:08d}-{uuid.uuid4().hex}"
        rows.withColumn("part", partition_expr).write.parquet(
            f"{self._root}/{version_dir}", partitionBy="part"
        )
        unchanged_paths = {
            name: path for name, path in self._folders.items() if name not in partitions
        }
        new_paths = {
            name.removeprefix("part="): f"{version_dir}/{name}"
            for name in (self._root / version_dir).names()
        }
        if conflicts := sorted(unchanged_paths.keys() & new_paths.keys()):
            raise ValueError(
                f"Rows fall in partitions that are not being replaced: {conflicts}"
            )
        self._journal.commit(
            {
                "partitions": unchanged_paths | new_paths,
                "notes": self.notes | (notes or {}),
            }
        )
