"""Shared utilities for running streaming jobs and storing day-partitioned state."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickcast.sources.snapshots import SnapshotTable
from clickcast.sources.tables import (
    collect_distinct_days,
    read_day_partitions,
    read_stored,
    replace_partitions,
)
from clickcast.sources.workspace import cached


def result_path(folder: str) -> str:
    """Return the path of the output table within a job's folder."""
    return f"{folder}/table"


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and output table."""

    stream: DataFrame
    handle_batch: Callable[[DataFrame, int], None]
    folder: str
    result_schema: str
    output_mode: str = "append"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``; if unset, process available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream.writeStream.foreachBatch(self.handle_batch)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def drain(self) -> DataFrame:
        """Process all available input and return the output table."""
        self.start().awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        spark = self.stream.sparkSession
        path = result_path(self.folder)
        snapshot = SnapshotTable(spark, path, self.result_schema)
        return (
            snapshot.read()
            if snapshot.version
            else read_stored(spark, path, self.result_schema)
        )


def overwrite_table(df: DataFrame, folder: str) -> None:
    """Atomically overwrite a job's output table so that it stays available to readers."""
    SnapshotTable(df.sparkSession, result_path(folder), df.schema.toDDL()).replace_all(
        df
    )


@dataclass(frozen=True)
class DailyBatchLog:
    """A log of each micro-batch's output, partitioned by day.

    Jobs that must count arbitrarily late data cannot let a watermark expire their state. They
    store their rows here instead, and read only the day partitions that a batch affects.
    """

    spark: SparkSession
    path: str
    schema: str

    def add(self, df: DataFrame, batch_id: int) -> list[date]:
        """Write a batch's rows, overwriting any previous attempt, and return their distinct days."""
        with cached(df):
            replace_partitions(
                df.withColumn("batch", F.lit(batch_id)), self.path, "day", "batch"
            )
            return collect_distinct_days(df)

    def read(self, days: Iterable[date]) -> DataFrame:
        """Read the given day partitions, including the ``batch`` column."""
        return read_day_partitions(
            self.spark, self.path, f"{self.schema}, day date, batch int", days
        )
