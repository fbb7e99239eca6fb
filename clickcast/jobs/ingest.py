"""Ingestion jobs: stage CSV files as tables and upsert corrected impressions."""

import logging
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions.hour_codes import is_on_days
from clickcast.operators.csv_lines import STAGED_SCHEMA, CsvDelivery
from clickcast.operators.versions import current_impressions, compute_daily_fingerprints
from clickcast.schema import TABLE_SCHEMAS
from clickcast.sources.csv_files import read_csv_lines
from clickcast.sources.snapshots import SnapshotTable
from clickcast.sources.tables import (
    collect_distinct_days,
    read_stored,
    table_path,
    write_table,
)

_log = logging.getLogger(__name__)


def stage_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Stage raw CSV lines and return the staged table.

    Overwrites three tables in ``output_dir``: ``impressions`` (partitioned by day, ready for
    training), ``quarantine`` (malformed lines) and ``refused_files`` (missing columns per file).
    """
    staged_path = table_path(output_dir, "impressions")
    with CsvDelivery(lines).classified_once() as batch:
        write_table(batch.refused_files(), table_path(output_dir, "refused_files"))
        write_table(batch.malformed_lines(), table_path(output_dir, "quarantine"))
        write_table(batch.impressions(), staged_path, "day")
    return read_stored(lines.sparkSession, staged_path, STAGED_SCHEMA)


def stage_folder(spark: SparkSession, csv_dir: str, output_dir: str) -> DataFrame:
    """Stage a folder of plain or gzipped CSV files with headers."""
    return stage_lines(read_csv_lines(spark, csv_dir), output_dir)


def open_current_table(spark: SparkSession, table_dir: str) -> SnapshotTable:
    """Open the table of latest impression versions that ``merge_daily_batches`` maintains."""
    return SnapshotTable(spark, table_dir, TABLE_SCHEMAS["impressions"])


def merge_daily_batches(
    source_df: DataFrame, table_dir: str, deliveries_per_commit: int = 7
) -> list[date]:
    """Upsert every daily batch that has not been merged yet, and return the merged dates.

    A batch holds the rows received on one day. Each commit records its batches' fingerprints, so a
    restart skips unchanged batches and merges changed ones again. A backlog is merged several
    batches per commit, which produces the same table with less write amplification.
    """
    table = open_current_table(source_df.sparkSession, table_dir)
    fingerprints = compute_daily_fingerprints(source_df)
    pending_days = sorted(
        day for day in fingerprints if table.notes.get(str(day)) != fingerprints[day]
    )
    for days in batched(pending_days, deliveries_per_commit):
        updates_df = source_df.where(is_on_days(F.col("received_at"), days))
        upsert(table, updates_df, {str(day): fingerprints[day] for day in days})
        _log.info("Merged the deliveries of %s to %s", days[0], days[-1])
    return pending_days


def upsert(
    table: SnapshotTable, updates_df: DataFrame, fingerprints: dict[str, str]
) -> None:
    """Upsert the rows for the days in ``fingerprints`` in a single commit.

    The table is partitioned by the arrival date of each id's latest record. Only the id column is
    scanned to find partitions containing an incoming id, and only affected ones are rewritten.
    """
    day = F.col("received_at").cast("date").alias("day")
    matched_df = table.read().join(
        updates_df.select("id").distinct(), "id", "left_semi"
    )
    affected_days = {
        *fingerprints,
        *map(str, collect_distinct_days(matched_df.select(day))),
    }
    merged_df = current_impressions(table.read(affected_days).unionByName(updates_df))
    table.replace(affected_days, merged_df, day, notes=fingerprints)
