"""Queries that validate, stage and upsert incoming data."""

from pyspark.sql import DataFrame, SparkSession

from clickcast.jobs.ingest import open_current_table, merge_daily_batches, stage_lines
from clickcast.operators.csv_lines import CsvDelivery
from clickcast.sources.tables import read_table
from clickcast.sources.workspace import new_scratch_path


def check_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns and malformed lines for each input file."""
    return CsvDelivery(read_table(spark, data_dir, "csv_lines")).report()


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types to show where schema inference would corrupt code values."""
    return CsvDelivery(read_table(spark, data_dir, "csv_lines")).column_types()


def stage_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the input files as a Parquet table partitioned by day and return the table."""
    lines_df = read_table(spark, data_dir, "csv_lines")
    return stage_lines(lines_df, output_dir or new_scratch_path(spark, "staging"))


def upsert_impressions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the daily batches into the current impressions table and return the table."""
    table_dir = output_dir or new_scratch_path(spark, "current_impressions")
    merge_daily_batches(read_table(spark, data_dir, "impressions"), table_dir)
    return open_current_table(spark, table_dir).read()
