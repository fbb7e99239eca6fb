"""Data profiling queries for the training log."""

import logging

from pyspark.sql import DataFrame, SparkSession

from clickcast.operators import profiling
from clickcast.sources.impressions import read_scoring_log, read_training_log
from clickcast.sources.tables import read_table

_log = logging.getLogger(__name__)


def explore_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the schema and return the total row count and distribution of raw ``click`` values."""
    df = read_training_log(spark, data_dir, light_work=True)
    _log.info("Columns: %s", ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes))
    return profiling.compute_value_distribution(df, "click")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training log's column names, data types and row count."""
    return profiling.describe_columns(
        read_training_log(spark, data_dir, light_work=True)
    )


def parse_hour_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct hour code in the log to help identify invalid codes."""
    return profiling.decode_hour_codes(read_table(spark, data_dir, "impressions"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's missing values, cardinality, most frequent value and numeric range."""
    return profiling.profile_fields(read_training_log(spark, data_dir))


def ctr_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-through rate for each categorical level (site, app, device, etc.)."""
    return profiling.click_rate_by_level(read_training_log(spark, data_dir))


def ctr_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-through rate by day of week and hour of day, including totals."""
    return profiling.click_rate_by_time(read_table(spark, data_dir, "impressions"))


def approx_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily growth in categorical cardinality to show when more hash bins are needed."""
    return profiling.estimate_distinct_levels_by_day(read_training_log(spark, data_dir))


def approx_frequent_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the categorical levels that account for at least 1% of impressions."""
    return profiling.find_frequent_levels(read_training_log(spark, data_dir))


def scoring_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the training and scoring logs."""
    return profiling.compute_feature_drift(
        read_training_log(spark, data_dir), read_scoring_log(spark, data_dir)
    )
