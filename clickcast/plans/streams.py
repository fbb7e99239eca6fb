"""Streaming jobs that process all currently available input files.

Each job returns its output table. Rerunning it with the same ``output_dir`` processes only new
files.
"""

from pyspark.sql import DataFrame, SparkSession

from clickcast.operators.runs import filter_by_tag
from clickcast.sources.impressions import read_training_log
from clickcast.sources.models import ModelRegistry
from clickcast.sources.tables import read_table, stream_table
from clickcast.sources.workspace import new_scratch_path
from clickcast.streaming.ingest import stage_deduplicated_impressions
from clickcast.streaming.monitoring import (
    track_hourly_class_balance,
    track_leaderboard,
    unseen_levels,
)
from clickcast.streaming.scoring import track_hourly_accuracy, score_impression_stream
from clickcast.streaming.training import train_online


def stream_stage_impressions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the training log by day, deduplicating redelivered rows."""
    impressions = stream_table(spark, data_dir, "impressions")
    return stage_deduplicated_impressions(
        impressions, _folder(spark, output_dir)
    ).drain()


def stream_hourly_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track hourly impression counts, click-through rate and class balance."""
    impressions = stream_table(spark, data_dir, "impressions")
    return track_hourly_class_balance(impressions, _folder(spark, output_dir)).drain()


def stream_online_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model online and return its daily prequential (test-then-train) metrics."""
    impressions = stream_table(spark, data_dir, "impressions")
    return train_online(impressions, _folder(spark, output_dir)).drain()


def stream_score_impressions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score every unlabelled impression with the latest model."""
    impressions = stream_table(spark, data_dir, "scoring_impressions")
    model = ModelRegistry.open(spark, data_dir, registry_dir).latest()
    return score_impression_stream(
        impressions, model, _folder(spark, output_dir)
    ).drain()


def stream_live_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Evaluate the latest model's scores against reported clicks for each hour."""
    impressions = stream_table(spark, data_dir, "scoring_impressions")
    click_reports = stream_table(spark, data_dir, "click_reports")
    model = ModelRegistry.open(spark, data_dir, registry_dir).latest()
    return track_hourly_accuracy(
        impressions, click_reports, model, _folder(spark, output_dir)
    ).drain()


def stream_unseen_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the impressions per hour with categorical levels absent from the training log."""
    impressions = stream_table(spark, data_dir, "scoring_impressions")
    training_df = read_training_log(spark, data_dir)
    return unseen_levels(impressions, training_df, _folder(spark, output_dir)).drain()


def stream_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the top ten sweep trials by their latest reported AUC."""
    metric_logs = stream_table(spark, data_dir, "metric_logs")
    runs = filter_by_tag(read_table(spark, data_dir, "trial_runs"))
    return track_leaderboard(metric_logs, runs, _folder(spark, output_dir)).drain()


def _folder(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_scratch_path(spark, "stream")
