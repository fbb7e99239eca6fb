"""Leaderboards and other reports on hyperparameter tuning runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.jobs.publishing import update_summaries, write_leaderboard
from clickcast.operators import runs
from clickcast.schema import SWEEP_TAG
from clickcast.sources.run_log import append_runs, read_runs
from clickcast.sources.tables import read_table
from clickcast.sources.workspace import new_scratch_path


def build_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tag: str | None = SWEEP_TAG,
) -> DataFrame:
    """Rank the runs matching ``tag`` by validation AUC and write them to a single CSV file."""
    output_path = output_dir or new_scratch_path(spark, "leaderboard")
    return write_leaderboard(_listed(spark, data_dir), output_path, tag)


def top_runs(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` runs on the leaderboard."""
    return runs.get_top_runs(
        runs.flatten(runs.filter_by_tag(_listed(spark, data_dir))), limit
    )


def sweep_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sweep's running best AUC by trial to show when the search plateaued."""
    return runs.compute_sweep_progress(_listed(spark, data_dir))


def sweep_parameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how AUC varies with each hyperparameter to help narrow the next search space."""
    return runs.compute_parameter_effects(runs.filter_by_tag(_listed(spark, data_dir)))


def run_log_write_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append sweep trials, then standalone runs, to a JSON run log and return all its entries."""
    run_log_path = output_dir or new_scratch_path(spark, "runs")
    runs_df = _listed(spark, data_dir)
    in_sweep = F.col("sweep_id").isNotNull()
    append_runs(runs_df.where(in_sweep), run_log_path)
    append_runs(runs_df.where(~in_sweep), run_log_path)
    return runs.explode_run_entries(read_runs(spark, run_log_path))


def merge_run_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the logged metrics into the stored run summaries and return the result."""
    metric_logs_df = read_table(spark, data_dir, "metric_logs")
    table_dir = output_dir or new_scratch_path(spark, "summaries")
    return update_summaries(_listed(spark, data_dir), metric_logs_df, table_dir)


def _listed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trial_runs")
