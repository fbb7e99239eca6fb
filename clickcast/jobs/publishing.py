"""Publish tuning results: the leaderboard, best and blended submissions, and run summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.jobs.scoring import run_folder
from clickcast.operators.runs import (
    SUMMARY_SCHEMA,
    flatten,
    merge_metrics,
    rank_by_auc,
    explode_summary_metrics,
    filter_by_tag,
)
from clickcast.operators.submissions import (
    find_best_submitted_run,
    blend,
    deduplicate_predictions,
)
from clickcast.schema import SWEEP_TAG
from clickcast.sources.csv_files import write_csv
from clickcast.sources.snapshots import SnapshotTable
from clickcast.sources.workspace import materialize


def write_leaderboard(
    runs: DataFrame,
    output_dir: str,
    tag: str | None = SWEEP_TAG,
    single_file: bool = True,
) -> DataFrame:
    """Rank the runs matching ``tag`` (all if it is empty) and overwrite the CSV in ``output_dir``.

    If no run matches, the file contains only the header.
    """
    leaderboard = rank_by_auc(flatten(filter_by_tag(runs, tag)))
    write_csv(leaderboard, output_dir, single_file, order_by="rank")
    return leaderboard


def publish_best(
    submissions: DataFrame,
    runs: DataFrame,
    output_dir: str,
    tag: str | None = SWEEP_TAG,
) -> DataFrame:
    """Write the predictions of the best run with a submission to its folder, and return them."""
    run_id = find_best_submitted_run(submissions, filter_by_tag(runs, tag))
    predictions = deduplicate_predictions(
        submissions.where(F.col("run_id") == F.lit(run_id))
    )
    if run_id is not None:
        predictions = materialize(predictions)
        write_csv(predictions.select("id", "click"), run_folder(output_dir, run_id))
    return predictions


def publish_blend(
    submissions: DataFrame, scoring_df: DataFrame, output_dir: str
) -> DataFrame:
    """Average predictions across runs, overwrite the CSV in ``output_dir`` and return the blend."""
    blended_df = materialize(blend(submissions, scoring_df))
    write_csv(blended_df.select("id", "click"), output_dir)
    return blended_df


def update_summaries(
    runs: DataFrame, metric_logs: DataFrame, table_dir: str
) -> DataFrame:
    """Merge metric logs into the summary table, seeding missing entries from the run summaries.

    The merge is idempotent: replaying the same logs changes no value or step.
    """
    table = SnapshotTable(runs.sparkSession, table_dir, SUMMARY_SCHEMA)
    summaries = explode_summary_metrics(runs)
    if table.version:
        existing_df = table.read()
        summaries = existing_df.unionByName(
            summaries.join(existing_df, ["run_id", "metric"], "left_anti")
        )
    table.replace_all(merge_metrics(summaries, metric_logs))
    return table.read()
