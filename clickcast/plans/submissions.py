"""Validate, evaluate and publish the submissions produced by trials."""

from pyspark.sql import DataFrame, SparkSession

from clickcast.jobs.publishing import publish_best, publish_blend
from clickcast.operators import submissions
from clickcast.sources.tables import read_table
from clickcast.sources.workspace import new_scratch_path


def check_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submission for upload and report any failed checks."""
    return submissions.check(
        *_tables(spark, data_dir, "submissions", "scoring_impressions")
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score percentiles per submission, to set thresholds and detect degenerate models."""
    return submissions.compute_score_quantiles(
        read_table(spark, data_dir, "submissions")
    )


def grade_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each submission against delayed click reports, alongside its validation AUC."""
    table_names = ("submissions", "scoring_impressions", "click_reports", "trial_runs")
    return submissions.evaluate_submissions(*_tables(spark, data_dir, *table_names))


def publish_best_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the submission of the best sweep trial that has predictions."""
    predictions, runs = _tables(spark, data_dir, "submissions", "trial_runs")
    return publish_best(
        predictions, runs, output_dir or new_scratch_path(spark, "published")
    )


def blend_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the average of all submissions as one ensemble."""
    predictions, scoring_df = _tables(
        spark, data_dir, "submissions", "scoring_impressions"
    )
    blend_dir = (
        f"{output_dir or new_scratch_path(spark, 'published')}/submissions/blend"
    )
    return publish_blend(predictions, scoring_df, blend_dir)


def _tables(spark: SparkSession, data_dir: str, *table_names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in table_names]
