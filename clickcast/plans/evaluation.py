"""Evaluate and calibrate runs using their hold-out scores."""

from pyspark.sql import DataFrame, SparkSession

from clickcast.operators import (
    calibration,
    evaluation,
    probability_quality,
    ranking_quality,
)
from clickcast.sources.tables import read_table

_RUN_ID_COL = "run_id"


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact area under the ROC curve."""
    return evaluation.compute_auc_by_run(_read_holdout_scores(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's AUC from about 1,000 score bins, avoiding a sort."""
    return ranking_quality.compute_approx_auc(
        _read_valid_scores(spark, data_dir), [_RUN_ID_COL], "probability"
    )


def auc_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC per run and site to identify sites with poor ranking quality."""
    impressions = read_table(spark, data_dir, "impressions")
    return evaluation.compute_auc_by_category(
        _read_holdout_scores(spark, data_dir), impressions, "site_id"
    )


def compare_runs_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's AUC with the largest run's, with the standard error of the difference."""
    return evaluation.compare_with_baseline(_read_holdout_scores(spark, data_dir))


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point on each run's ROC and precision-recall curves."""
    return ranking_quality.compute_roc_pr_curve(
        _count_labels_by_run_and_score(spark, data_dir), [_RUN_ID_COL]
    )


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's cumulative share of clicks by score decile, highest scores first."""
    return ranking_quality.compute_decile_gains(
        _count_labels_by_run_and_score(spark, data_dir), [_RUN_ID_COL]
    )


def confusion_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix, precision, recall and F1 at thresholds 0.1 to 0.9."""
    return probability_quality.compute_confusion_metrics(
        _read_valid_scores(spark, data_dir), _RUN_ID_COL
    )


def probability_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's log loss, Brier score and normalised entropy."""
    return probability_quality.compute_losses(
        _read_valid_scores(spark, data_dir), _RUN_ID_COL
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed click rates to show how class weighting inflates scores."""
    return probability_quality.compute_calibration_bins(
        _read_valid_scores(spark, data_dir), _RUN_ID_COL
    )


def sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the sigmoid slope and intercept that map each run's scores to click probabilities."""
    return calibration.fit_sigmoids(_count_labels_by_run_and_score(spark, data_dir))


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic regression that maps each run's scores to its observed click rates."""
    return calibration.fit_isotonic(_count_labels_by_run_and_score(spark, data_dir))


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_valid_scores(_read_holdout_scores(spark, data_dir))


def _count_labels_by_run_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking_quality.count_labels_by_score(
        _read_valid_scores(spark, data_dir), [_RUN_ID_COL], "probability"
    )
