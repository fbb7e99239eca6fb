"""Scoring, evaluation and explainability queries for registered models.

The registry contains the models provided in ``data_dir``, plus those in ``registry_dir`` if set.
"""

from pyspark.sql import DataFrame, SparkSession

from clickcast.jobs import scoring as scoring_jobs
from clickcast.operators import explaining
from clickcast.operators.evaluation import describe_models, evaluate_models
from clickcast.operators.scoring import (
    expected_clicks,
    compute_margins_by_model,
    compute_mean_scores,
    with_prediction,
)
from clickcast.sources.impressions import read_scoring_log, read_training_log
from clickcast.sources.models import ModelRegistry, load_model
from clickcast.sources.tables import read_table
from clickcast.sources.workspace import new_scratch_path


def batch_inference(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score the unlabelled log with the latest model, write the submission and return it."""
    model = ModelRegistry.open(spark, data_dir, registry_dir).latest()
    output_path = scoring_jobs.timestamped_folder(
        output_dir or new_scratch_path(spark, "scoring")
    )
    scoring_jobs.write_submission(
        read_scoring_log(spark, data_dir), model, output_path, single_file
    )
    return scoring_jobs.read_submission(spark, output_path)


def score_with_all_models(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Return each model's margin, probability and predicted class for every unlabelled row."""
    models = ModelRegistry.open(spark, data_dir, registry_dir).history()
    return with_prediction(
        compute_margins_by_model(read_scoring_log(spark, data_dir), models, "id")
    )


def backfill_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Backfill the score history using the model that was active when each row was received."""
    table_dir = output_dir or new_scratch_path(spark, "score_history")
    models = ModelRegistry.open(spark, data_dir, registry_dir).history()
    scoring_jobs.backfill(
        read_table(spark, data_dir, "scoring_impressions"), models, table_dir
    )
    return scoring_jobs.read_score_history(spark, table_dir)


def model_save_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Export and reload each model, then return the reloaded model's summary and mean score."""
    registry = ModelRegistry.open(spark, data_dir, registry_dir)
    model_paths = registry.export(output_dir or new_scratch_path(spark, "models"))
    loaded_models = [load_model(spark, path) for path in model_paths]
    mean_scores_df = compute_mean_scores(
        read_scoring_log(spark, data_dir), loaded_models
    )
    return describe_models(spark, loaded_models).join(
        mean_scores_df, "model_id", "left"
    )


def evaluate_saved_models(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Compute each model's AUC and log loss on the training log for model selection."""
    models = ModelRegistry.open(spark, data_dir, registry_dir).history()
    return evaluate_models(read_training_log(spark, data_dir), models)


def expected_clicks_by_site(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Compute expected clicks per site for the unlabelled log using the latest model."""
    model = ModelRegistry.open(spark, data_dir, registry_dir).latest()
    return expected_clicks(read_scoring_log(spark, data_dir), model, "site_id")


def explain_scores(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Return the top three features by absolute contribution to each unlabelled row's score."""
    model = ModelRegistry.open(spark, data_dir, registry_dir).latest()
    return explaining.get_top_contributions(read_scoring_log(spark, data_dir), model)


def top_weighted_levels(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Return the categorical levels with the largest absolute weights in the latest model."""
    model = ModelRegistry.open(spark, data_dir, registry_dir).latest()
    return explaining.get_top_weighted_categories(
        read_training_log(spark, data_dir), model
    )


def scoring_mismatch_audit(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Measure how much training-serving skew in preprocessing would shift the scores."""
    model = ModelRegistry.open(spark, data_dir, registry_dir).latest()
    return explaining.measure_serving_skew(read_scoring_log(spark, data_dir), model)
