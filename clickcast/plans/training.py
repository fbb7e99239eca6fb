"""Model training, refitting and hyperparameter tuning on the full training log."""

from pyspark.sql import DataFrame, SparkSession

from clickcast.jobs.scoring import read_submission, run_folder
from clickcast.jobs.training import fit_final_model
from clickcast.jobs.tuning import Trial, TrialSettings, Tuner
from clickcast.jobs.workflow import Workflow
from clickcast.operators.runs import filter_by_tag
from clickcast.operators.scoring import compute_mean_scores
from clickcast.operators.search import (
    DEFAULT_SPACE,
    AdaptiveSearch,
    GridSearch,
    RandomSearch,
    SearchSpace,
    parse_search_space,
)
from clickcast.settings import FeatureSpec, FitSettings, TrainingConfig
from clickcast.sources.impressions import read_scoring_log, read_training_log
from clickcast.sources.models import ModelRegistry
from clickcast.sources.tables import read_table, records_to_df
from clickcast.sources.workspace import new_scratch_path

FULL_DATA_CONFIG = TrainingConfig(sample_fraction=1.0)
FULL_DATA_TRIAL_SETTINGS = TrialSettings(sample_fraction=1.0)
SPARSE_FIT = FitSettings(reg_param=0.01, elastic_net_param=0.5)
PENALTY_GRID = parse_search_space(
    {"reg_param": [0.01, 0.1], "elastic_net_param": [0.0, 0.5], "sample_fraction": 1.0}
)

_TRIAL_SCHEMA = (
    "hash_bins int, reg_param double, elastic_net_param double, max_iter int, "
    "sample_fraction double, train_pos bigint, train_neg bigint"
)


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: TrainingConfig = FULL_DATA_CONFIG,
) -> DataFrame:
    """Train and save a click model; return one row with its row counts and validation AUC."""
    workflow = Workflow(
        spark, data_dir, output_dir or new_scratch_path(spark, "training")
    )
    result, n_unlabelled = workflow.train(config)
    schema = "train_pos bigint, train_neg bigint, val_rows bigint, unlabelled bigint, val_auc double"
    return records_to_df(spark, [vars(result) | {"unlabelled": n_unlabelled}], schema)


def train_then_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: TrainingConfig = FULL_DATA_CONFIG,
) -> DataFrame:
    """Train and save a model, score the unlabelled log with it, and return the submission."""
    workflow = Workflow(
        spark, data_dir, output_dir or new_scratch_path(spark, "workflow")
    )
    workflow.train(config)
    return read_submission(spark, workflow.score())


def fit_logistic_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the final L2 model on all labelled rows; return its weights (intercept in slot -1)."""
    fit_result = fit_final_model(
        read_training_log(spark, data_dir), FeatureSpec(), FitSettings()
    )
    return fit_result.model.coefficients(spark)


def fit_elastic_net(
    spark: SparkSession, data_dir: str, settings: FitSettings = SPARSE_FIT
) -> DataFrame:
    """Fit a sparse elastic net model; return its weights (intercept in slot -1)."""
    fit_result = fit_final_model(
        read_training_log(spark, data_dir), FeatureSpec(), settings
    )
    return fit_result.model.coefficients(spark)


def refit_with_feedback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Warm-start the latest model on the log and reported clicks; return one row of fit metrics."""
    workflow = Workflow(spark, data_dir, output_dir or new_scratch_path(spark, "refit"))
    registry = ModelRegistry.open(
        spark, data_dir, registry_dir or workflow.registry_dir
    )
    result = workflow.refit(registry)
    row = {
        "base_model_id": result.fit.model.base_model_id,
        "train_pos": result.fit.model.train_pos,
        "train_neg": result.fit.model.train_neg,
        "start_loss": result.start_loss,
        "objective": result.fit.objective,
        "iterations": result.fit.iterations,
    }
    schema = (
        "base_model_id bigint, train_pos bigint, train_neg bigint, "
        "start_loss double, objective double, iterations int"
    )
    return records_to_df(spark, [row], schema)


def train_register_refit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Train, then refit, registering and scoring with each new model; return one row per model."""
    workflow = Workflow(
        spark, data_dir, output_dir or new_scratch_path(spark, "life_cycle")
    )
    registry_dir = registry_dir or workflow.registry_dir
    registry = ModelRegistry.open(spark, data_dir, registry_dir)
    registry.export(registry_dir, only_missing=True)
    workflow.train(FULL_DATA_CONFIG, registry)
    workflow.score_with_latest(registry)
    workflow.refit(registry)
    workflow.score_with_latest(registry)

    models = registry.history()
    rows = (
        vars(m) | {"is_latest": m is models[-1], "hash_bins": m.spec.hash_bins}
        for m in models
    )
    schema = (
        "model_id bigint, origin string, base_model_id bigint, is_latest boolean, hash_bins int, "
        "train_pos bigint, train_neg bigint, objective double"
    )
    mean_scores = compute_mean_scores(read_scoring_log(spark, data_dir), models)
    return records_to_df(spark, rows, schema).join(mean_scores, "model_id", "left")


def sweep_trial(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrialSettings = FULL_DATA_TRIAL_SETTINGS,
) -> DataFrame:
    """Run and log one trial; return one row with its settings, metrics and submission row count."""
    output_dir = output_dir or new_scratch_path(spark, "trial")
    trial = _create_tuner(spark, data_dir, output_dir).trial(settings)
    row_count = read_submission(spark, run_folder(output_dir, trial.run_id)).count()
    schema = f"{_TRIAL_SCHEMA}, submission_rows bigint, val_auc double"
    return records_to_df(
        spark, [trial.as_row() | {"submission_rows": row_count}], schema
    )


def hyperparameter_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    space: SearchSpace = DEFAULT_SPACE,
    n_trials: int = 8,
) -> DataFrame:
    """Run a random search, publish the best trial's model and submission, and rank the trials."""
    tuner = _create_tuner(
        spark, data_dir, output_dir or new_scratch_path(spark, "sweep")
    )
    return _build_trial_ranking(spark, tuner.sweep(RandomSearch(space), n_trials))


def bayesian_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    space: SearchSpace = DEFAULT_SPACE,
    n_trials: int = 8,
) -> DataFrame:
    """Run an adaptive search guided by past and current sweep results, and rank the trials."""
    search = AdaptiveSearch(
        space, filter_by_tag(read_table(spark, data_dir, "trial_runs"))
    )
    tuner = Tuner(
        read_training_log(spark, data_dir),
        None,
        output_dir or new_scratch_path(spark, "sweep"),
    )
    return _build_trial_ranking(spark, tuner.sweep(search, n_trials))


def hyperparameter_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    space: SearchSpace = PENALTY_GRID,
) -> DataFrame:
    """Run a grid search, by default over penalties on all training rows, and rank the trials."""
    search = GridSearch(space)
    tuner = Tuner(
        read_training_log(spark, data_dir),
        None,
        output_dir or new_scratch_path(spark, "sweep"),
    )
    return _build_trial_ranking(spark, tuner.sweep(search, search.size))


def _create_tuner(spark: SparkSession, data_dir: str, output_dir: str) -> Tuner:
    return Tuner(
        read_training_log(spark, data_dir),
        read_scoring_log(spark, data_dir),
        output_dir,
    )


def _build_trial_ranking(
    spark: SparkSession, ranked_trials: dict[int, Trial]
) -> DataFrame:
    rows = (
        {"trial": trial_number, "rank": rank} | trial.as_row()
        for rank, (trial_number, trial) in enumerate(ranked_trials.items(), 1)
    )
    return records_to_df(
        spark, rows, f"trial int, rank int, {_TRIAL_SCHEMA}, val_auc double"
    )
