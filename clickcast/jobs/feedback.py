"""Refit a saved model with click feedback on the impressions it scored."""

import logging
from dataclasses import dataclass, replace
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.jobs.training import encode
from clickcast.model import ClickModel
from clickcast.operators.fitting import FitResult
from clickcast.operators.joins import salted_join
from clickcast.operators.refitting import ridge_problem
from clickcast.operators.versions import fingerprint
from clickcast.settings import FeatureSpec, FitSettings
from clickcast.sources.files import SharedPath
from clickcast.sources.models import load_model, save_model
from clickcast.sources.workspace import staged

# For refits, the tolerance bounds the optimality gap (the objective's distance from its minimum).
REFIT_SETTINGS = FitSettings(reg_param=0.001, max_iter=300, tolerance=5e-4)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefitResult:
    """The new fit, the base model's loss on the same rows, and whether the fit converged."""

    fit: FitResult
    start_loss: float
    converged: bool


def build_feedback_examples(
    scored_df: DataFrame, click_reports: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Encode scored impressions as examples, labelled positive if their id has a click report."""
    unlabelled_df = scored_df.dropna(subset="id").withColumn("click", F.lit(None))
    features_df = encode(unlabelled_df, [spec], "id").drop("label")
    clicked_df = click_reports.select("id", F.lit(1).alias("label")).distinct()
    return salted_join(features_df, clicked_df, ["id"]).fillna(0, ["label"]).drop("id")


def refit(
    base_model: ClickModel,
    impressions: DataFrame,
    scored_df: DataFrame,
    click_reports: DataFrame,
    checkpoint_dir: str,
    settings: FitSettings = REFIT_SETTINGS,
    save_every: int = 10,
) -> RefitResult:
    """Warm-start from the base model and fit on the training log plus the click feedback.

    Weights are saved to ``checkpoint_dir`` every ``save_every`` iterations. A restart with the same
    base model, regularization and data resumes from the latest checkpoint.
    """
    spark = impressions.sparkSession
    train_df = encode(impressions, [base_model.spec]).dropna(subset="label")
    combined_df = train_df.unionByName(
        build_feedback_examples(scored_df, click_reports, base_model.spec)
    )
    with staged(combined_df) as examples, ridge_problem(
        examples, base_model.spec, settings
    ) as problem:
        checkpoint_key = (
            f"{base_model.model_id}_{settings.reg_param}_{fingerprint(examples)}"
        )
        checkpoint_path = SharedPath(spark, f"{checkpoint_dir}/{checkpoint_key}")
        state = problem.position_of(base_model)
        start_loss = state.loss
        if iterations := max(
            map(int, filter(str.isdigit, checkpoint_path.names())), default=0
        ):
            _log.info("Going on from iteration %d", iterations)
            state = problem.position_of(
                load_model(spark, f"{checkpoint_path}/{iterations}")
            )
        steps = islice(problem.descend(state), max(settings.max_iter - iterations, 0))
        for state in steps:
            iterations += 1
            if iterations % save_every == 0:
                save_model(
                    spark, problem.model_at(state), f"{checkpoint_path}/{iterations}"
                )
    if not (converged := problem.has_converged(state)):
        _log.warning(
            "The refit stopped after %d iterations without converging", iterations
        )
    model = replace(problem.model_at(state), base_model_id=base_model.model_id)
    return RefitResult(FitResult(model, iterations), start_loss, converged)
