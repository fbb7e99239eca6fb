"""Train a single model: sample, split, weight classes, fit and validate."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.functions.codegen import without_whole_stage_codegen
from clickcast.functions.draws import in_validation
from clickcast.functions.fields import label
from clickcast.model import ClickModel
from clickcast.operators.features import with_hashed_features
from clickcast.operators.fitting import FitResult, fit_model
from clickcast.operators.prepare import (
    get_required_columns,
    prepare_inputs,
    require_columns,
)
from clickcast.operators.ranking_quality import compute_exact_auc, count_labels_by_score
from clickcast.operators.sampling import deterministic_rand, sample_rows
from clickcast.operators.scoring import with_margin
from clickcast.settings import FeatureSpec, FitSettings, TrainingConfig
from clickcast.sources.workspace import staged

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """The result of a training run. In experiments, ``fit`` is None if a class was missing.

    ``used_slots`` is the number of hash bins occupied by at least one training token.
    """

    fit: FitResult | None
    train_pos: int
    train_neg: int
    used_slots: int
    val_rows: int
    val_auc: float | None

    @property
    def metrics(self) -> dict[str, float | None]:
        return {
            "val_auc": self.val_auc,
            "train_pos": self.train_pos,
            "train_neg": self.train_neg,
        }


def encode(
    impressions: DataFrame,
    specs: Sequence[FeatureSpec],
    *extra_cols: Column | str,
    keep_levels: bool = False,
) -> DataFrame:
    """Encode raw labelled impressions as examples with ``label``, ``extra_cols`` and features.

    The first spec controls preprocessing; the others may use a subset of its inputs or different
    bin counts. Raw categorical columns are dropped unless ``keep_levels`` keeps them for rehashing.
    """
    require_columns(
        impressions, ["click", *get_required_columns(impressions, specs[0])]
    )
    df = prepare_inputs(impressions, specs[0], label().alias("label"), *extra_cols)
    for spec in specs:
        df = with_hashed_features(df, spec)
    drop_cols = () if keep_levels else specs[0].categoricals
    return df.drop(*drop_cols).withColumn(
        "label", without_whole_stage_codegen(F.col("label"))
    )


def train(impressions: DataFrame, config: TrainingConfig) -> tuple[TrainingResult, int]:
    """Sample the impressions, then fit and validate on a 90/10 split.

    Also returns the number of sampled rows dropped for not having a 0/1 label.
    """
    sample_df = sample_rows(impressions, config.sample_fraction, config.seed)
    is_validation = in_validation(
        deterministic_rand(sample_df, "split", config.seed)
    ).alias("held_out")
    with staged(encode(sample_df, [config.spec], is_validation)) as encoded_df:
        examples = encoded_df.dropna(subset="label")
        result = fit_and_validate(
            examples.where("NOT held_out"),
            examples.where("held_out"),
            config.spec,
            config.fit,
        )
        n_unlabelled = encoded_df.where(F.isnull("label")).count()
    _log.info("Trained a model: %s", result.metrics)
    return result, n_unlabelled


def fit_final_model(
    impressions: DataFrame, spec: FeatureSpec, settings: FitSettings
) -> FitResult:
    """Fit a final model on all labelled rows, with no validation split."""
    with staged(encode(impressions, [spec])) as encoded_df:
        return fit_model(encoded_df.dropna(subset="label"), spec, settings)


def fit_and_validate(
    train_df: DataFrame, val_df: DataFrame, spec: FeatureSpec, settings: FitSettings
) -> TrainingResult:
    return evaluate_fit(fit_model(train_df, spec, settings), val_df)


def evaluate_fit(fit: FitResult, val_df: DataFrame) -> TrainingResult:
    model = fit.model
    used_slots = int(model.weights.slots.searchsorted(model.spec.hash_bins))
    return TrainingResult(
        fit, model.train_pos, model.train_neg, used_slots, *validate(val_df, model)
    )


def validate(examples: DataFrame, model: ClickModel) -> tuple[int, float | None]:
    """Return the number of examples and the exact, unweighted AUC of their margins."""
    result = compute_exact_auc(
        count_labels_by_score(with_margin(examples, model), [], "margin"), []
    ).first()
    return (result.positives or 0) + (result.negatives or 0), result.auc
