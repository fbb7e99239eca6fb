"""Online training of a click model, with a single pass over each batch of labelled rows.

Each batch is split into mini-batches by row hash. For each mini-batch, all tasks sum the gradient
and Hessian diagonal at the same weights, and one diagonal Newton update is applied (as in Chapelle
et al., "Simple and Scalable Response Prediction for Display Advertising", 2014). The sums do not
depend on partitioning, so training produces the same model on any cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.model import INTERCEPT_SLOT, ClickModel, LocalWeights
from clickcast.operators.blocks import SparseBlock, expit
from clickcast.operators.features import magnitude
from clickcast.operators.fitting import build_labelled_vectors, with_intercept
from clickcast.operators.ranking_quality import compute_exact_auc, count_labels_by_score
from clickcast.operators.scoring import with_margin
from clickcast.settings import FeatureSpec, FitSettings

STEPS_PER_UPDATE = 4
ONLINE_FIT = FitSettings(reg_param=0.0, max_iter=1)

# The prior equals the curvature of about 100 rows, which limits the updates for rare levels.
_PRIOR_CURVATURE = 15.0
_MAX_WEIGHT_STEP = 1.0


@dataclass(frozen=True, eq=False)
class OnlineLearner:
    """Training state of an online click model.

    ``weights`` and ``curvatures`` (the Hessian diagonal summed over all rows seen) have one entry
    per slot, followed by one for the intercept. Numeric features are standardised using the means
    in ``centres`` and the standard deviations in ``spreads``.
    """

    spec: FeatureSpec
    centres: list[float]
    spreads: list[float]
    weights: np.ndarray
    curvatures: np.ndarray
    positives: int = 0
    negatives: int = 0

    @classmethod
    def untrained(
        cls,
        initial_df: DataFrame,
        spec: FeatureSpec,
        max_slots: int = ONLINE_FIT.max_slots,
    ) -> "OnlineLearner":
        """Create a learner with zero weights and scaling statistics from ``initial_df``."""
        if spec.size > max_slots:
            raise ValueError(f"The model has over {max_slots} slots; raise max_slots")
        numeric_cols = [magnitude(name) for name in spec.magnitudes]
        means, stddevs = initial_df.agg(
            F.array(*map(F.avg, numeric_cols)),
            F.array(*map(F.stddev_pop, numeric_cols)),
        ).first()
        zeros = np.zeros(spec.size + 1)
        # Floor the scale at 1 so an initially constant feature (e.g. weekday) is not inflated later.
        return cls(spec, means, [max(stddev, 1.0) for stddev in stddevs], zeros, zeros)

    def learn(
        self, examples: DataFrame, positives: int, negatives: int
    ) -> "OnlineLearner":
        """Return a new learner updated on a batch of encoded rows with the given class counts."""
        scaling_stats = zip(
            self.spec.magnitudes, self.centres, self.spreads, strict=True
        )
        scaled_cols = {
            name: (magnitude(name) - mean) / stddev
            for name, mean, stddev in scaling_stats
        }
        step_col = F.pmod(
            F.xxhash64(self.spec.hashed_column, *self.spec.magnitudes), STEPS_PER_UPDATE
        )
        scaled_df = examples.withColumns(scaled_cols | {"step": step_col})
        vectors_df = with_intercept(
            build_labelled_vectors(scaled_df, self.spec, "step")
        )
        # All of a row's weights are updated at once, so scale up the curvature to avoid divergence.
        damping = (len(self.spec.categoricals) + len(self.spec.magnitudes) + 1) / 2
        weights = self.weights.copy()
        curvatures = self.curvatures.copy()
        for step in range(STEPS_PER_UPDATE):
            derivatives_df = (
                vectors_df.where(F.col("step") == step)
                .mapInArrow(
                    partial(_compute_loss_derivatives, weights),
                    "slot int, slope double, bend double",
                )
                .groupBy("slot")
                .agg(F.sum("slope"), F.sum("bend"))
            )
            slots, gradient, hessian_diag = (
                column.to_numpy() for column in derivatives_df.toArrow().columns
            )
            update = gradient / (
                _PRIOR_CURVATURE + curvatures[slots] + damping * hessian_diag
            )
            weights[slots] -= np.clip(update, -_MAX_WEIGHT_STEP, _MAX_WEIGHT_STEP)
            curvatures[slots] += hessian_diag
        class_counts = {
            "positives": self.positives + positives,
            "negatives": self.negatives + negatives,
        }
        return replace(self, weights=weights, curvatures=curvatures, **class_counts)

    def with_margin(self, examples: DataFrame) -> DataFrame:
        """Add the log odds of a click, calibrated to the true click rate."""
        model = self.model()
        return with_margin(
            examples, replace(model, intercept=model.intercept - self._balance)
        )

    @property
    def _balance(self) -> float:
        return math.log(max(self.negatives, 1) / max(self.positives, 1))

    def model(self) -> ClickModel:
        """Return the current model, which is interchangeable with a batch-fitted one.

        Online training uses no class weights, so the intercept is shifted to balanced classes.
        """
        weights = self.weights[:INTERCEPT_SLOT].copy()
        hash_bins = self.spec.hash_bins
        weights[hash_bins:] /= self.spreads
        intercept = self.weights[INTERCEPT_SLOT] - weights[hash_bins:] @ self.centres
        return ClickModel(
            spec=self.spec,
            fit=ONLINE_FIT,
            intercept=float(intercept + self._balance),
            weights=LocalWeights.from_dense(weights),
            train_pos=self.positives,
            train_neg=self.negatives,
            origin="trained",
        )


def evaluate_margins(margins_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute the exact ``auc`` and the ``log_loss`` for each group of labelled margins."""

    def softplus(value: Column) -> Column:
        return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))

    margin, positives, negatives = map(F.col, ("score", "positives", "negatives"))
    loss = positives * softplus(-margin) + negatives * softplus(margin)
    metrics_df = compute_exact_auc(
        count_labels_by_score(margins_df, group_cols, "margin").withColumn(
            "loss", loss
        ),
        group_cols,
        ["loss"],
    )
    return metrics_df.select(
        *group_cols, "auc", (F.col("loss") / (positives + negatives)).alias("log_loss")
    )


def _compute_loss_derivatives(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the log loss gradient and Hessian diagonal for the active slots of each batch."""
    for batch in batches:
        block = SparseBlock.from_batch(batch)
        probs = expit(block.dot(weights))
        slots, local_indices = np.unique(block.slots, return_inverse=True)
        reindexed = block._replace(slots=local_indices)
        gradient = reindexed.weighted_sum(probs - block.labels, len(slots))
        hessian_diag = reindexed._replace(values=block.values**2).weighted_sum(
            probs * (1 - probs), len(slots)
        )
        yield pa.record_batch({"slot": slots, "slope": gradient, "bend": hessian_diag})
