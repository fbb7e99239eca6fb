"""Class-weighted logistic regression training with MLlib."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickcast.model import INTERCEPT_SLOT, ClickModel, LocalWeights
from clickcast.operators.blocks import PackedRows, SparseBlock, expit, packed, unpack
from clickcast.operators.features import vector_columns, with_hashed_features
from clickcast.settings import FeatureSpec, FitSettings

# Number of task gradients combined at each node of the tree aggregation.
GRADIENT_FAN_IN = 32

# Up to this many slots (1 MB), full gradients cost less than the pass that checks excluded slots.
_MAX_UNSCREENED_SLOTS = 2**17
# Never screen out slots this frequent: their gradients depend too much on the other weights.
_COMMON_SHARE = 1e-3
# Up to this vector size (64 MB), each task aggregates into dense arrays indexed by slot.
_MAX_TABLED_SLOTS = 2**21


class MissingClassError(ValueError):
    """Raised when the training data does not contain both clicks and non-clicks."""

    def __init__(self, stats: "SlotCensus"):
        class_counts = f"{stats.positives} positives and {stats.negatives} negatives"
        super().__init__(f"Training needs both classes, but has {class_counts}")
        self.census = stats


@dataclass(frozen=True, eq=False)
class SlotCensus:
    """Class counts of a training set, and statistics for each slot that is non-zero in any row.

    ``counts`` is the number of non-zero rows per slot, and ``clicks`` the positives among them.
    ``least`` and ``greatest`` are each slot's minimum and maximum value.
    """

    positives: int
    negatives: int
    slots: np.ndarray
    least: np.ndarray
    greatest: np.ndarray
    counts: np.ndarray
    clicks: np.ndarray

    @property
    def n_rows(self) -> int:
        return self.positives + self.negatives

    @property
    def ratio(self) -> float:
        return self.negatives / self.positives

    @property
    def varies(self) -> np.ndarray:
        return self.least != self.greatest

    @property
    def varying_slots(self) -> np.ndarray:
        return self.slots[self.varies]

    @property
    def scales(self) -> np.ndarray:
        """Max absolute value of each non-constant slot; scaling by it keeps squares finite."""
        return np.maximum(-self.least, self.greatest)[self.varies]

    def unscaled(self, scaled_weights: np.ndarray) -> LocalWeights:
        """Convert fitted weights back to the original feature scale, with 0 for constant slots."""
        weights = np.zeros(len(self.slots))
        weights[self.varies] = scaled_weights / self.scales
        return LocalWeights(self.slots, weights)


@dataclass(frozen=True)
class FitResult:
    """A fitted model with its final regularised loss and iteration count."""

    model: ClickModel
    iterations: int

    @property
    def objective(self) -> float:
        return self.model.objective


def build_labelled_vectors(
    examples: DataFrame, spec: FeatureSpec, *keep: str
) -> DataFrame:
    return with_hashed_features(examples, spec).select(
        "label", *vector_columns(spec), *keep
    )


def with_intercept(vectors: DataFrame) -> DataFrame:
    """Append a constant 1 in the intercept slot to each labelled vector."""
    slots = F.array_append("slots", INTERCEPT_SLOT)
    values = F.array_append("slot_values", 1.0)
    return vectors.withColumns({"slots": slots, "slot_values": values})


def compute_slot_stats(
    blocks: DataFrame, vector_size: int, max_slots: int
) -> SlotCensus:
    """Compute class counts and per-slot statistics in one pass over packed rows.

    Raises ``MissingClassError`` unless both classes are present.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if vector_size <= _MAX_TABLED_SLOTS:
            yield _aggregate_block_stats(unpack(batches), np.arange(vector_size))
            return
        for block in unpack(batches):
            unique_slots, indices = np.unique(block.slots, return_inverse=True)
            yield _aggregate_block_stats([block._replace(slots=indices)], unique_slots)

    stats_by_slot = (
        blocks.mapInArrow(
            aggregate_partition,
            "slot int, n bigint, clicks bigint, low double, high double",
        )
        .groupBy("slot")
        .agg(F.sum("n"), F.sum("clicks"), F.min("low"), F.max("high"))
    )
    table = stats_by_slot.limit(max_slots + 1).toArrow().sort_by("slot")
    if table.num_rows > max_slots:
        raise ValueError(
            f"More than {max_slots} slots are in use; lower hash_bins or raise max_slots"
        )
    slots, counts, clicks, mins, maxs = (column.to_numpy() for column in table.columns)
    n_rows, positives = (int(counts[0]), int(clicks[0])) if len(slots) else (0, 0)
    has_zeros = counts < n_rows
    mins = np.where(has_zeros, np.minimum(mins, 0), mins)
    maxs = np.where(has_zeros, np.maximum(maxs, 0), maxs)
    stat_arrays = (column[1:] for column in (slots, mins, maxs, counts, clicks))
    stats = SlotCensus(positives, n_rows - positives, *stat_arrays)
    if not 0 < positives < n_rows:
        raise MissingClassError(stats)
    return stats


def _aggregate_block_stats(
    blocks: Iterable[SparseBlock], slots: np.ndarray
) -> pa.RecordBatch:
    """Aggregate row count, click count, min and max over the non-zero values of each slot.

    Each block's slots must be indices into ``slots``. The intercept is appended last, as a slot
    that is 1 in every row.
    """
    slots = np.append(slots, INTERCEPT_SLOT).astype(np.int32)
    counts, clicks = np.zeros((2, len(slots)), np.int64)
    mins = np.full(len(slots), np.inf)
    maxs = np.full(len(slots), -np.inf)
    mins[-1] = maxs[-1] = 1
    for block in blocks:
        is_nonzero = block.values != 0
        is_click = block.labels == 1
        indices = block.slots[is_nonzero].astype(np.intp)
        values = block.values[is_nonzero]
        np.add.at(counts, indices, 1)
        np.add.at(
            clicks, block.slots[is_nonzero & np.repeat(is_click, block.lengths)], 1
        )
        np.minimum.at(mins, indices, values)
        np.maximum.at(maxs, indices, values)
        counts[-1] += len(is_click)
        clicks[-1] += is_click.sum()
    columns = [column[counts > 0] for column in (slots, counts, clicks, mins, maxs)]
    return pa.record_batch(columns, ["slot", "n", "clicks", "low", "high"])


def fit_model(
    examples: DataFrame, spec: FeatureSpec, settings: FitSettings
) -> FitResult:
    """Fit a model on prepared rows with a 0/1 ``label``, weighting positives to balance classes.

    The objective is the weighted mean log loss plus the elastic-net penalty on standardised
    weights. The model includes every slot that occurs in the data; constant slots get weight 0.

    Only non-constant slots are passed to MLlib. This does not affect the solution, but MLlib's
    cost per iteration grows with the vector size, and a sample leaves most bins empty.

    High-dimensional fits also screen out slots that the L1 penalty is likely to keep at 0
    (Tibshirani et al., "Strong Rules for Discarding Predictors", 2012). Their gradients are then
    checked on all rows, and the model is refitted with any that exceed the penalty (KKT
    violations), so the optimum is unchanged.
    """
    with packed(build_labelled_vectors(examples, spec)) as rows:
        return fit_packed(rows, spec, settings)


def fit_packed(rows: PackedRows, spec: FeatureSpec, settings: FitSettings) -> FitResult:
    """Fit like ``fit_model`` on already packed vectors, which can be reused across fits."""
    settings.check()
    stats = compute_slot_stats(rows.blocks, spec.size, settings.max_slots)
    if stats.varies.any():
        intercept, weights, objective_history = _minimise_objective(
            rows, stats, spec, settings
        )
    else:
        intercept = 0.0
        weights = np.zeros(0)
        objective_history = [math.log(2)]
    model = ClickModel(
        spec,
        settings,
        intercept,
        stats.unscaled(weights),
        stats.positives,
        stats.negatives,
        origin="trained",
        objective=objective_history[-1],
    )
    return FitResult(model, len(objective_history) - 1)


def _minimise_objective(
    rows: PackedRows, stats: SlotCensus, spec: FeatureSpec, settings: FitSettings
) -> tuple[float, np.ndarray, list[float]]:
    """Return the intercept, the weights of the scaled non-constant slots and the loss history."""
    blocks, n_tasks = rows
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=settings.reg_param,
        elasticNetParam=settings.elastic_net_param,
        maxIter=settings.max_iter,
        tol=settings.tolerance,
        aggregationDepth=max(2, math.ceil(math.log(n_tasks, GRADIENT_FAN_IN))),
    )
    l1 = settings.reg_param * settings.elastic_net_param
    active_mask = _promising(stats, spec, l1 / 2)
    while True:
        model = estimator.fit(_to_mllib_input(blocks, stats, active_mask))
        weights = np.zeros(len(active_mask))
        weights[active_mask] = model.coefficients.toArray()
        if active_mask.all():
            break
        indices, gradients = _find_high_gradient_slots(
            blocks, stats, ~active_mask, model.intercept, weights, l1 / 2
        )
        if not (gradients > l1).any():
            break
        active_mask[indices] = True
    return model.intercept, weights, model.summary.objectiveHistory


def _promising(stats: SlotCensus, spec: FeatureSpec, min_gradient: float) -> np.ndarray:
    """Return the initial active set as a mask over the non-constant slots.

    All slots are active unless there are many, most of them rare and with a small gradient at
    zero weights.
    """
    pos_freq = stats.clicks / stats.positives
    neg_freq = (stats.counts - stats.clicks) / stats.negatives
    freq = (pos_freq + neg_freq) / 2
    high_gradient = abs(pos_freq - neg_freq) / 4 >= min_gradient * np.sqrt(
        freq * (1 - freq)
    )
    active_mask = (
        high_gradient | (freq >= _COMMON_SHARE) | (stats.slots >= spec.hash_bins)
    )[stats.varies]
    should_screen = (
        len(active_mask) > _MAX_UNSCREENED_SLOTS and 0 < active_mask.mean() < 0.5
    )
    return active_mask if should_screen else np.ones_like(active_mask)


def _find_high_gradient_slots(
    blocks: DataFrame,
    stats: SlotCensus,
    candidate_mask: np.ndarray,
    intercept: float,
    weights: np.ndarray,
    min_gradient: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and absolute gradients of candidates that exceed ``min_gradient``.

    Indices refer to the non-constant slots. Gradients are with respect to standardised weights.
    """
    slots = stats.varying_slots
    scales = stats.scales
    size = len(weights)
    pos_weight = 0.5 / stats.positives
    neg_weight = 0.5 / stats.negatives

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, size))
        for full_block in unpack(batches):
            block = full_block.restricted_to(slots, scales)
            sample_weights = np.where(block.labels == 1, pos_weight, neg_weight)
            residuals = sample_weights * (
                expit(block.dot(weights) + intercept) - block.labels
            )
            sums[0] += block.weighted_sum(residuals, size)
            sums[1] += block.weighted_sum(sample_weights, size)
            sums[2] += block._replace(values=block.values**2).weighted_sum(
                sample_weights, size
            )
        indices = np.flatnonzero(candidate_mask & (sums[2] > 0))
        yield pa.record_batch(
            [indices, *sums[:, indices]], ["place", "error", "mean", "square"]
        )

    abs_gradient = F.abs(F.sum("error")) / F.sqrt(F.sum("square") - F.sum("mean") ** 2)
    high_gradient_slots = (
        blocks.mapInArrow(
            aggregate_partition,
            "place bigint, error double, mean double, square double",
        )
        .groupBy("place")
        .agg(abs_gradient.alias("slope"))
        .where(F.col("slope") > min_gradient)
        .toArrow()
    )
    return (
        high_gradient_slots["place"].to_numpy(),
        high_gradient_slots["slope"].to_numpy(),
    )


def _to_mllib_input(
    blocks: DataFrame, stats: SlotCensus, active_mask: np.ndarray
) -> DataFrame:
    slots = stats.varying_slots[active_mask]
    scales = stats.scales[active_mask]

    def reindex_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for full_block in unpack(batches):
            block = full_block.restricted_to(slots, scales)
            yield pa.record_batch(
                {"label": block.labels, "features": block.to_mllib(len(slots))}
            )

    schema = StructType().add("label", "double").add("features", VectorUDT())
    class_weight = F.when(F.col("label") == 1, stats.ratio).otherwise(1.0)
    return blocks.mapInArrow(reindex_features, schema).withColumn(
        "weight", class_weight
    )
