"""Warm-start a ridge logistic regression from an existing model.

MLlib's logistic regression neither accepts initial weights nor exposes intermediate ones. This
module minimises the same objective with L-BFGS (Nocedal, 1980), one iteration at a time, so that
the caller can checkpoint progress. Each evaluation is one Spark job over cached blocks of rows.
"""

import math
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickcast.model import ClickModel
from clickcast.operators.blocks import PACKED_SCHEMA, SparseBlock, expit, packed, unpack
from clickcast.operators.fitting import (
    GRADIENT_FAN_IN,
    SlotCensus,
    build_labelled_vectors,
    compute_slot_stats,
)
from clickcast.settings import FeatureSpec, FitSettings
from clickcast.sources.workspace import cached

_LBFGS_HISTORY_SIZE = 10
_MAX_LINE_SEARCH_STEPS = 30

# Partial sums are reduced on the executors until they hold at most this many slots in total.
_MAX_COLLECTED_SLOTS = 2**19


class OptimiserState(NamedTuple):
    """Parameters (standardised weights, then intercept) with their loss, objective and gradient."""

    point: np.ndarray
    loss: float
    objective: float
    gradient: np.ndarray


class RidgeObjective:
    """Class-weighted mean log loss over a dataset, plus an L2 penalty on standardised weights."""

    def __init__(
        self,
        blocks: DataFrame,
        num_partitions: int,
        slot_stats: SlotCensus,
        spec: FeatureSpec,
        fit: FitSettings,
    ):
        self.census = slot_stats
        self._blocks = blocks
        self._tasks = num_partitions
        self._spec = spec
        self._fit = fit
        num_slots = len(slot_stats.varying_slots)
        positive_weight = slot_stats.ratio

        def sum_moments(block: SparseBlock) -> np.ndarray:
            row_weights = np.where(block.labels == 1, positive_weight, 1.0)
            squared = block._replace(values=block.values**2)
            return np.append(
                block.weighted_sum(row_weights, num_slots),
                squared.weighted_sum(row_weights, num_slots),
            )

        self._means, mean_squares = np.split(self._weighted_mean(sum_moments), 2)
        self._spreads = np.sqrt(
            np.maximum(mean_squares - self._means**2, 1e-15 * mean_squares)
        )

    def position_of(self, model: ClickModel) -> OptimiserState:
        """Convert a model to an optimiser state, absorbing constant slots into the intercept."""
        slot_stats = self.census
        weights = model.weights.at(slot_stats.slots)
        scaled_weights = weights[slot_stats.varies] * slot_stats.scales
        constant_term = _dot(
            weights[~slot_stats.varies], slot_stats.least[~slot_stats.varies]
        )
        intercept = model.intercept + constant_term + _dot(scaled_weights, self._means)
        return self._evaluate(np.append(scaled_weights * self._spreads, intercept))

    def model_at(self, position: OptimiserState) -> ClickModel:
        slot_stats = self.census
        scaled_weights, intercept = self._unstandardised(position.point)
        return ClickModel(
            self._spec,
            self._fit,
            intercept,
            slot_stats.unscaled(scaled_weights),
            slot_stats.positives,
            slot_stats.negatives,
            origin="refitted",
            objective=position.objective,
        )

    def has_converged(self, position: OptimiserState) -> bool:
        """Return whether the objective is within the tolerance of its minimum.

        The penalty makes the objective strongly convex, so the gradient bounds the optimality gap.
        """
        squared_grad_norm = _dot(position.gradient, position.gradient)
        return squared_grad_norm <= 2 * self._fit.reg_param * self._fit.tolerance

    def descend(self, state: OptimiserState) -> Iterator[OptimiserState]:
        """Yield the state after each L-BFGS iteration, until convergence or line search failure."""
        history: deque[tuple[np.ndarray, np.ndarray]] = deque(
            maxlen=_LBFGS_HISTORY_SIZE
        )
        while not self.has_converged(state):
            next_state = self._line_search(
                state, _compute_lbfgs_direction(state.gradient, history)
            )
            if next_state is None:
                return
            param_delta = next_state.point - state.point
            grad_delta = next_state.gradient - state.gradient
            if _dot(param_delta, grad_delta) > 0:
                history.append((param_delta, grad_delta))
            state = next_state
            yield state

    def _line_search(
        self, state: OptimiserState, step: np.ndarray
    ) -> OptimiserState | None:
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            candidate = self._evaluate(state.point + step)
            if candidate.objective < state.objective + 1e-4 * _dot(
                state.gradient, step
            ):
                return candidate
            step = step / 2
        return None

    def _unstandardised(self, point: np.ndarray) -> tuple[np.ndarray, float]:
        scaled_weights = point[:-1] / self._spreads
        return scaled_weights, float(point[-1] - _dot(scaled_weights, self._means))

    def _evaluate(self, point: np.ndarray) -> OptimiserState:
        (scaled_weights, intercept), positive_weight = (
            self._unstandardised(point),
            self.census.ratio,
        )

        def sum_loss_and_gradient(block: SparseBlock) -> np.ndarray:
            row_weights = np.where(block.labels == 1, positive_weight, 1.0)
            margins = block.dot(scaled_weights) + intercept
            loss = np.sum(
                row_weights * (np.logaddexp(0, margins) - block.labels * margins)
            )
            residuals = row_weights * (expit(margins) - block.labels)
            return np.append(
                [loss, residuals.sum()],
                block.weighted_sum(residuals, len(scaled_weights)),
            )

        (loss, intercept_grad), weight_grad = np.split(
            self._weighted_mean(sum_loss_and_gradient), [2]
        )
        penalised_weights = point[:-1]
        reg_param = self._fit.reg_param
        gradient = (
            weight_grad - intercept_grad * self._means
        ) / self._spreads + reg_param * penalised_weights
        objective = loss + reg_param / 2 * _dot(penalised_weights, penalised_weights)
        return OptimiserState(
            point, float(loss), float(objective), np.append(gradient, intercept_grad)
        )

    def _weighted_mean(
        self, block_sum_fn: Callable[[SparseBlock], np.ndarray]
    ) -> np.ndarray:
        """Sum the per-block vectors by tree aggregation and divide by the total row weight."""

        def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _sum_vectors(map(block_sum_fn, unpack(batches)))

        def merge_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _sum_vectors(
                np.frombuffer(v.as_buffer())
                for batch in batches
                for v in batch["total"]
            )

        partial_sums_df = self._blocks.mapInArrow(sum_blocks, "total binary")
        num_partitions = self._tasks
        max_collected_partitions = _MAX_COLLECTED_SLOTS // len(self.census.slots)
        while num_partitions > max(1, min(GRADIENT_FAN_IN, max_collected_partitions)):
            num_partitions = math.ceil(num_partitions / GRADIENT_FAN_IN)
            partial_sums_df = partial_sums_df.repartition(num_partitions).mapInArrow(
                merge_partial_sums, "total binary"
            )
        return sum(np.frombuffer(row.total) for row in partial_sums_df.collect()) / (
            2 * self.census.negatives
        )


@contextmanager
def ridge_problem(
    examples: DataFrame, spec: FeatureSpec, fit: FitSettings
) -> Iterator[RidgeObjective]:
    """Yield a ridge objective over prepared, labelled rows, cached for the duration of the fit.

    Lost cache blocks are recomputed from ``examples``.
    """
    if fit.elastic_net_param != 0 or not fit.reg_param > 0:
        raise ValueError(
            "A fit can only be continued under a pure, positive L2 penalty"
        )
    with packed(build_labelled_vectors(examples, spec)) as (blocks, num_partitions):
        slot_stats = compute_slot_stats(blocks, spec.size, fit.max_slots)
        with cached(_reindex_slots(blocks, slot_stats)) as reindexed_blocks:
            yield RidgeObjective(
                reindexed_blocks, num_partitions, slot_stats, spec, fit
            )


def _reindex_slots(blocks: DataFrame, slot_stats: SlotCensus) -> DataFrame:
    slots = slot_stats.varying_slots
    scales = slot_stats.scales

    def reindex(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (block.restricted_to(slots, scales).pack() for block in unpack(batches))

    return blocks.mapInArrow(reindex, PACKED_SCHEMA)


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product, avoiding ``@``, whose BLAS threads would spin during the next job."""
    return float(np.einsum("i,i", left, right))


def _sum_vectors(vectors: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    if (first := next(vectors, None)) is not None:
        yield pa.record_batch(
            {"total": [sum(vectors, first).astype(np.float64).tobytes()]}
        )


def _compute_lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the descent direction from the update history using the L-BFGS two-loop recursion."""
    if not history:
        return -gradient
    direction, alphas = -gradient, []
    for param_delta, grad_delta in reversed(history):
        alphas.append(_dot(param_delta, direction) / _dot(param_delta, grad_delta))
        direction = direction - alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    direction = direction * _dot(param_delta, grad_delta) / _dot(grad_delta, grad_delta)
    for param_delta, grad_delta in history:
        beta = _dot(grad_delta, direction) / _dot(param_delta, grad_delta)
        direction = direction + (alphas.pop() - beta) * param_delta
    return direction
