"""Naive reference implementations of model fitting and metrics, independent of the Spark jobs."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from clickcast.plans import shared_sql as sql
from tests.helpers import run_sql

TRAINING_LOG = sql.with_null_time_features(sql.LABELLED_IMPRESSIONS)
SCORING_LOG = "(SELECT *, 0 AS label FROM scoring_impressions)"


def pairwise_auc(labels: np.ndarray, scores: np.ndarray) -> float | None:
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    if not len(positives) or not len(negatives):
        return None
    return float(
        np.mean([np.mean((p > negatives) + (p == negatives) / 2) for p in positives])
    )


@dataclass
class LinearModel:
    intercept: float
    weights: np.ndarray


def build_linear_model(
    coefficients: Iterable[tuple[int, float]], size: int
) -> LinearModel:
    """Build a model from (slot, weight) pairs, where slot -1 holds the intercept."""
    weights = np.zeros(size + 1)
    for slot, weight in coefficients:
        weights[slot] = weight
    return LinearModel(weights[-1], weights[:-1])


class Examples:
    """Sparse feature vectors built by DuckDB, with each row's ID, label, random draws and day."""

    def __init__(self, table: pa.Table, size: int):
        self.table, self.size = table, size
        slots = table["slots"].combine_chunks()
        self.rows = np.repeat(np.arange(len(slots)), slots.value_lengths().to_numpy())
        self.slots = slots.flatten().to_numpy()
        self.values = table["slot_values"].combine_chunks().flatten().to_numpy()
        self.labels = self["label"]
        self.positives = int(self.labels.sum())
        self.negatives = len(self) - self.positives

    def __len__(self) -> int:
        return self.table.num_rows

    def __getitem__(self, name: str) -> np.ndarray:
        return self.table[name].to_numpy()

    def where(self, mask: np.ndarray) -> "Examples":
        return Examples(self.table.filter(mask), self.size)

    def split(self) -> tuple["Examples", "Examples"]:
        return self.where(self["split_draw"] < 0.9), self.where(
            self["split_draw"] >= 0.9
        )

    def margins(self, model: LinearModel) -> np.ndarray:
        terms = model.weights[self.slots] * self.values
        return model.intercept + np.bincount(self.rows, terms, len(self))

    def auc(self, model: LinearModel) -> float | None:
        return pairwise_auc(self.labels, self.margins(model))

    def objective(
        self, model: LinearModel, reg_param: float, l1_ratio: float = 0.0
    ) -> float:
        margins = self.margins(model)
        loss = np.sum(
            self._shares() * (np.logaddexp(0, margins) - self.labels * margins)
        )
        scaled = model.weights * self._moments()[1]
        return loss + reg_param * np.sum(
            l1_ratio * np.abs(scaled) + (1 - l1_ratio) * scaled * scaled / 2
        )

    def _shares(self) -> np.ndarray:
        return np.where(self.labels == 1, 0.5 / self.positives, 0.5 / self.negatives)

    def _moments(self) -> tuple[np.ndarray, np.ndarray]:
        sample_weights = self._shares()[self.rows]
        means = np.bincount(self.slots, sample_weights * self.values, self.size)
        second_moments = np.bincount(
            self.slots, sample_weights * self.values**2, self.size
        )
        variances = second_moments - means**2
        return means, np.sqrt(
            np.where(variances > 1e-10 * second_moments, variances, 0)
        )

    def minimiser(self, reg_param: float, l1_ratio: float = 0.0) -> LinearModel:
        """Fit a model by running accelerated proximal gradient descent to convergence."""
        means, stddevs = self._moments()
        active_slots, slot_indices = np.unique(self.slots, return_inverse=True)
        means, sample_weights = means[active_slots], self._shares()
        inv_stddevs = np.divide(
            1,
            stddevs[active_slots],
            out=np.zeros(len(active_slots)),
            where=stddevs[active_slots] > 0,
        )

        def forward(params: np.ndarray) -> np.ndarray:
            weights = params[1:] * inv_stddevs
            sums = np.bincount(
                self.rows, weights[slot_indices] * self.values, len(self)
            )
            return sums + params[0] - np.sum(weights * means)

        def backward(errors: np.ndarray) -> np.ndarray:
            sums = np.bincount(
                slot_indices,
                (sample_weights * errors)[self.rows] * self.values,
                len(active_slots),
            )
            total = np.sum(sample_weights * errors)
            return np.append(total, (sums - total * means) * inv_stddevs)

        eigenvector = np.random.default_rng(0).normal(size=len(active_slots) + 1)
        for _ in range(30):
            eigenvector = backward(forward(eigenvector / np.linalg.norm(eigenvector)))
        step_size = 3.5 / np.linalg.norm(eigenvector)

        params = lookahead = np.zeros(len(active_slots) + 1)
        momentum_steps = 0
        while True:
            next_params = lookahead - step_size * backward(
                1 / (1 + np.exp(-forward(lookahead))) - self.labels
            )
            thresholded = np.maximum(
                np.abs(next_params[1:]) - step_size * reg_param * l1_ratio, 0
            )
            next_params[1:] = (
                np.sign(next_params[1:])
                * thresholded
                / (1 + step_size * reg_param * (1 - l1_ratio))
            )
            if np.abs(next_params - lookahead).max() < 1e-7 * step_size:
                break
            momentum_steps = (
                0
                if np.sum((lookahead - next_params) * (next_params - params)) > 0
                else momentum_steps + 1
            )
            params, lookahead = next_params, next_params + momentum_steps / (
                momentum_steps + 3
            ) * (next_params - params)
        weights = np.zeros(self.size)
        weights[active_slots] = next_params[1:] * inv_stddevs
        return LinearModel(
            next_params[0] - np.sum(weights[active_slots] * means), weights
        )


@cache
def examples_of(
    data_dir: str,
    table: str = TRAINING_LOG,
    bins: int = 2**18,
    without: tuple[str, ...] = (),
) -> Examples:
    query = f"""
    WITH {sql.build_entry_ctes(table, sql.stub_model_with_bins(bins))}
    SELECT id, label, {sql.draw("split")} AS split_draw, {sql.draw("sample")} AS sample_draw,
        {sql.HOUR_START}::DATE AS day, slots, slot_values
    FROM source JOIN (
        SELECT row_no, list(slot ORDER BY slot) AS slots, list(value ORDER BY slot) AS slot_values
        FROM (
            SELECT row_no, slot, sum(value) AS value FROM entries
            WHERE value <> 0 AND NOT list_contains({list(without)}, column_name) GROUP BY ALL)
        GROUP BY row_no) USING (row_no)"""
    return Examples(run_sql(query, data_dir), bins + 10)
