"""The click model: a logistic regression over hashed categorical features and numeric features."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.settings import FeatureSpec, FitSettings

# Slot reserved for the intercept when weights are stored as rows.
INTERCEPT_SLOT = -1
WEIGHTS_SCHEMA = "slot int, weight double"

# Up to this many weights (24 MB) are broadcast to the executors. Larger models are joined instead.
MAX_SHIPPED_WEIGHTS = 2**21


@dataclass(frozen=True, eq=False)
class LocalWeights:
    """Sparse in-memory weights, sorted by slot. Missing slots have weight 0."""

    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "LocalWeights":
        table = table.sort_by("slot")
        return cls(table["slot"].to_numpy(), table["weight"].to_numpy())

    @classmethod
    def from_dense(cls, weights: np.ndarray) -> "LocalWeights":
        slots = np.flatnonzero(weights)
        return cls(slots, weights[slots])

    @property
    def shippable(self) -> bool:
        return len(self.slots) <= MAX_SHIPPED_WEIGHTS

    def at(self, slots: Sequence[int]) -> np.ndarray:
        """Look up the weights of the given slots."""
        lookup_slots = np.asarray(slots)
        is_present = np.isin(lookup_slots, self.slots)
        weights = np.zeros(len(lookup_slots))
        weights[is_present] = self.values[
            np.searchsorted(self.slots, lookup_slots[is_present])
        ]
        return weights

    def frame(self, spark: SparkSession) -> DataFrame:
        table = pa.table({"slot": self.slots, "weight": self.values})
        return spark.createDataFrame(table, WEIGHTS_SCHEMA)


@dataclass(frozen=True, eq=False)
class TableWeights:
    """Weights that do not fit in memory, stored in a DataFrame with one row per slot."""

    table: DataFrame
    shippable = False

    def at(self, slots: Sequence[int]) -> np.ndarray:
        """Look up the weights of the given slots, collecting only the matching rows."""
        lookup_slots = pa.table({"slot": pa.array(slots, pa.int64())})
        matched = self.table.join(
            self.table.sparkSession.createDataFrame(lookup_slots), "slot", "left_semi"
        )
        return LocalWeights.from_arrow(matched.toArrow()).at(slots)

    def frame(self, spark: SparkSession) -> DataFrame:
        return self.table


Weights = LocalWeights | TableWeights


def group_for_broadcast[Item](
    item_sizes: Iterable[tuple[Item, int]], max_items: float = math.inf
) -> list[list[Item]]:
    """Group items, given as (item, weight count) pairs, so each group fits in one broadcast."""
    groups, remaining_capacity = [], 0
    for item, size in item_sizes:
        if not groups or size > remaining_capacity or len(groups[-1]) >= max_items:
            groups.append([])
            remaining_capacity = MAX_SHIPPED_WEIGHTS
        groups[-1].append(item)
        remaining_capacity -= size
    return groups


def collect_if_broadcastable(weights: DataFrame) -> pa.Table | None:
    """Collect all rows of a weights table, or return None if it exceeds the broadcast limit."""
    collected = weights.limit(MAX_SHIPPED_WEIGHTS + 1).toArrow()
    return collected if collected.num_rows <= MAX_SHIPPED_WEIGHTS else None


@dataclass(frozen=True, eq=False)
class ClickModel:
    """A fitted model with everything needed for scoring.

    It is fitted with balanced class weights, so its scores rank impressions but overestimate the
    click rate. ``train_pos`` and ``train_neg``, if known, can be used to recalibrate the scores.

    ``origin`` is 'given', 'trained' or 'refitted'. A model fitted by this package records its final
    ``objective``, and a refitted model also records the id of its base model.
    """

    spec: FeatureSpec
    fit: FitSettings
    intercept: float
    weights: Weights
    train_pos: int | None
    train_neg: int | None
    model_id: int | None = None
    saved_at: datetime | None = None
    origin: str = "given"
    base_model_id: int | None = None
    objective: float | None = None

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the weights as (slot, weight) rows, with the intercept in slot -1."""
        intercept = spark.range(1, numPartitions=1).select(
            F.lit(INTERCEPT_SLOT).alias("slot"), F.lit(self.intercept).alias("weight")
        )
        return intercept.unionByName(self.weights.frame(spark))
