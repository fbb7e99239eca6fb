"""Hyperparameter search spaces and search strategies."""

import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.operators.runs import reported_auc, explode_hyperparameters
from clickcast.schema import HYPERPARAMETER_KEYS

TrialValues = dict[str, float]


@dataclass(frozen=True)
class UniformRange:
    """A continuous range, split into ``cells`` equal-width bins for grid and adaptive search."""

    low: float
    high: float
    cells: int = 10

    def __post_init__(self) -> None:
        if not self.low < self.high:
            raise ValueError(f"The range from {self.low} to {self.high} is empty")

    def value(self, cell: int, offset: float = 0.5) -> float:
        return self.low + (self.high - self.low) * (cell + offset) / self.cells

    def cell_of(self, value: Column) -> Column:
        cell = F.width_bucket(value, F.lit(self.low), F.lit(self.high), self.cells)
        return F.when(
            value.between(self.low, self.high), F.least(cell, F.lit(self.cells)) - 1
        )


@dataclass(frozen=True)
class Choice:
    """A discrete set of values, with one grid cell per value."""

    values: tuple[float, ...]

    @property
    def cells(self) -> int:
        return len(self.values)

    def value(self, cell: int, offset: float = 0.5) -> float:
        return self.values[cell]

    def cell_of(self, value: Column) -> Column:
        position = F.array_position(
            F.lit([float(choice) for choice in self.values]), value
        )
        return F.when(position > 0, position - 1)


SearchSpace = Mapping[str, UniformRange | Choice]

# Search space used when a sweep does not specify one.
DEFAULT_SPACE: SearchSpace = {
    "reg_param": UniformRange(0.0, 0.5),
    "elastic_net_param": UniformRange(0.0, 1.0),
    "hash_bins": Choice((131072, 262144, 524288)),
    "max_iter": Choice((10, 20, 50)),
    "sample_fraction": Choice((0.02, 0.05, 0.1)),
}


def parse_search_space(config: Mapping[str, Any]) -> SearchSpace:
    """Parse a config that maps each hyperparameter to a list, a scalar or {"min":, "max":}."""
    if unknown_keys := sorted(config.keys() - HYPERPARAMETER_KEYS.keys()):
        raise ValueError(
            f"Cannot tune {unknown_keys}; choose among {list(HYPERPARAMETER_KEYS)}"
        )

    def parse_domain(entry: Any) -> UniformRange | Choice:
        if isinstance(entry, Mapping):
            return UniformRange(
                entry["min"], entry["max"], entry.get("cells", UniformRange.cells)
            )
        return Choice(tuple(entry) if isinstance(entry, Sequence) else (entry,))

    return {name: parse_domain(entry) for name, entry in config.items()}


class SearchStrategy(Protocol):
    """A hyperparameter search strategy. ``wave`` is the number of trials between result checks."""

    space: SearchSpace
    wave: int | None

    def propose(
        self, trial_numbers: Sequence[int], seed: int, finished: DataFrame
    ) -> list[TrialValues]:
        """Propose hyperparameters for each trial number, given the sweep's finished runs."""


class RandomSearch:
    """Quasi-random search using a randomly shifted Halton sequence.

    Small independent samples often cluster, whereas this sequence covers the space evenly even
    if the sweep stops early. A trial's hyperparameters depend only on the seed and trial number.
    """

    wave = None
    _BASES = (2, 3, 5, 7, 11)

    def __init__(self, space: SearchSpace = DEFAULT_SPACE):
        self.space = space

    def propose(
        self, trial_numbers: Sequence[int], seed: int, finished: DataFrame
    ) -> list[TrialValues]:
        return [
            self._point(trial_number, random.Random(seed))
            for trial_number in trial_numbers
        ]

    def _point(self, trial_number: int, rng: random.Random) -> TrialValues:
        params = {}
        for (name, domain), base in zip(self.space.items(), self._BASES, strict=False):
            quantile = (_radical_inverse(trial_number, base) + rng.random()) % 1
            cell, offset = divmod(quantile * domain.cells, 1)
            params[name] = domain.value(int(cell), offset)
        return params


def _radical_inverse(number: int, base: int) -> float:
    """Reflect a number's digits about the radix point: in base 2, 6 (110) becomes 0.011."""
    quotient, digit = divmod(number, base)
    return (digit + _radical_inverse(quotient, base)) / base if number else 0.0


class GridSearch:
    """Exhaustive search over all cell combinations, using cell midpoints for continuous ranges."""

    wave = None

    def __init__(self, space: SearchSpace):
        self.space = space
        self.size = math.prod(domain.cells for domain in space.values())

    def propose(
        self, trial_numbers: Sequence[int], seed: int, finished: DataFrame
    ) -> list[TrialValues]:
        if max(trial_numbers) > self.size:
            raise ValueError(f"The grid has only {self.size} points")
        return [self._point(trial_number - 1) for trial_number in trial_numbers]

    def _point(self, index: int) -> TrialValues:
        params = {}
        for name, domain in self.space.items():
            index, cell = divmod(index, domain.cells)
            params[name] = domain.value(cell)
        return params


class AdaptiveSearch:
    """Bayesian search with Parzen estimators (Bergstra et al., 2011).

    Runs are split into good (top AUC quartile) and bad, then counted per hyperparameter cell.
    Candidates are sampled from the good density, and the one with the highest good-to-bad density
    ratio is selected. Runs from earlier sweeps were evaluated on different data, so they are
    ranked separately and their total weight is capped at ``max_prior_weight`` trials.
    """

    _CANDIDATES = 24

    def __init__(
        self,
        space: SearchSpace = DEFAULT_SPACE,
        earlier_runs: DataFrame | None = None,
        batch_size: int = 4,
        max_prior_weight: float = 24.0,
    ):
        self.space = space
        self.wave = batch_size
        self._earlier = (
            {}
            if earlier_runs is None
            else self._evidence(earlier_runs, max_prior_weight)
        )

    def propose(
        self, trial_numbers: Sequence[int], seed: int, finished: DataFrame
    ) -> list[TrialValues]:
        sweep_counts = self._evidence(finished, math.inf)

        def estimate_density(name: str, is_good: bool) -> list[float]:
            num_cells = self.space[name].cells
            keys = [
                (HYPERPARAMETER_KEYS[name], cell, is_good) for cell in range(num_cells)
            ]
            return [
                1 / num_cells + sweep_counts.get(key, 0) + self._earlier.get(key, 0)
                for key in keys
            ]

        good_density = {name: estimate_density(name, True) for name in self.space}
        bad_density = {name: estimate_density(name, False) for name in self.space}

        def density_ratio(cells: dict[str, int]) -> float:
            return math.prod(
                good_density[name][cell] / bad_density[name][cell]
                for name, cell in cells.items()
            )

        def sample_params(rng: random.Random) -> TrialValues:
            candidates = [
                {
                    name: rng.choices(range(len(weights)), weights)[0]
                    for name, weights in good_density.items()
                }
                for _ in range(self._CANDIDATES)
            ]
            best_cells = max(candidates, key=density_ratio)
            return {
                name: self.space[name].value(best_cells[name], rng.random())
                for name in best_cells
            }

        return [
            sample_params(random.Random(f"{seed}:{trial_number}"))
            for trial_number in trial_numbers
        ]

    def _evidence(
        self, runs: DataFrame, max_weight: float
    ) -> dict[tuple[str, int, bool], float]:
        """Count runs by (config key, cell, is_good), scaled to at most ``max_weight`` runs."""
        auc = F.col("val_auc")
        n_runs, min_auc, auc_threshold = (
            runs.select(reported_auc())
            .agg(F.count(auc), F.min(auc), F.percentile_approx(auc, 0.75))
            .first()
        )
        if not n_runs:
            return {}
        cell = F.coalesce(
            *(
                F.when(
                    F.col("parameter") == HYPERPARAMETER_KEYS[name],
                    domain.cell_of(F.col("value")),
                )
                for name, domain in self.space.items()
            )
        )
        is_good = (auc >= auc_threshold) & (auc > min_auc)
        grouped = explode_hyperparameters(runs).groupBy(
            "parameter", cell.alias("cell"), is_good.alias("good")
        )
        scale = min(1.0, max_weight / n_runs)
        return {
            tuple(key): scale * count
            for *key, count in grouped.count().dropna().collect()
        }
