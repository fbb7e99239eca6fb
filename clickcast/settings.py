"""Configuration for feature engineering and model training."""

import zlib
from collections.abc import Collection
from dataclasses import dataclass, replace

from clickcast.schema import CATEGORICALS, NUMERICS, TIME_FEATURES

DEFAULT_SEED = 42
VALIDATION_FRACTION = 0.1


@dataclass(frozen=True)
class FeatureSpec:
    """Feature vector layout, saved with the model to keep training and scoring consistent.

    The vector starts with ``hash_bins`` slots that count hashed ``column=level`` tokens. The
    numeric features and then the time features follow as raw values, one slot each.

    ``monday_first`` numbers derived weekdays from Monday instead of Sunday. ``strict`` fails the
    job on an unparseable numeric value or hour code, which otherwise defaults to 0.
    """

    hash_bins: int = 2**18
    categoricals: tuple[str, ...] = CATEGORICALS
    numerics: tuple[str, ...] = NUMERICS
    time_features: tuple[str, ...] = TIME_FEATURES
    monday_first: bool = False
    strict: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.hash_bins < 2**31:
            raise ValueError(
                f"hash_bins must be a positive 32-bit size, not {self.hash_bins}"
            )
        if not self.categoricals:
            raise ValueError("At least one categorical column is needed")
        if not set(self.time_features) <= set(TIME_FEATURES):
            raise ValueError(f"Time features must be among {TIME_FEATURES}")

    @property
    def magnitudes(self) -> tuple[str, ...]:
        """The unhashed (numeric and time) feature names, in slot order."""
        return (*self.numerics, *self.time_features)

    @property
    def magnitude_slots(self) -> range:
        return range(self.hash_bins, self.size)

    @property
    def size(self) -> int:
        return self.hash_bins + len(self.magnitudes)

    @property
    def preparation(self) -> tuple:
        """The settings applied before hashing. Specs with equal settings share prepared rows."""
        return (
            self.categoricals,
            self.numerics,
            self.time_features,
            self.monday_first,
            self.strict,
        )

    @property
    def hashed_column(self) -> str:
        """The hashed feature column name. Specs with the same hash settings reuse one column."""
        return f"hashed_{self.hash_bins}_{zlib.crc32(','.join(self.categoricals).encode()):08x}"

    def without(self, excluded: Collection[str]) -> "FeatureSpec":
        """Return a copy of this spec without the given input columns."""
        remaining = {
            feature_type: tuple(
                name for name in getattr(self, feature_type) if name not in excluded
            )
            for feature_type in ("categoricals", "numerics", "time_features")
        }
        return replace(self, **remaining)


@dataclass(frozen=True)
class FitSettings:
    """Regularisation strength, L1 ratio and optimiser stopping criteria.

    The optimiser holds about twenty dense vectors in a single process, so fitting fails if it
    would need more than ``max_slots`` slots.
    """

    reg_param: float = 0.001
    elastic_net_param: float = 0.0
    max_iter: int = 50
    tolerance: float = 1e-6
    max_slots: int = 2**24

    def check(self) -> None:
        """Validate the settings for fitting. A saved model's settings are loaded unvalidated."""
        if not self.reg_param >= 0:
            raise ValueError(f"reg_param must not be negative, but is {self.reg_param}")
        if not 0 <= self.elastic_net_param <= 1:
            raise ValueError(
                f"elastic_net_param must lie in [0, 1], not {self.elastic_net_param}"
            )


@dataclass(frozen=True)
class TrainingConfig:
    """Configuration for a single training run.

    A ``sample_fraction`` of None, 0 or at least 1 disables sampling. The seed controls both
    sampling and the train/validation split.
    """

    spec: FeatureSpec = FeatureSpec()
    fit: FitSettings = FitSettings()
    sample_fraction: float | None = 0.05
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        self.fit.check()
