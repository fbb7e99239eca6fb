"""Deterministic sampling and splitting based on a hash of the row id.

Unlike ``DataFrame.sample`` and ``randomSplit``, results do not depend on partitioning. A retried
task or another cluster selects the same rows, and rows with the same id stay in the same split.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickcast.settings import DEFAULT_SEED, VALIDATION_FRACTION


def draw(salt: str, key: Column, seed: int = DEFAULT_SEED) -> Column:
    """Hash the key to a uniform value in [0, 1). Different salts give independent values."""
    digest = F.md5(F.concat(F.lit(f"{salt}:{seed}:"), key))
    return F.conv(digest.substr(1, 8), 16, 10).cast("bigint") / float(2**32)


def is_sampling_disabled(fraction: float | None) -> bool:
    """Return whether the fraction is None, 0 or at least 1, all of which disable sampling."""
    if fraction is not None and not fraction >= 0:
        raise ValueError(f"The sample fraction must not be negative, but is {fraction}")
    return not fraction or fraction >= 1


def in_sample(sample_draw: Column, fraction: float | None) -> Column:
    """Return whether a row is sampled. A smaller fraction selects a subset of a larger one."""
    return F.lit(True) if is_sampling_disabled(fraction) else sample_draw < fraction


def in_validation(split_draw: Column, fraction: float = VALIDATION_FRACTION) -> Column:
    """Return whether a row belongs to the validation split."""
    return split_draw >= 1 - fraction
