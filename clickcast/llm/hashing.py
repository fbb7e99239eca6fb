"""Hashing whole arrays inside a task."""

import numpy as np


def splitmix64_mix(words: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a one-to-one map of unsigned 64-bit words that mixes all bits."""
    words = (words ^ (words >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    words = (words ^ (words >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return words ^ (words >> np.uint64(31))
