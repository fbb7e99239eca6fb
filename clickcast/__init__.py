"""Click-through-rate prediction on Spark: stage ad logs, train, score, tune and monitor."""

import sys

from pyspark import cloudpickle

from clickcast.model import ClickModel
from clickcast.settings import FeatureSpec, FitSettings, TrainingConfig

__all__ = ["ClickModel", "FeatureSpec", "FitSettings", "TrainingConfig"]

# Pickle functions that run in Python tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
