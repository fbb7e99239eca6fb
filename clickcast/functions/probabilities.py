"""Arithmetic on margins and click probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keeps log loss finite when the true class has a predicted probability of 0.
_MIN_PROBABILITY = 1e-15


def is_probability(value: Column) -> Column:
    """Return whether the value is in [0, 1]. Null and NaN give false rather than null."""
    return value.isNotNull() & value.between(0.0, 1.0)


def sigmoid(margin: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-margin))


def logit(probability: Column, eps: float) -> Column:
    """Return the log odds of the probability after clipping it to [eps, 1 - eps]."""
    clipped = F.least(F.greatest(probability, F.lit(eps)), F.lit(1 - eps))
    return F.log(clipped / (1.0 - clipped))


def summed_log_loss(
    probability: Column, positives: Column, negatives: Column
) -> Column:
    """Return the total log loss of rows that share the same predicted click probability."""
    eps = F.lit(_MIN_PROBABILITY)
    log_p_click = F.log(F.greatest(probability, eps))
    log_p_no_click = F.log(F.greatest(1.0 - probability, eps))
    return -(positives * log_p_click + negatives * log_p_no_click)


def balance_ratio(positives: Column, negatives: Column) -> Column:
    """Return the positive class weight that gives both classes the same total weight."""
    return negatives / F.greatest(positives, F.lit(1))


def undo_class_weighting(score: Column, pos_weight: float) -> Column:
    """Convert the score of a model trained with ``pos_weight`` back to a click probability."""
    return score / (score + (1.0 - score) * pos_weight)
