"""How good scores are as probabilities and as decisions. Each measure is a single aggregation.

The input rows have a 0/1 ``label`` and a ``probability``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcast.functions.probabilities import summed_log_loss

THRESHOLD_PERCENTS = tuple(range(10, 100, 10))


def compute_confusion_metrics(
    rows: DataFrame, by: str, percents: Sequence[int] = THRESHOLD_PERCENTS
) -> DataFrame:
    """Confusion counts, precision, recall and F1 when a click is predicted above each threshold."""
    percents = sorted(percents)
    exceeded = sum(
        (F.col("probability") > percent / 100).cast("int") for percent in percents
    )
    bands = rows.groupBy(by, "label", exceeded.alias("exceeded")).count()
    cases = bands.select(
        "*", F.posexplode(F.lit(percents)).alias("at", "threshold_pct")
    )
    predicted = F.col("at") < F.col("exceeded")
    clicked = F.col("label") == 1
    outcomes = {
        "tp": predicted & clicked,
        "fp": predicted & ~clicked,
        "fn": ~predicted & clicked,
        "tn": ~predicted & ~clicked,
    }
    counts = cases.groupBy(by, "threshold_pct").agg(
        *(
            F.sum(F.col("count") * holds.cast("int")).alias(name)
            for name, holds in outcomes.items()
        )
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        "*",
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, tp + fn).alias("recall"),
        F.try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def compute_losses(rows: DataFrame, by: str) -> DataFrame:
    """Log loss, Brier score, and log loss relative to always predicting the click rate."""
    label = F.col("label")
    probability = F.col("probability")
    groups = rows.groupBy(by).agg(
        F.count("*").alias("n_rows"),
        F.avg(label).alias("click_rate"),
        F.avg(probability).alias("mean_probability"),
        F.avg(summed_log_loss(probability, label, 1 - label)).alias("log_loss"),
        F.avg((probability - label) ** 2).alias("brier"),
    )
    rate = F.col("click_rate")
    # The logarithm of 0 is null, and with it the entropy of a group that has only one class.
    entropy = -(rate * F.log(rate) + (1 - rate) * F.log(1 - rate))
    return groups.withColumn("normalized_entropy", F.col("log_loss") / entropy)


def compute_calibration_bins(rows: DataFrame, by: str, bands: int = 10) -> DataFrame:
    """Predicted against observed click rate, in score bands of equal width."""
    band = F.least(F.floor(F.col("probability") * bands), F.lit(bands - 1)).cast("int")
    table = rows.groupBy(by, band.alias("band")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("label") == 1).alias("clicks"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("click_rate"),
    )
    return table.withColumn(
        "share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(by))
    )
