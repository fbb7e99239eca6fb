"""Deterministic sampling, train/validation splitting and class weighting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.functions.draws import draw, in_sample, in_validation
from clickcast.functions.fields import content_key, label, text
from clickcast.functions.probabilities import balance_ratio
from clickcast.operators.prepare import has_column
from clickcast.schema import FIELDS
from clickcast.settings import DEFAULT_SEED


def deterministic_rand(df: DataFrame, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a pseudo-random value keyed on each row's id, falling back to its other fields."""
    key = content_key([name for name in FIELDS if has_column(df, name)])
    if has_column(df, "id"):
        key = F.coalesce(text("id"), key)
    return draw(salt, key, seed)


def sample_rows(
    df: DataFrame, fraction: float | None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample rows deterministically. A fraction of None, 0 or at least 1 keeps every row."""
    return df.where(in_sample(deterministic_rand(df, "sample", seed), fraction))


def with_split(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a ``split`` column: 'validation' for about 10% of ids and 'train' for the rest."""
    is_validation = in_validation(deterministic_rand(df, "split", seed))
    return df.withColumn(
        "split", F.when(is_validation, "validation").otherwise("train")
    )


def filter_labelled(df: DataFrame) -> DataFrame:
    """Keep rows whose ``click`` parses as 0 or 1, and add the parsed value as ``label``."""
    return df.withColumn("label", label()).where(F.col("label").isNotNull())


def get_training_split(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return the labelled rows in the training split."""
    return filter_labelled(
        df.where(~in_validation(deterministic_rand(df, "split", seed)))
    )


def compute_class_balance(df: DataFrame) -> DataFrame:
    """Return one row with the class counts and the positive-class weight that balances them."""
    positives = F.count_if(F.col("label") == 1)
    negatives = F.count_if(F.col("label") == 0)
    return df.agg(
        positives.alias("train_pos"),
        negatives.alias("train_neg"),
        balance_ratio(positives, negatives).alias("ratio"),
    )


def with_class_weights(df: DataFrame) -> DataFrame:
    """Add the class ``weight`` to labelled rows, along with the class counts used to derive it."""
    class_balance = compute_class_balance(df).select(F.struct("*")).scalar()
    return df.withColumn("_balance", class_balance).select(
        *df.columns,
        F.when(F.col("label") == 1, F.col("_balance.ratio"))
        .otherwise(1.0)
        .alias("weight"),
        "_balance.train_pos",
        "_balance.train_neg",
    )
