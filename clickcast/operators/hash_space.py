"""Diagnostics for the hashed feature space: hash collisions and per-slot statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.functions.fields import token
from clickcast.operators.features import (
    vector_columns,
    explode_vectors,
    with_hashed_features,
    with_token_slot,
)
from clickcast.operators.prepare import count_levels, prepare_inputs
from clickcast.operators.profiling import row_count_subquery
from clickcast.settings import FeatureSpec

CANDIDATE_BINS = (2**16, 2**17, 2**18, 2**19)


def count_hash_collisions(
    impressions: DataFrame, bin_counts: Sequence[int] = CANDIDATE_BINS
) -> DataFrame:
    """Compute the exact number of colliding levels and their traffic share for each bin count."""
    tokens = count_levels(impressions)
    token_col = token(F.col("column_name"), F.col("level"))
    for bins in bin_counts:
        tokens = with_token_slot(tokens, token_col, bins, str(bins))
    slot_counts = (
        tokens.unpivot(
            "n_rows", [str(bins) for bins in bin_counts], "hash_bins", "slot"
        )
        .groupBy(F.col("hash_bins").cast("int").alias("hash_bins"), "slot")
        .agg(F.count("*").alias("tokens"), F.sum("n_rows").alias("uses"))
    )
    has_collision = (F.col("tokens") > 1).cast("int")
    return slot_counts.groupBy("hash_bins").agg(
        F.sum("tokens").alias("n_tokens"),
        F.count("*").alias("used_slots"),
        F.sum(has_collision).alias("shared_slots"),
        F.sum(F.col("tokens") * has_collision).alias("colliding_tokens"),
        F.max("tokens").alias("max_tokens"),
        (F.sum(F.col("uses") * has_collision) / F.sum("uses")).alias("colliding_share"),
    )


def compute_slot_statistics(impressions: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Compute each used slot's non-zero count, mean, standard deviation and range over all rows.

    Only non-zero entries are aggregated; implicit zeros are accounted for using the row count.
    """
    vectors = with_hashed_features(prepare_inputs(impressions, spec), spec).select(
        *vector_columns(spec)
    )
    nonzero_stats = (
        explode_vectors(vectors)
        .groupBy("slot")
        .agg(
            F.count("*").alias("n_nonzero"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
        .withColumn("share", F.col("n_nonzero") / row_count_subquery(impressions))
    )
    density, mean = F.col("share"), F.col("mean")
    nonzero_variance = F.when(F.col("least") == F.col("greatest"), 0.0).otherwise(
        F.col("variance")
    )
    implicit_zero = F.when(density < 1, 0.0)
    return nonzero_stats.select(
        "slot",
        "n_nonzero",
        (density * mean).alias("mean_value"),
        F.sqrt(density * (nonzero_variance + (1 - density) * mean * mean)).alias(
            "std_value"
        ),
        F.least("least", implicit_zero).alias("min_value"),
        F.greatest("greatest", implicit_zero).alias("max_value"),
    )
