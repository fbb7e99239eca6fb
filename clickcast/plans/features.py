"""Queries that prepare, sample and vectorise impressions."""

from pyspark.sql import DataFrame, SparkSession

from clickcast.functions.fields import number
from clickcast.operators.features import (
    build_feature_vectors,
    sparse_slots,
    sparse_values,
    with_hashed_features,
)
from clickcast.operators.hash_space import (
    count_hash_collisions,
    compute_slot_statistics,
)
from clickcast.operators.prepare import generate_row_id, prepare_inputs
from clickcast.operators.sampling import (
    sample_rows,
    get_training_split,
    with_class_weights,
    with_split,
)
from clickcast.settings import FeatureSpec
from clickcast.sources.impressions import read_scoring_log, read_training_log
from clickcast.sources.tables import read_table


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert training rows to typed model inputs, with ``click`` as an unvalidated numeric label."""
    df = read_training_log(spark, data_dir, light_work=True)
    return prepare_inputs(df, FeatureSpec(), "id", number("click").alias("label"))


def conform_scoring_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast scoring rows to the training types, preserving any time features supplied upstream."""
    return prepare_inputs(
        read_scoring_log(spark, data_dir, light_work=True), FeatureSpec(), "id"
    )


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each scoring row a unique surrogate key, keeping its original id as ``source_id``."""
    df = read_table(spark, data_dir, "scoring_impressions").withColumnRenamed(
        "id", "source_id"
    )
    row_id = generate_row_id().alias("row_id")
    return df.select(row_id, "source_id", "hour", "device_ip", "received_at")


def sample_impressions(
    spark: SparkSession, data_dir: str, fraction: float | None = 0.05
) -> DataFrame:
    """Return a deterministic sample of the training log for quick experiments."""
    return sample_rows(read_table(spark, data_dir, "impressions"), fraction)


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row of the training log to the train (90%) or validation (10%) split."""
    df = read_table(spark, data_dir, "impressions")
    return with_split(df.select("id", "click", "received_at"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split with class weights that balance clicks and non-clicks."""
    df = read_table(spark, data_dir, "impressions").select("id", "click")
    return with_class_weights(get_training_split(df).select("id", "label"))


def hash_features(
    spark: SparkSession, data_dir: str, hash_bins: int = 2**16
) -> DataFrame:
    """Hash each impression's categorical features into a sparse vector of token counts."""
    spec = FeatureSpec(hash_bins, numerics=(), time_features=())
    hashed_df = with_hashed_features(
        prepare_inputs(read_training_log(spark, data_dir), spec, "id"), spec
    )
    return hashed_df.select(
        "id",
        sparse_slots(spec.hashed_column).alias("slots"),
        sparse_values(spec.hashed_column).alias("slot_values"),
    )


def assemble_features(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Assemble each impression's full feature vector. If ``strict``, fail instead of imputing."""
    spec = FeatureSpec(strict=strict)
    return build_feature_vectors(
        prepare_inputs(read_training_log(spark, data_dir), spec, "id"), spec, "id"
    )


def slot_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-zero count and summary statistics of each feature slot."""
    return compute_slot_statistics(read_training_log(spark, data_dir), FeatureSpec())


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hash collisions between categorical levels for each candidate number of bins."""
    return count_hash_collisions(read_training_log(spark, data_dir))
