"""Individual pipeline steps, exposed as queries for inspecting each transformation's output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions.fields import number
from clickcast.functions.hour_codes import hour_start, unchecked_hour, weekday
from clickcast.operators import prepare, runs, sampling, scoring
from clickcast.operators.features import build_feature_vectors
from clickcast.schema import CATEGORICALS, NUMERICS, REQUIRED_FIELDS
from clickcast.settings import FeatureSpec
from clickcast.sources.impressions import read_scoring_log, read_training_log
from clickcast.sources.models import ModelRegistry
from clickcast.sources.tables import read_table


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the required training columns, raising an error that lists any missing ones."""
    df = read_training_log(spark, data_dir, light_work=True)
    prepare.require_columns(df, REQUIRED_FIELDS)
    return df.select(*REQUIRED_FIELDS)


def cast_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric training columns to double; unparseable values become null."""
    return _read_prepared_impressions(spark, data_dir).select("id", *NUMERICS)


def fill_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null and empty values in the categorical training columns with 'missing'."""
    return _read_prepared_impressions(spark, data_dir).select("id", *CATEGORICALS)


def derive_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's raw click value and the numeric label parsed from it."""
    df = read_table(spark, data_dir, "impressions")
    return df.select("id", "click", number("click").alias("label"))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training rows per parsed label."""
    return (
        derive_label(spark, data_dir).groupBy("label").agg(F.count("*").alias("n_rows"))
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class counts and positive class weight of the training split."""
    df = read_table(spark, data_dir, "impressions").select("id", "click")
    return sampling.compute_class_balance(sampling.get_training_split(df))


def parse_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each hour code into a timestamp, accepting two- or four-digit years."""
    return _derive_from_hour(spark, data_dir, hour_start=hour_start(F.col("hour")))


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each row's hour of day, from 0 to 23."""
    return _derive_from_hour(
        spark, data_dir, hour_of_day=F.hour(hour_start(F.col("hour")))
    )


def hour_of_day_mod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the last two digits of each hour code, including out-of-range hours."""
    return _derive_from_hour(spark, data_dir, hour_mod=unchecked_hour(F.col("hour")))


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each row's day of week (Sunday = 1, Saturday = 7)."""
    return _derive_from_hour(
        spark, data_dir, day_of_week=weekday(hour_start(F.col("hour")))
    )


def day_of_week_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each row's ISO day of week (Monday = 1, Sunday = 7)."""
    iso_weekday = weekday(hour_start(F.col("hour")), monday_first=True)
    return _derive_from_hour(spark, data_dir, day_of_week_iso=iso_weekday)


def ensure_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id that each scoring row will have in the submission."""
    return prepare.ensure_id(read_scoring_log(spark, data_dir, light_work=True)).select(
        "id"
    )


def vectorize_scoring_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full feature pipeline to build a feature vector for each scoring row."""
    spec = FeatureSpec()
    return build_feature_vectors(
        prepare.prepare_inputs(read_scoring_log(spark, data_dir), spec, "id"),
        spec,
        "id",
    )


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scoring row's margin, probability and predicted class with the latest model."""
    model = ModelRegistry.open(spark, data_dir).latest()
    margins = scoring.compute_margins_by_model(
        read_scoring_log(spark, data_dir), [model], "id"
    )
    return scoring.with_prediction(margins)


def positive_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring row's margin and the corresponding click probability."""
    return score_rows(spark, data_dir).select("id", "margin", "probability")


def submission_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest model's submission without writing it."""
    model = ModelRegistry.open(spark, data_dir).latest()
    return scoring.score(
        prepare.ensure_id(read_scoring_log(spark, data_dir)), model, "id"
    )


def filter_runs_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs tagged as sweep trials."""
    return runs.filter_by_tag(read_table(spark, data_dir, "trial_runs")).select(
        "run_id", "name", "tags"
    )


def flatten_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every run's AUC and hyperparameters into top-level columns, regardless of tags."""
    return runs.flatten(read_table(spark, data_dir, "trial_runs"))


def rank_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all runs by AUC, regardless of tags."""
    return runs.rank_by_auc(flatten_runs(spark, data_dir))


def _read_prepared_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.prepare_inputs(
        read_training_log(spark, data_dir, light_work=True), FeatureSpec(), "id"
    )


def _derive_from_hour(
    spark: SparkSession, data_dir: str, **derived_cols: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "impressions")
        .select("id", "hour")
        .withColumns(derived_cols)
    )
