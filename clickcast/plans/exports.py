"""Queries that export tables and models for downstream systems and read the output back."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions.hour_codes import hour_code_to_date
from clickcast.jobs.publishing import write_leaderboard
from clickcast.operators import runs
from clickcast.operators.evaluation import describe_models
from clickcast.operators.features import non_zero_entries
from clickcast.operators.scoring import score
from clickcast.operators.submissions import deduplicate_predictions
from clickcast.sources.csv_files import read_written_csv, write_csv
from clickcast.sources.impressions import read_scoring_log
from clickcast.sources.models import ModelRegistry, load_model, save_model
from clickcast.sources.portable_models import (
    build_feature_pipeline,
    save_pipeline,
    build_scoring_pipeline,
)
from clickcast.sources.run_log import append_runs, read_runs
from clickcast.sources.tables import read_stored, read_table, write_table
from clickcast.sources.workspace import new_scratch_path


def parquet_sink(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rebalance: bool = False,
) -> DataFrame:
    """Write the training log to Parquet, partitioned by day to allow partition pruning."""
    output_path = output_dir or new_scratch_path(spark, "impressions_by_day")
    df = read_table(spark, data_dir, "impressions").withColumn(
        "day", hour_code_to_date(F.col("hour"))
    )
    write_table(df, output_path, "day", rebalance)
    return read_stored(spark, output_path, df.schema.toDDL())


def submission_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid, deduplicated predictions as ``id,click`` CSV, partitioned by ``run_id``."""
    output_path = output_dir or new_scratch_path(spark, "submissions")
    predictions_df = deduplicate_predictions(read_table(spark, data_dir, "submissions"))
    write_csv(predictions_df, output_path, partition_by="run_id")
    return read_written_csv(
        spark, output_path, "id string, click double, run_id string"
    )


def leaderboard_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the leaderboard to CSV and read it back."""
    output_path = output_dir or new_scratch_path(spark, "leaderboard")
    leaderboard_df = write_leaderboard(
        read_table(spark, data_dir, "trial_runs"), output_path
    )
    return read_written_csv(spark, output_path, leaderboard_df.schema.toDDL())


def run_log_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the tracked runs to a run log and return the log's record count per sweep."""
    runs_df = _append_and_read_runs(spark, data_dir, output_dir)
    return runs_df.groupBy("sweep_id").agg(F.count("*").alias("n_runs"))


def run_log_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the tracked runs to a run log and return all its runs with AUC and hyperparameters."""
    return runs.flatten(_append_and_read_runs(spark, data_dir, output_dir))


def model_save(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every registered model, then reload and describe the exported models."""
    model_paths = ModelRegistry.open(spark, data_dir).export(
        output_dir or new_scratch_path(spark, "models")
    )
    return describe_models(spark, [load_model(spark, path) for path in model_paths])


def model_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the latest model and score the unlabelled log using only the reloaded copy."""
    model_path = output_dir or new_scratch_path(spark, "model")
    save_model(spark, ModelRegistry.open(spark, data_dir).latest(), model_path)
    return score(read_scoring_log(spark, data_dir), load_model(spark, model_path), "id")


def export_portable_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Export the latest model as a Spark ML pipeline and return its features and score per row."""
    output_path = output_dir or new_scratch_path(spark, "portable")
    model = ModelRegistry.open(spark, data_dir, registry_dir).latest()
    save_pipeline(spark, build_feature_pipeline(model.spec), f"{output_path}/features")
    save_pipeline(spark, build_scoring_pipeline(model), f"{output_path}/model")
    scored_df = PipelineModel.load(f"{output_path}/model").transform(
        read_scoring_log(spark, data_dir)
    )
    return scored_df.select(
        "id",
        *non_zero_entries("features"),
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int"),
    )


def _append_and_read_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    run_log_path = output_dir or new_scratch_path(spark, "runs")
    append_runs(read_table(spark, data_dir, "trial_runs"), run_log_path)
    return read_runs(spark, run_log_path)
