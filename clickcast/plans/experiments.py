"""Experiments that fit the model several times. ``val_auc`` is null if either class is missing."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from clickcast.jobs.experiments import Study
from clickcast.jobs.training import TrainingResult
from clickcast.schema import INPUT_GROUPS
from clickcast.settings import FitSettings
from clickcast.sources.impressions import read_training_log
from clickcast.sources.tables import records_to_df

_RESULT_SCHEMA = "train_pos bigint, train_neg bigint, val_rows bigint, val_auc double"


def cross_validate(spark: SparkSession, data_dir: str, n_folds: int = 5) -> DataFrame:
    """Compute the AUC of each fold to assess how reliable a single hold-out estimate is."""
    results = Study(read_training_log(spark, data_dir)).cross_validation(n_folds)
    return _build_report(spark, results, f"fold int, {_RESULT_SCHEMA}")


def daily_backtest(spark: SparkSession, data_dir: str, n_days: int = 3) -> DataFrame:
    """Compute the AUC for each of the last ``n_days`` days, training only on earlier days."""
    results = Study(read_training_log(spark, data_dir)).backtest(n_days)
    return _build_report(spark, results, f"day date, {_RESULT_SCHEMA}")


def regularization_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report model size and AUC across a range of elastic-net penalty strengths."""
    study = Study(
        read_training_log(spark, data_dir), settings=FitSettings(elastic_net_param=0.5)
    )
    results = study.regularization_path((0.5, 0.1, 0.01, 0.001))
    schema = f"reg_param double, objective double, n_weights bigint, {_RESULT_SCHEMA}"
    return _build_report(spark, results, schema)


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare AUC at the sample fractions used by sweeps against training on all rows."""
    results = Study(read_training_log(spark, data_dir)).learning_curve(
        (0.02, 0.05, 0.1, 1.0)
    )
    return _build_report(spark, results, f"sample_fraction double, {_RESULT_SCHEMA}")


def hash_bins_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the AUC and the number of slots used in training for each hash size."""
    results = Study(read_training_log(spark, data_dir)).hash_sizes()
    return _build_report(
        spark, results, f"hash_bins int, used_slots bigint, {_RESULT_SCHEMA}"
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC with each feature group dropped, to show which help and which overfit."""
    results = Study(read_training_log(spark, data_dir)).ablation(
        {"none": (), **INPUT_GROUPS}
    )
    schema = "dropped string, train_rows bigint, val_rows bigint, val_auc double"
    return _build_report(spark, results, schema)


def _build_report(
    spark: SparkSession, results: Mapping[object, TrainingResult], schema: str
) -> DataFrame:
    """Build one row per result: its key in the first column, then the metrics in ``schema``."""
    key_col = schema.split()[0]
    records = (
        {key_col: key} | _extract_metrics(results[key]) for key in sorted(results)
    )
    return records_to_df(spark, records, schema)


def _extract_metrics(result: TrainingResult) -> dict[str, object]:
    metrics = vars(result) | {"train_rows": result.train_pos + result.train_neg}
    if fit := result.fit:
        metrics["objective"] = fit.objective
        metrics["n_weights"] = np.count_nonzero(fit.model.weights.values)
    return metrics
