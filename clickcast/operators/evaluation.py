"""Evaluation of runs on their hold-out scores, and of stored models on labelled impressions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions.fields import level
from clickcast.functions.probabilities import is_probability, sigmoid, summed_log_loss
from clickcast.model import ClickModel
from clickcast.operators.joins import salted_join
from clickcast.operators.ranking_quality import (
    CLASS_COUNT_COLS,
    class_count_aggs,
    compute_exact_auc,
    compute_paired_auc,
    count_labels_by_score,
)
from clickcast.operators.sampling import filter_labelled
from clickcast.operators.scoring import compute_margins_by_model, model_id
from clickcast.operators.versions import deduplicate_by_key
from clickcast.sources.tables import records_to_df
from clickcast.sources.workspace import materialize


def _is_valid_score() -> Column:
    return F.col("label").isin(0.0, 1.0) & is_probability(F.col("probability"))


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the hold-out rows that have a 0/1 label and a probability in [0, 1]."""
    return scores.where(_is_valid_score())


def compute_auc_by_run(scores: DataFrame) -> DataFrame:
    """Compute each run's exact AUC and the number of invalid rows skipped."""
    masked_scores = scores.select(
        "run_id",
        F.when(_is_valid_score(), F.col("label")).alias("label"),
        F.when(_is_valid_score(), F.col("probability")).alias("score"),
    )
    counts = masked_scores.groupBy("run_id", "score").agg(
        *class_count_aggs(), F.count_if(F.isnull("label")).alias("skipped")
    )
    return compute_exact_auc(counts, ["run_id"], ["skipped"]).select(
        "run_id", *CLASS_COUNT_COLS, "skipped", "auc"
    )


def compute_auc_by_category(
    scores: DataFrame, impressions: DataFrame, category_col: str
) -> DataFrame:
    """Compute each run's AUC for each level of a categorical column.

    Impressions are deduplicated by id, keeping the latest delivery. Ids with no matching
    impression are grouped under a null level.
    """
    deliveries = impressions.select(
        "id", "received_at", level(category_col).alias("level")
    )
    latest = deduplicate_by_key(
        deliveries, ["id"], [F.desc("received_at"), F.asc("level")]
    )
    levels = latest.select("id", F.col("level").alias(category_col))
    group_cols = ["run_id", category_col]
    joined = salted_join(filter_valid_scores(scores), levels, ["id"])
    return compute_exact_auc(
        count_labels_by_score(joined, group_cols, "probability"), group_cols
    )


def compare_with_baseline(
    scores: DataFrame, baseline_run_id: str | None = None
) -> DataFrame:
    """Compare each run's AUC with a baseline's on their shared ids, with the standard error.

    The baseline defaults to the run with the most ids. Both AUCs use the baseline's labels.
    """
    deduplicated = materialize(
        filter_valid_scores(scores)
        .groupBy("run_id", "id")
        .agg(F.max("probability").alias("probability"), F.max("label").alias("label"))
    )
    if baseline_run_id is None:
        largest_run = (
            deduplicated.groupBy("run_id")
            .count()
            .orderBy(F.desc("count"), "run_id")
            .first()
        )
        baseline_run_id = largest_run and largest_run.run_id
    baseline_id = F.lit(baseline_run_id).cast("string")
    baseline = deduplicated.where(F.col("run_id") == baseline_id).select(
        "id", "label", F.col("probability").alias("baseline")
    )
    candidates = deduplicated.where(F.col("run_id") != baseline_id).drop("label")
    pairs = salted_join(candidates, baseline, ["id"], "inner")
    return compute_paired_auc(pairs, "run_id", "probability", "baseline").select(
        "run_id",
        baseline_id.alias("baseline_run_id"),
        *CLASS_COUNT_COLS,
        "auc",
        "baseline_auc",
        "std_error",
    )


def evaluate_models(impressions: DataFrame, models: Sequence[ClickModel]) -> DataFrame:
    """Compute the AUC, log loss and mean score of every model on the same labelled rows."""
    margins = compute_margins_by_model(filter_labelled(impressions), models, "label")
    positives, negatives = (F.col(name) for name in CLASS_COUNT_COLS)
    score = sigmoid(F.col("score"))
    n_rows = positives + negatives
    sums = {
        "loss": summed_log_loss(score, positives, negatives),
        "score_sum": score * n_rows,
    }
    counts = count_labels_by_score(margins, ["model_id"], "margin").withColumns(sums)
    model_ids = records_to_df(
        impressions.sparkSession,
        ({"model_id": m.model_id} for m in models),
        "model_id bigint",
    )
    return model_ids.join(
        compute_exact_auc(counts, ["model_id"], list(sums)), "model_id", "left"
    ).select(
        "model_id",
        *(F.coalesce(name, F.lit(0)).alias(name) for name in CLASS_COUNT_COLS),
        "auc",
        (F.col("loss") / n_rows).alias("log_loss"),
        (F.col("score_sum") / n_rows).alias("mean_score"),
    )


def describe_models(spark: SparkSession, models: Sequence[ClickModel]) -> DataFrame:
    """Return each model's settings, non-zero weight count and the L1 norm of its weights."""
    records = (vars(model) | vars(model.spec) | vars(model.fit) for model in models)
    schema = (
        "model_id bigint, hash_bins int, intercept double, "
        "reg_param double, elastic_net_param double, max_iter int"
    )
    weights = reduce(
        DataFrame.unionByName,
        (
            model.weights.frame(spark).select(model_id(model), "weight")
            for model in models
        ),
        records_to_df(spark, [], "model_id bigint, weight double"),
    )
    weight_stats = weights.groupBy("model_id").agg(
        F.count_if(F.col("weight") != 0).alias("n_weights"),
        F.sum(F.abs("weight")).alias("weight_norm"),
    )
    summary = records_to_df(spark, records, schema).join(
        weight_stats, "model_id", "left"
    )
    return summary.fillna(0, ["n_weights", "weight_norm"])
