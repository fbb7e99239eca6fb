"""Validate, blend, select and evaluate the prediction files submitted by trials."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.functions.probabilities import is_probability, summed_log_loss
from clickcast.operators import runs as run_lists
from clickcast.operators.joins import salted_join
from clickcast.operators.profiling import row_count_subquery
from clickcast.operators.ranking_quality import (
    CLASS_COUNT_COLS,
    compute_exact_auc,
    count_labels_by_score,
)

SCORE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)
_QUANTILE_ACCURACY = 10_000


def filter_valid_predictions(submissions: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a click probability in [0, 1]."""
    return submissions.where(F.col("id").isNotNull() & is_probability(F.col("click")))


def deduplicate_predictions(submissions: DataFrame) -> DataFrame:
    """Keep the highest valid prediction for each run and id."""
    valid_predictions = filter_valid_predictions(submissions)
    return valid_predictions.groupBy("id", "run_id").agg(F.max("click").alias("click"))


def check(submissions: DataFrame, scoring_set: DataFrame) -> DataFrame:
    """Count each submission's validation errors. Every scoring id needs one valid probability."""
    expected_ids = scoring_set.select("id").dropna().distinct()
    counts_by_id = submissions.groupBy("run_id", "id").agg(
        F.count("*").alias("copies"),
        F.count_if(~is_probability(F.col("click"))).alias("bad"),
    )
    lookup = expected_ids.withColumn("expected", F.lit(True))
    row_count = F.col("copies")
    error_counts = {
        "unknown_rows": F.sum(F.when(F.isnull("expected"), row_count).otherwise(0)),
        "repeated_ids": F.count_if(F.col("id").isNotNull() & (row_count > 1)),
        "bad_clicks": F.sum("bad"),
    }
    counts_by_run = (
        salted_join(counts_by_id, lookup, ["id"], probe=submissions)
        .groupBy("run_id")
        .agg(
            F.sum(row_count).alias("n_rows"),
            F.count("expected").alias("covered"),
            *(count.alias(name) for name, count in error_counts.items()),
        )
    )
    missing_count = (row_count_subquery(expected_ids) - F.col("covered")).alias(
        "missing_ids"
    )
    report = counts_by_run.select("run_id", "n_rows", missing_count, *error_counts)
    return report.withColumn("passed", F.greatest("missing_ids", *error_counts) == 0)


def blend(submissions: DataFrame, scoring_set: DataFrame) -> DataFrame:
    """Average predictions across runs for each scoring id; ids with no prediction get null."""
    expected_ids = scoring_set.select("id", F.lit(True).alias("expected")).dropna()
    return (
        deduplicate_predictions(submissions)
        .unionByName(expected_ids, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.avg("click").alias("click"),
            F.count("click").alias("n_runs"),
            F.some("expected").alias("expected"),
        )
        .where("expected")
        .drop("expected")
    )


def find_best_submitted_run(submissions: DataFrame, runs: DataFrame) -> str | None:
    """Return the id of the top-ranked run with at least one valid prediction, or None."""
    submitted_run_ids = (
        filter_valid_predictions(submissions).select("run_id").distinct()
    )
    candidates = run_lists.flatten(runs).join(submitted_run_ids, "run_id", "left_semi")
    best_run = run_lists.get_top_runs(candidates, 1).first()
    return best_run and best_run.run_id


def evaluate_submissions(
    submissions: DataFrame,
    scoring_set: DataFrame,
    click_reports: DataFrame,
    runs: DataFrame,
) -> DataFrame:
    """Compute each submission's AUC and log loss on reported clicks, and add its validation AUC."""
    events = scoring_set.select("id", F.lit(0).alias("label")).unionByName(
        click_reports.select("id", F.lit(1).alias("label"))
    )
    labels = (
        events.groupBy("id")
        .agg(F.max("label").alias("label"), (F.min("label") == 0).alias("shown"))
        .where("shown")
    )
    labelled = salted_join(
        deduplicate_predictions(submissions), labels, ["id"], "inner", probe=submissions
    )
    positives, negatives = (F.col(name) for name in CLASS_COUNT_COLS)
    counts = count_labels_by_score(labelled, ["run_id"], "click").withColumn(
        "loss", summed_log_loss(F.col("score"), positives, negatives)
    )
    metrics = compute_exact_auc(counts, ["run_id"], ["loss"]).select(
        "run_id",
        *CLASS_COUNT_COLS,
        F.col("auc").alias("test_auc"),
        (F.col("loss") / (positives + negatives)).alias("log_loss"),
    )
    return metrics.join(
        runs.select("run_id", run_lists.reported_auc()), "run_id", "left"
    )


def compute_score_quantiles(submissions: DataFrame) -> DataFrame:
    """Estimate each run's prediction percentiles with a mergeable sketch (rank error 0.0001)."""
    fractions = [percent / 100 for percent in SCORE_PERCENTS]
    quantiles = (
        filter_valid_predictions(submissions)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx("click", fractions, _QUANTILE_ACCURACY).alias("scores"),
        )
    )
    pairs = F.inline(F.arrays_zip(F.lit(list(SCORE_PERCENTS)), "scores")).alias(
        "pct", "score"
    )
    return quantiles.select("run_id", "n_rows", pairs).select(
        "run_id", "pct", "n_rows", "score"
    )
