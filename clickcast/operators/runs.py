"""Rank and summarise experiment tracker runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.functions.fields import finite_or_null, is_finite
from clickcast.operators.ordered import with_running_totals, with_row_number
from clickcast.schema import SWEEP_TAG, HYPERPARAMETER_KEYS

SUMMARY_SCHEMA = (
    "run_id string, metric string, metric_value double, step int, action string"
)

# Config keys sampled from a continuous range; their values are compared in buckets of width 0.1.
_CONTINUOUS_KEYS = ("regParam", "elasticNetParam")


def filter_by_tag(runs: DataFrame, tag: str | None = SWEEP_TAG) -> DataFrame:
    """Return the runs with an exact match for ``tag``, or all runs if it is empty or None."""
    return runs.where(F.array_contains("tags", tag)) if tag else runs


def reported_auc() -> Column:
    """Return the validation AUC from a run's summary, or null if it is missing or non-finite."""
    return finite_or_null(F.col("summary")["val_auc"]).alias("val_auc")


def flatten(runs: DataFrame) -> DataFrame:
    """Flatten each run into a leaderboard row with its AUC and hyperparameters."""
    param_cols = (
        F.col("config")[key].alias(name) for name, key in HYPERPARAMETER_KEYS.items()
    )
    return runs.select("run_id", "name", reported_auc(), *param_cols, "created_at")


def _ranking_order() -> list[Column]:
    return [F.desc_nulls_last("val_auc"), F.asc("created_at"), F.asc("run_id")]


def rank_by_auc(flat_runs: DataFrame) -> DataFrame:
    """Rank flattened runs by descending AUC, nulls last, breaking ties by earliest creation."""
    return with_row_number(flat_runs, [], _ranking_order(), "rank")


def get_top_runs(flat_runs: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` rows of ``rank_by_auc``, using a per-task heap to avoid a full sort."""
    top_runs = flat_runs.orderBy(*_ranking_order()).limit(n)
    # The unpartitioned window is safe because it runs after the limit.
    rank = F.row_number().over(Window.orderBy(*_ranking_order())).cast("bigint")
    return top_runs.select(rank.alias("rank"), "*")


def compute_sweep_progress(runs: DataFrame) -> DataFrame:
    """Number each sweep's trials and track the running best AUC and the first run to reach it."""
    trials = runs.dropna(subset="sweep_id").select(
        "run_id", "sweep_id", "created_at", reported_auc()
    )
    auc = F.col("val_auc")
    # The minimum of this struct is the run with the highest AUC; ties go to the earliest run.
    ranking_key = F.when(auc.isNotNull(), F.struct(-auc, "created_at", "run_id", auc))
    running_totals = with_running_totals(
        trials.withColumns({"trials": F.lit(1), "claim": ranking_key}),
        ["sweep_id"],
        [F.asc("created_at"), F.asc("run_id")],
        sums=["trials"],
        minima=["claim"],
    )
    return running_totals.select(
        "run_id",
        "sweep_id",
        F.col("running_trials").alias("trial_no"),
        auc,
        F.col("running_claim.val_auc").alias("best_auc"),
        F.col("running_claim.run_id").alias("best_run_id"),
        F.col("running_claim.run_id").eqNullSafe(F.col("run_id")).alias("improved"),
    )


def explode_hyperparameters(runs: DataFrame) -> DataFrame:
    """Return one (val_auc, parameter, value) row per run and hyperparameter with a finite value."""
    entries = runs.select(
        reported_auc(), F.explode("config").alias("parameter", "value")
    )
    is_hyperparameter = F.col("parameter").isin(*HYPERPARAMETER_KEYS.values())
    return entries.where(is_hyperparameter & is_finite(F.col("value")))


def compute_parameter_effects(runs: DataFrame) -> DataFrame:
    """Compute the mean, exact median and best AUC per hyperparameter and value bucket."""
    value = F.col("value")
    auc = F.col("val_auc")
    n_runs = F.col("n_runs")
    # ``floor`` returns a bigint, so skip very large doubles: they are integral and could overflow.
    should_bucket = F.col("parameter").isin(*_CONTINUOUS_KEYS) & (
        F.abs(value) < 2.0**52
    )
    bucket = F.when(should_bucket, F.floor(value * 10) / 10).otherwise(value)
    counts = (
        explode_hyperparameters(runs)
        .groupBy("parameter", bucket.alias("bucket"), auc)
        .agg(F.count("*").alias("n_runs"), F.count(auc).alias("scored"))
    )
    group_cols = ["parameter", "bucket"]
    twice_running = 2 * F.col("running_scored")
    total = F.col("total_scored")
    median = (
        F.min(F.when(twice_running >= total, auc))
        + F.min(F.when(twice_running > total, auc))
    ) / 2
    return (
        with_running_totals(counts, group_cols, [auc], ["scored"])
        .groupBy(*group_cols)
        .agg(
            F.sum(n_runs).alias("n_runs"),
            F.sum("scored").alias("n_scored"),
            F.try_divide(F.sum(auc * n_runs), F.sum("scored")).alias("mean_auc"),
            median.alias("median_auc"),
            F.max(auc).alias("best_auc"),
        )
    )


def explode_run_entries(runs: DataFrame) -> DataFrame:
    """Return one row per config or summary entry; a run with neither gets a single null entry."""

    def section_entries(section: str) -> Column:
        pairs = F.coalesce(F.map_entries(section), F.array())
        return F.transform(
            pairs,
            lambda pair: F.struct(
                F.lit(section).alias("section"),
                pair["key"].alias("entry"),
                finite_or_null(pair["value"]).alias("entry_value"),
            ),
        )

    entries = F.inline_outer(
        F.concat(section_entries("config"), section_entries("summary"))
    )
    return runs.select("run_id", entries, "name", "sweep_id", "tags", "created_at")


def explode_summary_metrics(runs: DataFrame) -> DataFrame:
    """Explode run summaries into ``SUMMARY_SCHEMA`` rows, the initial state for merging logs."""
    entries = runs.select("run_id", F.explode("summary").alias("metric", "value"))
    return entries.select(
        "run_id",
        "metric",
        finite_or_null(F.col("value")).alias("metric_value"),
        F.lit(None).cast("int").alias("step"),
        F.lit("kept").alias("action"),
    )


def merge_metrics(summaries: DataFrame, logs: DataFrame) -> DataFrame:
    """Upsert logs into summaries, keeping the value at the highest step per run and metric.

    Null steps rank lowest. ``action`` is 'updated' if the metric is in both inputs, 'inserted'
    if it is only in the logs, and 'kept' if it is only in the summaries.
    """
    columns = ["run_id", "metric", "metric_value", "step"]
    combined = summaries.select(*columns, F.lit(False).alias("logged")).unionByName(
        logs.select(*columns, F.lit(True).alias("logged"))
    )
    step_order = F.coalesce(F.col("step").cast("bigint"), F.lit(-(2**32)))
    action = F.when(F.every("logged"), "inserted").when(F.some("logged"), "updated")
    return combined.groupBy("run_id", "metric").agg(
        finite_or_null(F.max_by("metric_value", step_order)).alias("metric_value"),
        F.max("step").alias("step"),
        action.otherwise("kept").alias("action"),
    )
