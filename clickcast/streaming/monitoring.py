"""Hourly metrics on incoming traffic, and a live leaderboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.functions.fields import finite_or_null, label
from clickcast.functions.hour_codes import floor_to_hour, hour_start
from clickcast.functions.probabilities import balance_ratio
from clickcast.operators.joins import size_aware_join
from clickcast.operators.prepare import unpivot_categoricals
from clickcast.operators.ranking_quality import class_count_aggs
from clickcast.operators.runs import get_top_runs, flatten
from clickcast.sources.snapshots import SnapshotTable
from clickcast.sources.tables import collect_distinct_days, replace_partitions
from clickcast.sources.workspace import cached
from clickcast.streaming.base import (
    DailyBatchLog,
    StreamJob,
    overwrite_table,
    result_path,
)

_BALANCE_SCHEMA = (
    "hour_start timestamp_ntz, positives bigint, negatives bigint, unlabelled bigint, "
    "ctr double, balance_ratio double"
)
_UNSEEN_LEVELS_SCHEMA = "hour_start timestamp_ntz, column_name string, level string"
_UNSEEN_COUNTS_SCHEMA = (
    "hour_start timestamp_ntz, column_name string, n_rows bigint, "
    "unseen_rows bigint, unseen_levels bigint"
)
_STANDINGS_SCHEMA = (
    "run_id string, name string, created_at string, val_auc double, step int"
)
_LEADERBOARD_SCHEMA = (
    "rank bigint, run_id string, name string, val_auc double, step int"
)


def track_hourly_class_balance(impressions: DataFrame, folder: str) -> StreamJob:
    """Track class counts and click rate per event hour, parsed from each row's hour code.

    State is only three counters per hour, so no watermark is needed and late rows always count.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    hourly_metrics = (
        impressions.withColumn("label", label())
        .groupBy(hour_start(F.col("hour")).alias("hour_start"))
        .agg(*class_count_aggs(), F.count_if(F.isnull("label")).alias("unlabelled"))
        .withColumn("ctr", F.try_divide(positives, positives + negatives))
        .withColumn("balance_ratio", balance_ratio(positives, negatives))
    )
    return StreamJob(
        hourly_metrics,
        lambda df, _: overwrite_table(df, folder),
        folder,
        _BALANCE_SCHEMA,
        "complete",
    )


def unseen_levels(
    impressions: DataFrame, train_df: DataFrame, folder: str
) -> StreamJob:
    """Track row and distinct counts of categorical levels unseen in training, per arrival hour.

    The training log is read once, when the job first runs in its folder. Each batch looks up only
    its own levels, and stores only its deltas to the hourly totals.
    """
    spark = impressions.sparkSession
    level_keys = ["column_name", "level"]
    known_levels = SnapshotTable(
        spark, f"{folder}/known", "column_name string, level string"
    )
    if not known_levels.version:
        known_levels.replace_all(unpivot_categoricals(train_df).distinct())
    unseen_log = DailyBatchLog(spark, f"{folder}/unseen", _UNSEEN_LEVELS_SCHEMA)
    totals_log = DailyBatchLog(spark, f"{folder}/sums", _UNSEEN_COUNTS_SCHEMA)
    group_keys = ["day", "hour_start", "column_name"]

    def flag_matches(
        counts: DataFrame, stored_levels: DataFrame, join_keys: list[str], flag_col: str
    ) -> DataFrame:
        # Stored levels far outnumber the batch's, so filter them with a semi join to avoid shuffling them.
        batch_keys = counts.select(*join_keys).distinct()
        matched_df = size_aware_join(
            stored_levels, batch_keys, join_keys, F.octet_length("level"), "left_semi"
        )
        return matched_df.select(*join_keys, F.lit(True).alias(flag_col))

    def update_hourly_counts(batch_df: DataFrame, batch_id: int) -> None:
        keys = [*group_keys, "level"]
        with cached(
            unpivot_categoricals(batch_df, "day", "hour_start").groupBy(*keys).count()
        ) as counts:
            prior_unseen = unseen_log.read(collect_distinct_days(counts)).where(
                F.col("batch") < batch_id
            )
            levels = counts.join(
                flag_matches(counts, known_levels.read(), level_keys, "known"),
                level_keys,
                "left",
            )
            levels = levels.join(
                flag_matches(counts, prior_unseen, keys, "noted"), keys, "left"
            )
            is_new_level = F.isnull("known") & F.isnull("noted")
            deltas = levels.groupBy(*group_keys).agg(
                F.sum("count").alias("n_rows"),
                F.sum(F.when(F.isnull("known"), F.col("count")).otherwise(0)).alias(
                    "unseen_rows"
                ),
                F.count_if(is_new_level).alias("unseen_levels"),
            )
            with cached(levels):
                days = totals_log.add(deltas, batch_id)
                unseen_log.add(levels.where(is_new_level).select(*keys), batch_id)
        sum_exprs = (
            F.sum(name).alias(name) for name in deltas.columns if name not in group_keys
        )
        replace_partitions(
            totals_log.read(days).groupBy(*group_keys).agg(*sum_exprs),
            result_path(folder),
            "day",
        )

    received_at = F.col("received_at")
    stream_df = impressions.withColumns(
        {"day": received_at.cast("date"), "hour_start": floor_to_hour(received_at)}
    )
    return StreamJob(stream_df, update_hourly_counts, folder, _UNSEEN_COUNTS_SCHEMA)


def track_leaderboard(
    logs: DataFrame,
    runs: DataFrame,
    folder: str,
    top_n: int = 10,
    runs_per_bucket: int = 2**16,
) -> StreamJob:
    """Track the top runs by latest-step AUC, using the summary AUC until a run logs a step.

    Runs are read once into a hash-bucketed standings table. A batch rewrites only the buckets
    that contain its runs. Steps at or before the stored step are ignored, so replaying a batch
    is idempotent.
    """
    standings = SnapshotTable(
        logs.sparkSession, f"{folder}/standings", _STANDINGS_SCHEMA
    )
    n_buckets = standings.notes.get("n_buckets") or runs.count() // runs_per_bucket + 1
    bucket = F.pmod(F.xxhash64("run_id"), n_buckets).cast("string")

    def publish_leaderboard() -> None:
        top_runs = get_top_runs(standings.read(), top_n)
        overwrite_table(
            top_runs.select("rank", "run_id", "name", "val_auc", "step"), folder
        )

    if not standings.version:
        run_summaries = flatten(runs).select("run_id", "name", "created_at", "val_auc")
        initial_standings = run_summaries.withColumn(
            "step", F.lit(None).cast("int")
        ).repartition(bucket)
        standings.replace([], initial_standings, bucket, {"n_buckets": n_buckets})
    publish_leaderboard()

    def update_standings(batch_df: DataFrame, batch_id: int) -> None:
        latest_agg = F.max(F.struct("step", "metric_value")).alias("last")
        with cached(batch_df.groupBy("run_id").agg(latest_agg)) as updates:
            affected_buckets = [
                name for (name,) in updates.select(bucket).distinct().collect()
            ]
            if not affected_buckets:
                return
            joined_df = size_aware_join(
                standings.read(affected_buckets),
                updates,
                ["run_id"],
                F.octet_length("run_id"),
            )
            latest_step = F.greatest("step", "last.step")
            auc = F.when(latest_step.eqNullSafe(F.col("step")), F.col("val_auc"))
            updated_cols = {
                "step": latest_step,
                "val_auc": auc.otherwise(finite_or_null(F.col("last.metric_value"))),
            }
            standings.replace(
                affected_buckets,
                joined_df.withColumns(updated_cols).drop("last"),
                bucket,
            )
        publish_leaderboard()

    auc_logs = logs.where(F.col("metric") == "val_auc")
    return StreamJob(auc_logs, update_standings, folder, _LEADERBOARD_SCHEMA)
