"""Score streaming impressions and evaluate the predictions against observed clicks."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.functions.hour_codes import floor_to_hour
from clickcast.model import ClickModel
from clickcast.operators.joins import salted_join, size_aware_join
from clickcast.operators.scoring import model_id, score
from clickcast.sources.tables import replace_partitions
from clickcast.sources.workspace import cached
from clickcast.streaming.base import DailyBatchLog, StreamJob, result_path

_PREDICTION_SCHEMA = (
    "id string, received_at timestamp_ntz, model_id bigint, click double"
)
_EVENT_SCHEMA = "id string, received_at timestamp_ntz, is_report boolean, click double"
_HOURLY_SUMS_SCHEMA = "hour_start timestamp_ntz, n_rows bigint, clicks bigint, scores double, squared_errors double"
_ACCURACY_SCHEMA = "hour_start timestamp_ntz, n_rows bigint, clicks bigint, mean_score double, brier double"


def score_impression_stream(
    impressions: DataFrame, model: ClickModel, folder: str
) -> StreamJob:
    """Append a prediction for every row, partitioned by batch so that retries are idempotent."""

    def append_scores(batch_df: DataFrame, batch_id: int) -> None:
        scores = score(batch_df, model, "id", "received_at")
        output_df = scores.select("*", model_id(model), F.lit(batch_id).alias("batch"))
        replace_partitions(output_df, result_path(folder), "batch")

    return StreamJob(impressions, append_scores, folder, _PREDICTION_SCHEMA)


def track_hourly_accuracy(
    impressions: DataFrame, click_reports: DataFrame, model: ClickModel, folder: str
) -> StreamJob:
    """Track predicted and observed clicks per arrival hour.

    An impression counts as clicked if its id is reported within 24 hours before or after it.
    Scores and reports are stored in a day-partitioned event log, so either stream may lag. Each
    hour is published immediately and updated as its clicks arrive.

    A batch stores only its deltas to the hourly totals. The event log is filtered during the scan
    to the ids present in the batch.
    """
    spark = impressions.sparkSession
    event_log = DailyBatchLog(spark, f"{folder}/events", _EVENT_SCHEMA)
    totals_log = DailyBatchLog(spark, f"{folder}/sums", _HOURLY_SUMS_SCHEMA)
    is_report = F.col("is_report")

    def update_hourly_metrics(batch_df: DataFrame, batch_id: int) -> None:
        event_cols = ["id", "received_at", "is_report"]
        events = score(batch_df.where(~is_report), model, *event_cols).unionByName(
            batch_df.where(is_report).select(*event_cols), allowMissingColumns=True
        )
        days = event_log.add(
            events.withColumn("day", F.col("received_at").cast("date")), batch_id
        )
        candidate_events = event_log.read(_with_adjacent_days(days)).withColumn(
            "is_new", F.col("batch") == batch_id
        )
        new_events = candidate_events.where("is_new")
        prior_events = candidate_events.where("NOT is_new")
        with cached(new_events.select("id").distinct()) as ids:
            matched_events = size_aware_join(
                prior_events, ids, ["id"], F.octet_length("id"), "left_semi"
            )
            affected_days = totals_log.add(
                _compute_hourly_deltas(new_events.unionByName(matched_events)), batch_id
            )
        n_rows = F.sum("n_rows")
        hourly_metrics = (
            totals_log.read(affected_days)
            .groupBy("day", "hour_start")
            .agg(
                n_rows.alias("n_rows"),
                F.sum("clicks").alias("clicks"),
                (F.sum("scores") / n_rows).alias("mean_score"),
                (F.sum("squared_errors") / n_rows).alias("brier"),
            )
        )
        replace_partitions(hourly_metrics, result_path(folder), "day")

    event_stream = impressions.withColumn("is_report", F.lit(False)).unionByName(
        click_reports.withColumn("is_report", F.lit(True)), allowMissingColumns=True
    )
    return StreamJob(event_stream, update_hourly_metrics, folder, _ACCURACY_SCHEMA)


def _with_adjacent_days(days: Iterable[date]) -> set[date]:
    return {day + timedelta(days=offset) for day in days for offset in (-1, 0, 1)}


def _compute_hourly_deltas(events: DataFrame) -> DataFrame:
    """Compute hourly deltas from new impressions and from prior impressions that become clicked.

    This avoids a many-to-many join of scores and reports. Within a day, an id's attribution
    windows reduce to two intervals: one from the start of the day, for reports on or before that
    day, and one to the end of the day, for reports on the next. One row per id and day is
    therefore enough to label its impressions.
    """
    received_at = F.col("received_at")
    day_offset = F.col("shift")
    attribution_window = F.expr("INTERVAL 24 HOURS")
    is_new = F.col("is_new")
    prediction = F.col("click")

    def aggregate_bounds(report_filter: Column) -> Column:
        until = F.max(
            F.when(report_filter & (day_offset >= 0), received_at + attribution_window)
        )
        since = F.min(
            F.when(report_filter & (day_offset < 0), received_at - attribution_window)
        )
        return F.struct(until.alias("until"), since.alias("since"))

    def derive_label(bounds_col: str) -> Column:
        in_window = (received_at <= F.col(bounds_col)["until"]) | (
            received_at >= F.col(bounds_col)["since"]
        )
        return F.when(in_window, 1).otherwise(0)

    def sum_deltas(current: Column, prior: Column) -> Column:
        return F.sum(F.when(is_new, current).otherwise(current - prior))

    attribution_bounds = (
        events.where("is_report")
        .withColumn("shift", F.explode(F.lit([-1, 0, 1])))
        .groupBy("id", F.date_add("day", day_offset).alias("day"))
        .agg(
            aggregate_bounds(F.lit(True)).alias("now"),
            aggregate_bounds(~is_new).alias("before"),
        )
    )
    current_label = derive_label("now")
    prior_label = derive_label("before")
    return (
        salted_join(events.where("NOT is_report"), attribution_bounds, ["id", "day"])
        .groupBy("day", floor_to_hour(received_at).alias("hour_start"))
        .agg(
            F.count_if(is_new).alias("n_rows"),
            sum_deltas(current_label, prior_label).alias("clicks"),
            sum_deltas(prediction, prediction).alias("scores"),
            sum_deltas(
                (prediction - current_label) ** 2, (prediction - prior_label) ** 2
            ).alias("squared_errors"),
        )
    )
