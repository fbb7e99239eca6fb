"""Online training of a click model on a stream of labelled impressions."""

from datetime import date
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.jobs.training import encode
from clickcast.operators.online import ONLINE_FIT, OnlineLearner, evaluate_margins
from clickcast.operators.ranking_quality import class_count_aggs
from clickcast.settings import FeatureSpec
from clickcast.sources.files import SharedPath
from clickcast.sources.models import save_model
from clickcast.sources.tables import replace_partitions, records_to_df, write_table
from clickcast.sources.workspace import staged
from clickcast.streaming.base import StreamJob, result_path

_PROGRESS_SCHEMA = (
    "batch int, day date, trained_rows bigint, positives bigint, negatives bigint, "
    "auc double, log_loss double"
)
_LEARNER_METADATA_FILE = "_learner.json"
_DAYS_PER_EVALUATION = 8


def train_online(
    impressions: DataFrame,
    output_dir: str,
    spec: FeatureSpec = FeatureSpec(),
    max_slots: int = ONLINE_FIT.max_slots,
) -> StreamJob:
    """Evaluate the model on each micro-batch, then train on it (progressive validation).

    A batch that spans several arrival days, such as a backlog, is processed one day at a time. The
    result table holds each day's exact AUC and log loss, and the current model is saved to
    ``<output_dir>/model``.

    Learner state is checkpointed by batch ID, and each batch starts from the latest checkpoint
    with a lower ID. This makes training idempotent when a batch is replayed.
    """
    spark = impressions.sparkSession
    state_root = SharedPath(spark, f"{output_dir}/learner")

    def evaluate_and_train(batch_df: DataFrame, batch_id: int) -> None:
        arrival_day = F.col("received_at").cast("date").alias("day")
        encoded_df = encode(batch_df, [spec], arrival_day).dropna(subset="label")
        with staged(encoded_df, partition_by="day") as examples_df:
            daily_counts = sorted(
                examples_df.groupBy("day").agg(*class_count_aggs()).collect()
            )
            if not daily_counts:
                return
            learner = _load_previous_learner(
                spark, state_root, batch_id, spec
            ) or OnlineLearner.untrained(
                _filter_by_day(examples_df, daily_counts[0].day), spec, max_slots
            )
            progress_records = []
            for day_group in batched(daily_counts, _DAYS_PER_EVALUATION):
                margin_dfs, stats_by_day = [], {}
                for counts in day_group:
                    day_df, trained_rows = (
                        _filter_by_day(examples_df, counts.day),
                        learner.positives + learner.negatives,
                    )
                    stats_by_day[counts.day] = counts.asDict() | {
                        "batch": batch_id,
                        "trained_rows": trained_rows,
                    }
                    margin_dfs.append(
                        learner.with_margin(day_df).select("day", "label", "margin")
                    )
                    learner = learner.learn(day_df, counts.positives, counts.negatives)
                daily_metrics = evaluate_margins(
                    reduce(DataFrame.union, margin_dfs), ["day"]
                ).collect()
                progress_records += [
                    stats_by_day[row.day] | row.asDict() for row in daily_metrics
                ]
        progress_df = records_to_df(spark, progress_records, _PROGRESS_SCHEMA).coalesce(
            1
        )
        replace_partitions(progress_df, result_path(output_dir), "batch")
        _save_learner(spark, learner, f"{state_root}/{batch_id}")
        save_model(spark, learner.model(), f"{output_dir}/model")

    return StreamJob(impressions, evaluate_and_train, output_dir, _PROGRESS_SCHEMA)


def _filter_by_day(examples_df: DataFrame, day: date) -> DataFrame:
    return examples_df.where(F.col("day") == str(day))


def _save_learner(spark: SparkSession, learner: OnlineLearner, state_dir: str) -> None:
    weights = learner.weights
    curvatures = learner.curvatures
    slots = np.flatnonzero((weights != 0) | (curvatures != 0))
    columns = {"slot": slots, "weight": weights[slots], "curvature": curvatures[slots]}
    write_table(spark.createDataFrame(pa.table(columns)).coalesce(1), state_dir)
    attr_names = ("centres", "spreads", "positives", "negatives")
    metadata = {"features": repr(learner.spec)} | {
        n: getattr(learner, n) for n in attr_names
    }
    SharedPath(spark, f"{state_dir}/{_LEARNER_METADATA_FILE}").write_json(metadata)


def _load_previous_learner(
    spark: SparkSession, state_root: SharedPath, batch_id: int, spec: FeatureSpec
) -> OnlineLearner | None:
    # Skip non-numeric names: a process killed while saving leaves a temporary path behind.
    previous_ids = [
        int(name)
        for name in state_root.names()
        if name.isdigit() and int(name) < batch_id
    ]
    if not previous_ids:
        return None
    state_dir = state_root / str(max(previous_ids))
    metadata = (state_dir / _LEARNER_METADATA_FILE).read_json()
    if metadata.pop("features") != repr(spec):
        raise ValueError(
            f"The learner in {state_dir} was trained with other feature settings"
        )
    table = spark.read.parquet(str(state_dir)).toArrow()
    weights, curvatures = np.zeros((2, spec.size + 1))
    slots = table["slot"].to_numpy()
    weights[slots], curvatures[slots] = (
        table["weight"].to_numpy(),
        table["curvature"].to_numpy(),
    )
    return OnlineLearner(spec, weights=weights, curvatures=curvatures, **metadata)
