"""Streaming results are independent of micro-batch boundaries, row order and restarts."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pytest import approx

from clickcast.jobs.training import encode
from clickcast.operators.online import OnlineLearner, evaluate_margins
from clickcast.operators.runs import filter_by_tag
from clickcast.plans import streams, streams_sql
from clickcast.settings import FeatureSpec
from clickcast.sources.models import ModelRegistry, load_model
from clickcast.sources.tables import read_table, stream_table
from clickcast.sources.workspace import materialize
from clickcast.streaming import ingest, monitoring, scoring
from clickcast.streaming.base import StreamJob
from clickcast.streaming.training import train_online
from tests.brute_force import examples_of, build_linear_model
from tests.helpers import (
    Stop,
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    write_rows,
)

pytestmark = pytest.mark.concurrent


class FileStreamFeeder:
    """Shuffles each source table and streams it incrementally as three Parquet files."""

    def __init__(self, spark, source_dir: str, input_dir: Path):
        self._spark = spark
        self._source_dir = source_dir
        self._folder = input_dir
        self.parts_delivered = 2

    def stream(self, table_name: str):
        rows = read_rows(self._source_dir, table_name)
        random.Random(5).shuffle(rows)
        for part in range(self.parts_delivered):
            path = self._folder / f"{table_name}.parquet" / f"{part}.parquet"
            if not path.exists():
                write_rows(path, table_name, rows[part::3])
        return stream_table(
            self._spark, str(self._folder), table_name, files_per_batch=1
        )

    def table(self, table_name: str):
        return read_table(self._spark, self._source_dir, table_name)

    def model(self):
        return ModelRegistry.open(self._spark, self._source_dir).latest()


def run_with_restart(build_job, feeder: FileStreamFeeder, job_dir: str):
    """Fail between the second batch's write and commit, then restart with one more input file."""
    job = build_job(feeder, job_dir)

    def write_then_fail(batch_df, batch_id):
        job.handle_batch(batch_df, batch_id)
        if batch_id == 1:
            raise Stop

    failing_job = StreamJob(
        job.stream, write_then_fail, job_dir, job.result_schema, job.output_mode
    )
    with pytest.raises(StreamingQueryException, match="Stop"):
        failing_job.drain()
    feeder.parts_delivered = 3
    return build_job(feeder, job_dir).drain()


JOBS = {
    "STREAM_STAGE_IMPRESSIONS": lambda feeder, job_dir: ingest.stage_deduplicated_impressions(
        feeder.stream("impressions"), job_dir
    ),
    "STREAM_HOURLY_BALANCE": lambda feeder, job_dir: monitoring.track_hourly_class_balance(
        feeder.stream("impressions"), job_dir
    ),
    "STREAM_UNSEEN_LEVELS": lambda feeder, job_dir: monitoring.unseen_levels(
        feeder.stream("scoring_impressions"), feeder.table("impressions"), job_dir
    ),
    "STREAM_LEADERBOARD": lambda feeder, job_dir: monitoring.track_leaderboard(
        feeder.stream("metric_logs"), filter_by_tag(feeder.table("trial_runs")), job_dir
    ),
    "STREAM_SCORE_IMPRESSIONS": lambda feeder, job_dir: scoring.score_impression_stream(
        feeder.stream("scoring_impressions"), feeder.model(), job_dir
    ),
    "STREAM_LIVE_ACCURACY": lambda feeder, job_dir: scoring.track_hourly_accuracy(
        feeder.stream("scoring_impressions"),
        feeder.stream("click_reports"),
        feeder.model(),
        job_dir,
    ),
}


@pytest.mark.parametrize("name", JOBS, ids=str.lower)
def test_restarted_stream_matches_reference_sql(spark, awkward_dir, tmp_path, name):
    feeder = FileStreamFeeder(spark, awkward_dir, tmp_path / "input")
    result_df = run_with_restart(JOBS[name], feeder, str(tmp_path / "job"))
    assert_matches_sql(result_df, getattr(streams_sql, name), awkward_dir)


def test_running_stream_picks_up_new_files(spark, awkward_dir, tmp_path):
    feeder = FileStreamFeeder(spark, awkward_dir, tmp_path / "input")
    job = monitoring.track_hourly_class_balance(
        feeder.stream("impressions"), str(tmp_path / "job")
    )
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        feeder.parts_delivered = 3
        feeder.stream("impressions")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.result(), streams_sql.STREAM_HOURLY_BALANCE, awkward_dir)


def test_online_training_is_idempotent_on_batch_replay(spark, awkward_dir, tmp_path):
    def build_job(feeder: FileStreamFeeder, job_dir: str) -> StreamJob:
        single_day_df = feeder.stream("impressions").where("day(received_at) = 10")
        return train_online(single_day_df, job_dir, FeatureSpec(256))

    feeder = FileStreamFeeder(spark, awkward_dir, tmp_path / "input")
    restarted_dir = str(tmp_path / "stopped")
    baseline_dir = str(tmp_path / "unbroken")
    progress = run_with_restart(build_job, feeder, restarted_dir).collect()
    assert sorted(row.batch for row in progress) == [0, 1, 2]
    assert_same_rows(progress, build_job(feeder, baseline_dir).drain().collect())
    models = (
        load_model(spark, f"{job_dir}/model")
        for job_dir in (restarted_dir, baseline_dir)
    )
    assert_same_rows(*(model.coefficients(spark).collect() for model in models))


def test_online_evaluation_matches_published_model_metrics(spark, small_dir):
    spec = FeatureSpec(1024)
    labeled_df = encode(read_table(spark, small_dir, "impressions"), [spec]).dropna(
        subset="label"
    )
    examples = examples_of(small_dir, bins=spec.hash_bins)
    class_counts = examples.positives, examples.negatives
    learner = OnlineLearner.untrained(labeled_df, spec).learn(labeled_df, *class_counts)
    metrics = evaluate_margins(learner.with_margin(labeled_df), []).first()

    linear_model = build_linear_model(
        learner.model().coefficients(spark).collect(), examples.size
    )
    margins = examples.margins(linear_model) - np.log(
        examples.negatives / examples.positives
    )
    assert metrics.auc == approx(examples.auc(linear_model), abs=1e-9)
    assert metrics.log_loss == approx(
        np.mean(np.logaddexp(0, margins) - examples.labels * margins)
    )


def test_learned_weights_are_independent_of_partition_count(spark, small_dir):
    spec = FeatureSpec(1024)
    labeled_df = encode(read_table(spark, small_dir, "impressions"), [spec]).dropna(
        subset="label"
    )
    expected, actual = (
        OnlineLearner.untrained(df, spec).learn(df, 1, 1).weights
        for df in (
            materialize(labeled_df.repartition(num_partitions))
            for num_partitions in (1, 32)
        )
    )
    assert np.abs(expected).max() > 0.05 and actual == approx(expected, abs=1e-12)


def test_online_training_evaluates_before_update_and_approaches_batch_auc(
    spark, data_dir, tmp_path
):
    steps = sorted(
        streams.stream_online_training(spark, data_dir, str(tmp_path)).collect()
    )
    examples = examples_of(data_dir)
    sizes = [step.positives + step.negatives for step in steps]
    assert sum(sizes) == len(examples)
    assert [step.trained_rows for step in steps] == [
        sum(sizes[:i]) for i in range(len(steps))
    ]
    assert steps[0].auc == 0.5

    train, validation = examples.split()
    late_aucs = [
        s.auc
        for s, n in zip(steps, sizes)
        if s.trained_rows > len(examples) / 2 and n > 500
    ]
    assert sum(late_aucs) / len(late_aucs) > validation.auc(train.minimiser(0.1)) - 0.02

    model = load_model(spark, f"{tmp_path}/model")
    assert (model.train_pos, model.train_neg) == (
        examples.positives,
        examples.negatives,
    )
    margins = examples.margins(
        build_linear_model(model.coefficients(spark).collect(), examples.size)
    )
    calibrated_probs = 1 / (1 + model.train_neg / model.train_pos * np.exp(-margins))
    assert calibrated_probs.mean() == approx(examples.labels.mean(), abs=0.03)
