"""Tests that rerunning a job on its output directory reprocesses only what has changed."""

from datetime import date, datetime

import pytest

from clickcast.jobs import ingest, scoring
from clickcast.jobs.tuning import Tuner
from clickcast.operators.search import GridSearch, parse_search_space
from clickcast.operators.versions import fingerprint
from clickcast.sources.impressions import read_scoring_log, read_training_log
from clickcast.sources.models import ModelRegistry, load_model
from clickcast.sources.run_log import read_runs
from tests.helpers import impression, create_table_df

pytestmark = pytest.mark.concurrent

DAY = date(2024, 3, 10)


def test_fingerprint_ignores_row_order_and_detects_content_changes(spark):
    def hash_rows(*rows) -> str:
        return fingerprint(spark.createDataFrame(list(rows), "a string, b string"))

    r1, r2 = ("x", None), ("y", "z")
    assert hash_rows(r1, r2) == hash_rows(r2, r1)
    assert (
        len(
            {
                hash_rows(r1, r2),
                hash_rows((None, "x"), r2),
                hash_rows(r1, r1),
                hash_rows(r2, r2),
                hash_rows(),
            }
        )
        == 5
    )


def test_changed_batch_with_same_row_count_is_merged(spark, tmp_path):
    def merge(row: dict) -> list[date]:
        return ingest.merge_daily_batches(
            create_table_df(spark, "impressions", [row]), str(tmp_path)
        )

    corrected = impression("b", click="1")
    merged_days = [
        merge(row) for row in (impression("a"), impression("b"), corrected, corrected)
    ]
    assert merged_days == [[DAY], [DAY], [DAY], []]
    merged_df = ingest.open_current_table(spark, str(tmp_path)).read()
    assert sorted(row[:2] for row in merged_df.collect()) == [("a", "0"), ("b", "1")]


def test_backfill_rescores_day_when_rows_or_models_change(spark, awkward_dir, tmp_path):
    history = ModelRegistry.open(spark, awkward_dir).history()
    early_row = impression("early", received_at=datetime(2020, 1, 1))

    def backfill(ids: str, models=history) -> list[date]:
        df = create_table_df(
            spark, "scoring_impressions", [early_row, *map(impression, ids)]
        )
        return scoring.backfill(df, models, str(tmp_path))

    assert backfill("a", []) == [date(2020, 1, 1), DAY]
    assert [backfill("a"), backfill("ab"), backfill("ac"), backfill("ca")] == [
        [DAY]
    ] * 3 + [[]]
    scores_df = scoring.read_score_history(spark, str(tmp_path))
    assert sorted(row.id for row in scores_df.collect()) == ["a", "c", "early"]


def test_sweep_rerun_reflects_changes_to_training_data_and_trial_count(
    spark, small_dir, tmp_path
):
    training_df = read_training_log(spark, small_dir)
    scoring_df = read_scoring_log(spark, small_dir)
    search = GridSearch(
        parse_search_space({"hash_bins": [1, 512], "max_iter": 3, "sample_fraction": 1})
    )

    def run_sweep(df, n_trials: int, **options):
        return Tuner(df, scoring_df, str(tmp_path)).sweep(search, n_trials, **options)

    initial_trials = run_sweep(training_df, 2, submit_all=True)
    submission_dirs = {
        path.parent.name for path in tmp_path.glob("submissions/*/metrics.json")
    }
    assert submission_dirs == {
        f"run_{trial.run_id}" for trial in initial_trials.values()
    }
    assert run_sweep(training_df.repartition(3), 1) == {1: initial_trials[1]}
    assert load_model(spark, str(tmp_path / "model")).spec.hash_bins == 1

    [subset_trial] = run_sweep(training_df.where("hash(id) % 2 = 0"), 1).values()
    assert (
        load_model(spark, str(tmp_path / "model")).train_neg == subset_trial.train_neg
    )
    assert subset_trial.train_neg < initial_trials[1].train_neg
    assert read_runs(spark, str(tmp_path / "runs")).count() == 3
