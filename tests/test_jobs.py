"""Tests for batch job outputs and recovery after interruption."""

import json
import re
from dataclasses import replace
from datetime import date, datetime
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pytest import approx

from clickcast.jobs import feedback, ingest, publishing, scoring, tuning
from clickcast.jobs.training import validate
from clickcast.jobs.tuning import Tuner
from clickcast.operators import blocks, refitting
from clickcast.operators.prepare import prepare_inputs
from clickcast.operators.sampling import filter_labelled, with_split
from clickcast.operators.search import RandomSearch, parse_search_space
from clickcast.plans import ingest_sql, runs_sql, scoring_sql, training
from clickcast.plans import scoring as scoring_plans
from clickcast.plans import submissions as submission_plans
from clickcast.sources.files import SharedPath
from clickcast.sources.impressions import read_scoring_log, read_training_log
from clickcast.sources.models import ModelNotFoundError, ModelRegistry, load_model
from clickcast.sources.run_log import read_runs
from clickcast.sources.tables import read_table
from tests.awkward_data import BOM
from tests.brute_force import TRAINING_LOG, examples_of, build_linear_model
from tests.helpers import (
    Stop,
    assert_matches_sql,
    impression,
    read_csv_files,
    read_rows,
    run_sql,
    fail_on_call,
    create_table_df,
    write_tables,
)


@pytest.mark.concurrent
def test_staging_quarantines_lines_rejects_files_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    raw_rows = read_rows(awkward_dir, "csv_lines")
    lines = sorted(tuple(row.values()) for row in raw_rows)
    # A byte-order mark is stripped when reading a file, but not when reading a table of lines.
    stripped_rows = [
        row | {"line_text": row["line_text"].removeprefix(BOM)} for row in raw_rows
    ]
    expected_dir = write_tables(tmp_path / "expected", csv_lines=stripped_rows)
    (tmp_path / "csv").mkdir()
    for name, file_lines in groupby(lines, lambda line: line[0]):
        (tmp_path / "csv" / name).write_text(
            "".join(f"{text}\n" for *_, text in file_lines)
        )
    output_dir = str(tmp_path / "staged")
    for _ in range(2):
        staged_df = ingest.stage_folder(spark, str(tmp_path / "csv"), output_dir)
        assert_matches_sql(staged_df, ingest_sql.STAGE_CSV_FILES, expected_dir)
    assert Path(output_dir, "impressions.parquet", "day=2024-03-10").is_dir()
    assert read_training_log(spark, output_dir).count() == staged_df.count()

    quarantined = [tuple(row.values()) for row in read_rows(output_dir, "quarantine")]
    assert len(quarantined) == 7 and set(quarantined) <= set(lines)
    rejected_files = dict(
        row.values() for row in read_rows(output_dir, "refused_files")
    )
    assert len(rejected_files) == 5 and rejected_files["lacking.csv"] == "hour,c21"


def test_interrupted_merge_leaves_table_readable_and_resumes(
    spark, awkward_dir, tmp_path
):
    batches_df = read_table(spark, awkward_dir, "impressions")
    table_dir = str(tmp_path)
    with fail_on_call(SharedPath, "write_json", at_call=3), pytest.raises(Stop):
        ingest.merge_daily_batches(batches_df, table_dir, deliveries_per_commit=1)
    committed_days_sql = "(FROM impressions WHERE received_at < '2024-03-11')"
    partial_sql = ingest_sql.UPSERT_IMPRESSIONS.replace(
        "impressions", committed_days_sql
    )
    assert_matches_sql(
        ingest.open_current_table(spark, table_dir).read(), partial_sql, awkward_dir
    )

    assert ingest.merge_daily_batches(batches_df, table_dir) == [
        date(2024, 3, 11),
        date(2024, 3, 12),
    ]
    assert ingest.merge_daily_batches(batches_df, table_dir) == []
    merged_df = ingest.open_current_table(spark, table_dir).read()
    assert_matches_sql(merged_df, ingest_sql.UPSERT_IMPRESSIONS, awkward_dir)


@pytest.mark.concurrent
def test_merge_handles_out_of_order_batches_and_late_rows(spark, awkward_dir, tmp_path):
    batches_df = read_table(spark, awkward_dir, "impressions")
    day = F.dayofmonth("received_at")
    for predicate in (
        day == 12,
        (day == 10) & (F.hour("received_at") < 12),
        F.lit(True),
    ):
        ingest.merge_daily_batches(batches_df.where(predicate), str(tmp_path))
    merged_df = ingest.open_current_table(spark, str(tmp_path)).read()
    assert_matches_sql(merged_df, ingest_sql.UPSERT_IMPRESSIONS, awkward_dir)


@pytest.mark.concurrent
def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    def merge(*ids_and_days) -> set[str]:
        rows = [
            impression(key, received_at=datetime(2024, 3, day))
            for key, day in ids_and_days
        ]
        ingest.merge_daily_batches(
            create_table_df(spark, "impressions", rows), str(tmp_path)
        )
        return set(ingest.open_current_table(spark, str(tmp_path)).read().inputFiles())

    [unchanged_file] = merge(("a", 1), ("b", 2)) & merge(("b", 3))
    assert "2024-03-01" in unchanged_file


@pytest.mark.concurrent
def test_metric_log_merge_is_incremental_and_idempotent(spark, awkward_dir, tmp_path):
    runs_df, logs_df = (
        read_table(spark, awkward_dir, name) for name in ("trial_runs", "metric_logs")
    )
    for batch_df in (logs_df.where("step > 0"), logs_df, logs_df):
        summaries_df = publishing.update_summaries(runs_df, batch_df, str(tmp_path))
    expected_sql = f"SELECT * EXCLUDE (action) FROM ({runs_sql.MERGE_RUN_METRICS})"
    assert_matches_sql(summaries_df.drop("action"), expected_sql, awkward_dir)


@pytest.mark.concurrent
def test_submission_is_written_to_timestamped_directory(spark, awkward_dir, tmp_path):
    scores_df = scoring_plans.batch_inference(
        spark, awkward_dir, str(tmp_path), single_file=True
    )
    [submission_dir] = (tmp_path / "submissions").iterdir()
    assert re.fullmatch(r"submission_\d{8}_\d{6}", submission_dir.name)
    [[header, *lines]] = read_csv_files(submission_dir)
    assert header == ["id", "click"]
    assert [(key, float(p)) for key, p in lines] == [
        (key or "", p) for key, p in scores_df.collect()
    ]


@pytest.mark.concurrent
def test_scoring_without_model_raises(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, saved_models=[], model_weights=[], scoring_impressions=[]
    )
    with pytest.raises(ModelNotFoundError):
        scoring_plans.batch_inference(spark, input_dir)


def test_backfill_skips_completed_days_and_reprocesses_on_request(
    spark, awkward_dir, tmp_path
):
    df = read_table(spark, awkward_dir, "scoring_impressions")
    table_dir = str(tmp_path)
    history = ModelRegistry.open(spark, awkward_dir).history()
    with fail_on_call(scoring, "replace_partitions", at_call=2), pytest.raises(Stop):
        scoring.backfill(df, history, table_dir, days_per_write=2)
    assert scoring.backfill(df, history, table_dir) == [
        date(2024, 3, 11),
        date(2024, 3, 12),
    ]

    files_before = set(tmp_path.glob("day=*/*.parquet"))
    reprocess_days = [date(2024, 3, 10)]
    assert scoring.backfill(df, history, table_dir, reprocess_days) == reprocess_days
    changed_files = files_before ^ set(tmp_path.glob("day=*/*.parquet"))
    assert {path.parent.name for path in changed_files} == {"day=2024-03-10"}
    scores_df = scoring.read_score_history(spark, table_dir)
    assert_matches_sql(scores_df, scoring_sql.BACKFILL_SCORES, awkward_dir)


@pytest.mark.concurrent
def test_leaderboard_is_sorted_by_rank_and_overwritten(spark, tmp_path):
    run_rows = [
        ("r1", ["sweep"], {"val_auc": 0.74}, "10:00"),
        ("r2", ["sweep", "other"], {"val_auc": 0.74}, "09:00"),
        ("r3", ["sweep"], {"val_auc": 0.76}, "11:00"),
        ("r4", ["sweep"], {}, "08:00"),
        ("r5", ["other"], {"val_auc": 0.99}, "07:00"),
        ("r6", None, {"val_auc": 0.80}, "06:00"),
        ("r7", ["sweep"], {"val_auc": float("nan")}, "12:00"),
    ]
    name = ' a, "b"\nc '
    columns = ("run_id", "tags", "summary", "created_at")
    runs_df = create_table_df(
        spark, "trial_runs", [dict(zip(columns, run), name=name) for run in run_rows]
    )
    order_by_tag = {
        "sweep": "r3 r2 r1 r4 r7",
        "": "r5 r6 r3 r2 r1 r4 r7",
        "unknown": "",
    }
    for tag, order in order_by_tag.items():
        publishing.write_leaderboard(runs_df, str(tmp_path), tag)
        [[header, *lines]] = read_csv_files(tmp_path)
        assert header[:4] == ["rank", "run_id", "name", "val_auc"] and len(header) == 10
        expected = [
            [str(rank), run_id, name] for rank, run_id in enumerate(order.split(), 1)
        ]
        assert [line[:3] for line in lines] == expected


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("query", "pattern"),
    [
        (submission_plans.publish_best_submission, "run_r?"),
        (submission_plans.blend_submissions, "blend"),
    ],
)
def test_republishing_overwrites_submission(
    spark, awkward_dir, tmp_path, query, pattern
):
    for _ in range(2):
        n_rows = query(spark, awkward_dir, str(tmp_path)).count()
    [submission_dir] = (tmp_path / "submissions").glob(pattern)
    files = read_csv_files(submission_dir)
    assert all(lines[0] == ["id", "click"] for lines in files)
    assert sum(len(lines) - 1 for lines in files) == n_rows


@pytest.mark.concurrent
def test_nothing_is_published_if_no_run_qualifies(spark, awkward_dir, tmp_path):
    tables = (
        read_table(spark, awkward_dir, name) for name in ("submissions", "trial_runs")
    )
    assert publishing.publish_best(*tables, str(tmp_path), tag="unknown").count() == 0
    assert not list(tmp_path.iterdir())


def test_run_id_is_escaped_to_prevent_path_traversal():
    assert scoring.run_folder("out", "../..") == "out/submissions/run_..%2F.."


def test_interrupted_sweep_resumes_and_publishes_best_trial(spark, small_dir, tmp_path):
    training_df = read_training_log(spark, small_dir)
    scoring_df = read_scoring_log(spark, small_dir)
    space_config = {
        "reg_param": {"min": 0, "max": 1},
        "hash_bins": [64, 512],
        "sample_fraction": 1,
    }
    search = RandomSearch(parse_search_space(space_config | {"max_iter": 3}))
    with fail_on_call(tuning, "record_run", at_call=3), pytest.raises(Stop):
        Tuner(training_df, scoring_df, str(tmp_path)).sweep(search, 4)
    initial_runs = read_runs(spark, str(tmp_path / "runs")).collect()

    best, *others = (
        Tuner(training_df, scoring_df, str(tmp_path)).sweep(search, 4).values()
    )
    runs = read_runs(spark, str(tmp_path / "runs")).collect()
    assert len(initial_runs) == 2 and all(run in runs for run in initial_runs)
    assert sorted(run.run_id for run in runs) == sorted(
        t.run_id for t in [best, *others]
    )
    assert all(run.tags == ["sweep"] for run in runs)
    [[_, top_row, *other_rows]] = read_csv_files(tmp_path / "leaderboard")
    assert float(top_row[3]) == best.val_auc and len(other_rows) == 3

    model = load_model(spark, str(tmp_path / "model"))
    validation_df = filter_labelled(
        with_split(training_df).where("split = 'validation'")
    )
    assert model.fit == best.settings.fit
    assert validate(prepare_inputs(validation_df, model.spec, "label"), model)[
        1
    ] == approx(best.val_auc)
    submission_dir = tmp_path / "submissions" / f"run_{best.run_id}"
    assert (
        scoring.read_submission(spark, str(submission_dir)).count()
        == scoring_df.count()
    )
    assert json.loads((submission_dir / "metrics.json").read_text()) == best.summary


@pytest.mark.concurrent
def test_single_class_sweep_records_trials_without_auc(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, impressions=[impression()], scoring_impressions=[]
    )
    rows = training.hyperparameter_sweep(spark, input_dir, n_trials=2).collect()
    assert [(row.trial, row.rank, row.val_auc) for row in rows] == [
        (1, 1, None),
        (2, 2, None),
    ]


TRAINING_LOG_WITH_FEEDBACK = f"""(
    FROM {TRAINING_LOG} UNION ALL BY NAME
    SELECT *, (id IN (SELECT id FROM click_reports))::INT AS label
    FROM scoring_impressions WHERE id IS NOT NULL)"""


@pytest.mark.concurrent
@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_refit_minimises_objective(spark, folders, tmp_path, tables):
    input_dir = folders[tables]
    [row] = training.refit_with_feedback(spark, input_dir, str(tmp_path)).collect()
    base_model = ModelRegistry.open(spark, input_dir).latest()
    examples = examples_of(
        input_dir, TRAINING_LOG_WITH_FEEDBACK, base_model.spec.hash_bins
    )
    assert row[:3] == (base_model.model_id, examples.positives, examples.negatives)

    def compute_objective(model, reg_param) -> float:
        linear_model = build_linear_model(
            model.coefficients(spark).collect(), examples.size
        )
        return examples.objective(linear_model, reg_param)

    [saved_model] = (
        load_model(spark, str(path)) for path in (tmp_path / "models").iterdir()
    )
    assert (
        saved_model.model_id
        not in run_sql("FROM saved_models", input_dir)["model_id"].to_pylist()
    )
    assert row.start_loss == approx(compute_objective(base_model, 0), rel=1e-9)
    assert row.objective == approx(compute_objective(saved_model, 0.001), rel=1e-9)
    assert row.objective == approx(
        examples.objective(examples.minimiser(0.001), 0.001), abs=5e-4
    )


def test_interrupted_refit_resumes_from_checkpoint(
    spark, awkward_dir, tmp_path, monkeypatch
):
    # Small tasks and a low fan-in also exercise tree aggregation of the gradient.
    monkeypatch.setattr(blocks, "MIN_ROWS_PER_TASK", 200)
    monkeypatch.setattr(refitting, "GRADIENT_FAN_IN", 2)
    table_names = ("impressions", "scoring_impressions", "click_reports")
    tables = [read_table(spark, awkward_dir, name) for name in table_names]
    base_model = ModelRegistry.open(spark, awkward_dir).latest()

    def refit(subdir: str, max_iter: int) -> feedback.RefitResult:
        fit_settings = replace(feedback.REFIT_SETTINGS, max_iter=max_iter)
        return feedback.refit(
            base_model, *tables, str(tmp_path / subdir), fit_settings, save_every=2
        )

    with fail_on_call(feedback, "save_model", at_call=2), pytest.raises(Stop):
        refit("stopped", max_iter=50)
    resumed = refit("stopped", max_iter=1)
    uninterrupted = refit("unbroken", max_iter=2)
    assert resumed.fit.iterations == 2 and not resumed.converged
    assert resumed.fit.objective == approx(uninterrupted.fit.objective)
    assert resumed.start_loss == approx(uninterrupted.start_loss)
