import json
from pathlib import Path
from unittest import mock

import pytest

from clickcast import cli
from clickcast.schema import FIELDS, REQUIRED_FIELDS, TIME_FEATURES
from tests.helpers import read_csv_files, read_rows, write_csv_file


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command, asserts success and parses its JSON output."""

    def run_command(*args) -> list[dict]:
        assert cli.main([str(arg) for arg in args]) == 0
        lines = capsys.readouterr().out.splitlines()
        return [json.loads(line) for line in lines if line.startswith("{")]

    return run_command


@pytest.fixture(scope="module")
def gzip_dir(small_dir, tmp_path_factory) -> Path:
    """Write gzip CSVs: training data with upper-case, reordered columns; scoring data without IDs."""
    csv_dir = tmp_path_factory.mktemp("gzip")
    columns = [name.upper() for name in reversed(FIELDS)]
    write_csv_file(csv_dir / "train.gz", read_rows(small_dir, "impressions"), columns)
    columns = [*TIME_FEATURES, *REQUIRED_FIELDS]
    write_csv_file(
        csv_dir / "test.gz", read_rows(small_dir, "scoring_impressions"), columns
    )
    return csv_dir


def read_click_scores(csv_dir: str) -> list[float]:
    return sorted(
        float(click) for lines in read_csv_files(csv_dir) for _, click in lines[1:]
    )


def test_separate_csv_train_and_score_match_full_parquet_run(
    run, small_dir, gzip_dir, tmp_path
):
    options = ["--sample-fraction", 0.5, "--hash-bins", 64]
    [full_run] = run(
        "run", "--data-dir", small_dir, "--output-dir", tmp_path / "a", *options
    )
    csv_args = ["run", "--data-dir", gzip_dir, "--output-dir", tmp_path / "b"]
    [train_run] = run(*csv_args, "--train", *options)
    assert not (tmp_path / "b" / "submissions").exists()
    [score_run] = run(*csv_args, "--score", "--single-file")

    for metric in ("val_auc", "train_pos", "train_neg"):
        assert train_run[metric] == pytest.approx(full_run[metric])
    assert read_click_scores(score_run["submission"]) == pytest.approx(
        read_click_scores(full_run["submission"])
    )
    [[_, *lines]] = read_csv_files(score_run["submission"])
    assert len({row_id for row_id, _ in lines}) == len(lines)


def test_trial_is_logged_and_appears_on_leaderboard(run, gzip_dir, tmp_path):
    options = ["--hash-bins", 64, "--max-iter", 3, "--sample-fraction", 1, "--seed", 7]
    [trial] = run("trial", "--data-dir", gzip_dir, "--output-dir", tmp_path, *options)
    run_id = trial.pop("run_id")
    metrics = json.loads(
        (tmp_path / "submissions" / f"run_{run_id}" / "metrics.json").read_text()
    )
    assert metrics == trial and len(metrics) == 8 and metrics["regParam"] == 0.1

    run("leaderboard", "--runs", tmp_path / "runs", "--out", tmp_path / "board")
    [[_, line]] = read_csv_files(tmp_path / "board")
    assert line[1] == run_id and float(line[3]) == trial["val_auc"]


def test_sweep_reads_search_space_from_file(run, small_dir, tmp_path):
    space_path = tmp_path / "space.json"
    space_path.write_text(
        json.dumps({"hash_bins": [32, 64], "max_iter": 2, "sample_fraction": 0.5})
    )
    search_args = ["--method", "grid", "--space", space_path, "--trials", 2]
    trials = run(
        "sweep", "--data-dir", small_dir, "--output-dir", tmp_path, *search_args
    )
    assert sorted(trial["hash_bins"] for trial in trials) == [32, 64]


def test_staged_files_can_be_queried(run, spark, small_dir, gzip_dir, tmp_path):
    [stage_result] = run("stage", gzip_dir, "--data-dir", tmp_path)
    run(
        "query",
        "explore_impressions",
        "--data-dir",
        tmp_path,
        "--save",
        tmp_path / "result",
    )
    n_rows = sum(
        len(read_rows(small_dir, name))
        for name in ("impressions", "scoring_impressions")
    )
    assert stage_result["staged_rows"] == n_rows
    assert spark.read.parquet(str(tmp_path / "result")).first().total_rows == n_rows


def test_query_persists_output_and_loads_registered_model(
    run, gzip_dir, tmp_path, monkeypatch
):
    dir_args = ["--data-dir", gzip_dir, "--registry-dir", tmp_path / "registry"]
    [full_run] = run(
        "run", *dir_args, "--output-dir", tmp_path / "a", "--hash-bins", 64
    )
    run("query", "batch_inference", *dir_args, "--output-dir", tmp_path / "b")
    [submission] = (tmp_path / "b" / "submissions").iterdir()
    assert read_click_scores(submission) == read_click_scores(full_run["submission"])

    mock_job = mock.create_autospec(cli._queries()["model_save"])
    monkeypatch.setattr(cli, "_queries", lambda: {"model_save": mock_job})
    run("query", "model_save")
    assert mock_job.call_args.kwargs == {"output_dir": "output/model_save"}


def test_invalid_input_logs_error_and_exits_nonzero(spark, gzip_dir, tmp_path, caplog):
    def run_and_get_error(data_dir: Path, output_dir: Path, *args: str) -> str:
        dir_args = ["--data-dir", str(data_dir), "--output-dir", str(output_dir)]
        assert cli.main(["run", *dir_args, *args]) == 1
        return caplog.records[-1].message

    (tmp_path / "file").write_text("")
    write_csv_file(
        tmp_path / "train.csv", [], [f for f in FIELDS if f not in ("click", "c14")]
    )
    assert "no saved model" in run_and_get_error(gzip_dir, tmp_path, "--score")
    assert "Cannot write" in run_and_get_error(gzip_dir, tmp_path / "file" / "out")
    assert "negative" in run_and_get_error(
        gzip_dir, tmp_path, "--sample-fraction", "-1"
    )
    assert "click, c14" in run_and_get_error(tmp_path, tmp_path)
