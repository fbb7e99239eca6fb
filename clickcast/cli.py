"""The command line: ``python -m clickcast <command>``, or the same through ``spark-submit``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from clickcast import plans
from clickcast.jobs.ingest import stage_folder
from clickcast.jobs.publishing import write_leaderboard
from clickcast.jobs.tuning import TrialSettings, Tuner
from clickcast.jobs.workflow import Workflow
from clickcast.operators import search
from clickcast.operators.runs import filter_by_tag
from clickcast.schema import SWEEP_TAG
from clickcast.settings import DEFAULT_SEED, FeatureSpec, TrainingConfig
from clickcast.sources.impressions import read_scoring_log, read_training_log
from clickcast.sources.models import ModelRegistry
from clickcast.sources.run_log import read_log_or_export

_log = logging.getLogger("clickcast")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Bad input or settings give a one-line error and exit status 1."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"clickcast {options.command}")
        .config("spark.ui.enabled", options.spark_ui)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", True)
        .getOrCreate()
    )
    try:
        options.run(spark, options)
    except (ValueError, OSError) as problem:
        _log.error("%s", problem)
        return 1
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train and save a model, then score with it. Either half can run alone."""
    workflow = Workflow(spark, options.data_dir, options.output_dir)
    both = options.train == options.score
    report = {}
    if both or options.train:
        spec = FeatureSpec(options.hash_bins, strict=options.strict)
        config = TrainingConfig(
            spec, sample_fraction=options.sample_fraction, seed=options.seed
        )
        registry = options.registry_dir and ModelRegistry.open(
            spark, options.data_dir, options.registry_dir
        )
        outcome, _ = workflow.train(config, registry)
        report |= outcome.metrics | {"model": workflow.model_dir}
    if both or options.score:
        report["submission"] = workflow.score(options.single_file)
    print(json.dumps(report))


def _trial(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one tuning trial, log it and write its submission."""
    settings = TrialSettings(
        *(getattr(options, field.name) for field in fields(TrialSettings))
    )
    trial = _build_tuner(spark, options).trial(settings)
    print(json.dumps({"run_id": trial.run_id} | trial.summary))


def _sweep(spark: SparkSession, options: argparse.Namespace) -> None:
    """Search for the best settings. Run it again to resume or to add trials."""
    space = search.DEFAULT_SPACE
    if options.space:
        space = search.parse_search_space(json.loads(options.space.read_text()))
    if options.method == "adaptive":
        earlier = options.earlier_runs and filter_by_tag(
            read_log_or_export(spark, options.earlier_runs)
        )
        method = search.AdaptiveSearch(space, earlier)
    else:
        method = {"random": search.RandomSearch, "grid": search.GridSearch}[
            options.method
        ](space)
    for trial in (
        _build_tuner(spark, options)
        .sweep(method, options.trials, options.submit_all)
        .values()
    ):
        print(json.dumps({"run_id": trial.run_id} | trial.summary))


def _build_tuner(spark: SparkSession, options: argparse.Namespace) -> Tuner:
    logs = read_training_log(spark, options.data_dir), read_scoring_log(
        spark, options.data_dir
    )
    return Tuner(*logs, options.output_dir, options.seed)


def _leaderboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rank runs by validation AUC and write them as one CSV."""
    leaderboard = write_leaderboard(
        read_log_or_export(spark, options.runs), options.out, options.tag
    )
    leaderboard.orderBy("rank").show(10)


def _stage(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate a folder of CSV logs and stage them as a Parquet table to train on."""
    staged = stage_folder(spark, options.csv_dir, options.data_dir)
    print(json.dumps({"staged_rows": staged.count()}))


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query or report, and show or save its result."""
    query = _queries()[options.name]
    takes = inspect.signature(query).parameters
    if options.output_dir and "output_dir" not in takes:
        raise ValueError(
            f"{options.name} keeps no files of its own; use --save for its result"
        )
    if options.registry_dir and "registry_dir" not in takes:
        raise ValueError(f"{options.name} uses no model registry")
    folders = {
        "output_dir": options.output_dir or f"output/{options.name}",
        "registry_dir": options.registry_dir,
    }
    result = query(
        spark, options.data_dir, **{k: v for k, v in folders.items() if k in takes}
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=40)


def _queries() -> dict[str, Callable[..., DataFrame]]:
    names = (
        module.name
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    modules = (
        importlib.import_module(name) for name in names if not name.endswith("_sql")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "clickcast", description="Click prediction on Spark."
    )
    parser.add_argument(
        "--spark-ui", action="store_true", help="serve Spark's web page"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run: Callable, **details) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, **details
        )
        added.set_defaults(run=run)
        return added

    data = argparse.ArgumentParser(add_help=False)
    data.add_argument(
        "--data-dir", default="data", help="folder of the logs and tables"
    )
    training = argparse.ArgumentParser(add_help=False, parents=[data])
    training.add_argument(
        "--output-dir", default="output", help="folder for all that is written"
    )
    training.add_argument("--seed", type=int, default=DEFAULT_SEED)

    registry = argparse.ArgumentParser(add_help=False)
    registry.add_argument(
        "--registry-dir", help="folder in which new models are registered"
    )

    run = command(_run, parents=[training, registry])
    run.add_argument("--train", action="store_true", help="only train")
    run.add_argument(
        "--score", action="store_true", help="only score, with the saved model"
    )
    run.add_argument(
        "--sample-fraction", type=float, default=TrainingConfig.sample_fraction
    )
    run.add_argument("--hash-bins", type=int, default=FeatureSpec.hash_bins)
    run.add_argument(
        "--strict", action="store_true", help="fail on unreadable numerics or hours"
    )
    run.add_argument(
        "--single-file", action="store_true", help="write the submission as one file"
    )

    trial = command(_trial, parents=[training])
    for field in fields(TrialSettings):
        flag = f"--{field.name.replace('_', '-')}"
        trial.add_argument(
            flag, type=field.type, default=field.default, help="default %(default)s"
        )

    sweep = command(_sweep, parents=[training])
    sweep.add_argument(
        "--method", choices=["random", "grid", "adaptive"], default="random"
    )
    sweep.add_argument("--trials", type=int, default=8)
    sweep.add_argument(
        "--submit-all", action="store_true", help="a submission for every trial"
    )
    sweep.add_argument(
        "--space", type=Path, help="JSON file with the settings to search"
    )
    sweep.add_argument(
        "--earlier-runs", help="runs that an adaptive search starts from"
    )

    leaderboard = command(_leaderboard)
    leaderboard.add_argument(
        "--runs", default="output/runs", help="run log or Parquet table"
    )
    leaderboard.add_argument(
        "--tag", default=SWEEP_TAG, help="an empty tag keeps all runs"
    )
    leaderboard.add_argument(
        "--out", default="output/leaderboard", help="folder to replace"
    )

    stage = command(_stage, parents=[data])
    stage.add_argument("csv_dir", help="folder of header CSV files, plain or gzip")

    queries = dict(sorted(_queries().items()))
    listing = "\n".join(
        f"{name}\n    {inspect.getdoc(query)}" for name, query in queries.items()
    )
    query = command(
        _query,
        parents=[data, registry],
        epilog=listing,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query.add_argument(
        "--output-dir", help="folder of the job's own files; output/<name>"
    )
    query.add_argument("--save", help="new Parquet folder for the whole result")
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")
    return parser
