"""Hyperparameter tuning: single trials and sweeps, recorded in the run log at ``<output>/runs``."""

import hashlib
import logging
import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions.draws import in_sample, in_validation
from clickcast.jobs.experiments import (
    TRIAL_FIT_SETTINGS,
    Variant,
    run_variants,
    shared_examples,
)
from clickcast.jobs.publishing import write_leaderboard
from clickcast.jobs.scoring import run_folder, write_submission
from clickcast.jobs.training import TrainingResult, train
from clickcast.model import ClickModel
from clickcast.operators.sampling import deterministic_rand
from clickcast.operators.search import Choice, SearchStrategy, TrialValues, UniformRange
from clickcast.operators.versions import fingerprint
from clickcast.schema import SWEEP_TAG, HYPERPARAMETER_KEYS
from clickcast.settings import DEFAULT_SEED, FeatureSpec, FitSettings, TrainingConfig
from clickcast.sources.files import SharedPath
from clickcast.sources.models import load_model, save_model
from clickcast.sources.run_log import read_runs, record_run
from clickcast.sources.workspace import check_writable

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrialSettings:
    """The five tunable hyperparameters and their trial defaults."""

    hash_bins: int = FeatureSpec.hash_bins
    reg_param: float = TRIAL_FIT_SETTINGS.reg_param
    elastic_net_param: float = TRIAL_FIT_SETTINGS.elastic_net_param
    max_iter: int = TRIAL_FIT_SETTINGS.max_iter
    sample_fraction: float = TrainingConfig.sample_fraction

    @classmethod
    def from_values(cls, values: TrialValues) -> "TrialSettings":
        """Build settings from numeric values proposed by a search or read from the run log."""
        int_fields = ("hash_bins", "max_iter")
        return cls(
            **{
                name: (int if name in int_fields else float)(v)
                for name, v in values.items()
            }
        )

    @property
    def spec(self) -> FeatureSpec:
        return FeatureSpec(self.hash_bins)

    @property
    def fit(self) -> FitSettings:
        return FitSettings(self.reg_param, self.elastic_net_param, self.max_iter)

    @property
    def config(self) -> dict[str, float]:
        return {
            HYPERPARAMETER_KEYS[name]: value for name, value in asdict(self).items()
        }


@dataclass(frozen=True)
class Trial:
    """The settings and metrics of a completed trial."""

    run_id: str
    settings: TrialSettings
    val_auc: float | None
    train_pos: int
    train_neg: int

    @property
    def summary(self) -> dict[str, float | None]:
        metrics = {
            name: getattr(self, name) for name in ("val_auc", "train_pos", "train_neg")
        }
        return metrics | self.settings.config

    def as_row(self) -> dict[str, object]:
        return vars(self) | asdict(self.settings)


class Tuner:
    """Runs trials on a training log and writes their submissions for a scoring log."""

    def __init__(
        self,
        impressions: DataFrame,
        scoring_df: DataFrame | None,
        output_dir: str,
        seed: int = DEFAULT_SEED,
    ):
        self._spark: SparkSession = impressions.sparkSession
        self._impressions = impressions
        self._scoring = scoring_df
        self._output_dir, self._seed = output_dir, seed
        self.run_log = f"{output_dir}/runs"

    def trial(self, settings: TrialSettings) -> Trial:
        """Train one model, write its submission and metrics, and record the run."""
        check_writable(self._spark, self._output_dir)
        config = TrainingConfig(
            settings.spec, settings.fit, settings.sample_fraction, self._seed
        )
        result, _ = train(self._impressions, config)
        trial = Trial(uuid.uuid4().hex[:12], settings, **result.metrics)
        self._submit(trial, result.fit.model)
        self._record(trial, sweep_id=None)
        return trial

    def sweep(
        self, search: SearchStrategy, n_trials: int, submit_all: bool = False
    ) -> dict[int, Trial]:
        """Run trials 1 to ``n_trials`` and return them keyed by trial number, best first.

        All trials use the same validation set, regardless of sample fraction. The leaderboard is
        written to ``<output>/leaderboard`` and the best model to ``<output>/model``. A submission
        and metrics are written for the best trial and, with ``submit_all``, for each trial as it
        completes.

        The sweep id is derived from the search strategy, the seed and the training log's content.
        Rerunning with the same output directory resumes the sweep, skipping trials that are
        already in the run log.
        """
        if n_trials < 1:
            raise ValueError("A sweep needs at least one trial")
        check_writable(self._spark, self._output_dir)
        data_hash = fingerprint(self._impressions)
        sweep_key = (
            f"{type(search).__name__} {dict(search.space)} {self._seed} {data_hash}"
        )
        sweep_id = hashlib.sha256(sweep_key.encode()).hexdigest()[:12]
        trials = {
            n: trial for n, trial in self._finished(sweep_id).items() if n <= n_trials
        }
        pending = [number for number in range(1, n_trials + 1) if number not in trials]
        for number, settings, result in self._run(search, pending, sweep_id):
            trials[number] = trial = Trial(
                f"{sweep_id}-{number}", settings, **result.metrics
            )
            # Only a trial that beats all earlier ones can be the best for some n_trials. Save its
            # model before logging the run, so the best logged trial has one even if interrupted.
            if (
                _get_best_trial(
                    {n: other for n, other in trials.items() if n <= number}
                )
                is trial
            ):
                save_model(self._spark, result.fit.model, self._model_dir(trial))
            if submit_all and result.fit:
                self._submit(trial, result.fit.model)
            self._record(trial, sweep_id)
        write_leaderboard(
            read_runs(self._spark, self.run_log), f"{self._output_dir}/leaderboard"
        )
        self._publish(_get_best_trial(trials))
        return {number: trials[number] for number in _rank_trials(trials)}

    def _run(
        self, search: SearchStrategy, pending: list[int], sweep_id: str
    ) -> Iterator[tuple[int, TrialSettings, TrainingResult]]:
        """Run pending trials in batches, sharing one staged copy of all rows they may need."""
        if not pending:
            return
        df, seed = self._impressions, self._seed
        fractions = _get_param_bounds(search, "sample_fraction")
        max_fraction = 1.0 if 0 in fractions else max(fractions)
        is_validation = in_validation(deterministic_rand(df, "split", seed))
        required_df = df.where(
            is_validation
            | in_sample(deterministic_rand(df, "sample", seed), max_fraction)
        )
        # Bin counts sampled from a range are not known yet, so each trial hashes its own features.
        bins_are_sampled = isinstance(search.space.get("hash_bins"), UniformRange)
        specs = [
            FeatureSpec(int(bins))
            for bins in _get_param_bounds(search, "hash_bins")
            if bins >= 1
        ]
        with shared_examples(
            required_df, specs, seed, keep_levels=bins_are_sampled
        ) as examples:
            for numbers in batched(pending, search.wave or len(pending)):
                proposals = search.propose(numbers, seed, self._runs_of(sweep_id))
                batch = dict(
                    zip(numbers, map(TrialSettings.from_values, proposals), strict=True)
                )
                variants = {
                    number: Variant.on_hold_out(
                        settings.spec, settings.fit, settings.sample_fraction
                    )
                    for number, settings in batch.items()
                }
                for number, result in run_variants(examples, variants):
                    yield number, batch[number], result

    def _publish(self, best_trial: Trial | None) -> None:
        if best_trial is None:
            _log.warning(
                "No trial had both classes to train on, so there is no model to publish"
            )
            return
        model = load_model(self._spark, self._model_dir(best_trial))
        save_model(self._spark, model, f"{self._output_dir}/model")
        self._submit(best_trial, model)

    def _submit(self, trial: Trial, model: ClickModel) -> None:
        if self._scoring is not None:
            run_dir = run_folder(self._output_dir, trial.run_id)
            write_submission(self._scoring, model, run_dir)
            SharedPath(self._spark, f"{run_dir}/metrics.json").write_json(trial.summary)

    def _model_dir(self, trial: Trial) -> str:
        return f"{self._output_dir}/trial_models/{trial.run_id}"

    def _record(self, trial: Trial, sweep_id: str | None) -> None:
        run = {
            "run_id": trial.run_id,
            "name": f"trial-{trial.run_id}",
            "sweep_id": sweep_id,
            "tags": [SWEEP_TAG],
            "config": trial.settings.config | {"seed": self._seed},
            "summary": trial.summary,
            "created_at": datetime.now(UTC).isoformat(timespec="microseconds"),
        }
        record_run(self._spark, run, self.run_log)
        _log.info("Trial %s finished: %s", trial.run_id, trial.summary)

    def _runs_of(self, sweep_id: str) -> DataFrame:
        return read_runs(self._spark, self.run_log).where(F.col("sweep_id") == sweep_id)

    def _finished(self, sweep_id: str) -> dict[int, Trial]:
        """Load the sweep's logged trials. The collect is bounded by the requested trial count."""
        trials = {}
        for run in self._runs_of(sweep_id).collect():
            values = {
                name: run.config[key] for name, key in HYPERPARAMETER_KEYS.items()
            }
            trials[int(run.run_id.removeprefix(f"{sweep_id}-"))] = Trial(
                run.run_id,
                TrialSettings.from_values(values),
                run.summary["val_auc"],
                int(run.summary["train_pos"]),
                int(run.summary["train_neg"]),
            )
        return trials


def _get_param_bounds(search: SearchStrategy, name: str) -> tuple[float, ...]:
    """Return a hyperparameter's choices, its range bounds, or its default if it is not tuned."""
    domain = search.space.get(name, Choice((getattr(TrialSettings, name),)))
    return domain.values if isinstance(domain, Choice) else (domain.low, domain.high)


def _get_best_trial(trials: dict[int, Trial]) -> Trial | None:
    """Return the best trial whose training data had both classes, or None."""
    ranked_trials = (trials[number] for number in _rank_trials(trials))
    return next(
        (trial for trial in ranked_trials if trial.train_pos and trial.train_neg), None
    )


def _rank_trials(trials: dict[int, Trial]) -> list[int]:
    """Sort trial numbers by descending AUC, missing AUCs last, breaking ties by trial number."""

    def sort_key(number: int) -> tuple[float, int]:
        auc = trials[number].val_auc
        return (math.inf if auc is None else -auc), number

    return sorted(trials, key=sort_key)
