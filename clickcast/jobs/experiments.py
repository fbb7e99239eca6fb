"""Experiments that compare models across training data, features and regularization.

The impression log is read, prepared and hashed once per comparison.
"""

from collections.abc import Hashable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.functions.draws import in_sample, in_validation
from clickcast.functions.fields import text
from clickcast.functions.hour_codes import hour_code_to_date
from clickcast.jobs.training import (
    TrainingResult,
    encode,
    fit_and_validate,
    evaluate_fit,
)
from clickcast.operators.blocks import PackedRows, packed
from clickcast.operators.fitting import (
    MissingClassError,
    fit_packed,
    build_labelled_vectors,
)
from clickcast.operators.hash_space import CANDIDATE_BINS
from clickcast.operators.sampling import deterministic_rand
from clickcast.settings import DEFAULT_SEED, FeatureSpec, FitSettings
from clickcast.sources.workspace import get_max_task_rows, staged

# Stronger regularization than the final model uses, so trials need only a few iterations.
TRIAL_FIT_SETTINGS = FitSettings(reg_param=0.1, max_iter=20)

_MAX_CONCURRENT_FITS = 8


@dataclass(frozen=True, eq=False)
class Variant:
    """An experiment variant: training and validation filters, feature spec and fit settings."""

    trains: Column
    validates: Column
    spec: FeatureSpec = FeatureSpec()
    settings: FitSettings = TRIAL_FIT_SETTINGS

    @classmethod
    def on_hold_out(
        cls,
        spec: FeatureSpec,
        settings: FitSettings,
        sample_fraction: float | None = None,
    ) -> "Variant":
        """Train on a sample of the training split, and validate on the full validation split."""
        is_validation = in_validation(F.col("split_draw"))
        is_sampled = in_sample(F.col("sample_draw"), sample_fraction)
        return cls(~is_validation & is_sampled, is_validation, spec, settings)


@contextmanager
def shared_examples(
    impressions: DataFrame,
    specs: Sequence[FeatureSpec],
    seed: int,
    *keep: Column,
    keep_levels: bool = False,
) -> Iterator[DataFrame]:
    """Stage labelled examples with ``split_draw`` and ``sample_draw`` for reuse across variants."""
    rand_cols = (
        deterministic_rand(impressions, salt, seed).alias(f"{salt}_draw")
        for salt in ("split", "sample")
    )
    with staged(
        encode(impressions, specs, *rand_cols, *keep, keep_levels=keep_levels)
    ) as df:
        yield df.dropna(subset="label")


def run_variants[Key: Hashable](
    examples: DataFrame, variants: Mapping[Key, Variant]
) -> Iterator[tuple[Key, TrainingResult]]:
    """Fit and validate every variant, yielding results as they complete.

    Each fit caches its own copy of the rows and scans it in every iteration. Concurrency is
    therefore capped at the number of copies that fit in one full task per core; other fits queue.
    """
    spark = examples.sparkSession
    row_capacity = get_max_task_rows(spark) * spark.sparkContext.defaultParallelism
    n_rows = examples.count()
    max_copies = row_capacity // max(1, n_rows)
    with _pack_shared_vectors(examples, n_rows, variants) as shared:
        pool = ThreadPoolExecutor(max(1, min(max_copies, _MAX_CONCURRENT_FITS)))
        try:
            futures = {
                pool.submit(
                    inheritable_thread_target(spark)(_run_variant),
                    examples,
                    variant,
                    shared.get(key),
                ): key
                for key, variant in variants.items()
            }
            for future in as_completed(futures):
                yield futures.pop(future), future.result()
        finally:
            pool.shutdown(cancel_futures=True)


@contextmanager
def _pack_shared_vectors[Key: Hashable](
    examples: DataFrame, n_rows: int, variants: Mapping[Key, Variant]
) -> Iterator[dict[Key, PackedRows]]:
    """Pack the training vectors once when all variants use the same feature spec.

    A variant that trains on at most half of the examples packs its own, which needs fewer tasks.
    """
    specs, flags = {variant.spec for variant in variants.values()}, {}
    if len(specs) == 1 < len(variants):
        counts = examples.agg(
            *(F.count_if(variant.trains) for variant in variants.values())
        ).first()
        flags = {
            key: f"_trains_{i}"
            for i, key in enumerate(variants)
            if 2 * counts[i] > n_rows
        }
    if len(flags) < 2:
        yield {}
        return
    flagged_df = examples.withColumns(
        {flag: variants[key].trains for key, flag in flags.items()}
    )
    train_df = flagged_df.where(" OR ".join(flags.values()))
    with packed(
        build_labelled_vectors(train_df, specs.pop(), *flags.values()), *flags.values()
    ) as packed_rows:
        # Materialize the blocks up front so that concurrent fits don't each compute them.
        packed_rows.blocks.count()
        yield {key: packed_rows.where(flag) for key, flag in flags.items()}


def _run_variant(
    examples: DataFrame, variant: Variant, shared: PackedRows | None
) -> TrainingResult:
    train_df = examples.where(variant.trains)
    val_df = examples.where(variant.validates)
    try:
        if shared is not None:
            return evaluate_fit(
                fit_packed(shared, variant.spec, variant.settings), val_df
            )
        return fit_and_validate(train_df, val_df, variant.spec, variant.settings)
    except MissingClassError as exc:
        stats, val_rows = exc.census, val_df.count()
        used_slots = int(stats.slots.searchsorted(variant.spec.hash_bins))
        return TrainingResult(
            None, stats.positives, stats.negatives, used_slots, val_rows, None
        )


@dataclass(frozen=True)
class Study:
    """Experiments on a baseline configuration. Each returns one result per value tested."""

    impressions: DataFrame
    spec: FeatureSpec = FeatureSpec()
    settings: FitSettings = TRIAL_FIT_SETTINGS
    seed: int = DEFAULT_SEED

    def cross_validation(self, n_folds: int = 5) -> dict[int, TrainingResult]:
        """Run k-fold cross-validation. Rows with the same id are assigned to the same fold."""
        fold = F.floor(F.col("split_draw") * n_folds)
        return self._compare(
            {k: self._on_rows(fold != k, fold == k) for k in range(n_folds)}
        )

    def backtest(self, n_days: int = 3) -> dict[date, TrainingResult]:
        """Validate on each of the latest ``n_days`` days, training on all days before it."""
        day = F.col("day")
        day_expr = hour_code_to_date(text("hour")).alias("day")
        with shared_examples(
            self.impressions, [self.spec], self.seed, day_expr
        ) as examples:
            latest_days = (
                examples.select(day)
                .dropna()
                .distinct()
                .orderBy(day.desc())
                .take(n_days)
            )
            variants = {
                d: self._on_rows(day < str(d), day == str(d)) for (d,) in latest_days
            }
            return dict(run_variants(examples, variants))

    def regularization_path(
        self, reg_params: Sequence[float]
    ) -> dict[float, TrainingResult]:
        """Fit one model per regularization strength."""
        settings = {
            reg_param: replace(self.settings, reg_param=reg_param)
            for reg_param in reg_params
        }
        return self._compare(
            {p: Variant.on_hold_out(self.spec, s) for p, s in settings.items()}
        )

    def learning_curve(self, fractions: Sequence[float]) -> dict[float, TrainingResult]:
        """Fit on nested samples of the training rows."""
        return self._compare(
            {
                frac: Variant.on_hold_out(self.spec, self.settings, frac)
                for frac in fractions
            }
        )

    def hash_sizes(
        self, sizes: Sequence[int] = CANDIDATE_BINS
    ) -> dict[int, TrainingResult]:
        """Fit one model per hash bin count."""
        return self._compare_specs(
            {bins: replace(self.spec, hash_bins=bins) for bins in sizes}
        )

    def ablation(
        self, groups: Mapping[str, Sequence[str]]
    ) -> dict[str, TrainingResult]:
        """Fit one model per feature group, with that group's columns excluded."""
        return self._compare_specs(
            {name: self.spec.without(cols) for name, cols in groups.items()}
        )

    def _on_rows(self, train_filter: Column, val_filter: Column) -> Variant:
        return Variant(train_filter, val_filter, self.spec, self.settings)

    def _compare_specs[Key: Hashable](
        self, specs: Mapping[Key, FeatureSpec]
    ) -> dict[Key, TrainingResult]:
        return self._compare(
            {k: Variant.on_hold_out(s, self.settings) for k, s in specs.items()}
        )

    def _compare[Key: Hashable](
        self, variants: Mapping[Key, Variant]
    ) -> dict[Key, TrainingResult]:
        specs = [self.spec, *(variant.spec for variant in variants.values())]
        with shared_examples(self.impressions, specs, self.seed) as examples:
            return dict(run_variants(examples, variants))
