"""Tests that jobs raise when they hit a limit and do not recompute shared work."""

from unittest import mock

import pytest
from pyspark.errors import PythonException

from clickcast.jobs import tuning
from clickcast.jobs.training import fit_final_model
from clickcast.operators import calibration
from clickcast.operators.csv_lines import CsvDelivery
from clickcast.operators.search import AdaptiveSearch, parse_search_space
from clickcast.plans import evaluation
from clickcast.settings import FeatureSpec, FitSettings
from clickcast.sources.tables import read_table
from tests.helpers import get_physical_plan


def test_fit_raises_when_max_slots_is_exceeded(spark, small_dir):
    impressions_df = read_table(spark, small_dir, "impressions")
    with pytest.raises(ValueError, match="max_slots"):
        fit_final_model(impressions_df, FeatureSpec(), FitSettings(max_slots=100))


def test_calibration_raises_on_non_convergence(spark, small_dir, monkeypatch):
    monkeypatch.setattr(calibration, "_MAX_NEWTON_STEPS", 1)
    with pytest.raises(PythonException, match="did not converge"):
        evaluation.sigmoid_calibration(spark, small_dir).collect()


def test_adaptive_sweep_stages_training_data_once(spark, small_dir, tmp_path):
    search = AdaptiveSearch(
        parse_search_space({"hash_bins": {"min": 16, "max": 64}, "max_iter": 1})
    )
    tuner = tuning.Tuner(
        read_table(spark, small_dir, "impressions"), None, str(tmp_path)
    )
    with mock.patch.object(
        tuning, "shared_examples", wraps=tuning.shared_examples
    ) as staging_spy:
        trials = tuner.sweep(search, search.wave + 1)
    assert staging_spy.call_count == 1 and all(
        trial.val_auc for trial in trials.values()
    )


def test_staging_classifies_each_line_once(spark, small_dir):
    with CsvDelivery(
        read_table(spark, small_dir, "csv_lines")
    ).classified_once() as delivery:
        for df in (
            delivery.refused_files(),
            delivery.malformed_lines(),
            delivery.impressions(),
        ):
            plan_above_cache, cache_node, _ = get_physical_plan(df).partition(
                "InMemoryRelation"
            )
            assert cache_node and "skipped" not in plan_above_cache
