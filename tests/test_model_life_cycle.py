"""Tests for registering, replacing and exporting models."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pytest import approx

from clickcast.operators.features import build_feature_vectors, non_zero_entries
from clickcast.operators.prepare import prepare_inputs
from clickcast.plans import exports, scoring, scoring_sql, training
from clickcast.settings import FeatureSpec
from clickcast.sources.files import SharedPath
from clickcast.sources.models import ModelRegistry, load_model, save_model
from clickcast.sources.portable_models import build_feature_pipeline, save_pipeline
from clickcast.sources.tables import read_table
from tests.brute_force import SCORING_LOG, examples_of, build_linear_model
from tests.helpers import (
    Stop,
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    fail_on_call,
)


@pytest.mark.concurrent
def test_each_new_model_is_registered_and_used(spark, awkward_dir, tmp_path):
    rows = sorted(
        training.train_register_refit(spark, awkward_dir, str(tmp_path)).collect()
    )
    *existing, trained, refitted = rows
    assert len(existing) == len(read_rows(awkward_dir, "saved_models"))
    assert {row[1:4] + (row.objective,) for row in existing} == {
        ("given", None, False, None)
    }
    assert trained[:4] == (existing[-1].model_id + 1, "trained", None, False)
    assert refitted[:4] == (trained.model_id + 1, "refitted", trained.model_id, True)
    assert len(list(tmp_path.glob("submissions/model_*/_SUCCESS"))) == 2

    registry_dir = str(tmp_path / "models")
    scores = scoring.batch_inference(
        spark, awkward_dir, registry_dir=registry_dir
    ).collect()
    assert np.mean([row.click for row in scores]) == approx(refitted.mean_score)
    second_refit = training.refit_with_feedback(
        spark, awkward_dir, registry_dir=registry_dir
    ).first()
    assert second_refit.base_model_id == refitted.model_id

    models = {
        m.model_id: m
        for m in ModelRegistry.open(spark, str(tmp_path), registry_dir).history()
    }
    assert sorted(models) == [*(row.model_id for row in rows), refitted.model_id + 1]
    examples, _ = examples_of(awkward_dir).split()
    linear_model = build_linear_model(
        models[trained.model_id].coefficients(spark).collect(), examples.size
    )
    assert trained.objective == approx(
        examples.objective(linear_model, 0.001), abs=1e-4
    )
    margins = examples_of(awkward_dir, SCORING_LOG).margins(linear_model)
    assert trained.mean_score == approx(np.mean(np.exp(-np.logaddexp(0, -margins))))


@pytest.mark.parametrize("rename", [1, 2, 3])
def test_failed_save_preserves_previous_model(spark, awkward_dir, tmp_path, rename):
    model_dir = str(tmp_path / "model")
    old_model = ModelRegistry.open(spark, awkward_dir).latest()
    save_model(spark, old_model, model_dir)
    with fail_on_call(SharedPath, "_move_to", at_call=rename), pytest.raises(Stop):
        save_model(spark, replace(old_model, intercept=9.0), model_dir)
    loaded = load_model(spark, model_dir)
    assert loaded.intercept == old_model.intercept and loaded.weights.values.any()
    save_model(spark, replace(old_model, intercept=9.0), model_dir)
    assert load_model(spark, model_dir).intercept == 9.0


@pytest.mark.concurrent
def test_portable_model_matches_batch_inference(spark, awkward_dir, tmp_path):
    for _ in range(2):
        scored_df = exports.export_portable_model(spark, awkward_dir, str(tmp_path))
    clicks_df = scored_df.select("id", "probability").toDF("id", "click")
    assert_matches_sql(clicks_df, scoring_sql.BATCH_INFERENCE, awkward_dir)
    assert all(row.prediction == (row.probability > 0.5) for row in scored_df.collect())
    stages = PipelineModel.load(str(tmp_path / "model")).stages
    assert all(type(stage).__module__.startswith("pyspark.ml.") for stage in stages)


@pytest.mark.concurrent
@pytest.mark.parametrize("table", ["impressions", "scoring_impressions"])
@pytest.mark.parametrize("spec", [FeatureSpec(1000), FeatureSpec(3, monday_first=True)])
def test_saved_feature_pipeline_produces_same_vectors(
    spark, awkward_dir, tmp_path, table, spec
):
    save_pipeline(spark, build_feature_pipeline(spec), str(tmp_path / "steps"))
    df = read_table(spark, awkward_dir, table)
    actual_df = PipelineModel.load(str(tmp_path / "steps")).transform(df)
    expected_df = build_feature_vectors(
        prepare_inputs(df, spec, "id"), spec, "id"
    ).select("id", "slots", "slot_values")
    assert_same_rows(
        actual_df.select("id", *non_zero_entries("features")).collect(),
        expected_df.collect(),
    )
