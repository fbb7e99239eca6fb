"""Tests for query plan properties that matter at scale but do not affect results."""

import re

import pytest
from pyspark.sql import functions as F

from clickcast.operators.joins import find_hot_key_hashes
from clickcast.operators.scoring import compute_margins_by_model
from clickcast.operators.versions import current_impressions
from clickcast.plans import evaluation, features, profiles, runs, scoring, steps
from clickcast.sources.models import ModelRegistry
from clickcast.sources.tables import read_table
from tests.helpers import get_physical_plan, read_rows, settings, create_table_df


def test_scoring_avoids_shuffles_and_python_udfs(spark, small_dir):
    plan = get_physical_plan(steps.submission_projection(spark, small_dir))
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow", "Join"))


def test_top_runs_avoids_full_sort(spark, small_dir):
    plan = get_physical_plan(runs.top_runs(spark, small_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_ids_are_partially_deduplicated_before_shuffle(spark, small_dir):
    plan = get_physical_plan(
        current_impressions(read_table(spark, small_dir, "impressions"))
    )
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (profiles.explore_impressions, {"click"}),
        (profiles.ctr_by_time, {"click", "hour"}),
        (features.class_weights, {"id", "click"}),
        (evaluation.roc_auc, {"run_id", "label", "probability"}),
    ],
)
def test_scans_prune_unused_columns(spark, data_dir, query, columns):
    schemas = re.findall(
        "ReadSchema: (.*)", get_physical_plan(query(spark, data_dir), "formatted")
    )
    assert set(re.findall(r"(\w+):", " ".join(schemas))) == columns


@pytest.mark.parametrize(
    "query",
    [
        features.prepare_features,
        features.assemble_features,
        steps.vectorize_scoring_input,
        steps.submission_projection,
        scoring.score_with_all_models,
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, small_dir, query):
    code = get_physical_plan(query(spark, small_dir), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_more_shuffle_partitions_lower_hot_key_threshold(spark):
    df = spark.range(400_000).select(
        F.when(F.col("id") >= 1200, F.col("id")).alias("key")
    )
    assert find_hot_key_hashes(df, ["key"]) == []
    with settings(spark, {"spark.sql.shuffle.partitions": "10000"}):
        assert len(find_hot_key_hashes(df, ["key"])) == 1


def test_ten_dense_models_score_without_join(spark, small_dir):
    model_row = read_rows(small_dir, "saved_models")[0] | {"hash_bins": 2**18}
    models_df = create_table_df(
        spark, "saved_models", [model_row | {"model_id": n} for n in range(10)]
    )
    weights_df = spark.range(10 * 2**18).selectExpr(
        "id % 10 model_id", "int(id / 10) slot", "1D weight"
    )
    df = read_table(spark, small_dir, "scoring_impressions")
    plan = get_physical_plan(
        compute_margins_by_model(df, ModelRegistry(models_df, weights_df).history())
    )
    assert not any(node in plan for node in ("Exchange", "Join", "ExistingRDD"))
