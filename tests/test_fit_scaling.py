"""Tests that per-task and driver memory use during fitting stays bounded as the input grows."""

from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from clickcast.jobs import experiments
from clickcast.jobs.training import encode, fit_final_model, train
from clickcast.operators import fitting, refitting
from clickcast.operators.blocks import SparseBlock, packed, unpack
from clickcast.operators.features import vector_columns
from clickcast.settings import FeatureSpec, FitSettings, TrainingConfig
from clickcast.sources.workspace import staged
from tests.helpers import settings

SPEC = FeatureSpec(1024, ("site_id", "app_id"), numerics=("c14",), time_features=())
SINGLE_ITERATION_SETTINGS = FitSettings(max_iter=1)
MAX_ROWS_PER_TASK = 500


@pytest.fixture
def log(spark):
    """Build single-partition synthetic impressions: 300 sites, 20 frequent, 10 of those high-CTR."""
    site_expr = "id % if(id < 1000, 20, 300)"
    return spark.range(2000, numPartitions=1).selectExpr(
        "string(id) AS id",
        f"string(int(pmod(hash(id), 10) < if({site_expr} < 10, 9, 2))) AS click",
        f"string({site_expr}) AS site_id",
        "string(id % 7) AS app_id",
        "string(id % 11 - 3) AS c14",
    )


@pytest.fixture
def small_tasks(spark):
    spark.conf.set("spark.clickcast.maxTaskRows", MAX_ROWS_PER_TASK)
    yield
    spark.conf.unset("spark.clickcast.maxTaskRows")


def get_max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def fits(monkeypatch) -> list[dict]:
    """Record the largest partition's row count and the gradient dimension of each MLlib fit."""
    calls = []
    original_fit = fitting.LogisticRegression.fit

    def fit_and_record(estimator, df):
        model = original_fit(estimator, df)
        calls.append({"rows": get_max_partition_rows(df), "width": model.numFeatures})
        return model

    monkeypatch.setattr(fitting.LogisticRegression, "fit", fit_and_record)
    return calls


def test_staging_bounds_partition_size_and_preserves_session_config(spark, small_tasks):
    conf = {
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }
    with settings(spark, conf), staged(spark.range(20_000, numPartitions=1)) as df:
        assert df.count() == 20_000 and get_max_partition_rows(df) == MAX_ROWS_PER_TASK
        assert df.select(F.current_timezone()).first()[0] == "Asia/Tokyo"
        assert spark.conf.get("spark.sql.files.openCostInBytes") == "1"


def test_refit_bounds_partition_size_and_collects_one_aggregate(
    log, small_tasks, monkeypatch
):
    monkeypatch.setattr(refitting, "_MAX_COLLECTED_SLOTS", 400)
    model = fit_final_model(log, SPEC, SINGLE_ITERATION_SETTINGS).model
    with (
        mock.patch.object(refitting, "cached", wraps=refitting.cached) as cache_spy,
        staged(encode(log, [SPEC])) as examples_df,
        refitting.ridge_problem(examples_df, SPEC, FitSettings()) as problem,
    ):
        by_partition = cache_spy.call_args.args[0].groupBy(F.spark_partition_id())
        sizes = [
            size
            for _, size in by_partition.agg(F.sum(F.length("labels") / 8)).collect()
        ]
        assert sizes == [MAX_ROWS_PER_TASK] * 4
        collected = []
        original_collect = type(log).collect
        monkeypatch.setattr(
            type(log),
            "collect",
            lambda df: collected.extend(original_collect(df)) or collected,
        )
        assert problem.position_of(model).objective == approx(model.objective, abs=1e-6)
        assert len(collected) == 1


def test_refit_cached_blocks_are_under_half_the_raw_vector_size(log):
    with (
        mock.patch.object(refitting, "cached", wraps=refitting.cached) as cache_spy,
        refitting.ridge_problem(encode(log, [SPEC]), SPEC, FitSettings()) as problem,
    ):
        cached_bytes = sum(
            len(buf) for block in cache_spy.call_args.args[0].collect() for buf in block
        )
    assert cached_bytes < (4 + 8) * problem.census.counts.sum() / 2


@pytest.mark.parametrize("values", [[], [5e-324, -1e308, 0.1]])
def test_block_packing_round_trip_is_lossless(values):
    lengths = np.array([0, len(values)], np.int32)
    slots = np.array([0, 7, 2**31 - 1][: len(values)], np.int32)
    block = SparseBlock(np.array([1.0, 0]), lengths, slots, np.array(values))
    [unpacked] = unpack([block.pack()])
    assert [(p.dtype, p.tobytes()) for p in unpacked] == [
        (p.dtype, p.tobytes()) for p in block
    ]


def test_feature_screening_fits_same_model_with_fewer_features(log, fits, monkeypatch):
    def fit_model():
        return fit_final_model(log, SPEC, FitSettings(0.1, 0.7, tolerance=1e-10)).model

    unscreened = fit_model()
    monkeypatch.setattr(fitting, "_MAX_UNSCREENED_SLOTS", 100)
    monkeypatch.setattr(fitting, "_COMMON_SHARE", 0.1)
    screened = fit_model()
    assert len(fits) == 2 and fits[1]["width"] < fits[0]["width"] / 2
    # The optimality check must correct an initial screening that drops every hashed slot.
    monkeypatch.setattr(
        fitting, "_promising", lambda stats, *_: stats.varying_slots >= 1024
    )
    corrected = fit_model()
    assert len(fits) > 3 and np.count_nonzero(unscreened.weights.values) > 5
    for model in (screened, corrected):
        assert model.objective == approx(unscreened.objective, abs=1e-8)
        assert model.weights.slots.tolist() == unscreened.weights.slots.tolist()
        assert model.weights.values == approx(unscreened.weights.values, abs=1e-3)


@pytest.mark.parametrize(("share_of_room", "at_once"), [(0.1, 8), (0.5, 2), (0.75, 1)])
def test_fit_concurrency_is_limited_by_cluster_capacity(
    spark, small_tasks, share_of_room, at_once
):
    df = spark.range(
        int(share_of_room * MAX_ROWS_PER_TASK * spark.sparkContext.defaultParallelism)
    )
    pool_spy = mock.Mock(wraps=experiments.ThreadPoolExecutor)
    with mock.patch.object(experiments, "ThreadPoolExecutor", pool_spy):
        assert not list(experiments.run_variants(df, {}))
    pool_spy.assert_called_once_with(at_once)


@pytest.mark.parametrize(("last", "searches"), [(9, 0), (2**31 - 1, 1)])
def test_binary_search_is_used_only_when_slot_lookup_table_is_too_large(last, searches):
    slots = np.array([1, 4, last, 2, 4, 7], np.int32)
    values = np.array([2.0, 0, 8, 1, 6, 3])
    block = SparseBlock(np.zeros(4), np.array([3, 0, 2, 1]), slots, values)
    with mock.patch.object(np, "searchsorted", wraps=np.searchsorted) as search_spy:
        filtered = block.restricted_to(np.array([1, 4, last]), np.array([2.0, 3, 2]))
    assert (
        search_spy.call_count == searches
        and filtered.slots.dtype == filtered.lengths.dtype == np.int32
    )
    assert [arr.tolist() for arr in filtered[1:]] == [
        [2, 0, 1, 0],
        [0, 2, 1],
        [1, 4, 2],
    ]


def assert_fit_sizes_bounded(fits: list[dict], n_fits: int) -> None:
    assert len(fits) == n_fits and max(fit["rows"] for fit in fits) <= MAX_ROWS_PER_TASK


def test_training_on_split_bounds_partition_size(log, small_tasks, fits):
    result, _ = train(
        log, TrainingConfig(SPEC, SINGLE_ITERATION_SETTINGS, sample_fraction=1.0)
    )
    assert result.train_pos + result.train_neg + result.val_rows == 2000
    assert_fit_sizes_bounded(fits, 1)


def test_ablation_bounds_partition_size(log, small_tasks, fits):
    experiments.Study(log, SPEC, SINGLE_ITERATION_SETTINGS).ablation(
        {"app": ["app_id"]}
    )
    assert_fit_sizes_bounded(fits, 1)


def test_hash_size_comparison_bounds_partition_size(log, small_tasks, fits):
    experiments.Study(log, SPEC, SINGLE_ITERATION_SETTINGS).hash_sizes([64, 128])
    assert_fit_sizes_bounded(fits, 2)


@pytest.mark.parametrize("l1_share", [0.5, 0.0])
def test_partition_size_limit_does_not_change_final_model(request, log, fits, l1_share):
    # The L1 solver's path depends on the sign of the initial intercept gradient (0 up to rounding).
    # An exact 3:1 negative-to-positive ratio makes it 0 regardless of summation order across tasks.
    log = log.withColumn("click", F.expr("string(int(int(id) % 16 < 4))"))
    fit_settings = FitSettings(0.01, l1_share, max_iter=3)
    single_task_model = fit_final_model(log, SPEC, fit_settings).model
    request.getfixturevalue("small_tasks")
    multi_task_model = fit_final_model(log, SPEC, fit_settings).model
    assert [fit["rows"] for fit in fits] == [2000, MAX_ROWS_PER_TASK]
    assert multi_task_model.weights.values == approx(single_task_model.weights.values)


def test_backtest_does_not_coalesce_training_partitions(log, small_tasks, fits):
    time_ordered_df = log.withColumn(
        "hour", F.expr("if(int(id) < 1000, '24030105', '24030205')")
    )
    [result] = (
        experiments.Study(time_ordered_df, SPEC, SINGLE_ITERATION_SETTINGS)
        .backtest(1)
        .values()
    )
    assert result.train_pos + result.train_neg == result.val_rows == 1000
    assert_fit_sizes_bounded(fits, 1)


def test_backtest_builds_each_vector_once_across_fits(spark, log, small_tasks):
    # Nine days of 200 rows each in chronological order, followed by 200 rows with a null hour.
    hour_expr = "if(int(id) < 1800, concat('24030', int(id) div 200 + 1, '05'), NULL)"
    dated_df = log.withColumn("hour", F.expr(hour_expr))
    vector_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda slots: vector_count.add(1) or slots, "array<int>")
    slots, values = vector_columns(SPEC)
    columns = counting_udf(slots).alias("slots"), values
    with mock.patch.object(fitting, "vector_columns", return_value=columns):
        results = experiments.Study(dated_df, SPEC, SINGLE_ITERATION_SETTINGS).backtest(
            2
        )
    assert vector_count.value == 1600 and len(results) == 2
    for day, result in results.items():
        expected = fit_final_model(
            dated_df.where(f"hour < '{day:%y%m%d}'"), SPEC, SINGLE_ITERATION_SETTINGS
        ).model
        assert (result.train_pos, result.train_neg) == (
            expected.train_pos,
            expected.train_neg,
        )
        assert result.fit.model.weights.values == approx(expected.weights.values)


@pytest.mark.parametrize("size", [10, 2**31 - 1])
def test_slot_stats_are_consistent_across_hash_space_sizes(spark, size):
    last_slot = size - 1
    rows = [
        (1, [0, 3, last_slot], [2.0, 0.0, 5.0]),
        (0, [0, last_slot], [-1.0, 5.0]),
        (1, [last_slot], [5.0]),
    ]
    vectors_df = spark.createDataFrame(
        rows, "label int, slots array<int>, slot_values array<double>"
    )
    with packed(vectors_df) as (blocks_df, _):
        stats = fitting.compute_slot_stats(blocks_df, size, max_slots=10)
    assert (stats.positives, stats.negatives) == (2, 1)
    actual = stats.slots, stats.counts, stats.clicks, stats.least, stats.greatest
    assert [arr.tolist() for arr in actual] == [
        [0, last_slot],
        [2, 3],
        [1, 2],
        [-1, 5],
        [2, 5],
    ]


def test_packed_unpersists_only_its_own_blocks_on_exit(log):
    vectors_df = fitting.build_labelled_vectors(encode(log, [SPEC]), SPEC)
    with packed(vectors_df) as outer:
        with packed(vectors_df) as inner:
            assert inner.blocks.storageLevel.useDisk
        assert (
            outer.blocks.storageLevel.useDisk and not inner.blocks.storageLevel.useDisk
        )
