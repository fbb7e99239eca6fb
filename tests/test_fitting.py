"""Tests that compare fitted models with the exact minimiser of their objective."""

import math

import numpy as np
import pytest
from pytest import approx

from clickcast.jobs.training import fit_final_model
from clickcast.operators.fitting import MissingClassError
from clickcast.operators.scoring import score
from clickcast.plans import experiments, training
from clickcast.schema import INPUT_GROUPS
from clickcast.settings import FeatureSpec, FitSettings, TrainingConfig
from clickcast.sources.tables import read_table
from tests.brute_force import SCORING_LOG, examples_of, build_linear_model
from tests.helpers import impression, read_rows, write_tables

pytestmark = pytest.mark.concurrent


def assert_close_to_exact_fit(
    row, train, validation, reg_param=0.1, l1_ratio=0.0, within=0.01
):
    assert (row.train_pos, row.train_neg) == (train.positives, train.negatives)
    exact_model = train.minimiser(reg_param, l1_ratio)
    assert row.val_auc == approx(validation.auc(exact_model), abs=within)
    return exact_model


@pytest.mark.parametrize("tables", ["small", "data", "awkward"])
@pytest.mark.parametrize(
    ("query", "penalty"),
    [(training.fit_logistic_l2, (0.001, 0.0)), (training.fit_elastic_net, (0.01, 0.5))],
)
def test_fit_converges_near_optimum(spark, folders, tables, query, penalty):
    input_dir = folders[tables]
    examples = examples_of(input_dir)
    rows = query(spark, input_dir).collect()
    assert sorted(row.slot for row in rows) == [-1, *np.unique(examples.slots)]
    fitted_model = build_linear_model(rows, examples.size)
    exact_model = examples.minimiser(*penalty)
    gap = examples.objective(fitted_model, *penalty) - examples.objective(
        exact_model, *penalty
    )
    assert -1e-6 < gap < 0.002
    assert (
        np.count_nonzero(fitted_model.weights)
        <= 1.2 * np.count_nonzero(exact_model.weights) + 5
    )


def test_constant_features_have_zero_weight(spark, awkward_dir):
    weights = dict(training.fit_logistic_l2(spark, awkward_dir).collect())
    c14_slot, c15_slot = FeatureSpec().magnitude_slots[:2]
    assert weights[c15_slot] == 0 and weights[c14_slot] != 0


def test_unregularized_fit_on_one_categorical_predicts_weighted_ctr(spark):
    label_counts = {"a": (6, 4), "b": (2, 8), "c": (2, 18)}
    rows = [
        (s, c)
        for s, (pos, neg) in label_counts.items()
        for c in ["1"] * pos + ["0"] * neg
    ]
    df = spark.createDataFrame(rows, "site_id string, click string")
    spec = FeatureSpec(1024, ("site_id",), numerics=(), time_features=())
    model = fit_final_model(df, spec, FitSettings(reg_param=0.0, tolerance=1e-12)).model
    expected = {
        site: 3 * pos / (3 * pos + neg) for site, (pos, neg) in label_counts.items()
    }
    assert dict(
        score(df.withColumn("id", df.site_id), model, "id").collect()
    ) == approx(expected)


def test_identical_features_produce_zero_weights(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, impressions=[impression(click=c) for c in "0001"]
    )
    fit = fit_final_model(
        read_table(spark, input_dir, "impressions"), FeatureSpec(), FitSettings()
    )
    assert fit.objective == approx(math.log(2))
    assert fit.model.intercept == 0 and not fit.model.weights.values.any()


def test_weights_are_finite_for_extreme_numeric_values(spark, tmp_path):
    rows = [
        impression(click=c, c14=x)
        for c, x in zip("0011", ["1", "-1e300", "1e308", "2"])
    ]
    weights = training.fit_logistic_l2(
        spark, write_tables(tmp_path, impressions=rows)
    ).collect()
    assert all(math.isfinite(row.weight) for row in weights)


@pytest.mark.parametrize("clicks", [["0", "0", "true"], ["1"], ["2"], []])
def test_fit_fails_without_both_classes(spark, tmp_path, clicks):
    input_dir = write_tables(
        tmp_path, impressions=[impression(click=click) for click in clicks]
    )
    with pytest.raises(MissingClassError):
        training.fit_elastic_net(spark, input_dir)


def test_training_reports_counts_and_validation_auc(spark, data_dir):
    [row] = training.train_and_evaluate(spark, data_dir).collect()
    train, validation = examples_of(data_dir).split()
    assert_close_to_exact_fit(row, train, validation, 0.001, within=0.02)
    assert row.val_rows == len(validation)
    assert row.unlabelled == len(read_rows(data_dir, "impressions")) - len(train) - len(
        validation
    )


def test_training_samples_before_splitting(spark, data_dir):
    config = TrainingConfig(
        FeatureSpec(4096), FitSettings(max_iter=2), sample_fraction=0.2
    )
    [row] = training.train_and_evaluate(spark, data_dir, config=config).collect()
    examples = examples_of(data_dir)
    train, validation = examples.where(examples["sample_draw"] < 0.2).split()
    assert row[:3] == (train.positives, train.negatives, len(validation))


@pytest.mark.parametrize("tables", ["small", "data"])
def test_submission_approximates_exact_model_scores(spark, folders, tables):
    input_dir = folders[tables]
    rows = training.train_then_score(spark, input_dir).collect()
    scoring_set = examples_of(input_dir, SCORING_LOG)
    exact_scores = 1 / (
        1
        + np.exp(
            -scoring_set.margins(examples_of(input_dir).split()[0].minimiser(0.001))
        )
    )
    actual = sorted((str(row.id), row.click) for row in rows)
    expected = sorted(zip(map(str, scoring_set["id"]), exact_scores, strict=True))
    assert [key for key, _ in actual] == [key for key, _ in expected]
    assert (
        np.mean([abs(a - b) for (_, a), (_, b) in zip(actual, expected, strict=True)])
        < 0.02
    )


def test_trial_reports_hyperparameters_and_metrics(spark, data_dir):
    [row] = training.sweep_trial(spark, data_dir).collect()
    assert row[:5] == (262144, 0.1, 0.0, 20, 1.0)
    assert row.submission_rows == len(read_rows(data_dir, "scoring_impressions"))
    assert_close_to_exact_fit(row, *examples_of(data_dir).split())


@pytest.mark.parametrize(
    ("query", "n_trials"),
    [
        (training.hyperparameter_sweep, 8),
        (training.bayesian_sweep, 8),
        (training.hyperparameter_search, 4),
    ],
)
def test_sweep_trials_share_full_validation_set(spark, data_dir, query, n_trials):
    rows = query(spark, data_dir).collect()
    assert sorted(row.trial for row in rows) == list(range(1, n_trials + 1))
    assert len({row[2:7] for row in rows}) == n_trials
    ranked_trials = sorted(rows, key=lambda row: (-row.val_auc, row.trial))
    assert [row.rank for row in ranked_trials] == list(range(1, n_trials + 1))
    for row in rows:
        train, validation = examples_of(data_dir, bins=row.hash_bins).split()
        sample = train.where(train["sample_draw"] < row.sample_fraction)
        assert_close_to_exact_fit(
            row, sample, validation, row.reg_param, row.elastic_net_param, 0.03
        )


def test_cross_validation(spark, data_dir):
    rows = experiments.cross_validate(spark, data_dir).collect()
    examples = examples_of(data_dir)
    assert [row.fold for row in rows] == [0, 1, 2, 3, 4]
    for row in rows:
        fold_mask = np.floor(examples["split_draw"] * 5) == row.fold
        assert row.val_rows == fold_mask.sum()
        assert_close_to_exact_fit(
            row, examples.where(~fold_mask), examples.where(fold_mask)
        )


def test_backtest_trains_only_on_earlier_days(spark, data_dir):
    rows = experiments.daily_backtest(spark, data_dir).collect()
    examples = examples_of(data_dir)
    days = examples["day"]
    assert [row.day for row in rows] == np.unique(days[~np.isnat(days)])[-3:].tolist()
    for row in rows:
        day = np.datetime64(row.day)
        assert row.val_rows == np.sum(days == day)
        assert_close_to_exact_fit(
            row, examples.where(days < day), examples.where(days == day)
        )


def test_regularization_path(spark, data_dir):
    rows = experiments.regularization_path(spark, data_dir).collect()
    train, validation = examples_of(data_dir).split()
    assert [row.reg_param for row in rows] == [0.001, 0.01, 0.1, 0.5]
    for row in rows:
        exact_model = assert_close_to_exact_fit(
            row, train, validation, row.reg_param, 0.5, 0.02
        )
        assert row.objective == approx(
            train.objective(exact_model, row.reg_param, 0.5), abs=0.002
        )
    assert (
        rows[0].n_weights
        > rows[1].n_weights
        > rows[2].n_weights
        >= rows[3].n_weights
        == 0
    )


def test_learning_curve(spark, data_dir):
    rows = experiments.learning_curve(spark, data_dir).collect()
    train, validation = examples_of(data_dir).split()
    assert [row.sample_fraction for row in rows] == [0.02, 0.05, 0.1, 1.0]
    for row in rows:
        sample = train.where(train["sample_draw"] < row.sample_fraction)
        assert row.val_rows == len(validation)
        assert_close_to_exact_fit(row, sample, validation)


def test_hash_bins_comparison(spark, data_dir):
    rows = sorted(experiments.hash_bins_comparison(spark, data_dir).collect())
    assert [row.hash_bins for row in rows] == [2**16, 2**17, 2**18, 2**19]
    for row in rows:
        train, validation = examples_of(data_dir, bins=row.hash_bins).split()
        assert row.used_slots == np.sum(np.unique(train.slots) < row.hash_bins)
        assert_close_to_exact_fit(row, train, validation)


def test_feature_ablation(spark, data_dir):
    rows = experiments.feature_ablation(spark, data_dir).collect()
    assert {row.dropped for row in rows} == {"none", *INPUT_GROUPS}
    for row in rows:
        train, validation = examples_of(
            data_dir, without=INPUT_GROUPS.get(row.dropped, ())
        ).split()
        assert (row.train_rows, row.val_rows) == (len(train), len(validation))
        assert row.val_auc == approx(validation.auc(train.minimiser(0.1)), abs=0.01)


def test_experiments_report_null_auc_when_a_class_is_missing(spark, tmp_path):
    days_and_clicks = [
        ("01", "1"),
        ("01", "0"),
        ("02", "0"),
        ("03", "1"),
        ("03", "0"),
        ("xx", "1"),
    ]
    rows = [
        impression(hour=f"2403{day}05", click=click) for day, click in days_and_clicks
    ]
    result = experiments.daily_backtest(
        spark, write_tables(tmp_path, impressions=rows)
    ).collect()
    assert [row[1:] for row in result] == [
        (0, 0, 2, None),
        (1, 1, 1, None),
        (1, 2, 2, 0.5),
    ]
