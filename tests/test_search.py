import random
from statistics import mean

import pytest

from clickcast.operators.search import (
    DEFAULT_SPACE,
    AdaptiveSearch,
    Choice,
    GridSearch,
    RandomSearch,
    UniformRange,
    parse_search_space,
)
from tests.helpers import create_table_df


def make_runs_with_optimum(spark, best_reg_param: float, best_bins: int, n_runs: int):
    rng, runs = random.Random(1), []
    for i in range(n_runs):
        reg_param = rng.uniform(0, 0.5)
        bins = rng.choice([7, *DEFAULT_SPACE["hash_bins"].values])
        auc = 0.8 - abs(reg_param - best_reg_param) - 0.1 * (bins != best_bins)
        config = {"regParam": reg_param, "hash_bins": bins}
        runs.append({"run_id": str(i), "config": config, "summary": {"val_auc": auc}})
    return create_table_df(
        spark, "trial_runs", [*runs, {"run_id": "failed", "config": {"regParam": 0.2}}]
    )


def test_parses_search_space_from_config():
    space = parse_search_space(
        {"reg_param": {"min": 0, "max": 1}, "max_iter": [5, 9], "hash_bins": 64}
    )
    assert space == {
        "reg_param": UniformRange(0, 1),
        "max_iter": Choice((5, 9)),
        "hash_bins": Choice((64,)),
    }
    with pytest.raises(ValueError, match="depth"):
        parse_search_space({"depth": 3})


def test_random_search_stays_in_bounds_and_is_deterministic_per_seed_and_trial():
    trials = RandomSearch().propose(range(1, 201), 42, finished=None)
    assert RandomSearch().propose([7], 42, finished=None) == [trials[6]]
    assert RandomSearch().propose([7], 43, finished=None) != [trials[6]]
    assert all(0 <= trial["reg_param"] <= 0.5 for trial in trials)
    assert mean(trial["reg_param"] for trial in trials) == pytest.approx(0.25, abs=0.03)
    assert {trial["max_iter"] for trial in trials} == {10, 20, 50}


def test_grid_search_proposes_each_combination_once():
    grid = GridSearch(
        {"reg_param": UniformRange(0, 1, cells=2), "max_iter": Choice((5, 9))}
    )
    points = [
        tuple(point.values()) for point in grid.propose([1, 2, 3, 4], 42, finished=None)
    ]
    assert sorted(points) == [(0.25, 5), (0.25, 9), (0.75, 5), (0.75, 9)]
    with pytest.raises(ValueError, match="only 4"):
        grid.propose([5], 42, finished=None)


def test_adaptive_search_warm_starts_then_adapts_to_completed_trials(spark):
    search = AdaptiveSearch(
        earlier_runs=make_runs_with_optimum(spark, 0.4, 131072, 5000)
    )
    for completed_df, reg_param, bins in [
        (create_table_df(spark, "trial_runs", []), 0.4, 131072),
        (make_runs_with_optimum(spark, 0.1, 524288, 200), 0.1, 524288),
    ]:
        trials = search.propose(range(1, 21), 42, completed_df)
        assert mean(trial["reg_param"] for trial in trials) == pytest.approx(
            reg_param, abs=0.05
        )
        assert sum(trial["hash_bins"] == bins for trial in trials) >= 15
