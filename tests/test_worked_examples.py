"""Check results on small tables against hand-calculated values."""

import math
from datetime import datetime

import pytest
from pytest import approx

from clickcast.plans import evaluation, profiles, scoring
from clickcast.schema import FIELDS, NUMERICS
from tests.helpers import assert_same_rows, impression, write_tables

pytestmark = pytest.mark.concurrent

ONE_BIN_MODEL = {
    "model_id": 1,
    "saved_at": datetime(2024, 1, 1),
    "hash_bins": 1,
    "intercept": -13.0,
    "reg_param": 0.0,
    "elastic_net_param": 0.0,
    "max_iter": 1,
    "train_pos": 1,
    "train_neg": 1,
}


def held_out(run_id: str, labels: list[int], probabilities: list[float]) -> list[dict]:
    pairs = enumerate(zip(labels, probabilities, strict=True))
    return [
        {"run_id": run_id, "id": str(i), "label": y, "probability": p}
        for i, (y, p) in pairs
    ]


def test_compares_run_auc_against_baseline(spark, tmp_path):
    # The baseline ranks perfectly. In run "b", one positive and one negative each have half of their
    # pairs misranked. The differences 0 and -1/2 have a sample variance of 1/8 in each two-row class.
    scores = held_out("a", [1, 1, 0, 0], [0.9, 0.8, 0.2, 0.1])
    scores += held_out("b", [1, 1, 0, 0], [0.9, 0.3, 0.4, 0.1])
    result_df = evaluation.compare_runs_auc(
        spark, write_tables(tmp_path, holdout_scores=scores)
    )
    assert_same_rows(
        result_df.collect(), [("b", "a", 2, 2, 0.75, 1.0, math.sqrt(1 / 8))]
    )


def test_tied_scores_share_a_decile(spark, tmp_path):
    scores = held_out("a", [1, 1, 0, 0, 0], [0.9, 0.5, 0.5, 0.5, 0.1])
    result_df = evaluation.gains_by_decile(
        spark, write_tables(tmp_path, holdout_scores=scores)
    )
    expected = [
        (1, 1, 1, 0.9, 2.5, 0.5),
        (3, 3, 1, 0.5, 5 / 6, 1.0),
        (9, 1, 0, 0.1, 0.0, 1.0),
    ]
    assert_same_rows((row[1:] for row in result_df.collect()), expected)


def test_measures_drift_in_categorical_and_numeric_columns(spark, tmp_path):
    training_rows = [
        impression(site_id=site, c14=value) for site, value in zip("aaab", "1234")
    ]
    scoring_rows = [impression(site_id="a", c14="4"), impression(site_id="", c14="n/a")]
    input_dir = write_tables(
        tmp_path, impressions=training_rows, scoring_impressions=scoring_rows
    )
    drift = {
        row.column_name: row[1:]
        for row in profiles.scoring_drift(spark, input_dir).collect()
    }
    assert drift["site_id"] == approx((4, 2, 1, (1 / 4 + 1 / 4 + 1 / 2) / 2))
    assert drift["c14"] == approx((4, 1, 0, 3 / 4))
    assert drift["app_id"] == (4, 2, 0, 0)


def test_scoring_mismatches_shift_margin_by_expected_amounts(spark, tmp_path):
    # Each of the 13 tokens adds 1 to the margin. Sunday adds 0.5 encoded as day 1, or 3.5 as day 7.
    weights = [
        {"model_id": 1, "slot": 0, "weight": 1.0},
        {"model_id": 1, "slot": 10, "weight": 0.5},
    ]
    rows = [impression(site_id=None, c1="2")]
    input_dir = write_tables(
        tmp_path,
        saved_models=[ONE_BIN_MODEL],
        model_weights=weights,
        scoring_impressions=rows,
    )
    margins = {"monday_first": 3.5, "no_fill": -0.5, "numeric_codes": -1.5, "all": 0.5}
    expected = []
    for variant, margin in margins.items():
        shift = abs(1 / (1 + math.exp(-margin)) - 1 / (1 + math.exp(-0.5)))
        expected.append((variant, 1, shift, shift, int(margin < 0)))
    assert_same_rows(
        scoring.scoring_mismatch_audit(spark, input_dir).collect(), expected
    )


def test_reports_list_all_columns_and_variants_for_empty_input(spark, tmp_path):
    empty_tables = dict.fromkeys(
        ["impressions", "scoring_impressions", "model_weights"], []
    )
    input_dir = write_tables(tmp_path, saved_models=[ONE_BIN_MODEL], **empty_tables)
    expected = [
        (c, 0, 0, 0, None, 0, 0 if c in NUMERICS else None, *[None] * 3) for c in FIELDS
    ]
    assert_same_rows(profiles.column_profile(spark, input_dir).collect(), expected)
    audit = scoring.scoring_mismatch_audit(spark, input_dir).collect()
    assert [row[1:] for row in audit] == [(0, None, None, 0)] * 4
