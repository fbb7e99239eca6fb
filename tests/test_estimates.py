"""Tests for sketch error bounds and the exactness of calibration fits."""

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pytest import approx

from clickcast.operators import calibration
from clickcast.operators.ranking_quality import compute_exact_auc, count_labels_by_score
from clickcast.plans import evaluation, profiles, submissions
from clickcast.plans import shared_sql as sql
from clickcast.schema import CATEGORICALS
from tests.brute_force import pairwise_auc
from tests.helpers import assert_same_rows, read_rows, run_sql, settings

parametrize_datasets = pytest.mark.parametrize("tables", ["data", "awkward"])


def read_scores_by_run(input_dir: str) -> dict[str, np.ndarray]:
    """Return each run's valid holdout rows as a 2 x N array of labels and probabilities."""
    rows_by_run = defaultdict(list)
    for row in read_rows(input_dir, "holdout_scores"):
        label = row["label"]
        probability = row["probability"]
        if label in (0, 1) and probability is not None and 0 <= probability <= 1:
            rows_by_run[row["run_id"]].append((label, probability))
    return {run_id: np.array(rows).T for run_id, rows in rows_by_run.items()}


@pytest.mark.concurrent
def test_auc_counts_ties_as_half(spark):
    rows = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 1), (0.3, 0), (0.1, 0)]
    counts_df = count_labels_by_score(
        spark.createDataFrame(rows, "p double, label int"), [], "p"
    )
    assert compute_exact_auc(counts_df, []).first() == (3, 3, 7.5 / 9)


@pytest.mark.concurrent
@parametrize_datasets
def test_binned_auc_approximates_exact_auc(spark, folders, tables):
    input_dir = folders[tables]
    rows = evaluation.approx_roc_auc(spark, input_dir).collect()
    scores_by_run = read_scores_by_run(input_dir)
    assert sorted(row.run_id for row in rows) == sorted(scores_by_run)
    for row in rows:
        labels, scores = scores_by_run[row.run_id]
        assert (row.positives, row.negatives) == (
            np.sum(labels == 1),
            np.sum(labels == 0),
        )
        assert row.auc == approx(pairwise_auc(labels, scores), abs=0.002)


@pytest.mark.concurrent
@parametrize_datasets
def test_score_quantiles_are_within_rank_error_bound(spark, folders, tables):
    input_dir = folders[tables]
    scores_by_run = defaultdict(list)
    for row in read_rows(input_dir, "submissions"):
        if (
            row["id"] is not None
            and row["click"] is not None
            and 0 <= row["click"] <= 1
        ):
            scores_by_run[row["run_id"]].append(row["click"])
    rows = submissions.approx_score_quantiles(spark, input_dir).collect()
    percentiles = (1, 5, 25, 50, 75, 95, 99)
    assert sorted(row[:2] for row in rows) == sorted(
        (r, pct) for r in scores_by_run for pct in percentiles
    )
    for run_id, pct, n_rows, score in rows:
        scores = np.array(scores_by_run[run_id])
        assert n_rows == len(scores) and score in scores
        assert np.sum(scores < score) <= (pct / 100 + 0.001) * n_rows + 1
        assert np.sum(scores <= score) >= (pct / 100 - 0.001) * n_rows - 1


@pytest.mark.concurrent
@parametrize_datasets
def test_frequent_levels_include_all_heavy_hitters_and_no_rare_levels(
    spark, folders, tables
):
    input_dir = folders[tables]
    impressions = read_rows(input_dir, "impressions")
    counts = Counter(
        (name, row[name] or "missing") for row in impressions for name in CATEGORICALS
    )
    rows = profiles.approx_frequent_levels(spark, input_dir).collect()
    assert {key for key, n in counts.items() if n >= 0.01 * len(impressions)} <= {
        row[:2] for row in rows
    }
    for row in rows:
        assert row.total_rows == len(impressions) and counts[row[:2]] >= 0.005 * len(
            impressions
        )
        assert row.est_rows == approx(counts[row[:2]], abs=0.005 * len(impressions))


@pytest.mark.concurrent
@parametrize_datasets
def test_level_counts_are_within_five_percent(spark, folders, tables):
    input_dir = folders[tables]
    statement = f"""
    SELECT day, column_name, count(*), count(DISTINCT level),
        sum(count(DISTINCT level) FILTER (day = first_day))
            OVER (PARTITION BY column_name ORDER BY day)::BIGINT
    FROM (
        SELECT column_name, level, {sql.HOUR_START}::DATE AS day,
            min(day) OVER (PARTITION BY column_name, level) AS first_day
        FROM {sql.unpivot_categoricals("impressions")})
    WHERE day IS NOT NULL GROUP BY day, column_name ORDER BY day, column_name"""
    exact_rows = [
        tuple(row.values()) for row in run_sql(statement, input_dir).to_pylist()
    ]
    rows = sorted(profiles.approx_level_counts(spark, input_dir).collect())
    for row, exact_row in zip(rows, exact_rows, strict=True):
        assert row[:3] == exact_row[:3]
        assert row[3:] == approx(exact_row[3:], rel=0.05, abs=2)


@pytest.mark.parametrize("points_in_one_task", [calibration.MAX_POINTS_IN_ONE_TASK, 1])
@parametrize_datasets
def test_sigmoid_fit_reaches_zero_gradient(
    spark, folders, tables, monkeypatch, points_in_one_task
):
    input_dir = folders[tables]
    monkeypatch.setattr(calibration, "MAX_POINTS_IN_ONE_TASK", points_in_one_task)
    rows = evaluation.sigmoid_calibration(spark, input_dir).collect()
    scores_by_run = read_scores_by_run(input_dir)
    assert sorted(row.run_id for row in rows) == sorted(scores_by_run)
    for run_id, positives, negatives, slope, intercept in rows:
        labels, scores = scores_by_run[run_id]
        clamped = np.clip(scores, 1e-6, 1 - 1e-6)
        logits = np.log(clamped / (1 - clamped))
        assert (positives, negatives) == (np.sum(labels == 1), np.sum(labels == 0))
        if not positives or not negatives or logits.min() == logits.max():
            assert slope is None and intercept is None
            continue
        targets = np.where(
            labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        errors = 1 / (1 + np.exp(-(slope * logits + intercept))) - targets
        gradient = [
            errors.mean(),
            np.mean(errors * (logits - logits.mean()) / logits.std()),
        ]
        assert gradient == approx([0, 0], abs=1e-9)


def compute_isotonic_rates(n_rows: list[int], clicks: list[int]) -> list[float]:
    blocks: list[list[int]] = []
    for block in zip(clicks, n_rows, [1] * len(clicks), strict=True):
        while blocks and Fraction(*blocks[-1][:2]) > Fraction(*block[:2]):
            block = [a + b for a, b in zip(blocks.pop(), block, strict=True)]
        blocks.append(block)
    return [
        n_clicks / total
        for n_clicks, total, n_points in blocks
        for _ in range(n_points)
    ]


@pytest.mark.parametrize(("slices", "per_merge"), [(1, 64), (11, 2)])
@parametrize_datasets
def test_isotonic_fit_matches_local_pava(
    spark, folders, tables, monkeypatch, slices, per_merge
):
    input_dir = folders[tables]
    monkeypatch.setattr(calibration, "SLICES_PER_MERGE", per_merge)
    expected = []
    for run_id, (labels, scores) in read_scores_by_run(input_dir).items():
        values, inverse, n_rows = (
            arr.tolist() for arr in np.unique(scores, False, True, True)
        )
        clicks = np.bincount(inverse, labels).astype(int).tolist()
        points = zip(
            values, n_rows, clicks, compute_isotonic_rates(n_rows, clicks), strict=True
        )
        expected += [(run_id, *point) for point in points]
    small_batch_conf = {
        "spark.sql.shuffle.partitions": str(slices),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with settings(spark, small_batch_conf):
        assert_same_rows(
            evaluation.isotonic_calibration(spark, input_dir).collect(), expected
        )
