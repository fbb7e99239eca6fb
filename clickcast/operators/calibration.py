"""Per-run calibration of scores to click probabilities: Platt scaling and isotonic regression.

Both methods take score counts: one row per (run_id, score), with positive and negative counts.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcast.functions.probabilities import logit, sigmoid
from clickcast.operators.blocks import expit
from clickcast.operators.joins import size_aware_join
from clickcast.operators.ordered import (
    RANGE_ID_COL,
    repartition_by_range_id,
    with_range_id,
)
from clickcast.sources.workspace import materialize

# Runs with more distinct scores than this use a distributed fit instead of a single task.
MAX_POINTS_IN_ONE_TASK = 100_000
_LARGE_RUNS_PER_FIT = 100_000
_CLAMP = 1e-6
_MAX_NEWTON_STEPS = 200
_SIGMOID_SCHEMA = (
    "run_id string, positives bigint, negatives bigint, slope double, intercept double"
)

SLICES_PER_MERGE = 64


def fit_sigmoids(score_counts: DataFrame) -> DataFrame:
    """Fit a slope and intercept per run on the log odds of its scores (Platt scaling, 1999).

    Both are null unless the run has both classes and two distinct scores. Each small run is fitted
    in a single task. Large runs are fitted together, with one aggregation per Newton step.
    """
    x = logit(F.col("score"), _CLAMP).alias("x")
    points = materialize(score_counts.select("run_id", x, "positives", "negatives"))
    run_stats = points.groupBy("run_id").agg(
        F.count("*").alias("n_points"),
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.min("x").alias("low"),
        F.max("x").alias("high"),
    )
    large_runs = materialize(
        run_stats.where(F.col("n_points") > MAX_POINTS_IN_ONE_TASK)
    )
    n_buckets = math.ceil(large_runs.count() / _LARGE_RUNS_PER_FIT)
    large_fits = [
        _fit_across_tasks(
            points,
            large_runs.where(F.pmod(F.hash("run_id"), n_buckets) == bucket).toArrow(),
        )
        for bucket in range(n_buckets)
    ]
    if large_fits:
        large_sizes = large_runs.select("run_id", "n_points")
        joined = size_aware_join(
            points, large_sizes, ["run_id"], F.octet_length("run_id")
        )
        points = joined.where(F.isnull("n_points"))
    small_fits = points.groupBy("run_id").applyInArrow(_fit_in_task, _SIGMOID_SCHEMA)
    return reduce(DataFrame.unionByName, large_fits, small_fits)


def _fit_in_task(points: pa.Table) -> pa.Table:
    x, positives, negatives = (
        points[name].to_numpy() for name in ("x", "positives", "negatives")
    )
    n_rows = positives + negatives

    def compute_newton_sums(params: dict[str, np.ndarray]) -> np.ndarray:
        u = (x - params["centre"]) / params["width"]
        z = params["tilt"] * u + params["height"]
        q = expit(z)
        targets = positives * params["high_target"] + negatives * params["low_target"]
        grad = n_rows * q - targets
        hess = n_rows * q * (1 - q)
        loss = n_rows * np.logaddexp(0, z) - targets * z
        return np.sum(
            [loss, grad * u, grad, hess * u * u, hess * u, hess], 1, keepdims=True
        )

    run_stats = {
        "run_id": points["run_id"][:1],
        "positives": [positives.sum()],
        "negatives": [negatives.sum()],
        "low": [x.min()],
        "high": [x.max()],
    }
    return _fit_newton(pa.table(run_stats), compute_newton_sums)


def _fit_across_tasks(points: DataFrame, runs: pa.Table) -> DataFrame:
    spark = points.sparkSession
    n_rows = F.col("positives") + F.col("negatives")
    u = (F.col("x") - F.col("centre")) / F.col("width")
    z = F.col("tilt") * u + F.col("height")
    q = sigmoid(z)
    targets = F.col("positives") * F.col("high_target") + F.col("negatives") * F.col(
        "low_target"
    )
    grad = n_rows * q - targets
    hess = n_rows * q * (1 - q)
    loss = (
        n_rows * (F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))) - targets * z
    )
    terms = [loss, grad * u, grad, hess * u * u, hess * u, hess]

    def compute_newton_sums(params: dict[str, np.ndarray]) -> np.ndarray:
        table = pa.table(
            {"run_id": runs["run_id"], "place": np.arange(runs.num_rows), **params}
        )
        joined = points.join(F.broadcast(spark.createDataFrame(table)), "run_id")
        sums = (
            joined.groupBy("place")
            .agg(F.array(*map(F.sum, terms)).alias("sums"))
            .toArrow()
        )
        return np.array(sums.sort_by("place")["sums"].to_pylist()).T

    return spark.createDataFrame(
        _fit_newton(runs, compute_newton_sums), _SIGMOID_SCHEMA
    )


def _fit_newton(
    runs: pa.Table, compute_sums: Callable[[dict[str, np.ndarray]], np.ndarray]
) -> pa.Table:
    """Fit all runs with a vectorised Newton's method, halving any step that raises a run's loss.

    The linear predictor is ``tilt * u + height``: u is x scaled to [-1, 1], and ``tilt`` and
    ``height`` are the weight and bias on that scale. For given parameters, ``compute_sums``
    returns six rows: the loss, its gradient and the upper triangle of its Hessian.
    """
    positives, negatives, x_min, x_max = (
        runs[name].to_numpy() for name in ("positives", "negatives", "low", "high")
    )
    solvable = (positives > 0) & (negatives > 0) & (x_min < x_max)
    constants = {
        "centre": (x_min + x_max) / 2,
        "width": np.where(solvable, (x_max - x_min) / 2, 1.0),
        "high_target": (positives + 1) / (positives + 2),
        "low_target": 1 / (negatives + 2),
    }
    coefs = np.stack([np.zeros(len(x_min)), np.log((positives + 1) / (negatives + 1))])
    step = np.zeros_like(coefs)
    best_loss = np.full(len(x_min), np.inf)
    for _ in range(_MAX_NEWTON_STEPS):
        weight, bias = coefs + step
        loss, grad_w, grad_b, h_ww, h_wb, h_bb = compute_sums(
            constants | {"tilt": weight, "height": bias}
        )
        determinant = h_ww * h_bb - h_wb * h_wb
        accepted = solvable & (loss <= best_loss * (1 + 1e-10)) & (determinant > 0)
        numerator = np.stack(
            [h_wb * grad_b - h_bb * grad_w, h_wb * grad_w - h_ww * grad_b]
        )
        coefs = np.where(accepted, coefs + step, coefs)
        best_loss = np.where(accepted, loss, best_loss)
        step = np.where(
            accepted, numerator / np.where(accepted, determinant, 1.0), step / 2
        )
        if np.all(np.abs(step) <= 1e-10 * (1 + np.abs(coefs))):
            break
    if (unconverged := np.any(np.abs(step) > 1e-6 * (1 + np.abs(coefs)), axis=0)).any():
        run_id = runs["run_id"][int(unconverged.argmax())]
        raise ArithmeticError(f"The sigmoid of run {run_id} did not converge")
    weight, bias = coefs + step
    slope = weight / constants["width"]
    fitted = runs.select(["run_id", "positives", "negatives"])
    for name, values in (
        ("slope", slope),
        ("intercept", bias - slope * constants["centre"]),
    ):
        cleaned = np.where(np.abs(values) < 1e-9, 0.0, values)
        fitted = fitted.append_column(name, pa.array(cleaned, mask=~solvable))
    return fitted


def fit_isotonic(score_counts: DataFrame) -> DataFrame:
    """Fit an exact isotonic regression per run: the best non-decreasing click rate by score.

    The pool adjacent violators algorithm (PAVA) is independent of merge order. Scores are
    therefore pooled within each sorted batch first, and the few remaining blocks are merged
    hierarchically over progressively wider score ranges.
    """
    points = score_counts.select(
        "run_id",
        F.col("score").alias("probability"),
        (F.col("positives") + F.col("negatives")).alias("n_rows"),
        F.col("positives").alias("clicks"),
    )
    partitioned = with_range_id(points, ["run_id"], [F.col("probability")])
    partitioned = materialize(partitioned.sortWithinPartitions("run_id", "probability"))
    initial_blocks = partitioned.withColumn("last_slice", F.col(RANGE_ID_COL))
    blocks = initial_blocks.mapInArrow(
        _pool_each_batch, initial_blocks.schema.toNullable()
    )
    max_range_id = partitioned.agg(F.max(RANGE_ID_COL)).first()[0] or 0
    span = 1
    while span == 1 or span <= max_range_id:
        span *= SLICES_PER_MERGE
        range_groups = blocks.groupBy("run_id", F.expr(f"{RANGE_ID_COL} div {span}"))
        blocks = range_groups.applyInArrow(_pool_score_range, blocks.schema)

    # Replicate each block to every range it covers. It sorts just before its own scores, so its
    # click rate can be forward-filled.
    markers = blocks.select(
        "run_id",
        "probability",
        F.explode(F.sequence(RANGE_ID_COL, "last_slice")).alias(RANGE_ID_COL),
        (F.col("clicks") / F.col("n_rows")).alias("calibrated"),
    )
    fill_window = Window.partitionBy("run_id", RANGE_ID_COL).orderBy(
        "probability", F.asc_nulls_first("n_rows")
    )
    return (
        repartition_by_range_id(
            partitioned.unionByName(markers, allowMissingColumns=True)
        )
        .select(
            *points.columns,
            F.last("calibrated", True).over(fill_window).alias("calibrated"),
        )
        .where(F.col("n_rows").isNotNull())
    )


def _pool_each_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _pool_adjacent_violators(pa.table(batch)).to_batches()


def _pool_score_range(blocks: pa.Table) -> pa.Table:
    return _pool_adjacent_violators(blocks.sort_by("probability"))


def _pool_adjacent_violators(blocks: pa.Table) -> pa.Table:
    """Merge adjacent sorted blocks until click rates are strictly increasing within each run."""
    run_ids = blocks["run_id"]
    is_run_start = np.append(True, pc.not_equal(run_ids[1:], run_ids[:-1]).to_numpy())
    n_rows = blocks["n_rows"].to_numpy()
    clicks = blocks["clicks"].to_numpy()
    first_idx = np.arange(blocks.num_rows)
    while True:
        is_increasing = np.append(True, np.diff(clicks / n_rows) > 0)
        starts = np.flatnonzero(is_run_start[first_idx] | is_increasing)
        if len(starts) == len(first_idx):
            break
        first_idx = first_idx[starts]
        n_rows = np.add.reduceat(n_rows, starts)
        clicks = np.add.reduceat(clicks, starts)
    last_idx = np.append(first_idx[1:], blocks.num_rows) - 1
    pooled = {name: blocks[name].take(first_idx) for name in blocks.column_names}
    return pa.table(
        pooled
        | {
            "n_rows": n_rows,
            "clicks": clicks,
            "last_slice": blocks["last_slice"].take(last_idx),
        }
    )
