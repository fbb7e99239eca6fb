"""Ranking metrics for click scores: AUC, ROC and PR curves, gains and paired comparisons.

Most metrics start from score counts: one row per group and distinct ``score``, with its
``positives`` and ``negatives``. This aggregates tied rows before any sorting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.operators.joins import salted_join
from clickcast.operators.ordered import (
    RANGE_ID_COL,
    repartition_by_range_id,
    with_running_totals,
    with_range_id,
)
from clickcast.sources.workspace import materialize

CLASS_COUNT_COLS = ("positives", "negatives")

# These bound each class's CDF error by 1/1250 + 1/10000, and hence the AUC error by 0.0018.
_QUANTILES_PER_CLASS = 625
_QUANTILE_ACCURACY = 10_000


def class_count_aggs() -> list[Column]:
    """Return aggregate expressions that count the rows with a positive and a negative ``label``."""
    return [
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    ]


def count_labels_by_score(
    df: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    return df.groupBy(*group_cols, F.col(score_col).alias("score")).agg(
        *class_count_aggs()
    )


def compute_exact_auc(
    counts_df: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute per-group class counts and AUC, the share of correctly ranked positive-negative pairs.

    Ties count as half, and ``auc`` is null unless both classes are present. Pairs are counted
    within evenly sized score ranges and then across ranges, so no task sorts an entire group. The
    columns in ``sum_cols`` are also summed per group.
    """
    ranged_df = with_range_id(_with_tied_pairs(counts_df), group_cols, [F.col("score")])
    range_totals_df = _merge_score_ranges(
        repartition_by_range_id(ranged_df),
        [*group_cols, RANGE_ID_COL],
        "score",
        sum_cols,
    )
    group_totals_df = _merge_score_ranges(
        range_totals_df, group_cols, RANGE_ID_COL, sum_cols
    )
    return group_totals_df.select(
        *group_cols, *CLASS_COUNT_COLS, _auc_expr().alias("auc"), *sum_cols
    )


def _with_tied_pairs(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn("wins", F.col("positives") * (F.col("negatives") / 2))


def _merge_score_ranges(
    ranges_df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge disjoint score ranges. Each range's positives outrank all negatives in lower ranges."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = F.coalesce(
        F.sum("negatives").over(preceding_window), F.lit(0)
    ).cast("double")
    pair_counts_df = ranges_df.withColumn(
        "wins", F.col("wins") + F.col("positives") * negatives_below
    )
    sum_aggs = (
        F.sum(name).alias(name) for name in (*CLASS_COUNT_COLS, "wins", *sum_cols)
    )
    return pair_counts_df.groupBy(*group_cols).agg(*sum_aggs)


def _auc_expr() -> Column:
    return F.try_divide("wins", F.col("positives").cast("double") * F.col("negatives"))


def compute_approx_auc(
    df: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Estimate the AUC to within 0.002 from per-class quantile sketches, in one pass with no sort.

    The bin edges adapt to the data, so the error bound also holds for tightly clustered scores.
    """
    quantiles_sql = ", ".join(
        f"{(i + 0.5) / _QUANTILES_PER_CLASS}D" for i in range(_QUANTILES_PER_CLASS)
    )
    sketches_df = df.groupBy(*group_cols, "label").agg(
        F.count("*").alias("n_rows"),
        F.percentile_approx(
            score_col, F.expr(f"array({quantiles_sql})"), _QUANTILE_ACCURACY
        ).alias("edges"),
    )
    # Deduplicate the edges so that a small group produces no more points than it has rows.
    edges = F.col("edges")
    edge_counts = F.transform(
        F.array_distinct(edges),
        lambda edge: F.struct(
            edge.alias("score"),
            (F.size(edges) - F.size(F.array_remove(edges, edge))).alias("n_edges"),
            F.when(edge == edges[0], F.col("n_rows")).otherwise(0).alias("n_once"),
        ),
    )

    def sum_for_class(label: int, name: str) -> Column:
        return F.sum(F.when(F.col("label") == label, F.col(name)).otherwise(0))

    edge_count_aggs = {
        "positives": sum_for_class(1, "n_edges"),
        "negatives": sum_for_class(0, "n_edges"),
    }
    class_size_aggs = {
        "all_positives": sum_for_class(1, "n_once"),
        "all_negatives": sum_for_class(0, "n_once"),
    }
    points_df = sketches_df.select(*group_cols, "label", F.inline(edge_counts))
    bins_df = points_df.groupBy(*group_cols, "score").agg(
        *(agg.alias(name) for name, agg in (edge_count_aggs | class_size_aggs).items())
    )
    return _merge_score_ranges(
        _with_tied_pairs(bins_df), group_cols, "score", list(class_size_aggs)
    ).select(
        *group_cols,
        *(F.col(f"all_{name}").alias(name) for name in CLASS_COUNT_COLS),
        _auc_expr().alias("auc"),
    )


def compute_roc_pr_curve(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct score."""
    cumulative_df = with_running_totals(
        counts_df, group_cols, [F.desc("score")], CLASS_COUNT_COLS
    )
    tp = F.col("running_positives")
    fp = F.col("running_negatives")
    return cumulative_df.select(
        *group_cols,
        F.col("score").alias("threshold"),
        tp.alias("true_pos"),
        fp.alias("false_pos"),
        F.try_divide(tp, "total_positives").alias("tpr"),
        F.try_divide(fp, "total_negatives").alias("fpr"),
        (tp / (tp + fp)).alias("precision"),
    )


def compute_decile_gains(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute lift and cumulative gain per decile, highest scores first. Ties share a decile."""
    row_counts_df = counts_df.withColumn(
        "n_rows", F.col("positives") + F.col("negatives")
    )
    decile = F.expr("int(10 * (running_n_rows - n_rows) div total_n_rows) + 1")
    deciles_df = (
        with_running_totals(row_counts_df, group_cols, [F.desc("score")], ["n_rows"])
        .groupBy(*group_cols, decile.alias("decile"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("positives").alias("clicks"),
            F.min("score").alias("min_probability"),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    total_clicks = F.sum("clicks").over(group_window)
    overall_ctr = total_clicks / F.sum("n_rows").over(group_window)
    return deciles_df.select(
        "*",
        F.try_divide(F.col("clicks") / F.col("n_rows"), overall_ctr).alias("lift"),
        F.try_divide(
            F.sum("clicks").over(group_window.orderBy("decile")), total_clicks
        ).alias("gain"),
    )


def compute_paired_auc(
    paired_df: DataFrame, group_col: str, score_col: str, baseline_col: str
) -> DataFrame:
    """Compute the AUCs of two scores on the same rows and the standard error of their difference.

    Uses the method of DeLong, DeLong and Clarke-Pearson (1988), computed from ranks instead of
    pairs. Groups with fewer than two rows of either class are excluded.
    """
    paired_df = materialize(
        paired_df.select(group_col, "label", score_col, baseline_col)
    )
    long_df = paired_df.unpivot(
        [group_col, "label"], [score_col, baseline_col], "side", "value"
    )
    rank_keys = [group_col, "side"]
    ranks_df = with_running_totals(
        count_labels_by_score(long_df, rank_keys, "value"),
        rank_keys,
        [F.col("score")],
        CLASS_COUNT_COLS,
    )
    negatives_below = F.col("running_negatives") - F.col("negatives") / 2
    positives_above = (
        F.col("total_positives") - F.col("running_positives") + F.col("positives") / 2
    )
    placements_df = paired_df
    for col_name in (score_col, baseline_col):
        # Number of concordant pairs for a row with this score, indexed by the row's label.
        concordant_counts = F.array(positives_above, negatives_below).alias(
            f"{col_name}_right"
        )
        lookup_df = ranks_df.where(F.col("side") == col_name).select(
            group_col, F.col("score").alias(col_name), concordant_counts
        )
        placements_df = salted_join(
            placements_df, lookup_df, [group_col, col_name], probe=paired_df
        )

    label = F.col("label").cast("int")
    placement = F.col(f"{score_col}_right")[label]
    baseline_placement = F.col(f"{baseline_col}_right")[label]
    stats_df = placements_df.groupBy(group_col).agg(
        *class_count_aggs(),
        F.avg(F.when(label == 1, placement)).alias("own"),
        F.avg(F.when(label == 1, baseline_placement)).alias("base"),
        F.var_samp(F.when(label == 1, placement - baseline_placement)).alias(
            "positive_variance"
        ),
        F.var_samp(F.when(label == 0, placement - baseline_placement)).alias(
            "negative_variance"
        ),
    )
    positives, negatives = (F.col(name).cast("double") for name in CLASS_COUNT_COLS)
    std_error = F.sqrt(
        F.col("positive_variance") / (positives * negatives**2)
        + F.col("negative_variance") / (negatives * positives**2)
    )
    return stats_df.where((positives >= 2) & (negatives >= 2)).select(
        group_col,
        *CLASS_COUNT_COLS,
        (F.col("own") / negatives).alias("auc"),
        (F.col("base") / negatives).alias("baseline_auc"),
        F.when(std_error < 1e-12, 0.0).otherwise(std_error).alias("std_error"),
    )
