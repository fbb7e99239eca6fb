"""Skew-resistant running totals and ranks within groups of any size.

A window sends each group to one task, and a single run or sweep may hold a third of a table.
These operators instead range-partition the rows evenly, ignoring group boundaries. Windows run
within each range, and a group that spans ranges is then offset by the totals of its other ranges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.sources.workspace import materialize

RANGE_ID_COL = "_slice"


def with_range_id(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column]
) -> DataFrame:
    """Range-partition by the group and sort columns, and add each row's partition ID.

    Range boundaries are sampled, so materialize the result before using it more than once.
    """
    return df.repartitionByRange(*group_cols, *order_cols).withColumn(
        RANGE_ID_COL, F.spark_partition_id()
    )


def repartition_by_range_id(ranged_df: DataFrame) -> DataFrame:
    """Partition directly by range ID for per-range windows. Hashing would load tasks unevenly."""
    num_partitions = int(
        ranged_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return ranged_df.repartitionById(num_partitions, RANGE_ID_COL)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    sums: Sequence[str],
    minima: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates ordered by ``order_cols``, which must have no ties within a group.

    Each column ``c`` in ``sums`` must be non-null and produces ``running_c``, the cumulative sum
    including the current row, and ``total_c``, the group total. Each column in ``minima`` produces
    ``running_c``, the cumulative minimum.
    """
    ranged_df = materialize(with_range_id(df, group_cols, order_cols))
    range_window = Window.partitionBy(*group_cols, RANGE_ID_COL)
    running_window = range_window.orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    range_window = range_window.orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partial_totals_df = repartition_by_range_id(ranged_df).select(
        "*",
        *(F.sum(name).over(running_window).alias(f"running_{name}") for name in sums),
        *(F.sum(name).over(range_window).alias(f"total_{name}") for name in sums),
        *(F.min(name).over(running_window).alias(f"running_{name}") for name in minima),
    )
    # Only a range's first and last groups can span ranges, so this broadcasts at most two rows each.
    offsets_df = F.broadcast(
        _compute_range_offsets(ranged_df, group_cols, sums, minima)
    )
    joined_df = partial_totals_df.join(
        offsets_df, F.struct(*group_cols, RANGE_ID_COL) == F.col("_piece"), "left"
    )

    def add_offset(name: str) -> Column:
        return (F.col(name) + F.coalesce(f"_carried_{name}", F.lit(0))).alias(name)

    return joined_df.select(
        *df.columns,
        *(
            add_offset(f"{prefix}_{name}")
            for name in sums
            for prefix in ("running", "total")
        ),
        *(
            F.least(f"running_{name}", f"_carried_running_{name}").alias(
                f"running_{name}"
            )
            for name in minima
        ),
    )


def _compute_range_offsets(
    ranged_df: DataFrame,
    group_cols: Sequence[str],
    sums: Sequence[str],
    minima: Sequence[str],
) -> DataFrame:
    """For groups that span ranges, compute each range's offsets from the group's other ranges."""
    range_totals_df = ranged_df.groupBy(*group_cols, RANGE_ID_COL).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(F.min(name).alias(name) for name in minima),
    )
    # After aggregation, even a group covering the whole table has at most one row per range.
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(RANGE_ID_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = range_totals_df.select(
        F.struct(*group_cols, RANGE_ID_COL).alias("_piece"),
        F.count("*").over(group_window).alias("_pieces"),
        *(
            F.sum(name).over(preceding_window).alias(f"_carried_running_{name}")
            for name in sums
        ),
        *(
            (F.sum(name).over(group_window) - F.col(name)).alias(
                f"_carried_total_{name}"
            )
            for name in sums
        ),
        *(
            F.min(name).over(preceding_window).alias(f"_carried_running_{name}")
            for name in minima
        ),
    )
    return offsets_df.where(F.col("_pieces") > 1)


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, or globally if ``group_cols`` is empty.

    Rows are sorted and numbered within the same partitions, so they are shuffled only once.
    """
    sorted_df = with_range_id(df, group_cols, order_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    ranged_df = materialize(
        sorted_df.withColumn("_serial", F.monotonically_increasing_id())
    )
    range_counts_df = ranged_df.groupBy(*group_cols, RANGE_ID_COL).agg(
        F.count("*").alias("_n"), F.max("_serial").alias("_last")
    )
    running_count = F.sum("_n").over(
        Window.partitionBy(*group_cols).orderBy(RANGE_ID_COL)
    )
    join_key = F.struct(*group_cols, RANGE_ID_COL)
    offsets_df = range_counts_df.select(
        join_key.alias("_piece"), (running_count - F.col("_last")).alias("_shift")
    )
    # Ungrouped offsets have one row per range, so broadcast them. Otherwise Spark decides by size.
    joined_df = ranged_df.join(
        offsets_df if group_cols else F.broadcast(offsets_df),
        join_key == F.col("_piece"),
    )
    return joined_df.select(
        (F.col("_serial") + F.col("_shift")).alias(output_col), *df.columns
    )
