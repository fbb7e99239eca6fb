"""Data profiling for impression logs: labels, field statistics, click rates and drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.functions.fields import number
from clickcast.functions.hour_codes import (
    hour_code_to_date,
    hour_start,
    unchecked_hour,
    weekday,
)
from clickcast.operators.ordered import with_running_totals
from clickcast.operators.prepare import unpivot_categoricals
from clickcast.operators.sampling import filter_labelled
from clickcast.schema import CATEGORICALS, FIELDS, NUMERICS
from clickcast.sources.tables import records_to_df

# 2^14 registers estimate a distinct count with a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def row_count_subquery(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery. On Parquet, this reads no columns."""
    return df.agg(F.count("*")).scalar()


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, name and type, along with the table's row count."""
    column_records = (
        {"position": position, "column_name": name, "data_type": data_type}
        for position, (name, data_type) in enumerate(df.dtypes, 1)
    )
    schema = "position int, column_name string, data_type string"
    return records_to_df(df.sparkSession, column_records, schema).withColumn(
        "n_rows", row_count_subquery(df)
    )


def compute_value_distribution(df: DataFrame, col_name: str) -> DataFrame:
    """Compute the row count and share of all rows for each value of a column."""
    counts_df = df.groupBy(col_name).agg(F.count("*").alias("n_rows"))
    with_total_df = counts_df.withColumn("total_rows", row_count_subquery(df))
    return with_total_df.withColumn("share", F.col("n_rows") / F.col("total_rows"))


def decode_hour_codes(df: DataFrame) -> DataFrame:
    """Return each distinct hour code with its row count and derived time features."""
    hour_code = F.col("hour")
    timestamp = hour_start(hour_code)
    return df.groupBy(hour_code).agg(
        F.count("*").alias("n_rows"),
        timestamp.alias("hour_start"),
        F.hour(timestamp).alias("hour_of_day"),
        weekday(timestamp).alias("day_of_week"),
        weekday(timestamp, monday_first=True).alias("day_of_week_iso"),
        unchecked_hour(hour_code).alias("hour_mod"),
    )


def profile_fields(impressions_df: DataFrame) -> DataFrame:
    """Profile each field's missing values, cardinality and mode, plus numeric summary statistics.

    All statistics are derived from a single row count grouped by field and value.
    """
    long_df = impressions_df.unpivot([], list(FIELDS), "column_name", "value")
    value, n_rows = F.col("value"), F.col("count")
    is_numeric = F.col("column_name").isin(*NUMERICS)
    is_non_empty = value != ""
    counts_df = long_df.groupBy("column_name", value).count()
    counts_df = counts_df.withColumn("number", F.when(is_numeric, number("value")))
    is_parseable = F.col("number").isNotNull()

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, n_rows).otherwise(0))

    profiles_df = counts_df.groupBy("column_name").agg(
        count_rows_where(value.isNull()).alias("n_null"),
        count_rows_where(value == "").alias("n_empty"),
        F.count_if(is_non_empty).alias("n_distinct"),
        F.min(F.when(is_non_empty, F.struct(-n_rows, value)))["value"].alias(
            "top_value"
        ),
        F.max(F.when(is_non_empty, n_rows).otherwise(0)).alias("top_rows"),
        count_rows_where(is_non_empty & ~is_parseable).alias("n_unreadable"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        F.try_divide(
            F.sum(F.col("number") * n_rows), count_rows_where(is_parseable)
        ).alias("mean_number"),
    )
    field_records = ({"column_name": name} for name in FIELDS)
    return (
        records_to_df(impressions_df.sparkSession, field_records, "column_name string")
        .join(profiles_df, "column_name", "left")
        .fillna(0, ["n_null", "n_empty", "n_distinct", "top_rows", "n_unreadable"])
        .withColumn("n_unreadable", F.when(is_numeric, F.col("n_unreadable")))
    )


def click_rate_by_level(impressions_df: DataFrame) -> DataFrame:
    """Compute the click rate of each categorical level and its lift over the overall rate."""
    labelled_df = filter_labelled(impressions_df)
    level_counts_df = (
        unpivot_categoricals(labelled_df, "label")
        .groupBy("column_name", "level")
        .agg(F.count("*").alias("n_rows"), F.sum("label").alias("clicks"))
    )
    ctr = F.col("clicks") / F.col("n_rows")
    overall_ctr = labelled_df.agg(F.avg("label")).scalar()
    return level_counts_df.select(
        "*", ctr.alias("ctr"), F.try_divide(ctr, overall_ctr).alias("lift")
    )


def click_rate_by_time(impressions_df: DataFrame) -> DataFrame:
    """Compute the click rate by weekday and hour, by each dimension alone, and overall."""
    # Aggregate first so that each distinct string is parsed once rather than once per row.
    counts_df = filter_labelled(impressions_df.groupBy("hour", "click").count())
    timestamp = hour_start(F.col("hour"))
    time_features_df = counts_df.select(
        weekday(timestamp).alias("day_of_week"),
        F.hour(timestamp).alias("hour_of_day"),
        "label",
        "count",
    )
    n_rows = F.sum("count")
    clicks = F.sum(F.col("count") * F.col("label"))
    return (
        time_features_df.where(F.col("hour_of_day").isNotNull())
        .cube("day_of_week", "hour_of_day")
        .agg(
            n_rows.alias("n_rows"),
            clicks.alias("clicks"),
            (clicks / n_rows).alias("ctr"),
        )
    )


def estimate_distinct_levels_by_day(impressions_df: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative cardinality of each categorical column.

    Only HyperLogLog sketches are shuffled. The cumulative estimate uses their running union.
    """
    dated_df = impressions_df.withColumn(
        "day", hour_code_to_date(F.col("hour"))
    ).dropna(subset="day")
    daily_df = (
        unpivot_categoricals(dated_df, "day")
        .groupBy("day", "column_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("level", _DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("column_name").orderBy("day")
    )
    return daily_df.select(
        "day",
        "column_name",
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("day_levels"),
        F.hll_sketch_estimate(cumulative_sketch).alias("total_levels"),
    )


def find_frequent_levels(
    impressions_df: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return every level with at least ``min_share`` of the rows, and none below half that share.

    Uses one frequent-items sketch per categorical column instead of counting every level. Each
    sketch is sized to keep the estimation error below a quarter of ``min_share``.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(20 / min_share)
    sketches_df = (
        unpivot_categoricals(impressions_df)
        .groupBy("column_name")
        .agg(
            F.expr(f"approx_top_k(level, {top_k}, {max_items_tracked})").alias("top"),
            F.count("*").alias("total_rows"),
        )
    )
    top_levels_df = sketches_df.select(
        "column_name", F.inline("top").alias("level", "est_rows"), "total_rows"
    )
    return top_levels_df.where(
        F.col("est_rows") >= 0.75 * min_share * F.col("total_rows")
    )


def compute_feature_drift(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Measure each feature's drift and count scoring rows with values unseen in training.

    The distance is total variation for categoricals and Kolmogorov-Smirnov for numerics.
    """
    feature_cols = [*CATEGORICALS, *NUMERICS]
    combined_df = training_df.select(
        *feature_cols, F.lit(True).alias("in_training")
    ).unionByName(scoring_df.select(*feature_cols, F.lit(False).alias("in_training")))
    count_aggs = [
        F.count_if("in_training").alias("old"),
        F.count_if(~F.col("in_training")).alias("new"),
    ]

    level_counts_df = (
        unpivot_categoricals(combined_df, "in_training")
        .groupBy("column_name", "level")
        .agg(*count_aggs)
    )
    share_diff = F.try_divide("old", row_count_subquery(training_df)) - F.try_divide(
        "new", row_count_subquery(scoring_df)
    )

    numeric_counts_df = (
        combined_df.unpivot("in_training", list(NUMERICS), "column_name", "value")
        .groupBy("column_name", number("value").alias("number"))
        .agg(*count_aggs)
        .dropna(subset="number")
    )
    cumulative_df = with_running_totals(
        numeric_counts_df, ["column_name"], [F.col("number")], ["old", "new"]
    )
    cdf_diff = F.try_divide("running_old", "total_old") - F.try_divide(
        "running_new", "total_new"
    )

    drift_df = _summarise_drift(
        level_counts_df, share_diff, F.sum("gap") / 2
    ).unionByName(_summarise_drift(cumulative_df, cdf_diff, F.max("gap")))
    feature_records = ({"column_name": name} for name in feature_cols)
    features_df = records_to_df(
        training_df.sparkSession, feature_records, "column_name string"
    )
    count_cols = ["train_rows", "scoring_rows", "unseen_rows"]
    return features_df.join(drift_df, "column_name", "left").fillna(0, count_cols)


def _summarise_drift(
    counts_df: DataFrame, diff: Column, distance_agg: Column
) -> DataFrame:
    return (
        counts_df.withColumn("gap", F.abs(diff))
        .groupBy("column_name")
        .agg(
            F.sum("old").alias("train_rows"),
            F.sum("new").alias("scoring_rows"),
            F.sum(F.when(F.col("old") == 0, F.col("new"))).alias("unseen_rows"),
            distance_agg.alias("distance"),
        )
    )
