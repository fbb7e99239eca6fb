"""Score impressions with click models."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import SparseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.functions.probabilities import sigmoid, undo_class_weighting
from clickcast.model import ClickModel, Weights, group_for_broadcast
from clickcast.operators.features import (
    magnitude,
    sparse_slots,
    sparse_values,
    with_hashed_features,
)
from clickcast.operators.joins import salted_join
from clickcast.operators.prepare import prepare_inputs
from clickcast.sources.workspace import materialize

_MODELS_PER_SCAN = 8
_PRODUCTS_COL = "_products"


def score(df: DataFrame, model: ClickModel, *keep_cols: str) -> DataFrame:
    """Score raw rows, returning ``keep_cols`` and the predicted probability as ``click``."""
    scored = with_margin(prepare_inputs(df, model.spec, *keep_cols), model)
    return scored.select(*keep_cols, _click_probability())


def _click_probability() -> Column:
    return sigmoid(F.col("margin")).alias("click")


def with_margin(
    prepared: DataFrame, model: ClickModel, output_col: str = "margin"
) -> DataFrame:
    """Add the model's margin (log odds) to preprocessed rows.

    Terms are summed in slot order, so identical feature vectors get exactly equal margins.
    """
    multiply = _multiply_map_side if model.weights.shippable else _multiply_by_join
    hashed = with_hashed_features(prepared, model.spec)
    hashed_contribution = F.aggregate(
        _PRODUCTS_COL, F.lit(0.0), lambda acc, product: acc + product
    )
    margin = (
        sum(numeric_contributions(model).values(), hashed_contribution)
        + model.intercept
    )
    return multiply(hashed, model).select(*hashed.columns, margin.alias(output_col))


def numeric_contributions(model: ClickModel) -> dict[str, Column]:
    """Return each numeric and time feature's contribution to the margin of a preprocessed row."""
    weights = model.weights.at(model.spec.magnitude_slots).tolist()
    return {
        name: magnitude(name) * weight
        for name, weight in zip(model.spec.magnitudes, weights, strict=True)
    }


def _multiply_map_side(hashed: DataFrame, model: ClickModel) -> DataFrame:
    """Multiply features by weights broadcast with the tasks, in the JVM and without a shuffle."""
    num_bins = model.spec.hash_bins
    weights = model.weights
    active_mask = (weights.slots < num_bins) & (weights.values != 0)
    transformer = ElementwiseProduct(
        scalingVec=SparseVector(
            num_bins, weights.slots[active_mask], weights.values[active_mask]
        ),
        inputCol=model.spec.hashed_column,
        outputCol="_weighted",
    )
    return transformer.transform(hashed).withColumn(
        _PRODUCTS_COL, sparse_values("_weighted")
    )


def _multiply_by_join(hashed: DataFrame, model: ClickModel) -> DataFrame:
    """Multiply features by weights too large to broadcast: join on slot, then regroup by row."""
    vector_col = model.spec.hashed_column
    indexed = materialize(hashed.withColumn("_row", F.monotonically_increasing_id()))
    pairs = F.arrays_zip(sparse_slots(vector_col), sparse_values(vector_col))
    entries = indexed.select("_row", F.inline(pairs).alias("slot", "value"))
    terms = F.collect_list(
        F.struct("slot", (F.col("value") * F.col("weight")).alias("product"))
    )
    products = (
        with_weights(entries, model.weights, {"slot": "weight"})
        .groupBy("_row")
        .agg(F.sort_array(terms)["product"].alias(_PRODUCTS_COL))
    )
    return indexed.join(products, "_row", "left")


def with_weights(
    df: DataFrame, weights: Weights, column_mapping: dict[str, str]
) -> DataFrame:
    """Look up weights by slot. ``column_mapping`` maps slot columns to output weight columns."""
    weights_df = weights.frame(df.sparkSession)
    joined = df
    for slot_col, weight_col in column_mapping.items():
        lookup = weights_df.toDF(slot_col, weight_col)
        if weights.shippable:
            joined = joined.join(F.broadcast(lookup), slot_col, "left")
        else:
            joined = salted_join(joined, lookup, [slot_col], probe=df)
    return joined.fillna(0.0, list(column_mapping.values()))


def compute_margins_by_model(
    df: DataFrame, models: Sequence[ClickModel], *keep_cols: str
) -> DataFrame:
    """Return ``keep_cols``, ``model_id`` and ``margin`` for each raw row and model.

    Models with the same preprocessing share a scan as long as their weights can be broadcast
    together. Those with the same hash size also share the feature hashing.
    """
    models_by_preprocessing: dict[tuple, list[ClickModel]] = {}
    for model in models:
        models_by_preprocessing.setdefault(model.spec.preparation, []).append(model)
    scans = [
        _score_in_single_scan(df, batch, keep_cols)
        for group in models_by_preprocessing.values()
        for batch in group_for_broadcast(
            zip(group, map(_count_broadcast_weights, group)), _MODELS_PER_SCAN
        )
    ]
    if not scans:
        return _with_null_scores(df, keep_cols, "margin").limit(0)
    return reduce(DataFrame.unionByName, scans)


def compute_mean_scores(df: DataFrame, models: Sequence[ClickModel]) -> DataFrame:
    """Compute each model's ``mean_score`` over raw rows. Empty input gives an empty result."""
    mean_score = F.avg(sigmoid(F.col("margin"))).alias("mean_score")
    return compute_margins_by_model(df, models).groupBy("model_id").agg(mean_score)


def _count_broadcast_weights(model: ClickModel) -> int:
    return len(model.weights.slots) if model.weights.shippable else 0


def _score_in_single_scan(
    df: DataFrame, models: Sequence[ClickModel], keep_cols: Sequence[str]
) -> DataFrame:
    scored = prepare_inputs(df, models[0].spec, *keep_cols)
    margin_structs = []
    for index, model in enumerate(models):
        scored = with_margin(scored, model, f"_margin_{index}")
        margin_structs.append(
            F.struct(model_id(model), F.col(f"_margin_{index}").alias("margin"))
        )
    return scored.select(*keep_cols, F.inline(F.array(*margin_structs)))


def model_id(model: ClickModel | None) -> Column:
    return F.lit(model and model.model_id).cast("bigint").alias("model_id")


def _with_null_scores(
    df: DataFrame, keep_cols: Sequence[str], output_col: str
) -> DataFrame:
    return df.select(
        *keep_cols, model_id(None), F.lit(None).cast("double").alias(output_col)
    )


def with_prediction(margins: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add the click probability and the predicted class."""
    with_probability = margins.withColumn("probability", sigmoid(F.col("margin")))
    return with_probability.withColumn(
        "prediction", (F.col("probability") > threshold).cast("int")
    )


def score_as_of_arrival(
    df: DataFrame, model_history: Sequence[ClickModel], *keep_cols: str
) -> DataFrame:
    """Score each row with the latest model as of its ``received_at``.

    ``model_history`` must be ordered oldest first. Each model's validity interval becomes a scan
    filter, so a row is hashed only once. Rows that predate the first model get a null
    ``model_id`` and ``click``.
    """
    received_at = F.col("received_at")
    start_times = [
        F.lit(model.saved_at.isoformat()).cast("timestamp_ntz")
        for model in model_history
    ]
    scored_dfs = [
        _with_null_scores(
            df.where(received_at < start_times[0]) if start_times else df,
            keep_cols,
            "click",
        )
    ]
    specs = {model.spec.preparation: model.spec for model in model_history}
    required_cols = dict.fromkeys([*keep_cols, "received_at"])
    prepared = {
        key: prepare_inputs(df, spec, *required_cols) for key, spec in specs.items()
    }
    for model, (start, end) in zip(
        model_history, pairwise([*start_times, None]), strict=True
    ):
        in_interval = (
            received_at >= start
            if end is None
            else (received_at >= start) & (received_at < end)
        )
        scored = with_margin(prepared[model.spec.preparation].where(in_interval), model)
        scored_dfs.append(
            scored.select(*keep_cols, model_id(model), _click_probability())
        )
    return reduce(DataFrame.unionByName, scored_dfs)


def expected_clicks(df: DataFrame, model: ClickModel, group_col: str) -> DataFrame:
    """Forecast clicks for each value of a categorical column, correcting for class weighting."""
    if not (model.train_pos and model.train_neg):
        raise ValueError(
            "The model's class counts are unknown; give them when it is loaded"
        )
    scored = with_margin(prepare_inputs(df, model.spec), model)
    scores = scored.select(group_col, sigmoid(F.col("margin")).alias("score"))
    click_rate = undo_class_weighting(F.col("score"), model.train_neg / model.train_pos)
    return scores.groupBy(group_col).agg(
        F.count("*").alias("n_rows"),
        F.avg("score").alias("mean_score"),
        F.sum(click_rate).alias("expected_clicks"),
        F.avg(click_rate).alias("expected_rate"),
    )
