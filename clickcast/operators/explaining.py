"""Explainability for hashed models: feature contributions and training-serving skew."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.functions.codegen import without_whole_stage_codegen
from clickcast.functions.fields import level, number, text, token
from clickcast.functions.hour_codes import hour_start, weekday
from clickcast.functions.probabilities import sigmoid
from clickcast.model import ClickModel
from clickcast.operators.features import with_token_slot
from clickcast.operators.prepare import has_column, count_levels, prepare_inputs
from clickcast.operators.scoring import numeric_contributions, with_margin, with_weights
from clickcast.sources.tables import records_to_df
from clickcast.sources.workspace import materialize


def get_top_contributions(
    df: DataFrame, model: ClickModel, top_n: int = 3
) -> DataFrame:
    """Return each row's ``top_n`` features by absolute contribution to its margin."""
    spec = model.spec
    features = prepare_inputs(df, spec, "id")
    for name in spec.categoricals:
        token_col = token(F.lit(name), F.col(name))
        features = with_token_slot(features, token_col, spec.hash_bins, f"{name}_slot")
    weighted = with_weights(
        features.drop(*spec.categoricals).withColumn(
            "id", without_whole_stage_codegen(F.col("id"))
        ),
        model.weights,
        {f"{name}_slot": name for name in spec.categoricals},
    )
    contributions = {
        name: F.col(name) for name in spec.categoricals
    } | numeric_contributions(model)
    entries = (
        F.struct(
            -F.abs(term), F.lit(name).alias("column_name"), term.alias("contribution")
        )
        for name, term in contributions.items()
    )
    top_entries = F.slice(F.sort_array(F.array(*entries)), 1, top_n)
    return weighted.select("id", F.posexplode(top_entries).alias("at", "entry")).select(
        "id",
        (F.col("at") + 1).alias("place"),
        "entry.column_name",
        # Adding 0 normalises -0.0 (a negative weight times 0) to 0.0.
        (F.col("entry.contribution") + 0.0).alias("contribution"),
    )


def get_top_weighted_categories(
    impressions: DataFrame, model: ClickModel, top_n: int = 20
) -> DataFrame:
    """Return each categorical's top levels by absolute weight, with the level count of each slot.

    Hashing is not reversible, so the levels in ``impressions`` are rehashed and joined on slot.
    """
    token_col = token(F.col("column_name"), F.col("level"))
    slots = with_token_slot(
        count_levels(impressions), token_col, model.spec.hash_bins, "slot"
    )
    weighted = with_weights(slots, model.weights, {"slot": "weight"})
    weighted = materialize(weighted.where(F.col("weight") != 0))
    rank_window = Window.partitionBy("column_name").orderBy(
        F.abs("weight").desc(), "level"
    )
    # Spark pushes the row_number limit down to each task, before the window's shuffle.
    ranked = weighted.withColumn("place", F.row_number().over(rank_window))
    top_levels = ranked.where(F.col("place") <= top_n)
    tokens_per_slot = weighted.groupBy("slot").agg(F.count("*").alias("slot_tokens"))
    return tokens_per_slot.join(F.broadcast(top_levels), "slot").select(
        "column_name", "place", "level", "slot", "weight", "n_rows", "slot_tokens"
    )


# Categorical columns that hold numeric codes and are easily mistaken for numeric features.
_CODE_COLUMNS = ("c1", "banner_pos", "device_type", "device_conn_type")


@dataclass(frozen=True)
class ServingSkew:
    """Ways in which preprocessing at serving time can differ from training."""

    numeric_codes: bool = False
    monday_first: bool = False
    no_fill: bool = False

    def categorical(self, name: str, raw_col: str) -> Column:
        """Return the hasher input for a categorical column under this skew.

        The hasher puts a numeric value in the slot of its column name, and skips nulls.
        """
        if self.numeric_codes and name in _CODE_COLUMNS:
            return number(raw_col)
        return F.nullif(raw_col, F.lit("")) if self.no_fill else level(raw_col)


SERVING_SKEWS = {
    "monday_first": ServingSkew(monday_first=True),
    "numeric_codes": ServingSkew(numeric_codes=True),
    "no_fill": ServingSkew(no_fill=True),
    "all": ServingSkew(numeric_codes=True, monday_first=True, no_fill=True),
}


def measure_serving_skew(df: DataFrame, model: ClickModel) -> DataFrame:
    """Measure the score shift caused by each training-serving skew variant, in a single scan."""
    spec = model.spec
    input_day = (
        [F.col("day_of_week").try_cast("int")] if has_column(df, "day_of_week") else []
    )
    iso_day = without_whole_stage_codegen(
        F.coalesce(*input_day, weekday(hour_start(text("hour")), monday_first=True))
    )
    raw_cols = [text(name).alias(f"raw_{name}") for name in spec.categoricals]
    scored = with_margin(
        prepare_inputs(df, spec, iso_day.alias("iso_day"), *raw_cols), model, "intended"
    )
    scored = scored.withColumn("trained_day", F.col("day_of_week"))
    for variant, skew in SERVING_SKEWS.items():
        inputs = {
            name: skew.categorical(name, f"raw_{name}") for name in spec.categoricals
        }
        inputs["day_of_week"] = F.col("iso_day" if skew.monday_first else "trained_day")
        scored = with_margin(
            scored.drop(spec.hashed_column).withColumns(inputs), model, variant
        )
    expected = sigmoid(F.col("intended"))
    actual = sigmoid(F.col("margin"))
    shift = F.abs(actual - expected)
    shift_stats = (
        scored.unpivot("intended", list(SERVING_SKEWS), "variant", "margin")
        .groupBy("variant")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(shift).alias("mean_shift"),
            F.max(shift).alias("max_shift"),
            F.count_if((actual > 0.5) != (expected > 0.5)).alias("flipped_rows"),
        )
    )
    variant_records = ({"variant": name} for name in SERVING_SKEWS)
    variants = records_to_df(df.sparkSession, variant_records, "variant string")
    return variants.join(shift_stats, "variant", "left").fillna(
        0, ["n_rows", "flipped_rows"]
    )
