"""Feature vector construction for prepared rows.

Categoricals are hashed (Weinberger et al., "Feature Hashing for Large Scale Multitask Learning",
2009), so there is no vocabulary to build, store or shuffle. Hashed and numeric features are
concatenated as plain arrays: ``VectorAssembler`` would attach name metadata for every slot to the
query plan, which takes megabytes at the usual number of bins and slows every downstream step.
"""

from pyspark.ml.feature import FeatureHasher, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.functions.codegen import without_whole_stage_codegen
from clickcast.functions.fields import quoted
from clickcast.settings import FeatureSpec


def with_hashed_features(prepared: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add the sparse vector of token counts as ``spec.hashed_column``, unless already present."""
    if spec.hashed_column in prepared.columns:
        return prepared
    hasher = FeatureHasher(
        inputCols=list(spec.categoricals),
        outputCol=spec.hashed_column,
        numFeatures=spec.hash_bins,
    )
    return hasher.transform(prepared)


def with_token_slot(
    df: DataFrame, token: Column, hash_bins: int, name: str
) -> DataFrame:
    """Add the slot (feature index) that ``token`` hashes to as column ``name``.

    Spark SQL's ``hash`` cannot be used here: it handles a string's trailing bytes differently.
    """
    hasher = HashingTF(inputCol="_token", outputCol="_vector", numFeatures=hash_bins)
    hashed = hasher.transform(df.withColumn("_token", F.array(token)))
    # Keep the slot non-nullable, or a join on it would infer a not-null filter that computes the
    # hash before any aggregation.
    slot = F.coalesce(sparse_slots("_vector")[0], F.lit(0))
    return hashed.select(*df.columns, slot.alias(name))


def sparse_slots(vector_col: str) -> Column:
    """Return the indices of a sparse vector, in ascending order."""
    return F.unwrap_udt(vector_col)["indices"]


def sparse_values(vector_col: str) -> Column:
    return F.unwrap_udt(vector_col)["values"]


def non_zero_entries(vector_col: str) -> tuple[Column, Column]:
    """Return the non-zero entries of a sparse or dense vector as ``slots`` and ``slot_values``."""
    values = sparse_values(vector_col)
    indices = F.coalesce(sparse_slots(vector_col), F.transform(values, lambda _, i: i))
    return (
        F.array_compact(
            F.zip_with(indices, values, lambda s, v: F.when(v != 0, s))
        ).alias("slots"),
        F.array_remove(values, 0.0).alias("slot_values"),
    )


def magnitude(name: str) -> Column:
    """Cast a prepared numeric or time feature to double, filling nulls with 0."""
    return F.expr(f"coalesce(double({quoted(name)}), 0D)")


def vector_columns(spec: FeatureSpec) -> tuple[Column, Column]:
    """Concatenate hashed and numeric features into ``slots`` and ``slot_values``, keeping zeros."""
    numeric_slots = without_whole_stage_codegen(F.lit(list(spec.magnitude_slots)))
    numeric_values = F.array(*map(magnitude, spec.magnitudes))
    return (
        F.concat(sparse_slots(spec.hashed_column), numeric_slots).alias("slots"),
        F.concat(sparse_values(spec.hashed_column), numeric_values).alias(
            "slot_values"
        ),
    )


def build_feature_vectors(
    prepared: DataFrame, spec: FeatureSpec, *keep: str
) -> DataFrame:
    """Return each row's non-zero slots and values.

    ``n_filled`` is the number of null numeric features that were filled with 0.
    """
    n_filled = sum((F.isnull(name).cast("int") for name in spec.magnitudes), F.lit(0))
    vectors = with_hashed_features(prepared, spec).select(
        *keep, *vector_columns(spec), n_filled.alias("n_filled")
    )
    values = F.col("slot_values")
    return vectors.select(
        *keep,
        F.lit(spec.size).alias("vector_size"),
        F.filter("slots", lambda _, i: values[i] != 0).alias("slots"),
        F.array_remove(values, 0.0).alias("slot_values"),
        "n_filled",
    )


def explode_vectors(vectors: DataFrame, *keep: str) -> DataFrame:
    """Explode vectors to one row per non-zero entry, with the ``keep`` columns, slot and value."""
    exploded = vectors.select(
        *keep, "slot_values", F.posexplode_outer("slots").alias("at", "slot")
    )
    entries = exploded.select(
        *keep, "slot", F.col("slot_values")[F.col("at")].alias("value")
    )
    # With a plain explode or comparison, Spark would infer a filter that recomputes the vector.
    return entries.where(~F.col("value").eqNullSafe(0))
