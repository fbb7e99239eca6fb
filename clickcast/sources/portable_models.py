"""Export click models as Spark ML pipelines of built-in stages, usable from any Spark job."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.linalg import DenseVector
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import SparkSession

from clickcast.functions.fields import category_sql, number_sql, quoted, text_sql
from clickcast.functions.hour_codes import hour_start_sql
from clickcast.model import ClickModel
from clickcast.settings import FeatureSpec
from clickcast.sources.files import SharedPath

# Add any missing time columns to the input as nulls. The optimizer removes the empty join.
_WITH_TIME_COLUMNS = """__THIS__ NATURAL LEFT JOIN (
    SELECT string(NULL) AS hour, int(NULL) AS hour_of_day, int(NULL) AS day_of_week WHERE false)"""


def build_feature_pipeline(spec: FeatureSpec) -> PipelineModel:
    """Build a pipeline that transforms raw impressions into the ``features`` vector.

    It needs no fitting. Its ``stages`` can also precede any other estimator in a ``Pipeline``.
    """
    hasher = FeatureHasher(
        inputCols=list(spec.categoricals),
        outputCol="hashed",
        numFeatures=spec.hash_bins,
    )
    assembler = VectorAssembler(
        inputCols=["hashed", *spec.magnitudes], outputCol="features"
    )
    return PipelineModel(
        [SQLTransformer(statement=_build_preprocessing_sql(spec)), hasher, assembler]
    )


def build_scoring_pipeline(model: ClickModel) -> PipelineModel:
    """Build the feature stages plus a regression that adds ``probability`` and ``prediction``."""
    weights = DenseVector(model.weights.at(range(model.spec.size)))
    # MLlib has no public API for building a model from known weights, so call the JVM constructor.
    java_model = JavaWrapper._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel",
        f"LogisticRegression_{uuid.uuid4().hex[:12]}",
        weights,
        float(model.intercept),
    )
    return PipelineModel(
        [
            *build_feature_pipeline(model.spec).stages,
            LogisticRegressionModel(java_model),
        ]
    )


def save_pipeline(spark: SparkSession, pipeline: PipelineModel, folder: str) -> None:
    """Save the pipeline, replacing the folder only after the write completes."""
    target = SharedPath(spark, folder)
    if not (target / "stages").exists():
        target.check_replaceable()
    with target.next_version() as staging_path:
        pipeline.save(str(staging_path))


def _build_preprocessing_sql(spec: FeatureSpec) -> str:
    """Build SQL that preprocesses the feature columns and passes other columns through."""
    hour_ts = hour_start_sql(text_sql("hour"))
    time_exprs = {
        "hour_of_day": f"hour({hour_ts})",
        "day_of_week": (
            f"weekday({hour_ts}) + 1" if spec.monday_first else f"dayofweek({hour_ts})"
        ),
    }
    numeric_exprs = {name: number_sql(name) for name in spec.numerics}
    numeric_exprs |= {
        name: f"try_cast({name} AS int), {time_exprs[name]}"
        for name in spec.time_features
    }
    feature_exprs = {name: category_sql(name) for name in spec.categoricals}
    for name, coalesce_args in numeric_exprs.items():
        fallback = f"raise_error('Cannot read {name}')" if spec.strict else "0"
        feature_exprs[name] = f"double(coalesce({coalesce_args}, {fallback}))"
    select_list = ",\n    ".join(
        f"{expr} AS {quoted(name)}" for name, expr in feature_exprs.items()
    )
    replaced_cols = ", ".join(map(quoted, feature_exprs))
    return f"SELECT * EXCEPT ({replaced_cols}),\n    {select_list}\nFROM {_WITH_TIME_COLUMNS}"
