"""Import models trained as standard MLlib pipelines."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler

from clickcast.model import ClickModel, LocalWeights
from clickcast.schema import TIME_FEATURES
from clickcast.settings import FeatureSpec, FitSettings

_EXPECTED_STAGE_TYPES = [FeatureHasher, VectorAssembler, LogisticRegressionModel]


def from_mllib(
    pipeline: PipelineModel, class_counts: tuple[int, int] | None = None
) -> ClickModel:
    """Convert a hasher, assembler and regression pipeline to a ClickModel with identical scores.

    The hasher's inputs must have been string columns. MLlib does not store class counts, so
    without ``class_counts`` the model can score rows but cannot forecast click rates.
    """
    if [type(stage) for stage in pipeline.stages] != _EXPECTED_STAGE_TYPES:
        raise ValueError(
            f"The stages must be {', '.join(stage.__name__ for stage in _EXPECTED_STAGE_TYPES)}"
        )
    hasher, assembler, lr_model = pipeline.stages
    hashed_col, *numeric_cols = assembler.getInputCols()
    spec = FeatureSpec(
        hash_bins=hasher.getNumFeatures(),
        categoricals=tuple(hasher.getInputCols()),
        numerics=tuple(name for name in numeric_cols if name not in TIME_FEATURES),
        time_features=tuple(name for name in numeric_cols if name in TIME_FEATURES),
    )
    if hashed_col != hasher.getOutputCol() or tuple(numeric_cols) != spec.magnitudes:
        raise ValueError(
            "The vector must hold the hashed block, the numerics and then the times"
        )
    weights = LocalWeights.from_dense(lr_model.coefficients.toArray())
    fit_settings = FitSettings(
        lr_model.getRegParam(),
        lr_model.getElasticNetParam(),
        lr_model.getMaxIter(),
        lr_model.getTol(),
    )
    return ClickModel(
        spec, fit_settings, lr_model.intercept, weights, *(class_counts or (None, None))
    )
