"""Model persistence in self-contained folders, and the model registry."""

import re
from dataclasses import asdict, replace
from datetime import UTC, datetime
from functools import reduce

import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clickcast.model import (
    WEIGHTS_SCHEMA,
    ClickModel,
    LocalWeights,
    TableWeights,
    collect_if_broadcastable,
)
from clickcast.schema import TABLE_SCHEMAS
from clickcast.settings import FeatureSpec, FitSettings
from clickcast.sources.files import SharedPath
from clickcast.sources.mllib_models import from_mllib
from clickcast.sources.tables import read_stored, read_table, table_path

# The leading underscore makes Parquet readers ignore this file.
_METADATA_FILE = "_model.json"
_SCALAR_FIELDS = (
    "intercept",
    "train_pos",
    "train_neg",
    "model_id",
    "origin",
    "base_model_id",
    "objective",
)
_MODEL_FOLDER_PATTERN = re.compile(r"model_-?[0-9]+")

# Approximate limit on in-memory weights across all models (400 MB).
_MAX_IN_MEMORY_WEIGHTS = 2**25


class ModelNotFoundError(FileNotFoundError):
    """Raised when no model is available for scoring."""


def save_model(spark: SparkSession, model: ClickModel, folder: str) -> None:
    """Overwrite the folder with the model's non-zero weights and metadata.

    The new model is fully written before it replaces the old one, so a failed save leaves the
    previous model loadable.
    """
    if not isinstance(model, ClickModel):
        raise TypeError(f"Only a ClickModel can be saved, not a {type(model).__name__}")
    weights_df = model.weights.frame(spark).where(F.col("weight") != 0)
    metadata = {
        "features": asdict(model.spec),
        "fit": asdict(model.fit),
        "saved_at": model.saved_at and model.saved_at.isoformat(),
        **{name: getattr(model, name) for name in _SCALAR_FIELDS},
    }
    target = SharedPath(spark, folder)
    target.check_replaceable()
    with target.next_version() as staging_path:
        (
            weights_df.coalesce(1) if model.weights.shippable else weights_df
        ).write.parquet(str(staging_path))
        (staging_path / _METADATA_FILE).write_json(metadata)


def has_model(spark: SparkSession, folder: str) -> bool:
    return SharedPath(spark, f"{folder}/{_METADATA_FILE}").exists()


def load_model(
    spark: SparkSession, folder: str, class_counts: tuple[int, int] | None = None
) -> ClickModel:
    """Load a model written by ``save_model``, or an equivalent saved MLlib pipeline.

    ``class_counts`` supplies the positive and negative training counts for an MLlib pipeline.
    """
    folder = str(SharedPath(spark, folder).current_version())
    if not has_model(spark, folder):
        if SharedPath(spark, f"{folder}/stages").exists():
            return from_mllib(PipelineModel.load(folder), class_counts)
        raise ModelNotFoundError(
            f"There is no saved model in {folder}; train one first"
        )
    return _prefetch_weights([_load_model_metadata(spark, folder)])[0]


def _load_model_metadata(spark: SparkSession, folder: str) -> ClickModel:
    """Build a model from its saved metadata, with lazily loaded weights."""
    metadata = SharedPath(spark, f"{folder}/{_METADATA_FILE}").read_json()
    features = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in metadata["features"].items()
    }
    return ClickModel(
        spec=FeatureSpec(**features),
        fit=FitSettings(**metadata["fit"]),
        weights=TableWeights(spark.read.schema(WEIGHTS_SCHEMA).parquet(folder)),
        saved_at=metadata["saved_at"] and datetime.fromisoformat(metadata["saved_at"]),
        **{name: metadata[name] for name in _SCALAR_FIELDS if name in metadata},
    )


class ModelRegistry:
    """Registry of the models available to the scoring, evaluation and refit jobs.

    Existing models come from two input tables: a small metadata table and their non-zero weights.
    New models are saved under ``folder``, each in its own immutable, self-contained subfolder.
    """

    def __init__(
        self,
        saved_models: DataFrame,
        model_weights: DataFrame,
        folder: str | None = None,
    ):
        self._spark = saved_models.sparkSession
        self._saved_models = saved_models
        self._model_weights = model_weights
        self._folder = folder

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, folder: str | None = None
    ) -> "ModelRegistry":
        """Open the registry. The two tables in ``data_dir`` are optional if ``folder`` is set."""

        def load_table(name: str) -> DataFrame:
            if folder is None:
                return read_table(spark, data_dir, name)
            return read_stored(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])

        return cls(load_table("saved_models"), load_table("model_weights"), folder)

    def latest(self) -> ClickModel:
        """Return the most recently saved model, breaking ties by highest id."""
        candidates = self._listed(
            self._saved_models.orderBy(F.desc("saved_at"), F.desc("model_id")).limit(1)
        )
        if not candidates:
            raise ModelNotFoundError("The model registry is empty; train a model first")
        return _prefetch_weights(candidates[-1:])[0]

    def history(self) -> list[ClickModel]:
        """Return all models, oldest first."""
        return _prefetch_weights(self._listed(self._saved_models))

    def add(self, model: ClickModel) -> ClickModel:
        """Register a model as the latest under the next id, and return the registered copy."""
        if self._folder is None:
            raise ValueError("The registry has no folder to add models to")
        existing = self._listed(self._saved_models)
        now = datetime.now(UTC).replace(tzinfo=None)
        registered = replace(
            model,
            model_id=max((other.model_id for other in existing), default=0) + 1,
            saved_at=max([now, *(other.saved_at for other in existing)]),
        )
        save_model(self._spark, registered, _model_folder(self._folder, registered))
        return registered

    def export(self, output_dir: str, only_missing: bool = False) -> list[str]:
        """Save every model to a self-contained folder named by its id, and return the folders.

        ``output_dir`` can then be used as a registry folder without the two input tables.
        """
        models_by_folder = {
            _model_folder(output_dir, model): model for model in self.history()
        }
        for folder, model in models_by_folder.items():
            if not (only_missing and has_model(self._spark, folder)):
                save_model(self._spark, model, folder)
        return list(models_by_folder)

    def _listed(self, metadata_df: DataFrame) -> list[ClickModel]:
        """List models in ``metadata_df`` and the registry folder, oldest first, with lazy weights."""
        names = SharedPath(self._spark, self._folder).names() if self._folder else []
        folders = (
            f"{self._folder}/{name}"
            for name in names
            if _MODEL_FOLDER_PATTERN.fullmatch(name)
        )
        stored = (_load_model_metadata(self._spark, folder) for folder in folders)
        by_id = {
            model.model_id: model
            for model in (*map(self._given, metadata_df.collect()), *stored)
        }
        return sorted(
            by_id.values(), key=lambda model: (model.saved_at, model.model_id)
        )

    def _given(self, row: Row) -> ClickModel:
        """Build a model from a ``saved_models`` row, dropping weights with out-of-range slots."""
        spec = FeatureSpec(row.hash_bins)
        predicate = f"model_id = {row.model_id} AND slot BETWEEN 0 AND {spec.size - 1}"
        return ClickModel(
            spec=spec,
            fit=FitSettings(row.reg_param, row.elastic_net_param, row.max_iter),
            intercept=row.intercept,
            weights=TableWeights(
                self._model_weights.where(predicate).select("slot", "weight")
            ),
            train_pos=row.train_pos,
            train_neg=row.train_neg,
            model_id=row.model_id,
            saved_at=row.saved_at,
        )


def _model_folder(parent: str, model: ClickModel) -> str:
    return f"{parent}/model_{model.model_id}"


def _prefetch_weights(
    models: list[ClickModel], weight_budget: int = _MAX_IN_MEMORY_WEIGHTS
) -> list[ClickModel]:
    """Load weights into memory for each model that is small enough to broadcast.

    Small models are collected together. Once ``weight_budget`` is exhausted, the remaining models
    keep their table-backed weights.
    """
    if not models or weight_budget <= 0:
        return models
    indexed_dfs = (
        model.weights.table.withColumn("at", F.lit(i)) for i, model in enumerate(models)
    )
    if (
        table := collect_if_broadcastable(reduce(DataFrame.union, indexed_dfs))
    ) is not None:
        weight_tables = (table.filter(pc.field("at") == i) for i in range(len(models)))
        return [
            replace(m, weights=LocalWeights.from_arrow(w))
            for m, w in zip(models, weight_tables)
        ]
    if len(models) == 1:
        return models
    first_half = _prefetch_weights(models[: len(models) // 2], weight_budget)
    n_loaded = sum(
        len(model.weights.slots) for model in first_half if model.weights.shippable
    )
    return first_half + _prefetch_weights(
        models[len(first_half) :], weight_budget - n_loaded
    )
