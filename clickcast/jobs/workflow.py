"""The main workflow for a data directory: train and save a model, score with it, and refit it."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from clickcast.jobs.feedback import RefitResult, refit
from clickcast.jobs.scoring import timestamped_folder, write_submission
from clickcast.jobs.training import TrainingResult, train
from clickcast.settings import TrainingConfig
from clickcast.sources.files import SharedPath
from clickcast.sources.impressions import read_scoring_log, read_training_log
from clickcast.sources.models import ModelRegistry, load_model, save_model
from clickcast.sources.tables import read_table
from clickcast.sources.workspace import check_writable


@dataclass(frozen=True)
class Workflow:
    """Workflow steps that share only saved models, so each can run in a separate process."""

    spark: SparkSession
    data_dir: str
    output_dir: str

    @property
    def model_dir(self) -> str:
        return f"{self.output_dir}/model"

    @property
    def registry_dir(self) -> str:
        """The default model registry directory."""
        return f"{self.output_dir}/models"

    def train(
        self, config: TrainingConfig, registry: ModelRegistry | None = None
    ) -> tuple[TrainingResult, int]:
        """Train a model, overwrite the saved one, and register it if a registry is given.

        Returns the training result and the unlabelled row count.
        """
        check_writable(self.spark, self.output_dir)
        SharedPath(self.spark, self.model_dir).check_replaceable()
        result, n_unlabelled = train(
            read_training_log(self.spark, self.data_dir), config
        )
        save_model(self.spark, result.fit.model, self.model_dir)
        if registry:
            registry.add(result.fit.model)
        return result, n_unlabelled

    def refit(self, registry: ModelRegistry) -> RefitResult:
        """Continue training the latest registered model on click reports; register the result."""
        result = refit(
            registry.latest(),
            read_training_log(self.spark, self.data_dir),
            read_scoring_log(self.spark, self.data_dir),
            read_table(self.spark, self.data_dir, "click_reports"),
            f"{self.output_dir}/progress",
        )
        registry.add(result.fit.model)
        return result

    def score_with_latest(self, registry: ModelRegistry) -> str:
        """Score with the latest registered model, writing to a directory named after its id."""
        model = registry.latest()
        submission_dir = f"{self.output_dir}/submissions/model_{model.model_id}"
        write_submission(
            read_scoring_log(self.spark, self.data_dir), model, submission_dir
        )
        return submission_dir

    def score(self, single_file: bool = False) -> str:
        """Score with the saved model and return the submission directory."""
        model = load_model(self.spark, self.model_dir)
        submission_dir = timestamped_folder(self.output_dir)
        write_submission(
            read_scoring_log(self.spark, self.data_dir),
            model,
            submission_dir,
            single_file,
        )
        return submission_dir
