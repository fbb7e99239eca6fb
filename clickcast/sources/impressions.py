"""Locate and read the impression logs in a data directory, as Parquet or CSV with headers."""

from pyspark.sql import DataFrame, SparkSession

from clickcast.schema import REQUIRED_FIELDS
from clickcast.sources.csv_files import read_csv
from clickcast.sources.files import SharedPath
from clickcast.sources.tables import spread

_TRAINING_NAMES = ("impressions", "train")
_SCORING_NAMES = ("scoring_impressions", "test")
_SUFFIXES = (".parquet", ".gz", ".csv.gz", ".csv", "")


def read_training_log(
    spark: SparkSession, data_dir: str, light_work: bool = False
) -> DataFrame:
    """Read the labelled log, named ``impressions`` or ``train``, from ``data_dir``."""
    return read_impressions(
        spark, _find_log_path(spark, data_dir, _TRAINING_NAMES), light_work
    )


def read_scoring_log(
    spark: SparkSession, data_dir: str, light_work: bool = False
) -> DataFrame:
    """Read the unlabelled log, named ``scoring_impressions`` or ``test``, from ``data_dir``."""
    return read_impressions(
        spark, _find_log_path(spark, data_dir, _SCORING_NAMES), light_work
    )


def read_impressions(
    spark: SparkSession, path: str, light_work: bool = False
) -> DataFrame:
    """Read a Parquet table or CSV log without enforcing a schema.

    Non-splittable input is repartitioned across the available cores. Set ``light_work`` to skip
    this for Parquet input when downstream processing is cheap.
    """
    location = SharedPath(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"There is no impression log at {path}")
    names = (str(location), location.first_file_name() or "")
    if not any(name.endswith(".parquet") for name in names):
        return read_csv(spark, path, required=REQUIRED_FIELDS)
    df = spark.read.parquet(path)
    return df if light_work else spread(df)


def _find_log_path(
    spark: SparkSession, data_dir: str, base_names: tuple[str, ...]
) -> str:
    candidates = [name + suffix for name in base_names for suffix in _SUFFIXES]
    for candidate in candidates:
        if SharedPath(spark, f"{data_dir}/{candidate}").exists():
            return f"{data_dir}/{candidate}"
    raise FileNotFoundError(f"{data_dir} holds none of: {', '.join(candidates)}")
