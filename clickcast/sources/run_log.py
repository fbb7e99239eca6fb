"""The run log: one JSON record for each training run, with its tags, settings and metrics."""

import uuid
from collections.abc import Mapping
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from clickcast.schema import TABLE_SCHEMAS
from clickcast.sources.files import SharedPath
from clickcast.sources.tables import records_to_df

RUN_SCHEMA = TABLE_SCHEMAS["trial_runs"]


def record_run(spark: SparkSession, run: Mapping[str, Any], folder: str) -> None:
    """Log one run to a file named by its id. The write is atomic and idempotent."""
    filename = f"run-{quote(run['run_id'], safe='')}.json"
    (SharedPath(spark, folder) / filename).write_json(run, indent=None)


def append_runs(runs: DataFrame, folder: str) -> None:
    """Append runs in a unique subfolder to avoid conflicts with existing records or other writers."""
    runs.write.json(f"{folder}/append-{uuid.uuid4().hex}", ignoreNullFields=False)


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Read all logged runs, failing on malformed records. A missing log is treated as empty."""
    if not SharedPath(spark, folder).exists():
        return records_to_df(spark, [], RUN_SCHEMA)
    return spark.read.schema(RUN_SCHEMA).json(
        folder, mode="FAILFAST", recursiveFileLookup=True
    )


def read_log_or_export(spark: SparkSession, path: str) -> DataFrame:
    """Read runs from an existing run log or an experiment tracker's ``.parquet`` export."""
    location = SharedPath(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"There are no runs at {path}")
    if str(location).endswith(".parquet"):
        return spark.read.schema(RUN_SCHEMA).parquet(path)
    return read_runs(spark, path)
