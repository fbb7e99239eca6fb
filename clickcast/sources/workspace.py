"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from clickcast.sources.files import SharedPath

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_MAX_TASK_ROWS_KEY = "spark.clickcast.maxTaskRows"
_setup_lock = threading.Lock()


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder that lasts as long
    as the process.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        active_dir = sc.getCheckpointDir()
        root = configured_dir or active_dir or _get_local_root(sc.master)
        if active_dir is None:
            sc.setCheckpointDir(root)
    return root


def _get_local_root(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="clickcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root, for output with no configured destination."""
    return f"{get_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a reliable checkpoint so that later actions see the same data."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block. Lost partitions are recomputed."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


def get_max_task_rows(spark: SparkSession) -> int:
    """The most rows of a staged table that one task takes: ``spark.clickcast.maxTaskRows``."""
    return int(spark.conf.get(_MAX_TASK_ROWS_KEY, str(2**19)))


@contextmanager
def staged(rows: DataFrame, partition_by: str | None = None) -> Iterator[DataFrame]:
    """Stage the DataFrame as a temporary Parquet table for repeated partial reads.

    No task reads more than ``get_max_task_rows`` rows, regardless of the compression ratio.
    """
    spark = rows.sparkSession
    max_rows = get_max_task_rows(spark)
    with SharedPath(spark, get_shared_root(spark)).temporary_child("staged") as folder:
        rows.write.option("maxRecordsPerFile", max_rows).parquet(
            folder, partitionBy=partition_by
        )
        staged_df = spark.read.schema(rows.schema).parquet(folder)
        if len(staged_df.inputFiles()) > 1 and staged_df.count() > max_rows:
            read_session = _create_file_per_task_session(
                spark, frozenset(spark.conf.getAll.items())
            )
            staged_df = read_session.read.schema(rows.schema).parquet(folder)
        yield staged_df


@lru_cache(maxsize=4)
def _create_file_per_task_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    """Create a session with the given settings that scans at most one file per task.

    File packing can only be configured per session, and the caller's session must not change.
    """
    session = spark.newSession()
    for key, value in settings - session.conf.getAll.items():
        is_custom_key = key == _MAX_TASK_ROWS_KEY or not key.startswith("spark.")
        if is_custom_key or session.conf.isModifiable(key):
            session.conf.set(key, value)
    max_partition_bytes = session.conf.get("spark.sql.files.maxPartitionBytes")
    session.conf.set("spark.sql.files.openCostInBytes", max_partition_bytes)
    return session


def check_writable(spark: SparkSession, folder: str) -> None:
    """Fail fast, rather than after hours of training, if executors cannot write to the folder."""
    with SharedPath(spark, folder).temporary_child("_write_check") as probe_path:
        try:
            spark.range(1, numPartitions=1).write.parquet(probe_path)
        except Exception as exc:
            raise OSError(f"Cannot write to {folder}") from exc
