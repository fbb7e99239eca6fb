"""Parquet I/O for input tables and day-partitioned outputs."""

import math
from collections.abc import Iterable, Mapping
from datetime import date
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickcast.schema import TABLE_SCHEMAS
from clickcast.sources.files import SharedPath

# Spark's minimum file split size, and the smaller input size that already justifies a task.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_TASK_BYTES = 2**18

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a known table from a Parquet file or folder using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a known table as a stream that picks up new files in its folder."""
    path = table_path(data_dir, name)
    location = SharedPath(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"There is no table at {path}")
    if not location.is_folder():
        # The file source requires a directory or glob, so match a single file with a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan if its input splits would leave most cores idle.

    Use this when per-row work costs more than a shuffle and the input is an unsplittable gzip
    file or a table too small to split. Other inputs are returned unchanged.
    """
    spark = rows.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    files = rows.inputFiles()
    if 2 * len(files) > parallelism:
        return rows
    file_sizes = {uri: SharedPath.from_uri(spark, uri).size() for uri in files}
    n_splits = sum(
        1 if uri.endswith(".gz") else math.ceil(size / _MIN_SPLIT_BYTES)
        for uri, size in file_sizes.items()
    )
    n_partitions = min(parallelism, sum(file_sizes.values()) // _MIN_TASK_BYTES)
    if n_partitions < 2 * max(n_splits, 1):
        return rows
    # Scan order is stable across retries, so hash by row id to avoid the round-robin sort.
    return rows.repartition(n_partitions, F.monotonically_increasing_id())


def records_to_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as job metrics, ignoring keys not in the schema."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None, rebalance: bool = False
) -> None:
    """Overwrite the table at ``path``, replacing it only after the write completes.

    Each task writes one file per partition value it holds. For unclustered data, ``rebalance``
    adds a shuffle to produce fewer, evenly sized files.
    """
    if rebalance:
        rows = rows.hint("rebalance", *filter(None, [partition_by]))
    with SharedPath(rows.sparkSession, path).replacement() as staging_path:
        rows.write.parquet(staging_path, partitionBy=partition_by)


def replace_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a job's stored table, or return an empty DataFrame if it does not exist yet."""
    if not SharedPath(spark, path).exists():
        return records_to_df(spark, [], schema)
    return _select_in_schema_order(spark.read.schema(schema).parquet(path), schema)


def read_day_partitions(
    spark: SparkSession, path: str, schema: str, days: Iterable[date | None]
) -> DataFrame:
    """Read the given day partitions without listing files in other partitions."""
    partition_names = {f"day={day or _NULL_PARTITION}" for day in days}
    folders = [
        f"{path}/{name}"
        for name in SharedPath(spark, path).names()
        if name in partition_names
    ]
    if not folders:
        return records_to_df(spark, [], schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return _select_in_schema_order(reader.parquet(*folders), schema)


def _select_in_schema_order(rows: DataFrame, schema: str) -> DataFrame:
    return rows.select(*StructType.fromDDL(schema).names)


def collect_distinct_days(rows: DataFrame) -> list[date | None]:
    """Return the distinct ``day`` values. Dates have low cardinality, so collecting is safe."""
    return [row.day for row in rows.select("day").distinct().collect()]
