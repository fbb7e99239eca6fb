"""I/O for CSV files with headers: read plain or gzip logs, and write submissions and reports."""

from collections.abc import Collection
from pathlib import PurePosixPath
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcast.functions.csv_text import (
    CSV_TYPES,
    project_fields,
    find_field_indices,
    parse_header,
    classify_line,
    infer_type_index,
    split_fields,
    strip_bom,
)
from clickcast.functions.fields import quoted
from clickcast.operators.joins import size_aware_join
from clickcast.sources.files import SharedPath
from clickcast.sources.tables import spread
from clickcast.sources.workspace import materialize

# Use RFC 4180 quoting and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    infer_types: bool = False,
    required: Collection[str] = (),
) -> DataFrame:
    """Read a CSV file or directory, resolving each file's columns from its own header.

    Lines are validated as in staging: blank lines and repeated headers are skipped, and malformed
    lines are dropped (only staging quarantines them). Duplicate columns use the first occurrence.

    Column names are lowercased. All columns are strings unless ``infer_types`` is set, since
    inference turns long ids and codes like ``12e00045`` into numbers. Finding the headers takes
    an extra scan, so logs that are read repeatedly should be staged as Parquet.

    A column missing from some files is null in their rows. If it is ``required``, it is dropped
    entirely, so that the downstream job reports it as missing.
    """
    lines = _scan_lines(spark, path)
    headers = materialize(
        lines.where(F.col("part_start") == 0)
        .groupBy("file_path")
        .agg(F.min_by("line_text", "read_order").alias("header"))
        .withColumn("names", parse_header(F.col("header")))
    )
    column_names = _merge_header_names(headers, required)
    file_layouts = headers.select(
        "file_path",
        "header",
        F.array_size("names").alias("n_columns"),
        find_field_indices(F.col("names"), column_names).alias("places"),
    )
    row_bytes = (
        F.octet_length("file_path") + F.octet_length("header") + 4 * len(column_names)
    )
    joined = size_aware_join(
        spread(lines.select("file_path", "line_text")),
        file_layouts,
        ["file_path"],
        row_bytes,
    )
    valid_lines = joined.where(
        classify_line(*map(F.col, ("line_text", "header", "n_columns"))) == "sound"
    )
    df = valid_lines.withColumn("fields", split_fields(F.col("line_text"))).select(
        *project_fields(column_names)
    )
    return _with_inferred_types(df) if infer_types and column_names else df


def _merge_header_names(headers: DataFrame, required: Collection[str]) -> list[str]:
    """Return distinct column names in first-seen order, omitting required ones any file lacks."""
    n_files = headers.count()
    header_columns = headers.select(
        "file_path", F.posexplode(F.array_distinct("names")).alias("at", "name")
    )
    column_stats = header_columns.groupBy("name").agg(
        F.min(F.struct("file_path", "at")).alias("first"), F.count("*")
    )
    sorted_stats = sorted(
        column_stats.where(F.col("name") != "").collect(), key=lambda row: row.first
    )
    return [
        name
        for name, _, count in sorted_stats
        if count == n_files or name not in required
    ]


def _with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each column to the narrowest type that fits all its values."""

    def aggregate_type_stats(name: str) -> Column:
        n_digits = F.length(F.regexp_extract(quoted(name), "[1-9][0-9]*", 0))
        return F.struct(F.max(infer_type_index(name)), F.max(n_digits))

    def cast_column(name: str, type_index: int | None, precision: int | None) -> Column:
        data_type = "string" if type_index is None else CSV_TYPES[type_index]
        data_type = f"decimal({precision},0)" if data_type == "decimal" else data_type
        return F.col(quoted(name)).cast(data_type).alias(name)

    type_stats = df.agg(*map(aggregate_type_stats, df.columns)).first()
    return df.select(
        *(cast_column(name, *stats) for name, stats in zip(df.columns, type_stats))
    )


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("part_start"),
        F.monotonically_increasing_id().alias("read_order"),
        # Spark strips the BOM from line 1; strip it from repeated headers too so they still match.
        strip_bom(F.col("value")).alias("line_text"),
    )


def _relative_file_path(spark: SparkSession, path: str) -> Column:
    """Return each file's path relative to the input directory, or to a glob's base directory."""
    root = SharedPath(spark, path)
    while not root.is_folder():
        root = root.parent()
    depth = len(PurePosixPath(urlsplit(root.uri()).path).parts) - 1
    relative_path = F.regexp_replace(
        "file_path", rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{depth}}}/", ""
    )
    return F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines as (file_name, line_no, line_text), numbered from 1 in each file.

    ``file_name`` is relative to the input directory. Large uncompressed files are split across
    tasks, so line numbers are derived from the split's offset and the line's position within it.
    """
    split_keys = ["file_path", "part_start"]
    lines = materialize(_scan_lines(spark, path))
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("part_start")
    )
    line_offsets = materialize(
        lines.groupBy(*split_keys)
        .agg(F.count("*").alias("n_lines"), F.max("read_order").alias("last_read"))
        .select(*split_keys, (cumulative_lines - F.col("last_read")).alias("shift"))
    )
    return size_aware_join(
        lines, line_offsets, split_keys, F.octet_length("file_path")
    ).select(
        _relative_file_path(spark, path).alias("file_name"),
        (F.col("read_order") + F.col("shift")).alias("line_no"),
        "line_text",
    )


def write_csv(
    rows: DataFrame,
    folder: str,
    single_file: bool = False,
    order_by: str | None = None,
    partition_by: str | None = None,
) -> None:
    """Overwrite ``folder`` with CSV files that include headers, optionally sorted across files.

    ``single_file`` is for consumers that require one file. Rows are still computed in parallel,
    but a single task writes them. A failed write leaves the existing output intact.
    """
    if single_file:
        rows = rows.repartition(1)
        rows = rows.sortWithinPartitions(order_by) if order_by else rows
    elif order_by:
        rows = rows.orderBy(order_by)
    writer = rows.write.options(**_CSV_OPTIONS, lineSep="\n")
    with SharedPath(rows.sparkSession, folder).replacement() as target:
        writer.save(target, format="csv", partitionBy=partition_by)


def read_written_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read ``write_csv`` output losslessly, preserving embedded newlines and empty strings."""
    # Without a distinct nullValue, Spark also reads quoted empty strings as null.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        multiLine=True,
        lineSep="\n",
        nullValue="\0",
        pathGlobFilter="*.csv",
    )
    return reader.csv(folder)
