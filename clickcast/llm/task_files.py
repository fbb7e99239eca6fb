"""Streaming file I/O from within tasks, for formats that Spark has no reader or writer for."""

import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from clickcast.sources.files import SharedPath


def require_empty_folder(spark: SparkSession, path: str) -> SharedPath:
    folder = SharedPath(spark, path)
    if folder.names():
        raise FileExistsError(f"{folder} is not empty")
    return folder


def unique_file_name(prefix: str, suffix: str) -> str:
    """Generate a file name that is unique across task attempts.

    Each task returns the names of the files it wrote, and Spark keeps only one attempt's output.
    Readers use those names, so files orphaned by failed or speculative attempts are never read.
    """
    return f"{prefix}-{uuid.uuid4().hex}{suffix}"


def create(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None)


def open_seekable(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
