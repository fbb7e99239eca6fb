"""Small-file I/O and directory listings on any file system configured for the Spark session."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession


class SharedPath:
    """A path on a Hadoop-compatible file system, such as HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    def from_uri(cls, spark: SparkSession, uri: str) -> "SharedPath":
        """Create a path from a percent-encoded URI, as Spark reports for input files."""
        return cls(spark, unquote(uri))

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, percent-encoded like Spark's input file paths."""
        return self._files.makeQualified(self._path).toUri().toString()

    def parent(self) -> "SharedPath":
        return SharedPath(
            self._spark, self._files.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def size(self) -> int:
        return self._files.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        entries = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in entries if not _is_hidden(name))

    def first_file_name(self) -> str | None:
        """Return the first data file name found at or under this path, without a full listing."""
        file_iterator = self._files.listFiles(self._path, True)
        while file_iterator.hasNext():
            name = file_iterator.next().getPath().getName()
            if not _is_hidden(name):
                return name
        return None

    def check_replaceable(self) -> None:
        """Raise unless the path is unused or holds Spark output, to avoid moving unrelated data."""
        if (self / "_SUCCESS").exists():
            return
        if any(
            not name.startswith("part-") and "=" not in name for name in self.names()
        ):
            raise FileExistsError(
                f"Will not replace {self}: it is not an earlier job's output"
            )

    def read_json(self) -> Any:
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: Any, indent: int | None = 2) -> None:
        """Write JSON to a hidden temporary file, then rename it to prevent partial reads."""
        if self.exists():
            raise FileExistsError(f"{self} exists already")
        temp_path = self._sibling(f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(json.dumps(content, indent=indent, allow_nan=False).encode())
        finally:
            stream.close()
        temp_path._move_to(self)

    @contextmanager
    def next_version(self) -> Iterator["SharedPath"]:
        """Yield a staging directory that replaces this path if the block succeeds.

        The previous contents are archived in the sibling ``.<name>.versions`` directory. If the
        job crashes between the two renames, ``current_version`` falls back to that archive.
        """
        versions_dir = self._versions()
        staging_dir = self._sibling(f"{self._path.getName()}.draft-{uuid.uuid4().hex}")
        try:
            yield staging_dir
            if self.exists():
                self._files.mkdirs(versions_dir._path)
                self._move_to(
                    versions_dir
                    / f"{max(map(int, versions_dir.names()), default=0) + 1:08d}"
                )
            staging_dir._move_to(self)
        finally:
            self._files.delete(staging_dir._path, True)

    @contextmanager
    def replacement(self) -> Iterator[str]:
        """Yield the write location for output that will replace this path.

        A new path is written directly, since renaming on an object store requires a copy. Existing
        output stays in place until the write completes, and is then archived by ``next_version``.
        """
        self.check_replaceable()
        with self.next_version() if self.exists() else nullcontext(self) as target:
            yield str(target)

    def current_version(self) -> "SharedPath":
        archived_versions = [] if self.exists() else self._versions().names()
        return self._versions() / archived_versions[-1] if archived_versions else self

    def _versions(self) -> "SharedPath":
        return self._sibling(f".{self._path.getName()}.versions")

    def _sibling(self, name: str) -> "SharedPath":
        return self.parent() / name

    def _move_to(self, target: "SharedPath") -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not write {target}")

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Yield a unique temporary subdirectory path and delete it on exit."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield str(temp_dir)
        finally:
            self._files.delete(temp_dir._path, True)


class Journal:
    """A small state store backed by versioned JSON files; the latest holds the current state."""

    def __init__(self, directory: SharedPath):
        self._folder = directory
        entries = [name for name in directory.names() if name.endswith(".json")]
        self.version = int(entries[-1].removesuffix(".json")) if entries else 0
        self.state: dict[str, Any] = (
            (directory / entries[-1]).read_json() if entries else {}
        )

    def commit(self, state: dict[str, Any]) -> None:
        """Commit ``state`` as the next version; raise if another writer committed it first."""
        (self._folder / f"{self.version + 1:08d}.json").write_json(state)
        self.version, self.state = self.version + 1, state


def _is_hidden(name: str) -> bool:
    return name.startswith((".", "_"))
