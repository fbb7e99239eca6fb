"""Batches of feature vectors as flat NumPy arrays, for vectorized computation within tasks."""

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.functions.fields import quoted
from clickcast.sources.workspace import cached, get_max_task_rows

# Every task of an iterative fit returns a full gradient, so the overhead of small tasks outweighs
# the extra parallelism. The largest tasks hold about 150 MB of vectors.
MIN_ROWS_PER_TASK = 2**15

# Filling this many cells of a lookup table costs less than one binary search.
_CELLS_PER_SEARCH = 16

PACKED_SCHEMA = "labels binary, lengths binary, slots binary, `values` binary"
_CODEC = "zstd"
_TAKEN = "_taken"


class SparseBlock(NamedTuple):
    """Labelled sparse rows stored contiguously; ``lengths`` holds the entry count of each row."""

    labels: np.ndarray
    lengths: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def from_batch(cls, batch: pa.RecordBatch) -> "SparseBlock":
        """Build a block from the ``label``, ``slots`` and ``slot_values`` columns."""
        slots = batch["slots"]
        values = batch["slot_values"]
        return cls(
            batch["label"].to_numpy().astype(np.float64),
            slots.value_lengths().to_numpy(),
            slots.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    def pack(self) -> pa.RecordBatch:
        """Serialize the block to one ``PACKED_SCHEMA`` row, compressing its slots and values."""
        compressed = (
            pa.compress(part, _CODEC, asbytes=True)
            for part in (self.slots, self.values)
        )
        parts = self.labels.tobytes(), self.lengths.tobytes(), *compressed
        return pa.record_batch([[part] for part in parts], names=self._fields)

    def entry_rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.labels)), self.lengths)

    def offsets(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.lengths)]).astype(np.int32)

    def rows_where(self, row_mask: np.ndarray) -> "SparseBlock":
        entry_mask = np.repeat(row_mask, self.lengths)
        return SparseBlock(
            self.labels[row_mask],
            self.lengths[row_mask],
            self.slots[entry_mask],
            self.values[entry_mask],
        )

    def restricted_to(self, slots: np.ndarray, scales: np.ndarray) -> "SparseBlock":
        """Select the given sorted slots, reindex them from 0, and divide each by its scale."""
        indices = _find_slot_indices(slots, self.slots)
        selected = np.flatnonzero((indices >= 0) & (self.values != 0))
        lengths = np.diff(selected.searchsorted(self.offsets()))
        indices = indices[selected]
        values = self.values[selected] / scales[indices]
        return SparseBlock(self.labels, lengths.astype(np.int32), indices, values)

    def to_mllib(self, size: int) -> pa.StructArray:
        """Convert the rows to the struct layout of MLlib's sparse vectors."""
        n_rows, offsets = len(self.labels), self.offsets()
        fields = {
            "type": pa.array(np.zeros(n_rows, np.int8)),
            "size": pa.array(np.full(n_rows, size, np.int32)),
            "indices": pa.ListArray.from_arrays(offsets, self.slots),
            "values": pa.ListArray.from_arrays(offsets, self.values),
        }
        return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Compute the dot product of each row with ``weights``."""
        terms = weights[self.slots] * self.values
        return np.bincount(self.entry_rows(), terms, minlength=len(self.labels))

    def weighted_sum(self, row_weights: np.ndarray, size: int) -> np.ndarray:
        """Sum the row vectors, weighted by ``row_weights``."""
        terms = np.repeat(row_weights, self.lengths) * self.values
        return np.bincount(self.slots, terms, minlength=size)


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[SparseBlock]:
    """Lazily deserialize ``PACKED_SCHEMA`` rows into blocks."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch[name][i].as_buffer() for name in batch.schema.names}
            lengths = np.frombuffer(row["lengths"], np.int32)
            n_entries = int(lengths.sum())
            slots = np.frombuffer(
                pa.decompress(row["slots"], 4 * n_entries, _CODEC), np.int32
            )
            values = np.frombuffer(
                pa.decompress(row["values"], 8 * n_entries, _CODEC), np.float64
            )
            block = SparseBlock(
                np.frombuffer(row["labels"], np.float64), lengths, slots, values
            )
            yield (
                block.rows_where(np.frombuffer(row[_TAKEN], bool))
                if _TAKEN in row
                else block
            )


def _find_slot_indices(slots: np.ndarray, lookup_slots: np.ndarray) -> np.ndarray:
    """Return the index of each lookup slot in the sorted ``slots``, or -1 if it is missing."""
    size = int(max(slots.max(initial=0), lookup_slots.max(initial=0))) + 1
    if size <= _CELLS_PER_SEARCH * len(lookup_slots):
        lookup_table = np.full(size, -1, np.int32)
        lookup_table[slots] = np.arange(len(slots), dtype=np.int32)
        return lookup_table[lookup_slots]
    indices = np.searchsorted(slots, lookup_slots)
    return np.where(np.append(slots, -1)[indices] == lookup_slots, indices, -1).astype(
        np.int32
    )


def expit(margins: np.ndarray) -> np.ndarray:
    """Compute the sigmoid in a numerically stable form that cannot overflow."""
    return np.exp(-np.logaddexp(0.0, -margins))


def get_max_tasks(rows: DataFrame, n_rows: int) -> int:
    """Return the maximum task count for an iterative fit: one per core, within task size limits.

    Partitions are coalesced by count, not by size, so each is assumed to be as big as the largest.
    """
    spark = rows.sparkSession
    n_tasks = max(
        1, min(spark.sparkContext.defaultParallelism, n_rows // MIN_ROWS_PER_TASK)
    )
    if n_rows <= (max_task_rows := get_max_task_rows(spark)):
        return n_tasks
    max_partition_rows = (
        rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    return max(
        n_tasks,
        math.ceil(
            rows.rdd.getNumPartitions() / max(1, max_task_rows // max_partition_rows)
        ),
    )


class PackedRows(NamedTuple):
    """Labelled vectors packed as ``PACKED_SCHEMA`` rows, with their maximum task count."""

    blocks: DataFrame
    tasks: int

    def where(self, flag: str) -> "PackedRows":
        """Filter to the rows where the given packed flag column is true."""
        blocks = self.blocks.select(*SparseBlock._fields, F.col(flag).alias(_TAKEN))
        return self._replace(blocks=blocks)


@contextmanager
def packed(vectors: DataFrame, *flags: str) -> Iterator[PackedRows]:
    """Pack and cache labelled vectors and boolean flag columns for reuse across passes.

    Each pass then transfers whole blocks, which is much cheaper than individual rows. The blocks
    are persisted to executor disk, leaving memory free for the iterations.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = SparseBlock.from_batch(batch).pack()
            for flag in flags:
                row_mask = batch[flag].fill_null(False).to_numpy(zero_copy_only=False)
                row = row.append_column(flag, pa.array([row_mask.tobytes()]))
            yield row

    schema = ", ".join([PACKED_SCHEMA, *(f"{quoted(flag)} binary" for flag in flags)])
    n_tasks = get_max_tasks(vectors, vectors.count())
    blocks = vectors.coalesce(n_tasks).mapInArrow(pack_batches, schema)
    # Make the plan unique: identical plans share a cache, so one fit could unpersist another's.
    tagged_blocks = blocks.withColumn("_owner", F.lit(uuid.uuid4().hex))
    with cached(tagged_blocks, StorageLevel.DISK_ONLY):
        yield PackedRows(tagged_blocks, n_tasks)
