"""Arrow batches inside a task."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2**21


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``SLICE_BYTES`` of a text or binary column."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in runs(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES):
            yield batch.slice(start, end - start)


def runs(*keys: np.ndarray) -> list[tuple[int, int]]:
    """The start and end of each stretch in which none of the keys changes."""
    if not len(keys[0]):
        return []
    changes = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    edges = [0, *(np.flatnonzero(changes) + 1).tolist(), len(keys[0])]
    return list(zip(edges, edges[1:]))


def values(array: pa.Array) -> list:
    """The texts or byte strings of an array, several times faster than ``to_pylist``."""
    return array.to_numpy(zero_copy_only=False).tolist()


def to_token_id_lists(ids: np.ndarray, lengths: Sequence[int]) -> pa.Array:
    """Token ids that lie end to end, as one list for each document."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
