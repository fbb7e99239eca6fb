"""Store token ids in raw binary shards, with constant-time document lookup by key.

A store folder contains:

- ``tokens/*.bin``: little-endian unsigned token ids, with documents concatenated in key order;
- ``index/*.mph``: the pilots of a minimal perfect hash over one partition of the keys, followed by
  one slot per key with its fingerprint, shard, offset and length;
- ``catalog/``: the keys, as Parquet;
- ``store.json``: the manifest of files and sizes. It is written last, as the commit marker.

A key's fingerprint selects its index partition. A lookup reads one pilot and one slot to locate
the token ids, and checks the stored fingerprint to reject unknown keys.
"""

import math
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clickcast.llm import perfect_hash, task_files
from clickcast.llm.batches import (
    arrow_schema,
    to_token_id_lists,
    runs,
    slice_batches,
    values,
)
from clickcast.llm.frames import (
    column,
    integer_divide,
    get_shuffle_partitions,
    text_or_empty,
)
from clickcast.llm.word_encoder import SharedTokenizer
from clickcast.sources.files import SharedPath

_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<u4"), ("offset", "<u8"), ("n_tokens", "<u4")]
)
_LOCATION_COLUMNS = ("shard", "offset", "n_tokens")
_KEY_SCHEMA = "doc_id bigint, copy bigint"
_LOCATION_SCHEMA = f"{_KEY_SCHEMA}, shard bigint, offset bigint, n_tokens bigint"
_CATALOG_SCHEMA = f"{_LOCATION_SCHEMA}, file string"
_MANIFEST_FILE = "store.json"
_SPARK_HASH_SEED = 42

# Documents that start in the same block of this many tokens are fetched in a single read.
_TOKENS_PER_READ = 2**20


@dataclass(frozen=True)
class TokenStore:
    """Store reader. ``shards`` and ``parts`` hold (file name or None if empty, token or key count)."""

    uri: str
    id_type: str
    shards: list[tuple[str | None, int]]
    parts: list[tuple[str | None, int]]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        folder = SharedPath(spark, path)
        if not (folder / _MANIFEST_FILE).exists():
            raise FileNotFoundError(f"There is no finished token store at {path}")
        return cls(folder.uri(), **(folder / _MANIFEST_FILE).read_json())

    def get(self, doc_id: int, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if absent, using three small reads and no Spark session."""
        id_hash = xxh64_intdigest(struct.pack("<q", doc_id), _SPARK_HASH_SEED)
        fingerprint = np.array(
            [xxh64_intdigest(struct.pack("<q", copy), id_hash)], np.uint64
        )
        file_name, n_keys = self.parts[fingerprint.view(np.int64)[0] % len(self.parts)]
        if not n_keys:
            return None
        with task_files.open_seekable(f"{self.uri}/index/{file_name}") as index_file:
            pilot = _read_array(
                index_file,
                perfect_hash.PILOT_DTYPE,
                perfect_hash.compute_buckets(fingerprint, n_keys)[0],
                1,
            )
            slot = _read_slots(
                index_file,
                n_keys,
                perfect_hash.compute_slots(fingerprint, pilot, n_keys)[0],
                1,
            )[0]
        if slot["fingerprint"] != fingerprint[0]:
            return None
        return self._read_ids(*(int(slot[field]) for field in _LOCATION_COLUMNS))

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every document."""
        catalog = SharedPath.from_uri(spark, self.uri) / "catalog"
        return spark.read.schema(_KEY_SCHEMA).parquet(str(catalog))

    def fetch(self, keys: DataFrame, packed: bool = False) -> DataFrame:
        """Fetch documents by ``doc_id`` and an optional ``copy`` column, which defaults to 0.

        Returns one row per distinct key, with ``start`` (global token offset), ``n_tokens`` and ``ids``.
        Unknown keys are dropped. With ``packed``, ``ids`` is binary, four little-endian bytes per id.
        """
        copy = F.col("copy") if "copy" in keys.columns else F.lit(0)
        lookup_keys = keys.select(
            F.col("doc_id").cast("bigint"), copy.cast("bigint").alias("copy")
        )
        locations = (
            _repartition_by_part(lookup_keys.distinct(), len(self.parts))
            .sortWithinPartitions("part")
            .mapInArrow(
                partial(self._locate, schema=arrow_schema(_LOCATION_SCHEMA)),
                _LOCATION_SCHEMA,
            )
        )
        ddl = f"{_KEY_SCHEMA}, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
        block_id = integer_divide(F.col("offset"), _TOKENS_PER_READ)
        return (
            locations.repartition(get_shuffle_partitions(keys), "shard", block_id)
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                partial(self._load, packed=packed, schema=arrow_schema(ddl)), ddl
            )
        )

    def _read_ids(self, shard: int, offset: int, count: int) -> np.ndarray:
        with task_files.open_seekable(
            f"{self.uri}/tokens/{self.shards[shard][0]}"
        ) as file:
            return _read_array(file, np.dtype(self.id_type), offset, count)

    def _locate(
        self, batches: Iterator[pa.RecordBatch], schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        for part_id, part_batches in _group_batches(batches, "part"):
            file_name, n_keys = self.parts[part_id]
            if not n_keys:
                continue
            with task_files.open_seekable(
                f"{self.uri}/index/{file_name}"
            ) as index_file:
                pilots = _read_array(
                    index_file,
                    perfect_hash.PILOT_DTYPE,
                    0,
                    perfect_hash.n_buckets(n_keys),
                )
                slots = _read_slots(index_file, n_keys, 0, n_keys)
            for batch in part_batches:
                fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
                entries = slots[_lookup_slots(fingerprints, pilots, n_keys)]
                location_arrays = (
                    entries[field].astype(np.int64) for field in _LOCATION_COLUMNS
                )
                locations = pa.record_batch(
                    [batch["doc_id"], batch["copy"], *location_arrays], schema=schema
                )
                yield locations.filter(entries["fingerprint"] == fingerprints)

    def _load(
        self, batches: Iterator[pa.RecordBatch], packed: bool, schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        shard_starts = list(
            accumulate((n_tokens for _, n_tokens in self.shards), initial=0)
        )
        for batch in batches:
            block_ids = batch["offset"].to_numpy() // _TOKENS_PER_READ
            for start, end in runs(batch["shard"].to_numpy(), block_ids):
                docs = batch.slice(start, end - start)
                shards, offsets, lengths = (
                    docs[field].to_numpy() for field in _LOCATION_COLUMNS
                )
                block = self._read_ids(
                    shards[0], offsets[0], (offsets + lengths).max() - offsets[0]
                )
                doc_tokens = [
                    block[offset : offset + n]
                    for offset, n in zip(offsets - offsets[0], lengths)
                ]
                if packed:
                    ids = pa.array(
                        [tokens.astype("<u4").tobytes() for tokens in doc_tokens],
                        pa.binary(),
                    )
                else:
                    ids = to_token_id_lists(np.concatenate(doc_tokens), lengths)
                global_offsets = offsets + shard_starts[shards[0]]
                yield pa.record_batch(
                    [docs["doc_id"], docs["copy"], global_offsets, lengths, ids],
                    schema=schema,
                )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_text_bytes: int = 2**26,
    part_keys: int = 2**20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> TokenStore:
    """Tokenize each text in full, append ``end_id`` and write a token store to an empty folder.

    Null or empty text is encoded as just ``end_id``. Rows with duplicate ids are all written,
    ordered by text and distinguished by a zero-based ``copy`` number. Null ids are kept and sort
    last. Other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    folder = task_files.require_empty_folder(spark, path)
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    ending = np.array([end_id], tokenizer.id_type).tobytes()
    texts = docs.select(
        column(id_col).cast("bigint").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    n_docs, n_bytes = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    min_partitions = max(1, min(n_docs, spark.sparkContext.defaultParallelism))
    n_shards = max(min_partitions, math.ceil((n_bytes or 0) / shard_text_bytes))
    n_parts = max(min_partitions, math.ceil(n_docs / part_keys))

    uri = folder.uri()
    schema = arrow_schema(_CATALOG_SCHEMA)
    write_shard = partial(
        _write_shard, uri=uri, tokenizer=tokenizer, ending=ending, schema=schema
    )
    sorted_texts = (
        texts.repartitionByRange(n_shards, F.asc_nulls_last("doc_id"))
        .sortWithinPartitions(F.asc_nulls_last("doc_id"), "text")
        .withColumn("shard", F.spark_partition_id())
    )
    sorted_texts.mapInArrow(write_shard, _CATALOG_SCHEMA).write.parquet(
        str(folder / "catalog")
    )

    catalog = spark.read.schema(_CATALOG_SCHEMA).parquet(str(folder / "catalog"))
    shards = catalog.groupBy("shard", "file").agg(F.sum("n_tokens"))
    parts = _repartition_by_part(catalog.drop("file"), n_parts).mapInArrow(
        partial(_write_part, uri=uri), "part bigint, file string, n_keys bigint"
    )
    files = {"shards": _listed(shards), "parts": _listed(parts, n_parts)}
    (folder / _MANIFEST_FILE).write_json(
        {"id_type": tokenizer.id_type.str, **files}, indent=None
    )
    return TokenStore.open(spark, path)


def _listed(files: DataFrame, min_entries: int = 0) -> list[tuple[str | None, int]]:
    """Collect (index, name, size) rows into manifest entries, filling gaps with ``(None, 0)``."""
    entries = {index: (name, size) for index, name, size in files.collect()}
    count = max(min_entries, max(entries, default=-1) + 1)
    return [entries.get(index, (None, 0)) for index in range(count)]


def _repartition_by_part(df: DataFrame, n_parts: int) -> DataFrame:
    """Repartition to one task per index partition. Fingerprints are unique for a given ``copy``."""
    fingerprint = F.xxhash64("doc_id", "copy")
    with_part = df.withColumns(
        {"fingerprint": fingerprint, "part": F.pmod(fingerprint, n_parts).cast("int")}
    )
    return with_part.repartitionById(n_parts, "part")


def _group_batches(
    batches: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, Iterator]]:
    """Group a task's consecutive rows by ``key_col`` into (key, batch iterator) pairs."""
    slices = (
        batch[start:end]
        for batch in batches
        for start, end in runs(batch[key_col].to_numpy())
    )
    return groupby(slices, key=lambda batch_slice: batch_slice[key_col][0].as_py())


def _lookup_slots(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    return perfect_hash.compute_slots(
        keys, pilots[perfect_hash.compute_buckets(keys, n_keys)], n_keys
    )


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, skip: int = 0
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(int(count) * dtype.itemsize, skip + int(start) * dtype.itemsize),
        dtype,
    )


def _read_slots(
    index_file: pa.NativeFile, n_keys: int, start: int, count: int
) -> np.ndarray:
    pilot_bytes = perfect_hash.n_buckets(n_keys) * perfect_hash.PILOT_DTYPE.itemsize
    return _read_array(index_file, _SLOT_DTYPE, start, count, skip=pilot_bytes)


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    tokenizer: SharedTokenizer,
    ending: bytes,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for shard, shard_batches in _group_batches(slice_batches(batches, "text"), "shard"):
        encoder, file_name = tokenizer.encoder(), task_files.unique_file_name(
            f"{shard:07}", ".bin"
        )
        offset, copy, prev_doc_id = 0, -1, None
        with task_files.create(f"{uri}/tokens/{file_name}") as file:
            for batch in shard_batches:
                encoded = [
                    ids + ending for ids in encoder.encode_all(values(batch["text"]))
                ]
                file.write(b"".join(encoded))
                entries = []
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                    copy, n_tokens = copy + 1 if doc_id == prev_doc_id else 0, len(
                        ids
                    ) // len(ending)
                    entries.append((doc_id, copy, shard, offset, n_tokens, file_name))
                    offset, prev_doc_id = offset + n_tokens, doc_id
                yield pa.record_batch(list(zip(*entries)), schema=schema)


def _write_part(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    for part_id, part_batches in _group_batches(batches, "part"):
        entries = pa.Table.from_batches(part_batches)
        file_name = task_files.unique_file_name(f"{part_id:07}", ".mph")
        fingerprints = entries["fingerprint"].to_numpy().view(np.uint64)
        pilots = perfect_hash.find_pilots(fingerprints)
        slots = np.zeros(len(fingerprints), _SLOT_DTYPE)
        slot_indices = _lookup_slots(fingerprints, pilots, len(fingerprints))
        slots["fingerprint"][slot_indices] = fingerprints
        for field in _LOCATION_COLUMNS:
            slots[field][slot_indices] = entries[field].to_numpy()
        with task_files.create(f"{uri}/index/{file_name}") as file:
            file.write(pilots.tobytes() + slots.tobytes())
        yield pa.record_batch(
            {"part": [part_id], "file": [file_name], "n_keys": [len(fingerprints)]}
        )
