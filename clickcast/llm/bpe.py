"""BPE encoding and decoding, reusing token ids for passages shared between documents.

Texts are split into content-defined chunks, whose hashes are counted across the corpus. A chunk
that occurs at least twice is encoded once, and its token ids are joined to every text containing
it. A chunk boundary may fall inside a word, so each text is re-encoded around its boundaries until
the ids exactly match the cached ones. Counting shuffles only hashes; the texts are shuffled once,
compressed.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from clickcast.llm.batches import arrow_schema, to_token_id_lists, slice_batches, values
from clickcast.llm.chunking import MIN_CHUNK_CHARS, find_chunk_bounds
from clickcast.llm.frames import (
    ROW_COL,
    column,
    null_safe_join,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from clickcast.llm.word_encoder import WORD_START, SharedTokenizer, WordEncoder
from clickcast.sources.workspace import materialize

_CHUNKED_SCHEMA = (
    "text_key bigint, chunks array<struct<start: int, end: int, chunk_key: bigint>>"
)
_ENCODED_SCHEMA = "chunk_key bigint, proof bigint, ids binary"
_ASSEMBLED_SCHEMA = "ids array<int>, n_reused bigint"

# Chunks are grouped by one hash. A second is checked before ids are reused, to detect collisions.
_KEY_SEED, _PROOF_SEED = 0, 1


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    keep: Sequence[str] = ("doc_id",),
    decode: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row of ``docs``, returning the ``keep`` columns, ``ids`` and ``n_reused``.

    The token ids match the ``tokenizers`` library's output for the full text, without added
    special tokens, truncation or padding. ``n_reused`` counts the ids reused from shared chunks.
    ``decode`` adds the same column as ``decode_documents``, without a second Python worker per task.

    Null or empty text produces no token ids. Document ids are not used, so duplicate rows and rows
    with null or duplicate ids are all encoded. Output columns replace ``keep`` columns of the same
    name. Empty input produces empty output.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)
    text = text_or_empty(text_col)
    texts = docs.select(
        pack_columns(keep), F.xxhash64(text).alias("text_key"), text.alias("text")
    )
    compressed = texts.mapInArrow(
        _compress_texts, _schema_with_row(texts, "text_key bigint, zipped binary")
    )

    occurrences = _get_chunk_occurrences(texts)
    cached_chunks = _encode_shared_chunks(occurrences, compressed, tokenizer)
    chunks_by_text = (
        null_safe_join(occurrences, cached_chunks, ["chunk_key"], "inner")
        .groupBy("text_key")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", "end", "proof", "ids"))
            ).alias("stored")
        )
    )
    schema = _schema_with_row(
        texts, f"{_ASSEMBLED_SCHEMA}, decoded string" if decode else _ASSEMBLED_SCHEMA
    )
    assemble = partial(_assemble_token_ids, tokenizer=tokenizer, decode=decode)
    encoded = null_safe_join(compressed, chunks_by_text, ["text_key"]).mapInArrow(
        assemble, schema
    )
    return encoded.select(*unpack_columns(keep, *schema.names[1:]))


def decode_documents(
    encoded: DataFrame, tokenizer_path: str, ids_col: str = "ids"
) -> DataFrame:
    """Decode token ids into ``decoded``, keeping special tokens. Null gives an empty string."""
    tokenizer = SharedTokenizer(encoded.sparkSession, tokenizer_path)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return tokenizer.encoder().decode_all(id_lists)

    return encoded.withColumn("decoded", decode(column(ids_col)))


def encode_with_cached_chunks(
    texts: Sequence[str],
    cached_chunks: Iterable[Sequence[dict] | None],
    encoder: WordEncoder,
) -> list[tuple[bytes, int]]:
    """Return each text's packed token ids and the number of bytes reused from cached chunks."""
    splits = [
        _split_around_cached_chunks(text, chunks or (), encoder)
        for text, chunks in zip(texts, cached_chunks)
    ]
    encoded_gaps = iter(encoder.encode_all([gap for gaps, _ in splits for gap in gaps]))
    return [
        (
            b"".join(next(encoded_gaps) + ids for ids in (*reused_ids, b"")),
            sum(map(len, reused_ids)),
        )
        for _, reused_ids in splits
    ]


def _split_around_cached_chunks(
    text: str, chunks: Sequence[dict], encoder: WordEncoder
) -> tuple[list[str], list[bytes]]:
    """Return the text spans that still need encoding and the cached token ids between them."""
    gaps, reused_ids, offset = [], [], 0
    for chunk in chunks:
        start, end = chunk["start"], chunk["end"]
        if (
            start < offset
            or _hash_chunk(text[start:end], _PROOF_SEED) != chunk["proof"]
        ):
            continue
        if span := _find_reusable_span(text[start:end], chunk["ids"], encoder):
            span_start, span_end, ids = span
            gaps.append(text[offset : start + span_start])
            reused_ids.append(ids)
            offset = start + span_end
    return [*gaps, text[offset:]], reused_ids


def _find_reusable_span(
    chunk: str, ids: bytes, encoder: WordEncoder
) -> tuple[int, int, bytes] | None:
    """Return the start, end and cached ids of the span whose encoding is context-independent.

    Both ends of the chunk are re-encoded, one more word at a time, until the new ids match the
    cached ones through a whole word. The caller encodes everything outside the span together with
    the adjacent text. Returns None if the two ends meet before a match is found.
    """
    word_starts = [match.start() for match in WORD_START.finditer(chunk)]
    for step in range(1, len(word_starts) // 2):
        start = word_starts[step]
        end = word_starts[-1 - step]
        prefix_ids = encoder.encode(chunk[:start])
        suffix_ids = encoder.encode(chunk[end:])
        if ids.startswith(prefix_ids) and ids.endswith(suffix_ids):
            return start, end, ids[len(prefix_ids) : len(ids) - len(suffix_ids)]
    return None


def _get_chunk_occurrences(texts: DataFrame) -> DataFrame:
    """Return one row per chunk of each distinct text, with the text's row count as ``copies``."""
    chunked = texts.select("text_key", "text").mapInArrow(
        partial(_chunk_texts, schema=arrow_schema(_CHUNKED_SCHEMA)), _CHUNKED_SCHEMA
    )
    deduplicated = chunked.groupBy("text_key").agg(
        F.count("*").alias("copies"), F.min("chunks").alias("chunks")
    )
    return materialize(deduplicated).select("text_key", "copies", F.inline("chunks"))


def _encode_shared_chunks(
    occurrences: DataFrame, compressed: DataFrame, tokenizer: SharedTokenizer
) -> DataFrame:
    """Encode each chunk that occurs at least twice, reading it from one text that contains it."""
    assignments = (
        occurrences.groupBy("chunk_key")
        .agg(F.sum("copies").alias("n_uses"), F.min("text_key").alias("text_key"))
        .where(F.col("n_uses") > 1)
        .groupBy("text_key")
        .agg(F.collect_list("chunk_key").alias("chunk_keys"))
    )
    # Keep all columns here too, so both joins reuse the same shuffle of the compressed texts.
    source_texts = null_safe_join(
        compressed, assignments, ["text_key"], "inner"
    ).dropDuplicates(["text_key"])
    encode = partial(
        _encode_chunks, tokenizer=tokenizer, schema=arrow_schema(_ENCODED_SCHEMA)
    )
    return source_texts.mapInArrow(encode, _ENCODED_SCHEMA)


def _schema_with_row(texts: DataFrame, ddl: str) -> StructType:
    return StructType([texts.schema[ROW_COL], *StructType.fromDDL(ddl)])


def _hash_chunk(chunk: str, seed: int) -> int:
    return xxh3_64_intdigest(chunk.encode(), seed) - 2**63


def _iter_keyed_chunks(texts: Sequence[str]) -> Iterator[list[tuple[int, int, int]]]:
    for text, bounds in zip(texts, find_chunk_bounds(texts)):
        eligible_bounds = (
            (start, end) for start, end in bounds if end - start >= MIN_CHUNK_CHARS
        )
        yield [
            (start, end, _hash_chunk(text[start:end], _KEY_SEED))
            for start, end in eligible_bounds
        ]


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor().compress
    for batch in slice_batches(batches, "text"):
        compressed = pa.array(
            map(compress, values(batch["text"].cast(pa.binary()))), pa.binary()
        )
        yield batch.drop_columns("text").append_column("zipped", compressed)


def _decompress_texts(batch: pa.RecordBatch) -> list[str]:
    decompress = zstandard.ZstdDecompressor().decompress
    return [decompress(compressed).decode() for compressed in values(batch["zipped"])]


def _chunk_texts(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        chunks = list(_iter_keyed_chunks(values(batch["text"])))
        yield pa.record_batch([batch["text_key"], chunks], schema=schema)


def _encode_chunks(
    batches: Iterator[pa.RecordBatch], tokenizer: SharedTokenizer, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "zipped"):
        texts, chunks = _decompress_texts(batch), {}
        for text, text_chunks, assigned_keys in zip(
            texts, _iter_keyed_chunks(texts), values(batch["chunk_keys"])
        ):
            keys = set(assigned_keys.tolist())
            chunks |= {
                key: text[start:end] for start, end, key in text_chunks if key in keys
            }
        checksums = [_hash_chunk(chunk, _PROOF_SEED) for chunk in chunks.values()]
        ids = tokenizer.encoder().encode_all(chunks.values())
        yield pa.record_batch([list(chunks), checksums, ids], schema=schema)


def _assemble_token_ids(
    batches: Iterator[pa.RecordBatch], tokenizer: SharedTokenizer, decode: bool
) -> Iterator[pa.RecordBatch]:
    encoder = tokenizer.encoder()
    id_type = tokenizer.id_type
    for batch in slice_batches(batches, "zipped"):
        ids, reused_bytes = zip(
            *encode_with_cached_chunks(
                _decompress_texts(batch), batch["stored"].to_pylist(), encoder
            )
        )
        lengths = [len(packed_ids) // id_type.itemsize for packed_ids in ids]
        id_lists = to_token_id_lists(np.frombuffer(b"".join(ids), id_type), lengths)
        n_reused = np.array(reused_bytes, np.int64) // id_type.itemsize
        decoded = {"decoded": encoder.decode_all(id_lists)} if decode else {}
        yield pa.record_batch(
            {ROW_COL: batch[ROW_COL], "ids": id_lists, "n_reused": n_reused, **decoded}
        )
