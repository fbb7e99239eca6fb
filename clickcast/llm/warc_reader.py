"""Read WARC archives and reassemble segmented records.

Tasks stream the files record by record. Unsegmented records pass through without a shuffle. Only
segments, which may appear in any file and order, are shuffled to group them by origin record.
"""

import gzip
import io
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.llm import task_files, warc_format
from clickcast.llm.batches import SLICE_BYTES, arrow_schema, values
from clickcast.llm.frames import null_safe_join
from clickcast.llm.text_statistics import total
from clickcast.llm.warc_format import WarcFormatError, parse_int64
from clickcast.llm.warc_writer import MANIFEST, PAGE_ID_FIELD
from clickcast.sources.files import SharedPath
from clickcast.sources.workspace import materialize

_METADATA_SCHEMA = (
    "file string, record_id string, record_type string, page_id bigint, url string, "
    "refers_to string, content_type string, stated_digest string"
)
_SEGMENT_SCHEMA = "origin_id string, segment_no bigint, total_length bigint"
_RAW_SCHEMA = f"{_METADATA_SCHEMA}, status string, {_SEGMENT_SCHEMA}, block binary"
_RECORD_SCHEMA = (
    f"{_METADATA_SCHEMA}, status string, payload binary, payload_digest string"
)
_GZIP_MAGIC = b"\x1f\x8b"
_BUFFER_BYTES = 2**20


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at a path, returning one row per logical record.

    ``payload`` is the content block, or the transfer-decoded body for an HTTP message. It is null
    for revisits. Corrupt records also have a null payload, and a ``status`` other than ``ok``:
    ``missing_segment``, ``conflicting_segments``, ``length_mismatch``, ``bad_chunking``,
    ``bad_transfer_coding`` or ``digest_mismatch``. A file that cannot be fully parsed yields its
    valid records plus one row with status ``bad_record`` or ``truncated_file``.

    Duplicate records are preserved, but continuation records are deduplicated. Missing fields are
    null. If there are no files, the result is empty.
    """
    files = _files(spark, path)

    def scan(segments: bool) -> DataFrame:
        return files.mapInArrow(
            partial(_scan_files, segments=segments, schema=arrow_schema(_RAW_SCHEMA)),
            _RAW_SCHEMA,
        )

    metadata_cols = arrow_schema(_METADATA_SCHEMA).names
    unsegmented = scan(segments=False).select(
        *metadata_cols, "status", F.array("block").alias("blocks")
    )
    records = unsegmented.unionByName(
        _reassemble_segments(scan(segments=True), metadata_cols)
    )
    return records.mapInArrow(
        partial(_decode_records, schema=arrow_schema(_RECORD_SCHEMA)), _RECORD_SCHEMA
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Return each response and revisit with the size and digest of its full payload.

    A revisit inherits both from the original response, and ``refers_to`` holds that response's
    ``page_id``. The size and digest are null if the response is missing or corrupt.
    """
    captures = materialize(
        records.where(F.col("record_type").isin("response", "revisit"))
        .withColumn("payload_bytes", F.length("payload").cast("bigint"))
        .select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "record_id",
            "refers_to",
            "status",
        )
    )
    payload_info = F.struct("payload_bytes", "payload_digest", "page_id")
    is_revisit = F.col("record_type") == "revisit"
    responses = captures.where(~is_revisit)
    originals = responses.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.max(payload_info).alias("full")
    )
    # Force a sort-merge join: Spark sizes the records by the file list and would broadcast them.
    revisits = null_safe_join(
        captures.where(is_revisit), originals.dropna().hint("merge"), ["refers_to"]
    )
    return revisits.unionByName(responses.withColumn("full", payload_info)).select(
        "page_id",
        "full.payload_bytes",
        "full.payload_digest",
        "record_type",
        F.when(is_revisit, F.col("full.page_id")).alias("refers_to"),
        "status",
    )


def _files(spark: SparkSession, path: str) -> DataFrame:
    """List archive URIs, about one per partition, from the manifest or else a recursive scan."""
    folder = SharedPath(spark, path)
    if (folder / MANIFEST).exists():
        manifest = spark.read.schema("file string").parquet(str(folder / MANIFEST))
        files = manifest.select(
            F.concat(F.lit(f"{folder.uri()}/"), "file").alias("uri")
        )
    else:
        reader = spark.read.options(
            pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
        )
        files = reader.load(path, "binaryFile").select(
            F.col("_metadata.file_path").alias("uri")
        )
    return files.repartition(max(1, files.count()))


def _reassemble_segments(segments: DataFrame, metadata_cols: list[str]) -> DataFrame:
    """Sort each record's segments and validate their completeness and total length."""
    is_first = F.col("segment_no") == 1
    grouped = segments.groupBy("origin_id").agg(
        F.max(F.when(is_first, F.struct(*metadata_cols))).alias("first"),
        F.count_if(is_first).alias("copies"),
        F.max("total_length").alias("total_length"),
        F.sort_array(F.collect_set(F.struct("segment_no", "block"))).alias("parts"),
    )
    segment_nos = F.col("parts.segment_no")
    blocks = F.col("parts.block")
    has_gap = (segment_nos[0] != 1) | (F.array_max(segment_nos) != F.size(segment_nos))
    status = (
        F.when(
            F.size(F.array_distinct(segment_nos)) < F.size(segment_nos),
            "conflicting_segments",
        )
        .when(has_gap | F.isnull("total_length"), "missing_segment")
        .when(
            total(F.transform(blocks, F.length)) != F.col("total_length"),
            "length_mismatch",
        )
        .otherwise("ok")
    )
    copy_ids = F.sequence(F.lit(1), F.greatest("copies", F.lit(1)))
    return (
        grouped.withColumn("copy", F.explode(copy_ids))
        .select("first.*", "origin_id", status.alias("status"), blocks.alias("blocks"))
        .withColumn("record_id", F.col("origin_id"))
        .drop("origin_id")
    )


def _scan_files(
    batches: Iterator[pa.RecordBatch], segments: bool, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for uri in (uri for batch in batches for uri in values(batch["uri"])):
        for row in _read_raw_records(uri):
            if (row.get("segment_no") is not None) == segments:
                rows.append(row)
                n_bytes += len(row["block"]) + len(uri)
            if n_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_raw_records(uri: str) -> Iterator[dict]:
    """Yield a file's records. Corruption yields an error row; I/O errors raise for a task retry."""
    with task_files.open_seekable(uri) as file:
        stream = io.BufferedReader(file, _BUFFER_BYTES)
        if stream.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC):
            stream = gzip.GzipFile(fileobj=stream)
        try:
            for fields, block in warc_format.parse_records(stream):
                yield {
                    "file": uri,
                    "status": "ok",
                    "block": block,
                    **_extract_metadata(fields),
                }
        except WarcFormatError as error:
            yield {"file": uri, "status": str(error), "block": b""}
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield {"file": uri, "status": "truncated_file", "block": b""}


def _extract_metadata(fields: dict[str, str]) -> dict:
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": parse_int64(fields.get(PAGE_ID_FIELD.lower())),
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "content_type": fields.get("content-type"),
        "stated_digest": fields.get("warc-payload-digest"),
        "origin_id": fields.get("warc-segment-origin-id", fields.get("warc-record-id")),
        "segment_no": parse_int64(fields.get("warc-segment-number")),
        "total_length": parse_int64(fields.get("warc-segment-total-length")),
    }


def _decode_records(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_per_slice = max(1, len(batch) * SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows_per_slice):
            records = batch.slice(start, rows_per_slice)
            input_cols = (
                "status",
                "record_type",
                "content_type",
                "stated_digest",
                "blocks",
            )
            decoded = map(
                _decode_payload, *(values(records[name]) for name in input_cols)
            )
            metadata_arrays = records.drop_columns(["status", "blocks"]).columns
            yield pa.record_batch([*metadata_arrays, *zip(*decoded)], schema=schema)


def _decode_payload(
    status: str,
    record_type: str | None,
    content_type: str | None,
    stated: str | None,
    blocks: list[bytes],
) -> tuple[str, bytes | None, str | None]:
    """Decode and verify a record's payload, returning ``(status, payload, digest)``."""
    if status != "ok" or record_type == "revisit":
        return status, None, None
    payload = b"".join(blocks)
    if (content_type or "").lower().startswith("application/http"):
        try:
            payload = warc_format.extract_http_payload(payload)
        except WarcFormatError as error:
            return str(error), None, None
    digest = warc_format.digest(payload)
    algorithm, _, expected = (stated or "").partition(":")
    if (
        algorithm.lower() == "sha1"
        and len(expected) == len(digest)
        and expected.upper() != digest
    ):
        return "digest_mismatch", None, None
    return status, payload, digest
