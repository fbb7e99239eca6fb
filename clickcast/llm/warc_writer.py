"""Write web pages to WARC files, segmenting large responses and storing duplicates as revisits."""

import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.llm import task_files, warc_format
from clickcast.llm.batches import slice_batches
from clickcast.llm.frames import text_or_empty
from clickcast.operators.joins import size_aware_join
from clickcast.sources.workspace import materialize

MANIFEST = "manifest"
PAGE_ID_FIELD = "X-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_FIELD = re.compile(r"[\x00-\x20\x7f]")
_GZIP = 16 + zlib.MAX_WBITS


@dataclass(frozen=True)
class ArchiveLayout:
    """WARC output settings. Files roll over at ``file_bytes``, even between a record's segments."""

    file_bytes: int = 2**28
    segment_bytes: int = 2**14
    chunk_bytes: int = 2**12
    min_revisit_bytes: int = 0
    gzip_level: int = 3


def write_archives(
    pages: DataFrame,
    path: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` into an empty folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id is written as the response and the others as revisits. Each record is a gzip member.
    A Parquet manifest lists the files.

    Null html becomes an empty payload. Null URLs are omitted, and whitespace in URLs is
    percent-encoded. Null ids sort last. Duplicate rows are all written, with the same record id.
    Other columns are ignored, and empty input produces no archives.
    """
    folder = task_files.require_empty_folder(pages.sparkSession, path)
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    first_page = F.min(F.struct(F.isnull("page_id"), "page_id", "url"))
    originals = (
        hashed_pages.where(F.length("payload") >= layout.min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.count("*").alias("n"),
            first_page["page_id"].alias("original_id"),
            first_page["url"].alias("original_url"),
        )
        .where(F.col("n") > 1)
        .drop("n")
    )
    url_bytes = F.coalesce(F.octet_length("original_url"), F.lit(0))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_files, uri=folder.uri(), layout=layout, date=date)
    joined = size_aware_join(
        hashed_pages, materialize(originals), ["content"], url_bytes
    )
    joined.mapInArrow(write_partition, "file string, n_bytes bigint").write.parquet(
        str(folder / MANIFEST)
    )


def build_page_records(page: dict, layout: ArchiveLayout, date: str) -> Iterator[bytes]:
    """Yield a page's serialized records: a revisit, or a response and any continuations."""
    record_id = _record_id(page["page_id"], page["content"])
    common_fields = {"WARC-Date": date, "WARC-Target-URI": _escape_url(page["url"])}
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        **common_fields,
        "WARC-Payload-Digest": f"sha1:{warc_format.digest(page['payload'])}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original_id"] not in (None, page["page_id"]):
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["original_id"], page["content"]),
            "WARC-Refers-To-Target-URI": _escape_url(page["original_url"]),
            "WARC-Refers-To-Date": date,
        }
        yield warc_format.serialize_record(
            fields | revisit_fields, warc_format.HTTP_RESPONSE_HEADER
        )
        return

    block = warc_format.HTTP_RESPONSE_HEADER + warc_format.chunked(
        page["payload"], layout.chunk_bytes
    )
    segment_bytes = layout.segment_bytes
    segment_fields = {"WARC-Segment-Number": 1 if len(block) > segment_bytes else None}
    yield warc_format.serialize_record(fields | segment_fields, block[:segment_bytes])
    for segment_no, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(record_id, segment_no),
            **common_fields,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_no,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield warc_format.serialize_record(
            continuation_fields, block[start : start + segment_bytes]
        )


def _record_id(*key_parts: object) -> str:
    """Build a deterministic id, so a revisit can reference a record written by another task."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _escape_url(url: str | None) -> str | None:
    return url and _UNSAFE_IN_FIELD.sub(lambda match: quote(match[0]), url)


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str, layout: ArchiveLayout, date: str
) -> Iterator[pa.RecordBatch]:
    gzip_members = (
        zlib.compress(record, layout.gzip_level, _GZIP)
        for batch in slice_batches(batches, "payload")
        for page in batch.to_pylist()
        for record in build_page_records(page, layout, date)
    )
    for first_member in gzip_members:
        file_name = task_files.unique_file_name("pages", ".warc.gz")
        with task_files.create(f"{uri}/{file_name}") as file:
            file.write(
                zlib.compress(_build_warcinfo_record(file_name, date), wbits=_GZIP)
            )
            for member in chain([first_member], gzip_members):
                file.write(member)
                if file.tell() >= layout.file_bytes:
                    break
            n_bytes = file.tell()
        yield pa.record_batch({"file": [file_name], "n_bytes": [n_bytes]})


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return warc_format.serialize_record(
        fields, b"software: clickcast\r\nformat: WARC File Format 1.1\r\n"
    )
