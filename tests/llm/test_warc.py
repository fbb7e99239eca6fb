import base64
import gzip
import io
import random
from hashlib import sha1

import pytest

from clickcast.llm import queries, warc_format
from clickcast.llm.warc_reader import build_page_index, read_archives
from clickcast.llm.warc_writer import ArchiveLayout, write_archives
from tests.helpers import read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    sort_nulls_first,
    generate_prose,
    with_conflicting_columns,
)

pytestmark = pytest.mark.concurrent

PAGE_SCHEMA = "page_id bigint, url string, html string"
CHUNKED_RESPONSE = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    b"4;x=1\r\nWiki\r\nA\r\n\r\n0\r\n\r\nabc\r\n0\r\nT: 1\r\n\r\n"
)
PAYLOAD = b"Wiki\r\n0\r\n\r\nabc"


def expected_index(pages, min_revisit_bytes=0) -> list[tuple]:
    first_id_by_payload, rows = {}, []
    for page_id, _, html in sorted(
        pages, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_revisit_bytes
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        rows.append(
            (
                page_id,
                len(payload),
                base64.b32encode(sha1(payload).digest()).decode(),
                *type_and_ref,
                "ok",
            )
        )
    return sort_nulls_first(rows)


def make_segment_record(
    origin: str, number: int, block: bytes, total: int | None = None, **extra_headers
) -> bytes:
    response = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin,
        "Content-Type": "application/http",
    }
    continuation = {
        "WARC-Type": "continuation",
        "WARC-Record-ID": "other",
        "WARC-Segment-Origin-ID": origin,
    }
    segment_headers = {
        "WARC-Segment-Number": number,
        "WARC-Segment-Total-Length": total,
    }
    return warc_format.serialize_record(
        (response if number == 1 else continuation) | segment_headers | extra_headers,
        block,
    )


@pytest.mark.parametrize(
    "body",
    [b"", b"5\r\nabc", b"3\r\nabcd\r\n0\r\n\r\n", b"-1\r\n\r\n0\r\n", b"3\r\nabc\r\n"],
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(warc_format.WarcFormatError):
        warc_format.decode_chunked(body)


def test_decodes_transfer_encodings_in_reverse_order():
    headers = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: gzip,\r\n chunked\r\n\r\n"
    body = warc_format.chunked(gzip.compress(PAYLOAD), 3)
    assert warc_format.extract_http_payload(headers + body) == PAYLOAD
    assert warc_format.extract_http_payload(CHUNKED_RESPONSE) == PAYLOAD


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    # Synthetic records; all but the first are deliberately corrupted.
    a = CHUNKED_RESPONSE[:20]
    b = CHUNKED_RESPONSE[20:55]
    c = CHUNKED_RESPONSE[55:]
    size = len(CHUNKED_RESPONSE)
    cases = {
        "ok": [(1, a), (2, b), (2, b), (3, c, size)],
        "missing_segment middle": [(1, a), (3, c, size)],
        "missing_segment first": [(2, b), (3, c, size)],
        "missing_segment last": [(1, a), (2, b)],
        "conflicting_segments": [(1, a), (2, b), (2, b.upper()), (3, c, size)],
        "length_mismatch": [(1, a), (2, b + c, size + 1)],
        "bad_chunking": [(1, a), (2, b, len(a + b))],
    }
    records = [
        make_segment_record(origin, *segment)
        for origin, segments in cases.items()
        for segment in segments
    ]
    records.append(
        make_segment_record(
            "digest_mismatch",
            1,
            CHUNKED_RESPONSE,
            size,
            **{"WARC-Payload-Digest": "sha1:" + "A" * 32},
        )
    )
    random.Random(1).shuffle(records)
    (tmp_path / "plain one.warc").write_bytes(
        b"".join(records[::2]) + b"not a record\r\n"
    )
    (tmp_path / "deeper").mkdir()
    gzip_members = [*map(gzip.compress, records[1::2]), gzip.compress(records[0])[:40]]
    (tmp_path / "deeper" / "cut.warc.gz").write_bytes(b"".join(gzip_members))

    result = (
        read_archives(spark, str(tmp_path))
        .select("record_id", "status", "payload")
        .collect()
    )
    expected = [
        (name, name.split()[0], PAYLOAD if name == "ok" else None)
        for name in [*cases, "digest_mismatch"]
    ]
    assert sort_nulls_first(result) == sort_nulls_first(
        [*expected, (None, "bad_record", None), (None, "truncated_file", None)]
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_edge_case_pages_round_trip_with_small_segments_and_files(
    spark, tmp_path, min_revisit_bytes
):
    # Synthetic pages, one of which mimics a WARC record.
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\n",
        generate_prose(random.Random(2), 900),
    ]
    pages = [
        (i - 3, f"https://example.org/{i}", html) for i, html in enumerate(2 * htmls)
    ]
    pages += [
        pages[10],
        (None, None, "one"),
        (99, "https://example.org/ é\r\nWARC-Type: forged", "own"),
    ]
    layout = ArchiveLayout(
        3000, segment_bytes=700, chunk_bytes=33, min_revisit_bytes=min_revisit_bytes
    )
    write_archives(
        with_conflicting_columns(frame(spark, pages, PAGE_SCHEMA)),
        str(tmp_path),
        layout,
    )
    # Simulate an orphaned file left by a lost executor.
    (tmp_path / "pages-abandoned.warc.gz").write_bytes(
        gzip.compress(
            make_segment_record("x", 1, CHUNKED_RESPONSE, len(CHUNKED_RESPONSE))
        )
    )

    records = read_archives(spark, str(tmp_path))
    assert sort_nulls_first(build_page_index(records).collect()) == expected_index(
        pages, min_revisit_bytes
    )
    responses = {
        row.page_id: row for row in records.where("record_type = 'response'").collect()
    }
    assert responses[7].payload.decode() == htmls[10]
    assert responses[99].url == "https://example.org/%20é%0D%0AWARC-Type:%20forged"
    files = (
        io.BytesIO(gzip.decompress(path.read_bytes())) for path in tmp_path.glob("*.gz")
    )
    types_per_file = [
        [fields["warc-type"] for fields, _ in warc_format.parse_records(file)]
        for file in files
    ]
    assert ["warcinfo", "continuation"] in [
        record_types[:2] for record_types in types_per_file
    ]


def test_empty_input_returns_no_records(spark, tmp_path):
    write_archives(frame(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert build_page_index(read_archives(spark, str(tmp_path))).collect() == []


def test_query_round_trips_all_pages(spark, data_dir):
    pages = [tuple(page.values()) for page in read_rows(data_dir, "pages")]
    assert sort_nulls_first(
        queries.warc_round_trip(spark, data_dir).collect()
    ) == expected_index(pages)
