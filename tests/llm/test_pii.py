import re
import time
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickcast.llm import pii, queries
from tests.helpers import get_physical_plan, read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    frame,
    with_conflicting_columns,
)

SCANNER = pii.PiiScanner()


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    doubled = (
        n * 2 - 9 * (n > 4) if i % 2 else n for i, n in enumerate(reversed(digits))
    )
    return sum(doubled) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda s: max(map(int, s.split("."))) < 256,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda s: 12 <= len(extract_digits(s)) <= 19 and passes_luhn(extract_digits(s)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(extract_digits(s)) <= 15),
}


def find_regex_spans(text: str) -> list[tuple]:
    spans = (
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )
    return sorted(spans, key=lambda span: span[1])


# All addresses, numbers and credentials in this file are synthetic test data.
FRAGMENTS = [
    *"@+.- ()a07:_é😀\n",
    "25",
    "256",
    "1.2",
    ".3.4",
    "x.org",
    "4242",
    "4242 4242",
    "+1 555",
]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_anchor_expansion_matches_reference_regexes(text):
    assert [
        span for span in SCANNER.spans(text) if span[0] in PATTERNS
    ] == find_regex_spans(text)


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("😀 ann.lee+x@mail.example.org.", "😀 [EMAIL]."),
        ("a@b.c@d.e a@b.c_x@d.e", "[EMAIL]@d.e [EMAIL][EMAIL]"),
        ("10.0.0.007 999.1.2.3.4 1.2.3.4.5", "[IP] 999.1.2.3.4 [IP].5"),
        ("4242-4242 4242 4242, 4242 4242 4242 4241", "[CARD], 4242 4242 4242 4241"),
        ("call +1 (555) 010-0199.", "call [PHONE]."),
        ("+424242424242 and 1.2.3.4@example.org", "[PHONE] and [EMAIL]"),
        (
            "at 2001:db8::8a2e:7334, 12:30:45 or face::add",
            "at [IPV6], 12:30:45 or face::add",
        ),
        (
            "postgres://ann:pw@db/x https://example.org/a@b",
            "postgres://[URL_LOGIN]@db/x https://example.org/a@b",
        ),
        ("Tel: 030 1234567; hotel 1234567", "Tel: [LOCAL_PHONE]; hotel 1234567"),
        ("IBAN GB82 WEST 1234 5698 7654 32 OK", "IBAN [IBAN] OK"),
        ("at 221B Baker Street, not the Long Road", "at [ADDRESS], not the Long Road"),
        ("+1 (555) 010-0199 4242424242424242", "[RUN_ON_PHONE] [RUN_ON_CARD]"),
        ("+1 (555) 010-0199 100.200.30.40", "[RUN_ON_PHONE] [IP]"),
        ("iban: GB83WEST12345698765432", "iban: GB83WEST12345698765432"),
        ("Account no. 00123456, account 12", "Account no. [ACCOUNT], account 12"),
        ("SSN is 123-45-6789, SSN 000-12-3456", "SSN is [SSN], SSN 000-12-3456"),
        (
            'access_token = "9f8e7d6c5b4a" the token expired',
            'access_token = "[SECRET]" the token expired',
        ),
    ],
)
def test_masking_respects_boundaries_and_validation_rules(text, masked):
    assert SCANNER.masked(text) == masked


@pytest.mark.parametrize(
    "unit", ["1", "1.", "0 ", "a@", "a", "+1", "+1(((", ":", "ftp://", "token "]
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    SCANNER.spans(unit * 100_000 + ".1.1.1@")
    assert time.process_time() - start_time < 10


@pytest.mark.concurrent
def test_preserves_edge_case_rows_and_masks_only_detected_pii(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "to ann@example.org"),
        (None, "to ann@example.org"),
    ]
    docs = with_conflicting_columns(frame(spark, rows)).withColumn(
        "spans", F.lit("old")
    )
    detected = pii.detect_pii(docs)
    expected = [[]] * len(EDGE_CASE_TEXTS) + [[("email", 3, 18)]] * 2
    assert [row.spans for row in detected.collect()] == expected
    masked = pii.mask_pii(docs)
    assert [row.text for row in masked.collect()] == [
        *EDGE_CASE_TEXTS,
        "to [EMAIL]",
        "to [EMAIL]",
    ]
    assert masked.columns == detected.columns == docs.columns
    assert_conflicting_columns_preserved(masked)
    assert "Exchange" not in get_physical_plan(masked)
    assert pii.detect_pii(frame(spark, [])).collect() == []


@pytest.mark.concurrent
def test_query_matches_reference_regexes(spark, data_dir):
    result = {
        row.doc_id: row for row in queries.personal_data(spark, data_dir).collect()
    }
    for doc in read_rows(data_dir, "documents"):
        spans, row = find_regex_spans(doc["text"]), result.pop(doc["doc_id"])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not result
