"""PII detection and masking by anchor expansion.

One Aho-Corasick pass finds every anchor in a text: at-signs, digits, URL schemes and keywords.
Each anchor triggers the parsers for its PII types, which expand it to a candidate for validation.
Text without anchors needs only that pass, and no shuffle is required.
"""

import string
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.llm import pii_parsers as parsers
from clickcast.llm.batches import arrow_schema, slice_batches, values
from clickcast.llm.frames import column

Span = tuple[str, int, int]

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_DIGITS = frozenset(string.digits)


@dataclass(frozen=True)
class PiiType:
    """A PII detection rule. A ``fallback`` match is reported only if no earlier span covers it."""

    name: str
    anchors: Sequence[str]
    parse: parsers.Parser
    is_valid: parsers.Check | None = None
    fallback: bool = False


def _case_variants(*keywords: str) -> list[str]:
    return sorted(
        {
            variant
            for kw in keywords
            for variant in (kw, kw.capitalize(), kw.title(), kw.upper())
        }
    )


_SCHEMES = (
    "http",
    "https",
    "ftp",
    "ssh",
    "smtp",
    "mysql",
    "postgres",
    "postgresql",
    "mongodb",
    "redis",
)
_SECRET_KEYWORDS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "api key",
    "apikey",
    "bearer",
)
_STREET_KEYWORDS = (
    "Street",
    "Avenue",
    "Ave",
    "Road",
    "Rd",
    "Boulevard",
    "Blvd",
    "Lane",
    "Drive",
)

PII_TYPES = (
    PiiType("email", ["@"], parsers.email),
    PiiType("ip", string.digits, parsers.dotted_quad, parsers.is_ipv4),
    PiiType("card", string.digits, parsers.digit_groups, parsers.is_card),
    PiiType(
        "phone", ["+"], parsers.international_phone, parsers.has_digit_count(9, 15)
    ),
    PiiType("ipv6", [":"], parsers.ipv6, parsers.is_ipv6),
    PiiType(
        "url_login",
        _case_variants(*(f"{scheme}://" for scheme in _SCHEMES)),
        parsers.url_login,
    ),
    PiiType(
        "local_phone",
        _case_variants("tel", "phone", "mobile", "fax"),
        parsers.phone_after_keyword,
        parsers.has_digit_count(7, 15),
    ),
    PiiType("iban", _case_variants("iban"), parsers.cued_iban),
    PiiType(
        "account",
        _case_variants("account", "acct", "konto", "compte", "cuenta"),
        parsers.digits_after_keyword,
        parsers.has_digit_count(6, 20),
    ),
    PiiType("ssn", _case_variants("ssn", "social security"), parsers.ssn_after_keyword),
    PiiType(
        "secret",
        _case_variants(*_SECRET_KEYWORDS),
        parsers.secret_after_keyword,
        parsers.is_secret,
    ),
    PiiType("address", _case_variants(*_STREET_KEYWORDS), parsers.street_address),
    # Fallbacks: a card or phone number fails the validation above if another number adjoins it.
    PiiType(
        "run_on_card",
        string.digits,
        parsers.bare_number,
        parsers.is_card,
        fallback=True,
    ),
    PiiType("run_on_phone", ["+"], parsers.international_phone_groups, fallback=True),
)


class PiiScanner:
    """Finds PII spans in a text, sorted by start offset and then by PII type order.

    Each type matches its leftmost non-overlapping candidates. A candidate that fails validation is
    discarded, and no part of it is retried for that type. Spans of different types may overlap.
    """

    def __init__(self, pii_types: Sequence[PiiType] = PII_TYPES):
        self._kinds = pii_types
        types_by_anchor = defaultdict(list)
        for rank, pii_type in enumerate(pii_types):
            for anchor in pii_type.anchors:
                types_by_anchor[anchor].append((rank, pii_type))
        self._anchors = ahocorasick.Automaton()
        for anchor, ranked_types in types_by_anchor.items():
            self._anchors.add_word(anchor, (anchor, ranked_types))
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[Span]:
        matches, scan_offsets = [], [0] * len(self._kinds)
        for last_idx, (anchor, ranked_types) in self._anchors.iter(text):
            # Only the first digit of a number is an anchor.
            if anchor in _DIGITS and text[last_idx - 1 : last_idx] in _DIGITS:
                continue
            start = last_idx + 1 - len(anchor)
            for rank, pii_type in ranked_types:
                min_start = scan_offsets[rank]
                if start >= min_start and (
                    bounds := pii_type.parse(text, start, last_idx + 1, min_start)
                ):
                    scan_offsets[rank] = bounds[1]
                    if pii_type.is_valid is None or pii_type.is_valid(text, *bounds):
                        matches.append((bounds[0], rank, bounds[1]))
        spans, max_end = [], 0
        for start, rank, end in sorted(matches):
            if end > max_end or not self._kinds[rank].fallback:
                spans.append((self._kinds[rank].name, start, end))
            max_end = max(max_end, end)
        return spans

    def masked(self, text: str) -> str:
        parts, offset = [], 0
        for kind, start, end in self.spans(text):
            if start >= offset:
                parts += [text[offset:start], f"[{kind.upper()}]"]
            offset = max(offset, end)
        return "".join([*parts, text[offset:]])


def detect_pii(
    docs: DataFrame, pii_types: Sequence[PiiType] = PII_TYPES, text_col: str = "text"
) -> DataFrame:
    """Add a ``spans`` column with each match's ``kind``, and ``start`` and ``end`` in code points.

    Every row, including duplicates, is preserved and scanned in full. Null or empty text has no
    spans. An existing ``spans`` column is overwritten, and empty input gives empty output.
    """
    spans = _apply_scan_udf(
        column(text_col),
        pii_types,
        _SPANS_TYPE,
        lambda scanner, text: scanner.spans(text or ""),
    )
    return docs.withColumn("spans", spans)


def mask_pii(
    docs: DataFrame, pii_types: Sequence[PiiType] = PII_TYPES, text_col: str = "text"
) -> DataFrame:
    """Replace each match with a placeholder like ``[EMAIL]``; overlaps share the first match's.

    All rows and all unmatched text are preserved. Null text stays null.
    """
    masked = _apply_scan_udf(
        column(text_col),
        pii_types,
        "string",
        lambda scanner, text: text and scanner.masked(text),
    )
    return docs.withColumn(text_col, masked)


def _apply_scan_udf(
    text: Column, pii_types: Sequence[PiiType], result_type: str, scan_fn: Callable
) -> Column:
    arrow_type = arrow_schema(f"result {result_type}").field(0).type

    @F.arrow_udf(result_type)
    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = PiiScanner(pii_types)
        for batch in slice_batches(
            (pa.record_batch({"text": chunk}) for chunk in texts), "text"
        ):
            yield pa.array(
                [scan_fn(scanner, text) for text in values(batch["text"])], arrow_type
            )

    return scan(text.cast("string"))
