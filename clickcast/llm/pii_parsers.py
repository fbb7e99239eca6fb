"""Parsers that expand an anchor to a candidate PII span, and validators for those candidates.

A parser takes a text, the anchor's start and end, and ``floor``, the earliest allowed start offset.
It returns the start and end of a candidate, or None. It scans only outwards from its anchor.
"""

import ipaddress
import re
import string
from collections.abc import Callable

Bounds = tuple[int, int] | None
Parser = Callable[[str, int, int, int], Bounds]
Check = Callable[[str, int, int], bool]

_EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_IPV6_CHARS = frozenset(string.hexdigits + ":")
_NOT_DIGITS = re.compile(r"[^0-9]+")

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_QUAD = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9]++")
_INTERNATIONAL_PHONE_GROUPS = re.compile(
    r"\+[0-9](?:[ ().-]{0,3}[0-9]){8,14}(?![0-9]|[.-][0-9])"
)
_STREET_ADDRESS_PREFIX = re.compile(
    r"(?<![\w.-])[0-9]{1,5}[A-Za-z]? (?:[A-Z0-9][\w'.-]* ){1,4}\Z"
)
_MAX_STREET_CHARS = 80
_HEX_GROUPS = re.compile(r"[0-9A-Fa-f:]*+")
_URL_USERINFO = re.compile(r"[^\s/?#@<>\"']++(?=@[\w\[])")

# Matches the separator between a keyword and its value, as in `account no.: 12` or `"token" = "ab`.
_KEYWORD_SEPARATOR = re.compile(
    r"(?i: ?(?:number|no\.?|nr\.?|id))?[\"']? {0,3}(?:[:=#]|is\b)? {0,3}[\"']?"
)
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_SOCIAL_SECURITY = re.compile(
    r"(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}(?![0-9])"
)
_LOCAL_PHONE = re.compile(r"\(?[0-9][ ().0-9-]{5,22}[0-9]")
_SECRET = re.compile(r"[A-Za-z0-9_+/=!@#$%^&*~-]++(?:\.[A-Za-z0-9_-]++)*+")


def email(text: str, start: int, end: int, floor: int) -> Bounds:
    local_start = _find_run_start(text, start, floor, _EMAIL_LOCAL_CHARS)
    domain = _DOMAIN.match(text, end)
    return (local_start, domain.end()) if local_start < start and domain else None


def ipv6(text: str, start: int, end: int, floor: int) -> Bounds:
    return (
        _find_run_start(text, start, floor, _IPV6_CHARS),
        _HEX_GROUPS.match(text, end).end(),
    )


def url_login(text: str, start: int, end: int, floor: int) -> Bounds:
    """Match the username and password between a URL's scheme and its host."""
    userinfo = _URL_USERINFO.match(text, end)
    return userinfo.span() if userinfo else None


def street_address(text: str, start: int, end: int, floor: int) -> Bounds:
    """Match an address by scanning back from a suffix like "Street" to the house number."""
    match = _STREET_ADDRESS_PREFIX.search(
        text, max(floor, start - _MAX_STREET_CHARS), start
    )
    return (match.start(), end) if match and not text[end : end + 1].isalpha() else None


def _make_anchored_parser(pattern: re.Pattern) -> Parser:
    def parse(text: str, start: int, end: int, floor: int) -> Bounds:
        match = pattern.match(text, start)
        return match.span() if match else None

    return parse


def _make_keyword_parser(pattern: re.Pattern) -> Parser:
    def parse(text: str, start: int, end: int, floor: int) -> Bounds:
        if text[start - 1 : start].isalpha() or text[end : end + 1].isalpha():
            return None
        match = pattern.match(text, _KEYWORD_SEPARATOR.match(text, end).end())
        return match.span() if match else None

    return parse


dotted_quad = _make_anchored_parser(_DOTTED_QUAD)
digit_groups = _make_anchored_parser(_DIGIT_GROUPS)
international_phone = _make_anchored_parser(_INTERNATIONAL_PHONE)
bare_number = _make_anchored_parser(_NUMBER)
international_phone_groups = _make_anchored_parser(_INTERNATIONAL_PHONE_GROUPS)
digits_after_keyword = _make_keyword_parser(_DIGIT_GROUPS)
phone_after_keyword = _make_keyword_parser(_LOCAL_PHONE)
secret_after_keyword = _make_keyword_parser(_SECRET)
ssn_after_keyword = _make_keyword_parser(_SOCIAL_SECURITY)
_iban_candidate_after_keyword = _make_keyword_parser(_IBAN)


def cued_iban(text: str, start: int, end: int, floor: int) -> Bounds:
    """Match the longest run of groups with a valid IBAN checksum; an uppercase word may follow."""
    iban_start, iban_end = _iban_candidate_after_keyword(text, start, end, floor) or (
        0,
        0,
    )
    while iban_end - iban_start >= 15:
        iban = text[iban_start:iban_end].replace(" ", "")
        if int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1:
            return iban_start, iban_end
        iban_end = text.rfind(" ", iban_start, iban_end)
    return None


def is_ipv4(text: str, start: int, end: int) -> bool:
    octets = (octet.lstrip("0") for octet in text[start:end].split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_ipv6(text: str, start: int, end: int) -> bool:
    """Check for a standalone IPv6 address of 3+ groups, excluding names like ``face::add``."""
    candidate = text[start:end]
    if text[start - 1 : start].isalnum() or text[end : end + 1].isalnum():
        return False
    if sum(map(bool, candidate.split(":"))) < 3:
        return False
    try:
        ipaddress.IPv6Address(candidate)
    except ValueError:
        return False
    return True


def is_card(text: str, start: int, end: int) -> bool:
    """Check for 12 to 19 digits with a valid Luhn checksum."""
    digits = _NOT_DIGITS.sub("", text[start:end])
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def has_digit_count(min_digits: int, max_digits: int) -> Check:
    return (
        lambda text, start, end: min_digits
        <= len(_NOT_DIGITS.sub("", text[start:end]))
        <= max_digits
    )


def is_secret(text: str, start: int, end: int) -> bool:
    """Check for 8+ characters with letters and digits, to exclude plain words after a keyword."""
    candidate = text[start:end]
    return (
        len(candidate) >= 8
        and any(map(str.isdigit, candidate))
        and any(map(str.isalpha, candidate))
    )


def _find_run_start(text: str, pos: int, floor: int, chars: frozenset[str]) -> int:
    while pos > floor and text[pos - 1] in chars:
        pos -= 1
    return pos
