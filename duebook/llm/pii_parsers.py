"""Parsers that expand an anchor match into a PII span and validate it.

Each parser takes the text, the anchor's start and end offsets, and ``floor``, the offset it has
already consumed up to. It returns the new consumed offset and the spans it found. Anchors before
that offset are skipped, so a parser never consumes the same range of text twice.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable
from typing import NamedTuple


class Span(NamedTuple):
    """A range of code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


ParseResult = tuple[int, list[Span]]
Parser = Callable[[str, int, int, int], ParseResult]

CARD_DIGITS = range(12, 20)
PHONE_DIGITS = range(9, 16)
LOCAL_PHONE_DIGITS = range(7, 16)
ACCOUNT_DIGITS = range(6, 35)
IBAN_LENGTHS = range(15, 35)

# Common credential prefixes, each mapped to a regex for the rest of the token.
TOKEN_PATTERNS = {
    "AIza": r"[\w-]{35}",
    "AKIA": r"[A-Z0-9]{16}",
    "eyJ": r"[\w-]{10,}\.[\w-]{10,}\.[\w-]{10,}",
    "gho_": r"[A-Za-z0-9]{36}",
    "ghp_": r"[A-Za-z0-9]{36}",
    "sk_live_": r"[A-Za-z0-9]{20,}",
    "xoxb-": r"[0-9]+-[A-Za-z0-9-]{20,}",
    "xoxp-": r"[0-9]+-[A-Za-z0-9-]{20,}",
}

_MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_ACCENTED_MAILBOX_CHARACTERS = _MAILBOX_CHARACTERS.union(
    map(chr, range(0xC0, 0x250))
) - set("×÷")
_IPV6_CHARACTERS = frozenset(string.hexdigits + ":")

_DIGITS = re.compile(r"[0-9]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[A-Za-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]+)+", re.I
)
_IPV4_REST = re.compile(r"(?:\.[0-9]+){3}")
_IPV6_REST = re.compile(r"[0-9A-Fa-f:]*(?:(?:\.[0-9]{1,3}){3})?")
_DIGIT_CHAIN = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PRINTED_CARD = re.compile(
    r"(?<![0-9])(?=([0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\2[0-9]{4}\2[0-9]{4})(?![0-9]))"
)
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LABEL_END = r"""(?: (?:number|no\.?|id))?["']?[ \t]{0,3}[:=#№]?[ \t]{0,3}["']?"""
_LABELLED_PHONE = re.compile(
    _LABEL_END + r"(\(?[0-9][ ().0-9-]{5,24}[0-9])(?!\w)", re.I
)
_LABELLED_ACCOUNT = re.compile(
    _LABEL_END + r"([A-Z]{0,2}[0-9](?:[ -]?[0-9]){5,33})(?!\w)", re.I
)
_IBAN = re.compile(r"(?:(?<!\w)|(?<=IBAN))[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_ASSIGNED_SECRET = re.compile(
    r"""["']?[ \t]{0,3}[:=][ \t]{0,3}(?:"([^"\s]{6,})"|'([^'\s]{6,})'|([\w+/.~-]{8,}=*))"""
)
_BEARER_SECRET = re.compile(r"[\w+/.~-]{20,}=*", re.ASCII)
_TOKEN_RUN = re.compile(r"[\w.-]*", re.ASCII)
_TOKEN = re.compile(
    rf"(?:{'|'.join(map(''.join, TOKEN_PATTERNS.items()))})(?!\w)", re.ASCII
)
_PRIVATE_KEY = re.compile(
    r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----(?:\s+[A-Za-z0-9+/=]{40,})*"
    r"(?:[\sA-Za-z0-9+/=]{0,4096}-----END \1-----)?"
)
_URL_REST = re.compile(r"""([^\s<>"'/?#]*)[^\s<>"']*""")
_PERSONAL_PARAMETER = re.compile(
    r"[?&](?:e?mail|user(?:name|_?id)?|phone|(?:access_)?token|session(?:_?id)?|password)=[^&]",
    re.I,
)
_HOUSE_AND_STREET = re.compile(
    r"(?<![\w.,-])[0-9]{1,5}[A-Za-z]?(?: [A-Z0-9][\w.'-]{1,19}){1,3}\Z"
)
_HOUSE_AND_STREET_CHARS = 70
_HOUSE_BEFORE = re.compile(r"(?<![\w.,-])[0-9]{1,4}(?: bis| ter)?,? \Z")
_HOUSE_BEFORE_CHARS = 10
_HOUSE_AFTER = re.compile(r",? [0-9]{1,4}[a-z]?(?![\w-]|[.,][0-9])")
_STREET_NAME = re.compile(
    r"(?:(?: (?:de|del|des|du|la|las|los)){0,2} [A-ZÀ-Ý][\w'-]{1,24}){1,3}"
)
_STREET_STEM = re.compile(r"(?<![\w-])[A-ZÄÖÜ][\w-]{2,30} ?\Z")
_STREET_STEM_CHARS = 32


def email(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an email address: a local part, an at-sign and a dotted domain.

    An ``email`` span stops at an accented letter; the full address is then added as a ``mailbox``.
    """
    if not (domain := _DOMAIN.match(text, end)):
        return end, []
    ascii_start = _find_run_start(text, start, floor, _MAILBOX_CHARACTERS)
    full_start = _find_run_start(text, ascii_start, floor, _ACCENTED_MAILBOX_CHARACTERS)
    mailbox_spans = (
        [Span("mailbox", full_start, domain.end())] if full_start < ascii_start else []
    )
    if ascii_start == start:
        return end, mailbox_spans
    return domain.end(), [Span("email", ascii_start, domain.end()), *mailbox_spans]


def spelt_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an obfuscated email address with a bracketed "at" and, optionally, "dot"."""
    local_end = start - (start > floor and text[start - 1] == " ")
    local_start = _find_run_start(text, local_end, floor, _ACCENTED_MAILBOX_CHARACTERS)
    domain = _OBFUSCATED_DOMAIN.match(text, end)
    if local_start == local_end or not domain:
        return end, []
    return domain.end(), [Span("mailbox", local_start, domain.end())]


def ipv4(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IPv4 address: four dot-separated octets, each at most 255."""
    end = _DIGITS.match(text, start).end()
    if not (rest := _IPV4_REST.match(text, end)):
        return end, []
    octets = (octet.lstrip("0") for octet in text[start : rest.end()].split("."))
    valid = all((len(octet), octet) <= (3, "255") for octet in octets)
    return rest.end(), [Span("ip", start, rest.end())] if valid else []


def ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IPv6 address. Matches with under three groups are skipped as likely source code."""
    ip_start = _find_run_start(text, start, floor, _IPV6_CHARACTERS)
    end = _IPV6_REST.match(text, end).end()
    address = text[ip_start:end]
    if sum(map(bool, address.split(":"))) < 3 or not _has_word_boundaries(
        text, ip_start, end
    ):
        return end, []
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return end, []
    return end, [Span("ipv6", ip_start, end)]


def card(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a card number: a digit sequence that passes the Luhn check.

    A card number adjacent to another number is matched by its printed format instead, and
    reported as an ``account``.
    """
    end = _DIGIT_CHAIN.match(text, start).end()
    if _is_card(text[start:end]):
        return end, [Span("card", start, end)]
    candidates = _PRINTED_CARD.finditer(text, start, end)
    return end, [
        Span("account", *match.span(1)) for match in candidates if _is_card(match[1])
    ]


def phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an international phone number.

    An overlong match is truncated at a digit group boundary and reported as a ``tel``.
    """
    if not (match := _PHONE.match(text, start)):
        return end, []
    n_digits, span_end = 0, None
    for group in _DIGITS.finditer(text, start, match.end()):
        n_digits += len(group[0])
        if n_digits in PHONE_DIGITS:
            span_end = group.end()
    kind = "phone" if span_end == match.end() else "tel"
    return match.end(), [Span(kind, start, span_end)] if span_end else []


def labelled_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a phone number without a country code after a label such as "tel"."""
    return _parse_labelled_number(
        text, start, end, "tel", _LABELLED_PHONE, LOCAL_PHONE_DIGITS
    )


def account(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an account or identity document number after a label such as "passport"."""
    return _parse_labelled_number(
        text, start, end, "account", _LABELLED_ACCOUNT, ACCOUNT_DIGITS
    )


def iban(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IBAN: the longest run of whole groups from a country code that passes mod-97."""
    match = _IBAN.match(text, start - 2) if start - 2 >= floor else None
    groups = match[0].split(" ") if match else []
    while groups and not _is_iban("".join(groups)):
        groups.pop()
    if not groups:
        return _DIGITS.match(text, start).end(), []
    end = match.start() + len(" ".join(groups))
    return end, [Span("iban", match.start(), end)]


def secret(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a value assigned to a credential key. It must be quoted or mix letters and digits."""
    if not (match := _ASSIGNED_SECRET.match(text, end)):
        return end, []
    valid = match[3] is None or _has_letters_and_digits(match[3])
    return match.end(), [Span("secret", *match.span(match.lastindex))] if valid else []


def bearer_token(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse the bearer token in an HTTP Authorization header."""
    if not (match := _BEARER_SECRET.match(text, end)):
        return end, []
    return match.end(), (
        [Span("secret", *match.span())] if _has_letters_and_digits(match[0]) else []
    )


def issued_token(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a credential that matches one of :data:`TOKEN_PATTERNS`; no label is required."""
    match = _TOKEN.match(text, start)
    end = _TOKEN_RUN.match(text, end).end()
    valid = match and _has_word_boundaries(text, *match.span())
    return end, [Span("secret", *match.span())] if valid else []


def private_key(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a PEM private key through its footer, or its last full line if truncated."""
    if not (match := _PRIVATE_KEY.match(text, start)):
        return end, []
    return match.end(), [Span("secret", *match.span())]


def personal_url(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a URL that contains credentials or a personally identifying query parameter."""
    rest = _URL_REST.match(text, end)
    has_pii = "@" in rest[1] or _PERSONAL_PARAMETER.search(rest[0])
    span_end = end + len(rest[0].rstrip(".,;:!?)]"))
    return rest.end(), [Span("url", start, span_end)] if has_pii else []


def street_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an English address: a house number, a capitalised name and a street suffix."""
    match = _HOUSE_AND_STREET.search(
        text, max(floor, start - _HOUSE_AND_STREET_CHARS), start
    )
    valid = match and _has_word_boundaries(text, match.start(), end)
    return end, [Span("address", match.start(), end)] if valid else []


def street_then_name(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a French or Spanish address: street type and name, with a number before or after."""
    name = None if text[start - 1 : start].isalnum() else _STREET_NAME.match(text, end)
    if not name:
        return end, []
    if house_number := _HOUSE_BEFORE.search(
        text, max(floor, start - _HOUSE_BEFORE_CHARS), start
    ):
        return name.end(), [Span("address", house_number.start(), name.end())]
    if house_number := _HOUSE_AFTER.match(text, name.end()):
        return house_number.end(), [Span("address", start, house_number.end())]
    return end, []


def street_then_house(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a German address: a name ending in a street suffix, followed by a house number."""
    house_number = _HOUSE_AFTER.match(text, end)
    stem = house_number and _STREET_STEM.search(
        text, max(floor, start - _STREET_STEM_CHARS), start
    )
    if not stem:
        return end, []
    return house_number.end(), [Span("address", stem.start(), house_number.end())]


def _parse_labelled_number(
    text: str,
    start: int,
    end: int,
    kind: str,
    pattern: re.Pattern,
    valid_digit_counts: range,
) -> ParseResult:
    match = None if text[start - 1 : start].isalnum() else pattern.match(text, end)
    if not match or sum(map(str.isdigit, match[1])) not in valid_digit_counts:
        return end, []
    return match.end(), [Span(kind, *match.span(1))]


def _find_run_start(text: str, end: int, floor: int, characters: frozenset[str]) -> int:
    while end > floor and text[end - 1] in characters:
        end -= 1
    return end


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    return not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())


def _has_letters_and_digits(value: str) -> bool:
    return any(map(str.isdigit, value)) and any(map(str.isalpha, value))


def _is_card(candidate: str) -> bool:
    digits = candidate.replace(" ", "").replace("-", "")
    if len(digits) not in CARD_DIGITS:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_iban(code: str) -> bool:
    if len(code) not in IBAN_LENGTHS or 2 * sum(map(str.isdigit, code)) < len(code):
        return False
    numeric_code = "".join(str(int(character, 36)) for character in code[4:] + code[:4])
    return int(numeric_code) % 97 == 1
