"""Detect and redact personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds candidate positions (anchors): at-signs, plus signs, colons, digits, URL schemes
and keywords such as "IBAN". A small parser then expands each anchor to its boundaries and validates the match.
Ordinary prose has few anchors, so it costs about one automaton step per character. No shuffle is required.

======= ===============================================================================================
Kind    What is reported
======= ===============================================================================================
email   A local part, an at-sign and a domain of at least two labels
ip      Four dot-separated numbers, each at most 255
card    13 to 19 digits, optionally separated by single spaces or hyphens, that pass the Luhn check
phone   A plus sign and 9 to 15 digits, optionally separated by spaces, parentheses, dots or hyphens
pan     A card number in printed format at either end of a longer run of numbers, e.g. before an expiry date
ipv6    A valid IPv6 address with a digit and at least three explicit groups
login   The username and password in a web, file or database URL
profile A URL whose path or query identifies a person, such as ``/~ann``, ``/users/ann`` or ``?email=ann``
dial    The 7 to 15 digits of a ``tel:`` or ``sms:`` URI without a country code
iban    After its keyword, an international bank account number with valid check digits
ssn     After its keyword, a United States social security number that could have been issued
account After a keyword such as "account no", an identifier of at most 34 characters with at least 6 digits
======= ===============================================================================================
"""

import re
from collections.abc import Callable
from functools import cache
from ipaddress import AddressValueError, IPv6Address
from string import ascii_letters, digits, hexdigits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from tillroll.llm.rows import sanitize_utf8_text
from tillroll.llm.tasks import ship_library

SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)

_TAG_ALIASES = {"pan": "card", "ipv6": "ip"}


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class ParseResult(NamedTuple):
    """The range consumed by a parser. It is not rescanned for the same kind, even if invalid."""

    start: int
    end: int
    valid: bool


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``: ``kind``, ``start`` and exclusive ``end``, in code points.

    Spans are sorted by kind, in ``ANCHORS`` order, and then by start. Matches are leftmost and do not
    overlap within a kind; different kinds may overlap.

    Null and empty texts have no spans, and long texts are scanned in full, in linear time. Returns one row per
    input row, including duplicates and rows with a null id, so empty input returns no rows.
    """
    ship_library(documents.sparkSession)

    @arrow_udf(from_arrow_type(SPANS_TYPE))
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_pii_spans(text.as_py() or "") for text in texts], SPANS_TYPE
        )

    return documents.select("doc_id", detect_spans(sanitize_utf8_text()).alias("spans"))


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with a tag such as ``<EMAIL>``.

    Overlapping spans are merged under the earliest span's tag, and the output contains no detectable spans. All
    rows and other columns are preserved. Text without PII, including null or empty text, is unchanged.
    """
    ship_library(documents.sparkSession)

    @arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_texts = (
            redact(text.as_py()) if text.is_valid else None for text in texts
        )
        return pa.array(redacted_texts, pa.string(), size=len(texts))

    return documents.withColumn("text", redact_batch(sanitize_utf8_text()))


def find_pii_spans(text: str) -> list[Span]:
    spans_by_kind: dict[str, list[Span]] = {kind: [] for kind in ANCHORS}
    cursors = dict.fromkeys(ANCHORS, 0)
    for last_index, (length, kinds) in _build_automaton().iter(text):
        start = last_index + 1 - length
        for kind in kinds:
            if start >= cursors[kind] and (
                result := ANCHORS[kind].parse(
                    text, start, last_index + 1, cursors[kind]
                )
            ):
                cursors[kind] = result.end
                if result.valid:
                    spans_by_kind[kind].append(Span(kind, result.start, result.end))
    return [span for spans in spans_by_kind.values() for span in spans]


def redact(text: str) -> str:
    """Replace PII with tags, repeating until no matches remain.

    Rescanning is needed because a number adjoining the digits of the next match is valid only once that is redacted.
    """
    while spans := find_pii_spans(text):
        text = _replace_spans_with_tags(text, spans)
    return text


def _replace_spans_with_tags(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= cursor:
            parts += [text[cursor:start], f"<{_TAG_ALIASES.get(kind, kind).upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _make_skipper(char_class: str) -> Callable[[str, int], int]:
    """Build a function that returns the end of the run of ``char_class`` characters starting at a given offset."""
    match = re.compile(f"[{char_class}]*").match
    return lambda text, at: match(text, at).end()


_skip_digits = _make_skipper("0-9")
_skip_label = _make_skipper("A-Za-z0-9-")
_skip_phone_chars = _make_skipper(" ().0-9-")
_skip_userinfo = _make_skipper("A-Za-z0-9._~%!$&'()*+,;=:-")
_skip_ipv6 = _make_skipper("0-9A-Fa-f:.")
_skip_url = _make_skipper("A-Za-z0-9._~%!$&*+,;=:/?#@-")
_EMAIL_LOCAL_PART_CHARACTERS = ascii_letters + digits + "._%+-"
#: Printed card number formats and the issuer prefixes of the major card networks.
_CARD_LAYOUT = re.compile(
    r"(?:\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})|\d{14,16})(?!\d)", re.ASCII
)
_CARD_ISSUER = re.compile("2[2-7]|3[4-7]|4|5[1-5]|6[025]")
_DIGIT_CONTINUATION = re.compile("[0-9][ -][0-9]")
_PROFILE_URL_MARKER = re.compile(
    r"(?i)/(?:~|@|(?:users?|profiles?|members?|people)/)\w|[?&](?:user(?:name|_?id)?|uid|e?mail|phone)=[\w%+]"
)
_KEYWORD_SUFFIX = re.compile(
    r"(?:[ _-]?(?:number|no|nr|id)\b)?[ .:#=\"']{1,4}(?:is )?", re.IGNORECASE
)
_MAX_IBAN_LENGTH = 34


def _scan_groups(
    text: str,
    start: int,
    skip_group: Callable[[str, int], int],
    separators: tuple[str, ...],
    most: float = float("inf"),
) -> tuple[int, int]:
    """Scan up to ``most`` groups delimited by single separators from ``start``; return the end offset and count."""
    end = skip_group(text, start)
    count = int(end > start)
    while (
        0 < count < most
        and text.startswith(separators, end)
        and (next_end := skip_group(text, end + 1)) > end + 1
    ):
        end, count = next_end, count + 1
    return end, count


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in digits]


def _find_run_start(text: str, end: int, floor: int, characters: str) -> int:
    """Return the start of the run of ``characters`` ending at ``end``, scanning back no further than ``floor``."""
    while end > floor and text[end - 1] in characters:
        end -= 1
    return end


def _parse_email(text: str, at: int, after: int, floor: int) -> ParseResult | None:
    start = _find_run_start(text, at, floor, _EMAIL_LOCAL_PART_CHARACTERS)
    end, num_labels = _scan_groups(text, after, _skip_label, (".",))
    return ParseResult(start, end, True) if start < at and num_labels > 1 else None


def _parse_ipv4(text: str, start: int, _after: int, _floor: int) -> ParseResult:
    end, num_octets = _scan_groups(text, start, _skip_digits, (".",), most=4)
    octets = (octet.lstrip("0") for octet in text[start:end].split("."))
    return ParseResult(
        start,
        end,
        num_octets == 4
        and all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets),
    )


def _parse_ipv6(text: str, colon: int, after: int, floor: int) -> ParseResult:
    """Parse an IPv6 address. The anchor colon is part of it or ends a preceding label, as in "node:2001:db8::1"."""
    start = _find_run_start(text, colon, floor, hexdigits)
    if (
        not _is_word_start(text, start)
        or start == colon
        and not text.startswith(":", after)
    ):
        start = after
    scan_end = _skip_ipv6(text, after)
    address = text[start:scan_end].rstrip(".:")
    end = start + len(address)
    num_groups = sum(map(bool, address.split(":")))
    if (
        num_groups >= 3
        and not text[end : end + 1].isalnum()
        and _is_ipv6(address)
        and _extract_digits(address)
    ):
        return ParseResult(start, end, True)
    return ParseResult(start, scan_end, False)


def _is_ipv6(address: str) -> bool:
    try:
        IPv6Address(address)
    except AddressValueError:
        return False
    return True


def _passes_luhn(card_number: str) -> bool:
    card_digits = _extract_digits(card_number)
    return (
        sum(card_digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2])
    ) % 10 == 0


def _parse_card(text: str, start: int, _after: int, _floor: int) -> ParseResult:
    end, num_groups = _scan_groups(text, start, _skip_digits, (" ", "-"))
    return ParseResult(
        start,
        end,
        13 <= end - start - (num_groups - 1) <= 19 and _passes_luhn(text[start:end]),
    )


def _parse_pan(text: str, start: int, _after: int, _floor: int) -> ParseResult:
    """Parse a card number (PAN) that has adjacent numbers on exactly one side.

    With none on either side it is a plain ``card``; with numbers on both sides it is more likely part of a table.
    """
    if _CARD_ISSUER.match(text, start) and (
        card_match := _CARD_LAYOUT.match(text, start)
    ):
        has_number_before = (
            start >= 2 and _DIGIT_CONTINUATION.match(text, start - 2) is not None
        )
        has_number_after = (
            _DIGIT_CONTINUATION.match(text, card_match.end() - 1) is not None
        )
        if has_number_before != has_number_after and _passes_luhn(card_match[0]):
            return ParseResult(start, card_match.end(), True)
    return ParseResult(start, _skip_digits(text, start), False)


def _extract_phone_number(text: str, start: int) -> str:
    return text[start : _skip_phone_chars(text, start)].rstrip(" ().-")


def _parse_international_phone(
    text: str, start: int, _after: int, _floor: int
) -> ParseResult:
    number = _extract_phone_number(text, start + 1)
    return ParseResult(
        start, start + 1 + len(number), 9 <= len(_extract_digits(number)) <= 15
    )


def _parse_url_credentials(
    text: str, _start: int, after: int, _floor: int
) -> ParseResult:
    end = _skip_userinfo(text, after)
    return ParseResult(
        after,
        end,
        end > after
        and text.startswith("@", end)
        and _skip_label(text, end + 1) > end + 1,
    )


def _parse_profile_url(text: str, at: int, after: int, floor: int) -> ParseResult:
    start = _find_run_start(text, at, floor, ascii_letters)
    url_body = text[after : _skip_url(text, after)].rstrip(".,;:!?")
    is_http = text[start:at].lower() in ("http", "https")
    return ParseResult(
        start,
        after + len(url_body),
        is_http and _PROFILE_URL_MARKER.search(url_body) is not None,
    )


def _parse_phone_after_keyword(
    text: str, start: int, after: int, _floor: int
) -> ParseResult:
    number = _extract_phone_number(text, after)
    end = after + len(number)
    return ParseResult(
        end - len(number.lstrip()),
        end,
        _is_word_start(text, start) and 7 <= len(_extract_digits(number)) <= 15,
    )


def _is_word_start(text: str, at: int) -> bool:
    return at == 0 or not text[at - 1].isalnum()


def _make_keyword_parser(
    parse_value: Callable[[str, int], ParseResult | None],
) -> Callable[..., ParseResult | None]:
    """Build a parser for a value that follows a keyword, as in "account no. 1234567"."""

    def parse(text: str, start: int, after: int, _floor: int) -> ParseResult | None:
        suffix_match = _KEYWORD_SUFFIX.match(text, after)
        return (
            parse_value(text, suffix_match.end())
            if suffix_match and _is_word_start(text, start)
            else None
        )

    return parse


@_make_keyword_parser
def _parse_iban(text: str, start: int) -> ParseResult | None:
    """Parse an IBAN, adding one group at a time until the checksum passes, since trailing words can look like groups."""
    for max_groups in range(1, _MAX_IBAN_LENGTH // 4 + 2):
        end, _ = _scan_groups(text, start, _skip_label, (" ",), max_groups)
        number = re.sub("[ -]", "", text[start:end])
        if (
            15 <= len(number) <= _MAX_IBAN_LENGTH
            and number[:2].isalpha()
            and number[2:4].isdigit()
        ):
            if (
                int(
                    "".join(
                        str(int(character, 36)) for character in number[4:] + number[:4]
                    )
                )
                % 97
                == 1
            ):
                return ParseResult(start, end, True)
    return None


@_make_keyword_parser
def _parse_ssn(text: str, start: int) -> ParseResult:
    end, _ = _scan_groups(
        text,
        start,
        _skip_digits,
        (" ", "-"),
        most=1 if _skip_digits(text, start) > start + 3 else 3,
    )
    number = re.sub("[ -]", "", text[start:end])
    area = number[:3]
    group = number[3:5]
    serial = number[5:]
    is_issuable = (
        "000" < area < "900" and area != "666" and group != "00" and serial != "0000"
    )
    return ParseResult(start, end, len(number) == 9 and is_issuable)


@_make_keyword_parser
def _parse_account(text: str, start: int) -> ParseResult | None:
    account_id = text[start : _skip_label(text, start)].rstrip("-")
    return (
        ParseResult(start, start + len(account_id), True)
        if len(account_id) <= _MAX_IBAN_LENGTH and len(_extract_digits(account_id)) >= 6
        else None
    )


class Anchor(NamedTuple):
    """The anchor strings and parser for one kind of PII.

    ``parse`` takes the text, the start and end of the matched anchor, and the lowest offset it may scan back to.
    """

    strings: tuple[str, ...]
    parse: Callable[[str, int, int, int], ParseResult | None]


ANCHORS = {
    "email": Anchor(("@",), _parse_email),
    "ip": Anchor(tuple(digits), _parse_ipv4),
    "card": Anchor(tuple(digits), _parse_card),
    "phone": Anchor(tuple(f"+{digit}" for digit in digits), _parse_international_phone),
    "pan": Anchor(tuple(digits), _parse_pan),
    "ipv6": Anchor((":",), _parse_ipv6),
    "login": Anchor(("://",), _parse_url_credentials),
    "profile": Anchor(("://",), _parse_profile_url),
    "dial": Anchor(("tel:", "sms:"), _parse_phone_after_keyword),
    "iban": Anchor(("iban",), _parse_iban),
    "ssn": Anchor(("ssn", "social security"), _parse_ssn),
    "account": Anchor(("account", "acct", "passport"), _parse_account),
}


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, anchor in ANCHORS.items():
        for pattern in {
            convert_case(pattern)
            for pattern in anchor.strings
            for convert_case in (str.lower, str.upper, str.title)
        }:
            _, kinds = automaton.get(pattern, (0, ()))
            automaton.add_word(pattern, (len(pattern), (*kinds, kind)))
    automaton.make_automaton()
    return automaton
