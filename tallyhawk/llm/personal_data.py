"""Detect and redact personal data (PII) by parsing around anchor matches.

A single Aho-Corasick pass finds candidate positions (anchors): at-signs, digits, URL schemes and
keywords. A parser for each entity type then expands from its anchor, finds the span boundaries and
validates the value. Ordinary prose is therefore scanned once, regardless of the number of entity types.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhawk.llm.batches import map_texts


class Span(NamedTuple):
    """A detected entity. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class ParseResult(NamedTuple):
    """The range parsed from an anchor. It is not rescanned for the same entity type, even if invalid."""

    start: int
    end: int
    is_valid: bool = True


class Anchor(NamedTuple):
    """An anchor match in ``text``. ``floor`` is the end offset of the entity type's previous parse result."""

    text: str
    start: int
    end: int
    floor: int


class EntityType(NamedTuple):
    name: str
    anchors: Sequence[str]
    parse: Callable[[Anchor], ParseResult | None]


_LOCAL_PART_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++", re.IGNORECASE
)
_HANDLE = re.compile(r"(?<![\w.%+@/:-])@[A-Za-z_]\w{2,29}+(?![\w(@]|\.\w)")
_DOTTED_QUAD = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL_REST = re.compile(r"""[^\s<>"']*[^\s<>"'.,;:!?)\]]""")
_PERSONAL_URL = re.compile(
    r"^[^/?#]*@|/[~@]\w|/(?:users?|profiles?)/\w|[?&](?:user|email|token|session)\w{0,8}="
)
_HOUSE_AND_STREET = re.compile(
    r"(?<![\w.-])[0-9]{1,5}[A-Za-z]? (?:[A-Z0-9][\w'.-]{0,19} ){1,3}\Z"
)
_MAX_HOUSE_AND_STREET_LENGTH = 70

# The separator allowed between a keyword and its value, followed by the value patterns.
_KEYWORD_SUFFIX = r"(?i:[ .]?(?:number|no|nr|id))?[ \t.:#=]{1,5}"
_IBAN = re.compile(
    _KEYWORD_SUFFIX + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
)
_ACCOUNT = re.compile(_KEYWORD_SUFFIX + r"([0-9](?:[ -]?[0-9]){5,19}+)(?![ -]?[0-9])")
_SOCIAL_SECURITY = re.compile(
    _KEYWORD_SUFFIX
    + r"((?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4})\b"
)
_LOCAL_PHONE = re.compile(
    _KEYWORD_SUFFIX + r"(\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14})(?![0-9])"
)
_SECRET = re.compile(
    r"""["']?[ \t]{0,3}[:=][ \t]{0,3}["']?((?=[A-Za-z_/+-]{0,64}[0-9])[A-Za-z0-9_/+-]{8,})"""
)
_KEY_BODY = re.compile(r"[A-Z0-9]{16}(?![A-Za-z0-9])")


def _find_local_part_start(anchor: Anchor, end: int) -> int:
    start = end
    while start > anchor.floor and anchor.text[start - 1] in _LOCAL_PART_CHARACTERS:
        start -= 1
    return start


def _parse_email(anchor: Anchor) -> ParseResult | None:
    start = _find_local_part_start(anchor, anchor.start)
    domain = _DOMAIN.match(anchor.text, anchor.end)
    return ParseResult(start, domain.end()) if domain and start < anchor.start else None


def _parse_obfuscated_email(anchor: Anchor) -> ParseResult | None:
    end = anchor.start - anchor.text.endswith(" ", 0, anchor.start)
    start = _find_local_part_start(anchor, end)
    domain = _OBFUSCATED_DOMAIN.match(anchor.text, anchor.end)
    return ParseResult(start, domain.end()) if domain and start < end else None


def _parse_personal_url(anchor: Anchor) -> ParseResult | None:
    match = _URL_REST.match(anchor.text, anchor.end)
    return match and ParseResult(
        anchor.start, match.end(), bool(_PERSONAL_URL.search(match[0]))
    )


def _parse_street_address(anchor: Anchor) -> ParseResult | None:
    if anchor.text[anchor.end : anchor.end + 1].isalnum():
        return None
    search_start = max(anchor.floor, anchor.start - _MAX_HOUSE_AND_STREET_LENGTH)
    match = _HOUSE_AND_STREET.search(anchor.text, search_start, anchor.start)
    return match and ParseResult(match.start(), anchor.end)


def _parse_access_key(anchor: Anchor) -> ParseResult | None:
    match = _KEY_BODY.match(anchor.text, anchor.end)
    return match and ParseResult(anchor.start, match.end(), _starts_word(anchor))


def _starts_word(anchor: Anchor) -> bool:
    return anchor.start == 0 or not anchor.text[anchor.start - 1].isalnum()


def _make_anchored_parser(
    pattern: re.Pattern, is_valid: Callable[[str], bool] = bool
) -> Callable[[Anchor], ParseResult | None]:
    """Build a parser for values that start with their anchor."""

    def parse(anchor: Anchor) -> ParseResult | None:
        match = pattern.match(anchor.text, anchor.start)
        return match and ParseResult(*match.span(), is_valid(match[0]))

    return parse


def _make_keyword_parser(
    pattern: re.Pattern, is_valid: Callable[[str], bool] = bool
) -> Callable[[Anchor], ParseResult | None]:
    """Build a parser for values that follow a keyword."""

    def parse(anchor: Anchor) -> ParseResult | None:
        match = pattern.match(anchor.text, anchor.end) if _starts_word(anchor) else None
        return match and ParseResult(*match.span(1), is_valid(match[1]))

    return parse


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _case_variants(*keywords: str) -> list[str]:
    return sorted(
        {
            variant
            for word in keywords
            for variant in (word, word.capitalize(), word.title(), word.upper())
        }
    )


# Entity types that are detected by their format alone.
BASE_ENTITY_TYPES = (
    EntityType("email", ["@"], _parse_email),
    EntityType(
        "ip", list(string.digits), _make_anchored_parser(_DOTTED_QUAD, _is_ip_address)
    ),
    EntityType(
        "card",
        list(string.digits),
        _make_anchored_parser(_GROUPED_DIGITS, _is_card_number),
    ),
    EntityType(
        "phone", ["+"], _make_anchored_parser(_INTERNATIONAL_PHONE, _is_phone_number)
    ),
)

ENTITY_TYPES = (
    *BASE_ENTITY_TYPES,
    EntityType(
        "spelled_email", _case_variants("[at]", "(at)"), _parse_obfuscated_email
    ),
    EntityType("handle", ["@"], _make_anchored_parser(_HANDLE)),
    EntityType(
        "personal_url",
        _case_variants("http://", "https://", "ftp://", "sftp://", "ssh://"),
        _parse_personal_url,
    ),
    EntityType(
        "street_address",
        ["Street", "Avenue", "Road", "Lane", "Drive", "Boulevard"],
        _parse_street_address,
    ),
    EntityType(
        "local_phone",
        _case_variants("tel", "telephone", "phone", "mobile", "fax"),
        _make_keyword_parser(_LOCAL_PHONE),
    ),
    EntityType("iban", _case_variants("iban"), _make_keyword_parser(_IBAN, _is_iban)),
    EntityType(
        "account",
        _case_variants("account", "acct", "konto", "compte", "cuenta"),
        _make_keyword_parser(_ACCOUNT),
    ),
    EntityType(
        "social_security",
        _case_variants("ssn", "social security"),
        _make_keyword_parser(_SOCIAL_SECURITY),
    ),
    EntityType(
        "secret",
        _case_variants("password", "passwd", "secret", "token", "api_key", "apikey"),
        _make_keyword_parser(_SECRET),
    ),
    EntityType("access_key", ["AKIA"], _parse_access_key),
)


class Scanner:
    """A reusable scanner that finds spans of the given entity types in text."""

    def __init__(self, entity_types: Sequence[EntityType] = ENTITY_TYPES):
        self.kinds = entity_types
        anchor_to_type_ids = defaultdict(list)
        for type_id, entity_type in enumerate(entity_types):
            for anchor in entity_type.anchors:
                anchor_to_type_ids[anchor].append(type_id)
        self._automaton = ahocorasick.Automaton()
        for anchor, type_ids in anchor_to_type_ids.items():
            self._automaton.add_word(anchor, (len(anchor), type_ids))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return each entity type's leftmost matches, ordered by type, then start. Only different types can overlap."""
        return [
            Span(self.kinds[type_id].name, start, end)
            for type_id, start, end in sorted(self._read(text))
        ]

    def redact(self, text: str) -> str:
        """Replace each span with a ``<KIND>`` placeholder. Overlapping spans are merged and take the first's type."""
        parts, cursor = [], 0
        for span in sorted(self.spans(text), key=lambda span: (span.start, -span.end)):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
            cursor = max(cursor, span.end)
        return "".join(parts) + text[cursor:]

    def _read(self, text: str) -> Iterator[tuple[int, int, int]]:
        cursors = [0] * len(self.kinds)
        for last_idx, (length, type_ids) in self._automaton.iter(text):
            start = last_idx + 1 - length
            for type_id in type_ids:
                if start < cursors[type_id]:
                    continue
                if result := self.kinds[type_id].parse(
                    Anchor(text, start, last_idx + 1, cursors[type_id])
                ):
                    cursors[type_id] = result.end
                    if result.is_valid:
                        yield type_id, result.start, result.end


def find_personal_data(
    docs: DataFrame, entity_types: Sequence[EntityType] = ENTITY_TYPES
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of ``(kind, start, end)``, for each input row.

    Requires no shuffle. Null or empty text has no spans, and long texts are scanned in full in linear time.
    Null ids and duplicate rows pass through, other columns are ignored, and empty input produces empty output.
    """
    scanner = Scanner(entity_types)

    def scan_batch(texts: pa.Array) -> dict[str, list]:
        return {"spans": [scanner.spans(text) for text in texts.to_pylist()]}

    return map_texts(
        docs,
        ["doc_id"],
        scan_batch,
        "spans array<struct<kind: string, start: bigint, end: bigint>>",
    )


def redact_personal_data(
    docs: DataFrame, entity_types: Sequence[EntityType] = ENTITY_TYPES
) -> DataFrame:
    """Return ``doc_id`` and ``text`` with every ``find_personal_data`` span redacted. Null text becomes empty."""
    scanner = Scanner(entity_types)

    def redact_batch(texts: pa.Array) -> dict[str, list]:
        return {"text": [scanner.redact(text) for text in texts.to_pylist()]}

    return map_texts(docs, ["doc_id"], redact_batch, "text string")
