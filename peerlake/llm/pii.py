"""Detect PII by matching regex patterns, validating the matches and scoring them in context.

Each row is processed independently, so there is no shuffle and duplicate rows get the same result.
A null or empty text has no spans. Every pattern runs in linear time, however long the text is.
"""

import ipaddress
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import regex
from pyspark.sql import Column

from peerlake.llm.batches import apply_row_udf
from peerlake.llm.documents import sanitise_text

# Spans are sorted by kind in this order, then by start offset.
PII_KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "routing")
SPANS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, score: double, base: boolean>>"
)

# Context words that raise the score for each PII kind, in English, German, French and Spanish.
SUPPORTING_WORDS = {
    "email": {"email", "mail", "contact", "kontakt", "courriel", "correo"},
    "ip": {"ip", "ipv6", "address", "host", "server", "client", "adresse", "dirección"},
    "card": {
        "card",
        "credit",
        "debit",
        "visa",
        "mastercard",
        "karte",
        "carte",
        "tarjeta",
    },
    "phone": {
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    },
    "iban": {"iban", "account", "bank", "konto", "compte", "cuenta"},
    "ssn": {"ssn", "social", "taxpayer"},
    "routing": {"routing", "aba", "wire"},
}
# Context words that lower the score because they suggest a non-PII number in the same format.
OPPOSING_WORDS = {
    "version",
    "build",
    "isbn",
    "sku",
    "serial",
    "order",
    "invoice",
    "tracking",
}
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3

_WORD = regex.compile(r"\w+")
_PREFILTER_CHARS = "@0123456789"


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float
    base: bool


class Detector(NamedTuple):
    """A regex ``pattern``, its validator ``confirms``, and the initial ``score`` of valid matches.

    A match that fails validation is retried without its trailing ``optional`` group captures.
    """

    kind: str
    score: float
    confirms: Callable[[str], bool]
    pattern: str


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_card(match: str) -> bool:
    """Validate a card number: 13 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(match)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def is_iban(match: str) -> bool:
    """Validate an IBAN's length and ISO 7064 mod-97 checksum."""
    iban = match.replace(" ", "")
    number = int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
    return 15 <= len(iban) <= 34 and number % 97 == 1


def is_routing_number(match: str) -> bool:
    """Validate a US routing number: its digits, weighted 3, 7, 1, must sum to a multiple of ten."""
    checksum = sum(
        digit * weight
        for digit, weight in zip(_extract_digits(match), (3, 7, 1) * 3, strict=True)
    )
    return checksum > 0 and checksum % 10 == 0


def is_ssn(match: str) -> bool:
    """Check that a US Social Security number is in an issued range."""
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_ipv4(match: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in match.split(".")]
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def is_ipv6(match: str) -> bool:
    try:
        ipaddress.IPv6Address(match)
    except ValueError:
        return False
    return len(_WORD.findall(match)) >= 3 and bool(_extract_digits(match))


def is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# Validated matches are always reported. (*SKIP) avoids rescanning a run that has already failed,
# since it would also fail from every later start position.
BASE_DETECTORS = (
    Detector(
        "email",
        0.9,
        bool,
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    ),
    Detector("ip", 0.6, is_ipv4, r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
    Detector("card", 0.7, is_card, r"[0-9](?:[\x20-]?[0-9])++"),
    Detector("phone", 0.7, is_phone, r"\+[0-9][\x20().0-9-]+[0-9]"),
)

# Groups of four characters, the last possibly shorter. Trailing groups may actually be an amount
# or currency that follows the IBAN.
_SPACED_IBAN = r"\b[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){2}(?P<optional>(?<=\w{4}) [A-Z0-9]{1,4}\b){1,6}"

# Validated matches are reported only if their context-adjusted score meets the threshold.
SCORED_DETECTORS = (
    Detector(
        "ip",
        0.6,
        is_ipv6,
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
    ),
    Detector(
        "card", 0.4, is_card, r"\b[2-6][0-9]{3}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b"
    ),
    Detector("phone", 0.6, is_phone, r"\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}\b"),
    Detector("phone", 0.3, is_phone, r"\b[0-9]{3}([ .-])[0-9]{3}\1[0-9]{4}\b"),
    Detector("phone", 0.3, is_phone, r"\b0[0-9](?:[ ./-]?[0-9]){7,12}\b"),
    Detector("iban", 0.9, is_iban, r"\b[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}\b"),
    Detector("iban", 0.9, is_iban, _SPACED_IBAN),
    Detector("ssn", 0.5, is_ssn, r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    Detector("routing", 0.3, is_routing_number, r"\b[0-9]{9}\b"),
)


def detect_pii(text: Column | str = "text", min_score: float = 0.5) -> Column:
    """Return a ``Span`` array of all base detector spans and others scoring at least ``min_score``.

    Spans may overlap, but a scored span that is fully covered by earlier detections is omitted.
    """
    return apply_row_udf(
        partial(spans_in, min_score=min_score), SPANS_SCHEMA, sanitise_text(text)
    )


def redact(text: Column | str = "text", min_score: float = 0.5) -> Column:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, merging overlapping spans."""
    return apply_row_udf(
        partial(_redact_text, min_score=min_score), "string", sanitise_text(text)
    )


def spans_in(text: str, min_score: float = 0.5) -> list[Span]:
    if not any(character in text for character in _PREFILTER_CHARS):
        return []
    spans, coverage_mask = [], bytearray(len(text))
    for detector in BASE_DETECTORS + SCORED_DETECTORS:
        for span in _find_validated_spans(detector, text):
            if span.base or (
                span.score >= min_score and 0 in coverage_mask[span.start : span.end]
            ):
                spans.append(span)
                coverage_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    return sorted(spans, key=lambda span: (PII_KINDS.index(span.kind), span.start))


def _find_validated_spans(detector: Detector, text: str) -> Iterator[Span]:
    for match in regex.finditer(detector.pattern, text):
        start, candidate_ends = match.start(), [match.end()]
        if match.lastgroup == "optional":
            candidate_ends += reversed(match.starts("optional"))
        if end := next(
            (end for end in candidate_ends if detector.confirms(text[start:end])), None
        ):
            left_context = text[max(start - CONTEXT_CHARS, 0) : start]
            context_words = set(
                _WORD.findall(
                    f"{left_context} {text[end : end + CONTEXT_CHARS]}".lower()
                )
            )
            context_score = bool(
                context_words & SUPPORTING_WORDS[detector.kind]
            ) - bool(context_words & OPPOSING_WORDS)
            score = round(min(detector.score + CONTEXT_WEIGHT * context_score, 1.0), 2)
            yield Span(detector.kind, start, end, score, detector in BASE_DETECTORS)


def _redact_text(text: str, min_score: float) -> str:
    parts, last_end = [], 0
    for span in sorted(
        spans_in(text, min_score), key=lambda span: (span.start, -span.end)
    ):
        if span.start >= last_end:
            parts += [text[last_end : span.start], f"[{span.kind.upper()}]"]
        last_end = max(last_end, span.end)
    return "".join([*parts, text[last_end:]])
