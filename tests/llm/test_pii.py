"""PII detection tests. All addresses and numbers are synthetic or published test values."""

import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peerlake.llm import pii
from tests.llm.support import make_corpus, make_edge_case_rows


def is_luhn_valid(digits: str) -> bool:
    doubled = "".join(str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits)))
    return sum(map(int, doubled)) % 10 == 0


def reference_base_spans(text: str) -> list[tuple]:
    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


FRAGMENTS = [
    *"@.+-_ ()0179aé😀٣",
    "255",
    "256",
    "4111",
    "a@b.c",
    "1.2.3",
    "+49 ",
    "4" + "1" * 15,
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert [
        span[:3] for span in pii.spans_in(text) if span.base
    ] == reference_base_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "to DE89 3704 0044 0532 0130 00 now",
            [("iban", "DE89 3704 0044 0532 0130 00")],
        ),
        ("to GB82WEST12345698765432.", [("iban", "GB82WEST12345698765432")]),
        ("to GB83WEST12345698765432.", []),
        # The full digit sequence happens to pass the Luhn check.
        (
            "to BE68 5390 0754 7034 2500 EUR",
            [("card", "68 5390 0754 7034 2500"), ("iban", "BE68 5390 0754 7034")],
        ),
        ("to BE69 5390 0754 7035 2500 EUR", []),
        (
            "SC18 SSCB 1101 0000 0000 0000 1497 USD 20",
            [("iban", "SC18 SSCB 1101 0000 0000 0000 1497 USD")],
        ),
        ("call 202-555-0143", [("phone", "202-555-0143")]),
        ("part 202-555-0143", []),
        ("it is 219-09-9999", [("ssn", "219-09-9999")]),
        ("order 219-09-9999", []),
        ("ssn 666-09-9999", []),
        ("routing 111000025", [("routing", "111000025")]),
        ("routing 111000026", []),
        ("card 4111 1111 1111 1111 12 27", [("card", "4111 1111 1111 1111")]),
        ("from 2001:db8::ff00:42 at 12:30:45", [("ip", "2001:db8::ff00:42")]),
        ("tel +1 (202) 555-0143", [("phone", "+1 (202) 555-0143")]),
    ],
)
def test_additional_spans_depend_on_validators_and_context(text, expected):
    assert [
        (span.kind, text[span.start : span.end]) for span in pii.spans_in(text)
    ] == expected


def test_context_adjusts_score_without_dropping_base_spans():
    scores = [
        pii.spans_in(f"{word} 10.2.3.4")[0].score
        for word in ("version", "at", "server")
    ]
    assert scores == [0.3, 0.6, 0.9]


def test_scans_long_repetitive_input_in_linear_time():
    start_time = time.process_time()
    for text in (
        "a" * 300_000 + "@",
        "7" * 300_000,
        "+1 " * 100_000,
        "9" * 9000 + ".1.1.1",
    ):
        assert pii.spans_in(text) == []
    assert time.process_time() - start_time < 20


def test_column_functions_handle_edge_cases(spark):
    rows = [
        (1, "😀 mail ann@example.org, ip 10.0.0.1"),
        *make_edge_case_rows(random.Random(2)),
    ]
    actual = (
        make_corpus(spark, rows)
        .select("text", pii.detect_pii(), pii.redact())
        .collect()
    )
    assert len(actual) == len(rows)
    for text, spans, redacted in actual:
        if text == rows[0][1]:
            assert [span[:3] for span in spans] == [("email", 7, 22), ("ip", 27, 35)]
            assert redacted == "😀 mail [EMAIL], ip [IP]"
        else:
            assert (spans, redacted) == ([], text or "")
