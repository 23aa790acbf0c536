"""Test the anchor-based PII parsers against full-text regular expressions. All personal data is synthetic."""

import re
from hashlib import sha256
from random import Random
from time import process_time

import pytest

from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    save_tables,
    with_conflicting_columns,
)
from tests.support import collect_rows
from tillroll.llm.personal_data import (
    find_personal_data,
    find_pii_spans,
    redact,
    redact_personal_data,
)
from tillroll.llm.queries import personal_data_findings

CONTACT_TEXT = (
    "😀 +1 (555) 010-9999, 4111 1111 1111 1111 at 10.0.0.255 or ann.lee@mail.test."
)


def extract_digits(text):
    return re.sub("[^0-9]", "", text)


def is_card(text):
    luhn_digits = "".join(
        str(int(digit) * (1 + i % 2))
        for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        13 <= len(extract_digits(text)) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in RULES.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if RULES[kind][1](match[0])
    ]


def test_anchor_parsers_agree_with_leftmost_regex_matches():
    rng, seen_kinds = Random(5), set()
    fragments = [
        *"@@....++--  ()_%ab019é😀٣\n",
        "255",
        "256",
        "007",
        "4111",
        "1111",
        "1.2.3",
        "mail.test",
        "+44 20",
    ]
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        assert [
            span for span in find_pii_spans(text) if span.kind in RULES
        ] == reference_spans(text), repr(text)
        assert not reference_spans(redact(text)), repr(text)
        seen_kinds.update(kind for kind, *_ in reference_spans(text))
    assert seen_kinds == set(RULES)


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        (CONTACT_TEXT, "😀 <PHONE>, <CARD> at <IP> or <EMAIL>."),
        (
            "see postgres://ann:pa55@db/x and https://site.test/a",
            "see postgres://<LOGIN>@db/x and https://site.test/a",
        ),
        ("ftp://ann:pw@10.0.0.1/x", "ftp://<LOGIN>/x"),
        ("Tel: 555 010 9999, hotel: 555 010 9999", "Tel: <DIAL>, hotel: 555 010 9999"),
        ("IBAN: GB82 WEST 1234 5698 7654 32 is mine", "IBAN: <IBAN> is mine"),
        ("iban GB83WEST12345698765432", "iban GB83WEST12345698765432"),
        (
            "SSN 123-45-6789, social security number: 666-45-6789",
            "SSN <SSN>, social security number: 666-45-6789",
        ),
        (
            "Account no. AB-1234567; an account of 1234567",
            "Account no. <ACCOUNT>; an account of 1234567",
        ),
        ("4111 1111 1111 1111 10.0.0.1", "<CARD> <IP>"),
        ("+1 202 555 0100 4111111111111111@mail.test", "<PHONE> <EMAIL>"),
        (
            "version 1.2.3 of a@b costs 999.1.1.1",
            "version 1.2.3 of a@b costs 999.1.1.1",
        ),
    ],
)
def test_redaction_validates_values_and_merges_overlapping_spans(text, redacted):
    assert redact(text) == redacted


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("4111 1111 1111 1111 12/27 123", "<CARD> 12/27 123"),
        ("exp 12/2027 4111-1111-1111-1111.", "exp 12/2027 <CARD>."),
        ("3782 822463 10005 09 2027", "<CARD> 09 2027"),
        ("4111111111111111 5555555555554444 4111111111111111", "<CARD> <CARD> <CARD>"),
        ("from 2001:db8::8a2e:370:7334.", "from <IP>."),
        (
            "node:2001:DB8::1: down, [2001:db8::2]:443, IP:2001:db8::3",
            "node:<IP>: down, [<IP>]:443, IP:<IP>",
        ),
        (
            "(https://site.test/~ann/cv), HTTP://site.test/users/ann.",
            "(<PROFILE>), <PROFILE>.",
        ),
        (
            "<a href='https://site.test/out?x=1&email=ann%40mail.test'>",
            "<a href='<PROFILE>'>",
        ),
    ],
)
def test_redacts_embedded_card_numbers_ipv6_and_profile_urls(text, redacted):
    assert redact(text) == redacted


@pytest.mark.parametrize(
    "text",
    [
        "4111 1111 1111 1112 12/27",
        "1000 4111 1111 1111 1111 1000",
        "1999 2000 2001 2002 2003 2004 2005",
        "at 12:30:45, std::vector, x[1000::2], dead:beef::cafe, 00:1a:2b:3c:4d:5e, 2001:db8::1x, ::1",
        "https://site.test/users/ https://site.test/a?page=2&user= file:///users/share",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert find_pii_spans(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "1",
        "1.",
        "a@",
        "@a.",
        "+1",
        "://",
        "account-",
        "iban-",
        "tel:",
        "ssn 1",
        ":",
        "a:",
        "4111 ",
        "http://",
    ],
)
def test_repetitive_text_takes_linear_time(unit):
    start_time = process_time()
    find_pii_spans(unit * 40_000)
    assert process_time() - start_time < 10


def test_findings_match_reference_on_edge_case_rows(spark, tmp_path):
    rows = [
        (1, CONTACT_TEXT),
        (1, CONTACT_TEXT),
        (None, CONTACT_TEXT * 2),
        *make_edge_case_rows(),
    ]
    expected = []
    for doc_id, text in rows:
        spans = reference_spans(text)
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in RULES]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(formatted_spans.encode()).hexdigest(),
                formatted_spans,
            )
        )
    sf_dir = save_tables(
        tmp_path, documents=with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert sort_rows(collect_rows(personal_data_findings(spark, sf_dir))) == sort_rows(
        expected
    )


def test_redaction_preserves_non_pii_data(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(1, CONTACT_TEXT), *make_edge_case_rows()])
    )
    expected = [
        (doc_id, redact(text) if doc_id == 1 else text, *rest)
        for doc_id, text, *rest in collect_rows(docs_df)
    ]
    assert collect_rows(redact_personal_data(docs_df)) == expected


def test_no_documents(spark):
    assert find_personal_data(create_documents_df(spark, [])).isEmpty()
