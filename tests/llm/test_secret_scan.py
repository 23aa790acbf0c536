"""Test secret detection against Python regex and entropy reference implementations. All credentials are fake."""

import re
from collections import Counter
from hashlib import sha256
from math import log2
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    save_tables,
    with_conflicting_columns,
)
from tests.support import collect_rows
from tillroll.llm.queries import secret_findings
from tillroll.llm.secret_scan import find_secrets, peak_entropy, redact_secrets

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
RANDOM_KEY = "q7Zp3XvK9mWt2RbY8nLc5HdJ1sGf"


def reference_findings(doc_id, text):
    spans = sorted(
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, (pattern, group, min_length)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(span for *_, span in spans)
    counts = Counter(priority for _, priority, _ in spans)
    return (
        doc_id,
        counts[0],
        counts[1],
        counts[2],
        sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def entropy(window):
    return -sum(
        count / len(window) * log2(count / len(window))
        for count in Counter(window).values()
    )


def test_rule_spans_match_reference(spark, tmp_path):
    rng = Random(4)
    parts = [
        "token",
        "Secret",
        "API_KEY",
        "apiKey",
        "passwd",
        "toKen",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
    ]
    parts += ["AKIA", "B2C4D6E", "deadbeef", "0123456", "x", RANDOM_KEY]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)]
    texts += [
        "token: secret: abcdefghijklmnop",
        "token=" + "a" * 11,
        "AKIA" + "A" * 13,
        "f" * 15,
        "é ffffffffffffffff" * 3000,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    findings_df = secret_findings(
        spark,
        save_tables(
            tmp_path,
            documents=with_conflicting_columns(create_documents_df(spark, rows)),
        ),
    )
    rule_findings = [
        (*row[:-1], ",".join(s for s in row[-1].split(",") if "entropy" not in s))
        for row in collect_rows(findings_df)
    ]
    assert sort_rows(rule_findings) == sort_rows(
        reference_findings(*row) for row in rows
    )
    assert all(
        sum(row[column_index] for row in rule_findings) for column_index in (1, 2, 3)
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        findings_df._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.mark.parametrize("window", [1, 8, 24])
def test_peak_entropy_is_max_over_sliding_windows(spark, window):
    rng = Random(window)
    alphabets = ["a", "ab", digits, ascii_letters + digits]
    texts = [
        "".join(rng.choices(alphabet, k=window + extra))
        for alphabet in alphabets
        for extra in (0, 1, 7, 90)
    ]
    expected = [
        max(
            entropy(text[start : start + window])
            for start in range(len(text) - window + 1)
        )
        for text in texts
    ]
    entropy_df = create_documents_df(spark, enumerate(texts), 1).select(
        peak_entropy(col("text"), window)
    )
    assert [bits for bits, in collect_rows(entropy_df)] == pytest.approx(
        expected, abs=1e-8
    )


def test_detects_high_entropy_strings_unless_allow_listed(spark):
    allowed_texts = [
        "3f2b8c1e-9a4d-4e7f-b6c5-0d1a2e3f4b5c",
        "theQuickBrownFoxJumpsOverLazyDogs",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    texts = [
        f"😀 {RANDOM_KEY}.",
        "a" * (1024 * 500 - 14) + RANDOM_KEY + "z" * 300,
        "9F3A7C1E5B8D2046FACE",
        "ZZ" * 40,
        *allowed_texts,
    ]
    corpus = create_documents_df(spark, enumerate(texts), 1)
    actual = [
        [tuple(span.values()) for span in spans if span["kind"] != "hex"]
        for _, spans in collect_rows(find_secrets(corpus))
    ]
    assert actual == [
        [("entropy_base64", 2, 30)],
        [("entropy_base64", 0, len(texts[1]))],
        [("entropy_hex", 0, 20)],
        [],
        [],
        [],
        [],
    ]
    assert all(
        spans for _, spans in collect_rows(find_secrets(corpus, allow_list=()))[-2:]
    )


def test_detects_short_and_small_alphabet_keys(spark):
    """The keys are fake, generated from random characters for this test."""
    rng = Random(8)
    alphabets = [
        ascii_uppercase + "234567",
        ascii_lowercase + digits,
        ascii_letters + digits + "+/",
    ]
    cases = [
        (alphabet, *params)
        for alphabet in alphabets
        for params in ((16, 180), (24, 194), (32, 198))
    ]
    keys = [
        (case_id, "".join(rng.choices(alphabet, k=length)))
        for case_id, (alphabet, length, _) in enumerate(cases)
        for _ in range(200)
    ]
    non_secrets = [
        "release-2024-build7",
        "/usr/lib/python3",
        "Windows10Professional",
        "XMLHttpRequestUpload",
    ]
    findings = collect_rows(
        find_secrets(create_documents_df(spark, [*keys, (-1, " ".join(non_secrets))]))
    )
    span_counts = Counter(
        (case_id, span["start"], span["end"])
        for case_id, spans in findings
        for span in spans
    )
    assert all(
        min_detected <= span_counts[case_id, 0, length] <= 200
        for case_id, (_, length, min_detected) in enumerate(cases)
    )
    assert dict(findings)[-1] == []


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    expected_redactions = {
        f"😀 token = {RANDOM_KEY} é {RANDOM_KEY}.": "😀 <SECRET> é <SECRET>.",
        "AKIA" + "A" * 14 + "f" * 16: "<SECRET>",
        "é ffffffffffffffff" * 3000: "é <SECRET>" * 3000,
    }
    corpus = with_conflicting_columns(
        create_documents_df(
            spark, [*enumerate(expected_redactions), *make_edge_case_rows()]
        )
    )
    redacted_df = redact_secrets(corpus)
    assert collect_rows(redacted_df) == [
        (key, expected_redactions.get(text, text), *rest)
        for key, text, *rest in collect_rows(corpus)
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        redacted_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_empty_input(spark):
    assert (
        find_secrets(create_documents_df(spark, [])).isEmpty()
        and redact_secrets(create_documents_df(spark, [])).isEmpty()
    )
