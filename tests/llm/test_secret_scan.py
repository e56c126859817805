"""Test the secret-scanning automaton against Python's re module. All credentials are fake."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventknit.llm.automaton import compile_patterns
from eventknit.llm.queries import read_corpus_table, secret_spans
from eventknit.llm.secret_scan import (
    RULES,
    SecretRule,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import EDGE_CASE_TEXTS, block, documents
from tests.support.tables import collect_dicts, collect_by_key

SCANNER = SecretScanner()
BASE_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}
TEXT_FRAGMENTS = [
    "token",
    "PassWd",
    "api_Key",
    "toKen",
    "=",
    ":",
    " ",
    "'",
    "é",
    "AKIA",
    "x",
    "A1" * 4,
]
TEXT_FRAGMENTS += ["0123456789ab", "\U0001f600", "." * 250]


def base_spans(text: str | None) -> list[dict]:
    spans = [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, (pattern, min_length) in BASE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span["start"])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_spans_match_reference_regexes(texts):
    assert SCANNER._spans(block(*texts)).to_pylist() == [
        base_spans(text) for text in texts
    ]


@settings(deadline=None)
@given(st.text("abcAB", max_size=600))
def test_single_pass_finds_match_starts_for_all_patterns(text):
    patterns = ["a(b|cc)*A", "(?i:ab){2,3}", "[^a]c?B+"]
    automaton = compile_patterns(patterns, find_starts=True)
    states = automaton.run(np.frombuffer(text.encode()[::-1], np.uint8))[::-1]
    expected = [
        [bool(re.match(p, text[start:])) for p in patterns]
        for start in range(len(text))
    ]
    assert automaton.accepts[states].tolist() == expected


def test_automaton_is_minimal():
    # Four states track the matched prefix of "abb"; the fifth is the dead state.
    assert len(compile_patterns(["(a|b)*abb|(b|a)*a(bb)"]).transitions) == 5


def test_rejects_invalid_rules():
    with pytest.raises(re.error):
        compile_patterns([r"(a)\1"])
    with pytest.raises(ValueError, match="empty"):
        SecretScanner([SecretRule("anything", "a*")])


def test_each_rule_detects_its_secret_format():
    samples = [
        "secret = 'abcdef'",
        "AKIA" + "X" * 16,
        "ab" * 12,
        "ghp_" + "x" * 36,
        "xoxb-" + "1-x" * 6,
        "sk_live_" + "x" * 16,
        "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
        "Bearer " + "x" * 20,
        "ftp://user:hunter2@host",
        "-----BEGIN RSA PRIVATE KEY-----\nxx\n-----END RSA PRIVATE KEY-----",
    ]
    spans = SCANNER._spans(block(*samples)).to_pylist()
    assert [span["kind"] for (span,) in spans] == [rule.kind for rule in RULES]
    assert spans[-1][0]["end"] == len(samples[-1])


@pytest.mark.parametrize(
    ("label", "rest"),
    [
        (
            "RSA PRIVATE KEY",
            "\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A\n\nxx\n{end}",
        ),
        ("PRIVATE KEY", r"\nxx\nxx==\n{end}"),
        ("PGP PRIVATE KEY BLOCK", "\nVersion: 2.1 (test)\n\nxx\n=xx\n{end}"),
        ("EC PRIVATE KEY", "\r\nxx+/\r\nxx"),
    ],
    ids=["encrypted", "inside JSON", "PGP", "cut off"],
)
def test_private_keys_are_fully_redacted(label, rest):
    key = f"-----BEGIN {label}-----" + rest.format(end=f"-----END {label}-----")
    assert SCANNER._redact(block(f"see {key} here"), "*").to_pylist() == ["see * here"]


def test_edge_case_rows_are_scanned_and_redacted(spark):
    redacted = {text: text for text in [*EDGE_CASE_TEXTS, "token=token: swallowed"]}
    redacted["é token=" + "ab" * 12 + " é AKIA" + "7" * 24 + "f!"] = (
        "é <SECRET> é <SECRET>!"
    )
    redacted["é " * 600_000 + "passwd:" + "Z" * 2_000] = "é " * 600_000 + "<SECRET>"
    docs = documents(spark, [(None, text) for text in [*redacted] * 2])
    assert [row["spans"] for row in collect_dicts(find_secrets(docs))] == [
        *map(base_spans, redacted)
    ] * 2
    rows = [(row["text"], row["spans"]) for row in collect_dicts(redact_secrets(docs))]
    assert rows == [(text, "extra") for text in redacted.values()] * 2
    assert find_secrets(documents(spark, [])).collect() == []


def test_report_matches_reference_regexes(spark, sample_dir):
    report = collect_by_key(secret_spans(spark, sample_dir), "doc_id")
    for doc in collect_dicts(read_corpus_table(spark, sample_dir)):
        spans, row = base_spans(doc["text"]), report[doc["doc_id"]]
        serialized = ",".join("{kind}:{start}:{end}".format(**span) for span in spans)
        assert row["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
        assert sum(row[f"n_{kind}"] for kind in BASE_RULES) == len(spans)
    assert any(row["spans"] for row in report.values())
