"""Detect and redact credentials, scanning for all rules in a single pass over each text's bytes.

The rules are compiled once into a combined automaton that marks every offset where a match of any
rule starts. Only those few offsets are rescanned to find where the match ends, so the cost per
byte is independent of the number of rules. No shuffle is required.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventknit.llm.arrays import to_binary_array, to_list_array, to_struct_array
from eventknit.llm.automaton import SENTINEL_BYTE, Matcher, compile_patterns
from eventknit.llm.texts import TextBlock, map_texts

SCAN_BYTES = 2**20
SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
REDACTION_MARKER = "<SECRET>"


@dataclass(frozen=True)
class SecretRule:
    """A rule matching the prefix `lead` followed by a `secret` of at least `min_bytes` bytes."""

    kind: str
    secret: str
    lead: str = ""
    min_bytes: int = 1


# Assignments to credential-like names, cloud access key IDs and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        min_bytes=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_bytes=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# An ASCII-armored key may contain header fields and, inside JSON, escaped line breaks. If the key
# is truncated, the match extends through the last consecutive Base64 line.
_KEY_LABEL = r"[A-Z ]*PRIVATE KEY( BLOCK)?-----"
_KEY_BODY = r"([A-Za-z0-9+/=\s\\:,.()]|-[A-Za-z0-9])*"
_KEY_LINES = r"(([\r\n]|\\[rn])+[A-Za-z0-9+/=]+)*"
# Published formats of common tokens and keys, plus credentials in HTTP headers and URLs.
FORMAT_RULES = (
    SecretRule("github", r"gh[oprsu]_[A-Za-z0-9]+", min_bytes=40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_bytes=20),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", min_bytes=24),
    SecretRule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_bytes=30),
    SecretRule("bearer", r"[A-Za-z0-9+/_.=-]+", lead=r"Bearer +", min_bytes=20),
    SecretRule("url_password", r"[^\s/@]+@", lead=r"://[\w.-]+:", min_bytes=4),
    SecretRule(
        "private_key",
        f"-----BEGIN {_KEY_LABEL}({_KEY_BODY}-----END {_KEY_LABEL}|{_KEY_LINES})",
    ),
)
RULES = BASE_RULES + FORMAT_RULES


class SecretScanner:
    """A compiled set of secret detection rules.

    Each rule yields non-overlapping, leftmost-longest matches. A match whose secret is too short is
    discarded, and the search resumes after it. Matches from different rules may overlap.
    """

    def __init__(self, rules: Sequence[SecretRule] = RULES) -> None:
        patterns = [f"(?:{rule.lead})(?:{rule.secret})" for rule in rules]
        self.rules = tuple(rules)
        self.automaton = compile_patterns(patterns, find_starts=True)
        if self.automaton.accepts[0].any():
            raise ValueError("a rule matches the empty text")
        self._wholes = [Matcher(pattern) for pattern in patterns]
        self._leads = [Matcher(rule.lead) for rule in rules]

    def spans(self, text: Column | str) -> Column:
        """Return matches sorted by `start`, then rule, as code point offsets (`end` exclusive)."""
        return map_texts(text, self._spans, SPANS_SCHEMA, SCAN_BYTES)

    def redact(self, text: Column | str, marker: str = REDACTION_MARKER) -> Column:
        """Replace each match, or each group of overlapping matches, with `marker`."""
        redacted = map_texts(
            text, lambda texts: self._redact(texts, marker), "string", SCAN_BYTES
        )
        return F.when(F.isnotnull(text), redacted)

    def _spans(self, texts: TextBlock) -> pa.Array:
        starts, rule_indices, ends = self._find(texts).T
        text_starts = texts.bounds[np.searchsorted(texts.bounds, starts, "right") - 1]
        continuation_offsets = np.flatnonzero(texts.data & 0xC0 == 0x80)

        def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        spans = to_struct_array(
            kind=pa.array([rule.kind for rule in self.rules], pa.string()).take(
                rule_indices
            ),
            start=to_code_point_offsets(starts) - to_code_point_offsets(text_starts),
            end=to_code_point_offsets(ends) - to_code_point_offsets(text_starts),
        )
        return to_list_array(spans, np.searchsorted(starts, texts.bounds))

    def _redact(self, texts: TextBlock, marker: str) -> pa.Array:
        data = texts.data.tobytes()
        matches = self._find(texts)
        chunks, offset_shifts, cursor = [], [0], 0
        for start, _, end in matches.tolist():
            chunk = data[cursor:start] + marker.encode() if start >= cursor else b""
            chunks.append(chunk)
            offset_shifts.append(offset_shifts[-1] + len(chunk) - max(end - cursor, 0))
            cursor = max(cursor, end)
        redacted = np.frombuffer(b"".join([*chunks, data[cursor:]]), np.uint8)
        bounds = (
            texts.bounds
            + np.array(offset_shifts)[np.searchsorted(matches[:, 0], texts.bounds)]
        )
        return to_binary_array(redacted, bounds).view(pa.string())

    def _find(self, texts: TextBlock) -> np.ndarray:
        """Return sorted (start, rule index, end) rows, with byte offsets relative to the block."""
        delimited = np.insert(texts.data, texts.bounds[1:], SENTINEL_BYTE)
        states = self.automaton.run(delimited[::-1])[::-1]
        starts = np.flatnonzero(self.automaton.accepts.any(axis=1).take(states))
        rule_masks = self.automaton.accepts[states[starts]]
        data = delimited.tobytes()
        match_rows = sorted(
            (start, rule_index, end)
            for rule_index, rule_mask in enumerate(rule_masks.T)
            for start, end in self._matches(
                rule_index, data, starts[rule_mask].tolist()
            )
        )
        matches = np.array(match_rows, np.int64).reshape(-1, 3)
        sentinel_offsets = texts.bounds[1:] + np.arange(len(texts))
        matches[:, ::2] -= np.searchsorted(sentinel_offsets, matches[:, :1])
        return matches

    def _matches(
        self, rule_index: int, data: bytes, starts: list[int]
    ) -> Iterator[tuple[int, int]]:
        index = 0
        while index < len(starts):
            start = starts[index]
            end = self._wholes[rule_index].end(data, start, len(data))
            if (
                end - self._leads[rule_index].end(data, start, end - 1)
                >= self.rules[rule_index].min_bytes
            ):
                yield start, end
            index = bisect_left(starts, end, index + 1)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return `doc_id` and secret `spans` for every row, including duplicates and null IDs.

    Null or empty text has no spans.
    """
    return docs.select("doc_id", SecretScanner(rules).spans("text").alias("spans"))


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, marker: str = REDACTION_MARKER
) -> DataFrame:
    """Replace each secret in `text` with `marker`, keeping all rows. Null text stays null."""
    return docs.withColumn("text", SecretScanner(rules).redact("text", marker))
