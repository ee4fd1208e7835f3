"""Detect and redact credentials in text using known patterns and sliding-window entropy. Requires no shuffle."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, length, when

from parcelflow.functions.columns import ColumnOrName
from parcelflow.llm.batches import sliced_udf
from parcelflow.llm.expressions import text_or_empty

_SLICE_BYTES = 4 << 20
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    """The kind and code point offsets of a detected secret. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class SecretPattern(NamedTuple):
    """A regex rule: a match of ``pattern`` is a secret if capture ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


class CharacterClass(NamedTuple):
    """An entropy rule: flag a run of ``characters`` if any substring of length ``window`` reaches ``min_bits``."""

    kind: str
    characters: str
    window: int
    min_bits: float


_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT_PATTERN, group=2, min_length=6),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)
# For a random string of each class, about 99% of windows reach the entropy threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_base64", r"[A-Za-z0-9+/_-]", 24, 3.85),
    CharacterClass("entropy_base36", r"[A-Z0-9]", 20, 3.35),
    CharacterClass("entropy_hex", r"[0-9A-Fa-f]", 20, 2.8),
)
# Known false positives: candidates that may have high entropy but are not secrets.
ALLOW_LIST = (
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",  # UUIDs
    r"(?:[A-Z]{0,2}[a-z]{2,}+|[A-Z]++(?![a-z0-9])|(?<![A-Za-z])[0-9]++(?![A-Za-z])|[/_+-])++",  # words and numbers
    r"(?i).*(?:example|sample|dummy|placeholder|abcdefgh|01234567|12345678).*",  # placeholders and sequential characters
)


@dataclass(frozen=True)
class SecretScanner:
    """Detect secrets by pattern and entropy. ``allow_list`` matches whole entropy candidates, never known patterns."""

    forms: tuple[SecretPattern, ...] = SECRET_PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST

    def scan(self, text: str) -> list[Span]:
        """Return the secret spans in ``text``, sorted by start offset and then by rule order."""
        spans = [
            Span(rule.kind, *match.span())
            for rule in self.forms
            for match in re.finditer(rule.pattern, text)
            if len(match[rule.group]) >= rule.min_length
        ]
        covered = bytearray(len(text))
        for span in spans:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
        for span in self._random_spans(text):
            if 0 in covered[span.start : span.end]:
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                spans.append(span)
        return sorted(spans, key=lambda span: span.start)

    def redact(self, text: str, marker: str) -> str:
        """Replace each secret in ``text`` with ``marker``, merging overlapping spans."""
        segments, cursor = [], 0
        for span in self.scan(text):
            if span.start >= cursor:
                segments.append(text[cursor : span.start])
            cursor = max(cursor, span.end)
        return marker.join([*segments, text[cursor:]])

    def _random_spans(self, text: str) -> Iterator[Span]:
        for kind, characters, window_size, min_entropy in self.classes:
            for candidate in re.finditer(f"{characters}{{{window_size},}}", text):
                if not any(
                    re.fullmatch(pattern, candidate[0]) for pattern in self.allow_list
                ):
                    if any(
                        entropy >= min_entropy
                        for entropy in window_entropies(candidate[0], window_size)
                    ):
                        yield Span(kind, *candidate.span())


def find_secrets(
    docs_df: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    *,
    text: str = "text",
    output: str = "secrets",
) -> DataFrame:
    """Scan each text in full and store its list of ``Span``s in ``output``, replacing any column with that name.

    Each known pattern is matched independently, left to right and without overlap. A candidate with a high-entropy
    window is reported in full, unless it is on the allow list or already covered by other spans. Null or empty text
    has no secrets. Rows are processed independently, so duplicates are preserved and empty input returns no rows.
    """
    scan_udf = sliced_udf(
        lambda texts: pa.array(map(scanner.scan, texts.to_pylist()), _SPANS_TYPE),
        "array<struct<kind string, start long, end long>>",
        _SLICE_BYTES,
    )
    return docs_df.withColumn(output, scan_udf(text_or_empty(text)))


def redact_text(
    text: ColumnOrName,
    scanner: SecretScanner = SecretScanner(),
    marker: str = "[REDACTED]",
) -> Column:
    """Return ``text`` with every secret that ``find_secrets`` detects replaced by ``marker``. Nulls are preserved."""
    redact_udf = sliced_udf(
        lambda texts: pa.array(
            (scanner.redact(text, marker) for text in texts.to_pylist()), pa.string()
        ),
        "string",
        _SLICE_BYTES,
    )
    return when(isnotnull(text), redact_udf(text_or_empty(text)))


def redact_secrets(
    docs_df: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Redact the ``text`` column and update ``n_chars`` if present. Rows without secrets are unchanged."""
    redacted_text = redact_text("text", scanner)
    if "n_chars" not in docs_df.columns:
        return docs_df.withColumn("text", redacted_text)
    n_chars = when(redacted_text != col("text"), length(redacted_text)).otherwise(
        col("n_chars")
    )
    return docs_df.withColumns({"text": redacted_text, "n_chars": n_chars})


def window_entropies(candidate: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window over ``candidate``.

    ``candidate`` must have at least ``window_size`` characters. The entropy is
    ``log2(window_size) - sum(c * log2(c)) / window_size`` over the character counts ``c``. Sliding the window changes
    two counts, so each step updates only two terms of the sum.
    """
    terms = [count * math.log2(count or 1) for count in range(window_size + 1)]
    counts = Counter(candidate[:window_size])
    total = sum(terms[count] for count in counts.values())
    yield (terms[window_size] - total) / window_size
    for outgoing, incoming in zip(candidate, candidate[window_size:]):
        for character, delta in ((outgoing, -1), (incoming, 1)):
            total += terms[counts[character] + delta] - terms[counts[character]]
            counts[character] += delta
        yield (terms[window_size] - total) / window_size
