"""Credential detection and redaction for text columns.

Three fixed regexes produce the base findings, which are always reported. Any other key-like string is a candidate,
which a character-level network classifies from its value and surrounding context.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tallyfit.functions.columns import column
from tallyfit.llm.repeated_spans import merge_spans
from tallyfit.llm.secret_model import SecretModel
from tallyfit.llm.secret_network import Snippet
from tallyfit.llm.texts import (
    iter_text_slices,
    sanitized_text,
    unique_column_name,
    with_text_columns,
)

REDACTION = "[REDACTED]"
LEARNED_KIND = "learned"

# Maps each base finding kind to its regex and the minimum length of the ``value`` group.
BASE_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(r"(?P<value>AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"(?P<value>[0-9a-f]{24,})"), 24),
}

_CONTEXT_CHARS = 24
# A candidate is a long run of key characters containing a digit or a lowercase-to-uppercase transition. The second
# alternative only consumes separator lines in a single match, which would otherwise take quadratic time.
_CANDIDATE_PATTERN = re.compile(
    r"[A-Za-z0-9+/_.@-]{11,}[A-Za-z0-9+/_]={0,2}|[.@-]{12,}"
)
_NON_WORD_PATTERN = re.compile(r"[0-9]|[a-z][A-Z]")
# Every finding and candidate matches this pattern. Prefiltering in Arrow is much faster than running the full regexes.
_PREFILTER_PATTERN = r"[0-9]|[a-z][A-Z]|AKIA|[a-f]{24}|(?i:passw|secret|token|api_?key)"
# Known benign formats: email addresses, numbers, dates, and words joined into an identifier or path.
_BENIGN_PATTERN = re.compile(
    r"[^@]++@[\w-]++\.[\w.-]+|[0-9.+/-]+|(?:[A-Z]?[a-z]{3,}+[0-9]{0,4}+|[._/-])++"
)


class Finding(NamedTuple):
    """A potential secret: its code-point span (end exclusive) and the matched value with its context."""

    kind: str
    start: int
    end: int
    snippet: Snippet


def find_base_matches(text: str) -> list[Finding]:
    """Return each base pattern's leftmost non-overlapping matches whose value meets the minimum length.

    Each span covers the entire match.
    """
    return [
        Finding(kind, *match.span(), _extract_snippet(text, *match.span("value")))
        for kind, (pattern, min_length) in BASE_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match["value"]) >= min_length
    ]


def find_additional_candidates(
    text: str, base_findings: Sequence[Finding]
) -> Iterator[Finding]:
    """Yield the candidates that are not already covered by the base findings."""
    covered_spans = merge_spans(
        [(finding.start, finding.end) for finding in base_findings]
    )
    for match in _CANDIDATE_PATTERN.finditer(text):
        n_preceding = bisect_left(covered_spans, (match.start() + 1,))
        is_covered = n_preceding and covered_spans[n_preceding - 1][1] >= match.end()
        if not is_covered and _NON_WORD_PATTERN.search(match[0]):
            yield Finding(
                LEARNED_KIND, *match.span(), _extract_snippet(text, *match.span())
            )


def rule_labelled_findings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Label findings from all texts by rule, for training a ``SecretModel`` without manually reviewed data.

    Base findings are labelled positive, and candidates in a known benign format negative. The remaining candidates
    are omitted, since those are the ones the model is meant to classify. Reviewed findings can be unioned with the
    result.
    """
    schema = pa.schema(
        [*((name, pa.string()) for name in Snippet._fields), ("is_secret", pa.bool_())]
    )

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_slices(batch["text"]):
                rows = [
                    {
                        **finding.snippet._asdict(),
                        "is_secret": finding.kind != LEARNED_KIND,
                    }
                    for _, finding in _iter_candidates(texts)
                    if finding.kind != LEARNED_KIND
                    or _BENIGN_PATTERN.fullmatch(finding.snippet.value)
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    texts = docs.select(sanitized_text(text_col).alias("text"))
    return texts.mapInArrow(
        label_batches, "before string, value string, after string, is_secret boolean"
    )


def with_secrets(
    docs: DataFrame, model: SecretModel | None, text_col: str = "text"
) -> DataFrame:
    """Scan each full text and add a ``secrets`` array of ``kind``, ``start``, ``end`` and the model's ``probability``.

    Entries are sorted by start and then by kind: assign, access, hex, learned. Spans of different kinds may overlap.
    Null or empty texts get an empty array. Without a model, only base findings are returned, with null probabilities.
    """
    schema = (
        "secrets array<struct<kind: string, start: int, end: int, probability: double>>"
    )
    return with_text_columns(
        docs, text_col, schema, lambda: lambda texts: [_scan(texts, model)]
    )


def with_secrets_redacted(
    docs: DataFrame,
    model: SecretModel | None,
    text_col: str = "text",
    redaction: str = REDACTION,
) -> DataFrame:
    """Replace the secrets detected by ``with_secrets`` with ``redaction``, merging overlapping or adjacent spans.

    Texts without secrets, including nulls, are unchanged.
    """
    redacted_col = unique_column_name(docs, "redacted")
    redact_batch = partial(_redact, model=model, redaction=redaction)
    scanned = with_text_columns(
        docs, text_col, f"{redacted_col} string", lambda: redact_batch
    )
    return scanned.withColumn(text_col, coalesce(redacted_col, column(text_col))).drop(
        redacted_col
    )


def _extract_snippet(text: str, start: int, end: int) -> Snippet:
    return Snippet(
        text[max(start - _CONTEXT_CHARS, 0) : start],
        text[start:end],
        text[end : end + _CONTEXT_CHARS],
    )


def _iter_candidates(texts: pa.Array) -> Iterator[tuple[int, Finding]]:
    """Yield each base finding and additional candidate with its row index, ordered by row and start offset."""
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row].as_py()
        base_findings = find_base_matches(text)
        for finding in sorted(
            [*base_findings, *find_additional_candidates(text, base_findings)],
            key=lambda f: f.start,
        ):
            yield row, finding


def _scan(texts: pa.Array, model: SecretModel | None) -> list[list[tuple]]:
    candidates = list(_iter_candidates(texts))
    snippets = [finding.snippet for _, finding in candidates]
    probabilities = (
        model.probabilities(snippets).tolist() if model else [None] * len(snippets)
    )
    secrets: list[list[tuple]] = [[] for _ in range(len(texts))]
    for (row, (kind, start, end, _)), probability in zip(candidates, probabilities):
        if kind != LEARNED_KIND or model and probability >= model.threshold:
            secrets[row].append((kind, start, end, probability))
    return secrets


def _redact(
    texts: pa.Array, model: SecretModel | None, redaction: str
) -> list[list[str | None]]:
    def redact(text: str, secrets: list[tuple]) -> str:
        starts, ends = zip(*merge_spans([(start, end) for _, start, end, _ in secrets]))
        return redaction.join(
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        )

    return [
        [
            redact(text.as_py(), secrets) if secrets else None
            for text, secrets in zip(texts, _scan(texts, model))
        ]
    ]
