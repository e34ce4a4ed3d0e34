"""Substring deduplication using sliding sentence windows.

Each window of consecutive sentences is hashed, and the hashes are grouped across the corpus. Sentences covered by any
occurrence after the first are removed.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    rank,
    struct,
    when,
)

from tallyfit.functions.columns import column
from tallyfit.llm.texts import (
    coalesce_batches,
    row_key,
    sanitized_text,
    unique_column_name,
)

# A sentence ends at a newline, a full-width terminator, or a terminator followed by any closing marks and whitespace.
_SENTENCE_END_PATTERN = re.compile(
    r"""[.!?…。！？\n](?:(?<=[。！？\n])|["'”’»)\]]*\s)\s*"""
)
_WORD_PATTERN = re.compile(r"\S+")
_SPAN_SCHEMA = "id long, digest long, start int, end int, span_hash binary"
_REMOVAL_SCHEMA = "text string, spans array<struct<start: int, end: int>>, n_chars long"

Span = tuple[int, int]


@dataclass(frozen=True)
class SpanRule:
    """Configuration for the sentence windows compared during deduplication.

    A window contains ``sentences`` sentences and is extended as needed to reach ``min_words``, since a few short
    sentences can recur by chance. A window with fewer sentences is also compared if it reaches ``long_words`` words.

    A passage that starts and ends inside long sentences may contain no complete window. For any such passage of
    ``passage_words`` words, a fallback span of ``long_words`` words is used, so duplicates of that length are always
    detected.
    """

    sentences: int = 3
    min_words: int = 16
    long_words: int = 25
    passage_words: int = 50

    def __post_init__(self) -> None:
        if (
            min(self.sentences, self.min_words, self.long_words) < 1
            or self.long_words > self.passage_words
        ):
            raise ValueError(
                "a span needs at least one sentence and one word, and must fit into a passage"
            )

    def spans(self, text: str) -> Iterator[tuple[int, int, bytes]]:
        """Yield each span's word range and 128-bit hash. Hashing is case-sensitive and normalizes whitespace."""
        sentences = [
            text[start:end].split() for start, end in pairwise(sentence_bounds(text))
        ]
        words = list(chain.from_iterable(sentences))
        windows = list(self._runs([0, *accumulate(map(len, sentences))]))
        for start, end in sorted({*windows, *self._stand_ins(words, windows)}):
            yield start, end, xxhash.xxh3_128_digest(
                " ".join(words[start:end]).encode()
            )

    def _runs(self, word_offsets: list[int]) -> Iterator[Span]:
        for start_idx, start in enumerate(word_offsets):
            end_idx = bisect_left(word_offsets, start + self.long_words)
            if end_idx < start_idx + self.sentences and end_idx < len(word_offsets):
                yield start, word_offsets[end_idx]
            end_idx = max(
                start_idx + self.sentences,
                bisect_left(word_offsets, start + self.min_words),
            )
            if end_idx < len(word_offsets):
                yield start, word_offsets[end_idx]

    def _stand_ins(self, words: list[str], windows: list[Span]) -> list[Span]:
        """Return fallback spans for passages that contain no complete sentence window.

        Each span starts at the longest eligible word (the first on ties), so all copies of a passage get the same span.
        """
        needs_fallback = np.ones(max(len(words) - self.passage_words + 1, 0), bool)
        for start, end in windows:
            # Require a word on each side of the window, or sentence boundaries may differ between copies of a passage.
            needs_fallback[max(end + 1 - self.passage_words, 0) : start] = False
        passage_starts = np.flatnonzero(needs_fallback)
        if not len(passage_starts):
            return []
        lengths = np.fromiter(map(len, words), np.int32, len(words))
        candidate_lengths = np.lib.stride_tricks.sliding_window_view(
            lengths, self.passage_words - self.long_words + 1
        )
        starts = np.unique(
            passage_starts + candidate_lengths[passage_starts].argmax(axis=1)
        )
        return [(start, start + self.long_words) for start in starts.tolist()]


def sentence_bounds(text: str) -> list[int]:
    """Return each sentence's start offset, then the last one's end offset. Sentences include trailing whitespace."""
    start = len(text) - len(text.lstrip())
    bounds = [
        start,
        *(match.end() for match in _SENTENCE_END_PATTERN.finditer(text, start)),
    ]
    return bounds if bounds[-1] == len(text) else [*bounds, len(text)]


def remove_duplicate_spans(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rule: SpanRule = SpanRule(),
) -> DataFrame:
    """Remove duplicate passages from the texts, and add ``removed_spans`` and ``n_removed_chars``.

    The first occurrence of a span is the earliest one in the row with the smallest id; null ids sort last, and a
    hash of the text breaks ties. Duplicates within a single text are also removed. ``removed_spans`` lists disjoint
    code-point ranges of the original text, end exclusive.

    Texts with nothing to remove, including nulls, are unchanged; fully duplicated texts become empty. Rows with the
    same id and text are treated as one document: they are not deduplicated against each other and get the same result.
    """
    key_col, cuts_col, result_col = (
        unique_column_name(docs, name) for name in ("row_key", "cuts", "trimmed")
    )
    duplicates_by_doc = (
        _find_duplicate_spans(docs, id_col, text_col, rule)
        .groupBy(struct("id", "digest").alias(key_col))
        .agg(collect_set(array("start", "end")).alias(cuts_col))
    )
    # Mark the UDF nondeterministic so the optimizer does not inline it into downstream filters and evaluate it twice.
    remove_spans_udf = arrow_udf(
        _remove_spans_batch, _REMOVAL_SCHEMA
    ).asNondeterministic()
    # Only texts with spans to remove are sent to Python a second time.
    affected_text = when(col(cuts_col).isNotNull(), sanitized_text(text_col))
    return (
        docs.withColumn(key_col, row_key(id_col, text_col))
        .join(duplicates_by_doc, key_col, "left")
        .withColumn(result_col, remove_spans_udf(affected_text, cuts_col))
        .withColumn(text_col, coalesce(col(result_col).text, column(text_col)))
        .withColumns(
            {
                "removed_spans": col(result_col).spans,
                "n_removed_chars": col(result_col).n_chars,
            }
        )
        .drop(key_col, cuts_col, result_col)
    )


def merge_spans(spans: Sequence[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans into sorted, disjoint ranges."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _find_duplicate_spans(
    docs: DataFrame, id_col: str, text_col: str, rule: SpanRule
) -> DataFrame:
    """Return the word range of every span occurrence after the first."""

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_hash_spans(batch, rule) for batch in coalesce_batches(batches))

    keyed_docs = docs.select(
        row_key(id_col, text_col).alias("key"), sanitized_text(text_col).alias("text")
    )
    spans = keyed_docs.select("key.*", "text").mapInArrow(hash_spans, _SPAN_SCHEMA)
    is_batch_duplicate = col("span_hash").isNull()
    window_spec = Window.partitionBy(
        "span_hash", when(is_batch_duplicate, F.hash("id", "digest"))
    )
    ranked = spans.withColumn(
        "place", rank().over(window_spec.orderBy("id", "digest", "start"))
    )
    return ranked.filter(is_batch_duplicate | (col("place") > 1))


def _hash_spans(batch: pa.RecordBatch, rule: SpanRule) -> pa.RecordBatch:
    """Hash the spans in a batch, marking duplicates within the batch with a null hash.

    This limits skew: however common a passage is, each batch sends only one row to the task that finds its first
    occurrence. Overlapping in-batch duplicates are merged into a single row.
    """
    rows, starts, ends, hashes = [], [], [], bytearray()
    keys = zip(batch["id"].to_pylist(), batch["digest"].to_pylist())
    for _, row in sorted({key: row for row, key in enumerate(keys)}.items()):
        for start, end, span_hash in rule.spans(batch["text"][row].as_py()):
            rows.append(row)
            starts.append(start)
            ends.append(end)
            hashes += span_hash
    span_hashes = pa.Array.from_buffers(
        pa.binary(16), len(rows), [None, pa.py_buffer(hashes)]
    ).cast(pa.binary())
    is_first = np.zeros(len(rows), bool)
    is_first[
        np.unique(span_hashes.dictionary_encode().indices, return_index=True)[1]
    ] = True

    rows, starts, ends = (np.array(values, np.int32) for values in (rows, starts, ends))
    extends_previous = np.zeros(len(rows), bool)
    extends_previous[1:] = ~is_first[1:] & ~is_first[:-1] & (rows[1:] == rows[:-1])
    extends_previous[1:] &= (starts[:-1] <= starts[1:]) & (starts[1:] <= ends[:-1])
    output_indices = np.flatnonzero(~extends_previous)
    return (
        batch.select(["id", "digest"])
        .take(rows[output_indices])
        .append_column("start", pa.array(starts[output_indices]))
        .append_column("end", pa.array(np.maximum.reduceat(ends, output_indices)))
        .append_column(
            "span_hash", pc.if_else(is_first, span_hashes, None).take(output_indices)
        )
    )


def _remove_spans_batch(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    def remove_word_ranges(text: str | None, word_ranges: list[Span] | None) -> tuple:
        if text is None:
            return None, [], 0
        words = (
            word
            for bounds in pairwise(sentence_bounds(text))
            for word in _WORD_PATTERN.finditer(text, *bounds)
        )
        offsets = [*map(re.Match.start, words), len(text)]
        spans = [
            (offsets[start], offsets[end]) for start, end in merge_spans(word_ranges)
        ]
        return (
            _remove_spans(text, spans),
            spans,
            sum(end - start for start, end in spans),
        )

    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    result_type = pa.struct(
        {"text": pa.string(), "spans": pa.list_(span_type), "n_chars": pa.int64()}
    )
    return pa.array(
        map(remove_word_ranges, texts.to_pylist(), cuts.to_pylist()), result_type
    )


def _remove_spans(text: str, spans: Sequence[Span]) -> str:
    """Remove the spans from the text, keeping a span's trailing newline where lines would otherwise be joined."""
    parts, position = [], 0
    for start, end in spans:
        prefix = text[position:start]
        removed = text[start:end]
        trailing_whitespace = removed[len(removed.rstrip()) :]
        ends_line = "\n" in trailing_whitespace or end == len(text)
        parts.append(
            prefix.rstrip() + trailing_whitespace
            if ends_line and prefix.strip()
            else prefix
        )
        position = end
    return "".join(parts) + text[position:]
