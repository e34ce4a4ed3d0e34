import random
import re
from itertools import accumulate

import pytest

from tallyfit.llm import jobs
from tallyfit.llm.repeated_spans import (
    SpanRule,
    sentence_bounds,
    remove_duplicate_spans,
)
from tallyfit.sources.local import local_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def reference_spans(sentences):
    """Return the words and candidate word spans, found by brute force over all sentence runs and 50-word windows."""
    words = sum(sentences, ())
    offsets = [0, *accumulate(map(len, sentences))]
    sentence_spans = set()
    for first, start in enumerate(offsets):
        for stop in range(first + 1, len(offsets)):
            meets_min_length = stop - first >= 3 and offsets[stop] - start >= 16
            if (
                meets_min_length
                or offsets[stop] - start >= 25 > offsets[stop - 1] - start
            ):
                sentence_spans.add((start, offsets[stop]))
            if meets_min_length:
                break
    covered_windows = {
        window for start, end in sentence_spans for window in range(end - 49, start)
    }
    uncovered_windows = set(range(len(words) - 49)) - covered_windows
    starts = {
        max(range(window, window + 26), key=lambda pos: len(words[pos]))
        for window in uncovered_windows
    }
    return words, sorted(sentence_spans | {(start, start + 25) for start in starts})


def reference_deduplicate_spans(documents):
    """Deduplicate spans in document ID order using a set of seen spans, and return each document's remaining words."""
    seen, remaining_words = set(), {}
    for doc_id, text in sorted(
        set(documents), key=lambda row: (row[0] is None, row[0])
    ):
        sentences, removed = re.split(r"(?<=[.!?])\s|(?<=[。！？\n])", text), set()
        words, spans = reference_spans(
            [tuple(sentence.split()) for sentence in sentences if sentence.split()]
        )
        for start, end in spans:
            removed.update(range(start, end) if words[start:end] in seen else ())
            seen.add(words[start:end])
        remaining_words[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed
        ]
    return remaining_words


def test_job_matches_reference_implementation(spark, corpus_dir, documents):
    result = jobs.substring_dedup(spark, corpus_dir).collect()
    originals = dict(documents)
    expected = reference_deduplicate_spans(documents)
    assert len(result) == len(documents) and any(row.n_removed_chars for row in result)
    for row in result:
        assert "".join((row.text or "").split()) == "".join(expected[row.doc_id])
        assert row.n_removed_chars == sum(
            end - start for start, end in row.removed_spans
        )
        assert row.n_removed_chars or (row.text or "") == originals[row.doc_id]


def test_sentences_split_on_terminal_punctuation_and_newlines():
    text = '\n Version 2.0 is out. "Really?"  Yes\nA line\n\n終わり。次'
    bounds = sentence_bounds(text)
    sentences = [text[start:end] for start, end in zip(bounds, bounds[1:])]
    assert sentences == [
        "Version 2.0 is out. ",
        '"Really?"  ',
        "Yes\n",
        "A line\n\n",
        "終わり。",
        "次",
    ]


@pytest.mark.usefixtures("many_tasks")
def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    passage = generate_text(1_000, 7)
    texts = [
        f"{generate_text(n, 3)} {passage}\n{generate_text(500 + n, 2)}"
        for n in range(60)
    ]
    result = collect_by_id(
        remove_duplicate_spans(make_documents_df(spark, texts).repartition(5))
    )
    assert result[0].text == texts[0]
    for n in range(1, 60):
        ((start, end),) = result[n].removed_spans
        assert (
            result[n].text == f"{generate_text(n, 3)}\n{generate_text(500 + n, 2)}"
            and texts[n][start:end] == f"{passage}\n"
        )


def test_deduplicates_fifty_word_passages_regardless_of_sentence_boundaries(spark):
    def make_passage(seed, n_words, period_prob):
        rng = random.Random(seed)
        words = generate_text(seed, 20).replace(".", "").split()
        return " ".join(
            word + "." * (rng.random() < period_prob) for word in words[:n_words]
        )

    passages = [make_passage(n, 50, n % 4 / 30) for n in range(100)] * 2
    contexts = [
        (make_passage(1_000 + n, 30 + n % 17, 0.05), make_passage(2_000 + n, 40, 0.05))
        for n in range(200)
    ]
    texts = [
        f"{prefix} {passage} {suffix}"
        for (prefix, suffix), passage in zip(contexts, passages)
    ]
    for n, text in (
        remove_duplicate_spans(make_documents_df(spark, texts))
        .select("doc_id", "text")
        .collect()
    ):
        assert text == texts[n] if n < 100 else passages[n] not in text
        assert text.startswith(contexts[n][0]) and text.endswith(contexts[n][1])


def test_keeps_short_boilerplate_but_removes_long_sentence_and_intra_document_duplicates(
    spark,
):
    footer = "Home. About us. Contact."
    long_sentence = generate_text(9, 4).replace(".", "") + "."
    texts = [
        f"{generate_text(n)} {long_sentence} {generate_text(10 + n)}\n{footer}"
        for n in range(2)
    ] + [f"{generate_text(5)}  {generate_text(5)}"]
    result = remove_duplicate_spans(make_documents_df(spark, texts)).select(
        "doc_id", "text"
    )
    assert_same_rows(
        result,
        enumerate(
            [
                texts[0],
                f"{generate_text(1)} {generate_text(11)}\n{footer}",
                generate_text(5),
            ]
        ),
    )


def test_handles_duplicate_rows_null_ids_ties_and_conflicting_columns(spark):
    text = generate_text(1)
    rows = [
        (2, text),
        (2, text),
        (3, text),
        (3, text),
        (None, text),
        (4, None),
        (5, generate_text(2)),
        (5, generate_text(2) + " "),
    ]
    docs = with_conflicting_columns(
        local_table(spark, rows, "doc_id long, text string")
    )
    result = remove_duplicate_spans(docs)
    assert result.columns == docs.columns
    expected = [
        (2, text),
        (2, text),
        (3, ""),
        (3, ""),
        (None, ""),
        (4, None),
        (5, generate_text(2)),
        (5, ""),
    ]
    assert_same_rows(
        result.selectExpr("doc_id", "trim(text)", "cuts"),
        [(*row, "mine") for row in expected],
    )


def test_span_rule_rejects_zero_sentences():
    with pytest.raises(ValueError, match="at least one"):
        SpanRule(sentences=0)
