"""Tests for the corpus pipeline and for empty-input handling in all corpus jobs."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyfit.llm import jobs
from tallyfit.llm.secret_scan import find_base_matches
from tallyfit.llm.token_ids import TOKEN_TYPE
from tallyfit.sources.tables import read_table
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize("job", jobs.JOBS)
def test_empty_input_returns_empty_result(spark, empty_corpus_dir, job):
    assert job(spark, empty_corpus_dir).collect() == []


def test_packed_tokens_match_cleaned_documents(
    spark, small_corpus_dir, tokenizer_dir, out
):
    packed = (
        corpus_pipeline.run(spark, small_corpus_dir, out.path)
        .orderBy("doc_id", "piece")
        .collect()
    )
    source = read_table(spark, small_corpus_dir, "documents")
    stage_outputs = [out.read(name) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(df.dtypes == source.dtypes for df in stage_outputs)

    cleaned = stage_outputs[-1].orderBy("doc_id").collect()
    assert (
        0.9 * source.count()
        < len(cleaned)
        == len({row.text for row in cleaned})
        < source.count()
    )
    assert all(
        row.n_chars == len(row.text) and not find_base_matches(row.text)
        for row in cleaned
    )
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / jobs.PACKING_TOKENIZER))
    expected = [
        token_id for row in cleaned for token_id in (*tokenizer.encode(row.text).ids, 0)
    ]
    assert (
        np.frombuffer(b"".join(row.tokens for row in packed), TOKEN_TYPE).tolist()
        == expected
    )


def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, odd_corpus_dir, out
):
    docs = source = with_conflicting_columns(
        read_table(spark, odd_corpus_dir, "documents")
    )
    expected_texts = {doc_id: text for doc_id, text, *_ in make_edge_case_documents()}
    changes = {
        # Edge-case texts pass the filter only if they mostly use letters from the two training languages.
        "language_id": dict.fromkeys(set(range(len(EDGE_CASE_TEXTS))) - {5, 9, 12}),
        "simhash_near_dedup": {200: None},
        "substring_dedup": {201: f"{generate_text(3)} {generate_text(4)}"},
        "secret_scan": {202: f"{generate_text(5)} [REDACTED] {generate_text(6)}"},
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = out.write(name, stage(spark, docs, odd_corpus_dir))
        expected_texts = {
            doc_id: text
            for doc_id, text in (expected_texts | changes[name]).items()
            if text is not None
        }
        rows = collect_by_id(docs)
        assert docs.dtypes == source.dtypes and docs.count() == len(expected_texts) + (
            name == "language_id"
        )
        assert {doc_id: row.text for doc_id, row in rows.items()} == expected_texts
        assert {
            row[column] for row in rows.values() for column in CONFLICTING_COLUMN_NAMES
        } == {"mine"}
        assert all(row.n_chars == len(row.text) for row in rows.values())
    assert (
        collect_by_id(
            corpus_pipeline.pack_sequences(spark, docs, odd_corpus_dir)
        ).keys()
        == expected_texts.keys()
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.cut_repeated_passages, corpus_pipeline.redact_secrets]
)
def test_editing_stages_preserve_edge_case_texts_and_duplicate_rows(
    spark, odd_corpus_dir, stage
):
    docs = read_table(spark, odd_corpus_dir, "documents").filter("doc_id <= 100")
    assert sorted(stage(spark, docs, odd_corpus_dir).collect()) == sorted(
        docs.collect()
    )


def test_language_filter_without_labels_drops_only_texts_with_no_letters(
    spark, odd_corpus_dir
):
    docs = read_table(spark, odd_corpus_dir, "documents").filter("doc_id < 6")
    assert collect_by_id(
        corpus_pipeline.keep_known_languages(spark, docs, odd_corpus_dir)
    ).keys() == {3, 5}
