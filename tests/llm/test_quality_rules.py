"""Tests for rule-based quality filtering. The low-quality texts are synthetic."""

import re

import pytest

from tallyfit.llm import jobs, jobs_sql
from tallyfit.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    QualityPolicy,
    QualityRule,
    compute_text_metrics,
    rule_ablations,
    rule_ledger,
    apply_policy,
)
from tallyfit.sources.local import local_table
from tallyfit.sources.tables import read_table
from tests.helpers import assert_matches_sql, assert_same_rows, database, query
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns


def test_job_matches_reference_sql_and_labels(spark, sample_dir, out):
    result = jobs.quality_rules(spark, sample_dir, out.path)
    assert_matches_sql(result, sample_dir, jobs_sql.QUALITY_RULES)
    labelled = (
        result.where("NOT base_failed")
        .toPandas()
        .merge(query(sample_dir, "FROM labels"))
    )
    assert (labelled.kept == (labelled.quality == 1)).mean() >= 0.99
    assert out.read("rule_ablations").count() == len(BASE_POLICY.rules) + len(
        CURRENT_POLICY.rules
    )


def test_job_matches_reference_sql_on_edge_case_rows(spark, odd_corpus_dir):
    result = jobs.quality_rules(spark, odd_corpus_dir)
    # The reference SQL groups by ID, so the duplicate row and the null-ID row are checked separately.
    expected = (
        database(odd_corpus_dir)
        .sql(f"FROM ({jobs_sql.QUALITY_RULES}) WHERE doc_id <> 100")
        .fetchall()
    )
    assert_same_rows(result.where("doc_id <> 100"), expected)
    remaining_rows = result.where("doc_id = 100 OR doc_id IS NULL").select(
        "doc_id", "n_words", "kept"
    )
    assert_same_rows(
        remaining_rows, [(100, 96, True), (100, 96, True), (None, 96, True)]
    )


def test_text_metrics_match_known_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c x a b c y a b": (10, 10, 0, 0, 6),
        "é😀 <b>\n \né😀 <b>\n \né😀 <b> ": (6, 15, 6, 1, 6),
        "a b\u00a0c d e a\u00a0b c d e": (8, 12, 0, 0, 0),
    }
    metrics = compute_text_metrics(
        with_conflicting_columns(make_documents_df(spark, cases))
    )
    counts = metrics.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_same_rows(
        counts, [(n, *expected) for n, expected in enumerate(cases.values())]
    )


def test_each_rule_sets_its_own_bit_and_policies_check_only_their_rules(spark):
    words = generate_text(0).split()
    failing_texts = {
        "too_short": generate_text(0, 3),
        "repeated_words": " ".join(words[:20] * 4),
        "many_symbols": "# ".join(words),
        "repeated_lines": "\n".join(
            f"{generate_text(n, 1)}\n{'menu' * 6} {'item' * 5}" for n in range(8)
        ),
        "odd_word_length": " ".join(word * 4 for word in words),
        "shouting": generate_text(0).upper(),
        "few_letters": " ".join(f"{word}12345" for word in words),
    }
    rule_results = rule_ledger(
        make_documents_df(
            spark, [*(failing_texts[rule.name] for rule in RULES), generate_text(0)]
        )
    )
    assert_same_rows(
        rule_results.select("doc_id", "failure_bits"),
        enumerate([*(1 << rule.bit for rule in RULES), 0]),
    )
    assert [
        apply_policy(rule_results, policy).where("kept").count()
        for policy in (BASE_POLICY, CURRENT_POLICY)
    ] == [6, 1]


def test_ablations_match_known_values(spark):
    first = QualityRule("first", 0, "")
    second = QualityRule("second", 1, "")
    last = QualityRule("last", 62, "")
    rule_results = local_table(
        spark, [(bits,) for bits in (0, 0, 1, 1, 1, 3, 4)], "failure_bits long"
    )
    report = rule_ablations(
        rule_results,
        [QualityPolicy("old", [first]), QualityPolicy("new", [first, second, last])],
    )
    expected = [
        ("old", "first", 4, 3, 7, 1),
        ("new", "first", 4, 3, 6, 1),
        ("new", "second", 1, 3, 3, 3),
    ]
    assert_same_rows(report, [*expected, ("new", "last", 0, 3, 3, None)])


def test_rules_cannot_share_a_bit(spark):
    with pytest.raises(ValueError, match="own bit"):
        rule_ledger(make_documents_df(spark, []), rules=[RULES[0], RULES[0]])


def test_rules_run_in_one_pass_without_python_udfs_and_split_text_once(
    spark, small_corpus_dir, capsys
):
    rule_ledger(read_table(spark, small_corpus_dir, "documents")).explain()
    plan = capsys.readouterr().out
    assert not re.search("Exchange|Python|Arrow|Pandas|Generate", plan)
    assert plan.count("arrays_zip") == plan.count("split(") == 1
