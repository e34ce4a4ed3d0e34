"""Tests for secret scanning. All keys, passwords and addresses are synthetic."""

import random
import re
import string
from dataclasses import replace
from hashlib import sha256

import numpy as np
import pytest

from tallyfit.llm import jobs
from tallyfit.llm.ordinal import sigmoid
from tallyfit.llm.secret_model import (
    SecretModel,
    fit_platt_scaling,
    threshold_at_recall,
)
from tallyfit.llm.secret_network import CharacterNetwork, Snippet
from tallyfit.llm.secret_scan import (
    rule_labelled_findings,
    with_secrets,
    with_secrets_redacted,
)
from tallyfit.sources.local import local_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    generate_text,
    read_document_texts,
    with_conflicting_columns,
)

HEX = string.digits + "abcdef"
BASE62 = string.ascii_letters + string.digits


def base_by_hand(text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(assign_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    matches += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def in_prose(seed, value):
    return f"{generate_text(seed, 2)} {value} {generate_text(-seed - 1, 2)}"


def key(rng, alphabet, length):
    return "".join(rng.choices(alphabet, k=length))


def make_non_secret_value(rng):
    words = generate_text(rng.randrange(10**6), 1).lower().split()
    ip_address = ".".join(str(rng.randrange(100, 255)) for _ in range(4))
    return rng.choice(
        [
            f"{words[0]}.{rng.randrange(99)}@example.org",
            ip_address,
            key(rng, string.digits, 16),
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    values = [f'token = "{key(rng, HEX, 32)}"' for _ in range(60)] + [
        make_non_secret_value(rng) for _ in range(200)
    ]
    return SecretModel.fit(
        rule_labelled_findings(
            make_documents_df(spark, map(in_prose, range(260), values))
        )
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus_dir"])
def test_job_rule_based_findings_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows_by_id = collect_by_id(jobs.secret_scan(spark, data_dir))
    assert any(row.n_assign for row in rows_by_id.values())
    for doc_id, text in read_document_texts(data_dir):
        expected_findings, row = base_by_hand(text), rows_by_id[doc_id]
        expected_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in expected_findings
        ]
        counts = [
            sum(kind == rule for kind, _, _ in expected_findings)
            for rule in ("assign", "access", "hex")
        ]
        assert list(row[1:5]) == [
            *counts,
            sha256(",".join(expected_spans).encode()).hexdigest(),
        ]
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("learned")
        ] == expected_spans


def test_rule_pattern_edge_cases(spark):
    texts = [
        "😀é API_KEY' :  'abc.de\nPassWd=12345 apikey=123456",
        "token=secret=abcdefg to\u212aen=abcdefg secret:token",
        "AKIA" + "A" * 15 + " xAKIAAKIA" + "7" * 30,
        "a" * 23 + " " + "f" * 24 + "G" + "0" * 100_000,
    ]
    rows_by_id = collect_by_id(
        with_secrets(make_documents_df(spark, texts), model=None)
    )
    assert [[secret[:3] for secret in rows_by_id[n].secrets] for n in range(4)] == list(
        map(base_by_hand, texts)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = CharacterNetwork.untrained(rng)
    snippets = [Snippet("key é", "a1B2c3", ""), Snippet("", "hello", " there")]
    labels = np.array([1.0, 0.0])

    def compute_loss(candidate_network):
        return -np.log(
            np.abs(1 - labels - sigmoid(candidate_network.logits(snippets)))
        ).mean()

    for name, gradient in vars(network.gradient(snippets, labels)).items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        perturbed = replace(network, **{name: getattr(network, name) + delta})
        assert compute_loss(perturbed) - compute_loss(network) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_snippet_logits_use_full_input_and_are_batch_independent():
    network = CharacterNetwork.untrained(np.random.default_rng(0))
    snippets = [
        Snippet("a", "x" * 70_000, "b"),
        Snippet("", "short", ""),
        Snippet("a", "x" * 69_999 + "9", "b"),
    ]
    batch_logits = network.logits(snippets)
    assert batch_logits == pytest.approx(
        [network.logits([snippet])[0] for snippet in snippets], rel=1e-12
    )
    assert batch_logits[0] != batch_logits[2] and len(network.logits([])) == 0


def test_platt_scaling_recovers_coefficients_and_threshold_meets_target_recall():
    logits = np.tile(np.linspace(-6, 6, 25), 2)
    is_secret = np.arange(50) < 25
    counts = 1e5 * np.abs(~is_secret - sigmoid(0.5 * logits - 1))
    assert fit_platt_scaling(logits, is_secret, counts) == pytest.approx(
        (0.5, -1), abs=1e-3
    )
    scores, counts = np.array([0.1, 0.9, 0.4]), np.array([1, 90, 9])
    assert [
        threshold_at_recall(scores, counts, recall) for recall in (0.9, 0.91, 0.99, 1)
    ] == [0.9, 0.4, 0.4, 0.1]


def test_model_detects_unseen_key_formats_with_few_false_positives(spark, model):
    rng = random.Random(1)
    values = [f"zq_{key(rng, BASE62, 36)}" for _ in range(100)] + [
        make_non_secret_value(rng) for _ in range(100)
    ]
    texts = list(map(in_prose, range(1_000, 1_200), values))
    rows_by_id = collect_by_id(with_secrets(make_documents_df(spark, texts), model))
    detected = [
        [texts[n][s.start : s.end] for s in rows_by_id[n].secrets] == [values[n]]
        for n in range(200)
    ]
    assert (
        sum(detected[:100]) >= 95
        and sum(detected[100:]) <= 2
        and 0 < model.threshold <= 0.5
    )


def test_redaction_replaces_all_findings_and_preserves_other_text(spark, model):
    texts = [
        f'é token = "{"ab12" * 8}" and AKIA{"Z9" * 8}.',
        generate_text(0),
        None,
        "",
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    redacted_df = with_secrets_redacted(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        enumerate(['é [REDACTED]" and [REDACTED].', *texts[1:]]),
    )


def test_fit_returns_none_without_both_classes(spark):
    rows = [(None, f"key{n}", None, True) for n in range(20)] + [
        ("a", None, "b", False),
        ("a", "b", "c", None),
    ]
    findings_df = local_table(
        spark, rows, "before string, value string, after string, is_secret boolean"
    )
    assert SecretModel.fit(findings_df) is None
