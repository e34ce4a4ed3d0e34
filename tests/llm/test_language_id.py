import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyfit.llm import jobs
from tallyfit.llm.language_id import LanguageModel
from tallyfit.sources.local import local_table
from tests.helpers import assert_same_rows, query
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    write_tables,
)

SCHEMA = "text string, lang string"
TRAINING = [
    (generate_text(n, lang=lang), lang) for n in range(6) for lang in ("aa", "bb")
]


def get_context_byte_pairs(text, order):
    data = bytes(order) + re.sub(rb"[^a-z\x80-\xff]+", b" ", text.lower().encode())
    return [(data[pos - order : pos], data[pos]) for pos in range(order, len(data))]


def reference_code_length(training_texts, text, order):
    """Compute the code length in bits using PPM method C with an explicit set of excluded bytes."""
    context_counts = defaultdict(Counter)
    for context, byte in (
        pair
        for sample in training_texts
        for pair in get_context_byte_pairs(sample, order)
    ):
        for backoff in range(order + 1):
            context_counts[context[backoff:]][byte] += 1
    bits = 0.0
    for context, byte in get_context_byte_pairs(text, order):
        excluded = set()
        for counts in filter(
            None, (context_counts[context[backoff:]] for backoff in range(order + 1))
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    ("order", "resident_grams"), [(0, 0), (3, 10**6), (6, 10**6), (3, 300), (6, 0)]
)
def test_code_lengths_match_reference_for_any_resident_ngram_limit(
    spark, order, resident_grams
):
    rows = [*TRAINING, TRAINING[0], (None, "aa"), ("", "cc"), ("unlabelled", None)]
    model = LanguageModel.fit(
        local_table(spark, rows, SCHEMA), order=order, resident_grams=resident_grams
    )
    texts = [
        "",
        generate_text(50),
        "  x",
        generate_text(51, lang="bb"),
        "t",
        "Zebra 12, 😀 ",
        " ",
        "",
        None,
        generate_text(50),
    ] * 3
    texts_by_lang = {
        lang: [text for text, label in rows if label == lang and text]
        for lang in ("aa", "bb")
    }
    expected = [
        [
            reference_code_length(texts_by_lang[lang], text or "", order)
            for lang in texts_by_lang
        ]
        for text in texts
    ]
    docs = (
        make_documents_df(spark, texts).coalesce(2).selectExpr("*", "'mine' AS digest")
    )
    result = sorted(model.with_code_lengths(docs).collect())
    assert [row[:-1] for row in result] == [
        (doc_id, text, "mine") for doc_id, text in enumerate(texts)
    ]
    assert np.array([row.bits[:-1] for row in result]) == pytest.approx(
        np.array(expected)
    )


def test_resident_trees_respect_size_limit_and_probabilities_sum_to_one(spark):
    trees = LanguageModel.fit(
        local_table(spark, TRAINING, SCHEMA), resident_grams=100
    ).trees
    assert (
        50
        < sum(len(level.grams) for tree in trees.values() for level in tree.levels[2:])
        <= 100
    )
    tree = trees["aa"]
    for context in (b" ta", b"aki", b"xyz"):
        windows = (int.from_bytes(context) << 8) + np.arange(256)
        assert np.exp2(-tree.code_lengths(windows)).sum() == pytest.approx(1)


def test_ties_break_alphabetically_and_empty_model_predicts_und(spark):
    docs = with_conflicting_columns(make_documents_df(spark, ["abc"]))
    for rows, expected in (
        ([("abc", "y"), ("abc", "x")], ("x", 0.5)),
        ([("abc", None)], ("und", 0.0)),
    ):
        model = LanguageModel.fit(local_table(spark, rows, SCHEMA))
        assert_same_rows(
            model.with_languages(docs).select("lang_pred", "score"),
            [expected],
            rel=1e-4,
        )


def test_unknown_language_gets_low_score(spark):
    model = LanguageModel.fit(local_table(spark, TRAINING, SCHEMA))
    scores = model.with_languages(
        make_documents_df(
            spark,
            [generate_text(99), "Совсем другой язык", "quick jumpy foxy hedgehog"],
        )
    )
    assert_same_rows(
        scores.select("doc_id", "score"), enumerate([1.0, 0.0, 0.0]), absolute=1e-3
    )


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    result = (
        jobs.language_id(spark, sample_dir)
        .toPandas()
        .merge(query(sample_dir, "FROM documents"))
    )
    assert result.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result.doc_id
    ]
    assert (result.lang_pred == result.lang)[
        result.held_out
    ].mean() >= 0.98 and result.score.between(0, 1).all()


def test_job_excludes_held_out_documents_from_training(spark, tmp_path):
    langs = ["bb" if zlib.crc32(str(n).encode()) % 5 == 0 else "aa" for n in range(30)]
    data_dir = write_tables(
        tmp_path,
        [(n, generate_text(n, lang=lang), lang) for n, lang in enumerate(langs)],
        [],
        [],
    )
    assert "bb" in langs
    assert_same_rows(
        jobs.language_id(spark, data_dir).select("lang_pred").distinct(), [("aa",)]
    )


def test_job_handles_edge_case_rows(spark, odd_corpus_dir):
    result = collect_by_id(jobs.language_id(spark, odd_corpus_dir))
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        has_letter = any(map(str.isalpha, text or ""))
        assert (result[doc_id].lang_pred != "und") == has_letter and 0 <= result[
            doc_id
        ].score <= has_letter
    assert result[None].lang_pred == result[len(EDGE_CASE_TEXTS) - 1].lang_pred == "aa"
