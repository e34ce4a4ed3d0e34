"""Tests for the ordinal quality classifier. The low-quality and toxic texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyfit.llm import jobs
from tallyfit.llm.ordinal import SparseRows, fit_ordinal, gradients, tail_probabilities
from tallyfit.llm.quality_model import N_FEATURES, QualityModel, extract_text_features
from tallyfit.sources.local import local_table
from tests.helpers import assert_same_rows, query
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns

RATING_SCHEMA = "doc_id long, grade int"


def log_loss(scores, grades, thresholds):
    tail_probs = np.column_stack(
        [tail_probabilities(scores, thresholds), np.zeros(len(scores))]
    )
    rows = np.arange(len(scores))
    return -np.log(tail_probs[rows, grades] - tail_probs[rows, grades + 1]).sum()


def text_of_grade(seed, grade):
    words = generate_text(seed).split()
    if grade == 1:
        return " | ".join(words)
    if grade == 3:
        words[::20] = random.Random(seed).choices(
            ["dolt", "Nitwit,", "oaf"], k=len(words[::20])
        )
    return " ".join(words)


def test_gradients_match_finite_differences():
    scores = np.array([-2.0, 0.3, 1.0, 4.0])
    grades = np.array([1, 0, 3, 2])
    thresholds = np.array([-1.0, 0.5, 2.0])
    base_loss = log_loss(scores, grades, thresholds)
    score_grads = [
        (log_loss(scores + step, grades, thresholds) - base_loss) / 1e-7
        for step in 1e-7 * np.eye(4)
    ]
    threshold_grads = [
        (log_loss(scores, grades, thresholds + step) - base_loss) / 1e-7
        for step in 1e-7 * np.eye(3)
    ]
    assert np.concatenate(gradients(scores, grades, thresholds)) == pytest.approx(
        score_grads + threshold_grads, abs=1e-5
    )


def test_known_weights_and_thresholds_are_recovered():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    thresholds = np.array([-1.5, 0.0, 2.0])
    batches = []
    for _ in range(100):
        matrix = rng.normal(size=(200, 3))
        grades = np.searchsorted(thresholds, matrix @ weights + rng.logistic(size=200))
        batches.append(
            (
                SparseRows(
                    *np.indices(matrix.shape).reshape(2, -1), matrix.ravel(), 200
                ),
                grades,
            )
        )
    assert np.concatenate(fit_ordinal(batches, 3, l1=0.0)) == pytest.approx(
        [*weights, *thresholds], abs=0.2
    )


def test_words_share_one_feature_per_common_stem():
    matrix = extract_text_features(
        pa.array(["blundering", "blunderer", "blunt", "careful"]), N_FEATURES
    )
    first, *others = (
        set(matrix.columns[matrix.rows == row]) for row in range(matrix.n_rows)
    )
    assert [len(first & other - others[-1]) for other in others] == [2, 1, 0]


def test_sampled_fit_generalises_and_is_invariant_to_partitioning_and_duplicates(spark):
    grades = [1, 3, 5, 5] * 100
    docs = with_conflicting_columns(
        make_documents_df(spark, map(text_of_grade, range(400), grades))
    )
    ratings = local_table(spark, list(enumerate(grades))[:300], RATING_SCHEMA)
    model = QualityModel.fit(docs, ratings, max_training_rows=200)
    assert (
        model.grades.tolist() == [1, 3, 5] and model.thresholds[0] < model.thresholds[1]
    )
    for row in model.with_grades(docs.where("doc_id >= 300"), min_grade=4).collect():
        assert row.expected_grade == pytest.approx(grades[row.doc_id], abs=1)
        assert row.kept == (row.tail_probability >= 0.5) == (grades[row.doc_id] == 5)

    refitted_model = QualityModel.fit(
        docs.union(docs).repartition(5), ratings.union(ratings), max_training_rows=200
    )
    assert np.array_equal(refitted_model.weights, model.weights)


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [
        ([], [(None, None, True)] * 3),
        (
            [(0, 2), (0, 7), (1, None), (None, 1), (99, 1)],
            [(2.0, 1.0, True), (2.0, 1.0, False), (2.0, 1.0, False)],
        ),
    ],
    ids=["no grade", "one grade"],
)
def test_fit_handles_fewer_than_two_distinct_grades(spark, ratings, expected):
    docs = make_documents_df(spark, [generate_text(0), None, " "])
    predictions = QualityModel.fit(
        docs, local_table(spark, ratings, RATING_SCHEMA)
    ).with_grades(docs, min_grade=2)
    assert_same_rows(predictions.drop("doc_id", "text"), expected)


def test_job_is_accurate_on_held_out_documents(spark, data_root, tmp_path):
    labels = query(str(data_root / "sf0.1"), "FROM labels")
    labels[labels.doc_id % 5 > 0].to_parquet(tmp_path / "labels.parquet", index=False)
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    predictions = (
        jobs.quality_classifier(spark, str(tmp_path))
        .toPandas()
        .merge(labels[labels.doc_id % 5 == 0])
    )
    pass_rate = predictions.groupby(["quality", "toxic"]).kept.mean()
    assert (
        pass_rate[1, 0] >= 0.98
        and pass_rate[0].max() <= 0.05
        and pass_rate[1, 1] <= 0.05
    )


def test_job_assigns_lowest_grade_to_blank_texts(spark, odd_corpus_dir):
    predictions = jobs.quality_classifier(spark, odd_corpus_dir).where(
        "doc_id < 3 OR doc_id = 100"
    )
    expected = [
        (0, 0.0, False),
        (1, 0.0, False),
        (2, 0.0, False),
        (100, 2.0, True),
        (100, 2.0, True),
    ]
    assert_same_rows(
        predictions.select("doc_id", "expected_grade", "kept"), expected, rel=0.1
    )
