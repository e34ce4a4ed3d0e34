"""Test the diabetes screening jobs against NumPy reference implementations and on held-out data."""

import math

import numpy as np
import pytest

from tallyfit.models.forest import Forest
from tallyfit.operators.cleaner import Cleaner
from tallyfit.plans import patients
from tallyfit.plans.patients import PREDICTORS
from tests import brute_force
from tests.helpers import assert_same_rows, query


@pytest.fixture
def screenings(data_dir):
    patients_pdf = query(data_dir, "FROM patients WHERE outcome IN (0, 1)")
    return patients_pdf.replace(
        dict.fromkeys(["plas", "pres", "skin", "test", "mass"], 0), np.nan
    )


def test_welch_t_test(spark, data_dir, screenings):
    expected = []
    for name in PREDICTORS:
        positives, negatives = (
            screenings[name][screenings.outcome == outcome].dropna()
            for outcome in (1, 0)
        )
        squared_se = [group.var() / len(group) for group in (positives, negatives)]
        t_value = (positives.mean() - negatives.mean()) / math.sqrt(sum(squared_se))
        dof = sum(squared_se) ** 2 / (
            squared_se[0] ** 2 / (len(positives) - 1)
            + squared_se[1] ** 2 / (len(negatives) - 1)
        )
        means = (positives.mean(), negatives.mean())
        expected.append(
            (
                name,
                len(positives),
                len(negatives),
                *means,
                t_value,
                dof,
                brute_force.two_sided_t_p_value(t_value, dof),
            )
        )
    assert_same_rows(patients.welch_t_test(spark, data_dir), expected, absolute=6e-7)


def test_logistic_regression(spark, data_dir, screenings, out):
    complete_pdf = screenings.dropna()
    matrix = brute_force.design_matrix(complete_pdf, PREDICTORS)
    estimates, std_errors = brute_force.logistic(matrix, complete_pdf.outcome)
    expected = [
        (*term, len(complete_pdf))
        for term in zip(matrix, estimates, std_errors, estimates / std_errors)
    ]
    assert_same_rows(
        patients.patient_logistic_regression(spark, data_dir, out.path),
        expected,
        rel=1e-7,
    )
    report = out.read("convergence").first()
    assert report.converged and 1 < report.n_iterations < 15


def test_glm_family_fit(spark, data_dir, out):
    screenings_pdf = query(data_dir, "FROM patients").replace(
        dict.fromkeys(["plas", "test", "mass"], 0), np.nan
    )
    expected = []
    for family, label, *predictors in (
        ("poisson", "preg", "age", "outcome"),
        ("gamma", "test", "plas", "mass", "age"),
    ):
        valid_pdf = screenings_pdf[
            (screenings_pdf[[label, *predictors]] >= 0).all(axis=1)
        ]
        matrix = brute_force.design_matrix(valid_pdf, predictors)
        estimates, std_errors, *fit_stats = brute_force.fit_log_link_glm(
            matrix, valid_pdf[label], family
        )
        expected += [
            (family, *term, len(valid_pdf), *fit_stats)
            for term in zip(matrix, estimates, std_errors)
        ]
    assert_same_rows(
        patients.glm_family_fit(spark, data_dir, out.path), expected, rel=1e-6
    )
    assert out.read("convergence").where("converged AND n_iterations > 1").count() == 2


def test_hosmer_lemeshow_test(spark, data_dir, screenings, out):
    complete_pdf = screenings.dropna()
    matrix = brute_force.design_matrix(complete_pdf, PREDICTORS)
    risk = 1 / (
        1
        + np.exp(
            -(matrix * brute_force.logistic(matrix, complete_pdf.outcome)[0]).sum(
                axis=1
            )
        )
    )
    decile = (
        10 * (risk.rank(ascending=False, method="min") - 1) // len(complete_pdf) + 1
    ).astype(int)
    size = decile.groupby(decile).size()
    observed = complete_pdf.outcome.groupby(decile).sum()
    expected = risk.groupby(decile).sum()
    statistic = (
        (observed - expected) ** 2 / expected
        + (observed - expected) ** 2 / (size - expected)
    ).sum()
    result_df = patients.hosmer_lemeshow_test(spark, data_dir, out.path)
    assert_same_rows(
        result_df,
        [
            (
                len(complete_pdf),
                statistic,
                8,
                brute_force.chi_square_p_value(statistic, 8),
            )
        ],
        absolute=6e-7,
    )
    assert_same_rows(out.read("calibration"), zip(size.index, size, observed, expected))


def test_classifier_is_fitted_on_training_rows_only(spark, data_dir, screenings, out):
    is_train = brute_force.is_training(screenings.patient_id)
    scored_pdf = patients.patient_classification(spark, data_dir, out.path).toPandas()
    assert_same_rows(
        scored_pdf[["patient_id", "outcome"]],
        screenings[~is_train][["patient_id", "outcome"]],
    )
    assert (
        scored_pdf.score.between(0, 1).all()
        and (scored_pdf.prediction == (scored_pdf.score > 0.5)).all()
    )
    assert brute_force.auc(scored_pdf.score, scored_pdf.outcome == 1) >= 0.82

    medians = screenings[is_train][list(PREDICTORS)].quantile(
        0.5, interpolation="lower"
    )
    assert Cleaner.load(out / "model" / "cleaner").fills == medians.to_dict()
    assert Forest.load(out / "model").n_rows == is_train.sum()

    ecdfs = [
        [(class_pdf.score <= threshold).mean() for threshold in scored_pdf.score]
        for _, class_pdf in scored_pdf.groupby("outcome")
    ]
    assert out.read("separation").first().ks == pytest.approx(
        np.abs(np.subtract(*ecdfs)).max()
    )
    assert out.read("metrics").first().accuracy == pytest.approx(
        (scored_pdf.prediction == scored_pdf.outcome).mean()
    )
