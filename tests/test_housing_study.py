"""Test the housing study end to end from raw CSV lines, against DuckDB and NumPy references."""

import os
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tallyfit.models.forest import Forest
from tallyfit.models.linear import LinearModel
from tallyfit.operators.cleaner import Cleaner
from tallyfit.plans import deliveries_sql, housing_study, housing_study_sql
from tallyfit.plans.housing import ATTRIBUTES, MEASURES, PREDICTORS
from tests import brute_force
from tests.brute_force import design_matrix, fit_least_squares, get_levels_by_frequency
from tests.helpers import assert_same_rows, query

NUMERIC_TERMS = [
    *(name for name in PREDICTORS if name != "chas"),
    "ptratio_sq",
    "ptratio_log",
    "ptratio_exp",
]


@pytest.fixture(scope="module")
def split(data_dir):
    prepared_pdf = query(data_dir, housing_study_sql.HOUSING_PREPARE)
    return (
        prepared_pdf[prepared_pdf.split_name == "train"].dropna(),
        prepared_pdf[prepared_pdf.split_name == "test"],
    )


def fit_reference_linear_model(train_pdf, test_pdf):
    levels = {
        name: get_levels_by_frequency(train_pdf[name]) for name in ("chas", "var_level")
    }
    fit = fit_least_squares(
        design_matrix(train_pdf, NUMERIC_TERMS, levels), train_pdf.medv
    )
    predicted = design_matrix(test_pdf, NUMERIC_TERMS, levels) @ fit.coefficients
    return fit, test_pdf[["tract_id", "medv"]].assign(prediction=predicted)


def modification_times(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_preparation_writes_artifacts_and_overwrites_on_rerun(spark, awkward_dir, out):
    n_rows = len(query(awkward_dir, deliveries_sql.HOUSING_CSV_LOAD))
    for _ in range(2):
        housing_study.housing_prepare(spark, awkward_dir, out.path)
    assert out.read("prepared").count() == n_rows
    assert_same_rows(
        out.read("input_summary").select("n_rows", "n_columns").distinct(),
        [(n_rows, 15)],
    )
    assert out.read("input_summary").where("mean IS NOT NULL").count() == len(
        ["tract_id", *MEASURES]
    )
    cleaner = Cleaner.load(out / "cleaner")
    assert (tuple(cleaner.fences), tuple(cleaner.fills)) == (MEASURES, ATTRIBUTES)


def test_baseline_mape(spark, data_dir, out):
    tracts_pdf = query(data_dir, deliveries_sql.HOUSING_CSV_LOAD)
    complete_pdf = tracts_pdf.dropna()
    matrix = design_matrix(
        complete_pdf,
        PREDICTORS,
        {"var_level": get_levels_by_frequency(complete_pdf.var_level)},
    )
    relative_errors = (
        (complete_pdf.medv - fit_least_squares(matrix, complete_pdf.medv).fitted)
        / complete_pdf.medv
    )[complete_pdf.medv != 0]
    expected = (
        len(tracts_pdf),
        len(complete_pdf),
        len(complete_pdf) - len(relative_errors),
        relative_errors.abs().mean(),
    )
    assert_same_rows(
        housing_study.housing_fit_mape(spark, data_dir, out.path), [expected]
    )
    assert (out / "model").read("coefficients").count() == len(matrix.columns)


def test_linear_model(spark, data_dir, split, out):
    fit, expected = fit_reference_linear_model(*split)
    assert_same_rows(
        housing_study.housing_linear_model(spark, data_dir, out.path),
        expected,
        rel=1e-8,
    )

    scored_pdf = expected.dropna()
    metrics_df = (
        (out / "linear")
        .read("metrics")
        .select("n_rows", "mse", "mae", "r_squared", "aic")
    )
    assert_same_rows(
        metrics_df,
        [
            (
                len(scored_pdf),
                *brute_force.errors(scored_pdf.medv, scored_pdf.prediction),
                fit.aic,
            )
        ],
    )
    residuals_df = (out / "linear").read("scored").select("tract_id", "res").dropna()
    assert_same_rows(
        residuals_df,
        zip(scored_pdf.tract_id, scored_pdf.medv - scored_pdf.prediction),
        absolute=1e-7,
    )


def test_linear_prediction_is_null_for_unseen_level(spark, awkward_dir):
    unscored_df = housing_study.housing_linear_model(spark, awkward_dir).where(
        "prediction IS NULL"
    )
    assert {1001, 1003} <= {row.tract_id for row in unscored_df.collect()}


def test_regression_forest_outperforms_mean_baseline(spark, data_dir, split, out):
    train_pdf, test_pdf = split
    scored_pdf = housing_study.housing_forest_regression(
        spark, data_dir, out.path
    ).toPandas()
    assert_same_rows(scored_pdf[["tract_id", "medv"]], test_pdf[["tract_id", "medv"]])
    assert scored_pdf.prediction.between(
        train_pdf.medv.min(), train_pdf.medv.max()
    ).all()
    metrics = brute_force.errors(scored_pdf.medv, scored_pdf.prediction)
    assert metrics[0] <= 0.6 * ((test_pdf.medv - train_pdf.medv.mean()) ** 2).mean()
    assert_same_rows(
        (out / "forest_regression").read("metrics").select("mse", "mae", "r_squared"),
        [metrics],
    )
    assert (out / "forest_regression").read("importances").count() == len(
        NUMERIC_TERMS
    ) + 2


def test_classification_forest_outperforms_majority_class_baseline(
    spark, data_dir, split, out
):
    train_pdf, test_pdf = split
    scored_pdf = housing_study.housing_forest_classification(
        spark, data_dir, out.path
    ).toPandas()
    assert_same_rows(
        scored_pdf[["tract_id", "y"]],
        zip(test_pdf.tract_id, ["Yes" if v > 20 else "No" for v in test_pdf.medv]),
    )
    confusion_cells = {
        "tp": ("Yes", "Yes"),
        "tn": ("No", "No"),
        "fp": ("No", "Yes"),
        "fn": ("Yes", "No"),
    }
    for flag, (actual, predicted) in confusion_cells.items():
        assert (
            scored_pdf[flag]
            == ((scored_pdf.y == actual) & (scored_pdf.prediction == predicted))
        ).all()
    majority_class = "Yes" if (train_pdf.medv > 20).mean() > 0.5 else "No"
    assert (scored_pdf.y != scored_pdf.prediction).sum() <= 0.65 * (
        scored_pdf.y != majority_class
    ).sum()
    metrics_df = (
        (out / "forest_classification")
        .read("metrics")
        .select(*confusion_cells, "total", "accuracy")
    )
    assert_same_rows(
        metrics_df,
        [
            (
                *scored_pdf[list(confusion_cells)].sum(),
                len(test_pdf),
                (scored_pdf.y == scored_pdf.prediction).mean(),
            )
        ],
    )


def test_study_compares_three_saved_models(spark, data_dir, split, out):
    train_pdf, test_pdf = split
    comparison_df = housing_study.housing_model_study(spark, data_dir, out.path)

    fit, linear_pdf = fit_reference_linear_model(train_pdf, test_pdf)
    linear_pdf = linear_pdf.dropna()
    regression_pdf = (out / "forest_regression").read("scored").toPandas()
    classification_pdf = (out / "forest_classification").read("scored").toPandas()
    is_correct = classification_pdf.y == classification_pdf.prediction
    classification_metrics = (
        is_correct[classification_pdf.prediction == "Yes"].mean(),
        is_correct[classification_pdf.y == "Yes"].mean(),
        is_correct.mean(),
    )
    expected = [
        (
            "linear",
            len(train_pdf),
            len(linear_pdf),
            *brute_force.errors(linear_pdf.medv, linear_pdf.prediction),
            fit.aic,
            *[None] * 3,
        ),
        (
            "forest_regression",
            len(train_pdf),
            len(test_pdf),
            *brute_force.errors(regression_pdf.medv, regression_pdf.prediction),
            *[None] * 4,
        ),
        (
            "forest_classification",
            len(train_pdf),
            len(test_pdf),
            *[None] * 4,
            *classification_metrics,
        ),
    ]
    assert_same_rows(comparison_df, expected)
    assert LinearModel.load(out / "linear" / "model").solution.rank == fit.rank
    assert Forest.load(out / "forest_classification" / "model").classes == ["No", "Yes"]
    assert (
        out.read("value_histogram").toPandas().n_values.sum()
        == out.read("prepared").count()
    )


def test_restarted_study_preserves_completed_outputs(
    spark, awkward_dir, sample_dir, out, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Forest, "fit_classification", raise_connection_error)
        housing_study.housing_model_study(spark, awkward_dir, out.path)
    assert not out.finished("comparison")
    # Remove the _SUCCESS marker to simulate a failure partway through the write.
    partial_output = Path(out.path, "linear", "scored")
    os.remove(partial_output / "_SUCCESS")
    completed_mtimes = {
        path: mtime
        for path, mtime in modification_times(out.path).items()
        if partial_output not in path.parents
    }

    assert housing_study.housing_model_study(spark, awkward_dir, out.path).count() == 3
    assert completed_mtimes.items() <= modification_times(out.path).items()
    assert (out / "linear").finished("scored")
    assert (out / "linear").read("scored").count() == out.read("prepared").where(
        "split_name = 'test'"
    ).count()

    with pytest.raises(ValueError, match="other input files"):
        housing_study.housing_model_study(spark, sample_dir, out.path)


def test_study_rejects_outputs_from_another_job(spark, awkward_dir, out):
    out.write("prepared", spark.range(1))
    with pytest.raises(ValueError, match="another job"):
        housing_study.housing_model_study(spark, awkward_dir, out.path)


def test_study_detects_overwritten_input_file(
    spark, awkward_dir, tmp_path, out, monkeypatch
):
    lines = pq.read_table(f"{awkward_dir}/housing_csv.parquet")
    path = tmp_path / "my data" / "housing_csv.parquet"
    path.parent.mkdir()
    monkeypatch.setattr(
        housing_study, "run_preparation", Mock(side_effect=ConnectionError("stopped"))
    )
    for n_lines, expected_message in ((100, "stopped"), (200, "other input files")):
        pq.write_table(lines[:n_lines], path)
        with pytest.raises((ConnectionError, ValueError), match=expected_message):
            housing_study.housing_model_study(spark, str(path.parent), out.path)
