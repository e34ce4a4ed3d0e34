"""Housing study pipeline: load CSV lines, prepare the data, then train and compare three models.

The full dataset is cleaned before the train/test split, so test data leaks into the outlier bounds and imputed values.
See ``housing_cleaning.clean_test_from_train`` for the leakage-free approach.
"""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, exp, lit, log

from tallyfit.concurrency import run_concurrently
from tallyfit.functions.numbers import real_sqrt
from tallyfit.models.forest import Forest
from tallyfit.models.linear import LinearModel
from tallyfit.operators.cleaner import Cleaner
from tallyfit.operators.metrics import (
    classification_summary,
    regression_summary,
    with_confusion_flags,
    with_residuals,
)
from tallyfit.operators.profile import compute_histogram, profile_columns
from tallyfit.operators.reshape import union_tables
from tallyfit.operators.sampling import (
    SPLIT_COLUMN,
    TEST,
    TRAIN,
    assign_split,
    split_part,
)
from tallyfit.plans.housing import (
    ATTRIBUTES,
    CLASS_FORMULA,
    N_BINS,
    VALUE_FORMULA,
    with_value_class,
)
from tallyfit.sources.csv_load import load_csv
from tallyfit.sources.storage import Folder, compute_input_fingerprint
from tallyfit.sources.tables import HOUSING_CSV, read_table


class _Evaluation(NamedTuple):
    """A model's saved test predictions and single-row metrics table."""

    scored: DataFrame
    metrics: DataFrame


def housing_fit_mape(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a baseline linear model on the uncleaned data and return its in-sample MAPE."""
    return run_baseline(
        read_table(spark, data_dir, "housing_csv"), Folder.at(spark, output_dir)
    )


def run_baseline(lines: DataFrame, out: Folder) -> DataFrame:
    """Run ``housing_fit_mape`` on any DataFrame of housing CSV lines."""
    tracts = load_csv(lines, HOUSING_CSV, out).drop("file_name")
    model = LinearModel.fit(tracts, VALUE_FORMULA)
    model.save(out / "model")
    return regression_summary(model.predict(tracts), "medv", "prediction").select(
        tracts.agg(count("*")).scalar().alias("n_rows"),
        col("n_rows").alias("n_fitted"),
        "n_zero_actual",
        "mape",
    )


def housing_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute outliers and missing values, add engineered features, assign a train/test split and write the result."""
    return run_preparation(
        read_table(spark, data_dir, "housing_csv"), Folder.at(spark, output_dir)
    )


def run_preparation(lines: DataFrame, out: Folder) -> DataFrame:
    """Run ``housing_prepare`` on any DataFrame of housing CSV lines."""
    tracts = load_csv(lines, HOUSING_CSV, out).drop("file_name")
    cleaner, _ = run_concurrently(
        out.spark,
        lambda: out.learn("cleaner", Cleaner, lambda: Cleaner.fit(tracts, ATTRIBUTES)),
        lambda: out.write(
            "input_summary",
            profile_columns(tracts).withColumn("n_columns", lit(len(tracts.columns))),
        ),
    )
    prepared = assign_split(
        _with_engineered_features(cleaner.transform(tracts)), "tract_id"
    )
    return out.write("prepared", prepared, partition_by=SPLIT_COLUMN)


def housing_linear_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the data, fit and save a linear model of home value, and return its test set predictions."""
    return run_linear_model(
        read_table(spark, data_dir, "housing_csv"), Folder.at(spark, output_dir)
    )


def run_linear_model(lines: DataFrame, out: Folder) -> DataFrame:
    """Run ``housing_linear_model`` on any DataFrame of housing CSV lines."""
    return _run_linear_model(run_preparation(lines, out), out / "linear").scored.select(
        "tract_id", "medv", "prediction"
    )


def housing_forest_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the data, fit a random forest regressor for home value, and return its test set predictions."""
    return run_forest_regression(
        read_table(spark, data_dir, "housing_csv"), Folder.at(spark, output_dir)
    )


def run_forest_regression(lines: DataFrame, out: Folder) -> DataFrame:
    """Run ``housing_forest_regression`` on any DataFrame of housing CSV lines."""
    prepared = run_preparation(lines, out)
    return _evaluate_forest_regressor(
        _fit_forest_regressor(prepared), prepared, out / "forest_regression"
    ).scored


def housing_forest_classification(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the data, fit a forest classifier for high home values, and return test results with confusion flags."""
    return run_forest_classification(
        read_table(spark, data_dir, "housing_csv"), Folder.at(spark, output_dir)
    )


def run_forest_classification(lines: DataFrame, out: Folder) -> DataFrame:
    """Run ``housing_forest_classification`` on any DataFrame of housing CSV lines."""
    prepared = run_preparation(lines, out)
    return _evaluate_forest_classifier(
        _fit_forest_classifier(prepared), prepared, out / "forest_classification"
    ).scored


def housing_model_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the data once, fit, save and evaluate all three models, and return their comparison. Resumable."""
    return run_study(
        read_table(spark, data_dir, "housing_csv"), Folder.at(spark, output_dir)
    )


def run_study(lines: DataFrame, out: Folder) -> DataFrame:
    """Run ``housing_model_study`` on any DataFrame of housing CSV lines.

    Rerunning with the same output folder reuses completed outputs and computes only the missing ones.
    """
    out = _open_resumable_output(lines, out)
    prepared = run_preparation(lines, out)
    linear, regression, classification, _ = run_concurrently(
        out.spark,
        lambda: _run_linear_model(prepared, out / "linear"),
        lambda: _run_forest_regressor(prepared, out / "forest_regression"),
        lambda: _run_forest_classifier(prepared, out / "forest_classification"),
        lambda: out.write(
            "value_histogram", compute_histogram(prepared, ["medv"], N_BINS)
        ),
    )
    regression_columns = [
        "n_train",
        col("n_rows").alias("n_scored"),
        "mse",
        "mae",
        "r_squared",
    ]
    classification_columns = [
        "n_train",
        col("total").alias("n_scored"),
        "precision_yes",
        "recall_yes",
        "accuracy",
    ]
    comparison = {
        "linear": linear.metrics.select(*regression_columns, "aic"),
        "forest_regression": regression.metrics.select(*regression_columns),
        "forest_classification": classification.metrics.select(*classification_columns),
    }
    return out.write("comparison", union_tables("model", comparison))


def _open_resumable_output(lines: DataFrame, out: Folder) -> Folder:
    """Record or verify the input fingerprint in the folder's manifest, so a resumed run cannot mix different inputs."""
    manifest = {"input_files": compute_input_fingerprint(lines)}
    if not out.has_manifest():
        if out.finished("*"):
            raise ValueError(
                f"{out.path} holds the outputs of another job; choose a new output folder"
            )
        out.write_manifest(manifest)
    elif out.read_manifest() != manifest:
        raise ValueError(
            f"{out.path} holds a study of other input files; choose a new output folder"
        )
    return replace(out, resume=True)


def _with_engineered_features(tracts: DataFrame) -> DataFrame:
    """Make river adjacency categorical and add three nonlinear pupil-teacher ratio features for the linear model."""
    ratio = col("ptratio")
    return tracts.withColumns(
        {
            "chas": col("chas").cast("string"),
            "ptratio_sq": ratio * ratio,
            "ptratio_log": log(ratio),
            "ptratio_exp": exp(real_sqrt(ratio)),
        }
    )


def _run_linear_model(prepared: DataFrame, out: Folder) -> _Evaluation:
    model = out.learn(
        "model",
        LinearModel,
        lambda: LinearModel.fit(split_part(prepared, TRAIN), VALUE_FORMULA),
    )
    predictions = model.predict(split_part(prepared, TEST)).select(
        "tract_id", "medv", "prediction"
    )
    scored = out.write("scored", with_residuals(predictions, "medv", "prediction"))
    metrics = regression_summary(scored, "medv", "prediction").withColumn(
        "aic", lit(model.aic).cast("double")
    )
    return _Evaluation(scored, _write_metrics(metrics, model.solution.n_rows, out))


def _fit_forest_regressor(prepared: DataFrame) -> Forest:
    return Forest.fit_regression(split_part(prepared, TRAIN), VALUE_FORMULA)


def _run_forest_regressor(prepared: DataFrame, out: Folder) -> _Evaluation:
    return _evaluate_forest_regressor(
        out.learn("model", Forest, lambda: _fit_forest_regressor(prepared)),
        prepared,
        out,
    )


def _evaluate_forest_regressor(
    forest: Forest, prepared: DataFrame, out: Folder
) -> _Evaluation:
    predictions = forest.predict(split_part(prepared, TEST)).select(
        "tract_id", "medv", "prediction"
    )
    scored = out.write_all(
        importances=forest.importance_table(out.spark), scored=predictions
    )["scored"]
    return _Evaluation(
        scored,
        _write_metrics(
            regression_summary(scored, "medv", "prediction"), forest.n_rows, out
        ),
    )


def _fit_forest_classifier(prepared: DataFrame) -> Forest:
    return Forest.fit_classification(
        with_value_class(split_part(prepared, TRAIN)), CLASS_FORMULA
    )


def _run_forest_classifier(prepared: DataFrame, out: Folder) -> _Evaluation:
    return _evaluate_forest_classifier(
        out.learn("model", Forest, lambda: _fit_forest_classifier(prepared)),
        prepared,
        out,
    )


def _evaluate_forest_classifier(
    forest: Forest, prepared: DataFrame, out: Folder
) -> _Evaluation:
    predictions = forest.predict(with_value_class(split_part(prepared, TEST))).select(
        "tract_id", "y", "prediction"
    )
    flagged = with_confusion_flags(predictions, "y", "prediction", positive="Yes")
    scored = out.write_all(
        importances=forest.importance_table(out.spark), scored=flagged
    )["scored"]
    metrics = classification_summary(scored, "y", "prediction", positive="Yes")
    return _Evaluation(scored, _write_metrics(metrics, forest.n_rows, out))


def _write_metrics(summary: DataFrame, n_train: int, out: Folder) -> DataFrame:
    return out.write(
        "metrics",
        summary.drop("grain").withColumn("n_train", lit(n_train).cast("bigint")),
    )
