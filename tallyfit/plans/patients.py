"""Jobs for the diabetes screening dataset."""

from collections.abc import Hashable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from tallyfit.concurrency import run_concurrently
from tallyfit.models.forest import Forest
from tallyfit.models.glm import GeneralisedLinearModel, LogisticModel
from tallyfit.operators.cleaner import Cleaner
from tallyfit.operators.impute import compute_median_fills
from tallyfit.operators.metrics import classification_summary
from tallyfit.operators.missing import placeholders_to_null
from tallyfit.operators.reshape import aggregate_to_rows, union_tables
from tallyfit.operators.sampling import (
    DEFAULT_SEED,
    ROW_KEY,
    SPLIT_COLUMN,
    TRAIN_TEST_WEIGHTS,
    assign_split,
    is_sampled,
    is_sampled_by,
    split_train_test,
    with_row_keys,
)
from tallyfit.operators.separation import build_calibration_table, compute_ks_statistic
from tallyfit.operators.significance import (
    hosmer_lemeshow,
    welch_t,
    with_rounded_p_value,
)
from tallyfit.sources.local import local_table
from tallyfit.sources.storage import Folder
from tallyfit.sources.tables import read_table

PREDICTORS = ("preg", "plas", "pres", "skin", "test", "mass", "pedi", "age")
# Zero is physiologically impossible for these measurements and is used as a missing-value sentinel.
ZERO_MEANS_MISSING = ("plas", "pres", "skin", "test", "mass")

OUTCOME_FORMULA = f"outcome ~ {' + '.join(PREDICTORS)}"
DECISION_THRESHOLD = 0.5
# Poisson suits the count response; gamma suits the positive, skewed response.
FAMILY_FORMULAS = {
    "poisson": "preg ~ age + outcome",
    "gamma": "test ~ plas + mass + age",
}

SAMPLE_FRACTION = 0.7
OUTCOME_FRACTIONS = {0: 0.7, 1: 0.7}


def welch_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on each predictor, comparing patients with and without diabetes."""
    screenings = _clean_screenings(read_table(spark, data_dir, "patients"))
    return with_rounded_p_value(welch_t(screenings, PREDICTORS, col("outcome") == 1))


def patient_logistic_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a logistic regression for diabetes on complete cases, write convergence stats and return the coefficients."""
    model = LogisticModel.fit(
        _clean_screenings(read_table(spark, data_dir, "patients")), OUTCOME_FORMULA
    )
    # fit() raises on non-convergence, so converged is always true here.
    convergence = local_table(
        spark, [(model.n_iterations, True)], "n_iterations int, converged boolean"
    )
    Folder.at(spark, output_dir).write("convergence", convergence)
    return model.coefficient_table(spark).withColumn(
        "n_rows", lit(model.n_rows).cast("bigint")
    )


def glm_family_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return log-link GLM coefficients for pregnancies (Poisson) and insulin (gamma), and write convergence stats."""
    screenings = placeholders_to_null(
        read_table(spark, data_dir, "patients"), ZERO_MEANS_MISSING, 0
    )
    cleaned = screenings.select(
        *(when(col(name) >= 0, col(name)).alias(name) for name in screenings.columns)
    )
    fit = partial(GeneralisedLinearModel.fit, cleaned, link="log")
    models = run_concurrently(
        spark,
        *(partial(fit, formula, family) for family, formula in FAMILY_FORMULAS.items()),
    )
    # fit() raises on non-convergence, so converged is always true here.
    convergence_rows = [(model.family, model.n_iterations, True) for model in models]
    convergence = local_table(
        spark, convergence_rows, "family string, n_iterations int, converged boolean"
    )
    Folder.at(spark, output_dir).write("convergence", convergence)

    def build_model_summary(model: GeneralisedLinearModel) -> DataFrame:
        fit_stats = {
            name: lit(getattr(model, name))
            for name in ("dispersion", "deviance", "null_deviance")
        }
        coefficients = model.coefficient_table(spark).drop("z_value")
        return coefficients.withColumns(
            {"n_rows": lit(model.n_rows).cast("bigint"), **fit_stats}
        )

    return union_tables(
        "family", {model.family: build_model_summary(model) for model in models}
    )


def keyless_sample_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sample, stratify and split the screenings without an ID column, and write the row count of each subset."""
    screenings = read_table(spark, data_dir, "patients").drop("patient_id")
    return run_keyless_sample_split(
        screenings,
        Folder.at(spark, output_dir),
        SAMPLE_FRACTION,
        "outcome",
        OUTCOME_FRACTIONS,
    )


def run_keyless_sample_split(
    df: DataFrame,
    out: Folder,
    fraction: float,
    stratum_column: str,
    stratum_fractions: Mapping[Hashable, float],
    split_weights: Mapping[str, float] = TRAIN_TEST_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run ``keyless_sample_split`` on any DataFrame, adding ``in_sample``, ``in_stratified`` and a split label."""
    flags = {
        "in_sample": is_sampled(ROW_KEY, fraction, seed),
        "in_stratified": is_sampled_by(
            ROW_KEY, stratum_column, stratum_fractions, seed
        ),
    }
    keyed_assignments = assign_split(
        with_row_keys(df).withColumns(flags), ROW_KEY, split_weights, seed
    )
    assignments = out.write("draws", keyed_assignments.drop(ROW_KEY))
    subset_filters = {name: col(name) for name in flags} | {
        name: col(SPLIT_COLUMN) == name for name in split_weights
    }
    row_counts = (
        (name, count_if(condition)) for name, condition in subset_filters.items()
    )
    out.write(
        "draw_sizes", aggregate_to_rows(assignments, ["draw", "n_rows"], row_counts)
    )
    return assignments


def hosmer_lemeshow_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test the logistic model's calibration (Hosmer-Lemeshow) and write observed and expected cases by decile."""
    screenings = _clean_screenings(read_table(spark, data_dir, "patients"))
    predictions = LogisticModel.fit(screenings, OUTCOME_FORMULA).predict(screenings)
    calibration = build_calibration_table(
        predictions, "probability", col("outcome") == 1
    )
    return with_rounded_p_value(
        hosmer_lemeshow(Folder.at(spark, output_dir).write("calibration", calibration))
    )


def patient_classification(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a forest classifier for diabetes, save it with its fill values and metrics, and return test predictions."""
    return run_classification(
        read_table(spark, data_dir, "patients"), Folder.at(spark, output_dir)
    )


def run_classification(screenings: DataFrame, out: Folder) -> DataFrame:
    """Run ``patient_classification`` on any screenings, fitting the imputer and model on the training set only."""
    train, test = split_train_test(_clean_screenings(screenings), "patient_id")
    cleaner = Cleaner(fences={}, fills=compute_median_fills(train, PREDICTORS))
    forest = Forest.fit_classification(cleaner.transform(train), OUTCOME_FORMULA)

    def evaluate() -> DataFrame:
        predicted_label = (
            (col("score") > DECISION_THRESHOLD).cast("int").alias("prediction")
        )
        predictions = forest.predict(cleaner.transform(test), score_for=1)
        scored = out.write(
            "scored",
            predictions.select("patient_id", "outcome", "score", predicted_label),
        )
        out.write_all(
            metrics=classification_summary(scored, "outcome", "prediction", positive=1),
            separation=compute_ks_statistic(scored, "score", col("outcome") == 1),
        )
        return scored

    model_dir = out / "model"
    return run_concurrently(
        out.spark,
        evaluate,
        lambda: forest.save(model_dir),
        lambda: cleaner.save(model_dir / "cleaner"),
    )[0]


def _clean_screenings(screenings: DataFrame) -> DataFrame:
    """Keep rows with a valid outcome and replace missing-value sentinels with null."""
    return placeholders_to_null(
        screenings.filter(col("outcome").isin(0, 1)), ZERO_MEANS_MISSING, 0
    )
