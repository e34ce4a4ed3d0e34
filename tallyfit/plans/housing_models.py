"""Jobs that fit and evaluate home value models on the complete rows of the housing table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyfit.concurrency import run_concurrently
from tallyfit.functions.columns import nan_as_null
from tallyfit.models.components import PrincipalComponents
from tallyfit.models.dependence import partial_dependence
from tallyfit.models.design import Design
from tallyfit.models.diagnostics import (
    compare_coefficients,
    variance_inflation_factors,
    refit_without_influential,
    residual_tests,
    with_cooks_distance,
    with_leverage,
)
from tallyfit.models.forest import Forest
from tallyfit.models.forest_rules import read_node_table
from tallyfit.models.linear import LinearModel
from tallyfit.models.selection import cross_validate, forward_selection
from tallyfit.operators.missing import drop_incomplete
from tallyfit.operators.reshape import union_tables
from tallyfit.operators.significance import with_rounded_p_value
from tallyfit.plans.housing import (
    CLASS_FORMULA,
    NUMERIC_VALUE_FORMULA,
    PREDICTORS,
    VALUE_FORMULA,
    with_value_class,
)
from tallyfit.sources.local import local_table
from tallyfit.sources.storage import Folder
from tallyfit.sources.tables import read_table


def formula_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    formula: str = VALUE_FORMULA,
) -> DataFrame:
    """Encode each complete tract as a label and feature array using the formula, and write the feature names."""
    tracts = read_table(spark, data_dir, "housing")
    design = Design.fit(tracts, formula)
    feature_names = local_table(
        spark, enumerate(design.terms), "position int, feature string"
    )
    Folder.at(spark, output_dir).write("feature_names", feature_names)
    return design.encode(tracts).select("tract_id", "label", "features")


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's coefficient estimates and significance. Raise if the model is not identifiable."""
    model = LinearModel.fit(
        read_table(spark, data_dir, "housing"), VALUE_FORMULA
    ).require_identifiable()
    return with_rounded_p_value(model.coefficient_table(spark))


def linear_goodness_of_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's goodness-of-fit metrics: deviance, dispersion, R-squared and AIC."""
    return LinearModel.fit(
        read_table(spark, data_dir, "housing"), VALUE_FORMULA
    ).goodness_of_fit(spark)


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and reload the linear model, then write predictions for all tracts, including unlabeled ones."""
    tracts = read_table(spark, data_dir, "housing")
    output_folder = Folder.at(spark, output_dir)
    model = output_folder.learn(
        "model", LinearModel, lambda: LinearModel.fit(tracts, VALUE_FORMULA)
    )
    scored = model.predict(tracts).select(
        "tract_id", nan_as_null(tracts, "medv").alias("label"), "prediction"
    )
    return output_folder.write("scored", scored)


def linear_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 5-fold cross-validation on the numeric linear model and return the validation error per fold."""
    return cross_validate(
        read_table(spark, data_dir, "housing"), NUMERIC_VALUE_FORMULA, key="tract_id"
    )


def stepwise_aic_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run forward selection by AIC and return the selected numeric predictors in the order they were added."""
    return forward_selection(
        read_table(spark, data_dir, "housing"), NUMERIC_VALUE_FORMULA
    )


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric predictor's variance inflation factor (VIF) to measure multicollinearity."""
    return variance_inflation_factors(
        read_table(spark, data_dir, "housing"), NUMERIC_VALUE_FORMULA
    )


def leverage_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tract's leverage in the numeric linear model and flag values above twice the mean."""
    tracts = read_table(spark, data_dir, "housing")
    model = LinearModel.fit(tracts, NUMERIC_VALUE_FORMULA)
    return with_leverage(tracts, model).select("tract_id", "leverage", "is_high")


def cooks_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tract's fitted value and Cook's distance for the numeric linear model."""
    tracts = read_table(spark, data_dir, "housing")
    model = LinearModel.fit(tracts, NUMERIC_VALUE_FORMULA)
    return with_cooks_distance(tracts, model).select("tract_id", "fitted", "cooks_d")


def influence_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare numeric linear model coefficients with and without influential tracts (null if not identifiable)."""
    tracts = read_table(spark, data_dir, "housing")
    model = LinearModel.fit(tracts, NUMERIC_VALUE_FORMULA)
    return compare_coefficients(spark, model, refit_without_influential(tracts, model))


def residual_assumption_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the numeric linear model's residuals for normality and homoscedasticity, which its p-values assume."""
    tracts = read_table(spark, data_dir, "housing")
    return with_rounded_p_value(
        residual_tests(tracts, LinearModel.fit(tracts, NUMERIC_VALUE_FORMULA))
    )


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the principal components of the numeric predictors, with their loadings and explained variance."""
    return PrincipalComponents.fit(
        read_table(spark, data_dir, "housing"), PREDICTORS
    ).loading_table(spark)


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each complete tract onto the first two principal components."""
    tracts = drop_incomplete(read_table(spark, data_dir, "housing"), PREDICTORS)
    return (
        PrincipalComponents.fit(tracts, PREDICTORS)
        .transform(tracts, 2)
        .select("tract_id", "pc1", "pc2")
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest feature importances for the home value regressor and the high-value classifier."""
    forests = _fit_forests(read_table(spark, data_dir, "housing"))
    return union_tables(
        "model",
        {name: forest.importance_table(spark) for name, forest in forests.items()},
    )


def forest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set size of both forests, and the weight, depth and size of each tree."""
    forests = _fit_forests(read_table(spark, data_dir, "housing"))
    return union_tables(
        "model", {name: forest.tree_table(spark) for name, forest in forests.items()}
    )


def forest_tree_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save both forests and return every split and leaf as a decision rule using the original column names."""
    forests = _fit_forests(read_table(spark, data_dir, "housing"))
    output_folder = Folder.at(spark, output_dir)

    def save_and_extract_rules(name: str) -> DataFrame:
        forests[name].save(output_folder / name)
        return read_node_table(output_folder / name)

    node_tables = run_concurrently(
        spark, *(partial(save_and_extract_rules, name) for name in forests)
    )
    return union_tables("model", dict(zip(forests, node_tables)))


def forest_partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute partial dependence for both forests over each predictor's deciles or categorical levels."""
    tracts = drop_incomplete(read_table(spark, data_dir, "housing"), ["medv"])
    forests = _fit_forests(tracts)
    curves = run_concurrently(
        spark,
        lambda: partial_dependence(tracts, forests["regression"]),
        lambda: partial_dependence(
            with_value_class(tracts), forests["classification"], score_for="Yes"
        ),
    )
    return union_tables("model", dict(zip(forests, curves)))


def _fit_forests(tracts: DataFrame) -> dict[str, Forest]:
    regressor, classifier = run_concurrently(
        tracts.sparkSession,
        lambda: Forest.fit_regression(tracts, VALUE_FORMULA),
        lambda: Forest.fit_classification(
            with_value_class(drop_incomplete(tracts, ["medv"])), CLASS_FORMULA
        ),
    )
    return {"regression": regressor, "classification": classifier}
