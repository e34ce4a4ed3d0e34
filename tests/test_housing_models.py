"""Test the housing modelling jobs against NumPy reference implementations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, avg, expr, lit

from tallyfit.models.forest import Forest
from tallyfit.plans import housing_models
from tallyfit.plans.housing import ATTRIBUTES, MEASURES, PREDICTORS, VALUE_FORMULA
from tallyfit.sources.tables import read_table
from tallyfit.streaming.jobs import stream_housing_scoring
from tests import brute_force
from tests.brute_force import design_matrix, fit_least_squares, get_levels_by_frequency
from tests.helpers import assert_same_rows, query


@pytest.fixture
def tracts(data_dir):
    return query(data_dir, "FROM housing")


@pytest.fixture
def complete(tracts):
    return tracts.dropna()


@pytest.fixture
def measured(tracts):
    return tracts.dropna(subset=MEASURES)


def full_design_matrix(pdf, train_pdf):
    return design_matrix(
        pdf, PREDICTORS, {"var_level": get_levels_by_frequency(train_pdf.var_level)}
    )


def fit_numeric_model(pdf, predictors=PREDICTORS):
    return fit_least_squares(design_matrix(pdf, predictors), pdf.medv)


def test_linear_coefficients(spark, data_dir, complete):
    matrix = full_design_matrix(complete, complete)
    fit = fit_least_squares(matrix, complete.medv)
    t_values = fit.coefficients / fit.std_errors
    result_df = housing_models.linear_coefficients(spark, data_dir)
    assert_same_rows(
        result_df.drop("p_value"),
        zip(matrix, fit.coefficients, fit.std_errors, t_values),
        rel=1e-8,
    )
    p_values = [
        brute_force.two_sided_t_p_value(t, len(complete) - fit.rank) for t in t_values
    ]
    assert_same_rows(
        result_df.select("term", "p_value"), zip(matrix, p_values), absolute=6e-7
    )


def test_linear_goodness_of_fit(spark, data_dir, complete):
    fit = fit_least_squares(full_design_matrix(complete, complete), complete.medv)
    n = len(complete)
    total_ss = ((complete.medv - complete.medv.mean()) ** 2).sum()
    r_squared = 1 - fit.rss / total_ss
    adj_r_squared = 1 - (1 - r_squared) * (n - 1) / (n - fit.rank)
    expected = (
        n,
        fit.rank,
        fit.rss,
        total_ss,
        fit.rss / (n - fit.rank),
        r_squared,
        adj_r_squared,
        fit.aic,
    )
    assert_same_rows(housing_models.linear_goodness_of_fit(spark, data_dir), [expected])


def test_formula_features_records_feature_names(spark, data_dir, complete, out):
    result_df = housing_models.formula_features(
        spark, data_dir, out.path, formula="medv ~ rm + var_level"
    )
    valid_pdf = query(data_dir, "SELECT medv, rm, var_level FROM housing").dropna()
    feature_names = [
        "rm",
        *(
            f"var_level_{level}"
            for level in get_levels_by_frequency(valid_pdf.var_level)[:-1]
        ),
    ]
    assert_same_rows(out.read("feature_names"), enumerate(feature_names))
    assert result_df.schema["features"].metadata == {"terms": feature_names}
    assert result_df.count() == len(valid_pdf) > len(complete)


def test_saved_model_scores_every_tract(spark, data_dir, tracts, complete):
    fit = fit_least_squares(full_design_matrix(complete, complete), complete.medv)
    expected = tracts[["tract_id", "medv"]].assign(
        prediction=full_design_matrix(tracts, complete) @ fit.coefficients
    )
    assert_same_rows(housing_models.saved_model_scoring(spark, data_dir), expected)


def test_stream_scores_every_tract_with_saved_means(spark, data_dir, tracts, measured):
    predictors_pdf = tracts[list(PREDICTORS)]
    imputed = design_matrix(
        predictors_pdf.fillna(measured[list(PREDICTORS)].mean()), PREDICTORS
    )
    expected = zip(
        tracts.tract_id,
        predictors_pdf.isna().sum(axis=1),
        imputed @ fit_numeric_model(measured).coefficients,
    )
    assert_same_rows(stream_housing_scoring(spark, data_dir), expected)


def test_leverage_points(spark, data_dir, measured):
    leverage = fit_numeric_model(measured).leverage
    expected = zip(
        measured.tract_id, leverage, (leverage > 2 * 13 / len(measured)).tolist()
    )
    assert_same_rows(housing_models.leverage_points(spark, data_dir), expected)


def test_cooks_distance(spark, data_dir, measured):
    fit = fit_numeric_model(measured)
    assert_same_rows(
        housing_models.cooks_distance(spark, data_dir),
        zip(measured.tract_id, fit.fitted, fit.cooks),
    )


def test_influence_refit(spark, data_dir, measured):
    initial_fit = fit_numeric_model(measured)
    filtered_pdf = measured[~(initial_fit.cooks > 4 / len(measured))]
    terms = zip(
        ["(Intercept)", *PREDICTORS],
        initial_fit.coefficients,
        fit_numeric_model(filtered_pdf).coefficients,
    )
    expected = [(*term, len(measured), len(filtered_pdf)) for term in terms]
    assert_same_rows(
        housing_models.influence_refit(spark, data_dir), expected, rel=1e-8
    )


def test_linear_cross_validation(spark, data_dir, measured):
    folds = measured.tract_id.map(brute_force.ticket) % 5
    expected = []
    for fold in range(5):
        train_pdf = measured[folds != fold]
        test_pdf = measured[folds == fold]
        predicted = (
            design_matrix(test_pdf, PREDICTORS)
            @ fit_numeric_model(train_pdf).coefficients
        )
        expected.append(
            (
                fold,
                len(train_pdf),
                len(test_pdf),
                *brute_force.errors(test_pdf.medv, predicted),
            )
        )
    assert_same_rows(housing_models.linear_cross_validation(spark, data_dir), expected)


def test_stepwise_aic_selection(spark, data_dir, measured):
    selected = []
    expected = [(0, None, fit_numeric_model(measured, []).aic)]
    while len(selected) < len(PREDICTORS):
        aic, name = min(
            (fit_numeric_model(measured, [*selected, name]).aic, name)
            for name in PREDICTORS
            if name not in selected
        )
        if aic >= expected[-1][-1]:
            break
        selected.append(name)
        expected.append((len(selected), name, aic))
    assert_same_rows(housing_models.stepwise_aic_selection(spark, data_dir), expected)


def test_variance_inflation(spark, data_dir, measured):
    vifs = np.diag(np.linalg.inv(measured[list(PREDICTORS)].corr()))
    assert_same_rows(
        housing_models.variance_inflation(spark, data_dir),
        zip(PREDICTORS, 1 - 1 / vifs, vifs),
    )


def test_principal_components_and_scores(spark, data_dir, tracts):
    predictors_pdf = tracts.dropna(subset=PREDICTORS).set_index("tract_id")[
        list(PREDICTORS)
    ]
    standardised = (
        (predictors_pdf - predictors_pdf.mean()) / predictors_pdf.std()
    ).to_numpy()
    _, singular_values, components = np.linalg.svd(standardised, full_matrices=False)
    components *= np.sign(components[range(12), np.abs(components).argmax(axis=1)])[
        :, None
    ]
    eigenvalues = singular_values**2 / (len(predictors_pdf) - 1)
    loadings = [
        (k + 1, name, components[k, j], eigenvalues[k], eigenvalues[k] / 12)
        for k in range(12)
        for j, name in enumerate(PREDICTORS)
    ]
    assert_same_rows(
        housing_models.pca_components(spark, data_dir), loadings, absolute=1e-10
    )
    scores = zip(predictors_pdf.index, *components[:2] @ standardised.T)
    assert_same_rows(housing_models.pca_scores(spark, data_dir), scores, absolute=1e-10)


def test_forest_importance_favours_most_correlated_features(spark, data_dir, complete):
    top_features = (
        complete[list(MEASURES)].rank().corr().medv.drop("medv").abs().nlargest(2).index
    )
    result_pdf = housing_models.forest_feature_importance(spark, data_dir).toPandas()
    assert set(result_pdf.model) == {"regression", "classification"}
    for _, model_pdf in result_pdf.groupby("model"):
        importance = model_pdf.set_index("feature").importance
        assert sorted(importance.index) == sorted([*PREDICTORS, "var_level"])
        assert importance.min() >= 0 and importance.sum() == pytest.approx(1)
        assert (
            importance.idxmax() in top_features
            and importance[top_features].sum() >= 0.4
        )


def test_forest_summary(spark, data_dir, complete):
    trees_pdf = housing_models.forest_summary(spark, data_dir).toPandas()
    expected = [
        (model, n, len(complete), 13, 1.0)
        for model in ("regression", "classification")
        for n in range(1, 31)
    ]
    assert_same_rows(trees_pdf.drop(columns=["depth", "n_nodes"]), expected)
    assert trees_pdf.depth.between(1, 5).all() and (trees_pdf.n_nodes % 2 == 1).all()
    assert trees_pdf.n_nodes.between(
        2 * trees_pdf.depth + 1, 2 ** (trees_pdf.depth + 1) - 1
    ).all()


def test_leaf_rules_reproduce_forest_predictions(spark, awkward_dir, out):
    nodes_pdf = housing_models.forest_tree_rules(
        spark, awkward_dir, out.path
    ).toPandas()
    leaves_pdf = nodes_pdf[nodes_pdf.is_leaf & (nodes_pdf.model == "regression")]
    tracts_df = spark.read.parquet(f"{awkward_dir}/housing.parquet").dropna(
        subset=ATTRIBUTES
    )
    tree_exprs = [
        "CASE "
        + " ".join(
            f"WHEN {leaf.rule} THEN {leaf.predicted_value!r}D"
            for leaf in tree_pdf.itertuples()
        )
        + " END"
        for _, tree_pdf in leaves_pdf.groupby("tree_no")
    ]
    scored_df = (
        Forest.load(out / "regression")
        .predict(tracts_df)
        .select("prediction", array(*map(expr, tree_exprs)))
    )
    predictions, tree_predictions = zip(*scored_df.collect())
    assert np.mean(tree_predictions, axis=1) == pytest.approx(predictions)

    is_leaf_by_tree = nodes_pdf.groupby(["model", "tree_no"]).is_leaf
    assert (
        len(is_leaf_by_tree) == 60
        and (is_leaf_by_tree.size() == 2 * is_leaf_by_tree.sum() - 1).all()
    )
    assert set(nodes_pdf[nodes_pdf.model == "classification"].predicted_class) == {
        "Yes",
        "No",
    }
    assert pd.isna(nodes_pdf.split_feature).equals(nodes_pdf.is_leaf)


def test_residual_assumption_tests(spark, data_dir, measured):
    residuals = measured.medv - fit_numeric_model(measured).fitted
    n = len(measured)
    m2, m3, m4 = ((residuals**power).mean() for power in (2, 3, 4))
    auxiliary_fit = fit_least_squares(design_matrix(measured, PREDICTORS), residuals**2)
    jarque_bera = n * (m3**2 / m2**3 / 6 + (m4 / m2**2 - 3) ** 2 / 24)
    breusch_pagan = n - auxiliary_fit.rss / (m4 - m2**2)
    expected = [
        ("normality", n, jarque_bera, 2, float(np.exp(-jarque_bera / 2))),
        (
            "constant_variance",
            n,
            breusch_pagan,
            12,
            brute_force.chi_square_p_value(breusch_pagan, 12),
        ),
    ]
    assert_same_rows(
        housing_models.residual_assumption_tests(spark, data_dir),
        expected,
        absolute=6e-7,
    )


def test_residual_assumption_tests_return_nulls_for_empty_input(spark, empty_dir):
    expected = [
        ("normality", 0, None, 2, None),
        ("constant_variance", 0, None, 0, None),
    ]
    assert_same_rows(
        housing_models.residual_assumption_tests(spark, empty_dir), expected
    )


def test_forest_partial_dependence(spark, sample_dir):
    complete_pdf = query(sample_dir, "FROM housing").dropna()
    curves_pdf = housing_models.forest_partial_dependence(spark, sample_dir).toPandas()
    decile_indices = [
        -(-decile * len(complete_pdf) // 10) - 1 for decile in range(1, 10)
    ]
    grid = [
        (name, *point, None)
        for name in PREDICTORS
        for point in enumerate(np.sort(complete_pdf[name])[decile_indices].tolist(), 1)
    ]
    grid += [
        ("var_level", point_no, None, level)
        for point_no, level in enumerate(sorted(set(complete_pdf.var_level)), 1)
    ]
    for model, target in (
        ("regression", complete_pdf.medv),
        ("classification", complete_pdf.medv > 20),
    ):
        model_pdf = curves_pdf[curves_pdf.model == model]
        assert_same_rows(
            model_pdf[["feature", "point_no", "at_value", "at_level"]], grid
        )
        means = model_pdf.set_index(["feature", "point_no"]).mean_prediction
        assert (
            min(means["rm", 9] - means["rm", 1], means["lstat", 1] - means["lstat", 9])
            >= 0.3 * target.std()
        )

    tracts_df = read_table(spark, sample_dir, "housing").dropna()
    forest = Forest.fit_regression(tracts_df, VALUE_FORMULA)
    regression_pdf = curves_pdf[curves_pdf.model == "regression"]
    for point in regression_pdf[
        regression_pdf.feature.isin(["tax", "var_level"])
        & (regression_pdf.point_no == 3)
    ].itertuples():
        scored_df = forest.predict(
            tracts_df.withColumn(point.feature, lit(point.at_level or point.at_value))
        )
        assert scored_df.agg(avg("prediction")).first()[0] == pytest.approx(
            point.mean_prediction, rel=1e-9
        )
