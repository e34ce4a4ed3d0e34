"""Test the models on synthetic data with known results and on degenerate inputs."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import RFormula
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql.functions import array, avg, col, count, expr, lit, var_samp, when

from tallyfit.models import factor
from tallyfit.models.components import PrincipalComponents
from tallyfit.models.design import Design, FitError, resolve_formula
from tallyfit.models.diagnostics import (
    variance_inflation_factors,
    with_cooks_distance,
    with_leverage,
)
from tallyfit.models.forest import Forest, ForestSettings
from tallyfit.models.glm import GeneralisedLinearModel, LogisticModel
from tallyfit.models.linear import LinearModel
from tallyfit.models.selection import cross_validate, forward_selection
from tests import brute_force
from tests.helpers import assert_same_rows

SMALL_FOREST = ForestSettings(n_trees=8)


@pytest.fixture(scope="module")
def table(spark):
    """Return a DataFrame where ``exact`` is linear in ``a``, ``b.b`` and ``kind``, and ``y`` is ``exact`` plus noise."""
    return (
        spark.range(300, numPartitions=3)
        .selectExpr(
            "id",
            "sin(id) AS a",
            "int(id % 7) AS `b.b`",
            "CASE WHEN id % 10 = 0 THEN 'rare' WHEN id % 3 = 0 THEN 'middle' ELSE 'common' END AS kind",
            "cos(id * id) AS noise",
            "0.1D AS flat",
        )
        .selectExpr("*", "2 + 3 * a - 0.5 * `b.b` + if(kind = 'common', 4, 0) AS exact")
        .selectExpr("*", "exact + noise AS y", "a / 3 + `b.b` AS blend")
    )


@pytest.mark.parametrize(
    ("formula", "predictors"),
    [
        ("y~.", ["a", "b c", "d.e"]),
        ("y ~ . - a - `b c`", ["d.e"]),
        (" y ~ d.e + a + . ", ["d.e", "a", "b c"]),
    ],
)
def test_resolve_formula(formula, predictors):
    assert resolve_formula(formula, ["a", "y", "b c", "d.e"]) == ("y", predictors)


@pytest.mark.parametrize(
    "formula",
    ["y", "y ~", "y ~ a:a", "y ~ a a", "y ~ typo", "typo ~ a", "y ~ . - typo"],
)
def test_rejects_invalid_formulas(formula):
    with pytest.raises(ValueError, match="formula"):
        resolve_formula(formula, ["a", "y"])


def test_encoding_preserves_formula_order_and_drops_least_frequent_level(table):
    design = Design.fit(
        table.withColumn("only", lit("one level")), "y ~ flat + kind + only + `b.b`"
    )
    assert design.terms == ["flat", "kind_common", "kind_middle", "b.b"]
    encoded_df = design.encode(
        table.withColumn("only", lit("one level")).where("id IN (1, 3, 10)")
    )
    expected = [
        (1, [0.1, 1.0, 0.0, 1.0]),
        (3, [0.1, 0.0, 1.0, 3.0]),
        (10, [0.1, 0.0, 0.0, 3.0]),
    ]
    assert_same_rows(encoded_df.select("id", "features"), expected)


def test_linear_model_supports_high_cardinality_categorical(spark):
    df = spark.range(15_000).selectExpr(
        "id", "format_string('%04d', id % 5000) AS code", "sin(id) AS a"
    )
    df = df.selectExpr("*", "2 * a + id % 5000 AS y")
    model = LinearModel.fit(df, "y ~ code + a")
    assert model.solution.coefficients == pytest.approx([4999, *range(-4999, 0), 2])
    assert model.predict(df).where("abs(prediction - y) < 1e-6").count() == 15_000
    features = model.design.encode(df.where("id = 7")).first().features
    assert len(features) == 5_000 and np.flatnonzero(features).tolist() == [7, 4_999]


def test_absorbed_categorical_matches_dummy_encoded_fit(spark, table):
    df = table.withColumns(
        {"code": (col("id") % 11).cast("string"), "sign": (col("id") % 11 - 5) / 3}
    )
    model = LinearModel.fit(df, "y ~ a + code + kind + sign + blend")
    result_pdf = with_leverage(df, model).toPandas()
    matrix = brute_force.design_matrix(result_pdf, ["a", "blend"], model.design.levels)
    expected = brute_force.fit_least_squares(matrix, result_pdf.y)
    terms = [
        *zip(matrix, expected.coefficients, expected.std_errors),
        ("sign", None, None),
    ]
    assert_same_rows(
        model.coefficient_table(spark).select("term", "estimate", "std_error"), terms
    )
    assert result_pdf.leverage.to_numpy() == pytest.approx(expected.leverage)


def test_known_coefficients_are_recovered(spark, table):
    model = LinearModel.fit(table, "exact ~ a + `b.b` + kind")
    assert model.solution.coefficients == pytest.approx([2, 3, -0.5, 4, 0], abs=1e-12)
    assert_same_rows(
        model.goodness_of_fit(spark).select("deviance", "r_squared", "aic"),
        [(0.0, 1.0, None)],
    )
    assert with_cooks_distance(table, model).where("cooks_d IS NOT NULL").isEmpty()


def test_summaries_match_mllib(spark, table):
    formula = "y ~ a + blend + kind"
    df = table.drop("b.b")
    _, mllib_model = (
        Pipeline(stages=[RFormula(formula=formula), GeneralizedLinearRegression()])
        .fit(df)
        .stages
    )
    model = LinearModel.fit(table, formula)
    summary = mllib_model.summary
    terms = [*model.terms[1:], model.terms[0]]
    mllib_stats = (
        [*mllib_model.coefficients, mllib_model.intercept],
        summary.coefficientStandardErrors,
        summary.tValues,
    )
    assert_same_rows(
        model.coefficient_table(spark),
        zip(terms, *mllib_stats, summary.pValues),
        absolute=1e-10,
    )
    assert (model.aic, model.solution.total_ss) == pytest.approx(
        (summary.aic, summary.nullDeviance)
    )


def test_multi_stage_merge_matches_single_partition_fit(table, monkeypatch):
    single_partition_fit = LinearModel.fit(table.coalesce(1), "y ~ a + kind").solution
    monkeypatch.setattr(factor, "FAN_IN", 3)
    multi_stage_fit = LinearModel.fit(table.repartition(20), "y ~ a + kind").solution
    assert multi_stage_fit.n_rows == single_partition_fit.n_rows == 300
    assert multi_stage_fit.coefficients == pytest.approx(
        single_partition_fit.coefficients, rel=1e-11
    )
    assert multi_stage_fit.residual_ss == pytest.approx(
        single_partition_fit.residual_ss, rel=1e-11
    )


def test_compress_table_collects_one_triangular_factor_per_group(table):
    compressed = factor.compress_table(
        table.repartition(9), array("a", "y"), col("id") % 2, factor._compress
    )
    assert sum(map(len, compressed)) == 2 * 3


def test_nearly_collinear_uncentred_terms_are_retained(spark):
    powers_df = (
        spark.range(500)
        .selectExpr("100 + id / 100 AS x")
        .selectExpr("x", "x * x AS x2", "x * x * x AS x3")
    )
    model = LinearModel.fit(
        powers_df.selectExpr("*", "1 + x - x2 + x3 / 100 AS y"), "y ~ ."
    )
    assert model.solution.coefficients == pytest.approx([1, 1, -1, 0.01], rel=1e-5)


def test_linearly_dependent_terms_are_dropped_without_changing_fit(spark, table):
    base_model, collinear_model = (
        LinearModel.fit(table, formula)
        for formula in ("y ~ a + `b.b`", "y ~ flat + a + `b.b` + blend")
    )
    assert (collinear_model.solution.rank, collinear_model.aic) == (
        3,
        pytest.approx(base_model.aic),
    )
    dropped_terms_df = (
        collinear_model.coefficient_table(spark)
        .where("estimate IS NULL AND p_value IS NULL")
        .select("term")
    )
    assert_same_rows(dropped_terms_df, [("flat",), ("blend",)])
    assert_same_rows(
        *(
            with_cooks_distance(table, m).select("id", "fitted", "cooks_d")
            for m in (base_model, collinear_model)
        )
    )
    with pytest.raises(FitError, match=r"\['flat', 'blend'\] are linearly dependent"):
        collinear_model.require_identifiable()
    vif_df = variance_inflation_factors(table, "y ~ flat + a + `b.b` + blend")
    assert_same_rows(
        vif_df,
        [("flat", None, None), *((term, 1.0, None) for term in ("a", "b.b", "blend"))],
    )


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_too_few_rows_give_null_dispersion_and_fail_identifiability_check(
    spark, table, n_rows
):
    model = LinearModel.fit(table.where(col("id") < n_rows), "y ~ a + noise + kind")
    assert_same_rows(
        model.goodness_of_fit(spark).select("n_rows", "n_terms", "dispersion"),
        [(n_rows, n_rows, None)],
    )
    assert model.predict(table).count() == 300
    with pytest.raises(FitError, match="too few"):
        model.require_identifiable()


def test_linear_model_rejects_infinite_values(table):
    with pytest.raises(FitError, match="infinite"):
        LinearModel.fit(
            table.withColumn("a", when(col("id") == 5, math.inf).otherwise(col("a"))),
            "y ~ a",
        )


def test_singleton_level_has_unit_leverage_and_null_cooks_distance(table):
    df = table.withColumn("kind", when(col("id") == 5, "alone").otherwise(col("kind")))
    result_pdf = with_cooks_distance(df, LinearModel.fit(df, "y ~ a + kind")).toPandas()
    matrix = brute_force.design_matrix(
        result_pdf,
        ["a"],
        {"kind": brute_force.get_levels_by_frequency(result_pdf.kind)},
    )
    expected = brute_force.fit_least_squares(matrix, result_pdf.y)
    assert result_pdf.leverage.to_numpy() == pytest.approx(expected.leverage)
    assert result_pdf.cooks_d.to_numpy() == pytest.approx(expected.cooks, nan_ok=True)
    assert result_pdf.id[result_pdf.cooks_d.isna()].tolist() == [5]


def test_leverage_is_scale_invariant(table):
    rescaled_df = table.withColumns(
        {"a": col("a") * 1e-12, "noise": col("noise") * 1e12}
    )
    leverage_dfs = (
        with_leverage(df, LinearModel.fit(df, "y ~ a + noise"))
        for df in (table, rescaled_df)
    )
    assert_same_rows(*(df.select("id", "leverage") for df in leverage_dfs))


def test_reloaded_linear_model_handles_unlabelled_rows_with_missing_and_unseen_values(
    spark, table, out
):
    model = LinearModel.fit(table, "exact ~ a + `b.b` + kind")
    model.save(out)
    assert LinearModel.load(out) == model
    assert_same_rows(out.read("goodness_of_fit"), model.goodness_of_fit(spark))
    rows = [(1, 1.0, 2, "common"), (2, math.nan, 2, "rare"), (3, 1.0, None, "rare")]
    rows += [(4, 1.0, 2, "new"), (5, 1.0, 2, None)]
    scored_df = LinearModel.load(out).predict(
        spark.createDataFrame(rows, "id int, a double, `b.b` int, kind string")
    )
    assert_same_rows(
        scored_df.select("id", "prediction"),
        enumerate([8.0, None, None, None, None], start=1),
    )


def test_forward_selection_prefers_first_collinear_term_and_adds_categorical_in_one_step(
    table,
):
    steps = forward_selection(
        table.withColumn("twin", col("a") * 7), "y ~ flat + a + twin + kind"
    ).collect()
    assert steps[0].added is None and {step.added for step in steps[1:]} == {
        "a",
        "kind",
    }
    assert steps[-1].aic == pytest.approx(LinearModel.fit(table, "y ~ a + kind").aic)


def test_cross_validation_returns_null_mse_for_rank_deficient_fold(table):
    df = table.withColumn("once", (col("id") == 5).cast("int"))
    folds = cross_validate(df, "y ~ a + once", "id").collect()
    assert sum(fold.n_test for fold in folds) == 300
    assert [fold.fold for fold in folds if fold.mse is None] == [
        brute_force.ticket(5) % 5
    ]


def test_pca_skips_constant_columns_and_breaks_sign_ties_by_position(table):
    pca = PrincipalComponents.fit(table, ["flat", "a", "y"])
    assert pca.columns == ["a", "y"]
    assert pca.loadings == pytest.approx(np.array([[1, 1], [1, -1]]) / math.sqrt(2))
    moments_df = pca.transform(table, 3).agg(
        var_samp("pc1"), var_samp("pc2"), avg("pc1"), count("pc3")
    )
    assert_same_rows(moments_df, [(*pca.eigenvalues, 0.0, 0)])


def test_pca_returns_no_loadings_for_empty_input(spark, table):
    assert (
        PrincipalComponents.fit(table.limit(0), ["a", "y"])
        .loading_table(spark)
        .isEmpty()
    )


def test_logistic_model_handles_categorical_and_extreme_feature_scale(
    spark, table, out
):
    df = table.selectExpr(
        "id", "a * 1e-9 AS a", "kind", "int(a + 2 * noise > 0) AS hit"
    )
    LogisticModel.fit(df, "hit ~ a + kind").save(out)
    model = LogisticModel.load(out)
    scored_pdf = model.predict(df).toPandas()
    matrix = brute_force.design_matrix(scored_pdf, ["a"], model.design.levels)
    estimates, std_errors = brute_force.logistic(matrix, scored_pdf.hit)
    assert_same_rows(
        model.coefficient_table(spark).drop("z_value"),
        zip(matrix, estimates, std_errors),
        rel=1e-7,
    )
    assert scored_pdf.probability.sum() == pytest.approx(scored_pdf.hit.sum())


@pytest.mark.parametrize(
    ("label", "terms", "problem"),
    [
        ("a > 0", "a + noise", "no finite maximum"),
        ("`b.b` > 3 OR `b.b` = 3 AND noise > 0", "a + `b.b`", "no finite maximum"),
        ("kind = 'middle' OR noise > 0", "a + kind", "no finite maximum"),
        ("true", "a", "no finite maximum"),
        ("noise > 0", "a + `b.b` + blend", "linearly dependent"),
    ],
    ids=[
        "separated",
        "separated but for a tie",
        "one pure level",
        "one class",
        "dependent terms",
    ],
)
def test_logistic_model_raises_without_unique_finite_mle(table, label, terms, problem):
    with pytest.raises(FitError, match=problem):
        LogisticModel.fit(table.withColumn("hit", expr(label)), f"hit ~ {terms}")


def test_logistic_model_can_converge_on_last_allowed_iteration(table):
    df = table.withColumn("hit", expr("a + 2 * noise > 0"))
    n_iterations = LogisticModel.fit(df, "hit ~ a").n_iterations
    assert (
        LogisticModel.fit(df, "hit ~ a", max_iterations=n_iterations).n_iterations
        == n_iterations
    )
    with pytest.raises(FitError, match="still moving"):
        LogisticModel.fit(df, "hit ~ a", max_iterations=n_iterations - 1)


def test_gaussian_glm_matches_linear_model(table):
    glm = GeneralisedLinearModel.fit(table, "y ~ a + kind", "gaussian")
    linear_model = LinearModel.fit(table, "y ~ a + kind")
    assert glm.deviance == pytest.approx(linear_model.solution.residual_ss)
    assert_same_rows(
        *(
            model.predict(table).select("id", "prediction")
            for model in (glm, linear_model)
        )
    )
    with pytest.raises(ValueError, match="family"):
        GeneralisedLinearModel.fit(table, "y ~ a", "cauchy")


def test_poisson_glm_raises_for_level_with_all_zero_counts(table):
    df = table.withColumn("n", expr("if(kind = 'middle', 0, `b.b`)"))
    with pytest.raises(FitError, match="no finite maximum"):
        GeneralisedLinearModel.fit(df, "n ~ kind", "poisson")


def test_seeded_forest_is_deterministic_across_partition_counts(spark, table):
    forests = (
        Forest.fit_regression(
            table.repartition(n), "y ~ a + blend + kind", SMALL_FOREST
        )
        for n in (1, 8)
    )
    assert_same_rows(*(forest.importance_table(spark) for forest in forests))


def test_forest_supports_many_classes(table):
    forest = Forest.fit_classification(
        table.withColumn("pair", col("id") % 150), "pair ~ a", SMALL_FOREST
    )
    assert forest.classes == list(range(150))


def test_importances_align_with_feature_names_when_one_is_zero(spark, table):
    forest = Forest.fit_regression(table, "y ~ flat + kind + a", SMALL_FOREST)
    importance = dict(forest.importance_table(spark).collect())
    assert importance["flat"] == 0 and min(importance["kind"], importance["a"]) > 0.2


def test_reloaded_forest_matches_original_predictions(table, out):
    df = table.withColumn(
        "size",
        expr("CASE WHEN a > 0.5 THEN 'high' WHEN a < -0.5 THEN 'low' ELSE 'mid' END"),
    )
    forest = Forest.fit_classification(
        df.where("id < 200"), "size ~ a + kind", SMALL_FOREST
    )
    for _ in range(2):
        forest.save(out)
    test_df = df.where("id >= 200").withColumns(
        {"kind": lit("new"), "a": when(col("id") > 201, col("a"))}
    )
    scored_df = Forest.load(out).predict(test_df, score_for="high")
    assert scored_df.columns == [*df.columns, "score", "prediction"]
    assert_same_rows(scored_df, forest.predict(test_df, score_for="high"))
    assert (
        scored_df.where("prediction = size").count() >= 90
        and scored_df.where("prediction IS NULL").isEmpty()
    )


def test_forest_handles_high_cardinality_categorical_and_single_class(table):
    df = table.withColumns({"code": (col("id") % 50).cast("string"), "same": lit("No")})
    forest = Forest.fit_classification(df, "same ~ code + a", SMALL_FOREST)
    assert_same_rows(
        forest.predict(df, score_for="Yes").select("score", "prediction").distinct(),
        [(0.0, "No")],
    )
    with pytest.raises(FitError, match="no row is complete"):
        Forest.fit_regression(df.limit(0), "y ~ a")
