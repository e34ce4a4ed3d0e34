"""Test partial dependence against brute-force scoring of every row at every grid point."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from tallyfit.functions.columns import column
from tallyfit.models.dependence import partial_dependence
from tallyfit.models.forest import Forest, ForestSettings
from tests.helpers import assert_same_rows

SMALL_FOREST = ForestSettings(n_trees=8)


@pytest.fixture(scope="module")
def table(spark):
    """Return correlated predictors with interaction effects on ``y``, so no curve depends on its feature alone."""
    return (
        spark.range(200, numPartitions=3)
        .selectExpr(
            "id",
            "sin(id) + id % 7 / 4 AS a",
            "int(id % 7) * 2 AS `b.b`",
            "string(id * id % 21) AS kind",
        )
        .selectExpr(
            "*", "a * `b.b` + if(kind IN ('1', '15'), 9 * a, 0) + cos(id * id) AS y"
        )
        .selectExpr(
            "*",
            "CASE WHEN y > 12 THEN 'high' WHEN y < 3 THEN 'low' ELSE 'mid' END AS size",
        )
    )


@pytest.fixture(scope="module")
def forest(table):
    return Forest.fit_regression(table, "y ~ a + kind + `b.b`", SMALL_FOREST)


def assert_matches_scoring(df, forest, score_for=None):
    curves_df = partial_dependence(df, forest, score_for)
    design = forest.design
    actual = curves_df.toArrow()
    grid_df = df.sparkSession.createDataFrame(actual).drop("mean_prediction")
    overrides = {
        name: when(
            grid_df.feature == name,
            grid_df.at_level if name in design.levels else grid_df.at_value,
        )
        for name in design.predictors
    }
    expanded_df = design.complete_rows(df).crossJoin(grid_df)
    expanded_df = expanded_df.withColumns(
        {name: expr.otherwise(column(name)) for name, expr in overrides.items()}
    )
    mean_expr = avg("score" if forest.classes else "prediction")
    assert set(actual["feature"].to_pylist()) == set(design.predictors)
    assert_same_rows(
        actual,
        forest.predict(expanded_df, score_for).groupBy(*grid_df.columns).agg(mean_expr),
        rel=1e-12,
    )


def test_plan_does_not_expand_rows_per_grid_point(table, forest, capsys):
    partial_dependence(table, forest, n_parts=50).explain()
    plan = capsys.readouterr().out
    assert "Range" in plan
    assert not [
        node
        for node in ("Generate", "Expand", "CartesianProduct", "NestedLoopJoin")
        if node in plan
    ]


def test_regression_curves_aggregate_across_tasks_and_batches(
    table, forest, many_tasks
):
    assert_matches_scoring(table, forest)


def test_handles_split_thresholds_unseen_levels_and_missing_values(table, forest):
    overrides = {
        "b.b": col("`b.b`") + 1,
        "kind": F.expr("CASE id % 5 WHEN 0 THEN 'new' WHEN 1 THEN NULL ELSE kind END"),
        "a": F.expr("if(id % 11 = 0, double('NaN'), a)"),
    }
    assert_matches_scoring(table.withColumns(overrides), forest)


def test_empty_input_returns_no_curves(table, forest):
    assert partial_dependence(table.filter("y > 1000"), forest).collect() == []


def test_class_probabilities(table):
    forest = Forest.fit_classification(table, "size ~ a + kind + `b.b`", SMALL_FOREST)
    for label in ("mid", "unknown"):
        assert_matches_scoring(table, forest, label)


def test_handles_trees_with_empty_bootstrap_samples(table):
    one_row_df = table.filter("id = 1")
    assert_matches_scoring(
        one_row_df, Forest.fit_regression(one_row_df, "y ~ a + kind", SMALL_FOREST)
    )
    assert_matches_scoring(
        one_row_df,
        Forest.fit_classification(one_row_df, "size ~ a + kind", SMALL_FOREST),
        one_row_df.first()["size"],
    )
