"""Edge-case tests for aggregations, model metrics and significance tests."""

from math import nan

import pytest
from pyspark.sql.functions import col, count, expr

from tallyfit.operators.aggregate import (
    append_totals_row,
    column_sums,
    collect_paged_lists,
    collect_sorted_lists,
    spread,
    subtotals,
)
from tallyfit.operators.metrics import (
    classification_summary,
    regression_summary,
    with_confusion_flags,
    with_residuals,
)
from tallyfit.operators.reshape import select_columns
from tallyfit.operators.separation import compute_roc_auc, compute_ks_statistic
from tallyfit.operators.significance import (
    chi_square,
    correlation_table,
    one_way_anova,
    welch_t,
)
from tests.helpers import assert_same_rows


@pytest.fixture
def table(spark):
    return lambda schema, *rows: spark.createDataFrame(rows, schema)


def test_selects_columns_by_name_and_position(table):
    df = table("a int, `b.c` int, d int", (1, 2, 3))
    assert select_columns(df, 3, "b.c").columns == ["d", "b.c"]
    with pytest.raises(IndexError):
        select_columns(df, 0)


def test_grain_distinguishes_subtotals_from_null_keys(table):
    rollup_df = subtotals(
        table("a string, b string", (None, None), ("x", None)), ["a", "b"], count("*")
    )
    by_key = [(grain, a, None, 1) for grain in ("a_b", "a") for a in (None, "x")]
    assert_same_rows(rollup_df, [*by_key, ("total", None, None, 2)])


def test_appends_single_totals_row_across_partitions(table):
    df = table("id int, x double", (1, 1.5), (2, nan), (3, 2.0)).repartition(3)
    assert_same_rows(
        append_totals_row(df, column_sums(df, ["x"])).filter("is_total"),
        [(True, None, 3.5)],
    )


@pytest.mark.usefixtures("many_tasks")
def test_pages_start_at_one_per_group_and_concatenate_to_sorted_list(spark):
    df = spark.range(900, numPartitions=9).selectExpr(
        "if(id % 3 = 0, NULL, id % 50) AS k", "id % 7 AS x"
    )
    df = df.withColumn("x", expr("if(k <=> 1, NULL, x)"))
    pages = {}
    for key, page_no, values in (
        collect_paged_lists(df, ["k"], "x", page_size=20).orderBy("page_no").collect()
    ):
        pages.setdefault(key, []).append(values)
        assert page_no == len(pages[key])
    assert pages[1] == [[]] and list(map(len, pages[None])) == [20] * 15
    sorted_lists = {
        key: values for key, values, _ in collect_sorted_lists(df, ["k"], "x").collect()
    }
    assert {
        key: sum(group_pages, []) for key, group_pages in pages.items()
    } == sorted_lists
    assert sorted_lists[None] == sorted(n % 7 for n in range(0, 900, 3))


def test_variance_is_null_for_single_value(table):
    assert_same_rows(
        spread(table("x double", (2.0,), (nan,)), "x"),
        [(1, 2.0, None, None, 2.0, 2.0, 0.0)],
    )


def test_regression_summary_matches_known_values(table):
    scored_df = table(
        "y double, p double",
        (0.0, 3.0),
        (2.0, 1.0),
        (4.0, 8.0),
        (None, 1.0),
        (9.0, nan),
    )
    assert_same_rows(
        regression_summary(scored_df, "y", "p"),
        [("total", 3, 26 / 3, 8 / 3, 1 - 26 / 8, 1, 0.75)],
    )


def test_unscored_rows_are_retained_but_excluded_from_mean(table):
    residuals_df = with_residuals(
        table("y double, p double", (1.0, 2.0), (3.0, 3.0), (8.0, None)), "y", "p"
    )
    assert_same_rows(
        residuals_df.select("y_avg", "res", "sq_tot"),
        [(2.0, -1.0, 1.0), (2.0, 0.0, 1.0), (2.0, None, 36.0)],
    )


def test_confusion_metrics_support_custom_positive_label(table):
    scored_df = table("y int, p int", (2, 2), (2, 0), (0, 1), (1, 2), (2, None))
    flags_df = with_confusion_flags(scored_df, "y", "p", positive=2).drop("y", "p")
    assert_same_rows(
        flags_df, [(1, 0, 0, 0), (0, 0, 0, 1), (0, 1, 0, 0), (0, 0, 1, 0), (None,) * 4]
    )
    no_positives_summary_df = classification_summary(scored_df, "y", "p", positive=7)
    assert_same_rows(
        no_positives_summary_df, [("total", 0, 4, 0, 0, 0, 4, 4, None, None, 1.0)]
    )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    ("yes", "no", "ks", "auc"),
    [
        ([2.0, 4.0, 6.0], [1.0, 3.0, 5.0], (1 / 3, 1.0), 2 / 3),
        ([1.0, 1.0, 2.0], [1.0, 1.0, 2.0], (0.0, 1.0), 0.5),
        ([1.0, 2.0], [3.0], (1.0, 2.0), 0.0),
        ([1.0], [], (None, None), None),
    ],
    ids=["equal gaps", "tied scores", "reversed", "one class"],
)
def test_ks_statistic_and_roc_auc(table, yes, no, ks, auc):
    df = table(
        "s double, y boolean",
        *((s, True) for s in yes),
        *((s, False) for s in no),
        (nan, True),
        (0.0, None)
    )
    assert_same_rows(
        compute_ks_statistic(df, "s", col("y")), [(len(yes), len(no), *ks)]
    )
    assert_same_rows(compute_roc_auc(df, "s", col("y")).select("auc"), [(auc,)])


def test_chi_square_includes_empty_cells_and_requires_two_levels(table):
    diagonal_df = table("a string, b int", *[("x", 0)] * 3, *[("y", 1)] * 5, (None, 1))
    assert_same_rows(chi_square(diagonal_df, "a", "b"), [(8, 8.0, 1, 0.004677734981)])
    assert_same_rows(
        chi_square(diagonal_df.filter("b = 1"), "a", "b"), [(5, None, 0, None)]
    )
    assert_same_rows(
        chi_square(diagonal_df.filter("b = 2"), "a", "b"), [(0, None, 0, None)]
    )


def test_welch_t_requires_two_values_per_group_and_nonzero_variance(table):
    rows = [
        (True, 0.1, 1.0, 1.0, None),
        (True, 0.1, None, 3.0, None),
        *[(False, 0.7, 2.0, 1.0, nan)] * 3,
    ]
    df = table(
        "g boolean, flat double, lone double, half double, none double",
        *rows,
        (None, 9.0, 9.0, 9.0, 9.0)
    )
    expected = [
        ("flat", 2, 3, 0.1, 0.7, None, None, None),
        ("lone", 1, 3, 1.0, 2.0, None, None, None),
        ("half", 2, 3, 2.0, 1.0, 1.0, 1.0, 0.5),
        ("none", 0, 0, None, None, None, None, None),
    ]
    assert_same_rows(welch_t(df, df.columns[1:], col("g")), expected)


def test_anova_requires_two_groups_and_nonzero_variance(table):
    df = table(
        "g int, flat double, alone double",
        (1, 0.1, 1.0),
        (1, 0.1, 2.0),
        (2, 0.1, None),
        (2, 0.1, None),
    )
    expected = [
        ("flat", 4, 1, 2, None, None, None),
        ("alone", 2, 0, 1, None, None, None),
    ]
    assert_same_rows(one_way_anova(df, ["flat", "alone"], "g"), expected)


def test_anova_reports_all_missing_and_fully_explained_columns(table):
    df = table(
        "g int, none double, steps double",
        (1, None, 0.1),
        (1, nan, 0.1),
        (2, None, 0.7),
        (2, None, 0.7),
    )
    expected = [
        ("none", 0, 0, 0, None, None, None),
        ("steps", 4, 1, 2, 1.0, None, None),
    ]
    assert_same_rows(one_way_anova(df, ["none", "steps"], "g"), expected)


def test_correlation_uses_pairwise_complete_rows(table):
    rows = [
        (1, 1.0, 0.1, None),
        (2, 3.0, 0.1, None),
        (3, 2.0, 0.1, None),
        (4, nan, 0.1, None),
    ]
    result_df = correlation_table(
        table("a int, b double, flat double, none double", *rows),
        ["a", "b", "flat", "none"],
    )
    undefined_pairs = [
        ("a", "flat", 4),
        ("b", "flat", 3),
        ("a", "none", 0),
        ("b", "none", 0),
        ("flat", "none", 0),
    ]
    assert_same_rows(
        result_df,
        [("a", "b", 3, 0.5, 2 / 3), *((*pair, None, None) for pair in undefined_pairs)],
    )
