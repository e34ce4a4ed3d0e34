"""Check physical plans for scalability problems that small test datasets would not expose."""

import re

import pytest

from tallyfit.catalog import TABLE_JOBS

JOINING_OR_RANKING_JOBS = [
    "anova_f_test",
    "auction_purchase_join",
    "bid_list_pages",
    "category_frequencies",
    "chi_square_test",
    "column_histograms",
    "decile_gains",
    "first_bids",
    "frequency_table",
    "ks_statistic",
    "linear_cross_validation",
    "residuals",
    "top_bidders",
]
ROW_WISE_JOBS = [
    "clean_test_from_train",
    "cooks_distance",
    "csv_rejected_lines",
    "formula_features",
    "impute_mean_mode",
    "mask_outliers",
    "pca_scores",
    "purchase_date_parse",
    "sample_stratified",
]


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(name, run=False):
        result = TABLE_JOBS[name](spark, awkward_dir)
        if run:
            result.collect()
        result.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", JOINING_OR_RANKING_JOBS)
def test_no_cross_joins_or_unpartitioned_windows(plan_of, name):
    plan = plan_of(name)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert set(re.findall(r"windowspecdefinition\((\w+)", plan)) <= {
        "_range",
        "auctionid",
    }


@pytest.mark.parametrize("name", ROW_WISE_JOBS)
def test_row_wise_jobs_have_no_shuffles_or_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python|InArrow|InPandas", plan_of(name))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("auction_subset_union", "EqualTo(auctionid,1643075711)"),
        ("bid_amount_set_filter", "In(bid,"),
        ("drop_incomplete_rows", "IsNotNull("),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    scans = re.findall("PushedFilters: .*", plan_of(name))
    assert scans and all(pushed in scan for scan in scans)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("openbid_stats", "openbid:double"),
        ("top_bidders", "bid:double,bidder:string"),
        ("price_rollup", "bidder:string,price:double,item:string"),
        ("custom_group_apply", "bidder:string,price:double"),
        ("regression_metrics", "appraiser:string,medv:double,estimate:double"),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    assert set(re.findall("ReadSchema: struct<(.*)>", plan_of(name))) == {columns}


@pytest.mark.parametrize("name", ["top_bidders", "frequency_table", "anova_f_test"])
def test_plan_branches_reuse_a_single_scan(plan_of, name):
    final_plan = plan_of(name, run=True).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1


def test_rollup_aggregates_before_expand(plan_of):
    assert (
        "HashAggregate"
        in plan_of("price_rollup").partition("Expand")[2].partition("Scan parquet")[0]
    )
