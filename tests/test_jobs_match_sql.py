"""Test every job that can be expressed in SQL against its DuckDB reference query."""

import importlib
import importlib.util

import pytest

from tallyfit.catalog import TABLE_JOBS
from tests.helpers import assert_matches_sql


def get_reference_sql(job_name):
    module = f"{TABLE_JOBS[job_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), job_name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


JOBS_WITH_SQL = [name for name in TABLE_JOBS if get_reference_sql(name)]
DEGENERATE_INPUT_JOBS = [
    "classification_metrics",
    "clean_test_from_train",
    "column_histograms",
    "column_modes",
    "decile_gains",
    "exact_medians",
    "flower_totals",
    "formula_features",
    "housing_prepare",
    "impute_mean_mode",
    "ks_statistic",
    "mask_outliers",
    "openbid_stats",
    "regression_metrics",
    "roc_auc",
    "summary_quartiles",
    "summary_stats",
    "top_bidders",
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        TABLE_JOBS[name](spark, data_dir), data_dir, get_reference_sql(name)
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        TABLE_JOBS[name](spark, empty_dir), empty_dir, get_reference_sql(name)
    )


@pytest.mark.parametrize("name", DEGENERATE_INPUT_JOBS)
def test_job_matches_reference_sql_on_constant_and_all_missing_columns(
    spark, barren_dir, name
):
    assert_matches_sql(
        TABLE_JOBS[name](spark, barren_dir), barren_dir, get_reference_sql(name)
    )
