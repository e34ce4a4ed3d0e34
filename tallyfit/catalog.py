"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyfit.plans import (
    appraisals,
    bid_reports,
    bid_rows,
    csv_study,
    deliveries,
    flowers,
    housing_cleaning,
    housing_models,
    housing_study,
    patients,
    profiles,
    typed_text,
    views,
)
from tallyfit.sources.csv_layout import CsvLayout
from tallyfit.sources.csv_lines import read_lines, read_numbered_lines
from tallyfit.sources.csv_load import (
    load_csv_with_inferred_schema,
    load_csv,
    rejected_lines,
)
from tallyfit.sources.storage import Folder
from tallyfit.sources.tables import (
    AUCTION_CSV,
    DATE_PAIRS_CSV,
    HOUSING_CSV,
    PATIENTS_CSV,
)
from tallyfit.streaming import jobs as streaming_jobs

CsvJob = Callable[[str, Folder], DataFrame]

_JOB_MODULES = (
    deliveries,
    profiles,
    views,
    bid_rows,
    bid_reports,
    typed_text,
    flowers,
    housing_cleaning,
    housing_models,
    housing_study,
    csv_study,
    patients,
    appraisals,
    streaming_jobs,
)

# Jobs that read stored tables: every public function in the modules above whose first parameters are (spark, data_dir).
TABLE_JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def _make_lines_job(
    layout: CsvLayout, job_fn: Callable[[DataFrame, Folder], DataFrame]
) -> CsvJob:
    return lambda path, out: job_fn(read_lines(out.spark, path, layout.fields), out)


def _make_load_job(layout: CsvLayout) -> CsvJob:
    return _make_lines_job(
        layout, lambda lines_df, out: load_csv(lines_df, layout, out)
    )


def _make_rows_job(
    layout: CsvLayout, job_fn: Callable[[DataFrame, Folder], DataFrame]
) -> CsvJob:
    return lambda path, out: job_fn(_make_load_job(layout)(path, out), out)


def _make_validation_job(layout: CsvLayout) -> CsvJob:
    return lambda path, out: out.write(
        "rejected_lines", rejected_lines(read_numbered_lines(out.spark, path), layout)
    )


# Jobs that read CSV files with a header. Each takes an input path and an output folder.
CSV_JOBS: dict[str, CsvJob] = {
    "csv_inferred_load": lambda path, out: load_csv_with_inferred_schema(
        read_lines(out.spark, path), out
    ),
    "auction_csv_check": _make_validation_job(AUCTION_CSV),
    "auction_csv_load": _make_load_job(AUCTION_CSV),
    "auction_exploration": _make_lines_job(AUCTION_CSV, bid_reports.run_exploration),
    "housing_csv_check": _make_validation_job(HOUSING_CSV),
    "housing_csv_load": _make_load_job(HOUSING_CSV),
    "housing_sql_report": _make_lines_job(HOUSING_CSV, views.run_sql_report),
    "housing_fit_mape": _make_lines_job(HOUSING_CSV, housing_study.run_baseline),
    "housing_prepare": _make_lines_job(HOUSING_CSV, housing_study.run_preparation),
    "housing_linear_model": _make_lines_job(
        HOUSING_CSV, housing_study.run_linear_model
    ),
    "housing_forest_regression": _make_lines_job(
        HOUSING_CSV, housing_study.run_forest_regression
    ),
    "housing_forest_classification": _make_lines_job(
        HOUSING_CSV, housing_study.run_forest_classification
    ),
    "housing_model_study": _make_lines_job(HOUSING_CSV, housing_study.run_study),
    "date_gaps": _make_rows_job(DATE_PAIRS_CSV, typed_text.run_date_gaps),
    "patient_classification": _make_rows_job(PATIENTS_CSV, patients.run_classification),
}
