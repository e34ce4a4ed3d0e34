"""Linear regression pipeline for any CSV input. Requires only a formula, with no declared schema or ID column."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyfit.concurrency import run_concurrently
from tallyfit.functions.columns import column, numeric_columns, quoted
from tallyfit.models.design import FitError, resolve_formula
from tallyfit.models.linear import LinearModel
from tallyfit.operators.cleaner import Cleaner
from tallyfit.operators.metrics import regression_summary
from tallyfit.operators.profile import profile_columns
from tallyfit.operators.reshape import union_tables
from tallyfit.operators.sampling import (
    SPLIT_COLUMN,
    TEST,
    TRAIN,
    assign_split,
    split_part,
)
from tallyfit.sources.csv_load import load_csv_with_inferred_schema
from tallyfit.sources.storage import Folder
from tallyfit.sources.tables import read_table

FORMULAS = {
    "housing_csv": "medv ~ . - tract_id - dis - tax",
    "auction_csv": "price ~ openbid + item",
}


def csv_formula_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit home value and closing price models from the raw CSV sources, and return the scored test rows."""
    output_folder = Folder.at(spark, output_dir)

    def fit_and_score(name: str) -> DataFrame:
        scored = run_formula_study(
            read_table(spark, data_dir, name), FORMULAS[name], output_folder / name
        )
        return scored.select("line_id", "label", "prediction")

    results = run_concurrently(
        spark, *(partial(fit_and_score, name) for name in FORMULAS)
    )
    return union_tables("source_name", dict(zip(FORMULAS, results)))


def run_formula_study(
    lines: DataFrame, formula: str, output_folder: Folder
) -> DataFrame:
    """Parse, profile, clean and split a table of CSV lines, fit the formula, and return the scored test rows.

    The train/test split is keyed on the line text, so duplicate lines never appear in both sets. Writes
    ``delivery``, ``columns``, ``cleaner``, ``cleaned``, ``model``, ``scored`` and ``metrics``.
    """
    passthrough_columns = [
        SPLIT_COLUMN,
        *(
            name
            for name in lines.columns
            if name not in ("file_name", "line_no", "line_text")
        ),
    ]
    parsed = load_csv_with_inferred_schema(
        assign_split(lines, "line_text"), output_folder, passthrough_columns
    )
    data = parsed.drop("file_name", *passthrough_columns)
    label, _ = resolve_formula(formula, data.columns)
    cleaner, _ = run_concurrently(
        output_folder.spark,
        lambda: output_folder.learn(
            "cleaner", Cleaner, lambda: Cleaner.fit(data, data.columns)
        ),
        lambda: output_folder.write("columns", profile_columns(data)),
    )
    if label not in numeric_columns(data) and cleaner.fills[label] is not None:
        raise FitError(
            f"{label!r} cannot be the label, because not all of its values are numbers"
        )

    cleaned = output_folder.write(
        "cleaned", cleaner.transform(parsed), partition_by=SPLIT_COLUMN
    )
    train = split_part(cleaned, TRAIN).select(*map(quoted, data.columns))
    model = output_folder.learn(
        "model", LinearModel, lambda: LinearModel.fit(train, formula)
    )
    scoring_columns = {
        "label": column(label).cast("double"),
        "prediction": model.prediction(),
    }
    scored = output_folder.write(
        "scored", split_part(cleaned, TEST).withColumns(scoring_columns)
    )
    output_folder.write(
        "metrics", regression_summary(scored, "label", "prediction").drop("grain")
    )
    return scored
