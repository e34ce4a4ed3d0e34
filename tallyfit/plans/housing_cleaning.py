"""Jobs that clean, sample and split the housing table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tallyfit.operators.cleaner import Cleaner
from tallyfit.operators.impute import (
    fills_to_dataframe,
    compute_mean_fills,
    compute_median_fills,
)
from tallyfit.operators.missing import (
    FillValue,
    compare_drop_policies,
    drop_incomplete,
    drop_sparse,
    fill_missing_by_type,
    fill_missing,
)
from tallyfit.operators.outliers import nullify_outliers
from tallyfit.operators.profile import count_missing
from tallyfit.operators.quantiles import DEFAULT_RELATIVE_ERROR
from tallyfit.operators.reshape import aggregate_to_rows, union_tables
from tallyfit.operators.sampling import (
    DEFAULT_SEED,
    SPLIT_COLUMN,
    TRAIN_TEST_WEIGHTS,
    assign_split,
    resample,
    sample,
    sample_by,
    split_train_test,
)
from tallyfit.plans.housing import ATTRIBUTES, MEASURES, PREDICTORS, with_value_class
from tallyfit.sources.storage import Folder
from tallyfit.sources.tables import read_table

MIN_USEFUL_VALUES = 2
UNKNOWN_LEVEL = "Unknown"
SAMPLE_FRACTION = 0.7
RIVER_FRACTIONS = {0: 0.7, 1: 0.7}


def mask_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace values outside ``[Q1 - IQR, Q3 + IQR]`` with null in each measure column."""
    return nullify_outliers(read_table(spark, data_dir, "housing"), MEASURES)


def missing_row_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracts each missing-value drop policy would retain, before and after outlier masking."""
    tracts = read_table(spark, data_dir, "housing")
    policies = {
        "drop_all_missing": 1,
        "min_two_values": MIN_USEFUL_VALUES,
        "drop_any_missing": len(ATTRIBUTES),
    }
    stages = {"raw": tracts, "masked": nullify_outliers(tracts, MEASURES)}
    return union_tables(
        "stage",
        {
            name: compare_drop_policies(df, ATTRIBUTES, policies)
            for name, df in stages.items()
        },
    )


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop tracts with any missing attribute."""
    return drop_incomplete(read_table(spark, data_dir, "housing"), ATTRIBUTES)


def drop_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop tracts with fewer than two non-missing attributes."""
    return drop_sparse(
        read_table(spark, data_dir, "housing"), ATTRIBUTES, MIN_USEFUL_VALUES
    )


def fill_constants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill missing numbers with 0 and levels with a placeholder. Write the missing-level counts before and after."""
    tracts = read_table(spark, data_dir, "housing")
    filled = fill_missing_by_type(tracts, ATTRIBUTES, number=0, text=UNKNOWN_LEVEL)
    missing_counts = {
        "before": count_missing(tracts, ["var_level"]),
        "after": count_missing(filled, ["var_level"]),
    }
    Folder.at(spark, output_dir).write(
        "missing_levels", union_tables("stage", missing_counts)
    )
    return filled


def impute_mean_mode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing values with each column's mean or mode, and write the fill values."""
    tracts = read_table(spark, data_dir, "housing")
    widened = tracts.selectExpr(
        "tract_id", *(f"double({name}) AS {name}" for name in MEASURES), "var_level"
    )
    return _impute_and_save_fill_values(
        widened, compute_mean_fills(widened, ATTRIBUTES), Folder.at(spark, output_dir)
    )


def impute_median_mode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing values with each column's approximate median or mode, and write the fill values."""
    tracts = read_table(spark, data_dir, "housing")
    fills = compute_median_fills(tracts, ATTRIBUTES, DEFAULT_RELATIVE_ERROR)
    return _impute_and_save_fill_values(tracts, fills, Folder.at(spark, output_dir))


def clean_test_from_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the test set using saved outlier bounds and fill values fitted on the training set only."""
    train, test = split_train_test(read_table(spark, data_dir, "housing"), "tract_id")
    output_folder = Folder.at(spark, output_dir)
    return output_folder.learn(
        "cleaner", Cleaner, lambda: Cleaner.fit(train, [*PREDICTORS, "var_level"])
    ).transform(test)


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 70% sample of the tracts."""
    return sample(read_table(spark, data_dir, "housing"), "tract_id", SAMPLE_FRACTION)


def sample_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 70% sample stratified by the river flag ``chas``, excluding values other than 0 and 1."""
    return sample_by(
        read_table(spark, data_dir, "housing"), "tract_id", "chas", RIVER_FRACTIONS
    )


def sample_with_replacement(
    spark: SparkSession,
    data_dir: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a deterministic sample of the tracts drawn with replacement, for use in resampling."""
    sampled = resample(
        read_table(spark, data_dir, "housing"), "tract_id", fraction, seed
    )
    return sampled.select("tract_id", "draw_no", *ATTRIBUTES)


def train_test_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a 70/30 train/test split and the size of each set, and return each tract's split assignment."""
    tracts = read_table(spark, data_dir, "housing")
    output_folder = Folder.at(spark, output_dir)
    splits = output_folder.write(
        "sets", assign_split(tracts, "tract_id"), partition_by=SPLIT_COLUMN
    )
    sizes = (
        (name, count_if(col(SPLIT_COLUMN) == name), len(tracts.columns))
        for name in TRAIN_TEST_WEIGHTS
    )
    output_folder.write(
        "set_sizes",
        aggregate_to_rows(splits, [SPLIT_COLUMN, "n_rows", "n_columns"], sizes),
    )
    return splits.select("tract_id", SPLIT_COLUMN)


def binarize_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each tract's home value with a Yes/No high-value label."""
    return with_value_class(read_table(spark, data_dir, "housing"))


def _impute_and_save_fill_values(
    tracts: DataFrame, fills: Mapping[str, FillValue], output_folder: Folder
) -> DataFrame:
    output_folder.write("fill_values", fills_to_dataframe(output_folder.spark, fills))
    return fill_missing(tracts, fills)
