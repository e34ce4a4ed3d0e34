"""Data profiling and exploratory analysis jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfit.operators.frequencies import crosstab, modes
from tallyfit.operators.missing import nan_to_null
from tallyfit.operators.profile import (
    count_missing,
    describe_columns,
    compute_histogram,
    compute_quartiles,
    summarise,
)
from tallyfit.operators.reshape import union_tables
from tallyfit.operators.significance import (
    chi_square,
    correlation_table,
    one_way_anova,
    with_rounded_p_value,
)
from tallyfit.plans.housing import HIGH_VALUE_THRESHOLD, MEASURES, N_BINS
from tallyfit.sources.tables import read_table, table_path


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names, stored data types and dimensions of each main table."""
    names = ("auction_bids", "housing", "patients", "flowers", "geyser_log")
    tables = {name: spark.read.parquet(table_path(data_dir, name)) for name in names}
    return union_tables(
        "table_name", {name: describe_columns(table) for name, table in tables.items()}
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null or NaN values in each column of the bid and housing tables."""
    names = ("auction_bids", "housing")
    return union_tables(
        "table_name",
        {name: count_missing(read_table(spark, data_dir, name)) for name in names},
    )


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode of each string column in the bid and housing tables."""
    columns_by_table = {"auction_bids": ["bidder", "item"], "housing": ["var_level"]}
    modes_by_table = {
        name: modes(read_table(spark, data_dir, name), columns)
        for name, columns in columns_by_table.items()
    }
    return union_tables("table_name", modes_by_table)


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of each housing measure."""
    return summarise(read_table(spark, data_dir, "housing"), MEASURES)


def summary_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact five-number summary of each housing measure. Quartiles are robust to long tails."""
    return compute_quartiles(read_table(spark, data_dir, "housing"), MEASURES)


def column_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with five equal-width bins for each housing measure."""
    return compute_histogram(read_table(spark, data_dir, "housing"), MEASURES, N_BINS)


def frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate tracts by neighbourhood type and river adjacency, with marginal totals and proportions."""
    n_rows = col("n_rows")
    return crosstab(read_table(spark, data_dir, "housing"), "var_level", "chas").select(
        "var_level",
        "chas",
        n_rows,
        col("row_total").alias("level_total"),
        col("column_total").alias("chas_total"),
        "share",
        (n_rows / col("row_total")).alias("share_of_level"),
        (n_rows / col("column_total")).alias("share_of_chas"),
    )


def chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square independence tests of neighbourhood type against river adjacency and against high home value."""
    tracts = nan_to_null(read_table(spark, data_dir, "housing"), ["medv"])
    tracts = tracts.withColumn("high_value", col("medv") > HIGH_VALUE_THRESHOLD)
    results = {
        column: chi_square(tracts, "var_level", column)
        for column in ("chas", "high_value")
    }
    return with_rounded_p_value(union_tables("against", results))


def anova_f_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA of each housing measure by neighbourhood type, including the variance explained."""
    return with_rounded_p_value(
        one_way_anova(read_table(spark, data_dir, "housing"), MEASURES, "var_level")
    )


def correlation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and p-value for each pair of housing measures, using pairwise-complete rows."""
    return with_rounded_p_value(
        correlation_table(read_table(spark, data_dir, "housing"), MEASURES)
    )
