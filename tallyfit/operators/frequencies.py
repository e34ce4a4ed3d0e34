"""Value counts and frequency tables. Counting uses a shuffle, so it scales to columns of any cardinality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, struct

from tallyfit.functions.columns import column, lookup_by_index, quoted
from tallyfit.operators.reshape import unpivot_cells
from tallyfit.sources.local import select_constants


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` per ``column_name`` and non-null ``value`` for the given string columns, in one scan."""
    return (
        unpivot_cells(df, map(column, columns))
        .groupBy("slot", "value")
        .agg(count("*").alias("n_rows"))
        .select(
            lookup_by_index(columns, "slot").alias("column_name"), "value", "n_rows"
        )
    )


def modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the mode of each string column and its count; ties go to the lowest value by code point.

    Nulls are ignored. A column with no values gets a null mode and a count of 0.
    """
    defaults_df = select_constants(
        df.sparkSession, explode(lit(list(columns))), lit(None), lit(0)
    )
    most_frequent = F.min(struct((-col("n_rows")).alias("rank"), "value"))
    return (
        value_counts(df, columns)
        .union(defaults_df)
        .groupBy("column_name")
        .agg(
            most_frequent["value"].alias("mode_value"), F.max("n_rows").alias("n_rows")
        )
    )


def frequencies(df: DataFrame, *keys: str) -> DataFrame:
    """Return ``n_rows`` and the ``share`` of all rows for each key combination. Null counts as a distinct value."""
    counts_df = df.groupBy(*map(quoted, keys)).agg(count("*").alias("n_rows"))
    return counts_df.withColumn(
        "share", col("n_rows") / counts_df.agg(F.sum("n_rows")).scalar()
    )


def crosstab(df: DataFrame, row_key: str, column_key: str) -> DataFrame:
    """Return the ``frequencies`` of two keys in long format, with the marginal ``row_total`` and ``column_total``."""
    result_df = counts_df = frequencies(df, row_key, column_key)
    # Join the totals instead of using a window, because one key value may pair with any number of the other's values.
    for key, total_col in ((row_key, "row_total"), (column_key, "column_total")):
        margin_df = counts_df.groupBy(column(key).alias("_margin")).agg(
            F.sum("n_rows").alias(total_col)
        )
        result_df = result_df.join(
            margin_df, column(key).eqNullSafe(col("_margin"))
        ).drop("_margin")
    return result_df
