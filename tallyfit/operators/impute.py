"""Compute fill values for imputation. Apply them to the same or new data with ``missing.fill_missing``."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg
from pyspark.sql.types import IntegralType

from tallyfit.concurrency import run_concurrently
from tallyfit.functions.columns import numeric_columns, text_columns
from tallyfit.operators.frequencies import modes
from tallyfit.operators.missing import FillValue
from tallyfit.operators.quantiles import discrete_quantiles
from tallyfit.operators.reshape import aggregate_per_column
from tallyfit.sources.local import local_table


def compute_mean_fills(df: DataFrame, columns: Sequence[str]) -> dict[str, FillValue]:
    """Return the mean of each numeric column and the mode of each string column, or None if it has no values."""

    def compute_means(numeric_cols: Sequence[str]) -> dict[str, FillValue]:
        means_df = aggregate_per_column(df, numeric_cols, mean=avg)
        return dict(
            means_df.withColumn("mean", means_df["mean"].cast("double")).collect()
        )

    return _compute_fills(df, columns, compute_means)


def compute_median_fills(
    df: DataFrame, columns: Sequence[str], relative_error: float = 0.0
) -> dict[str, FillValue]:
    """Like ``compute_mean_fills``, but use the lower median, an observed value, to preserve column types."""

    def compute_medians(numeric_cols: Sequence[str]) -> dict[str, FillValue]:
        quantiles = discrete_quantiles(df, numeric_cols, [0.5], relative_error)
        return {
            name: cast_fill_value(df, name, median)
            for name, (_, (median,)) in quantiles.items()
        }

    return _compute_fills(df, columns, compute_medians)


def compute_mode_fills(df: DataFrame, columns: Sequence[str]) -> dict[str, FillValue]:
    """Return the mode of each string column in ``columns``."""
    text_cols = text_columns(df, columns)
    return (
        {row.column_name: row.mode_value for row in modes(df, text_cols).collect()}
        if text_cols
        else {}
    )


def cast_fill_value(df: DataFrame, col_name: str, value: float | None) -> FillValue:
    """Cast an observed value to int if its column is integral, so that filling preserves the column's type."""
    return (
        int(value)
        if value is not None and isinstance(df.schema[col_name].dataType, IntegralType)
        else value
    )


def fills_to_dataframe(
    spark: SparkSession, fills: Mapping[str, FillValue]
) -> DataFrame:
    """Convert fill values to a DataFrame for reporting."""
    rows = [
        (name, None, fill) if isinstance(fill, str) else (name, fill, None)
        for name, fill in fills.items()
    ]
    return local_table(
        spark, rows, "column_name string, fill_number double, fill_text string"
    )


def _compute_fills(
    df: DataFrame,
    columns: Sequence[str],
    numeric_func: Callable[[Sequence[str]], dict[str, FillValue]],
) -> dict[str, FillValue]:
    numeric_cols = numeric_columns(df, columns)
    numeric_fills, text_fills = run_concurrently(
        df.sparkSession,
        lambda: numeric_func(numeric_cols) if numeric_cols else {},
        lambda: compute_mode_fills(df, columns),
    )
    return numeric_fills | text_fills
