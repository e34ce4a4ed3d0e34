"""Normalise, drop and fill missing values. Empty strings and zeros are not treated as missing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count_if, isnull, lit, nullif, when
from pyspark.sql.types import IntegralType

from tallyfit.functions.columns import (
    numeric_columns,
    nan_as_null,
    quoted,
    text_columns,
)
from tallyfit.functions.numbers import row_sum
from tallyfit.operators.reshape import aggregate_to_rows

FillValue = int | float | str | None


def nan_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN with null in the given columns."""
    return df.withColumns({name: nan_as_null(df, name) for name in columns})


def placeholders_to_null(
    df: DataFrame, columns: Sequence[str], placeholder: FillValue
) -> DataFrame:
    """Replace a missing-value sentinel with null in the given columns."""
    return df.withColumns(
        {name: nullif(quoted(name), lit(placeholder)) for name in columns}
    )


def count_non_missing(df: DataFrame, columns: Sequence[str]) -> Column:
    """Count each row's non-missing values across the given columns."""
    return row_sum(
        when(isnull(nan_as_null(df, name)), 0).otherwise(1) for name in columns
    )


def drop_sparse(
    df: DataFrame, columns: Sequence[str], min_values: int = 1
) -> DataFrame:
    """Drop rows with fewer than ``min_values`` non-missing values in ``columns``; by default, only all-missing rows."""
    return df.dropna(thresh=min_values, subset=[quoted(name) for name in columns])


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of the given columns."""
    # Explicit IS NOT NULL filters enable predicate pushdown, so the scan can skip whole row groups.
    not_null = " AND ".join(
        ["true", *(f"{quoted(name)} IS NOT NULL" for name in columns)]
    )
    return drop_sparse(df.filter(not_null), columns, len(columns))


def compare_drop_policies(
    df: DataFrame, columns: Sequence[str], policies: Mapping[str, int]
) -> DataFrame:
    """Count the rows ``drop_sparse`` would keep and drop for each named ``min_values`` threshold, in one scan."""
    counts = df.select(count_non_missing(df, columns).alias("n"))
    rows = (
        (name, count_if(counts.n >= thresh), count_if(counts.n < thresh))
        for name, thresh in policies.items()
    )
    return aggregate_to_rows(counts, ["policy", "n_kept", "n_dropped"], rows)


def fill_missing(df: DataFrame, fills: Mapping[str, FillValue]) -> DataFrame:
    """Replace missing values with each column's fill value; a fill value of None leaves them null.

    Column types are preserved, except that a float fill value widens an integer column to double, whereas
    ``DataFrame.fillna`` would truncate the value.
    """
    filled_cols = {}
    for name, fill in fills.items():
        data_type = df.schema[name].dataType
        widens = isinstance(fill, float) and isinstance(data_type, IntegralType)
        filled_cols[name] = coalesce(
            nan_as_null(df, name), lit(fill) if widens else lit(fill).cast(data_type)
        )
    return df.withColumns(filled_cols)


def fill_missing_by_type(
    df: DataFrame,
    columns: Sequence[str],
    number: FillValue = None,
    text: FillValue = None,
) -> DataFrame:
    """Fill missing values in ``columns``, using ``number`` for numeric columns and ``text`` for string columns."""
    fills = dict.fromkeys(numeric_columns(df, columns), number) | dict.fromkeys(
        text_columns(df, columns), text
    )
    return fill_missing(df, fills)
