"""Helpers to select columns, union DataFrames and unpivot columns into rows."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, posexplode, struct

from tallyfit.functions.columns import nan_as_null, quoted


def select_columns(df: DataFrame, *cols: str | int) -> DataFrame:
    """Select columns by exact name or one-based position."""
    for col in cols:
        if isinstance(col, int) and not 1 <= col <= len(df.columns):
            raise IndexError(f"no column {col} in a table of {len(df.columns)} columns")
    return df.select(
        *(quoted(df.columns[col - 1] if isinstance(col, int) else col) for col in cols)
    )


def union_tables(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, prepending a column with the source table's name. Missing columns are null."""
    labelled_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )


def unpivot_cells(df: DataFrame, exprs: Iterable[Column]) -> DataFrame:
    """Unpivot expressions into one row per non-null ``value``, with the expression's zero-based index as ``slot``.

    Grouping by slot aggregates any number of columns in one scan and one shuffle.
    """
    return df.select(posexplode(array(*exprs)).alias("slot", "value")).filter(
        F.col("value").isNotNull()
    )


def aggregate_to_rows(
    df: DataFrame, output_columns: Sequence[str], rows: Iterable[Sequence]
) -> DataFrame:
    """Evaluate rows of global aggregates and literals in a single scan, returning them with the given column names."""
    structs = [struct(*map(lit, row)) for row in rows]
    if not structs:
        raise ValueError("there are no columns to summarise")
    return (
        df.agg(array(*structs).alias("rows"))
        .select(inline("rows"))
        .toDF(*output_columns)
    )


def aggregate_per_column(
    df: DataFrame, columns: Iterable[str], /, **aggregates: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per column with its ``column_name`` and each named aggregate of its non-missing values."""
    values = {name: nan_as_null(df, name) for name in columns}
    rows = (
        (name, *(aggregate(value) for aggregate in aggregates.values()))
        for name, value in values.items()
    )
    return aggregate_to_rows(df, ["column_name", *aggregates], rows)
