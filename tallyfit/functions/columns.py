"""Helpers for referencing columns by exact name and classifying them by data type."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, nanvl
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with exactly this name."""
    return col(quoted(name))


def nan_as_null(df: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null. This is the library's single definition of a missing value."""
    if isinstance(df.schema[name].dataType, FloatType | DoubleType):
        return nanvl(quoted(name), lit(None))
    return column(name)


def lookup_by_index(values: Iterable, index: Column | str) -> Column:
    """Look up a value in a small list of literals by each row's zero-based index."""
    return get(lit(list(values)), index)


def classify_data_type(data_type: DataType) -> str:
    """Return ``numeric``, ``text`` or ``other``. Dates and booleans are ``other``, so they are never averaged."""
    if isinstance(data_type, NumericType):
        return "numeric"
    return "text" if isinstance(data_type, StringType) else "other"


def numeric_columns(df: DataFrame, subset: Iterable[str] | None = None) -> list[str]:
    """Return the names of the numeric columns, optionally restricted to ``subset``."""
    return _columns_of_kind("numeric", df, subset)


def text_columns(df: DataFrame, subset: Iterable[str] | None = None) -> list[str]:
    """Return the names of the string columns, optionally restricted to ``subset``."""
    return _columns_of_kind("text", df, subset)


def _columns_of_kind(
    kind: str, df: DataFrame, subset: Iterable[str] | None
) -> list[str]:
    names = df.columns if subset is None else subset
    return [
        name for name in names if classify_data_type(df.schema[name].dataType) == kind
    ]
