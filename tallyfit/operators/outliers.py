"""Interquartile range (IQR) outlier detection. Each value is checked against its column's global bounds."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit, when

from tallyfit.functions.columns import column, numeric_columns, nan_as_null
from tallyfit.operators.missing import nan_to_null
from tallyfit.operators.quantiles import (
    DEFAULT_RELATIVE_ERROR,
    exact_quantiles,
    discrete_quantiles,
)
from tallyfit.operators.reshape import aggregate_to_rows

# Distance from the quartiles to the bounds, in IQRs. Box plots use the more lenient 1.5.
DEFAULT_IQR_MULTIPLIER = 1.0
# Prevents floating-point error from flagging a value exactly on a bound as an outlier.
BOUNDS_TOLERANCE = 1e-9


class OutlierBounds(NamedTuple):
    """Inclusive bounds (Tukey fences) for a column's non-outlier values."""

    lower: float
    upper: float

    @classmethod
    def around(cls, q1: float, q3: float, reach: float) -> Self:
        """Build bounds from the quartiles, using ``reach`` as the IQR multiplier."""
        return cls(q1 - reach * (q3 - q1), q3 + reach * (q3 - q1))


def compute_outlier_bounds(
    df: DataFrame, columns: Sequence[str], reach: float = DEFAULT_IQR_MULTIPLIER
) -> dict[str, OutlierBounds]:
    """Compute outlier bounds from exact quartiles, skipping columns that are non-numeric or have no values."""
    quartiles = exact_quantiles(df, numeric_columns(df, columns), (0.25, 0.75))
    return {
        name: OutlierBounds.around(*values, reach)
        for name, (n_values, values) in quartiles.items()
        if n_values
    }


def apply_outlier_bounds(
    df: DataFrame, bounds: Mapping[str, OutlierBounds]
) -> DataFrame:
    """Replace NaN and out-of-bounds values with null, preserving all rows and column types."""
    masked_cols = {}
    for name, (lower, upper) in bounds.items():
        value = column(name)
        masked_cols[name] = when(
            value.between(lower - BOUNDS_TOLERANCE, upper + BOUNDS_TOLERANCE), value
        )
    return df.withColumns(masked_cols)


def nullify_outliers(
    df: DataFrame, columns: Sequence[str], reach: float = DEFAULT_IQR_MULTIPLIER
) -> DataFrame:
    """Replace outliers and NaN with null, using bounds computed from the same DataFrame."""
    bounds = compute_outlier_bounds(df, columns, reach)
    return nan_to_null(
        apply_outlier_bounds(df, bounds),
        [name for name in columns if name not in bounds],
    )


def build_outlier_report(
    df: DataFrame,
    columns: Sequence[str],
    reach: float = DEFAULT_IQR_MULTIPLIER,
    relative_error: float = DEFAULT_RELATIVE_ERROR,
) -> DataFrame:
    """Return each column's approximate quartiles, the resulting bounds, and exact outlier counts on each side."""
    quartiles = discrete_quantiles(df, columns, (0.25, 0.5, 0.75), relative_error)
    rows = []
    for name, (n_values, values) in quartiles.items():
        q1, median, q3 = sorted(values) if n_values else values
        lower, upper = OutlierBounds.around(q1, q3, reach) if n_values else (None, None)
        value = nan_as_null(df, name)
        stats = [lit(stat).cast("double") for stat in (q1, median, q3, lower, upper)]
        rows.append(
            (
                name,
                count(value),
                *stats,
                count_if(value < lower),
                count_if(value > upper),
            )
        )
    output_cols = [
        "column_name",
        "n_values",
        "q1",
        "median",
        "q3",
        "lower_fence",
        "upper_fence",
        "n_below",
        "n_above",
    ]
    return aggregate_to_rows(df, output_cols, rows)
