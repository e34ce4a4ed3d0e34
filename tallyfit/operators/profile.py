"""Data profiling: schema and size, missing value counts and numeric distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    rint,
    stddev_samp,
    try_divide,
    when,
)

from tallyfit.functions.columns import (
    classify_data_type,
    lookup_by_index,
    numeric_columns,
    nan_as_null,
)
from tallyfit.operators.quantiles import exact_quantiles
from tallyfit.operators.reshape import (
    aggregate_to_rows,
    aggregate_per_column,
    unpivot_cells,
)
from tallyfit.sources.local import local_table

EDGE_TOLERANCE = 1e-9

_SUMMARY_AGGREGATES = {
    "mean": avg,
    "stddev": stddev_samp,
    "minimum": F.min,
    "maximum": F.max,
}


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, name, type and kind, plus the total row and column counts."""
    n_rows, n_columns = count("*"), len(df.columns)
    rows = (
        (
            position,
            field.name,
            field.dataType.simpleString(),
            classify_data_type(field.dataType),
            n_rows,
            n_columns,
        )
        for position, field in enumerate(df.schema, start=1)
    )
    return aggregate_to_rows(
        df,
        ["column_no", "column_name", "data_type", "kind", "n_rows", "n_columns"],
        rows,
    )


def count_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row per column with the total ``n_rows`` and the column's ``n_missing``."""
    n_rows = count("*")
    return aggregate_per_column(
        df,
        columns or df.columns,
        n_rows=lambda _: n_rows,
        n_missing=lambda value: n_rows - count(value),
    )


def summarise(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum and maximum of each numeric column."""
    summary_df = aggregate_per_column(
        df, numeric_columns(df, columns), n_values=count, **_SUMMARY_AGGREGATES
    )
    return summary_df.withColumns(
        {name: col(name).cast("double") for name in _SUMMARY_AGGREGATES}
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type, missing count and, if numeric, summary statistics, in one scan."""
    rows, n_rows = [], count("*")
    for position, field in enumerate(df.schema, start=1):
        value = nan_as_null(df, field.name)
        numeric_value = (
            value if classify_data_type(field.dataType) == "numeric" else lit(None)
        ).cast("double")
        stats = (agg_func(numeric_value) for agg_func in _SUMMARY_AGGREGATES.values())
        rows.append(
            (
                position,
                field.name,
                field.dataType.simpleString(),
                n_rows,
                n_rows - count(value),
                *stats,
            )
        )
    return aggregate_to_rows(
        df,
        [
            "column_no",
            "column_name",
            "data_type",
            "n_rows",
            "n_missing",
            *_SUMMARY_AGGREGATES,
        ],
        rows,
    )


def compute_quartiles(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute the exact five-number summary of each numeric column: minimum, Q1, median, Q3 and maximum."""
    quantiles = exact_quantiles(
        df, numeric_columns(df, columns), (0, 0.25, 0.5, 0.75, 1)
    )
    return local_table(
        df.sparkSession,
        [(name, n_values, *values) for name, (n_values, values) in quantiles.items()],
        "column_name string, n_values bigint, minimum double, q1 double, median double, q3 double, maximum double",
    )


def compute_histogram(df: DataFrame, columns: Sequence[str], n_bins: int) -> DataFrame:
    """Compute equal-width bins over each column's range, with a zero-based ``bin_no``, ``centre`` and ``n_values``.

    Bins include their upper edge, and the first also includes the minimum. A value within ``EDGE_TOLERANCE`` of an
    edge is treated as equal to it. Empty bins are included; a column with no values has no bins.
    """
    if n_bins < 1:
        raise ValueError("a histogram needs at least one bin")
    bin_specs = aggregate_per_column(
        df,
        columns,
        low=lambda value: F.min(value).cast("double"),
        width=lambda value: (F.max(value).cast("double") - F.min(value)) / n_bins,
    ).collect()
    value = col("value")
    low = lookup_by_index((spec.low for spec in bin_specs), "slot").cast("double")
    width = lookup_by_index((spec.width for spec in bin_specs), "slot").cast("double")

    # Divide only to find the nearest edge, then compare against it so that division rounding cannot change the bin.
    nearest_edge = coalesce(rint(try_divide(value - low, width)), lit(0.0))
    bin_no = when(
        value <= low + nearest_edge * width + EDGE_TOLERANCE, nearest_edge - 1
    ).otherwise(nearest_edge)
    counts_df = (
        unpivot_cells(df, (nan_as_null(df, name) for name in columns))
        .groupBy(
            "slot",
            least(greatest(bin_no.cast("int"), lit(0)), lit(n_bins - 1)).alias(
                "bin_no"
            ),
        )
        .count()
    )
    bins = [
        (col_index, i)
        for col_index, spec in enumerate(bin_specs)
        if spec.low is not None
        for i in range(n_bins)
    ]
    return (
        local_table(df.sparkSession, bins, "slot int, bin_no int")
        .join(counts_df, ["slot", "bin_no"], "left")
        .select(
            lookup_by_index(columns, "slot").alias("column_name"),
            "bin_no",
            (low + (col("bin_no") + 0.5) * width).alias("centre"),
            coalesce("count", lit(0)).alias("n_values"),
        )
    )
