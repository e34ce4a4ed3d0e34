"""Totals, subtotals and per-group aggregations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    bit_count,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    expr,
    flatten,
    greatest,
    grouping_id,
    least,
    lit,
    sequence,
    size,
    sort_array,
    stddev_samp,
    struct,
    transform,
    try_divide,
    var_pop,
    var_samp,
    when,
)

from tallyfit.functions.columns import column, lookup_by_index, nan_as_null, quoted
from tallyfit.functions.numbers import snap_to_zero
from tallyfit.operators.missing import drop_incomplete
from tallyfit.operators.reshape import aggregate_per_column
from tallyfit.sources.local import select_constants

GRAND_TOTAL = "total"
ZERO_TOLERANCE = 1e-9


def has_multiple_values(value: Column) -> Column:
    """Return an aggregate testing whether values differ. Variance is unreliable, as rounding can make it nonzero."""
    return F.min(value) < F.max(value)


def spread(df: DataFrame, col_name: str) -> DataFrame:
    """Return one row with a column's count, mean, sample variance and standard deviation, min, max and range."""
    value = nan_as_null(df, col_name)
    return df.agg(
        count(value).alias("n_values"),
        avg(value).alias("mean"),
        var_samp(value).alias("variance"),
        stddev_samp(value).alias("stddev"),
        F.min(value).alias("minimum"),
        F.max(value).alias("maximum"),
        (F.max(value).cast("double") - F.min(value)).alias("range_width"),
    )


def subtotals(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Roll up the aggregates over every prefix of ``keys``, including the grand total.

    The first column, ``grain``, holds the row's grouping key names joined with ``_``, or ``total``. It distinguishes
    a subtotal from a group with a null key.
    """
    if not keys or df.isEmpty():
        # A rollup of an empty DataFrame would omit the grand total row.
        null_keys = [lit(None).cast(df.schema[key].dataType).alias(key) for key in keys]
        return df.agg(lit(GRAND_TOTAL).alias("grain"), *null_keys, *aggregates)
    return named_rollup(df, keys, *aggregates)


def named_rollup(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Compute ``subtotals`` for a DataFrame that is known to be non-empty."""
    grains = [
        "_".join(keys[:length]) or GRAND_TOTAL for length in range(len(keys), -1, -1)
    ]
    grain = lookup_by_index(grains, bit_count(grouping_id()))
    rollup_df = df.rollup(*map(quoted, keys)).agg(*aggregates, grain.alias("grain"))
    return rollup_df.select("grain", *map(quoted, rollup_df.columns[:-1]))


def column_sums(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its ``col_sum``, which is null if the column has no values."""
    return aggregate_per_column(df, columns, col_sum=F.sum)


def append_totals_row(df: DataFrame, sums_df: DataFrame) -> DataFrame:
    """Append a totals row built from ``column_sums`` output, flagged by a leading ``is_total`` column."""
    sum_cols = (
        lit(total).cast(sums_df.schema["col_sum"].dataType).alias(name)
        for name, total in sums_df.collect()
    )
    totals_df = select_constants(
        df.sparkSession, lit(True).alias("is_total"), *sum_cols
    )
    return df.select(lit(False).alias("is_total"), "*").unionByName(
        totals_df, allowMissingColumns=True
    )


def collect_sorted_lists(
    df: DataFrame, keys: Sequence[str], col_name: str
) -> DataFrame:
    """Collect each group's non-missing ``values`` in ascending order, with their count ``n_values``.

    Duplicates are counted map-side, so a group's task receives each distinct value once. The list must still fit in
    a single row; use ``collect_paged_lists`` for larger groups.
    """
    lists = (
        _count_values(df, keys, col_name)
        .groupBy(*map(quoted, keys))
        .agg(_expand_value_counts().alias("values"))
    )
    return lists.withColumn("n_values", size("values").cast("bigint"))


def collect_paged_lists(
    df: DataFrame, keys: Sequence[str], col_name: str, page_size: int
) -> DataFrame:
    """Like ``collect_sorted_lists``, but split ``values`` into pages of ``page_size`` with a one-based ``page_no``.

    A group with no values gets one empty page. Pages are computed from value counts before being expanded to arrays.
    """
    group_cols = [quoted(key) for key in keys]
    page_no = col("page_no")
    end_offset = F.sum("_n").over(Window.partitionBy(*group_cols).orderBy("_value"))
    first_page = expr(f"_start DIV {page_size:d} + 1")
    last_page = greatest(first_page, expr(f"(_end - 1) DIV {page_size:d} + 1"))
    return (
        _count_values(df, keys, col_name)
        .withColumns({"_start": end_offset - col("_n"), "_end": end_offset})
        .withColumn("page_no", explode(sequence(first_page, last_page)))
        .withColumn(
            "_n",
            least("_end", page_no * page_size)
            - greatest("_start", (page_no - 1) * page_size),
        )
        .repartition(*group_cols, page_no)
        .groupBy(*group_cols, page_no)
        .agg(_expand_value_counts().alias("values"))
    )


def fit_lines_by_group(
    df: DataFrame, keys: Sequence[str], response: str, predictor: str
) -> DataFrame:
    """Fit a simple least-squares regression per group, using rows that have both the response and the predictor.

    The fit needs only running moments, so partial aggregation handles groups of any size. All estimates are null if
    the predictor is constant, and ``r_squared`` is null if the response is constant.
    """
    x, y = column(predictor), column(response)
    slope = when(has_multiple_values(x), try_divide(covar_pop(x, y), var_pop(x)))
    stats = {
        "slope": slope,
        "intercept": avg(y) - slope * avg(x),
        "r_squared": when(
            has_multiple_values(y), try_divide(slope * covar_pop(x, y), var_pop(y))
        ),
    }
    stat_cols = [
        snap_to_zero(value, ZERO_TOLERANCE).alias(name) for name, value in stats.items()
    ]
    complete_df = drop_incomplete(df, [response, predictor])
    return complete_df.groupBy(*map(quoted, keys)).agg(
        count("*").alias("n_rows"), *stat_cols
    )


def _count_values(df: DataFrame, keys: Sequence[str], col_name: str) -> DataFrame:
    """Count each ``_value`` per group. Missing values get a count of zero, which preserves all-missing groups."""
    values_df = df.select(*map(quoted, keys), nan_as_null(df, col_name).alias("_value"))
    return values_df.groupBy(*map(quoted, values_df.columns)).agg(
        count("_value").alias("_n")
    )


def _expand_value_counts() -> Column:
    """Return an aggregate that expands value counts into a single ascending array."""
    runs = sort_array(collect_list(struct("_value", "_n")))
    return flatten(
        transform(runs, lambda run: array_repeat(run["_value"], run["_n"].cast("int")))
    )
