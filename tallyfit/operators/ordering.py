"""Global sorting, row numbers and running totals without moving all data to a single partition.

DataFrames are unordered, so every operator takes a sort order. It should break all ties between distinct rows.
"""

from collections.abc import Collection, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyfit.functions.columns import quoted
from tallyfit.sources.local import local_table
from tallyfit.sources.storage import checkpoint

SortOrder = Sequence[Column | str]

# Up to this limit, it is cheap to take the top N rows per partition and merge them in a single task.
MAX_TOP_ROWS = 1_000


def sort_balanced(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort the DataFrame into evenly sized range partitions.

    ``orderBy`` sends all rows with the same sort key to one task. Using the source partition ID as a tiebreaker
    spreads a skewed key across adjacent partitions.
    """
    partitioned_df = df.withColumn("_source", spark_partition_id()).repartitionByRange(
        *order, "_source"
    )
    return partitioned_df.drop("_source").sortWithinPartitions(*order)


def top_n_rows(df: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the first ``n`` rows, with a one-based ``row_no`` as the first column."""
    if n > MAX_TOP_ROWS:
        return with_row_numbers(df, order).filter(col("row_no") <= n)
    top_df = df.orderBy(*order).limit(n).coalesce(1).sortWithinPartitions(*order)
    return top_df.select((monotonically_increasing_id() + 1).alias("row_no"), "*")


def rows_at_positions(
    df: DataFrame, order: SortOrder, positions: Collection[int]
) -> DataFrame:
    """Return the rows at the given one-based positions. Positions past the last row are ignored."""
    return top_n_rows(df, order, max(positions)).filter(col("row_no").isin(*positions))


def with_row_numbers(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort the rows and add a consecutive, one-based ``row_no`` as the first column.

    Rows are numbered within each range partition, then offset by the row counts of the preceding partitions.
    """
    sorted_df = _checkpoint_sorted_partitions(df, order)
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(count("*"), F.max("_place")).collect()
    )
    ends = accumulate(size for _, size, _ in partition_stats)
    offsets = [
        (partition_id, end - max_row_id)
        for (partition_id, _, max_row_id), end in zip(partition_stats, ends)
    ]
    row_no = col("_place") + col("_shift")
    return _join_range_values(sorted_df, offsets, "_shift bigint").select(
        row_no.alias("row_no"), *map(quoted, df.columns)
    )


def with_running_counts(
    df: DataFrame, order: SortOrder, count_cols: Mapping[str, str]
) -> DataFrame:
    """For each output name and count column, add a running sum ``<name>`` and a grand total ``<name>_total``."""
    sorted_df = _checkpoint_sorted_partitions(df, order)
    totals = [0] * len(count_cols)
    offsets = []
    for partition_id, *sums in sorted(
        sorted_df.groupBy("_range")
        .agg(*map(F.sum, map(quoted, count_cols.values())))
        .collect()
    ):
        offsets.append((partition_id, totals))
        totals = [
            total + (partition_sum or 0) for total, partition_sum in zip(totals, sums)
        ]

    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    new_cols = {}
    for index, (name, count_col) in enumerate(count_cols.items()):
        new_cols[name] = col("_starts")[index] + coalesce(
            F.sum(quoted(count_col)).over(window), lit(0)
        )
        new_cols[f"{name}_total"] = lit(totals[index]).cast("bigint")
    # The window's default hash partitioning would send several ranges to one task and leave other tasks empty.
    partitioned_df = sorted_df.repartitionById(
        offsets[-1][0] + 1 if offsets else 1, "_range"
    )
    result_df = _join_range_values(
        partitioned_df, offsets, "_starts array<bigint>"
    ).withColumns(new_cols)
    return result_df.drop("_range", "_place", "_starts")


def _checkpoint_sorted_partitions(df: DataFrame, order: SortOrder) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to keep them stable before computing per-partition statistics.
    position_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return checkpoint(sort_balanced(df, order).withColumns(position_cols))


def _join_range_values(
    df: DataFrame, range_values: Sequence[tuple], field_ddl: str
) -> DataFrame:
    # Safe to broadcast: the lookup has one row per shuffle partition, regardless of input size.
    return df.join(
        broadcast(
            local_table(df.sparkSession, range_values, f"_range int, {field_ddl}")
        ),
        "_range",
    )
