from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from tallyfit.operators.ordering import (
    MAX_TOP_ROWS,
    top_n_rows,
    with_row_numbers,
    rows_at_positions,
    with_running_counts,
)
from tallyfit.plans import bid_reports
from tests.helpers import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_tasks")

N_ROWS = 3 * MAX_TOP_ROWS


@pytest.fixture
def table(spark):
    """Return a skewed DataFrame in which a third of the rows have the same score."""
    return (
        spark.range(N_ROWS)
        .selectExpr("if(id % 3 = 0, 50, id * 37 % 101) AS score", "id")
        .repartition(5)
    )


@pytest.fixture
def in_order(table):
    return sorted(map(tuple, table.collect()), key=lambda row: (-row[0], row[1]))


def test_row_numbers_follow_sort_order_across_balanced_partitions(table, in_order):
    numbered_df = with_row_numbers(table, [desc("score"), "id"])
    assert list(map(tuple, numbered_df.collect())) == [
        (row_no, *row) for row_no, row in enumerate(in_order, start=1)
    ]
    assert (
        numbered_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < N_ROWS / 4
    )


def test_duplicate_rows_are_distributed_across_partitions(spark):
    numbered_df = with_row_numbers(
        spark.range(N_ROWS, numPartitions=24).select(lit(7).alias("x")), ["x"]
    )
    assert_same_rows(numbered_df, [(row_no, 7) for row_no in range(1, N_ROWS + 1)])
    assert (
        numbered_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < N_ROWS / 4
    )


def test_duplicate_rows_get_distinct_row_numbers(spark):
    duplicates_df = spark.range(6).select((col("id") % 2).alias("x"))
    expected = list(enumerate([0, 0, 0, 1, 1, 1], start=1))
    assert_same_rows(with_row_numbers(duplicates_df, ["x"]), expected)
    assert_same_rows(top_n_rows(duplicates_df, ["x"], 20), expected)


@pytest.mark.parametrize("positions", [(5, 50), (1, N_ROWS, N_ROWS + 1)])
def test_rows_at_small_large_and_out_of_range_positions(table, in_order, positions):
    expected = [
        (position, *in_order[position - 1])
        for position in positions
        if position <= N_ROWS
    ]
    assert_same_rows(
        rows_at_positions(table, [desc("score"), "id"], positions), expected
    )


def test_running_counts_accumulate_across_range_partitions(table, in_order):
    running_totals = list(accumulate(row_id for _, row_id in in_order))
    expected = [
        (*row, running_total, running_totals[-1])
        for row, running_total in zip(in_order, running_totals)
    ]
    assert_same_rows(
        with_running_counts(table, [desc("score"), "id"], {"so_far": "id"}), expected
    )


def test_ranking_output_is_sorted_across_part_files(spark, awkward_dir, out):
    n_rows = bid_reports.bidder_item_ranking(spark, awkward_dir, out.path).count()
    files = sorted(Path(out.path_of("ranking")).glob("part-*"))
    assert len(files) > 1
    assert [
        n for file in files for n in pq.read_table(file)["row_no"].to_pylist()
    ] == list(range(1, n_rows + 1))
