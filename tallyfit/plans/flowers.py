"""Jobs on the flower measurements: totals, reshaping, and patterns for applying custom pandas functions."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyfit.functions.numbers import row_sum
from tallyfit.operators.aggregate import append_totals_row, column_sums
from tallyfit.operators.apply import map_batches, reduce_batches
from tallyfit.operators.missing import nan_to_null
from tallyfit.operators.reshape import select_columns
from tallyfit.sources.storage import Folder
from tallyfit.sources.tables import read_table

MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def column_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop ``species``, rename the remaining columns, and select the ID, sepal length and petal length."""
    renamed = (
        read_table(spark, data_dir, "flowers")
        .drop("species")
        .toDF("specimen_id", "sl", "sw", "pl", "pw")
    )
    return select_columns(renamed, "specimen_id", 2, 4)


def flower_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the measurements with row sums and an appended totals row. Also write the column sums."""
    flowers = nan_to_null(
        read_table(spark, data_dir, "flowers").select("flower_id", *MEASUREMENTS),
        MEASUREMENTS,
    )
    sums = Folder.at(spark, output_dir).write(
        "column_sums", column_sums(flowers, MEASUREMENTS)
    )
    return append_totals_row(flowers, sums).withColumn(
        "row_sum", row_sum(map(col, MEASUREMENTS))
    )


def custom_partition_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the measurements in pandas batches and compute each one's share of the flower's total."""

    def compute_shares(batch: pd.DataFrame) -> pd.DataFrame:
        with_total = batch.assign(total=batch[MEASUREMENTS].sum(axis=1))
        unpivoted = with_total.melt(
            ["flower_id", "total"], MEASUREMENTS, "measure", "amount"
        ).dropna(subset="amount")
        total = unpivoted.pop("total")
        return unpivoted.assign(share=unpivoted["amount"] / total.where(total != 0))

    flowers = read_table(spark, data_dir, "flowers").select("flower_id", *MEASUREMENTS)
    return map_batches(
        flowers,
        compute_shares,
        "flower_id bigint, measure string, amount double, share double",
    )


def custom_partition_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measurement's counts and sum per pandas batch, then merge the partial aggregates in Spark."""

    def aggregate_batch(batch: pd.DataFrame) -> list[tuple]:
        return [
            (name, series.count(), series.isna().sum(), series.sum(min_count=1))
            for name, series in batch.items()
        ]

    return reduce_batches(
        read_table(spark, data_dir, "flowers").select(*MEASUREMENTS),
        aggregate_batch,
        "column_name string, n_values bigint, n_missing bigint, col_sum double",
        combine={"n_values": F.sum, "n_missing": F.sum, "col_sum": F.sum},
        by=["column_name"],
    )
