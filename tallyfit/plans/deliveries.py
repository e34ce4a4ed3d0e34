"""File ingestion jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from tallyfit.concurrency import run_concurrently
from tallyfit.functions.columns import nan_as_null
from tallyfit.operators.reshape import union_tables
from tallyfit.sources.csv_load import (
    infer_types,
    load_csv_with_inferred_schema,
    load_csv,
    rejected_lines,
)
from tallyfit.sources.formats import FORMATS, export
from tallyfit.sources.storage import Folder
from tallyfit.sources.tables import AUCTION_CSV, HOUSING_CSV, read_table

_LAYOUTS = {"housing_csv": HOUSING_CSV, "auction_csv": AUCTION_CSV}


def housing_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the housing CSV into a typed table and quarantine invalid lines."""
    lines = read_table(spark, data_dir, "housing_csv")
    return load_csv(lines, HOUSING_CSV, Folder.at(spark, output_dir)).drop("file_name")


def auction_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the auction CSV into a typed table with each row's source file, and quarantine invalid lines."""
    return load_csv(
        read_table(spark, data_dir, "auction_csv"),
        AUCTION_CSV,
        Folder.at(spark, output_dir),
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type for each CSV column. A single non-numeric value makes the column a string."""
    inferred_types = {
        name: infer_types(read_table(spark, data_dir, name), list(layout.fields))
        for name, layout in _LAYOUTS.items()
    }
    return union_tables("source_name", inferred_types)


def csv_inferred_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the auction CSV using its header names and inferred types. Only malformed lines are quarantined."""
    return load_csv_with_inferred_schema(
        read_table(spark, data_dir, "auction_csv"), Folder.at(spark, output_dir)
    )


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid CSV line with its location and rejection reason, so it can be fixed upstream."""
    rejected = {
        name: rejected_lines(read_table(spark, data_dir, name), layout)
        for name, layout in _LAYOUTS.items()
    }
    return union_tables("source_name", rejected)


def multi_format_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export bids as Parquet, JSON and ORC, reconcile the copies, and return control totals per format and item."""
    bids = read_table(spark, data_dir, "auction_bids")
    output_folder = Folder.at(spark, output_dir)
    exported = run_concurrently(
        spark,
        *(partial(export, bids, output_folder, file_format) for file_format in FORMATS),
    )
    copies = union_tables("file_format", dict(zip(FORMATS, exported)))
    totals = output_folder.write(
        "control_totals",
        copies.groupBy("file_format", "item").agg(
            count("*").alias("n_rows"),
            count("bidder").alias("n_with_bidder"),
            F.sum(nan_as_null(copies, "bid")).alias("bid_sum"),
            F.max("bid_time").alias("last_bid_time"),
            # Sum the row hashes, because a pair of duplicate rows would cancel out under XOR.
            F.sum(xxhash64(*bids.columns).cast("decimal(20, 0)")).alias("checksum"),
        ),
    )
    _validate_copies_match(totals)
    return totals.drop("checksum")


def _validate_copies_match(totals: DataFrame) -> None:
    format_totals = (
        totals.groupBy("file_format").agg(F.sum("n_rows"), F.sum("checksum")).collect()
    )
    fingerprints = dict.fromkeys(FORMATS) | {
        name: (n_rows, checksum) for name, n_rows, checksum in format_totals
    }
    if len(set(fingerprints.values())) > 1:
        raise RuntimeError(
            f"the stored copies of the bids differ in row count or checksum: {fingerprints}"
        )
