"""Streaming jobs.

Each ``stream_...`` job replays a stored table and returns the final result. Rerunning with the same ``output_dir``
resumes from the checkpoint and picks up any new input files. For live data, apply the transformation defined below
the job to a stream from ``sources`` and write the result to a sink.

No job sets a watermark: results must stay correct when rows arrive weeks late or are redelivered months later.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, trunc

from tallyfit.concurrency import run_concurrently
from tallyfit.models.linear import LinearModel
from tallyfit.operators.cleaner import Cleaner
from tallyfit.operators.impute import compute_mean_fills
from tallyfit.operators.metrics import mean_errors
from tallyfit.operators.missing import drop_incomplete, count_non_missing, nan_to_null
from tallyfit.plans.housing import MEASURES, NUMERIC_VALUE_FORMULA, PREDICTORS
from tallyfit.sources.csv_load import (
    DELIVERY_TABLE,
    LOADED,
    QUARANTINED,
    STATUS_COLUMN,
    validate_lines,
)
from tallyfit.sources.storage import Folder
from tallyfit.sources.tables import AUCTION_CSV, read_table
from tallyfit.streaming.redelivery import first_deliveries
from tallyfit.streaming.sinks import UpsertTable, append_to_table
from tallyfit.streaming.sources import replay_table


def stream_auction_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream auction CSV lines into a typed table, quarantine invalid ones and return control totals per file."""
    out = Folder.at(spark, output_dir)
    validated_df = validate_lines(
        replay_table(spark, data_dir, "auction_csv"), AUCTION_CSV
    )
    append_to_table(
        validated_df, out, DELIVERY_TABLE, partition_by=STATUS_COLUMN
    ).awaitTermination()
    return (
        out.read(DELIVERY_TABLE, validated_df.schema)
        .groupBy("file_name")
        .agg(
            count_if(col(STATUS_COLUMN) == LOADED).alias("n_loaded"),
            count_if(col(STATUS_COLUMN) == QUARANTINED).alias("n_rejected"),
            F.sum("bid").alias("bid_sum"),
        )
    )


def stream_bidder_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each bidder's bid count, total bid amount and maximum closing price."""
    totals_df = running_bidder_totals(replay_table(spark, data_dir, "auction_bids"))
    return _upsert_available_data(
        totals_df, Folder.at(spark, output_dir), "bidders", ["bidder"]
    )


def running_bidder_totals(bids: DataFrame) -> DataFrame:
    """Aggregate totals per bidder, deduplicating on ``bid_id`` regardless of how late duplicates arrive."""
    return (
        nan_to_null(bids.select("bid_id", "bidder", "bid", "price"), ["bid", "price"])
        .transform(first_deliveries, "bid_id")
        .groupBy("bidder")
        .agg(
            count("*").alias("n_bids"),
            F.sum("bid").alias("bid_sum"),
            F.max("price").alias("max_price"),
        )
    )


def stream_daily_item_bids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the bid count and mean bid per item and day."""
    daily_stats_df = daily_item_bids(replay_table(spark, data_dir, "auction_bids"))
    return _upsert_available_data(
        daily_stats_df, Folder.at(spark, output_dir), "days", ["bid_day", "item"]
    )


def daily_item_bids(bids: DataFrame) -> DataFrame:
    """Count and average bids per item and event date, including late bids. Bids without a timestamp are dropped."""
    return (
        nan_to_null(drop_incomplete(bids, ["bid_time"]), ["bid"])
        .groupBy(col("bid_time").cast("date").alias("bid_day"), "item")
        .agg(count("*").alias("n_rows"), avg("bid").alias("avg_bid"))
    )


def stream_error_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each appraiser's monthly forecast error, including for past months."""
    out = Folder.at(spark, output_dir)
    errors_df = monthly_errors(replay_table(spark, data_dir, "appraisals"))
    return _upsert_available_data(
        errors_df, out, "errors", ["month_start", "appraiser"]
    )


def monthly_errors(appraisals: DataFrame) -> DataFrame:
    """Compute mean errors per month and appraiser, excluding duplicates and rows missing a time, value or estimate."""
    month_start = trunc(col("appraised_at").cast("date"), "month").alias("month_start")
    return (
        drop_incomplete(appraisals, ["appraised_at", "medv", "estimate"])
        .select("appraisal_id", month_start, "appraiser", "medv", "estimate")
        .transform(first_deliveries, "appraisal_id")
        .groupBy("month_start", "appraiser")
        .agg(*mean_errors("medv", "estimate"))
    )


def stream_housing_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a linear home value model and a mean imputer, then score incoming tracts with the saved copies."""
    out = replace(Folder.at(spark, output_dir), resume=True)
    train = drop_incomplete(read_table(spark, data_dir, "housing"), MEASURES)
    model, cleaner = run_concurrently(
        spark,
        lambda: out.learn(
            "model", LinearModel, lambda: LinearModel.fit(train, NUMERIC_VALUE_FORMULA)
        ),
        lambda: out.learn(
            "cleaner",
            Cleaner,
            lambda: Cleaner(fences={}, fills=compute_mean_fills(train, PREDICTORS)),
        ),
    )
    scored_df = score_tracts(replay_table(spark, data_dir, "housing"), model, cleaner)
    append_to_table(scored_df, out, "scored").awaitTermination()
    return out.read("scored", scored_df.schema)


def score_tracts(tracts: DataFrame, model: LinearModel, cleaner: Cleaner) -> DataFrame:
    """Return each tract's prediction and its number of imputed predictors."""
    predictors = model.design.predictors
    with_counts_df = tracts.withColumn(
        "n_filled", len(predictors) - count_non_missing(tracts, predictors)
    )
    return model.predict(cleaner.transform(with_counts_df)).select(
        "tract_id", "n_filled", "prediction"
    )


def _upsert_available_data(
    aggregate_df: DataFrame, out: Folder, name: str, keys: Sequence[str]
) -> DataFrame:
    table = UpsertTable(out, name, aggregate_df.schema, keys)
    table.follow(aggregate_df).awaitTermination()
    return table.read()
