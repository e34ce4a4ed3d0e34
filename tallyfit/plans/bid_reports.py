"""Jobs that summarise auction bids. Null keys form their own group, and redelivered bids are not deduplicated."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc_nulls_last,
    lit,
    try_divide,
    when,
)

from tallyfit.operators.aggregate import (
    GRAND_TOTAL,
    fit_lines_by_group,
    named_rollup,
    collect_paged_lists,
    collect_sorted_lists,
    spread,
)
from tallyfit.operators.apply import apply_groups
from tallyfit.operators.missing import nan_to_null
from tallyfit.operators.ordering import top_n_rows, with_row_numbers
from tallyfit.operators.outliers import build_outlier_report
from tallyfit.operators.profile import count_missing, describe_columns
from tallyfit.operators.quantiles import approx_group_medians, exact_quantiles
from tallyfit.operators.reshape import union_tables
from tallyfit.sources.csv_load import load_csv
from tallyfit.sources.local import select_constants, local_table
from tallyfit.sources.storage import Folder
from tallyfit.sources.tables import AUCTION_CSV, read_table

AMOUNTS = ("bid", "openbid", "price")
LEADERBOARD_SIZE = 6
PAGE_SIZE = 100


def openbid_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, variance, standard deviation, minimum, maximum and range of the opening bids."""
    return spread(read_table(spark, data_dir, "auction_bids"), "openbid")


def exact_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of each amount column."""
    quantiles = exact_quantiles(
        read_table(spark, data_dir, "auction_bids"), AMOUNTS, [0.5]
    )
    rows = [
        (name, n_values, median) for name, (n_values, (median,)) in quantiles.items()
    ]
    return local_table(
        spark, rows, "column_name string, n_values bigint, median double"
    )


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles, outlier fences and outlier counts for each amount column."""
    return build_outlier_report(read_table(spark, data_dir, "auction_bids"), AMOUNTS)


def approx_item_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median bid per item, which is robust to outliers."""
    medians_df = approx_group_medians(
        read_table(spark, data_dir, "auction_bids"), ["item"], "bid"
    )
    return medians_df.withColumnsRenamed({"n_values": "n_bids", "median": "median_bid"})


def bids_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bids placed on each item."""
    return (
        read_table(spark, data_dir, "auction_bids")
        .groupBy("item")
        .agg(count("*").alias("n_rows"))
    )


def bidder_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, count of non-null bidder names and total bid amount per bidder."""
    return _aggregate_by_bidder(_read_bids(spark, data_dir))


def top_bidders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six bidders by total amount and the top six by bid count."""
    totals_df = _aggregate_by_bidder(_read_bids(spark, data_dir)).select(
        "bidder", _round_to_cents(col("bid_sum")), "n_named"
    )
    rankings = {
        "by_sum": _get_top_rows(totals_df, "bid_sum", "bidder"),
        "by_count": _get_top_rows(totals_df, "n_named", "bidder"),
    }
    return union_tables("ranking", rankings).withColumn(
        "row_no", col("row_no").cast("int")
    )


def bidder_item_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the bid total per bidder and item, sorted in descending order with row numbers."""
    totals_df = _select_bidder_item_totals(
        _aggregate_by_bidder_and_item(_read_bids(spark, data_dir))
    )
    ranked_df = with_row_numbers(
        totals_df, _descending_order("bid_sum", "bidder", "item")
    ).select(*totals_df.columns, "row_no")
    return Folder.at(spark, output_dir).write("ranking", ranked_df)


def price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the mean closing price per bidder and item, per bidder, and overall."""
    return _roll_up_prices(_aggregate_by_bidder_and_item(_read_bids(spark, data_dir)))


def bid_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the bid amounts per auction and bidder into an ascending array, with its length."""
    lists_df = collect_sorted_lists(
        read_table(spark, data_dir, "auction_bids"), ["auctionid", "bidder"], "bid"
    )
    return lists_df.withColumnsRenamed({"values": "bids", "n_values": "n_bids"})


def bid_list_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the ``bid_lists`` arrays at 100 amounts per page, to bound array size for high-volume bidders."""
    bids_df = read_table(spark, data_dir, "auction_bids")
    return collect_paged_lists(
        bids_df, ["auctionid", "bidder"], "bid", PAGE_SIZE
    ).withColumnRenamed("values", "bids")


def auction_purchase_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each auction's bid count and total to its purchase count, which is null if it has no purchases.

    Both sides are pre-aggregated to one row per auction, so auctions with many bids do not skew the join.
    """
    grouped_bids = _read_bids(spark, data_dir).groupBy("auctionid")
    grouped_purchases = read_table(spark, data_dir, "purchases").groupBy("auctionid")
    bid_totals_df = grouped_bids.agg(
        count("bid").alias("n_bids"), F.sum("bid").alias("bid_sum")
    )
    return bid_totals_df.join(
        grouped_purchases.agg(count("*").alias("n_purchases")), "auctionid", "left"
    )


def per_item_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of closing price on opening bid for each item."""
    return fit_lines_by_group(
        read_table(spark, data_dir, "auction_bids"),
        ["item"],
        response="price",
        predictor="openbid",
    )


def custom_group_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bidder's maximum closing price in a Python function, as a template for custom per-group logic."""

    def compute_max_price(_key: tuple, table: pa.Table) -> list[tuple]:
        return [(pc.max(table["price"]).as_py(),)]

    prices_df = read_table(spark, data_dir, "auction_bids").select("bidder", "price")
    return apply_groups(
        prices_df,
        ["bidder"],
        compute_max_price,
        "max_price double",
        combine={"max_price": F.max},
        arrow=True,
    )


def auction_exploration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw auction CSV lines, write the standard reports, and return bid statistics per auction and item."""
    return run_exploration(
        read_table(spark, data_dir, "auction_csv"), Folder.at(spark, output_dir)
    )


def run_exploration(lines: DataFrame, out: Folder) -> DataFrame:
    """Run ``auction_exploration`` on any DataFrame of auction CSV lines."""
    bids_df = load_csv(lines, AUCTION_CSV, out).drop("file_name")
    reports = out.write_all(
        columns=describe_columns(bids_df).join(
            count_missing(bids_df).drop("n_rows"), "column_name"
        ),
        opening_bids=spread(bids_df, "openbid"),
        auctions=bids_df.groupBy("auctionid", "item").agg(
            count("bid").alias("n_bids"), avg("bid").alias("avg_bid")
        ),
        bidder_items=_aggregate_by_bidder_and_item(bids_df),
    )
    # Derive the remaining five reports from this aggregate to avoid rescanning the bids.
    bidder_items_df = reports["bidder_items"]
    n_named = F.sum(when(col("bidder").isNotNull(), col("n_rows")).otherwise(0)).alias(
        "n_named"
    )
    out.write_all(
        largest_totals=_get_top_rows(
            _select_bidder_item_totals(bidder_items_df), "bid_sum", "bidder", "item"
        ),
        busiest_bidders=_get_top_rows(
            bidder_items_df.groupBy("bidder").agg(n_named), "n_named", "bidder"
        ),
        mean_prices=_roll_up_prices(bidder_items_df),
        highest_prices=bidder_items_df.groupBy("bidder").agg(
            F.max("max_price").alias("max_price")
        ),
        rows_per_item=bidder_items_df.groupBy("item").agg(
            F.sum("n_rows").alias("n_rows")
        ),
    )
    return reports["auctions"]


def _read_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    return nan_to_null(read_table(spark, data_dir, "auction_bids"), AMOUNTS)


def _round_to_cents(total: Column) -> Column:
    # Round before ranking so that floating-point summation order cannot break ties.
    return F.round(total, 2).alias("bid_sum")


def _descending_order(measure: str, *tiebreakers: str) -> list[Column]:
    return [desc_nulls_last(measure), *map(asc_nulls_last, tiebreakers)]


def _get_top_rows(totals_df: DataFrame, measure: str, *tiebreakers: str) -> DataFrame:
    return top_n_rows(
        totals_df, _descending_order(measure, *tiebreakers), LEADERBOARD_SIZE
    )


def _aggregate_by_bidder(bids_df: DataFrame) -> DataFrame:
    return bids_df.groupBy("bidder").agg(
        count("*").alias("n_rows"),
        count("bidder").alias("n_named"),
        F.sum("bid").alias("bid_sum"),
    )


def _aggregate_by_bidder_and_item(bids_df: DataFrame) -> DataFrame:
    """Compute aggregates per bidder and item that can be rolled up to coarser grains. Spark prunes unused ones."""
    return bids_df.groupBy("bidder", "item").agg(
        count("*").alias("n_rows"),
        F.sum("bid").alias("bid_sum"),
        count("price").alias("n_prices"),
        F.sum("price").alias("price_sum"),
        F.max("price").alias("max_price"),
    )


def _select_bidder_item_totals(bidder_items_df: DataFrame) -> DataFrame:
    return bidder_items_df.select("bidder", "item", _round_to_cents(col("bid_sum")))


def _roll_up_prices(bidder_items_df: DataFrame) -> DataFrame:
    # Add a zero-count placeholder row so that empty input still gets a grand total. It affects no aggregate.
    padded_df = bidder_items_df.unionByName(
        select_constants(bidder_items_df.sparkSession, lit(0).alias("n_rows")),
        allowMissingColumns=True,
    )
    avg_price = try_divide(F.sum("price_sum"), F.sum("n_prices")).alias("avg_price")
    rollup_df = named_rollup(
        padded_df, ["bidder", "item"], F.sum("n_rows").alias("n_rows"), avg_price
    )
    return rollup_df.filter((col("n_rows") > 0) | (col("grain") == GRAND_TOTAL))
