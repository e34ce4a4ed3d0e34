"""Jobs that filter, cast and enrich the bid table. Duplicate bids are kept unless a job states otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnan, levenshtein, lit, log, replace, when

from tallyfit.concurrency import ensure_min_partitions
from tallyfit.functions.columns import nan_as_null
from tallyfit.functions.numbers import to_int32
from tallyfit.functions.text import substring_between, plain_decimal
from tallyfit.operators.missing import fill_missing
from tallyfit.operators.ordering import top_n_rows, rows_at_positions
from tallyfit.sources.storage import Folder
from tallyfit.sources.tables import read_table

# The auction that analysts monitor, its high-bid threshold (inclusive), and the bid amounts they monitor.
WATCHED_AUCTION = 1643075711
HIGH_BID = 500
WATCHED_AMOUNTS = range(400, 501)

PREVIEW_ROWS = 20
SPOT_CHECK_POSITIONS = (5, 50)
STAND_IN_BIDDER = "unknown_bidder"


def first_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 bids ordered by ``bid_id`` as a deterministic preview."""
    return top_n_rows(
        read_table(spark, data_dir, "auction_bids"), ["bid_id"], PREVIEW_ROWS
    )


def nth_bid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5th and 50th bids ordered by ``bid_id``."""
    return rows_at_positions(
        read_table(spark, data_dir, "auction_bids"), ["bid_id"], SPOT_CHECK_POSITIONS
    )


def auction_subset_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the watched auction's high bids with all of its bids, so each high bid appears twice."""
    watched_bids = read_table(spark, data_dir, "auction_bids").filter(
        col("auctionid") == WATCHED_AUCTION
    )
    bid = col("bid")
    return watched_bids.filter((bid >= HIGH_BID) & ~isnan(bid)).unionByName(
        watched_bids
    )


def bid_amount_set_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to bids with an integer amount from 400 to 500 inclusive. Amounts such as 450.50 do not match."""
    return read_table(spark, data_dir, "auction_bids").filter(
        col("bid").isin(*map(float, WATCHED_AMOUNTS))
    )


def distinct_bid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bids on all columns to remove redelivered rows."""
    return read_table(spark, data_dir, "auction_bids").distinct()


def distinct_auction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct auction IDs, including null."""
    return read_table(spark, data_dir, "auction_bids").select("auctionid").distinct()


def auctionid_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each bid's auction ID to a string, and that string to a 32-bit integer if it is in range."""
    auction_id_str = col("auctionid").cast("string")
    bids = read_table(spark, data_dir, "auction_bids")
    return bids.select(
        "bid_id",
        auction_id_str.alias("auctionid_text"),
        to_int32(auction_id_str).alias("auctionid_int"),
    )


def item_space_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spaces from each bid's item title. Tabs and other whitespace are preserved."""
    return read_table(spark, data_dir, "auction_bids").select(
        "bid_id", replace("item", lit(" ")).alias("item")
    )


def fill_missing_bidder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill null bidders with a placeholder, and write the affected source rows for follow-up."""
    bids = read_table(spark, data_dir, "auction_bids")
    is_bidder_null = col("bidder").isNull()
    Folder.at(spark, output_dir).write("unnamed_bids", bids.filter(is_bidder_null))
    filled = fill_missing(bids, {"bidder": STAND_IN_BIDDER})
    if not filled.filter(is_bidder_null).isEmpty():
        raise RuntimeError("some bids still have no bidder after the fill")
    return filled


def auction_enrich(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the bids with five derived columns, and return those columns with each bid's IDs and amount."""
    bids = read_table(spark, data_dir, "auction_bids")
    bid = nan_as_null(bids, "bid")
    derived_columns = {
        "auctionid_log": log("auctionid"),
        "is_watched": when(col("auctionid") == WATCHED_AUCTION, 1).otherwise(0),
        "bid_trim": substring_between(plain_decimal(bid), 1, 3),
        "bid_doubled": bid * 2,
        "name_distance": levenshtein("bidder", "item"),
    }
    enriched = Folder.at(spark, output_dir).write(
        "enriched_bids", ensure_min_partitions(bids).withColumns(derived_columns)
    )
    return enriched.select("bid_id", "auctionid", "bid", *derived_columns)
