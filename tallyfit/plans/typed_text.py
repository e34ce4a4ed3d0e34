"""Jobs that parse manually entered text into dates and arrays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    datediff,
    explode,
    split,
    when,
)

from tallyfit.functions.dates import (
    DAY_FIRST_FORMAT,
    ISO_FORMAT,
    MONTH_FIRST_FORMAT,
    epoch_seconds,
    parse_date,
)
from tallyfit.operators.frequencies import frequencies
from tallyfit.sources.storage import Folder
from tallyfit.sources.tables import read_table

TAG_SEPARATOR = ","


def date_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse day-first start and end dates and write them with their difference in days. Invalid dates become null."""
    return run_date_gaps(
        read_table(spark, data_dir, "date_pairs"), Folder.at(spark, output_dir)
    )


def run_date_gaps(pairs: DataFrame, out: Folder) -> DataFrame:
    """Run ``date_gaps`` on any DataFrame with ``pair_id``, ``date1`` and ``date2`` columns."""
    parsed = pairs.select(
        "pair_id",
        *(
            parse_date(col(name), DAY_FIRST_FORMAT).alias(name)
            for name in ("date1", "date2")
        )
    )
    return out.write(
        "date_gaps", parsed.withColumn("gap_days", datediff("date2", "date1"))
    )


def purchase_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ISO- or US-formatted purchase dates into dates and epoch seconds."""
    raw_date = col("purchase_date")
    parsed_date = col("purchased_on")
    date_style = (
        when(parsed_date.isNull(), None)
        .when(raw_date.contains("/"), "us")
        .otherwise("iso")
    )
    return (
        read_table(spark, data_dir, "purchases")
        .withColumn(
            "purchased_on",
            coalesce(
                parse_date(raw_date, ISO_FORMAT),
                parse_date(raw_date, MONTH_FIRST_FORMAT),
            ),
        )
        .select(
            "purchase_id",
            date_style.alias("date_style"),
            parsed_date,
            epoch_seconds(parsed_date).alias("epoch_seconds"),
        )
    )


def category_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each purchase's categories into an array of unmodified tags, preserving empty and duplicate tags."""
    tags = split("categories", TAG_SEPARATOR)
    purchases = read_table(spark, data_dir, "purchases")
    return purchases.select(
        "purchase_id", tags.alias("tags"), array_size(tags).alias("n_tags")
    )


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and relative frequency of each non-empty tag."""
    tags = read_table(spark, data_dir, "purchases").select(
        explode(split("categories", TAG_SEPARATOR)).alias("tag")
    )
    return frequencies(tags.filter(col("tag") != ""), "tag").withColumnRenamed(
        "n_rows", "n_uses"
    )
