"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyfit.sources.csv_layout import CsvLayout

HOUSING_CSV = CsvLayout(
    {
        "tract_id": "bigint",
        "crim": "double",
        "zn": "double",
        "indus": "double",
        "chas": "int",
        "nox": "double",
        "rm": "double",
        "age": "double",
        "dis": "double",
        "rad": "int",
        "tax": "int",
        "ptratio": "double",
        "lstat": "double",
        "medv": "double",
        "var_level": "string",
    },
    id_field="tract_id",
)
AUCTION_CSV = CsvLayout(
    {
        "auctionid": "bigint",
        "bid": "double",
        "bidder": "string",
        "openbid": "double",
        "price": "double",
        "item": "string",
    }
)
PATIENTS_CSV = CsvLayout(
    {
        "patient_id": "bigint",
        "preg": "int",
        "plas": "int",
        "pres": "int",
        "skin": "int",
        "test": "int",
        "mass": "double",
        "pedi": "double",
        "age": "int",
        "outcome": "int",
    },
    id_field="patient_id",
)
DATE_PAIRS_CSV = CsvLayout(
    {"pair_id": "bigint", "date1": "string", "date2": "string"}, id_field="pair_id"
)

_LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line_text string"

SCHEMAS = {
    "appraisals": "appraisal_id bigint, tract_id bigint, appraiser string, medv double, estimate double, "
    "verdict string, appraised_at timestamp_ntz",
    "auction_bids": "bid_id bigint, auctionid bigint, bid double, bidder string, openbid double, price double, "
    "item string, bid_time timestamp_ntz",
    "auction_csv": _LINES_SCHEMA,
    "date_pairs": DATE_PAIRS_CSV.schema,
    "flowers": "flower_id bigint, sepal_length double, sepal_width double, petal_length double, "
    "petal_width double, species string",
    "geyser_log": "eruptions double, waiting double",
    "housing": HOUSING_CSV.schema,
    "housing_csv": _LINES_SCHEMA,
    "patients": PATIENTS_CSV.schema,
    "purchases": "purchase_id bigint, auctionid bigint, purchase_date string, categories string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema, falling back to the schema in the Parquet files."""
    return spark.read.load(table_path(data_dir, name), "parquet", SCHEMAS.get(name))


def register_views(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Create or replace a temp view for each named table."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
