"""Jobs that run Spark SQL over named views."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyfit.operators.reshape import union_tables
from tallyfit.sources.csv_load import load_csv
from tallyfit.sources.storage import Folder
from tallyfit.sources.tables import HOUSING_CSV, read_table, register_views

DEFAULT_VIEWS = ("auction_bids", "housing")

# Example ad hoc query: bid statistics by auction and item, and home value statistics by neighbourhood type.
GOING_RATES = """
WITH amounts AS (
    SELECT 'bid' AS measure, auctionid, item AS category, nanvl(bid, NULL) AS amount FROM auction_bids
    UNION ALL
    SELECT 'home_value', NULL, var_level, nanvl(medv, NULL) FROM housing
)
SELECT measure, auctionid, category, count(amount) AS n_values, avg(amount) AS mean,
       min(amount) AS lowest, max(amount) AS highest
FROM amounts
GROUP BY measure, auctionid, category
HAVING count(amount) >= :min_values
"""
GOING_RATE_PARAMETERS = {"min_values": 2}
GOING_RATE_EXPRESSIONS = (
    "*",
    "highest - lowest AS range_width",
    "split(category, ' ')[0] AS first_word",
)

TRACTS_VIEW = "delivered_tracts"

_HOUSING_REPORTS = {
    "large_lots": f"SELECT * FROM {TRACTS_VIEW} WHERE zn > 5",
    "low_industry": f"""
        SELECT chas, sum(crim) AS crim_sum, avg(zn) AS zn_avg
        FROM {TRACTS_VIEW}
        WHERE indus <= 5
        GROUP BY chas
    """,
    "joined": f"""
        WITH crime AS (SELECT chas, sum(crim) AS crim_sum FROM {TRACTS_VIEW} GROUP BY chas),
             zoning AS (SELECT chas, avg(zn) AS zn_avg FROM {TRACTS_VIEW} GROUP BY chas)
        SELECT chas, crim_sum, zn_avg FROM crime LEFT JOIN zoning USING (chas)
    """,
}


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str | None = None,
    tables: Sequence[str] = DEFAULT_VIEWS,
    parameters: Mapping[str, object] | None = None,
    expressions: Sequence[str] = (),
) -> DataFrame:
    """Run a SQL statement against the given tables and apply select expressions to the result.

    ``parameters`` are bound to ``:name`` markers, avoiding string interpolation. If no statement is given,
    the ``GOING_RATES`` example runs with its default parameters and expressions unless they are overridden.
    """
    if statement is None:
        statement = GOING_RATES
        parameters = parameters or GOING_RATE_PARAMETERS
        expressions = expressions or GOING_RATE_EXPRESSIONS
    register_views(spark, data_dir, *tables)
    return spark.sql(statement, args=dict(parameters or {})).selectExpr(
        *expressions or ["*"]
    )


def housing_sql_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the housing CSV, write three SQL reports, and return the two on crime and zoning by river adjacency."""
    return run_sql_report(
        read_table(spark, data_dir, "housing_csv"), Folder.at(spark, output_dir)
    )


def run_sql_report(lines: DataFrame, out: Folder) -> DataFrame:
    """Run ``housing_sql_report`` on any DataFrame of housing CSV lines."""
    load_csv(lines, HOUSING_CSV, out).drop("file_name").createOrReplaceTempView(
        TRACTS_VIEW
    )
    reports = out.write_all(
        **{
            name: out.spark.sql(statement)
            for name, statement in _HOUSING_REPORTS.items()
        }
    )
    return union_tables(
        "report", {name: reports[name] for name in ("low_industry", "joined")}
    )
