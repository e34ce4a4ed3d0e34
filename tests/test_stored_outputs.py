"""Tests for the side outputs that jobs write in addition to the DataFrame they return."""

import pytest

from tallyfit.plans import (
    bid_reports,
    bid_rows,
    deliveries,
    deliveries_sql,
    flowers,
    flowers_sql,
    housing_cleaning,
    views,
)
from tallyfit.plans.housing_cleaning_sql import TRAIN_TEST_SPLIT
from tallyfit.sources.formats import export
from tallyfit.sources.tables import AUCTION_CSV
from tests import awkward_tables
from tests.helpers import assert_matches_sql, assert_same_rows, query

EXPLORATION_REPORTS = {
    "opening_bids": """
        SELECT count(openbid), avg(openbid), var_samp(openbid), stddev_samp(openbid), min(openbid), max(openbid),
               max(openbid) - min(openbid)
        FROM bids
    """,
    "largest_totals": """
        SELECT row_number() OVER (ORDER BY round(sum(bid), 2) DESC, bidder, item) AS n, bidder, item, round(sum(bid), 2)
        FROM bids GROUP BY bidder, item QUALIFY n <= 6
    """,
    "busiest_bidders": """
        SELECT row_number() OVER (ORDER BY count(bidder) DESC, bidder) AS n, bidder, count(bidder)
        FROM bids GROUP BY bidder QUALIFY n <= 6
    """,
    "mean_prices": """
        SELECT ['bidder_item', 'bidder', NULL, 'total'][grouping(bidder, item) + 1], bidder, item, count(*), avg(price)
        FROM bids GROUP BY ROLLUP (bidder, item)
    """,
    "highest_prices": "SELECT bidder, max(price) FROM bids GROUP BY bidder",
    "rows_per_item": "SELECT item, count(*) FROM bids GROUP BY item",
    "columns": " UNION ALL ".join(
        f"SELECT '{name}', {position}, '{dtype}', '{'text' if dtype == 'string' else 'numeric'}', count(*), 6 AS width, "
        f"count(*) - count({name}) FROM bids"
        for position, (name, dtype) in enumerate(AUCTION_CSV.fields.items(), start=1)
    ),
}


def test_exploration_reports(spark, data_dir, out):
    bid_reports.auction_exploration(spark, data_dir, out.path)
    for name, sql in EXPLORATION_REPORTS.items():
        assert_same_rows(
            out.read(name),
            query(data_dir, f"WITH bids AS ({deliveries_sql.AUCTION_CSV_LOAD}) {sql}"),
        )


def test_sql_report_replaces_existing_view_and_writes_filtered_rows(
    spark, awkward_dir, out
):
    spark.range(1).createOrReplaceTempView(views.TRACTS_VIEW)
    views.housing_sql_report(spark, awkward_dir, out.path)
    assert_matches_sql(
        out.read("large_lots"),
        awkward_dir,
        f"FROM ({deliveries_sql.HOUSING_CSV_LOAD}) WHERE zn > 5",
    )


def test_adhoc_sql_accepts_parameters_and_expressions(spark, awkward_dir):
    statement = "SELECT * FROM flowers WHERE species = :name"
    result = views.adhoc_sql(
        spark,
        awkward_dir,
        statement,
        ["flowers"],
        {"name": 'say "hi", ok'},
        ["-flower_id AS id"],
    )
    assert_matches_sql(
        result,
        awkward_dir,
        """SELECT -flower_id AS id FROM flowers WHERE species = 'say "hi", ok'""",
    )
    assert not result.isEmpty()


def test_enriched_bids_keep_all_input_columns(spark, awkward_dir, out):
    bid_rows.auction_enrich(spark, awkward_dir, out.path)
    enriched_df = out.read("enriched_bids")
    assert_matches_sql(
        enriched_df.select(enriched_df.columns[:8]), awkward_dir, "FROM auction_bids"
    )


def test_writes_bids_with_null_bidder(spark, awkward_dir, out):
    bid_rows.fill_missing_bidder(spark, awkward_dir, out.path)
    assert_matches_sql(
        out.read("unnamed_bids"), awkward_dir, "FROM auction_bids WHERE bidder IS NULL"
    )


def test_flower_column_sums(spark, awkward_dir, out):
    flowers.flower_totals(spark, awkward_dir, out.path)
    sums_sql = (
        f"SELECT column_name, col_sum FROM ({flowers_sql.CUSTOM_PARTITION_REDUCE})"
    )
    assert_matches_sql(out.read("column_sums"), awkward_dir, sums_sql)


def test_missing_levels_are_counted_before_and_after_imputation(
    spark, awkward_dir, out
):
    housing_cleaning.fill_constants(spark, awkward_dir, out.path)
    n_missing = len(query(awkward_dir, "FROM housing WHERE var_level IS NULL"))
    assert_same_rows(
        out.read("missing_levels").select("stage", "n_missing"),
        [("before", n_missing), ("after", 0)],
    )


def test_train_test_split_writes_full_splits_and_sizes(spark, awkward_dir, out):
    housing_cleaning.train_test_split(spark, awkward_dir, out.path)
    assert_matches_sql(
        out.read("sets"),
        awkward_dir,
        f"FROM housing JOIN ({TRAIN_TEST_SPLIT}) USING (tract_id)",
    )
    sizes_sql = f"SELECT split_name, count(*) AS n_rows, 15 AS n_columns FROM ({TRAIN_TEST_SPLIT}) GROUP BY split_name"
    assert_matches_sql(out.read("set_sizes"), awkward_dir, sizes_sql)


@pytest.mark.parametrize("n_deliveries", [1, 2])
def test_detects_corrupted_export_even_with_duplicate_rows(
    spark, tmp_path, monkeypatch, n_deliveries
):
    def lossy_export(df, out, file_format):
        return export(
            df.fillna(0, "openbid") if file_format == "json" else df, out, file_format
        )

    bids = [(1, 1, 2.0, "ann", None, 3.0, "lamp", None)] * n_deliveries
    monkeypatch.setattr(deliveries, "export", lossy_export)
    with pytest.raises(RuntimeError, match="copies of the bids differ"):
        deliveries.multi_format_scan(
            spark, awkward_tables.write(tmp_path, {"auction_bids": bids})
        )
