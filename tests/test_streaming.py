"""Tests for streaming query restarts and checkpoint recovery."""

import os
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyfit.models.linear import LinearModel
from tallyfit.operators.cleaner import Cleaner
from tallyfit.sources.local import local_table
from tallyfit.sources.tables import SCHEMAS, read_table
from tallyfit.streaming import jobs, jobs_sql
from tallyfit.streaming.sinks import UpsertTable
from tallyfit.streaming.sources import read_parquet_stream
from tests.helpers import assert_matches_sql, assert_same_rows

NEW_YEAR = datetime(2024, 1, 1, 23, 59)
AUTUMN = datetime(2024, 10, 1)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


@pytest.fixture
def deliver(spark, inbox):
    def write_bids(*bids):
        rows = [
            (bid_id, 1, amount, bidder, 1.0, amount, "lamp", time)
            for bid_id, bidder, amount, time in bids
        ]
        local_table(spark, rows, SCHEMAS["auction_bids"]).coalesce(1).write.mode(
            "append"
        ).parquet(inbox)

    return write_bids


@pytest.fixture
def bids(spark, inbox, configure):
    configure("spark.sql.shuffle.partitions", "2")
    return read_parquet_stream(spark, inbox, SCHEMAS["auction_bids"], files_per_batch=1)


def upsert_available_data(table, aggregated_df):
    table.follow(aggregated_df).awaitTermination()
    return table.read()


def delete_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
    (commits_dir,) = Path(output_dir).glob("*_progress/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in commits_dir.glob(f"*{last_batch_id}*"):
        os.remove(path)
    return last_batch_id


def test_totals_are_correct_after_restarts_redelivery_and_compaction(
    bids, deliver, out
):
    totals = jobs.running_bidder_totals(bids)
    table = UpsertTable(out, "bidders", totals.schema, ["bidder"], merge_every=2)
    assert_same_rows(upsert_available_data(table, totals), [])

    deliver(
        (1, "ann", 10.0, NEW_YEAR),
        (1, "ann", 10.0, NEW_YEAR),
        (2, None, 1.0, None),
        (3, "once", None, None),
    )
    assert_same_rows(
        upsert_available_data(table, totals),
        [("ann", 1, 10.0, 10.0), (None, 1, 1.0, 1.0), ("once", 1, None, None)],
    )

    deliver((4, "ann", 5.0, AUTUMN))
    deliver((1, "ann", 10.0, NEW_YEAR), (5, None, 2.0, AUTUMN))
    expected = [("ann", 2, 15.0, 10.0), (None, 2, 3.0, 2.0), ("once", 1, None, None)]
    assert_same_rows(upsert_available_data(table, totals), expected)

    delete_last_commit(out.path)
    deliver((4, "ann", 5.0, AUTUMN))
    recovered_df = upsert_available_data(table, totals)
    assert_same_rows(recovered_df, expected)
    assert {Path(file).parent.name for file in recovered_df.inputFiles()} == {
        "batch=2",
        "batch=3",
    }


def test_compaction_rewrites_only_keys_changed_in_its_tier(spark, out):
    def make_updates(batch_id):
        return spark.range(1).selectExpr(
            f"explode(array(null, {batch_id})) AS key", f"{batch_id} AS value"
        )

    table = UpsertTable(out, "latest", make_updates(0).schema, ["key"], merge_every=2)
    for batch_id in (0, 1, 2, 3, 4, 4, 5, 6, 6, 7):
        table.upsert(make_updates(batch_id), batch_id)
        assert_same_rows(
            table.read(),
            [(None, batch_id), *((key, key) for key in range(batch_id + 1))],
        )
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "batch=4",
        "batch=6",
        "batch=7",
    }
    assert_same_rows(
        spark.read.parquet(out.path_of("latest/batch=6")), [(None, 6), (5, 5), (6, 6)]
    )
    with pytest.raises(ValueError, match="at least 2"):
        UpsertTable(out, "latest", table.schema, ["key"], merge_every=1)


def test_duplicates_are_dropped_before_shuffle(bids, deliver, out):
    deliver(*[(1, "ann", 10.0, NEW_YEAR)] * 5000, (2, "ann", 1.0, NEW_YEAR))
    totals = jobs.running_bidder_totals(bids)
    table = UpsertTable(out, "bidders", totals.schema, ["bidder"])
    query = table.follow(totals)
    query.awaitTermination()
    assert_same_rows(table.read(), [("ann", 2, 11.0, 10.0)])
    (dedupe_state,) = [
        operator
        for operator in query.lastProgress.stateOperators
        if operator.operatorName == "dedupe"
    ]
    assert dedupe_state.customMetrics["numDroppedDuplicateRows"] == 0


def test_late_bid_updates_aggregate_for_its_event_date(bids, deliver, out):
    daily_df = jobs.daily_item_bids(bids)
    table = UpsertTable(out, "days", daily_df.schema, ["bid_day", "item"])
    deliver((1, "ann", 10.0, NEW_YEAR), (2, "ann", 7.0, AUTUMN))
    upsert_available_data(table, daily_df)
    deliver((3, "ann", 20.0, NEW_YEAR), (4, "ann", 99.0, None))
    assert_same_rows(
        upsert_available_data(table, daily_df),
        [(date(2024, 1, 1), "lamp", 2, 15.0), (date(2024, 10, 1), "lamp", 1, 7.0)],
    )


def test_starting_stream_preserves_session_config(spark, bids, out):
    original_conf = spark.conf.getAll
    daily_df = jobs.daily_item_bids(bids)
    upsert_available_data(
        UpsertTable(out, "days", daily_df.schema, ["bid_day", "item"]), daily_df
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("n_files", [1, 2, 3])
@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_auction_csv_ingest, "auction_csv"),
        (jobs.stream_bidder_totals, "auction_bids"),
        (jobs.stream_daily_item_bids, "auction_bids"),
        (jobs.stream_error_monitor, "appraisals"),
        (jobs.stream_housing_scoring, "housing"),
    ],
)
def test_job_matches_batch_result_after_crash_and_new_file(
    spark, awkward_dir, tmp_path, out, configure, monkeypatch, job, table, n_files
):
    configure("spark.sql.shuffle.partitions", "2")
    rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
    source_dir = tmp_path / "data" / f"{table}.parquet"
    data_dir = str(source_dir.parent)
    rows_per_file = len(rows) // (n_files + 1)
    source_dir.mkdir(parents=True)
    for index in range(n_files):
        pq.write_table(
            rows.slice(index * rows_per_file, rows_per_file),
            source_dir / f"{index}.parquet",
        )
    job(spark, data_dir, out.path)
    assert delete_last_commit(out.path) == n_files - 1

    pq.write_table(rows.slice(n_files * rows_per_file), source_dir / "late.parquet")
    monkeypatch.delattr(LinearModel, "fit")
    recovered_df = job(spark, data_dir, out.path)
    if job is jobs.stream_housing_scoring:
        artifacts = LinearModel.load(out / "model"), Cleaner.load(out / "cleaner")
        assert_same_rows(
            recovered_df,
            jobs.score_tracts(read_table(spark, data_dir, table), *artifacts),
        )
    else:
        assert_matches_sql(
            recovered_df, data_dir, getattr(jobs_sql, job.__name__.upper())
        )
