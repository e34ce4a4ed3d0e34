"""End-to-end CLI tests using CSV files on disk."""

import os
from itertools import groupby

import pytest

from tallyfit.catalog import TABLE_JOBS
from tallyfit.cli import main
from tallyfit.plans import (
    bid_reports_sql,
    deliveries_sql,
    housing_study_sql,
    typed_text_sql,
)
from tallyfit.sources.csv_load import DELIVERY_TABLE, get_valid_rows
from tallyfit.sources.tables import AUCTION_CSV
from tests import awkward_tables, brute_force
from tests.helpers import assert_matches_sql, assert_same_rows, query


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_csv_files(input_dir, table_name):
    for file_name, lines in groupby(
        awkward_tables.ROWS[table_name], key=lambda line: line[1]
    ):
        (input_dir / file_name).write_text(
            "".join(f"{line[3]}\n" for line in lines), encoding="utf-8"
        )


def run_csv_command(job_name, input_dir, out):
    main(["csv", job_name, "--input", str(input_dir), "--output", out.path])


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert lines[::2] == list(TABLE_JOBS) and all(
        line.endswith(".") for line in lines[1::2]
    )


def test_run_writes_table_job_result(awkward_dir, out):
    main(["run", "bidder_item_ranking", "--data", awkward_dir, "--output", out.path])
    assert out.finished("ranking")
    assert_matches_sql(
        out.read("result"), awkward_dir, bid_reports_sql.BIDDER_ITEM_RANKING
    )


def test_sql_prints_query_result(spark, awkward_dir, capsys):
    main(
        [
            "sql",
            "SELECT count(*) * 111 AS n FROM geyser_log",
            "--data",
            awkward_dir,
            "--tables",
            "geyser_log",
        ]
    )
    assert "333" in capsys.readouterr().out


def test_housing_prepare_from_csv(awkward_dir, inbox, out):
    write_csv_files(inbox, "housing_csv")
    run_csv_command("housing_prepare", inbox, out)
    assert_matches_sql(
        out.read("prepared"), awkward_dir, housing_study_sql.HOUSING_PREPARE
    )


def test_auction_exploration_from_csv(awkward_dir, inbox, out):
    write_csv_files(inbox, "auction_csv")
    run_csv_command("auction_exploration", inbox, out)
    assert_matches_sql(
        out.read("auctions"), awkward_dir, bid_reports_sql.AUCTION_EXPLORATION
    )


def test_csv_check_reports_location_of_every_rejected_line(awkward_dir, inbox, out):
    write_csv_files(inbox, "housing_csv")
    run_csv_command("housing_csv_check", inbox, out)
    rejected_pdf = query(
        awkward_dir,
        f"FROM ({deliveries_sql.CSV_REJECTED_LINES}) WHERE source_name = 'housing_csv'",
    )
    assert_same_rows(
        out.read("rejected_lines"),
        rejected_pdf.drop(columns=["source_name", "line_id"]),
    )


def test_date_gaps_from_csv(awkward_dir, inbox, out):
    query(awkward_dir, "FROM date_pairs").to_csv(inbox / "pairs.csv", index=False)
    run_csv_command("date_gaps", inbox, out)
    assert_matches_sql(out.read("date_gaps"), awkward_dir, typed_text_sql.DATE_GAPS)


def test_patient_classification_from_csv(awkward_dir, inbox, out):
    screenings_pdf = query(awkward_dir, "FROM patients WHERE outcome IN (0, 1)")
    screenings_pdf.convert_dtypes().to_csv(inbox / "screenings.csv", index=False)
    run_csv_command("patient_classification", inbox, out)
    holdout_pdf = screenings_pdf[~brute_force.is_training(screenings_pdf.patient_id)]
    assert_same_rows(
        out.read("scored").select("patient_id", "outcome"),
        holdout_pdf[["patient_id", "outcome"]],
    )


def test_loads_csv_with_inferred_schema(inbox, out):
    (inbox / "sheet.csv").write_text(
        'id,"unit price",note\n1,2,NA\n3000000000,2.5,"a, b"\n'
    )
    run_csv_command("csv_inferred_load", inbox, out)
    loaded_df = out.read(DELIVERY_TABLE).select("id", "unit price", "note")
    assert [dtype for _, dtype in loaded_df.dtypes] == ["bigint", "double", "string"]
    assert_same_rows(loaded_df, [(1, 2.0, None), (3_000_000_000, 2.5, "a, b")])


def test_empty_input_reports_zero_lines(inbox, out, capsys):
    run_csv_command("housing_csv_load", inbox, out)
    assert capsys.readouterr().out.endswith("0 of 0 data lines were quarantined\n")


def test_ingest_processes_each_file_once_regardless_of_mtime(inbox, out, capsys):
    header = ",".join(AUCTION_CSV.fields)
    for file_name, mtime in (("first file.csv", 1.7e9), ("second+100%.csv", 1.6e9)):
        (inbox / file_name).write_text(
            f"{header}\n1,2,ann,1,3,lamp\n1,2,ann,1,3,lamp\ncut\n"
        )
        os.utime(inbox / file_name, (mtime, mtime))
        main(["ingest", "auction", "--input", str(inbox), "--output", out.path])
    counts_df = (
        get_valid_rows(out.read(DELIVERY_TABLE), AUCTION_CSV)
        .groupBy("file_name")
        .count()
    )
    assert_same_rows(counts_df, [("first file.csv", 2), ("second+100%.csv", 2)])
    assert capsys.readouterr().out.endswith(
        "2 of 6 data lines were quarantined\n    field_count: 2\n"
    )
