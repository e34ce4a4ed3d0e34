"""Command-line interface. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyfit.catalog import CSV_JOBS, TABLE_JOBS
from tallyfit.plans.csv_study import run_formula_study
from tallyfit.plans.views import DEFAULT_VIEWS, adhoc_sql
from tallyfit.sources.csv_lines import read_lines
from tallyfit.sources.csv_load import (
    DELIVERY_TABLE,
    STATUS_COLUMN,
    validate_lines,
    count_lines_by_reason,
)
from tallyfit.sources.storage import Folder
from tallyfit.sources.tables import AUCTION_CSV, HOUSING_CSV
from tallyfit.streaming.sinks import append_to_table
from tallyfit.streaming.sources import read_csv_line_stream

_LAYOUTS = {"auction": AUCTION_CSV, "housing": HOUSING_CSV}
_CELL_WIDTH = 40


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyfit", description="From raw tables to evaluated models on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    table_options = argparse.ArgumentParser(add_help=False)
    table_options.add_argument(
        "--data", required=True, help="folder that holds each table as NAME.parquet"
    )
    table_options.add_argument(
        "--output",
        help="folder for the job's outputs and, as 'result', the table it returns",
    )
    csv_options = argparse.ArgumentParser(add_help=False)
    csv_options.add_argument(
        "--input", required=True, help="file, folder or glob of CSV files with a header"
    )
    csv_options.add_argument(
        "--output", required=True, help="folder for the job's outputs"
    )

    subparsers.add_parser("list", help="describe the ready-made jobs").set_defaults(
        command=_list_jobs
    )

    run_parser = subparsers.add_parser(
        "run", parents=[table_options], help="run a job on stored tables"
    )
    run_parser.add_argument(
        "job", choices=TABLE_JOBS, metavar="job", help="a name from 'tallyfit list'"
    )
    run_parser.set_defaults(command=_run_table_job)

    sql_parser = subparsers.add_parser(
        "sql", parents=[table_options], help="run your own SQL on stored tables"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--tables",
        nargs="+",
        default=DEFAULT_VIEWS,
        help="the tables to register as views",
    )
    sql_parser.set_defaults(command=_sql)

    csv_parser = subparsers.add_parser(
        "csv", parents=[csv_options], help="run a job on CSV files"
    )
    csv_parser.add_argument(
        "job", choices=CSV_JOBS, metavar="job", help=", ".join(CSV_JOBS)
    )
    csv_parser.set_defaults(command=_run_csv_job)

    study_parser = subparsers.add_parser(
        "study",
        parents=[csv_options],
        help="fit and assess a linear model on any CSV files",
    )
    study_parser.add_argument(
        "formula", help="such as 'price ~ size + town' or 'price ~ . - id'"
    )
    study_parser.set_defaults(command=_run_study)

    ingest_parser = subparsers.add_parser(
        "ingest",
        parents=[csv_options],
        help="load CSV files as they arrive, exactly once",
    )
    ingest_parser.add_argument("layout", choices=_LAYOUTS)
    ingest_parser.add_argument(
        "--every",
        help="keep watching at an interval such as '1 minute' instead of stopping when done",
    )
    ingest_parser.set_defaults(command=_run_ingest)
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("tallyfit").getOrCreate()


def _list_jobs(_args: argparse.Namespace) -> None:
    for name, job in TABLE_JOBS.items():
        print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")


def _run_table_job(args: argparse.Namespace) -> None:
    job = TABLE_JOBS[args.job]
    options = (
        {"output_dir": args.output}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    _output_result(job(_get_spark_session(), args.data, **options), args.output)


def _sql(args: argparse.Namespace) -> None:
    _output_result(
        adhoc_sql(_get_spark_session(), args.data, args.statement, args.tables),
        args.output,
    )


def _run_csv_job(args: argparse.Namespace) -> None:
    out = Folder(_get_spark_session(), args.output)
    try:
        CSV_JOBS[args.job](args.input, out).show(truncate=_CELL_WIDTH)
    finally:
        if out.finished(DELIVERY_TABLE):
            _report_quarantine(out)


def _run_study(args: argparse.Namespace) -> None:
    out = Folder(_get_spark_session(), args.output)
    run_formula_study(read_lines(out.spark, args.input), args.formula, out)
    out.read("metrics").show()
    _report_quarantine(out)


def _run_ingest(args: argparse.Namespace) -> None:
    out = Folder(_get_spark_session(), args.output)
    layout = _LAYOUTS[args.layout]
    validated_df = validate_lines(
        read_csv_line_stream(out.spark, args.input, layout), layout
    )
    append_to_table(
        validated_df, out, DELIVERY_TABLE, partition_by=STATUS_COLUMN, every=args.every
    ).awaitTermination()
    _report_quarantine(out)


def _report_quarantine(out: Folder) -> None:
    counts_by_reason = count_lines_by_reason(out)
    n_loaded = counts_by_reason.pop(None, 0)
    n_quarantined = sum(counts_by_reason.values())
    print(f"{n_quarantined} of {n_loaded + n_quarantined} data lines were quarantined")
    for reason, n_lines in sorted(counts_by_reason.items()):
        print(f"    {reason}: {n_lines}")


def _output_result(result_df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        result_df = Folder(result_df.sparkSession, output_dir).write(
            "result", result_df
        )
    result_df.show(truncate=_CELL_WIDTH)
