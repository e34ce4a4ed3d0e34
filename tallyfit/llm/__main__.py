"""Run one corpus job on a data folder and write its result. Cluster settings come from ``spark-submit``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyfit.llm.jobs import JOBS
from tallyfit.sources.storage import Folder


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result to the output folder under the job's name."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m tallyfit.llm", description="Prepare a text corpus on Spark."
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "--data", required=True, help="folder that holds each table as NAME.parquet"
    )
    parser.add_argument("--output", required=True, help="folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("tallyfit").getOrCreate()
    Folder(spark, args.output).write(args.job, jobs[args.job](spark, args.data)).show(
        truncate=40
    )


if __name__ == "__main__":
    main()
