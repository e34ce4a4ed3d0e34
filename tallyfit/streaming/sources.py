"""File-based streaming sources."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallyfit.sources.csv_layout import CsvLayout
from tallyfit.sources.csv_lines import text_to_lines, validate_header_order
from tallyfit.sources.storage import is_file
from tallyfit.sources.tables import read_table, table_path

FILES_PER_BATCH = 1_000
REPLAY_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from Parquet files arriving at the path, using the given schema."""
    return _create_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def read_csv_line_stream(
    spark: SparkSession,
    path: str,
    layout: CsvLayout,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream raw lines from CSV files arriving at the path."""
    return validate_header_order(
        text_to_lines(_create_stream_reader(spark, files_per_batch).text(path)),
        layout.fields,
    )


def replay_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a stored table's existing files in several micro-batches, followed by any files added later.

    Files are read in place and never split across batches, so a single-file table produces a single batch.
    """
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    files_per_batch = min(
        max(math.ceil(len(df.inputFiles()) / REPLAY_BATCHES), 1), FILES_PER_BATCH
    )
    # Spark only streams from a directory or glob, so convert a single file's path to a glob matching only that file.
    source_path = f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path
    return read_parquet_stream(spark, source_path, df.schema, files_per_batch)


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    # By default Spark silently skips files over a week older than the newest one, which could drop late-arriving data.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
