"""Lossless reads and writes in Parquet, JSON Lines and ORC."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyfit.sources.storage import Folder

FORMATS = ("parquet", "json", "orc")

# The JSON writer truncates timestamps to milliseconds by default. The reader needs no pattern and is faster without.
_WRITE_OPTIONS = {
    "json": {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
}


def read_format(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a table in one of ``FORMATS``, failing on corrupt records. JSON without a schema is scanned twice."""
    return spark.read.load(path, file_format, schema, mode="FAILFAST")


def export(df: DataFrame, out: Folder, file_format: str) -> DataFrame:
    """Write the DataFrame in one of ``FORMATS`` to an output named after the format, and read it back."""
    out.store(file_format, df, file_format, **_WRITE_OPTIONS.get(file_format, {}))
    return read_format(out.spark, out.path_of(file_format), file_format, df.schema)
