"""Create small DataFrames from in-memory data on the driver."""

from collections.abc import Iterable, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def local_table(
    spark: SparkSession,
    rows: Iterable[Sequence] | pd.DataFrame,
    schema: str,
    view: str | None = None,
) -> DataFrame:
    """Create a DataFrame with the given DDL schema from tuples or pandas data, optionally registering a temp view.

    NaN becomes null. The rows are sent to the JVM as Arrow data, so querying them doesn't start a Python worker.
    """
    spark_schema = StructType.fromDDL(schema)
    df = spark.createDataFrame(
        to_arrow(rows, to_arrow_schema(spark_schema)), spark_schema
    )
    if view:
        df.createOrReplaceTempView(view)
    return df


def select_constants(spark: SparkSession, *expressions: Column) -> DataFrame:
    """Return a single-row DataFrame of the expressions, like a SQL ``SELECT`` without ``FROM``."""
    return spark.range(1, numPartitions=1).select(*expressions)


def to_arrow(rows: Iterable[Sequence] | pd.DataFrame, schema: pa.Schema) -> pa.Table:
    """Convert tuples (by position) or pandas columns (by name) to Arrow; raise ``ValueError`` on a schema mismatch."""
    if isinstance(rows, pd.DataFrame):
        if sorted(map(str, rows.columns)) != sorted(schema.names):
            raise ValueError(
                f"columns {list(rows.columns)} do not fit the declared schema {schema.names}"
            )
        columns = [rows[name] for name in schema.names]
    else:
        rows = list(rows)
        if any(len(row) != len(schema) for row in rows):
            raise ValueError(
                f"a row's length does not fit the declared schema {schema.names}"
            )
        columns = [[row[position] for row in rows] for position in range(len(schema))]
    return pa.table(
        [_to_array(values, field) for values, field in zip(columns, schema)],
        schema=schema,
    )


def _to_array(values: Sequence, field: pa.Field) -> pa.Array:
    try:
        if pa.types.is_integer(field.type):
            # Converting directly to an integer type would silently truncate fractional values.
            return pa.array(values, from_pandas=True).cast(field.type)
        return pa.array(values, field.type, from_pandas=True)
    except (pa.ArrowException, OverflowError) as error:
        raise ValueError(
            f"column {field.name!r} does not fit the declared schema ({field.type}): {error}"
        ) from error
