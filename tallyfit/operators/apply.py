"""Apply user-defined Python functions to the batches or groups of a large DataFrame.

A function returns a pandas DataFrame with the columns of its declared DDL schema, or tuples in that column order.
Output that does not match the schema fails the job with an error describing the mismatch.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfit.functions.columns import column, quoted
from tallyfit.sources.local import to_arrow

Rows = pd.DataFrame | Iterable[Sequence]
BatchFunction = Callable[[pd.DataFrame], Rows]
GroupFunction = Callable[[tuple, pd.DataFrame | pa.Table], Rows]
BatchedGroupFunction = Callable[
    [tuple, Iterator[pd.DataFrame | pa.Table]], Iterable[Rows]
]
Combiners = Mapping[str, Callable[[Column], Column]]


def map_batches(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Apply ``func`` to each batch as a pandas DataFrame; it may return any number of rows.

    Each batch is an Arrow record batch, so its size is bounded by ``spark.sql.execution.arrow.maxRecordsPerBatch``.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return _map_arrow_batches(
        df, lambda batch: to_arrow(func(_to_pandas(batch)), arrow_schema), spark_schema
    )


def reduce_batches(
    df: DataFrame,
    func: BatchFunction,
    schema: str,
    combine: Combiners,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each batch with ``func``, then merge partial results on ``by`` with one Spark aggregate per column.

    With ``by``, a single call can aggregate every group in its batch, which is far cheaper than ``apply_groups`` for
    many small groups. ``func`` is also called on one empty batch, so that empty input still produces a result.
    """
    spark_schema = StructType.fromDDL(schema)
    empty_result = to_arrow(
        func(_to_pandas(to_arrow_schema(df.schema).empty_table())),
        to_arrow_schema(spark_schema),
    )
    partials_df = map_batches(df, func, schema).union(
        df.sparkSession.createDataFrame(empty_result, spark_schema)
    )
    return _merge_summaries(partials_df, by, combine)


def apply_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: GroupFunction,
    schema: str,
    combine: Combiners | None = None,
    *,
    arrow: bool = False,
) -> DataFrame:
    """Apply ``func(key, rows)`` to each group. The result has the key columns followed by the ``schema`` columns.

    With ``combine``, ``func`` runs map-side on each batch of a group. Only partial results are shuffled, then merged
    into one row with the given Spark aggregate per column, so groups can be any size. Without it, ``func`` receives
    the entire group at once; use ``apply_group_batches`` for groups that do not fit in memory.

    Rows are passed as a pandas DataFrame or, with ``arrow``, as an Arrow table, which has far less per-group overhead.
    """
    if combine is None:

        def apply_to_whole_group(
            key: tuple, batches: Iterator[pa.Table]
        ) -> Iterator[Rows]:
            rows = pa.concat_tables(batches)
            yield func(key, rows if arrow else _to_pandas(rows))

        return apply_group_batches(df, keys, apply_to_whole_group, schema, arrow=True)

    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batch(table: pa.Table) -> pa.Table:
        rows = table if arrow else _to_pandas(table).iloc
        return _apply_per_key(
            table.select(keys),
            lambda key, start, stop: func(key, rows[start:stop]),
            arrow_schema,
        )

    sorted_df = df.sortWithinPartitions(*map(quoted, keys))
    return _merge_summaries(
        _map_arrow_batches(sorted_df, process_batch, _keyed_schema(df, keys, schema)),
        keys,
        combine,
    )


def apply_group_batches(
    df: DataFrame,
    keys: Sequence[str],
    func: BatchedGroupFunction,
    schema: str,
    *,
    arrow: bool = False,
) -> DataFrame:
    """Call the generator ``func(key, batches)`` once per group, for logic that cannot be partially aggregated.

    A group of any size is passed as an iterator of bounded batches in no guaranteed order, and ``func`` may yield any
    number of output batches. The result has the key columns followed by the ``schema`` columns.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    col_names = df.columns

    def process_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tables = (pa.table(batch.columns, names=col_names) for batch in batches)
        for rows in func(
            tuple(scalar.as_py() for scalar in key),
            tables if arrow else map(_to_pandas, tables),
        ):
            output = to_arrow(rows, arrow_schema)
            columns = [
                *(pa.repeat(scalar, len(output)) for scalar in key),
                *output.columns,
            ]
            yield from pa.table(
                columns, names=[*keys, *arrow_schema.names]
            ).to_batches()

    renamed_df = _with_positional_names(df)
    grouped = renamed_df.groupBy(
        *(renamed_df.columns[col_names.index(key)] for key in keys)
    )
    return grouped.applyInArrow(process_group, _keyed_schema(df, keys, schema))


def _keyed_schema(df: DataFrame, keys: Sequence[str], schema: str) -> StructType:
    return StructType([*(df.schema[key] for key in keys), *StructType.fromDDL(schema)])


def _with_positional_names(df: DataFrame) -> DataFrame:
    # PySpark cannot pass a column to a Python UDF if its name contains a dot.
    return df.toDF(*(f"_{position}" for position in range(len(df.columns))))


def _map_arrow_batches(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], output_schema: StructType
) -> DataFrame:
    col_names = df.columns

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from func(pa.table(batch.columns, names=col_names)).to_batches()

    return _with_positional_names(df).mapInArrow(process_batches, output_schema)


def _merge_summaries(
    partials_df: DataFrame, keys: Sequence[str], combine: Combiners
) -> DataFrame:
    aggregates = [
        agg_func(column(name)).alias(name) for name, agg_func in combine.items()
    ]
    return partials_df.groupBy(*map(quoted, keys)).agg(*aggregates)


def _to_pandas(table: pa.Table) -> pd.DataFrame:
    # Without nullable dtypes, integer columns with nulls become floats, which lose precision on 64-bit IDs.
    return table.to_pandas(
        types_mapper={pa.int64(): pd.Int64Dtype(), pa.int32(): pd.Int32Dtype()}.get
    )


def _apply_per_key(
    keys: pa.Table, func: Callable[[tuple, int, int], Rows], arrow_schema: pa.Schema
) -> pa.Table:
    """Call ``func(key, start, stop)`` for each run of equal keys, and prepend the key to each output row."""
    codes = np.array(
        [
            values.combine_chunks().dictionary_encode("encode").indices
            for values in keys.columns
        ]
    )
    starts = [0, *(np.flatnonzero(np.diff(codes).any(axis=0)) + 1).tolist()]
    rows, key_indices = [], []
    for key, (start, stop) in zip(
        zip(*keys.take(starts).to_pydict().values()), pairwise([*starts, len(keys)])
    ):
        output = func(key, start, stop)
        if isinstance(output, pd.DataFrame):
            output = zip(*to_arrow(output, arrow_schema).to_pydict().values())
        rows.extend(output)
        key_indices.extend([start] * (len(rows) - len(key_indices)))
    columns = [
        *keys.take(pa.array(key_indices, pa.int64())).columns,
        *to_arrow(rows, arrow_schema).columns,
    ]
    return pa.table(columns, names=[*keys.column_names, *arrow_schema.names])
