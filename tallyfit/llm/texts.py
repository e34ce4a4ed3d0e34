"""Utilities for passing text to Python workers in size-bounded Arrow slices and splitting it into words."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfit.functions.columns import column

# SLICE_BYTES suits transforms that need tens of bytes of memory per byte of text. Transforms that run once per
# distinct word benefit from the larger WORD_SLICE_BYTES.
SLICE_BYTES = 2 << 20
WORD_SLICE_BYTES = 16 << 20

_MAX_ID = 2**63 - 1

TextTransform = Callable[[pa.Array], Sequence]
Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def sanitized_text(name: str) -> Column:
    """Return the named column as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def row_key(id_col: str, text_col: str) -> Column:
    """Build a join key for per-row results. It is never null, is equal for duplicate rows, and sorts by id."""
    non_null_id = coalesce(column(id_col).cast("long"), lit(_MAX_ID))
    return F.struct(
        non_null_id.alias("id"), xxhash64(sanitized_text(text_col)).alias("digest")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating the struct once."""
    tmp_col = unique_column_name(df, "fields")
    tmp_df = df.withColumn(tmp_col, struct)
    return tmp_df.withColumns(
        {name: col(tmp_col)[name] for name in tmp_df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def with_text_columns(
    docs: DataFrame,
    text_col: str,
    schema: str,
    make_transform: Callable[[], TextTransform],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of the DDL schema, computed from each row's text. Only the text is sent to Python workers.

    ``make_transform`` runs once per task and returns a function that maps a slice of texts to one sequence per column.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    @arrow_udf(return_type)
    def apply_transform(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for texts in coalesce_batches(
            (chunk for batch in batches for chunk in iter_text_slices(batch)),
            slice_bytes,
        ):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(transform(texts), fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic, or the optimizer inlines it into any filter on its result and evaluates it twice.
    return with_struct_fields(
        docs, apply_transform.asNondeterministic()(sanitized_text(text_col))
    )


def split_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most ``max_size``. An oversized item gets its own slice."""
    totals = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            int(
                np.searchsorted(
                    totals, totals[start] - sizes[start] + max_size, "right"
                )
            ),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Iterate over consecutive, size-bounded slices of the array. Individual texts are never split."""
    return (
        texts[row_slice]
        for row_slice in split_by_size(pc.binary_length(texts).to_numpy(), max_bytes)
    )


def coalesce_batches(
    batches: Iterable[Batch], max_bytes: int = WORD_SLICE_BYTES
) -> Iterator[Batch]:
    """Concatenate consecutive arrays or record batches while their combined size fits in ``max_bytes``."""

    def flush() -> Batch:
        combined = (
            pa.concat_arrays if isinstance(buffer[0], pa.Array) else pa.concat_batches
        )(buffer)
        buffer.clear()
        return combined

    buffer, n_bytes = [], 0
    for batch in batches:
        if buffer and n_bytes + batch.nbytes > max_bytes:
            yield flush()
            n_bytes = 0
        buffer.append(batch)
        n_bytes += batch.nbytes
    if buffer:
        yield flush()


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. Empty segments sum to zero."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), np.result_type(values, np.int64))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


@dataclass(frozen=True)
class EncodedWords:
    """The words of a batch of texts, dictionary-encoded so that expensive operations run once per distinct word.

    Text ``i`` consists of ``distinct[codes[offsets[i]:offsets[i + 1]]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split the texts on ASCII whitespace and dictionary-encode the words."""
        word_lists = []
        for chunk in iter_text_slices(texts):
            trimmed = pc.ascii_trim_whitespace(chunk)
            word_lists.append(
                pc.ascii_split_whitespace(
                    pc.if_else(pc.equal(trimmed, ""), None, trimmed)
                )
            )
        sizes = (
            pc.list_value_length(pa.chunked_array(word_lists)).fill_null(0).to_numpy()
        )
        encoded = (
            pc.list_flatten(pa.chunked_array(word_lists))
            .dictionary_encode()
            .combine_chunks()
        )
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), sizes_to_offsets(sizes)
        )
