"""Read CSV files as DataFrames of raw lines, the input format for all CSV jobs.

A lines DataFrame has the columns ``file_name``, ``line_no`` and ``line_text``. Lines numbered 1 are headers.
"""

import csv
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    format_string,
    lit,
    monotonically_increasing_id,
    raise_error,
    replace,
    url_decode,
    when,
    xxhash64,
)

from tallyfit.functions.text import is_full_match
from tallyfit.sources.storage import checkpoint

HEADER_LINE_NO = 1


def drop_headers(lines: DataFrame) -> DataFrame:
    """Filter out header lines."""
    return lines.filter(~col("line_no").eqNullSafe(HEADER_LINE_NO))


def text_to_lines(text_df: DataFrame) -> DataFrame:
    """Convert a batch or streaming text source to a lines DataFrame, in one pass and without a shuffle.

    The first line of each file is always treated as its header. A task that starts mid-file cannot determine
    line numbers, so all other lines have a null ``line_no``.
    """

    @arrow_udf("boolean")
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous = None
        for batch in batches:
            block_hashes = batch.to_numpy()
            yield pa.array(
                np.append(
                    block_hashes[0] != previous, block_hashes[1:] != block_hashes[:-1]
                )
            )
            previous = block_hashes[-1]

    # Each task reads its file blocks sequentially. Only the block hash is sent to the Python worker, never the text.
    block_start = col("_metadata.file_block_start")
    is_first_in_block = differs_from_previous.asNondeterministic()(
        xxhash64("_metadata.file_path", block_start)
    )
    return text_df.select(
        _file_name().alias("file_name"),
        when(is_first_in_block & (block_start == 0), HEADER_LINE_NO).alias("line_no"),
        col("value").alias("line_text"),
    )


def read_lines(
    spark: SparkSession, path: str, names: Iterable[str] | None = None
) -> DataFrame:
    """Read CSV files via ``text_to_lines``, validating the header order if ``names`` is given."""
    lines = text_to_lines(spark.read.text(path))
    return lines if names is None else validate_header_order(lines, names)


def get_header_fields(lines: DataFrame) -> list[str]:
    """Return the unquoted fields of an arbitrary header, or a single empty name if the input is empty."""
    header = lines.filter(col("line_no") == HEADER_LINE_NO).select("line_text").first()
    return next(csv.reader([header.line_text if header else ""])) or [""]


def column_names(fields: Sequence[str], taken: Iterable[str] = ()) -> list[str]:
    """Build unique column names, appending the 1-based position to blank, duplicate or ``taken`` header fields."""
    names, used = [], {"", *map(str.lower, taken)}
    for position, name in enumerate(fields, start=1):
        while name.lower() in used:
            name = f"{name or 'column'}_{position}"
        names.append(name)
        used.add(name.lower())
    return names


def validate_header_order(lines: DataFrame, names: Iterable[str]) -> DataFrame:
    """Fail the job if a header lists the expected names out of order, as values would load into the wrong columns."""
    line = col("line_text")
    field_patterns = _build_field_patterns(names)
    any_order_pattern = ",".join(
        [f"(?:{'|'.join(field_patterns)})"] * len(field_patterns)
    )
    is_reordered = is_full_match(line, any_order_pattern) & ~is_full_match(
        line, ",".join(field_patterns)
    )
    return _fail_on_invalid_headers(
        lines, is_reordered, "lists its fields in another order than declared"
    )


def validate_header_fields(lines: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Fail the job if a header does not list exactly these fields, ignoring case and quoting."""
    is_mismatch = ~is_full_match(
        col("line_text"), ",".join(_build_field_patterns(fields))
    )
    return _fail_on_invalid_headers(
        lines, is_mismatch, "has another header than the rest of the delivery"
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files with exact line numbers, at the cost of checkpointing a copy of the text.

    Lines are numbered within each file block, then offset by the line count of the preceding blocks.
    """
    lines = checkpoint(
        spark.read.text(path).select(
            "_metadata.file_path",
            _file_name().alias("file_name"),
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("read_order"),
            col("value").alias("line_text"),
        )
    )
    block_keys = ["file_path", "file_block_start"]
    cumulative_window = Window.partitionBy("file_path").orderBy("file_block_start")
    offsets = (
        lines.groupBy(*block_keys)
        .agg(count("*").alias("n_lines"), F.max("read_order").alias("last"))
        .select(
            *block_keys,
            (F.sum("n_lines").over(cumulative_window) - col("last")).alias("shift"),
        )
    )
    line_no = col("read_order") + col("shift")
    return lines.join(offsets, block_keys).select(
        "file_name", line_no.alias("line_no"), "line_text"
    )


def _build_field_patterns(names: Iterable[str]) -> list[str]:
    return ['(?iu:"?' + re.escape(name).replace('"', '""?') + '"?)' for name in names]


def _fail_on_invalid_headers(
    lines: DataFrame, is_invalid: Column, message: str
) -> DataFrame:
    line_no = col("line_no")
    error = raise_error(format_string(f"%s {message}: %s", "file_name", "line_text"))
    validated_line_no = when(
        line_no.eqNullSafe(HEADER_LINE_NO) & is_invalid, error
    ).otherwise(line_no)
    return lines.withColumn("line_no", validated_line_no)


def _file_name() -> Column:
    # Spark URI-encodes file names, leaving "+" literal. Escape it so url_decode does not turn it into a space.
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
