"""Validate, parse and write DataFrames of raw CSV lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    posexplode,
    when,
)

from tallyfit.concurrency import ensure_min_partitions
from tallyfit.functions.columns import lookup_by_index, quoted
from tallyfit.functions.numbers import DECIMAL_PATTERN, INT32_RANGE, INTEGER_PATTERN
from tallyfit.functions.text import is_full_match
from tallyfit.sources.csv_layout import CsvLayout
from tallyfit.sources.csv_lines import (
    column_names,
    drop_headers,
    get_header_fields,
    validate_header_fields,
)
from tallyfit.sources.local import select_constants
from tallyfit.sources.storage import Folder

DELIVERY_TABLE = "delivery"
STATUS_COLUMN = "line_status"
LOADED = "loaded"
QUARANTINED = "quarantined"

_TYPES_NARROWEST_FIRST = ("int", "bigint", "double", "string")


def validate_lines(
    lines: DataFrame, layout: CsvLayout, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per data line: its typed fields if valid, otherwise its raw text and reject reason.

    Works on batch and streaming DataFrames. ``passthrough_cols`` lists extra input columns to keep in the output.
    """
    line_text = col("line_text")
    is_valid = col("reject_reason").isNull()
    return (
        drop_headers(lines)
        .withColumn("reject_reason", layout.reject_reason(line_text))
        .withColumn("record", when(is_valid, layout.parse(line_text)))
        .select(
            "file_name",
            "line_no",
            *passthrough_cols,
            "record.*",
            when(~is_valid, line_text).alias("line_text"),
            "reject_reason",
            when(is_valid, LOADED).otherwise(QUARANTINED).alias(STATUS_COLUMN),
        )
    )


def get_valid_rows(
    df: DataFrame, layout: CsvLayout, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the valid, typed rows from the output of ``validate_lines``, with their source file name."""
    return df.filter(col(STATUS_COLUMN) == LOADED).select(
        "file_name", *passthrough_cols, *map(quoted, layout.fields)
    )


def get_quarantined_lines(df: DataFrame) -> DataFrame:
    """Return the invalid raw lines from the output of ``validate_lines``, with their location and reject reason."""
    return df.filter(col(STATUS_COLUMN) == QUARANTINED).select(
        "file_name", "line_no", "line_text", "reject_reason"
    )


def load_csv(
    lines: DataFrame,
    layout: CsvLayout,
    out: Folder,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Ingest a CSV delivery and return its typed rows. Invalid lines are quarantined and never fail the job.

    Valid and quarantined rows are two partitions of the same output, so the input is read once and both are
    committed together.
    """
    stored_df = out.write(
        DELIVERY_TABLE,
        validate_lines(ensure_min_partitions(lines), layout, passthrough_cols),
        partition_by=STATUS_COLUMN,
    )
    return get_valid_rows(stored_df, layout, passthrough_cols)


def load_csv_with_inferred_schema(
    lines: DataFrame, out: Folder, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Run ``load_csv`` with column names taken from the header and types inferred from all values."""
    header_fields = get_header_fields(lines)
    lines = validate_header_fields(lines, header_fields)
    names = column_names(
        header_fields, taken=[*lines.columns, "reject_reason", STATUS_COLUMN]
    )
    return load_csv(lines, infer_layout(lines, names), out, passthrough_cols)


def count_lines_by_reason(out: Folder) -> dict[str | None, int]:
    """Count the stored delivery's lines by reject reason. The ``None`` key counts the loaded lines."""
    return dict(
        out.read(DELIVERY_TABLE, "reject_reason string")
        .groupBy("reject_reason")
        .count()
        .collect()
    )


def rejected_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the invalid data lines with an added ``reason`` column, without parsing the valid ones."""
    validated_df = drop_headers(lines).withColumn(
        "reason", layout.reject_reason(col("line_text"))
    )
    return validated_df.filter(col("reason").isNotNull())


def infer_types(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Infer the narrowest type that fits all values of each field, and count its non-null values.

    Lines with malformed quoting or the wrong field count are ignored. Fields with no values default to string.
    """
    string_layout = CsvLayout(dict.fromkeys(names, "string"))
    line_text = col("line_text")
    # An all-null line doesn't affect the aggregates, but guarantees one row per field when the input is empty.
    null_line_df = select_constants(
        lines.sparkSession, lit(",".join(['""'] * len(names)))
    )
    return (
        ensure_min_partitions(drop_headers(lines).select(line_text))
        .filter(string_layout.has_all_fields(line_text))
        .union(null_line_df)
        .select(inline(array(string_layout.parse(line_text))))
        .select(posexplode(array(*map(quoted, names))).alias("slot", "value"))
        .groupBy("slot")
        .agg(
            F.max(_type_rank(col("value"))).alias("rank"),
            count("value").alias("n_values"),
        )
        .select(
            (col("slot") + 1).alias("column_no"),
            lookup_by_index(names, "slot").alias("column_name"),
            coalesce(
                lookup_by_index(_TYPES_NARROWEST_FIRST, "rank"), lit("string")
            ).alias("inferred_type"),
            "n_values",
        )
    )


def infer_layout(lines: DataFrame, names: Sequence[str]) -> CsvLayout:
    """Infer a ``CsvLayout`` for CSV lines with no declared types."""
    types = {
        row.column_name: row.inferred_type
        for row in infer_types(lines, names).collect()
    }
    return CsvLayout({name: types[name] for name in names})


def _type_rank(value: Column) -> Column:
    rank = _TYPES_NARROWEST_FIRST.index
    as_bigint = value.try_cast("bigint")
    integer_rank = when(as_bigint.between(*INT32_RANGE), rank("int")).when(
        as_bigint.isNotNull(), rank("bigint")
    )
    return (
        when(
            ~value.contains(".") & is_full_match(value, INTEGER_PATTERN),
            integer_rank.otherwise(rank("double")),
        )
        .when(is_full_match(value, DECIMAL_PATTERN), rank("double"))
        .when(value.isNotNull(), rank("string"))
    )
