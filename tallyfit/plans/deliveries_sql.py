"""DuckDB reference queries for the jobs in ``deliveries``."""

from tallyfit.sources.csv_layout import CsvLayout
from tallyfit.sources.tables import AUCTION_CSV, HOUSING_CSV

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = rf"{_INTEGER_PATTERN}(\.[0-9]+)?([eE]{_INTEGER_PATTERN})?"


def _split_lines_sql(table: str) -> str:
    return f"""
    SELECT *,
           regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') AS is_sound,
           [nullif(nullif(if(raw[1] = '"', replace(raw[2:-2], '""', '"'), raw), ''), 'NA')
            FOR raw IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1)] AS cells
    FROM {table}
    WHERE line_no <> 1
    """


def _cast_field_sql(expr: str, field_type: str) -> str:
    if field_type == "string":
        return expr
    cast_expr = f"try_cast({expr} AS {field_type})"
    pattern = _DECIMAL_PATTERN if field_type == "double" else _INTEGER_PATTERN
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


def _validate_lines_sql(table: str, layout: CsvLayout) -> str:
    field_exprs = {
        name: f"cells[{position}]"
        for position, name in enumerate(layout.fields, start=1)
    }
    typed_columns = ", ".join(
        f"{_cast_field_sql(expr, layout.fields[name])} AS {name}"
        for name, expr in field_exprs.items()
    )
    any_cast_failed = " OR ".join(
        f"({expr} IS NOT NULL AND {name} IS NULL)" for name, expr in field_exprs.items()
    )
    return f"""
    SELECT *, CASE WHEN NOT is_sound THEN 'bad_quoting'
                   WHEN len(cells) <> {len(field_exprs)} THEN 'field_count'
                   WHEN {any_cast_failed} THEN 'bad_number'
                   WHEN {layout.id_field or "line_id"} IS NULL THEN 'missing_id' END AS reason
    FROM (SELECT *, {typed_columns} FROM ({_split_lines_sql(table)}))
    """


def _infer_types_sql(table: str, layout: CsvLayout) -> str:
    return f"""
    SELECT '{table}' AS source_name, column_no::INT AS column_no, {list(layout.fields)}[column_no] AS column_name,
           CASE WHEN count(cell) = 0 THEN 'string'
                WHEN count({_cast_field_sql("cell", "int")}) = count(cell) THEN 'int'
                WHEN count({_cast_field_sql("cell", "bigint")}) = count(cell) THEN 'bigint'
                WHEN bool_and(regexp_full_match(cell, '{_DECIMAL_PATTERN}')) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(cell) AS n_values
    FROM generate_series(1, {len(layout.fields)}) AS declared(column_no)
    LEFT JOIN (
        SELECT generate_subscripts(cells, 1) AS column_no, unnest(cells) AS cell
        FROM ({_split_lines_sql(table)})
        WHERE is_sound AND len(cells) = {len(layout.fields)}
    ) USING (column_no)
    GROUP BY declared.column_no
    """


HOUSING_CSV_LOAD = f"""
SELECT {", ".join(HOUSING_CSV.fields)} FROM ({_validate_lines_sql("housing_csv", HOUSING_CSV)}) WHERE reason IS NULL
"""

AUCTION_CSV_LOAD = f"""
SELECT file_name, {", ".join(AUCTION_CSV.fields)}
FROM ({_validate_lines_sql("auction_csv", AUCTION_CSV)})
WHERE reason IS NULL
"""

CSV_TYPE_INFERENCE = f"""
{_infer_types_sql("housing_csv", HOUSING_CSV)} UNION ALL {_infer_types_sql("auction_csv", AUCTION_CSV)}
"""

CSV_REJECTED_LINES = f"""
SELECT source_name, line_id, file_name, line_no, line_text, reason
FROM (
    SELECT 'housing_csv' AS source_name, * FROM ({_validate_lines_sql("housing_csv", HOUSING_CSV)})
    UNION ALL BY NAME
    SELECT 'auction_csv' AS source_name, * FROM ({_validate_lines_sql("auction_csv", AUCTION_CSV)})
)
WHERE reason IS NOT NULL
"""

MULTI_FORMAT_SCAN = """
SELECT unnest(['parquet', 'json', 'orc']) AS file_format, *
FROM (
    SELECT item, count(*) AS n_rows, count(bidder) AS n_with_bidder, sum(bid) FILTER (NOT isnan(bid)) AS bid_sum,
           max(bid_time) AS last_bid_time
    FROM auction_bids
    GROUP BY item
)
"""
