"""DuckDB reference queries for the jobs in ``profiles``."""

from tallyfit.plans.housing import MEASURES

_MEASURE_VALUES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {name}::DOUBLE AS x FROM housing WHERE NOT isnan({name})
    UNION ALL
    SELECT '{name}', NULL
    """ for name in MEASURES)

SCHEMA_PROFILE = " UNION ALL ".join(f"""
    SELECT table_name, ordinal_position::INT AS column_no, column_name,
           CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(data_type) END AS data_type,
           CASE data_type WHEN 'VARCHAR' THEN 'text' WHEN 'TIMESTAMP' THEN 'other' ELSE 'numeric' END AS kind,
           (SELECT count(*) FROM {table}) AS n_rows, (count(*) OVER ())::INT AS n_columns
    FROM information_schema.columns
    WHERE table_name = '{table}'
    """ for table in ("auction_bids", "housing", "patients", "flowers", "geyser_log"))

NULL_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS n_rows, n_missing
    FROM (
        SELECT count(if(COLUMNS(*) IS NULL OR typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::TEXT LIKE '%nan', 1, NULL))
        FROM {table}
    ) UNPIVOT (n_missing FOR column_name IN (COLUMNS(*)))
    """ for table in ("auction_bids", "housing"))

COLUMN_MODES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, first({name} ORDER BY n DESC, {name}) AS mode_value,
           coalesce(max(n), 0) AS n_rows
    FROM (SELECT {name}, count(*) AS n FROM {table} WHERE {name} IS NOT NULL GROUP BY {name})
    """
    for table, name in (
        ("auction_bids", "bidder"),
        ("auction_bids", "item"),
        ("housing", "var_level"),
    )
)

SUMMARY_STATS = f"""
SELECT column_name, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS minimum, max(x) AS maximum
FROM ({_MEASURE_VALUES})
GROUP BY column_name
"""

SUMMARY_QUARTILES = f"""
SELECT column_name, count(x) AS n_values, min(x) AS minimum, quantile_cont(x, 0.25) AS q1,
       quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM ({_MEASURE_VALUES})
GROUP BY column_name
"""

COLUMN_HISTOGRAMS = f"""
WITH cells AS (SELECT * FROM ({_MEASURE_VALUES}) WHERE x IS NOT NULL),
     spans AS (SELECT column_name, min(x) AS low, (max(x) - min(x)) / 5 AS width FROM cells GROUP BY column_name),
     bins AS (SELECT *, unnest([0, 1, 2, 3, 4]) AS bin_no FROM spans)
SELECT column_name, bin_no, low + (bin_no + 0.5) * width AS centre,
       count(*) FILTER ((bin_no = 0 OR x > low + bin_no * width + 1e-9)
                        AND (bin_no = 4 AND width > 0 OR x <= low + (bin_no + 1) * width + 1e-9)) AS n_values
FROM bins JOIN cells USING (column_name)
GROUP BY ALL
"""

FREQUENCY_TABLE = """
SELECT var_level, chas, n_rows,
       (sum(n_rows) OVER (PARTITION BY var_level))::BIGINT AS level_total,
       (sum(n_rows) OVER (PARTITION BY chas))::BIGINT AS chas_total,
       n_rows / sum(n_rows) OVER () AS share,
       n_rows / level_total AS share_of_level,
       n_rows / chas_total AS share_of_chas
FROM (SELECT var_level, chas, count(*) AS n_rows FROM housing GROUP BY ALL)
"""
