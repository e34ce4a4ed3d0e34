"""DuckDB reference queries for the jobs in ``flowers``."""

from tallyfit.plans.flowers import MEASUREMENTS

_MEASUREMENT_COLUMNS = f"COLUMNS({MEASUREMENTS})"
_FLOWERS_WITHOUT_NAN = f"SELECT flower_id, if(isnan({_MEASUREMENT_COLUMNS}), NULL, {_MEASUREMENT_COLUMNS}) FROM flowers"

COLUMN_SELECTION = "SELECT flower_id AS specimen_id, sepal_length AS sl, petal_length AS pl FROM flowers"

FLOWER_TOTALS = f"""
SELECT *, sepal_length + sepal_width + petal_length + petal_width AS row_sum
FROM (
    SELECT false AS is_total, * FROM ({_FLOWERS_WITHOUT_NAN})
    UNION ALL
    SELECT true, NULL, sum({_MEASUREMENT_COLUMNS}) FROM ({_FLOWERS_WITHOUT_NAN})
)
"""

CUSTOM_PARTITION_MAP = f"""
SELECT flower_id, measure, amount, amount / nullif(sum(amount) OVER (PARTITION BY flower_id), 0) AS share
FROM ({_FLOWERS_WITHOUT_NAN}) UNPIVOT (amount FOR measure IN ({", ".join(MEASUREMENTS)}))
"""

CUSTOM_PARTITION_REDUCE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count({name}) AS n_values, count(*) - n_values AS n_missing, sum({name}) AS col_sum
    FROM ({_FLOWERS_WITHOUT_NAN})
    """ for name in MEASUREMENTS)
