"""DuckDB reference queries for the jobs in ``views``."""

from tallyfit.plans import deliveries_sql

ADHOC_SQL = """
SELECT measure, auctionid, category, len(amounts) AS n_values, list_avg(amounts) AS mean,
       amounts[1] AS lowest, amounts[-1] AS highest, amounts[-1] - amounts[1] AS range_width,
       regexp_extract(category, '^[^ ]*') AS first_word
FROM (
    SELECT 'bid' AS measure, auctionid, item AS category, list(bid ORDER BY bid) AS amounts
    FROM auction_bids WHERE NOT isnan(bid) GROUP BY auctionid, item
    UNION ALL
    SELECT 'home_value', NULL, var_level, list(medv ORDER BY medv) FROM housing WHERE NOT isnan(medv) GROUP BY var_level
)
WHERE len(amounts) > 1
"""

HOUSING_SQL_REPORT = f"""
WITH tracts AS ({deliveries_sql.HOUSING_CSV_LOAD})
SELECT 'low_industry' AS report, chas, sum(crim) AS crim_sum, avg(zn) AS zn_avg
FROM tracts
WHERE indus <= 5
GROUP BY chas
UNION ALL
SELECT 'joined', chas, sum(crim), if(chas IS NULL, NULL, avg(zn)) FROM tracts GROUP BY chas
"""
