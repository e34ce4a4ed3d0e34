"""DuckDB SQL equivalents of the streaming jobs' results after all input has been processed."""

from tallyfit.plans import deliveries_sql

STREAM_AUCTION_CSV_INGEST = f"""
SELECT file_name, coalesce(n_valid, 0) AS n_loaded, n_lines - n_loaded AS n_rejected, bid_sum
FROM (SELECT file_name, count(*) AS n_lines FROM auction_csv WHERE line_no <> 1 GROUP BY file_name)
LEFT JOIN (SELECT file_name, count(*) AS n_valid, sum(bid) AS bid_sum
           FROM ({deliveries_sql.AUCTION_CSV_LOAD}) GROUP BY file_name) USING (file_name)
"""

STREAM_BIDDER_TOTALS = """
SELECT bidder, count(*) AS n_bids, sum(bid) FILTER (NOT isnan(bid)) AS bid_sum,
       max(price) FILTER (NOT isnan(price)) AS max_price
FROM (SELECT DISTINCT * FROM auction_bids)
GROUP BY bidder
"""

STREAM_DAILY_ITEM_BIDS = """
SELECT bid_time::DATE AS bid_day, item, count(*) AS n_rows, avg(bid) FILTER (NOT isnan(bid)) AS avg_bid
FROM auction_bids
WHERE bid_time IS NOT NULL
GROUP BY ALL
"""

STREAM_ERROR_MONITOR = """
SELECT date_trunc('month', appraised_at)::DATE AS month_start, appraiser, count(*) AS n_rows,
       avg((medv - estimate) ** 2) AS mse, avg(abs(medv - estimate)) AS mae
FROM (SELECT DISTINCT * FROM appraisals)
WHERE appraised_at IS NOT NULL AND NOT isnan(medv) AND NOT isnan(estimate)
GROUP BY ALL
"""
