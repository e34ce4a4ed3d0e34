"""DuckDB reference queries for the jobs in ``bid_reports``."""

from tallyfit.plans import deliveries_sql

OPENBID_STATS = """
SELECT count(openbid) AS n_values, avg(openbid) AS mean, var_samp(openbid) AS variance, stddev_samp(openbid) AS stddev,
       min(openbid) AS minimum, max(openbid) AS maximum, max(openbid) - min(openbid) AS range_width
FROM auction_bids
WHERE NOT isnan(openbid)
"""

EXACT_MEDIANS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count({name}) AS n_values, median({name}) AS median
    FROM auction_bids
    WHERE NOT isnan({name})
    """ for name in ("bid", "openbid", "price"))

BIDS_PER_ITEM = "SELECT item, count(*) AS n_rows FROM auction_bids GROUP BY item"

BIDDER_TOTALS = """
SELECT bidder, count(*) AS n_rows, count(bidder) AS n_named, sum(bid) FILTER (NOT isnan(bid)) AS bid_sum
FROM auction_bids
GROUP BY bidder
"""

TOP_BIDDERS = f"""
WITH totals AS (SELECT bidder, round(bid_sum, 2) AS bid_sum, n_named FROM ({BIDDER_TOTALS}))
SELECT *
FROM (
    SELECT 'by_sum' AS ranking, (row_number() OVER (ORDER BY bid_sum DESC, bidder))::INT AS row_no, * FROM totals
    UNION ALL
    SELECT 'by_count', (row_number() OVER (ORDER BY n_named DESC, bidder))::INT, * FROM totals
)
WHERE row_no <= 6
"""

BIDDER_ITEM_RANKING = """
SELECT *, row_number() OVER (ORDER BY bid_sum DESC, bidder, item) AS row_no
FROM (SELECT bidder, item, round(sum(bid) FILTER (NOT isnan(bid)), 2) AS bid_sum FROM auction_bids GROUP BY ALL)
"""

PRICE_ROLLUP = """
SELECT CASE grouping(bidder, item) WHEN 0 THEN 'bidder_item' WHEN 1 THEN 'bidder' ELSE 'total' END AS grain,
       bidder, item, count(*) AS n_rows, avg(price) FILTER (NOT isnan(price)) AS avg_price
FROM auction_bids
GROUP BY ROLLUP (bidder, item)
"""

BID_LISTS = """
SELECT auctionid, bidder, coalesce(list(bid ORDER BY bid) FILTER (NOT isnan(bid)), []) AS bids,
       count(bid) FILTER (NOT isnan(bid)) AS n_bids
FROM auction_bids
GROUP BY auctionid, bidder
"""

BID_LIST_PAGES = f"""
SELECT auctionid, bidder, page_no, bids[100 * page_no - 99 : 100 * page_no] AS bids
FROM (SELECT *, unnest(generate_series(1, greatest((n_bids + 99) // 100, 1))) AS page_no FROM ({BID_LISTS}))
"""

AUCTION_PURCHASE_JOIN = """
SELECT auctionid, n_bids, bid_sum, n_purchases
FROM (SELECT auctionid, count(bid) FILTER (NOT isnan(bid)) AS n_bids, sum(bid) FILTER (NOT isnan(bid)) AS bid_sum
      FROM auction_bids GROUP BY auctionid)
LEFT JOIN (SELECT auctionid, count(*) AS n_purchases FROM purchases GROUP BY auctionid) USING (auctionid)
"""

PER_ITEM_REGRESSION = """
SELECT item, n_rows, if(abs(COLUMNS(['slope', 'intercept', 'r_squared'])) <= 1e-9, 0,
                        COLUMNS(['slope', 'intercept', 'r_squared']))
FROM (
    SELECT item, count(*) AS n_rows, count(DISTINCT openbid) > 1 AS has_line,
           if(has_line, regr_slope(price, openbid), NULL) AS slope,
           if(has_line, regr_intercept(price, openbid), NULL) AS intercept,
           if(has_line AND count(DISTINCT price) > 1, regr_r2(price, openbid), NULL) AS r_squared
    FROM auction_bids
    WHERE NOT isnan(openbid) AND NOT isnan(price)
    GROUP BY item
)
"""

CUSTOM_GROUP_APPLY = """
SELECT bidder, max(price) FILTER (NOT isnan(price)) AS max_price FROM auction_bids GROUP BY bidder
"""

AUCTION_EXPLORATION = f"""
SELECT auctionid, item, count(bid) AS n_bids, avg(bid) AS avg_bid
FROM ({deliveries_sql.AUCTION_CSV_LOAD})
GROUP BY auctionid, item
"""
